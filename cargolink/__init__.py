"""Reconciles export bills of lading with tanker movements using Spark."""

from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing.job import open_outputs, run_export
from cargolink.publishing.matches import open_matches, run_matching
from cargolink.rules import Rules
from cargolink.session import session_builder
from cargolink.sources.inputs import Inputs, SchemaError

__all__ = [
    "Inputs",
    "Reconciliation",
    "Rules",
    "SchemaError",
    "open_matches",
    "open_outputs",
    "run_export",
    "run_matching",
    "session_builder",
]
