"""Publish a snapshot to the shipments, vessel alerts and quarantine tables."""
