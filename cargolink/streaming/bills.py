"""Streaming jobs for raw bills. All other inputs are static for the lifetime of a job instance.

Lookups run on each materialized micro-batch, where adaptive query execution handles skewed ship
names. Inside the streaming query, all bills for a high-volume ship would go to a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lit

from cargolink.functions.text import normalize_lookup_key
from cargolink.operators.groups import top_ranked_per_key
from cargolink.operators.joins import salted_join, null_safe_anti_join
from cargolink.operators.sieve import split_by_bloom_filter
from cargolink.plans.bills import normalize_bills
from cargolink.plans.reconciliation import Reconciliation
from cargolink.plans.ships import current_ship_names
from cargolink.publishing.previews import preview_shipments_for_bills
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import Inputs, filter_by_kind
from cargolink.sources.schemas import (
    BILLS,
    INPUT_SCHEMAS,
    SHIPMENTS,
    TEXT,
    TIMESTAMP,
    LONG,
    schema,
)
from cargolink.sources.scratch import stage, stage_compact
from cargolink.sources.tables import Change, Table, TableSet
from cargolink.streaming.job import StreamJob


class NormalizedBills(StreamJob):
    """Normalizes incoming bills and appends them, deduplicating across batches."""

    tables = {"bills": Table(BILLS, lookup=("file", "update_time"))}

    def prepare(self) -> None:
        ship_names = current_ship_names(self.inputs.filings, self.rules)
        self._ship_names = stage_compact(ship_names.select("ship_name", "imo"))

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        change.append("bills", self._unseen(batch_df, snapshot))

    def _unseen(self, batch_df: DataFrame, snapshot: TableSet) -> DataFrame:
        inputs = self.inputs.replace(raw_bills=batch_df)
        bills = stage_compact(normalize_bills(inputs, self.rules, self._ship_names))
        existing_bills = stage_compact(
            snapshot.read("bills", only=bills.select(*self.tables["bills"].lookup))
        )
        possible_duplicates, new_bills = split_by_bloom_filter(
            bills, existing_bills, BILLS.names
        )
        return new_bills.unionByName(
            null_safe_anti_join(possible_duplicates, existing_bills, BILLS.names)
        )


class PublishedShipments(NormalizedBills):
    """Maintains the shipments that a full batch run would publish from the bills received so far.

    Files are independent, so each batch recomputes only the files with a new bill, using all of
    their bills. Shipments are deleted for any file that has become ambiguous.
    """

    tables = {
        "shipments": Table(SHIPMENTS, key=("file",)),
        "bills": Table(BILLS, lookup=("file",)),
    }

    def __init__(
        self,
        inputs: Inputs,
        output_folder: str,
        run_time: datetime,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(inputs, output_folder, rules)
        self.run_time = run_time
        self._movements = Reconciliation(inputs, rules).prepare(
            "departures", "arrivals"
        )

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        new_bills = stage_compact(
            self._unseen(batch_df.where(isnotnull("file")), snapshot)
        )
        affected_files = new_bills.select("file").distinct()
        bills = snapshot.read("bills", only=affected_files).unionByName(new_bills)
        change.upsert(
            "shipments",
            preview_shipments_for_bills(self._movements, bills, self.run_time),
            affected_files,
        )
        change.append("bills", new_bills)


class UnresolvedShips(StreamJob):
    """Counts, per ship name, the bills with no IMO number from a filing or a manual override."""

    tables = {
        "unresolved_ships": Table(
            schema(
                ship_name=TEXT,
                bills=LONG,
                first_update=TIMESTAMP,
                last_update=TIMESTAMP,
            ),
            key=("ship_name",),
            lookup=("ship_name",),
        )
    }

    def prepare(self) -> None:
        imo_overrides = filter_by_kind(self.inputs.overrides, "imo").where(
            isnotnull("imo")
        )
        self._corrected = stage(imo_overrides.select("file").distinct())
        ship_names = current_ship_names(self.inputs.filings, self.rules)
        self._filed = stage(ship_names.select("ship_name").distinct())

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        update_time = col("update_time")
        raw_bills = batch_df.select("file", "vessel", update_time)
        bills_without_override = salted_join(
            raw_bills, self._corrected, "file", "left_anti"
        ).select(
            normalize_lookup_key("vessel").alias("ship_name"),
            lit(1).alias("bills"),
            update_time.alias("first_update"),
            update_time.alias("last_update"),
        )
        new_counts = stage(
            _aggregate_ship_counts(bills_without_override).join(
                self._filed, "ship_name", "left_anti"
            )
        )
        existing_counts = snapshot.read(
            "unresolved_ships", only=new_counts.select("ship_name")
        )
        change.upsert(
            "unresolved_ships",
            _aggregate_ship_counts(existing_counts.unionByName(new_counts)),
        )


class LatestBills(StreamJob):
    """Keeps the bills with the latest ``update_time`` per file, regardless of arrival order."""

    tables = {
        "latest_bills": Table(
            INPUT_SCHEMAS["raw_bills"], key=("file",), lookup=("file",)
        )
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(isnotnull("file"))

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        versions = snapshot.read(
            "latest_bills", only=batch_df.select("file")
        ).unionByName(batch_df)
        latest_bills = top_ranked_per_key(
            versions.distinct(), ["file"], desc_nulls_last("update_time")
        )
        change.upsert("latest_bills", latest_bills)


def _aggregate_ship_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ship_name").agg(
        F.sum("bills").alias("bills"),
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
    )
