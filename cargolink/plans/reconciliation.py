"""Orchestrate the reconciliation steps over one set of inputs."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull

from cargolink.operators.groups import detect_hot_keys, find_duplicate_keys
from cargolink.operators.sieve import split_by_bloom_filter, sparse_join
from cargolink.plans import voyages
from cargolink.plans.bills import normalize_bills
from cargolink.plans.candidates import Candidates, build_candidate_pools
from cargolink.plans.cargo import classify_commodity
from cargolink.plans.movements import foreign_arrivals, loading_departures
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.session import run_concurrently
from cargolink.sources.inputs import Inputs
from cargolink.sources.scratch import stage, stage_compact


class Reconciliation:
    """Runs the reconciliation, lazily materialising each shared result once to a scratch table.

    All inputs are validated on construction, so invalid input fails before anything is written.
    """

    def __init__(self, inputs: Inputs, rules: Rules = DEFAULT_RULES):
        self.inputs = inputs.check()
        self.rules = rules

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> "Reconciliation":
        """Create a reconciliation from the Parquet tables in ``folder``."""
        return cls(Inputs.from_folder(spark, folder), rules)

    def prepare(self, *names: str) -> "Reconciliation":
        """Compute the named shared results concurrently; they must not depend on each other."""
        run_concurrently(
            self.inputs.spark, *(partial(getattr, self, name) for name in names)
        )
        return self

    def of_bills(self, bills: DataFrame) -> "Reconciliation":
        """Create a reconciliation for other normalised bills, reusing this one's movements.

        ``bills`` must contain complete files.
        """
        self.prepare("departures", "arrivals")
        other = Reconciliation(self.inputs, self.rules)
        other.bills, other.departures, other.arrivals = (
            bills,
            self.departures,
            self.arrivals,
        )
        return other

    @cached_property
    def bills(self) -> DataFrame:
        """The normalised bills."""
        return normalize_bills(self.inputs, self.rules)

    @cached_property
    def departures(self) -> DataFrame:
        """The loading departures from domestic terminals."""
        return stage_compact(loading_departures(self.inputs, self.rules))

    @cached_property
    def arrivals(self) -> DataFrame:
        """The arrivals at foreign cargo-handling sites."""
        return stage_compact(foreign_arrivals(self.inputs, self.rules))

    def last_departures(self) -> DataFrame:
        """Return each parcel's tracked departure, before manual overrides."""
        self.prepare("bills", "departures")
        is_hot_key = detect_hot_keys(["imo"], self.bills, self.departures)
        return voyages.find_last_departure(
            self.bills, self.departures, self.rules, is_hot_key
        )

    @cached_property
    def file_departures(self) -> DataFrame:
        """Each file's departures after manual overrides."""
        return stage_compact(
            voyages.file_departures(self.last_departures(), self.inputs.overrides)
        )

    def corrected_departures(self) -> DataFrame:
        """Join each parcel to its file's departures."""
        departures = self.file_departures
        return voyages.override_departure(self.bills, departures)

    def first_arrivals(self) -> DataFrame:
        """Return each corrected departure with the time of the ship's next foreign arrival."""
        self.prepare("file_departures", "arrivals")
        return self._first_arrival(self.corrected_departures(), with_sites=False)

    def parts(self) -> voyages.SnapshotParts:
        """Return the full snapshot as separate tables, avoiding the join fan-out."""
        self.prepare("file_departures", "arrivals")
        representatives = voyages.select_representative_departures(
            self.bills, self.file_departures, self.arrivals
        )
        first_arrivals = self._first_arrival(representatives)
        arrivals = stage_compact(
            self._arrivals_of(self.file_departures, first_arrivals)
        )
        return voyages.SnapshotParts(self.bills, self.file_departures, arrivals)

    def snapshot(self, run_time: datetime) -> DataFrame:
        """Join each bill to every voyage of its file, timestamped with ``run_time``."""
        self.prepare("file_departures", "arrivals")
        first_arrivals = self._first_arrival(self.corrected_departures())
        arrivals = self._arrivals_of(self.file_departures, first_arrivals)
        parts = voyages.SnapshotParts(self.bills, self.file_departures, arrivals)
        return voyages.assemble_shipments(parts, run_time)

    def abridged_snapshot(self, run_time: datetime, in_full: Column) -> DataFrame:
        """Return a reduced snapshot for publishing, with a row count linear in each file's size.

        Bills that satisfy ``in_full`` keep all their rows, as do files with one identified bill
        and one departure. Any other file with a ship is rejected regardless of its arrivals, so
        it keeps all its bills and multiple rows, but not its voyages.
        """
        self.prepare("bills", "departures", "arrivals")
        bills = self.bills.withColumn("in_full", in_full.eqNullSafe(True))
        is_hot_key, manual_voyages, multi_bill_files = run_concurrently(
            self.inputs.spark,
            lambda: detect_hot_keys(
                ["imo"], self.bills, self.departures, self.arrivals
            ),
            lambda: stage(voyages.get_manual_voyages(self.inputs.overrides)),
            lambda: stage(find_duplicate_keys(self.bills, "file").select("file")),
        )
        ambiguous_files = multi_bill_files.union(
            manual_voyages.where("conflicting").select("file")
        )
        maybe_ambiguous, unambiguous = split_by_bloom_filter(
            bills, ambiguous_files, ["file"]
        )
        is_identified = isnotnull("file") & isnotnull("imo")
        unskewed_dfs = (
            df.where(~is_hot_key)
            for df in (unambiguous.where(is_identified), self.departures, self.arrivals)
        )
        result = voyages.build_single_bill_voyages(
            *unskewed_dfs, manual_voyages, self.rules
        )

        remaining = maybe_ambiguous.unionByName(
            unambiguous.where(~is_identified | is_hot_key)
        )
        needs_voyages = ((count("*") == 1) | bool_or("in_full")).alias("wanted")
        files_to_match = stage(
            remaining.where(is_identified)
            .groupBy("file")
            .agg(needs_voyages)
            .where("wanted")
        )
        bills_to_match, skipped_bills = split_by_bloom_filter(
            remaining, files_to_match, ["file"]
        )
        for part in (
            skipped_bills,
            self._abridged_by_file(stage_compact(bills_to_match), is_hot_key, run_time),
        ):
            result = result.unionByName(part, allowMissingColumns=True)
        return voyages.with_audit_timestamp(result, run_time)

    def candidates(self) -> Candidates:
        """Return the classified bills and their candidate departures."""
        self.prepare("bills", "departures")
        classified = classify_commodity(self.bills, self.inputs.cargo_catalog)
        return build_candidate_pools(classified, self.departures, self.inputs)

    def _abridged_by_file(
        self, bills: DataFrame, is_hot_key: Column, run_time: datetime
    ) -> DataFrame:
        """Build the reduced snapshot for complete files with any number of bills or overrides."""
        candidate_departures = voyages.prefilter_departures(
            bills, self.departures, self.rules
        )
        last_departures = voyages.find_last_departure(
            bills, candidate_departures, self.rules, is_hot_key
        )
        departures = stage_compact(
            voyages.file_departures(last_departures, self.inputs.overrides)
        )
        identified_bills = bills.dropna(subset=["file", "imo"])
        detail_cols = ["imo", "grade", *voyages.DEPARTURE_KEY]
        file_stats = (
            identified_bills.select(*voyages.PARCEL_KEY, "in_full")
            .unionByName(departures, allowMissingColumns=True)
            .groupBy("file")
            .agg(
                (count("in_full") == 1).alias("one_bill"),
                (count_if(isnull("in_full")) == 1).alias("one_departure"),
                bool_or("in_full").alias("in_full"),
                *(F.max(name).alias(name) for name in detail_cols),
            )
        )
        files_to_match = stage_compact(
            file_stats.where(col("one_bill") | col("in_full"))
        )
        # Most files have one parcel and one departure, so their aggregated details are exact.
        is_simple = col("one_bill") & col("one_departure")
        complex_files = files_to_match.where(~is_simple).select("file", "in_full")
        complex_departures = stage(sparse_join(departures, complex_files, "file"))
        departures_to_expand = complex_departures.where("in_full")
        parcel_departures = files_to_match.where(is_simple).select(
            "file", *detail_cols, "in_full", is_simple.alias("simple")
        )
        bills_to_expand = split_by_bloom_filter(
            identified_bills, departures_to_expand, ["file"]
        ).likely
        expanded = voyages.override_departure(bills_to_expand, departures_to_expand)
        parcel_departures = parcel_departures.unionByName(
            expanded, allowMissingColumns=True
        )
        departed_ships = files_to_match.where(
            is_simple & isnotnull("date_depart")
        ).select("imo")
        candidate_arrivals = split_by_bloom_filter(
            self.arrivals, departed_ships.union(bills_to_expand.select("imo")), ["imo"]
        ).likely
        first_arrivals = voyages.find_first_arrival(
            parcel_departures,
            candidate_arrivals,
            self.rules,
            is_hot_key,
            with_sites=True,
        )
        first_arrivals = stage_compact(first_arrivals.drop("imo"))
        simple_voyages = voyages.apply_voyage_overrides(
            first_arrivals.where("simple"), self.inputs.overrides
        )
        arrivals = self._arrivals_of(
            departures_to_expand, first_arrivals.where(isnull("simple"))
        )
        parts = voyages.SnapshotParts(bills, complex_departures, arrivals)
        return voyages.assemble_shipments(
            parts, run_time, ["in_full"], simple_voyages.drop("simple")
        )

    def _first_arrival(
        self, departures: DataFrame, with_sites: bool = True
    ) -> DataFrame:
        is_hot_key = detect_hot_keys(["imo"], self.bills, self.arrivals)
        return voyages.find_first_arrival(
            departures, self.arrivals, self.rules, is_hot_key, with_sites
        )

    def _arrivals_of(
        self, departures: DataFrame, first_arrivals: DataFrame
    ) -> DataFrame:
        files = departures.select("file").distinct()
        return voyages.resolve_file_arrivals(
            files, first_arrivals, self.inputs.overrides
        )
