"""Candidate departures for each bill, represented without materializing bill-departure pairs.

A bill's candidates are all loading departures of its ship, at any time. If the ship has none, they
fall back to the departures entered manually for its file. Enumerating those pairs would be
quadratic per ship, so both sides have a ``pool`` join key instead: a bill's candidates are the
departures with the same key.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, left, length, lit, when

from cargolink.operators.joins import dimension_join, salted_join
from cargolink.operators.sieve import bloom_filter_join
from cargolink.plans.cargo import MATCHED_BILL_COLUMNS
from cargolink.plans.voyages import get_manual_departures
from cargolink.sources.inputs import Inputs
from cargolink.sources.schemas import READING
from cargolink.sources.scratch import stage

DEPARTURE_COLUMNS = [
    "poi_depart",
    "date_depart",
    "port_code",
    "port_name",
    "lo_country_code",
    "lo_city_code",
    "draught_arrive",
    "draught_depart",
]
CANDIDATE_COLUMNS = [*MATCHED_BILL_COLUMNS, *DEPARTURE_COLUMNS, "cd_report", "cmdty"]


@dataclass(frozen=True)
class Candidates:
    """Classified bills, the ``ships`` with tracked departures, and the departures keyed by pool."""

    classified: DataFrame
    ships: DataFrame
    tracked: DataFrame
    manual: DataFrame
    inputs: Inputs

    @property
    def bills(self) -> DataFrame:
        """The classified bills, each with its ``pool`` key."""
        return self.pooled(self.classified)

    def pooled(self, df: DataFrame) -> DataFrame:
        """Add each row's ``pool`` key by ``imo``, falling back to ``file`` for untracked ships."""
        joined = dimension_join(df, self.ships, "imo", "left")
        return joined.withColumn("pool", coalesce("pool", _file_pool_key()))

    def of_files(self, df: DataFrame) -> "Candidates":
        """Return a copy with the bills filtered to the files in ``df``."""
        files = stage(df.select("file").distinct())
        return replace(
            self,
            classified=bloom_filter_join(self.classified, files, "file", "left_semi"),
        )

    def departures(self) -> DataFrame:
        """Return the union of tracked and manual departures."""
        return self.tracked.unionByName(self.manual.drop("poi_cmdty"))

    def anywhere(self) -> DataFrame:
        """Return departures with ``poi_cmdty``, the commodity classes from the site register."""
        sites = self.inputs.sites.select("poi", "cmdty").toDF("poi_depart", "poi_cmdty")
        return self.manual.unionByName(self.tracked.join(sites, "poi_depart"))

    def handled(self) -> DataFrame:
        """Return each ``cmdty`` listed for a ``poi_depart``, with ``loadunl`` (never checked)."""
        return self.inputs.site_commodities.withColumnRenamed("poi", "poi_depart")


def build_candidate_pools(
    classified: DataFrame, departures: DataFrame, inputs: Inputs
) -> Candidates:
    """Assign classified bills, loading departures and manual departures to candidate pools."""
    return Candidates(
        classified=classified,
        ships=stage(departures.select("imo").distinct()).withColumn(
            "pool", _ship_pool_key()
        ),
        tracked=departures.select(_ship_pool_key().alias("pool"), *DEPARTURE_COLUMNS),
        manual=_enrich_manual_departures(inputs),
        inputs=inputs,
    )


def manual_fallback_departures(candidates: Candidates) -> DataFrame:
    """Left-join bills whose ship has no tracked departures to their file's manual departures."""
    untracked = candidates.bills.where(col("pool").eqNullSafe(_file_pool_key()))
    joined = salted_join(untracked, candidates.manual, "pool", "left")
    return joined.withColumns(_zero_draught_columns()).select(
        *CANDIDATE_COLUMNS, "poi_cmdty"
    )


def get_candidate_departures(candidates: Candidates) -> DataFrame:
    """Return the tracked and manual departures whose ``pool`` has at least one bill."""
    pools = candidates.bills.select("pool").distinct()
    departures = salted_join(candidates.anywhere(), pools, "pool", "left_semi")
    return departures.select("pool", *DEPARTURE_COLUMNS, "poi_cmdty")


def get_compatible_departures(candidates: Candidates) -> DataFrame:
    """Return the candidates whose site handles the commodity of a bill in their ``pool``."""
    pool_commodities = candidates.bills.select("pool", "cmdty").distinct()
    departures = salted_join(candidates.departures(), pool_commodities, "pool")
    compatible = departures.join(candidates.handled(), ["poi_depart", "cmdty"])
    return compatible.select("pool", *DEPARTURE_COLUMNS, "cmdty", "loadunl")


def with_bill_join_keys(df: DataFrame) -> DataFrame:
    """Replace ``pool`` with the bill join key: ``imo`` if tracked, ``file`` if manual."""
    key_value = left("pool", length("pool") - len(" ship"))
    is_tracked = col("pool").endswith(" ship")
    return df.select(
        when(is_tracked, key_value).cast("bigint").alias("imo"),
        when(~is_tracked, key_value).alias("file"),
        *df.drop("pool").columns,
    )


def count_departure_candidates(candidates: Candidates) -> DataFrame:
    """Count each bill's dated candidates, in total and at sites that handle its commodity."""
    dated_count = count("date_depart")
    departures = candidates.departures()
    departure_commodities = departures.join(candidates.handled(), "poi_depart")
    per_pool = departures.groupBy("pool").agg(dated_count.alias("candidates"))
    per_commodity = departure_commodities.groupBy("pool", "cmdty").agg(
        dated_count.alias("capable_candidates")
    )

    bill_cols = ["file", "imo", "bill_date", "grade", "cmdty"]
    count_cols = ["candidates", "capable_candidates"]
    joined = salted_join(
        candidates.bills.select(*bill_cols, "pool"), per_pool, "pool", "left"
    )
    joined = salted_join(joined, per_commodity, ["pool", "cmdty"], "left")
    return joined.select(*bill_cols, *count_cols).fillna(0, subset=count_cols)


def _ship_pool_key() -> Column:
    return concat(col("imo").cast("string"), lit(" ship"))


def _file_pool_key() -> Column:
    return concat("file", lit(" file"))


def _zero_draught_columns() -> dict[str, Column]:
    return dict.fromkeys(["draught_arrive", "draught_depart"], lit(0).cast(READING))


def _enrich_manual_departures(inputs: Inputs) -> DataFrame:
    sites = inputs.sites.withColumnsRenamed(
        {"poi": "poi_depart", "port": "port_code", "cmdty": "poi_cmdty"}
    )
    return (
        get_manual_departures(inputs.overrides)
        .join(sites, "poi_depart", "left")
        .join(inputs.ports.withColumnRenamed("code", "port_code"), "port_code", "left")
        .withColumns(_zero_draught_columns())
        .select(_file_pool_key().alias("pool"), *DEPARTURE_COLUMNS, "poi_cmdty")
    )
