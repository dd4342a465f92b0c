"""Match bills to departures by location, using nearest-in-time searches and a tiered cascade.

This is a cross-check on the date-window match in ``voyages``; it doesn't feed the shipments.

Every search returns each file's nearest candidates in time, with the gap in days as
``time_diff``. There is no time limit, and ties and duplicates are kept. A search's match criteria
become part of the join key. Searches run on the bills' narrow, deduplicated search keys: at most
one per file, ship, day, location and commodity class. The full bills are joined back last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from cargolink.functions.time import gap_ticks
from cargolink.operators.groups import detect_hot_keys, find_duplicate_keys
from cargolink.operators.joins import salted_join
from cargolink.operators.sieve import split_by_bloom_filter, sparse_join
from cargolink.operators.temporal import join_at_gap, with_nearest_gap
from cargolink.plans.candidates import CANDIDATE_COLUMNS, Candidates
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.scratch import stage, stage_compact

MATCH_COLUMNS = [*CANDIDATE_COLUMNS, "loadunl", "time_diff"]
TIERS = ("city", "port", "state")

# Note added to an unmatched bill that has a departure elsewhere within this many days.
CLOSER_NOTE = "Smaller Diff"
CLOSER_NOTE_DAYS = 7

_DECLARED_LOCATION_COLUMNS = ("ld_city_decl", "ld_country_decl", "port_custom")
_ACTUAL_LOCATION_COLUMNS = ("lo_city_code", "lo_country_code", "port_code")
_SEARCH_KEY = ["file", "imo", "bill_date", "cmdty", *_DECLARED_LOCATION_COLUMNS]


def nearest_by_city(candidates: Candidates) -> DataFrame:
    """Return the nearest departures from a commodity-compatible site in the declared city.

    Unlike the other searches, this one computes a minimum gap per ship in a file, and emits a
    pair once for every such gap that it equals, regardless of which ship the gap belongs to.
    """
    return _match_nearest_by_tier(candidates, "city").select(MATCH_COLUMNS)


def match_nearest_by_port(candidates: Candidates) -> DataFrame:
    """Return the nearest departures from a compatible site at the declared customs port."""
    return _match_nearest_by_tier(candidates, "port").select(MATCH_COLUMNS)


def match_nearest_by_state(candidates: Candidates) -> DataFrame:
    """Return the nearest departures from a compatible site in the declared customs port's state."""
    state_cols = (
        col("place").alias(name) for name in ("bill_port_state", "port_state")
    )
    return _match_nearest_by_tier(candidates, "state").select(
        *MATCH_COLUMNS, *state_cols
    )


def match_nearest_anywhere(candidates: Candidates) -> DataFrame:
    """Return the nearest departures, regardless of location or commodity."""
    search_keys = _build_search_keys(candidates).withColumn("tier", lit("anywhere"))
    departures = sparse_join(
        candidates.anywhere(), search_keys.select("pool").distinct(), "pool"
    )
    matches = _join_bills(
        _find_nearest_matches(search_keys, stage(departures), ["pool"]), candidates
    )
    return matches.select(*CANDIDATE_COLUMNS, "poi_cmdty", "time_diff")


class MatchCascade:
    """Matches the target commodities by declared city, falling back to port and then state.

    A file falls back only if its city match exceeds the day limit; a file with no city match is
    excluded from every tier. The city search runs on files with a target-commodity bill, then the
    port and state searches run together on the few files that fall back.
    """

    def __init__(self, candidates: Candidates, rules: Rules = DEFAULT_RULES):
        self._candidates = candidates
        self._wanted = candidates.classified.where(_wanted(rules))
        is_city_match = _in_tier("city") & _wanted(rules)
        self._far = is_city_match & ~_within_days(rules.city_days)
        self._good = {
            "city": is_city_match & _within_days(rules.city_days),
            "port": _in_tier("port") & _wanted(rules) & _within_days(rules.port_days),
            "state": _in_tier("state") & _within_days(rules.state_days),
        }
        search_keys = _build_search_keys(candidates.of_files(self._wanted))
        matches = stage_compact(_search_tiers(candidates, search_keys, TIERS[:1]))
        fallback_files = matches.where(self._far).select("file").distinct()
        fallback_keys = stage(
            sparse_join(search_keys, fallback_files, "file", "left_semi")
        )
        matches, city_only = split_by_bloom_filter(matches, fallback_files, ["file"])
        matches = matches.unionByName(
            stage(_search_tiers(candidates, fallback_keys, TIERS[1:]))
        )
        file_stats = matches.groupBy("file").agg(
            F.sum(when(self._far, col("bills") * col("repeats"))).alias("far_rows"),
            *(
                bool_or(cond).alias(f"good_by_{tier}")
                for tier, cond in self._good.items()
            ),
        )
        self._hits = salted_join(matches, file_stats, "file").unionByName(
            city_only, allowMissingColumns=True
        )

    def files(self) -> DataFrame:
        """Return each distinct ``file`` that has a bill for a target commodity."""
        return self._wanted.select("file").dropna().distinct()

    def matches(self) -> DataFrame:
        """Return the accepted matches with their ``tier``.

        A state match is emitted once per city match that exceeds the day limit.
        """
        repeat_count = (
            when(self._good["city"], col("repeats"))
            .when(self._good["port"] & isnotnull("far_rows"), col("repeats"))
            .when(self._good["state"] & ~col("good_by_port"), col("far_rows"))
        )
        accepted = self._hits.withColumn("repeats", repeat_count).where(
            isnotnull("repeats")
        )
        return _join_bills(accepted, self._candidates).select(*MATCH_COLUMNS, "tier")

    def unmatched(self) -> DataFrame:
        """Return the city matches that no tier accepts, largest time gap first.

        Each is joined to its file's nearest departures from any location.
        """
        rejected = self._hits.where(
            self._far & ~greatest(*(f"good_by_{t}" for t in TIERS))
        )
        alternatives = match_nearest_anywhere(
            self._candidates.of_files(rejected)
        ).select(
            "file",
            col("time_diff").alias("new_time_diff"),
            col("poi_depart").alias("new_matched_poi"),
            when(_within_days(CLOSER_NOTE_DAYS), CLOSER_NOTE).alias("notes"),
        )
        report = salted_join(
            _join_bills(rejected, self._candidates), alternatives, "file"
        )
        return report.select(*MATCH_COLUMNS, *alternatives.columns[1:]).orderBy(
            F.abs("time_diff").desc(), "file"
        )


def find_missed_port_matches(
    candidates: Candidates, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid customs-port matches the cascade skips because their file has no city match."""
    matches = stage(
        _search_tiers(candidates, _build_search_keys(candidates), ["city", "port"])
    )
    port_matches = matches.where(
        _in_tier("port") & _wanted(rules) & _within_days(rules.port_days)
    )
    city_matched_files = matches.where(_in_tier("city")).select("file").distinct()
    missed = salted_join(port_matches, city_matched_files, "file", "left_anti").select(
        "file",
        "imo",
        "bill_date",
        "cmdty",
        "ld_city_decl",
        "port_custom",
        "poi_depart",
        "lo_city_code",
        "date_depart",
        "time_diff",
    )
    return missed.distinct()


def _match_nearest_by_tier(candidates: Candidates, tier: str) -> DataFrame:
    return _join_bills(
        _search_tiers(candidates, _build_search_keys(candidates), [tier]), candidates
    )


def _build_search_keys(candidates: Candidates) -> DataFrame:
    """Return the matchable bills' distinct search keys, with their ``pool`` and ``bills`` count."""
    bill_keys = candidates.classified.dropna(subset=["file", "bill_date"])
    bill_keys = bill_keys.select(_SEARCH_KEY)
    # Only bills in the same file can share a search key, and most files have a single bill.
    multi_bill, single_bill = split_by_bloom_filter(
        bill_keys, stage(find_duplicate_keys(bill_keys, "file")), ["file"]
    )
    key_counts = multi_bill.groupBy(_SEARCH_KEY).agg(count("*").alias("bills"))
    return stage_compact(
        candidates.pooled(
            key_counts.unionByName(single_bill.withColumn("bills", lit(1)))
        )
    )


def _search_tiers(
    candidates: Candidates, search_keys: DataFrame, tiers: Sequence[str]
) -> DataFrame:
    """Match search keys to departures from compatible sites at their ``place`` in each ``tier``."""
    states = candidates.inputs.ports.groupBy("code").agg(
        collect_list("state").alias("states")
    )

    def explode_places(
        df: DataFrame, city_col: str, country_col: str, port_col: str
    ) -> DataFrame:
        has_city = isnotnull(city_col) & isnotnull(country_col)
        places = (
            when(
                _in_tier("city") & has_city,
                array(to_json(array(city_col, country_col))),
            )
            .when(
                _in_tier("port") & isnotnull(port_col),
                array(col(port_col).cast("string")),
            )
            .when(_in_tier("state"), col("states"))
        )
        return (
            df.join(states.toDF(port_col, "states"), port_col, "left")
            .withColumn("tier", explode(lit(list(tiers))))
            .withColumn("place", explode(places))
            .drop("states")
        )

    join_keys = ["pool", "tier", "place"]
    search_keys = explode_places(search_keys, *_DECLARED_LOCATION_COLUMNS)
    # Most departures are from locations that none of the ship's bills declare; drop them once here.
    relevant_departures = sparse_join(
        explode_places(candidates.departures(), *_ACTUAL_LOCATION_COLUMNS),
        stage(search_keys.select(*join_keys, "cmdty").distinct()),
        join_keys,
    )
    compatible = stage(
        relevant_departures.join(candidates.handled(), ["poi_depart", "cmdty"])
    )
    return _find_nearest_matches(search_keys, compatible, [*join_keys, "cmdty"])


def _find_nearest_matches(
    search_keys: DataFrame, departures: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the pairs that match on ``join_keys`` at a minimum gap for their file and tier.

    ``repeats`` counts the minimum gaps that a pair equals. Each search key intersects those gaps
    with its departures' gaps by probing from the smaller side, since a placeholder file has many
    minimum gaps and a high-traffic ship has many departures.
    """
    group_keys = ["file", "tier"]
    is_hot_key = detect_hot_keys(join_keys, search_keys, departures)
    with_gaps = with_nearest_gap(
        search_keys, departures, join_keys, "bill_date", "date_depart", is_hot_key
    )
    matched = with_gaps.where(isnotnull("gap")).withColumnRenamed("gap", "own_gap")
    sparse_lanes = stage(_find_sparse_lanes(search_keys, departures, join_keys))
    probes = stage_compact(
        sparse_join(
            matched,
            sparse_lanes.withColumn("quiet", lit(True)),
            sparse_lanes.columns,
            "left",
        )
    )
    min_gaps = stage(
        probes.groupBy(*group_keys, when(_in_tier("city"), col("imo")))
        .agg(F.min("own_gap").alias("gap"))
        .groupBy(*group_keys, "gap")
        .agg(count("*").alias("repeats"))
    )
    sparse_probes = probes.where("quiet")
    departure_gaps = salted_join(
        sparse_probes,
        split_by_bloom_filter(departures, sparse_probes, join_keys).likely,
        join_keys,
    ).select(
        *probes.columns,
        F.abs(gap_ticks(col("date_depart"), col("bill_date"))).alias("gap"),
    )
    target_gaps = salted_join(
        probes.where(isnull("quiet")), min_gaps, group_keys
    ).unionByName(
        salted_join(departure_gaps.distinct(), min_gaps, [*group_keys, "gap"])
    )
    feasible_gaps = target_gaps.where(col("own_gap") <= col("gap")).drop(
        "own_gap", "quiet"
    )
    return join_at_gap(
        feasible_gaps, departures, join_keys, "bill_date", "date_depart"
    ).drop("pool")


def _find_sparse_lanes(
    search_keys: DataFrame, departures: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return each ``file`` with its lanes that have fewer departures than the file has ships.

    A lane is one combination of ``join_keys`` values. Only the city tier has a minimum gap per
    ship; the other tiers have one per file.
    """
    city_keys = search_keys.where(_in_tier("city"))
    ship_counts = city_keys.groupBy("file").agg(count_distinct("imo").alias("ships"))
    lanes = salted_join(
        city_keys.select("file", *join_keys),
        ship_counts.where(col("ships") > 1),
        "file",
    )
    lanes = stage(lanes.distinct())
    departure_counts = (
        split_by_bloom_filter(departures, lanes, join_keys)
        .likely.groupBy(join_keys)
        .agg(count("*").alias("sailings"))
    )
    lane_counts = salted_join(lanes, departure_counts, join_keys)
    return lane_counts.where(col("sailings") < col("ships")).select("file", *join_keys)


def _join_bills(matches: DataFrame, candidates: Candidates) -> DataFrame:
    """Join matches back to their bills on the search key, emitting each row ``repeats`` times."""
    search_key = struct(_SEARCH_KEY).alias("question")
    keyed_matches = stage_compact(
        matches.select(search_key, *matches.drop(*_SEARCH_KEY).columns)
    )
    bills = candidates.classified.select(search_key, "*").drop(*_SEARCH_KEY)
    joined = sparse_join(bills, keyed_matches, "question").select("question.*", "*")
    return joined.withColumn("repeats", explode(sequence(lit(1), "repeats")))


def _in_tier(tier: str) -> Column:
    return col("tier") == tier


def _within_days(days: int) -> Column:
    return F.abs("time_diff") <= days


def _wanted(rules: Rules) -> Column:
    return col("cmdty").isin(*rules.cascade_commodities)
