"""Streaming jobs for port calls and encounters."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from cargolink.operators.joins import delete_where, salted_join, null_safe_anti_join
from cargolink.operators.temporal import asof_forward_join
from cargolink.plans import movements
from cargolink.plans.voyages import ARRIVAL_KEY, DEPARTURE_KEY
from cargolink.session import run_concurrently
from cargolink.sources.schemas import (
    DATE,
    INPUT_SCHEMAS,
    TIMESTAMP,
    VOYAGE,
    LONG,
    schema,
)
from cargolink.sources.scratch import stage
from cargolink.sources.tables import Change, Table, TableSet
from cargolink.streaming.job import StreamJob

CALLS_SCHEMA = INPUT_SCHEMAS["port_calls"]
VOYAGE_KEY = ("imo", *DEPARTURE_KEY)
DAY_KEY = ("port_code", "depart_day")


class ConfirmedLightering(StreamJob):
    """Appends each call at a watched zone once an encounter confirms it; either may arrive first.

    Start it with the port call and encounter streams. A stream-stream join would pair every call
    of a ship with each of its encounters, so both are stored instead, and each batch re-evaluates
    the unconfirmed calls of the ships in that batch.
    """

    tables = {
        "confirmed_calls": Table(CALLS_SCHEMA, lookup=("vessel",)),
        "watched_calls": Table(CALLS_SCHEMA, lookup=("vessel",)),
        "meetings": Table(
            schema(vessel=LONG, date_start=TIMESTAMP), lookup=("vessel",)
        ),
    }

    def transform(self, calls: DataFrame, encounters: DataFrame) -> DataFrame:
        zones = movements.watched_zones(self.inputs.sites, self.rules)
        watched_calls = calls.where(col("poi").isin(zones))
        return watched_calls.unionByName(encounters.dropna(), allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        is_call = isnotnull("poi")
        calls = batch_df.where(is_call).select(CALLS_SCHEMA.names).distinct()
        new_encounters = stage(
            movements.get_transfer_encounters(
                self.inputs.replace(encounters=batch_df.where(~is_call))
            )
        )
        affected_ships = calls.select("vessel").union(new_encounters.select("vessel"))
        unconfirmed_calls = null_safe_anti_join(
            snapshot.read("watched_calls", only=affected_ships)
            .unionByName(calls)
            .distinct(),
            snapshot.read("confirmed_calls", only=affected_ships),
            CALLS_SCHEMA.names,
        )
        # Stored encounters were already checked against stored calls, so only new calls need them.
        window_start = F.min(col("date_arrive") - lit(self.rules.encounter_margin))
        cutoffs = calls.groupBy("vessel").agg(window_start.alias("since"))
        existing_encounters = snapshot.read("meetings", only=calls.select("vessel"))
        encounters = _filter_history_since(
            existing_encounters, "date_start", cutoffs
        ).unionByName(new_encounters)
        confirmed_calls = movements.filter_confirmed_calls(
            stage(unconfirmed_calls), encounters, self.rules
        )
        run_concurrently(
            snapshot.spark,
            lambda: change.append("confirmed_calls", confirmed_calls),
            lambda: change.append("watched_calls", calls),
            lambda: change.append("meetings", new_encounters),
        )


class DailyDepartures(StreamJob):
    """Counts distinct loading departures per customs port and day."""

    tables = {
        "daily_departures": Table(
            schema(
                port_code=LONG, depart_day=DATE, departures=LONG, last_depart=TIMESTAMP
            ),
            key=DAY_KEY,
            lookup=("depart_day",),
        ),
        "counted": Table(
            schema(
                port_code=LONG,
                depart_day=DATE,
                vessel=LONG,
                poi_depart=LONG,
                date_depart=TIMESTAMP,
            ),
            lookup=("depart_day",),
        ),
    }

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        dedup_key = self.tables["counted"].schema.names
        departures = movements.loading_departures(
            self.inputs.replace(port_calls=batch_df), self.rules
        )
        with_day_df = departures.withColumn(
            "depart_day", col("date_depart").cast("date")
        )
        deduped_df = stage(with_day_df.select(dedup_key).dropna().distinct())
        new_departures = stage(
            deduped_df.join(
                snapshot.read("counted", only=deduped_df), dedup_key, "left_anti"
            )
        )
        increments = new_departures.select(
            *DAY_KEY,
            lit(1).alias("departures"),
            col("date_depart").alias("last_depart"),
        )
        daily_totals = (
            snapshot.read("daily_departures", only=increments.select(*DAY_KEY))
            .unionByName(increments)
            .groupBy(*DAY_KEY)
            .agg(
                F.sum("departures").alias("departures"),
                F.max("last_depart").alias("last_depart"),
            )
        )
        change.upsert("daily_departures", daily_totals)
        change.append("counted", new_departures)


class VoyageArrivals(StreamJob):
    """Builds voyages by matching each loading departure to the ship's next foreign arrival.

    A late-arriving call may add a past voyage or replace a matched arrival with an earlier one.
    Each batch therefore recomputes the voyages that had not ended before their ship's earliest
    event in the batch, and upserts those that changed.
    """

    tables = {
        "voyages": Table(
            StructType([*schema(imo=LONG), *VOYAGE]), VOYAGE_KEY, lookup=("imo",)
        ),
        "arrivals": Table(
            schema(imo=LONG, poi_arrive=LONG, date_arrive=TIMESTAMP), lookup=("imo",)
        ),
    }

    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        inputs = self.inputs.replace(port_calls=batch_df)

        def stage_events(
            extract_events: Callable[..., DataFrame], columns: list[str]
        ) -> DataFrame:
            return stage(
                extract_events(inputs, self.rules).select("imo", *columns).dropna()
            )

        departures, arrivals = run_concurrently(
            snapshot.spark,
            lambda: stage_events(movements.loading_departures, DEPARTURE_KEY),
            lambda: stage_events(movements.foreign_arrivals, ARRIVAL_KEY),
        )
        events = departures.select("imo", "date_depart").union(
            arrivals.select("imo", "date_arrive")
        )
        cutoffs = events.groupBy("imo").agg(F.min("date_depart").alias("since"))
        candidate_arrivals = (
            _filter_history_since(
                snapshot.read("arrivals", only=events.select("imo")),
                "date_arrive",
                cutoffs,
            )
            .unionByName(arrivals)
            .groupBy("imo", "date_arrive")
            .agg(F.min("poi_arrive").alias("poi_arrive"))
        )
        existing_voyages = snapshot.read("voyages", only=events.select("imo"))
        affected_voyages, staged_arrivals = run_concurrently(
            snapshot.spark,
            lambda: stage(
                _filter_history_since(existing_voyages, "date_arrive", cutoffs)
            ),
            lambda: stage(candidate_arrivals),
        )
        voyage_keys = affected_voyages.select(*VOYAGE_KEY).union(departures).distinct()
        voyages = asof_forward_join(
            voyage_keys, staged_arrivals, ["imo"], "date_depart", "date_arrive"
        )
        change.upsert(
            "voyages",
            null_safe_anti_join(voyages, affected_voyages, affected_voyages.columns),
        )
        change.append("arrivals", arrivals)


def _filter_history_since(
    history: DataFrame, time_column: str, cutoffs: DataFrame
) -> DataFrame:
    """Keep rows for the ships in ``cutoffs``, unless ``time_column`` precedes the ship's cutoff."""
    joined_df = salted_join(history, cutoffs, cutoffs.columns[0])
    return delete_where(joined_df, col(time_column) < col("since")).select(
        history.columns
    )
