"""Shuffle volume tests on unskewed inputs: each step should shuffle only a few rows per bill."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, expr, lit, sha2

from cargolink import Inputs, Reconciliation
from cargolink.fleet.tracks import flag_overlapping_stays
from cargolink.functions.text import pack_text_columns, unpack_text_columns
from cargolink.operators import joins
from cargolink.operators.sieve import sparse_distinct
from cargolink.plans.matching import MatchCascade
from cargolink.plans.movements import foreign_arrivals
from cargolink.plans.ships import current_ship_names, with_imo_from_name
from cargolink.plans.voyages import ARRIVAL_KEY, DEPARTURE_KEY, SnapshotParts
from cargolink.publishing import accounting, delta
from cargolink.publishing.job import ExportRun, open_outputs, build_run_snapshot
from cargolink.reports.discharges import allocate_discharges
from cargolink.sources.scratch import stage
from cargolink.sources.tables import Table, TableSet
from tests.builders import (
    LOOKUPS,
    PLACES,
    at,
    make_bill,
    make_port_call,
    make_fleet,
    make_df,
    write_inputs,
)
from tests.observation import get_physical_plan, recorded_tasks, recorded_writes

SHIPS, VOYAGES = 200, 10
NUM_BILLS = SHIPS * VOYAGES
RUN_TIME = at("2025-01-01")


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def run(session, tmp_path_factory):
    """Build a run with one voyage and one bill per ship every 30 days."""
    start_times = [at("2024-01-01") + timedelta(days=30 * n) for n in range(VOYAGES)]
    voyages = [(ship, start) for ship in range(1, SHIPS + 1) for start in start_times]
    calls = [make_port_call(ship, 1, start) for ship, start in voyages]
    calls += [
        make_port_call(ship, 9, start + timedelta(days=9), rise=-1)
        for ship, start in voyages
    ]
    raw_bills = [
        make_bill(f"{n}", ship, str(start.date()))
        for n, (ship, start) in enumerate(voyages)
    ]
    tables = {
        **PLACES,
        **LOOKUPS,
        **make_fleet(SHIPS),
        "port_calls": calls,
        "raw_bills": raw_bills,
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("ordinary"), tables)
    return Reconciliation.from_folder(session, input_dir).prepare(
        "bills", "departures", "arrivals"
    )


@pytest.fixture(scope="module")
def snapshot(run):
    return build_run_snapshot(run, RUN_TIME)


@contextmanager
def shuffling_under(session, rows_per_bill):
    with recorded_tasks(session) as tasks:
        yield
    assert 0 < sum(task.shuffled for task in tasks) / NUM_BILLS < rows_per_bill


def test_voyage_tracing_has_bounded_shuffle_volume(session, run):
    with shuffling_under(session, 16):
        snapshot_df = build_run_snapshot(run.of_bills(run.bills), RUN_TIME)
    assert snapshot_df.where("poi_depart = 1 AND poi_arrive = 9").count() == NUM_BILLS


def test_refresh_shuffles_unchanged_shipments_only_for_comparison(
    session, run, snapshot, tmp_path
):
    initial_outputs = ExportRun(
        run, open_outputs(session, str(tmp_path)), RUN_TIME, snapshot
    ).execute()
    updated_df = snapshot.withColumn("bbls", expr("if(file = '7', 1, bbls)"))
    with shuffling_under(session, 2.5):
        refreshed_outputs = ExportRun(
            run, initial_outputs, at("2025-01-02"), updated_df
        ).execute()
        total_barrels = (
            refreshed_outputs.read("shipments").agg(F.sum("bbls")).first()[0]
        )
    assert total_barrels == 750 * (NUM_BILLS - 1) + 1


def test_overlapping_stays_are_flagged_in_one_pass(session, run):
    with shuffling_under(session, 3):
        assert (
            flag_overlapping_stays(run.inputs.port_calls).where("NOT clashes").count()
            == 2 * NUM_BILLS
        )


@pytest.fixture(scope="module")
def wide(snapshot):
    """Return shipments with synthetic 1,024-character descriptions, and a copy with one row updated."""
    description = concat(*(sha2(concat("file", lit(f"/{n}")), 512) for n in range(8)))
    stored_df = snapshot.withColumn("description", description)
    return stored_df, stored_df.withColumn("bbls", expr("if(file = '7', 1, bbls)"))


def build_snapshot_parts(run, shipments_df):
    column_groups = run.bills.columns, ["file", *DEPARTURE_KEY], ["file", *ARRIVAL_KEY]
    return SnapshotParts(*map(shipments_df.select, column_groups))


@contextmanager
def leaving_descriptions_in_place(session):
    with recorded_tasks(session) as tasks:
        yield
    assert 0 < sum(task.shuffled_bytes for task in tasks) / NUM_BILLS < 512


def test_get_retained_shipments_avoids_shuffling_full_rows(session, run, wide):
    stored_df, updated_df = wide
    with leaving_descriptions_in_place(session):
        assert (
            delta.get_retained_shipments(
                stored_df, build_snapshot_parts(run, updated_df)
            ).count()
            == NUM_BILLS - 1
        )


def test_retiring_one_shipment_avoids_shuffling_full_unchanged_rows(session, run, wide):
    stored_df, updated_df = wide
    with leaving_descriptions_in_place(session):
        retired_rows = delta.get_retired_shipments(
            stored_df, build_snapshot_parts(run, updated_df)
        ).collect()
    assert [row.file for row in retired_rows] == ["7"]


def test_updating_one_shipment_avoids_shuffling_full_unchanged_rows(session, wide):
    stored_df, updated_df = wide
    with leaving_descriptions_in_place(session):
        changed_rows = delta.get_changed_shipments(
            updated_df, delta.find_changed_files(stored_df, updated_df)
        ).collect()
    assert [(row.file, row.bbls) for row in changed_rows] == [("7", 1)]


def test_large_key_lookup_shuffles_only_matching_history(session, tmp_path):
    history_df = session.range(20 * NUM_BILLS)
    tables = {"log": Table(history_df.schema, lookup=("id",))}
    transaction = TableSet(session, str(tmp_path), tables).begin()
    transaction.append("log", history_df)
    table_set = transaction.commit("history")
    with shuffling_under(session, 6):
        assert table_set.read("log", only=session.range(NUM_BILLS)).count() == NUM_BILLS


def test_city_matches_skip_fallback_tiers(session, run):
    candidates = run.candidates()
    candidates = replace(candidates, classified=stage(candidates.classified))
    with shuffling_under(session, 45):
        assert (
            MatchCascade(candidates).matches().where("tier = 'city'").count()
            == NUM_BILLS
        )


def test_discharge_allocation_has_bounded_shuffle_volume(session, run, snapshot):
    discharges_df = run.arrivals.selectExpr(
        "imo",
        "poi_arrive AS poi_discharge",
        "date_arrive AS date_discharge",
        "1 AS draught_fall",
    )
    with shuffling_under(session, 16):
        allocated_df = allocate_discharges(snapshot, discharges_df, run.departures)
        assert (
            allocated_df.where("poi_discharge = 9 AND cargo_share = 1").count()
            == NUM_BILLS
        )


def test_pack_and_unpack_text_columns_round_trip(session):
    rows = list(product([None, "", "|", "~", "~p", "~t|~", " é||"], repeat=3))
    df = make_df(session, "a string, b string, c string", rows)
    unpacked_df = df.select(
        unpack_text_columns(pack_text_columns(df.columns), df.columns)
    )
    assert [tuple(row) for row in unpacked_df.collect()] == rows


def test_single_bill_files_and_movements_are_shuffled_by_ship_once(session, run):
    with shuffling_under(session, 4.5):
        snapshot_df = build_run_snapshot(run.of_bills(run.bills), RUN_TIME)
    assert snapshot_df.where("poi_depart = 1 AND poi_arrive = 9").count() == NUM_BILLS


def test_change_feed_avoids_shuffling_full_unchanged_rows(session, wide):
    with leaving_descriptions_in_place(session):
        change_feed = accounting.build_change_feed(*wide).collect()
    assert [tuple(row) for row in change_feed] == [("7", "update", "bbls", -749)]


def test_selecting_large_delta_shuffles_only_file_keys(session, wide):
    stored_df, _ = wide
    changed_files_df = stored_df.select("file").where("file != '7'")
    with leaving_descriptions_in_place(session):
        changed_rows = delta.get_changed_shipments(
            stored_df, changed_files_df
        ).collect()
    assert sorted(int(row.file) for row in changed_rows) == [
        n for n in range(NUM_BILLS) if n != 7
    ]


@pytest.fixture(scope="module")
def sparing(spark):
    """Create a session with broadcasts enabled but an auto-broadcast threshold too low for any table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.mark.parametrize("fits", [True, False])
def test_bills_are_shuffled_only_when_name_lookup_exceeds_broadcast_limit(
    sparing, run, monkeypatch, fits
):
    if not fits:
        monkeypatch.setattr(joins, "REGISTER_BYTES", 100)
    names_df = stage(current_ship_names(run.inputs.filings), sparing)
    raw_bills_df = stage(
        run.inputs.raw_bills.withColumn("manual_imo", lit(None).cast("long")), sparing
    )
    with recorded_tasks(sparing) as tasks:
        resolved_rows = with_imo_from_name(raw_bills_df, names_df).collect()
    assert [row.vessel == f"ship {row.imo}" for row in resolved_rows] == [
        True
    ] * NUM_BILLS
    assert (sum(task.shuffled for task in tasks) < NUM_BILLS) == fits


def test_port_calls_are_not_shuffled_for_vessel_join(sparing, run):
    inputs = Inputs(sparing, lambda name: stage(getattr(run.inputs, name), sparing))
    arrivals_df = foreign_arrivals(inputs)
    assert "SortMergeJoin [vessel" not in get_physical_plan(arrivals_df)
    assert arrivals_df.where("imo IS NOT NULL").count() == NUM_BILLS


def test_normalized_bills_are_written_once(run):
    raw_bills_df = run.inputs.raw_bills
    inputs = run.inputs.replace(
        raw_bills=raw_bills_df.union(raw_bills_df.where("file = '7'"))
    )
    with recorded_writes() as writes:
        assert Reconciliation(inputs).bills.count() == NUM_BILLS
    assert sum(write.rows >= NUM_BILLS for write in writes) == 1


def test_filings_are_scanned_and_aggregated_once(session, run):
    filings_df = stage(run.inputs.filings.crossJoin(session.range(50)).drop("id"))
    with recorded_tasks(session) as tasks:
        assert current_ship_names(filings_df).count() == SHIPS
    assert sum(task.scanned for task in tasks) < 1.5 * 50 * SHIPS


def test_sparse_distinct_shuffles_few_bytes_per_row(session):
    df = session.range(100_000)
    with recorded_tasks(session) as tasks:
        assert sparse_distinct(df.union(session.range(3))).count() == 100_000
    assert 0 < sum(task.shuffled_bytes for task in tasks) / 100_000 < 10


def test_excluding_changed_shipments_shuffles_only_file_keys(session, wide):
    stored_df, _ = wide
    changed_files_df = stored_df.select("file").where("file != '7'")
    with leaving_descriptions_in_place(session):
        unchanged_rows = delta.get_unchanged_shipments(
            stored_df, changed_files_df
        ).collect()
    assert [row.file for row in unchanged_rows] == ["7"]


def test_filtering_candidates_by_file_avoids_shuffling_bills(session, run, wide):
    stored_df, _ = wide
    candidates = replace(run.candidates(), classified=stored_df)
    with leaving_descriptions_in_place(session):
        filtered_rows = candidates.of_files(
            stored_df.where("file != '7'")
        ).classified.collect()
    assert sorted(int(row.file) for row in filtered_rows) == [
        n for n in range(NUM_BILLS) if n != 7
    ]


def test_departure_pool_assignment_avoids_shuffling_bills(sparing, run):
    candidates = run.candidates()
    candidates = replace(candidates, classified=stage(candidates.classified, sparing))
    with shuffling_under(sparing, 0.5):
        bill_rows = candidates.bills.collect()
    assert [row.pool == f"{row.imo} ship" for row in bill_rows] == [True] * NUM_BILLS


def test_unmatched_report_does_not_reaggregate_city_matches(session, run):
    candidates = run.candidates()
    bill_date_expr = expr("if(file = '7', DATE '2026-01-01', bill_date)")
    classified_df = stage(candidates.classified.withColumn("bill_date", bill_date_expr))
    inputs = run.inputs.replace(sites=broadcast(run.inputs.sites))
    cascade = MatchCascade(replace(candidates, classified=classified_df, inputs=inputs))
    with shuffling_under(session, 1):
        assert [row.file for row in cascade.unmatched().collect()] == ["7"]
