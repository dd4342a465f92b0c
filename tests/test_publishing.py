"""Test publishing across consecutive runs. Most tests use a prebuilt snapshot instead of inputs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cargolink import Rules, SchemaError, open_outputs, run_export
from cargolink.__main__ import main
from cargolink.publishing.accounting import build_shipment_history
from cargolink.publishing.export import read_sorted_snapshot, write_sorted_snapshot
from cargolink.publishing.job import OUTPUT_TABLES, ExportRun, register_output_views
from cargolink.sources.schemas import AUDIT_COLUMN, SHIPMENTS
from tests.builders import (
    LOOKUPS,
    at,
    make_bill,
    make_fleet,
    make_df,
    make_inputs,
    write_inputs,
)
from tests.comparison import assert_results_equal, collect_rows

FIRST, SECOND = "2025-01-01", "2025-01-02"


def row(file, **fields):
    return {"file": file, "imo": 1, "bill_date": "2024-06-15", "bbls": 1, **fields}


FIRST_SNAPSHOT = [
    *map(
        row, ["unchanged", "revised", "vanishes", "loses its ship", "gains a version"]
    ),
    row("at the edge", bill_date="2020-01-01"),
    row("too old", bill_date="2019-12-31"),
    row("undated", bill_date=None),
    row("gets a ship", imo=None),
    *(row("loses a version"), row("loses a version", bbls=2)),
    row(None),
]
SECOND_SNAPSHOT = [
    *map(row, ["unchanged", "gains a version", "gets a ship", "loses a version"]),
    row("revised", bbls=2),
    row("loses its ship", imo=None),
    row("gains a version", bbls=2),
    row("at the edge", bill_date="2020-01-01"),
    row("too old", bill_date="2019-12-31"),
]


def prepare_export_run(spark, output_dir, rows, run_date, rules=Rules()) -> ExportRun:
    timestamped_rows = [
        {**fields, AUDIT_COLUMN: f"{run_date}T00:00Z"} for fields in rows
    ]
    reconciliation = SimpleNamespace(
        abridged_snapshot=lambda run_time, in_full: make_df(
            spark, SHIPMENTS, timestamped_rows
        ),
        inputs=make_inputs(spark, raw_bills=[(fields["file"],) for fields in rows]),
        rules=rules,
    )
    return ExportRun(reconciliation, open_outputs(spark, str(output_dir)), at(run_date))


def collect_file_dates(df):
    rows = collect_rows(df.select("file", AUDIT_COLUMN))
    return [(file, str(timestamp.date())) for file, timestamp in rows]


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("outputs")
    first_outputs = prepare_export_run(
        spark, output_dir, FIRST_SNAPSHOT, FIRST
    ).execute()
    return (
        first_outputs,
        prepare_export_run(spark, output_dir, SECOND_SNAPSHOT, SECOND).execute(),
    )


def test_initial_run_publishes_only_unique_rows_with_valid_ids_and_dates(two_runs):
    files = [
        "at the edge",
        "gains a version",
        "loses its ship",
        "revised",
        "unchanged",
        "vanishes",
    ]
    assert collect_file_dates(two_runs[0].read("shipments")) == [
        (file, FIRST) for file in files
    ]


def test_incremental_run_updates_only_changed_rows(two_runs):
    assert collect_file_dates(two_runs[1].read("shipments")) == [
        ("at the edge", FIRST),
        ("gets a ship", SECOND),
        ("loses a version", SECOND),
        ("revised", SECOND),
        ("unchanged", FIRST),
    ]


def test_run_writes_only_inserted_shipments(spark, tmp_path, two_runs):
    def collect_inserted_files(outputs):
        latest_layer_df = spark.read.parquet(outputs.paths("shipments")[-1])
        return collect_rows(latest_layer_df.where("imo IS NOT NULL").select("file"))

    assert collect_inserted_files(two_runs[1]) == [
        ("gets a ship",),
        ("loses a version",),
        ("revised",),
    ]
    first_outputs = prepare_export_run(spark, tmp_path, FIRST_SNAPSHOT, FIRST).execute()
    rerun_outputs = prepare_export_run(
        spark, tmp_path, FIRST_SNAPSHOT, SECOND
    ).execute()
    assert collect_inserted_files(rerun_outputs) == []
    assert rerun_outputs.paths("shipments")[0] == first_outputs.paths("shipments")[0]


def test_shipment_history_tracks_validity_period_of_each_version(two_runs):
    history_df = build_shipment_history(two_runs[1]).where(
        "file IN ('revised', 'unchanged', 'vanishes')"
    )
    assert collect_rows(
        history_df.select("file", "bbls", AUDIT_COLUMN, "retired_at")
    ) == [
        ("revised", 1, at(FIRST), at(SECOND)),
        ("revised", 2, at(SECOND), None),
        ("unchanged", 1, at(FIRST), None),
        ("vanishes", 1, at(FIRST), at(SECOND)),
    ]


def test_catalog_views_match_registered_run(spark, tmp_path, two_runs):
    views = {name: f"named_{name}" for name in OUTPUT_TABLES}
    for outputs in (open_outputs(spark, str(tmp_path)), *two_runs):
        register_output_views(outputs, views)
        for name, view in views.items():
            assert_results_equal(
                spark.newSession().sql(f"SELECT * FROM {view}"), outputs.read(name)
            )


def test_run_overwrites_alerts_and_appends_to_quarantine(two_runs):
    alerts = [
        collect_rows(outputs.read("vessel_alerts").select("file"))
        for outputs in two_runs
    ]
    assert alerts == [[("gets a ship",)], [("loses its ship",)]]
    assert collect_file_dates(two_runs[1].read("quarantine")) == [
        ("too old", FIRST),
        ("too old", SECOND),
    ]


def test_row_is_quarantined_once_when_repeat_quarantine_is_disabled(spark, tmp_path):
    rules = Rules(repeat_quarantine=False)
    prepare_export_run(spark, tmp_path, FIRST_SNAPSHOT, FIRST, rules).execute()
    outputs = prepare_export_run(
        spark, tmp_path, SECOND_SNAPSHOT, SECOND, rules
    ).execute()
    assert collect_file_dates(outputs.read("quarantine")) == [("too old", FIRST)]


def test_empty_snapshot_clears_shipments_and_alerts(spark, tmp_path):
    prepare_export_run(spark, tmp_path, FIRST_SNAPSHOT, FIRST).execute()
    outputs = prepare_export_run(spark, tmp_path, [], SECOND).execute()
    row_counts = {name: outputs.read(name).count() for name in OUTPUT_TABLES}
    assert row_counts == {"shipments": 0, "vessel_alerts": 0, "quarantine": 1}


def test_run_is_atomic_and_retryable_after_any_write_failure(spark, tmp_path, two_runs):
    def fail_write():
        raise OSError("disk full")

    prepare_export_run(spark, tmp_path, FIRST_SNAPSHOT, FIRST).execute()
    for step in (
        "write_shipments",
        "write_deletions",
        "write_alerts",
        "write_quarantine",
    ):
        run = prepare_export_run(spark, tmp_path, SECOND_SNAPSHOT, SECOND)
        setattr(run, step, fail_write)
        with pytest.raises(OSError, match="disk full"):
            run.execute()
        for name in OUTPUT_TABLES:
            assert_results_equal(
                open_outputs(spark, str(tmp_path)).read(name), two_runs[0].read(name)
            )
    retry_outputs = prepare_export_run(
        spark, tmp_path, SECOND_SNAPSHOT, SECOND
    ).execute()
    for name in OUTPUT_TABLES:
        assert_results_equal(retry_outputs.read(name), two_runs[1].read(name))


def test_invalid_input_schema_fails_before_any_write(spark, tmp_path):
    inputs = make_inputs(spark).replace(
        encounters=make_df(spark, "vessel1 long, vessel2 long", [])
    )
    with pytest.raises(SchemaError, match="encounters.date_start"):
        run_export(spark, inputs, str(tmp_path / "outputs"), at(FIRST))
    assert not (tmp_path / "outputs").exists()


def test_cli_is_idempotent_for_same_run_time(spark, tmp_path, capsys):
    raw_bills = [
        make_bill("good", 1),
        make_bill("too old", 1, "1970-01-01"),
        make_bill("no ship", 9),
        make_bill("twice", 1),
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        {**LOOKUPS, **make_fleet(1), "raw_bills": raw_bills + raw_bills[3:]},
    )
    for _ in range(2):
        main([input_dir, str(tmp_path / "outputs"), "--run-time", FIRST], spark)
        stdout_lines = capsys.readouterr().out.splitlines()
        assert stdout_lines == [
            "shipments: 2 rows",
            "vessel_alerts: 1 rows",
            "quarantine: 1 rows",
        ]


def test_export_overwrites_previous_snapshot_and_is_globally_sorted(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected_order = [
        (None, "b"),
        ("2024-06-02", "a"),
        *[("2024-06-02", None)] * 30,
        ("2024-06-01", "a"),
    ]
    rows = [
        row(file, bill_date=day, bbls=n)
        for n, (day, file) in enumerate(reversed(expected_order))
    ]
    write_sorted_snapshot(
        make_df(session, SHIPMENTS, [row("earlier export")]), str(tmp_path)
    )
    snapshot_dir = write_sorted_snapshot(
        make_df(session, SHIPMENTS, rows), str(tmp_path)
    )

    parts = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(snapshot_dir).glob("*.parquet"))
    ]
    assert len(parts) > 2
    actual_order = [
        (r["bill_date"] and str(r["bill_date"]), r["file"])
        for part in parts
        for r in part
    ]
    assert actual_order == expected_order
    positions_df = read_sorted_snapshot(session, str(tmp_path)).select("sort_position")
    assert collect_rows(positions_df) == [(1,), (2,), *[(3,)] * 30, (33,)]


def test_export_rejects_too_many_partitions_to_sort_by_filename(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100001")
    with pytest.raises(ValueError, match="at most 100000"):
        write_sorted_snapshot(make_df(session, SHIPMENTS, []), str(tmp_path))
