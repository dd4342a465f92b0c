"""Streaming job tests that supply one micro-batch at a time and restart the query between batches."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cargolink.sources.schemas import INPUT_SCHEMAS
from cargolink.streaming import bills, movements
from cargolink.streaming.job import read_stream
from tests.builders import (
    LOOKUPS,
    PLACES,
    make_arrow_table,
    at,
    make_bill,
    make_port_call,
    day,
    make_fleet,
    make_inputs,
)
from tests.comparison import collect_rows

ZONE = 104142


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a job's source directories, run it to completion, and return its result."""
    file_ids = count()

    def run_batch(job, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            path = tmp_path / name / f"{next(file_ids)}.parquet"
            pq.write_table(make_arrow_table(INPUT_SCHEMAS[name], rows), path)
        streams = (read_stream(spark, str(tmp_path / name), name) for name in tables)
        job.start(*streams).awaitTermination()
        return job.result()

    return run_batch


def test_bills_are_deduplicated_across_batches(spark, deliver, output):
    job = bills.NormalizedBills(make_inputs(spark, **LOOKUPS, **make_fleet(1)), output)
    deliver(job, raw_bills=[make_bill("A", 1), {}])
    stored_df = deliver(
        job,
        raw_bills=[make_bill("A", 1, grade="DIESEL "), {}, make_bill("A", 1, bbls=75)],
    )
    assert collect_rows(stored_df.select("file", "bbls")) == [
        (None, 0),
        ("A", 75),
        ("A", 750),
    ]


def test_conflicting_version_retracts_published_file(spark, deliver, output):
    calls = [make_port_call(1, 2, "2024-06-16")]
    inputs = make_inputs(spark, **PLACES, **LOOKUPS, **make_fleet(1), port_calls=calls)
    job = bills.PublishedShipments(inputs, output, at("2025-01-01"))
    initial_df = deliver(
        job,
        raw_bills=[make_bill(file, 1) for file in ("absent", "repeated", "revised")],
    )
    assert initial_df.count() == 3
    second_batch = [
        make_bill("repeated", 1),
        make_bill("revised", 1, bbls=1),
        make_bill("new", 1),
    ]
    updated_df = deliver(job, raw_bills=second_batch).select("file", "poi_depart")
    assert collect_rows(updated_df) == [("absent", 2), ("new", 2), ("repeated", 2)]


def test_late_arriving_stale_version_does_not_overwrite_latest(spark, deliver, output):
    def make_bill_version(file, bbls, update_time):
        return make_bill(file, 1, bbls=bbls, update_time=update_time)

    job = bills.LatestBills(make_inputs(spark), output)
    deliver(
        job,
        raw_bills=[
            make_bill_version("A", 2, "2024-02-01"),
            make_bill_version("B", 1, None),
            make_bill(None, 1),
        ],
    )
    late_bills = [
        make_bill_version("A", 1, "2024-01-01"),
        make_bill_version("A", 2, "2024-02-01"),
    ]
    late_bills += [
        make_bill_version("A", 3, "2024-02-01"),
        make_bill_version("B", 2, "2020-01-01"),
    ]
    stored_df = deliver(job, raw_bills=late_bills)
    assert collect_rows(stored_df.select("file", "bbls")) == [
        ("A", 2),
        ("A", 3),
        ("B", 2),
    ]


@pytest.mark.parametrize("failing_step", ["apply", "commit_batch"])
def test_bills_are_counted_exactly_once_on_failure_before_or_after_commit(
    spark, deliver, output, failing_step
):
    inputs = make_inputs(
        spark, **make_fleet(1), overrides=[("fixed", "imo", 1), ("open", "imo", None)]
    )
    raw_bills = [make_bill("known", 1), make_bill("fixed", 7), make_bill("open", 7), {}]
    deliver(bills.UnresolvedShips(inputs, output), raw_bills=raw_bills)

    failing_job = bills.UnresolvedShips(inputs, output)
    original_step = getattr(failing_job, failing_step)

    def fail_after_step(*args):
        original_step(*args)
        raise OSError("power cut")

    setattr(failing_job, failing_step, fail_after_step)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(failing_job, raw_bills=raw_bills)

    counts_df = deliver(bills.UnresolvedShips(inputs, output), raw_bills=raw_bills[:3])
    assert collect_rows(counts_df.select("ship_name", "bills")) == [
        (None, 2),
        ("SHIP 7", 3),
    ]


def test_encounter_confirms_port_call_regardless_of_ingestion_order(
    spark, deliver, output
):
    inputs = make_inputs(
        spark,
        **make_fleet(9),
        tankers=[(9, "Products Tanker")],
        sites=[(ZONE, 10, "Lightering Zone")],
    )
    job = movements.ConfirmedLightering(inputs, output)
    calls = {ship: make_port_call(ship, ZONE, "2024-05-01") for ship in (1, 2, 3, 4)}
    encounters = {ship: (ship, 9, "2024-05-01 00:30") for ship in (1, 2, 3)}
    initial_df = deliver(
        job,
        port_calls=[calls[1], calls[3], calls[4]],
        encounters=[encounters[2], encounters[3]],
    )
    assert collect_rows(initial_df.select("vessel")) == [(3,)]
    updated_df = deliver(
        job, port_calls=[calls[2], calls[3]], encounters=[encounters[1], encounters[3]]
    )
    assert collect_rows(updated_df.select("vessel")) == [(1,), (2,), (3,)]


def test_late_port_call_is_counted_once_on_its_event_date(spark, deliver, output):
    job = movements.DailyDepartures(
        make_inputs(spark, **PLACES, **make_fleet(2)), output
    )
    deliver(
        job,
        port_calls=[
            make_port_call(1, 1, "2024-05-01 18:00"),
            make_port_call(1, 3, "2024-12-01"),
        ],
    )
    duplicate_call = make_port_call(1, 1, "2024-05-01 18:00", rise=2)
    assert collect_rows(
        deliver(
            job, port_calls=[duplicate_call, make_port_call(2, 2, "2024-05-01 06:00")]
        )
    ) == [
        (10, day("2024-05-01"), 2, at("2024-05-01 18:00")),
        (20, day("2024-12-01"), 1, at("2024-12-01")),
    ]


def test_late_port_call_inserts_voyage_or_updates_its_arrival(spark, deliver, output):
    job = movements.VoyageArrivals(
        make_inputs(spark, **PLACES, **make_fleet(3)), output
    )
    departure = "2024-05-01"
    earlier_arrival = "2024-05-10"
    later_arrival = "2024-05-20"
    on_time_calls = [
        make_port_call(1, 1, departure),
        make_port_call(1, 9, later_arrival),
        make_port_call(2, 9, later_arrival),
        make_port_call(3, 1, departure),
    ]
    deliver(job, port_calls=on_time_calls)
    voyages_df = deliver(
        job,
        port_calls=[
            make_port_call(1, 9, earlier_arrival),
            make_port_call(1, 8, earlier_arrival),
            make_port_call(2, 1, departure),
        ],
    )
    assert collect_rows(voyages_df) == [
        (1, 1, at(departure), 8, at(earlier_arrival)),
        (2, 1, at(departure), 9, at(later_arrival)),
        (3, 1, at(departure), None, None),
    ]
