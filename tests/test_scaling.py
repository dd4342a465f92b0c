"""Data skew tests: work must stay proportional to input size and be distributed across tasks."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from cargolink import Inputs, Reconciliation
from cargolink.plans.matching import nearest_by_city
from cargolink.publishing import accounting
from cargolink.publishing.job import publish
from cargolink.sources.scratch import stage
from cargolink.sources.tables import Table, TableSet
from cargolink.streaming import bills
from tests.builders import (
    LOOKUPS,
    PLACES,
    at,
    make_bill,
    make_port_call,
    make_fleet,
    write_inputs,
)
from tests.comparison import collect_rows
from tests.observation import recorded_tasks, recorded_writes

NUM_SHIPS = 2000
RUN_TIME = at("2025-01-01")


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a run where all ships share a placeholder file, with distinct times; ship 1 is a hot key."""
    offsets = [timedelta(minutes=n) for n in range(NUM_SHIPS + 1)]
    ships = range(1, NUM_SHIPS + 1)
    calls = [make_port_call(n, 1, at("2024-06-15") + offsets[n]) for n in ships]
    calls += [make_port_call(n, 9, at("2024-07-01") + offsets[n]) for n in ships]
    calls += [make_port_call(1, 1, at("2024-01-01") + offset) for offset in offsets]
    raw_bills = (
        [make_bill("N/A", n) for n in ships]
        + [make_bill("N/A", 1, bbls=-n) for n in ships]
        + [make_bill("A", 2)]
    )
    tables = {
        **PLACES,
        **LOOKUPS,
        **make_fleet(NUM_SHIPS),
        "port_calls": calls,
        "raw_bills": raw_bills,
    }
    return Reconciliation.from_folder(
        spark, write_inputs(tmp_path_factory.mktemp("crowded"), tables)
    )


@pytest.fixture
def strict(spark):
    """Create a session with auto-broadcast disabled and AQE thresholds scaled from MB to KB."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return session


def get_max_shuffle_read(tasks):
    return max(task.shuffled for task in tasks)


def test_placeholder_file_is_rejected_and_counted_without_join_fanout(
    crowded, tmp_path
):
    with recorded_writes() as writes:
        outputs = publish(crowded, str(tmp_path), RUN_TIME)
        rejected_df = accounting.find_duplicate_files(crowded.parts())
    assert collect_rows(outputs.read("shipments").select("file")) == [("A",)]
    assert collect_rows(rejected_df.select("file", "row_count")) == [
        ("N/A", 2 * NUM_SHIPS**3)
    ]
    assert max(write.rows for write in writes) < 3 * NUM_SHIPS


def test_hot_ship_key_in_placeholder_file_is_probed_once(strict, crowded):
    candidates = crowded.candidates()
    strict.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    no_broadcast_candidates = replace(
        candidates, classified=stage(candidates.classified, strict)
    )
    with recorded_tasks(strict) as tasks:
        assert nearest_by_city(no_broadcast_candidates).count() == 2 * NUM_SHIPS + 1
    assert sum(task.shuffled for task in tasks) < 100 * NUM_SHIPS


@pytest.mark.parametrize("job_type", [bills.NormalizedBills, bills.UnresolvedShips])
def test_batch_skewed_by_ship_name_is_distributed_across_tasks(
    strict, tmp_path, job_type
):
    raw_bills = [
        make_bill(f"{n}", n % 50 + 2) if n % 3 else make_bill(None, 1)
        for n in range(9000)
    ]
    for n, row in enumerate(raw_bills):
        row.update(
            grade=f"{n}", port=f"{n}", update_time=RUN_TIME - timedelta(seconds=n)
        )
    tables = {
        **LOOKUPS,
        **make_fleet(30),
        "raw_bills": raw_bills,
        "overrides": [("1", "imo", 1)],
    }
    input_dir = write_inputs(tmp_path / "inputs", tables)
    inputs = Inputs.from_folder(strict, input_dir)
    job = job_type(inputs, str(tmp_path / "output"))
    job.prepare()
    with recorded_tasks(strict) as tasks:
        job.commit_batch(inputs.raw_bills.repartition(8), batch_id=0)
    assert 0 < get_max_shuffle_read(tasks) < 3000


def test_keyed_table_read_distributes_null_keys_across_tasks(strict, tmp_path):
    df = strict.range(9000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), "id"
    )
    transaction = TableSet(
        strict, str(tmp_path), {"queue": Table(df.schema, ("key",))}
    ).begin()
    transaction.replace("queue", df)
    transaction = transaction.commit("loaded").begin()
    transaction.delete("queue", df.where("id = 1"))
    table_set = transaction.commit("deleted")
    strict.conf.set("spark.sql.adaptive.enabled", "false")
    with recorded_tasks(strict) as tasks:
        assert table_set.read("queue").count() == 8999
    assert 0 < get_max_shuffle_read(tasks) < 1500


def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path):
    history_df = spark.range(500_000)
    transaction = TableSet(
        spark, str(tmp_path), {"log": Table(history_df.schema, lookup=("id",))}
    ).begin()
    transaction.append("log", history_df)
    table_set = transaction.commit("history")
    with recorded_tasks(spark) as tasks:
        assert collect_rows(table_set.read("log", only=spark.range(7, 9))) == [
            (7,),
            (8,),
        ]
    assert 0 < sum(task.scanned for task in tasks) < 70_000
