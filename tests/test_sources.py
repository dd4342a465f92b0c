from pathlib import Path
from types import SimpleNamespace

import pytest

from cargolink import SchemaError
from cargolink.sources import tables
from cargolink.sources.extract import load_extract, write_extract
from cargolink.sources.inputs import conform_to_schema
from cargolink.sources.schemas import INPUT_SCHEMAS, TEXT, LONG, schema
from cargolink.sources.scratch import get_checkpoint_root, scratch_scope, stage
from cargolink.sources.tables import Table, TableSet
from tests.builders import at, make_df, make_inputs
from tests.comparison import assert_results_equal, collect_rows

KEY_VALUE_SCHEMA = schema(key=TEXT, n=LONG)
LAYOUT = {
    "keyed": Table(KEY_VALUE_SCHEMA, key=("key",)),
    "log": Table(KEY_VALUE_SCHEMA),
}


def test_conform_to_schema_resolves_columns_by_name_and_drops_extras(spark):
    df = make_df(spark, "note string, imo long, vessel long", [("x", 2, 1)])
    assert collect_rows(conform_to_schema(df, "vessels")) == [(1, 2)]


def test_schema_errors_include_table_and_column_names(spark):
    with pytest.raises(
        SchemaError, match="vessels.vessel is missing; vessels.imo is string"
    ):
        conform_to_schema(make_df(spark, "imo string", []), "vessels")


def test_known_before_keeps_only_rows_strictly_before_cutoff(spark):
    inputs = make_inputs(
        spark,
        filings=[
            ("A", 1, "111", "2024-09-30"),
            ("B", 2, "111", "2024-10-01"),
            ("C", 3),
        ],
        encounters=[(1, 2, "2024-09-30 23:59:59"), (3, 4, "2024-10-01"), (5, 6)],
        vessels=[(1, 1)],
    ).known_before(at("2024-10-01"))
    assert collect_rows(inputs.filings.select("imo")) == [(1,)]
    assert collect_rows(inputs.encounters.select("vessel1")) == [(1,)]
    assert inputs.vessels.count() == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = stage(spark.range(1))
    with scratch_scope(spark):
        part_file = Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert part_file.is_relative_to(checkpoint_root) and part_file.exists()
    assert not part_file.exists()
    assert outer_scope_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    transaction = TableSet(spark, str(tmp_path), LAYOUT).begin()
    transaction.append("log", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert TableSet(spark, str(tmp_path), LAYOUT).read("log").isEmpty()
    transaction.commit("first")
    reopened = TableSet(spark, str(tmp_path), LAYOUT)
    assert (reopened.label, collect_rows(reopened.read("log"))) == ("first", [("a", 1)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    table_set = TableSet(spark, str(tmp_path), LAYOUT)
    first_transaction = table_set.begin()
    second_transaction = table_set.begin()
    first_transaction.replace("log", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    second_transaction.replace("log", make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    table_set = first_transaction.commit("winner")
    with pytest.raises(FileExistsError):
        second_transaction.commit("loser")
    table_set.begin().replace(
        "log", make_df(spark, KEY_VALUE_SCHEMA, [("in progress", 3)])
    )
    assert collect_rows(spark.read.parquet(*table_set.unused_paths())) == [("b", 2)]


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    batches = [
        ([("a", 1), ("a", 2), ("b", 1), (None, 1)], []),
        ([("a", 3), (None, 2)], ["a", "b"]),
        ([("c", 1), ("c", 1)], []),
        ([("b", 2)], ["a"]),
    ]
    table_set, expected_keyed, expected_log = (
        TableSet(spark, str(tmp_path), LAYOUT),
        [],
        [],
    )
    for rows, deleted_keys in batches:
        transaction = table_set.begin()
        transaction.upsert(
            "keyed",
            make_df(spark, KEY_VALUE_SCHEMA, rows),
            make_df(spark, "key string", zip(deleted_keys)),
        )
        transaction.append("log", make_df(spark, KEY_VALUE_SCHEMA, rows))
        table_set = transaction.commit("step")
        expected_keyed = [
            row for row in expected_keyed if row[0] not in [*deleted_keys, *dict(rows)]
        ] + rows
        expected_log += rows
        assert_results_equal(
            table_set.read("keyed"), make_df(spark, KEY_VALUE_SCHEMA, expected_keyed)
        )
        assert_results_equal(
            table_set.read("log"), make_df(spark, KEY_VALUE_SCHEMA, expected_log)
        )
        assert max(len(table_set.paths(name)) for name in LAYOUT) <= 2
    lookup_keys_df = make_df(spark, "key string", [(None,), ("a",), ("b",)])
    assert collect_rows(table_set.read("keyed", lookup_keys_df)) == [
        (None, 2),
        ("b", 2),
    ]


def test_compaction_skips_large_old_directory_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table_set = TableSet(spark, str(tmp_path), LAYOUT)
    oldest_paths = []
    for step in range(6):
        transaction = table_set.begin()
        deleted_keys_df = make_df(spark, "key string", [(str(step - 3),)])
        transaction.upsert(
            "keyed",
            make_df(spark, KEY_VALUE_SCHEMA, [(str(step), step)]),
            deleted_keys_df,
        )
        table_set = transaction.commit("step")
        oldest_paths.append(table_set.paths("keyed")[0])
    assert oldest_paths[2] != oldest_paths[3] == oldest_paths[5]
    assert collect_rows(table_set.read("keyed")) == [("3", 3), ("4", 4), ("5", 5)]


def test_extract_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings that cover serialization edge cases.
    texts = [None, "", " a ", "\\N", "\\", "\\\\n", "a\tb\r\nc\n", '"', '""']
    texts += [
        "#x",
        "\x00",
        "\ufeffé",
        "e\u0301\u00a0\u2028\x85",
        "\b\f\v",
        "null",
        "x" * 70_000,
    ]
    texts += ["#12\t", "#12\n", "#a\\"]
    rows = [(text, "0001-01-01", *[text] * 8) for text in texts] + [()] * 2
    rows += [
        {"bbls": "-999999999999.999999", "update_time": "2024-03-10 02:30:00.000001"}
    ]
    rows += [{"weight_mt": "0.000001", "bbls": 0, "bill_date": "9999-12-31"}]
    bills_df = make_df(spark, INPUT_SCHEMAS["raw_bills"], rows)
    write_extract(bills_df, str(tmp_path / "text"))
    loaded_df = load_extract(
        spark, str(tmp_path / "text"), "raw_bills", str(tmp_path / "table")
    )
    assert_results_equal(loaded_df, bills_df)
    assert not any(
        b"\0" in part_file.read_bytes() for part_file in tmp_path.glob("text/*.csv")
    )


CALL_HEADER = "\t".join(INPUT_SCHEMAS["port_calls"].names)


# Synthetic extracts that are deliberately malformed.
@pytest.mark.parametrize(
    ("header", "line", "complaint"),
    [
        (
            CALL_HEADER,
            "x\t1\t2024-01-01\t2024-01-02\t8\t9",
            "port_calls.vessel: not a bigint",
        ),
        (
            CALL_HEADER,
            "1\t1\t2024-02-30\t2024-03-02\t8\t9",
            "port_calls.date_arrive: not a",
        ),
        (CALL_HEADER, "1\t1\t2024\t2024-03-02\t8\t9", "port_calls.date_arrive: not a"),
        (
            CALL_HEADER,
            "1\t1\t2024-01-01\t2024-01-02\t8.125\t9",
            "port_calls.draught_arrive: not a",
        ),
        (
            CALL_HEADER,
            "1\t\t2024-01-01\t2024-01-02\t8\t9",
            "port_calls.poi: not a bigint",
        ),
        (CALL_HEADER, "1\t1\t2024-01-01", "MALFORMED"),
        (
            CALL_HEADER.replace("poi", "site"),
            "1\t1\t2024-01-01\t2024-01-02\t8\t9",
            "header",
        ),
    ],
)
def test_load_extract_rejects_malformed_input(spark, tmp_path, header, line, complaint):
    (tmp_path / "calls.tsv").write_text(f"{header}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        load_extract(
            spark, str(tmp_path / "calls.tsv"), "port_calls", str(tmp_path / "table")
        )
    assert not list(tmp_path.glob("table/*.parquet"))
