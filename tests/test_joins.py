import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from cargolink.operators.groups import top_ranked_per_key, find_duplicate_keys
from cargolink.operators.joins import (
    resolve_aliases,
    null_safe_semi_join,
    apply_overrides,
    salted_join,
    with_membership_flag,
    null_safe_anti_join,
)
from tests.builders import make_df
from tests.comparison import assert_results_equal, collect_rows


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcasts disabled and low skew thresholds to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


def get_max_partition_share(df):
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [(1, "a"), (1, "a"), (1, None), (None, "a"), (2, "b")]
    left = make_df(
        spark, "n long, s string, x int", [(*key, 1) for key in [*keys, (3, "c")]]
    )
    right = make_df(spark, "n long, s string, y int", [(*key, 2) for key in keys])
    assert_results_equal(
        salted_join(left, right, ["n", "s"], how), left.join(right, ["n", "s"], how)
    )


def test_salted_join_matches_int_and_long_keys(spark):
    left = make_df(spark, "n int", [(1,), (2,)])
    right = make_df(spark, "n long", [(1,)])
    assert collect_rows(salted_join(left, right, "n")) == [(1,)]


def test_salted_join_preserves_unhashable_columns(spark):
    left = make_df(spark, "n int, m map<string,int>", [(None, {"a": 1})])
    assert salted_join(left, make_df(spark, "n int", []), "n", "left").first().m == {
        "a": 1
    }


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(shuffling, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    left = shuffling.range(0, 60_000, 1, 16).select(
        key, xxhash64("id").alias("payload")
    )
    right = left.groupBy("key").count()
    assert get_max_partition_share(left.join(right, "key", "left")) > 1 / 3
    assert get_max_partition_share(salted_join(left, right, "key", "left")) < 0.1


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ([1, 1], {1: True, 2: False, None: None}),
        ([1, None], {1: True, 2: None, None: None}),
        ([], {1: False, 2: False, None: False}),
    ],
)
def test_membership_flag_uses_three_valued_logic(spark, members, expected):
    df = make_df(spark, "n long", [(n,) for n in expected])
    members_df = make_df(spark, "member long", [(n,) for n in members])
    flagged_rows = collect_rows(with_membership_flag(df, "n", members_df, "flag"))
    assert len(flagged_rows) == len(expected)
    assert dict(flagged_rows) == expected


def test_resolve_aliases_returns_one_row_per_distinct_match(spark):
    df = make_df(spark, "name string", [(" acme",), ("twin",), ("other",), (None,)])
    alias_rows = [
        ("Acme ", "A"),
        ("ACME", "A"),
        ("twin", "T1"),
        ("twin", "T2"),
        (None, "N"),
    ]
    aliases_df = make_df(spark, "spelling string, code string", alias_rows)
    assert collect_rows(
        resolve_aliases(df, "name", aliases_df, {"company": "code"})
    ) == [
        (None, None),
        (" acme", "A"),
        ("other", None),
        ("twin", "T1"),
        ("twin", "T2"),
    ]


def test_apply_overrides_replaces_columns_independently(spark):
    schema = "key string, a int, b int"
    df = make_df(spark, schema, [("x", 1, 1), ("y", 2, 2), (None, 3, 3)])
    overrides_df = make_df(
        spark, schema, [("x", 8, None), ("x", 8, None), ("x", None, 9), (None, 7, 7)]
    )
    expected = [(None, 3, 3), ("x", 1, 9), ("x", 8, 1), ("y", 2, 2)]
    assert collect_rows(apply_overrides(df, overrides_df, "key")) == expected


def test_null_safe_joins_treat_nulls_as_equal(spark):
    left = make_df(spark, "a int, b int", [(1, None), (1, None), (None, 1)])
    right = make_df(spark, "a int, b int", [(1, None)])
    assert collect_rows(null_safe_semi_join(left, right, ["a", "b"])) == [
        (1, None),
        (1, None),
    ]
    assert collect_rows(null_safe_anti_join(left, right, ["a", "b"])) == [(None, 1)]


def test_top_ranked_per_key_keeps_ties_and_prunes_before_shuffle(spark):
    df = make_df(
        spark, "key int, n int", [(1, 5), (1, 5), (1, 4), (None, 1), (None, 2)]
    )
    top_ranked_df = top_ranked_per_key(df, ["key"], desc("n"))
    assert collect_rows(top_ranked_df) == [(None, 2), (1, 5), (1, 5)]
    assert "Partial" in top_ranked_df._jdf.queryExecution().executedPlan().toString()


def test_find_duplicate_keys_ignores_nulls(spark):
    df = make_df(spark, "key int", [(1,), (1,), (2,), (None,), (None,)])
    assert collect_rows(find_duplicate_keys(df, "key")) == [(1, 2)]
