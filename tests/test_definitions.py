"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

import inspect

import pytest

from cargolink.definitions import list_definition_names, build_sql_definition
from cargolink.fleet import queries as fleet
from cargolink.inspection import links, rows, storage, summaries
from cargolink.plans import queries as plans
from cargolink.publishing import queries as publishing
from cargolink.quality import queries as quality
from cargolink.reports import queries as reports
from cargolink.sources.scratch import stage
from tests.comparison import assert_results_equal, run_sql
from tests.observation import get_physical_plan, recorded_writes, find_slow_operators

# Alternative implementations, mapped to the query whose result they must reproduce.
EQUIVALENT_QUERIES = {
    "preview_refresh": "export_shipments_refresh",
    "refreshed_ship_names": "current_ship_names",
    "staged_departures": "loading_departures",
}
QUERIES = {
    name: query
    for module in (
        plans,
        publishing,
        quality,
        fleet,
        reports,
        rows,
        summaries,
        links,
        storage,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and EQUIVALENT_QUERIES.get(name, name) in list_definition_names()
}
# The only query allowed to run Python on executors, and the operator it may use.
ALLOWED_PLAN_NODES = {"transfer_chain_reach": {"FlatMapCoGroupsInArrow"}}


@pytest.mark.background
@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_matches_sql_on_messy_tables(query, background_results, tangled_folder):
    result, physical_plans = background_results[query].result()
    definition = build_sql_definition(
        EQUIVALENT_QUERIES.get(query.__name__, query.__name__)
    )
    assert_results_equal(result, run_sql(definition, tangled_folder))
    assert result.num_rows > 0
    assert find_slow_operators(physical_plans) <= ALLOWED_PLAN_NODES.get(
        query.__name__, set()
    )


def test_plan_check_detects_cross_join_in_staged_write(spark):
    with recorded_writes() as writes:
        staged_df = stage(spark.range(2).toDF("a").crossJoin(spark.range(2)))
    assert not find_slow_operators(get_physical_plan(staged_df))
    assert [find_slow_operators(write.plan) for write in writes] == [
        {"BroadcastNestedLoopJoin"}
    ]


@pytest.mark.parametrize("name", ["export_shipments_run", "match_cascade"])
def test_matches_sql_on_supplied_tables(name, spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    assert_results_equal(
        QUERIES[name](spark, input_dir), run_sql(build_sql_definition(name), input_dir)
    )


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("match_cascade", "tier", 3),
        ("bill_outcomes", "outcome", 6),
        ("override_audit", "verdict", 5),
        ("matcher_agreement", "verdict", 5),
        ("shipment_change_feed", "change_kind", 3),
        ("resolve_vessels", "resolved_by", 3),
    ],
)
def test_messy_tables_cover_every_branch(name, column, values, tangled_folder):
    assert (
        len(run_sql(build_sql_definition(name), tangled_folder)[column].unique())
        == values
    )
