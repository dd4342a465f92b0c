import random
from functools import partial
from itertools import pairwise

import pytest

from cargolink.definitions import build_sql_definition
from cargolink.fleet import networks
from cargolink.fleet.queries import transfer_chain_reach
from cargolink.operators import reach
from cargolink.operators.graph import connected_components, find_roots
from tests.builders import at, make_df, make_inputs
from tests.comparison import assert_results_equal, sort_rows, collect_rows, run_sql


def test_find_roots_counts_hops_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(40)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 103), (103, 101)]
    roots_df = find_roots(
        make_df(spark, "node long, parent long", chain + cycle_with_tail)
    )
    assert collect_rows(roots_df) == [
        *((node, 40, 40 - node) for node in range(40)),
        *((node, None, None) for node, _ in cycle_with_tail),
    ]


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(200), 200)
    star = [(999, leaf) for leaf in range(300, 340)]
    edges = [*pairwise(path), *star, *star[:3], (300, 999), (500, 500)]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_rows(components_df) == sort_rows(
        [
            *((node, 0) for node in path),
            *((node, 300) for node in [*range(300, 340), 999]),
        ]
    )


def test_graph_operators_handle_empty_input(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).isEmpty()
    assert find_roots(make_df(spark, "node long, parent long", [])).isEmpty()


@pytest.mark.parametrize("block_contacts", [10, 1000])
def test_earliest_reach_matches_brute_force(spark, block_contacts):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    sources = [(0, 0, 3), (0, 1, 9), (1, 0, 0), (2, 0, 5), (3, 0, 0)]
    contacts = [
        (rng.randrange(2), rng.randrange(25), rng.randrange(25), rng.randrange(12))
        for _ in range(160)
    ]
    contacts += [(2, node, node + 1, 5) for node in reversed(range(6))] + [(2, 6, 7, 4)]
    earliest = {(group, node): reached_at for group, node, reached_at in sources}
    for _ in contacts:
        for group, node, neighbor, time in contacts:
            if (
                earliest.get((group, node), 99)
                <= time
                < earliest.get((group, neighbor), 99)
            ):
                earliest[group, neighbor] = time
    reached_df = reach.earliest_reach(
        make_df(spark, "spread int, node long, time int", sources),
        make_df(spark, "spread int, node long, other long, time int", contacts),
        ["spread"],
        block_contacts,
    )
    assert collect_rows(reached_df) == sorted(
        (*key, reached_at) for key, reached_at in earliest.items()
    )


def test_earliest_reach_fully_traverses_long_chains(spark):
    nodes = random.Random(3).sample(range(3000), 3000)
    sequential = [(0, *edge, step) for step, edge in enumerate(pairwise(nodes))]
    simultaneous = [(1, *edge, 7) for edge in pairwise(nodes)]
    sources = [(0, nodes[0], 0), (1, nodes[0], 7)]
    reached_df = reach.earliest_reach(
        make_df(spark, "spread int, node long, time int", sources),
        make_df(
            spark,
            "spread int, node long, other long, time int",
            sequential + simultaneous,
        ),
        ["spread"],
    )
    propagated = [
        (group, neighbor, time)
        for group, _, neighbor, time in sequential + simultaneous
    ]
    assert collect_rows(reached_df) == sorted(sources + propagated)


def test_transfer_chain_reach_matches_sql_with_small_blocks(
    spark, tangled_folder, monkeypatch
):
    monkeypatch.setattr(
        networks, "earliest_reach", partial(reach.earliest_reach, block_contacts=60)
    )
    expected = run_sql(build_sql_definition("transfer_chain_reach"), tangled_folder)
    assert_results_equal(transfer_chain_reach(spark, tangled_folder), expected)


def test_transfer_chain_reach_handles_long_chains_at_extreme_dates(spark):
    months = ["0001-01", "2024-05", "9999-12"]
    encounters = [
        (n + 1, n, f"{month}-{n + 20}") for month in months for n in range(1, 12)
    ]
    loadings_df = make_df(
        spark,
        "vessel long, date_depart timestamp_ntz",
        [(1, f"{m}-20") for m in months],
    )
    reached_df = networks.transfer_chain_reach(
        loadings_df, make_inputs(spark, encounters=encounters).encounters
    )
    assert collect_rows(reached_df.select("holds_from", "vessel")) == [
        (at(f"{month}-{n + 19}"), n) for month in months for n in range(1, 13)
    ]
