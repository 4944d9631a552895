"""Tests for shortest-path search and cycle detection over paths of any length."""

import pytest

from lanewise.operators import network
from lanewise.operators.joins import prefilter_by_keys
from lanewise.storage.scratch import checkpoint
from tests.building import delivery, make_usable_deliveries
from tests.comparing import assert_same_rows


def make_transfers(*paths, lead=1):
    return [
        delivery(lead=lead, origin=src, destination=dst, channel=0)
        for path in paths
        for src, dst in zip(path, path[1:])
    ]


@pytest.mark.parametrize(
    "search", [network.replenishment_routes, network.transfer_loops]
)
def test_graph_search_uses_no_python_udfs(spark, plans_run, search):
    plans = plans_run(
        lambda: search(
            make_usable_deliveries(
                spark, [delivery(destination="a"), *make_transfers("abca")]
            )
        ).collect()
    )
    assert any("Join" in plan for plan in plans)
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow", "InPandas")
    )


def test_route_ties_are_broken_by_leg_count_then_supplier(spark):
    supplier_lanes = [("S2", "a", 1), ("S1", "a", 1), ("S3", "c", 3), ("S0", "d", 9)]
    rows = [
        delivery(lead=lead, origin=src, destination=dst)
        for src, dst, lead in supplier_lanes
    ]
    rows += make_transfers("abcda", "xa") + [
        delivery(origin="d", destination="e", item="B", channel=0)
    ]
    assert_same_rows(
        network.replenishment_routes(make_usable_deliveries(spark, rows)),
        [
            ("A", "a", 1.0, 1, "S1"),
            ("A", "b", 2.0, 2, "S1"),
            ("A", "c", 3.0, 1, "S3"),
            ("A", "d", 4.0, 2, "S3"),
        ],
    )


def test_cycles_linked_in_one_direction_are_separate_components(spark):
    rows = make_transfers("aec", "efge", "gh", "hdh", "hb")
    assert_same_rows(
        network.transfer_loops(make_usable_deliveries(spark, rows)),
        [("A", node, "e", 3) for node in "efg"]
        + [("A", node, "d", 2) for node in "dh"],
    )


def test_faster_multi_hop_route_is_preferred_over_direct_lane(spark):
    path = [f"W{index:02}" for index in range(31)]
    rows = make_transfers(path) + make_transfers([path[0], path[-1]], lead=50)
    routes = {
        row.warehouse_guid: tuple(row)
        for row in network.find_hub_routes(
            make_usable_deliveries(spark, rows)
        ).collect()
    }
    assert len(routes) == 30 and routes["W30"] == ("W30", "W00", 30.0, 30, "W29", 50.0)


def test_long_cycle_is_single_component(spark):
    cycle = "mfbkhdlcjgeia"
    components_df = network.transfer_loops(
        make_usable_deliveries(spark, make_transfers(cycle + cycle[0]))
    )
    assert_same_rows(components_df, [("A", node, "a", len(cycle)) for node in cycle])


def make_single_leg_deliveries(spark, num_rows, channel):
    """Generate usable deliveries with synthetic identifiers and no onward transfers."""
    endpoint_exprs = [
        "md5('from' || id) AS fabricator_guid",
        "md5('to' || id) AS warehouse_guid",
    ]
    return spark.range(num_rows).selectExpr(
        "'B' AS item_guid",
        *endpoint_exprs,
        f"{channel} AS is_from_supplier",
        "1L AS lead",
    )


def test_acyclic_transfers_are_not_shuffled_every_iteration(
    spark, configure, bytes_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    single_leg_df = make_single_leg_deliveries(spark, 20_000, channel=0)
    df = (
        make_usable_deliveries(spark, make_transfers("abcda"))
        .select(*single_leg_df.columns)
        .union(single_leg_df)
    )
    expected = [("A", node, "a", 4) for node in "abcd"]
    single_shuffle_bytes = bytes_shuffled(df.distinct().count)
    assert (
        0
        < bytes_shuffled(lambda: assert_same_rows(network.transfer_loops(df), expected))
        < 3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    key_table = checkpoint(spark.range(0, 10_000, 10).union(spark.range(0, 100, 10)))
    candidate_keys = sorted(
        row.id
        for row in prefilter_by_keys(spark.range(10_000), key_table, ["id"]).collect()
    )
    assert [key for key in candidate_keys if key % 10 == 0] == list(
        range(0, 10_000, 10)
    ) and len(candidate_keys) < 1_500


def test_completed_routes_are_not_shuffled_in_later_iterations(
    spark, configure, bytes_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    single_leg_df = make_single_leg_deliveries(spark, 10_000, channel=1).union(
        make_single_leg_deliveries(spark, 10_000, channel=0)
    )

    def check_routes(path):
        df = make_usable_deliveries(
            spark, [delivery(lead=1, destination="a"), *make_transfers(path)]
        ).select(*single_leg_df.columns)
        routes = sorted(network.replenishment_routes(df.union(single_leg_df)).collect())
        assert len(routes) == 10_000 + len(path)
        assert routes[: len(path)] == [
            ("A", node, legs, legs, "S1") for legs, node in enumerate(path, 1)
        ]

    assert (
        0
        < bytes_shuffled(lambda: check_routes("abcdef"))
        < 1.1 * bytes_shuffled(lambda: check_routes("ab"))
    )
