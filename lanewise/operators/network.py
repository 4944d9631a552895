"""Graph analysis of the supply network built from usable deliveries: routes, transfer loops and supplier exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from lanewise.operators.graphs import (
    propagate_min_labels,
    strongly_connected_components,
)
from lanewise.operators.joins import lookup_join
from lanewise.operators.lane_studies import filter_by_origins
from lanewise.operators.percentiles import (
    build_lead_histogram,
    compute_medians,
    sum_deliveries,
)
from lanewise.operators.prepare import filter_by_channel
from lanewise.rules import SUPPLIER, TRANSFER
from lanewise.schemas import LANE_COLUMNS, LANE_CHANNEL_COLUMNS
from lanewise.storage.scratch import checkpoint

_EDGE_COLUMN_NAMES = {"fabricator_guid": "node", "warehouse_guid": "next_node"}


def replenishment_routes(usable: DataFrame) -> DataFrame:
    """Find the fastest route per item and warehouse: one supplier delivery, then any number of transfers of that item.

    Ties are broken by fewest legs, then by supplier in byte order.
    """
    edges = checkpoint(
        _build_edges(usable.filter(isnotnull("item_guid")), "item_guid")
    ).rows
    initial_routes = _build_single_leg_routes(
        filter_by_channel(edges, SUPPLIER), "supplier_guid", "item_guid"
    )
    # Checkpoint separately; otherwise this filter makes Spark build Bloom filters on the edges in every iteration.
    transfer_edges = checkpoint(
        filter_by_channel(edges, TRANSFER).select(
            "item_guid", "node", "next_node", "days"
        )
    ).rows
    routes = propagate_min_labels(
        initial_routes, transfer_edges, ["item_guid"], _extend_route_totals()
    )
    return routes.withColumnRenamed("node", "warehouse_guid")


def find_hub_routes(usable: DataFrame) -> DataFrame:
    """Find the fastest transfer routes from the top sending warehouse (the hub) and compare them with direct lanes."""
    edges = checkpoint(_build_edges(filter_by_channel(usable, TRANSFER))).rows
    hub_row = (
        edges.groupBy("node")
        .agg(sum_deliveries())
        .orderBy(desc("deliveries"), "node")
        .first()
    )
    hub = lit(hub_row and hub_row.node).cast("string")
    direct_routes = _build_single_leg_routes(
        edges.filter(col("node") == hub), "previous_guid"
    )
    onward_edges = edges.filter(col("next_node") != hub)
    routes = propagate_min_labels(
        direct_routes,
        onward_edges,
        [],
        {**_extend_route_totals(), "previous_guid": col("node")},
    )
    with_direct_days = routes.join(
        direct_routes.select("node", col("total_days").alias("direct_days")),
        "node",
        "left",
    )
    return with_direct_days.select(
        col("node").alias("warehouse_guid"),
        hub.alias("hub_guid"),
        *with_direct_days.columns[1:],
    )


def transfer_loops(usable: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more warehouses in each item's transfer graph."""
    edges = (
        filter_by_channel(usable, TRANSFER)
        .select("item_guid", *LANE_COLUMNS)
        .dropna()
        .distinct()
        .withColumnsRenamed(_EDGE_COLUMN_NAMES)
    )
    components = strongly_connected_components(edges, ["item_guid"])
    members = checkpoint(
        components.withColumnsRenamed(
            {"node": "warehouse_guid", "component": "loop_guid"}
        )
    ).rows
    loop_keys = ["item_guid", "loop_guid"]
    loop_sizes = (
        members.groupBy(*loop_keys)
        .agg(count("*").alias("loop_size"))
        .filter(col("loop_size") > 1)
    )
    return lookup_join(members, loop_sizes, loop_keys).select(
        *members.columns, "loop_size"
    )


def compute_supplier_exposure(
    usable: DataFrame, suppliers: DataFrame, max_legs: int
) -> DataFrame:
    """Compute the share of each warehouse's inflow that comes from each of ``suppliers`` within ``max_legs`` legs.

    A transfer inherits the supplier mix of its source warehouse.
    """
    flows = checkpoint(usable.groupBy(*LANE_CHANNEL_COLUMNS).count()).rows
    inflows = flows.groupBy("warehouse_guid").agg(F.sum("count").alias("inflow"))
    share = (col("count") / col("inflow")).alias("share")
    inflow_shares = checkpoint(
        lookup_join(flows, inflows, ["warehouse_guid"]).select(
            *LANE_CHANNEL_COLUMNS, share
        )
    ).rows

    direct_exposure = checkpoint(
        filter_by_origins(filter_by_channel(inflow_shares, SUPPLIER), suppliers).select(
            col("fabricator_guid").alias("supplier_guid"),
            "warehouse_guid",
            col("share").alias("exposure"),
        )
    ).rows
    keys = ["supplier_guid", "warehouse_guid"]
    exposure = direct_exposure
    for _ in range(max_legs - 1):
        source_exposure = exposure.withColumnRenamed(
            "warehouse_guid", "fabricator_guid"
        )
        transfers = lookup_join(
            filter_by_channel(inflow_shares, TRANSFER),
            source_exposure,
            ["fabricator_guid"],
        )
        indirect_exposure = transfers.select(
            *keys, (col("share") * col("exposure")).alias("exposure")
        )
        exposure = (
            direct_exposure.unionByName(indirect_exposure)
            .groupBy(*keys)
            .agg(F.sum("exposure").alias("exposure"))
        )
    return exposure


def _build_edges(usable: DataFrame, *group_keys: str) -> DataFrame:
    """Build one edge per group, lane and channel, weighted by its median lead time in ``days``."""
    keys = [*group_keys, *LANE_CHANNEL_COLUMNS]
    return compute_medians(
        build_lead_histogram(usable, *keys), keys, "days"
    ).withColumnsRenamed(_EDGE_COLUMN_NAMES)


def _build_single_leg_routes(
    edges: DataFrame, origin_alias: str, *group_keys: str
) -> DataFrame:
    """Convert each edge to a single-leg route."""
    return edges.select(
        *group_keys,
        col("next_node").alias("node"),
        col("days").alias("total_days"),
        lit(1).alias("legs"),
        col("node").alias(origin_alias),
    )


def _extend_route_totals() -> dict:
    return {"total_days": col("total_days") + col("days"), "legs": col("legs") + 1}
