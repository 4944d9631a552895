"""Jobs that analyse multi-leg routes in the delivery network."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import network
from lanewise.sources.tables import read_table, read_usable_deliveries


def item_replenishment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest known route from a supplier to each warehouse for every item, including transfers."""
    return network.replenishment_routes(read_usable_deliveries(spark, data_dir))


def hub_transfer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest transfer route from the busiest origin to each warehouse and compare it with the direct lane."""
    return network.find_hub_routes(read_usable_deliveries(spark, data_dir))


def transfer_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of warehouses whose transfers of the same item form a cycle, which indicates wasted transport."""
    return network.transfer_loops(read_usable_deliveries(spark, data_dir))


def supplier_delay_exposure(
    spark: SparkSession, data_dir: str, *, max_legs: int = 10
) -> DataFrame:
    """Compute the share of each warehouse's inflow exposed to a watched supplier's delays, directly or by transfer."""
    watched_lanes = read_table(spark, data_dir, "watched_lanes")
    return network.compute_supplier_exposure(
        read_usable_deliveries(spark, data_dir), watched_lanes, max_legs
    )
