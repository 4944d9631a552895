"""Data profiling and sampling jobs for the delivery history."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.times import parse_time
from lanewise.operators import inspection
from lanewise.operators.prepare import filter_by_channel
from lanewise.rules import SUPPLIER
from lanewise.schemas import LANE_COLUMNS
from lanewise.sources.tables import read_raw_history


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, completeness and maximum value length."""
    return inspection.profile_columns(read_raw_history(spark, data_dir))


def distinct_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of origins, destinations, lanes and offers, overall and per channel."""
    return inspection.distinct_counts(read_raw_history(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every channel, origin and destination with its frequency, to help detect misspelt values."""
    return inspection.value_frequencies(
        read_raw_history(spark, data_dir), ["is_from_supplier", *LANE_COLUMNS]
    )


def earliest_receipts(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the earliest supplier deliveries, which expire first when the retention window advances."""
    supplier_deliveries = filter_by_channel(read_raw_history(spark, data_dir), SUPPLIER)
    # date_receipt is the first column, and valid timestamp strings sort in chronological order.
    return inspection.first_rows(
        supplier_deliveries.filter(parse_time("date_receipt").isNotNull()), count
    )


def row_sample(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return a random sample of deliveries, deterministic for a given history and seed."""
    return inspection.sample_rows(
        inspection.with_sampling_key(read_raw_history(spark, data_dir), seed), size
    )


def lane_samples(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 42
) -> DataFrame:
    """Return a sample stratified by lane, since high-volume lanes would dominate a simple random sample."""
    samples = inspection.sample_groups(
        inspection.with_sampling_key(read_raw_history(spark, data_dir), seed),
        LANE_COLUMNS,
        size,
    )
    return samples.withColumnRenamed("group_rows", "lane_rows")
