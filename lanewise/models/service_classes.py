"""Cluster lanes by their lead time distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    monotonically_increasing_id,
    rint,
    transform,
)

from lanewise.functions.percentiles import mean, percentiles
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import build_lead_histogram, sum_deliveries
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.session import create_small_dataframe
from lanewise.storage.scratch import checkpoint

_DECILE_LEVELS = list(range(10, 100, 10))
_PROFILES_PER_TASK = 100_000
_NUM_SEEDS = 20
_CENTRES_SCHEMA = "group bigint, cluster int, lanes bigint, centre array<double>"


def cluster_lanes(
    usable_deliveries: DataFrame, classes: int, min_deliveries: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster lanes by their nine deciles. Return each lane's ``cluster`` and each cluster's ``centre``.

    Clusters are numbered from 0 in ascending order of their lanes' average median lead time.
    """
    histograms = build_lead_histogram(usable_deliveries, *LANE_CHANNEL_COLUMNS).groupBy(
        *LANE_CHANNEL_COLUMNS
    )
    # Deciles of whole days are multiples of 0.1. Scaling them to whole numbers keeps comparisons and sums exact.
    tenths = transform(percentiles(_DECILE_LEVELS), lambda days: rint(days * 10)).alias(
        "tenths"
    )
    lanes = checkpoint(
        histograms.agg(sum_deliveries(), tenths).filter(
            col("deliveries") >= min_deliveries
        )
    ).rows
    assignments = checkpoint(_k_means(lanes.groupBy("tenths").count(), classes))

    coordinates = [
        mean(col("tenths")[i], "count") / 10 for i in range(len(_DECILE_LEVELS))
    ]
    clusters = assignments.rows.groupBy("group").agg(
        F.sum("count").alias("lanes"), array(*coordinates).alias("centre")
    )
    sorted_clusters = sorted(
        clusters.collect(),
        key=lambda row: (row.centre[_DECILE_LEVELS.index(50)], row.centre),
    )
    centroid_rows = [
        {**row.asDict(), "cluster": cluster_id}
        for cluster_id, row in enumerate(sorted_clusters)
    ]
    centroids = create_small_dataframe(
        usable_deliveries.sparkSession, _CENTRES_SCHEMA, centroid_rows
    )

    members = lookup_join(lanes, assignments, ["tenths"]).join(
        broadcast(centroids), "group"
    )
    deciles = [
        (col("tenths")[_DECILE_LEVELS.index(level)] / 10).alias(f"p{level}")
        for level in (50, 90)
    ]
    return members.select(*LANE_CHANNEL_COLUMNS, *deciles, "cluster"), centroids.drop(
        "group"
    )


def _k_means(profiles: DataFrame, classes: int) -> DataFrame:
    """Assign distinct profiles to exactly ``classes`` clusters, or one each if there are at most that many profiles."""
    distinct_profiles = checkpoint(profiles)
    if distinct_profiles.count <= classes:
        return distinct_profiles.rows.withColumn("group", monotonically_increasing_id())
    # The initial centroids depend on row order, so partition and sort by content to make them deterministic.
    num_partitions = distinct_profiles.count // _PROFILES_PER_TASK + 1
    sorted_df = checkpoint(
        distinct_profiles.rows.repartition(
            num_partitions, "tenths"
        ).sortWithinPartitions("tenths")
    ).rows
    features_df = sorted_df.withColumn("features", array_to_vector(col("tenths")))
    kmeans = KMeans(
        k=classes,
        initSteps=5,
        maxIter=500,
        tol=0.0,
        weightCol="count",
        predictionCol="group",
    )
    for seed in range(_NUM_SEEDS):
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == classes:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"No start led to {classes} non-empty clusters")
