"""Evaluation metrics that compare model predictions with simple baselines."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    struct,
)

from lanewise.functions.percentiles import band_levels, select_channel_band
from lanewise.operators.percentiles import bounds, compute_medians, roll_up_histogram
from lanewise.session import create_small_dataframe
from lanewise.storage.scratch import checkpoint

# Baselines have one row for each of the two channels, so they are always broadcast.
_CHANNEL_KEYS = ["is_from_supplier"]


def point_errors(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predicted_days``, with each channel's training median as the baseline."""
    baseline = compute_medians(
        roll_up_histogram(training_df, *_CHANNEL_KEYS), _CHANNEL_KEYS, "baseline_days"
    )
    with_baseline = predictions.join(broadcast(baseline), _CHANNEL_KEYS, "left")
    return absolute_errors(
        with_baseline, "lead", "predicted_days", col("baseline_days")
    )


def absolute_errors(
    df: DataFrame, actual_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Return one row with the number of ``rows``, the mean absolute ``error`` and the ``baseline_error``."""
    return df.agg(
        F.count("*").alias("rows"),
        avg(F.abs(col(actual_col) - col(prediction_col))).alias("error"),
        avg(F.abs(col(actual_col) - baseline)).alias("baseline_error"),
    )


def band_errors(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute coverage and pinball loss per channel and bound, with the training percentile as the loss baseline."""
    baseline = bounds(
        roll_up_histogram(training_df, *_CHANNEL_KEYS), _CHANNEL_KEYS
    ).select(
        *_CHANNEL_KEYS,
        col("days_from").alias("fixed_days_from"),
        col("days_to").alias("fixed_days_to"),
    )
    bound_structs = [
        struct(
            level.alias("level"),
            col(bound_col).alias("bound"),
            col(f"fixed_{bound_col}").alias("fixed"),
        )
        for level, bound_col in zip(
            select_channel_band(lit(band_levels())), ("days_from", "days_to")
        )
    ]

    def pinball_loss(bound_col: str) -> Column:
        residual = col("lead") - col(bound_col)
        quantile = col("level") / 100
        return avg(greatest(quantile * residual, (quantile - 1) * residual))

    with_baseline = predictions.join(broadcast(baseline), _CHANNEL_KEYS, "left")
    per_bound = with_baseline.select(
        *_CHANNEL_KEYS, "lead", inline(array(*bound_structs))
    )
    return per_bound.groupBy(*_CHANNEL_KEYS, "level").agg(
        F.count("*").alias("rows"),
        avg((col("lead") <= col("bound")).cast("int")).alias("coverage"),
        pinball_loss("bound").alias("loss"),
        pinball_loss("fixed").alias("baseline_loss"),
    )


def compute_roc_auc(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the area under the ROC curve for probabilities from 0 to 1. Random guessing scores 0.5.

    Probabilities are rounded to four decimals and aggregated first, so the evaluator has few rows to sort.
    """
    bins = scored.groupBy(
        F.round(probability_col, 4).alias("rawPrediction"),
        col(label_col).cast("int").alias("label"),
    ).count()
    positive_count = col("count") * col("label")
    histogram = checkpoint(
        bins,
        positives=F.sum(positive_count),
        negatives=F.sum(col("count") - positive_count),
    )
    metrics = {name: count or 0 for name, count in histogram.measures.items()}
    if all(metrics.values()):
        metrics["area_under_curve"] = BinaryClassificationEvaluator(
            weightCol="count", numBins=0
        ).evaluate(histogram.rows)
    return create_small_dataframe(
        scored.sparkSession,
        "positives bigint, negatives bigint, area_under_curve double",
        [metrics],
    )
