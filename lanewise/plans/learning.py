"""Jobs that fit models to the delivery history.

Predictive jobs save their model to ``out_dir``, reload it and run predictions on unseen rows.
When labels are available, they also log evaluation metrics and write them to the ``scores`` table.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise.functions.percentiles import median
from lanewise.models import scores
from lanewise.models.end_effects import adjusted_lead_times
from lanewise.models.forecast import (
    LatenessModel,
    LeadTimeModel,
    RangeModel,
    build_training_data,
)
from lanewise.models.level_shifts import (
    detect_level_shifts,
    order_day_histogram,
    ranges_since_last_shift,
)
from lanewise.models.new_lanes import NewLaneModel, supplier_lane_medians
from lanewise.models.service_classes import cluster_lanes
from lanewise.operators.ranges import PromiseLookup
from lanewise.periods import Period
from lanewise.schemas import LANE_COLUMNS, LANE_CHANNEL_COLUMNS
from lanewise.sources.tables import (
    read_open_orders,
    read_ranges,
    read_usable_deliveries,
)
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint, resolve_workspace
from lanewise.storage.versioned import load_tables, save_table, save_tables

log = logging.getLogger(__name__)

_HELD_OUT = [*LANE_CHANNEL_COLUMNS, "item_guid", "date_orders", "lead"]

# A level shift must last six weeks, which rules out holiday seasons, and change the lead time by 20%.
_LASTING_DAYS = 42
_NOTABLE_CHANGE = 0.2


def lead_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime
) -> DataFrame:
    """Predict lead times for deliveries received since ``training_end``, using features known at order time."""
    out = resolve_workspace(spark, out_dir)
    training_data, predictions = _fit_and_predict(
        LeadTimeModel, data_dir, out, training_end
    )
    predictions = save_table(predictions, out / "predictions")
    _write_metrics(scores.point_errors(predictions, training_data), out)
    return predictions


def range_quantile_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime
) -> DataFrame:
    """Predict a lead-time range per delivery, including for offers and lanes missing from the range report."""
    out = resolve_workspace(spark, out_dir)
    training_data, predictions = _fit_and_predict(
        RangeModel, data_dir, out, training_end
    )
    predictions = save_table(predictions, out / "predictions")
    _write_metrics(scores.band_errors(predictions, training_data), out)
    return predictions


def late_delivery_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime
) -> DataFrame:
    """Return each delivery's order-time risk of exceeding its lane's upper bound, along with the actual outcome."""
    out = resolve_workspace(spark, out_dir)
    _, scored = _fit_and_predict(LatenessModel, data_dir, out, training_end)
    is_late = (col("lead") > col("days_to")).alias("late")
    predictions = save_table(
        scored.select(*_HELD_OUT, is_late, "risk"), out / "predictions"
    )
    _write_metrics(scores.compute_roc_auc(predictions, "late", "risk"), out)
    return predictions


def open_order_risks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime
) -> DataFrame:
    """Score each open order line's risk of late delivery, so it can be expedited before it is overdue.

    The risk is conditional on the line's current age. It is null if the promised range or order time is missing.
    """
    training_data = build_training_data(
        read_usable_deliveries(spark, data_dir), report_date
    )
    model = _save_and_reload(
        RangeModel.fit(training_data), resolve_workspace(spark, out_dir)
    )
    orders_with_promises = PromiseLookup(
        read_ranges(spark, data_dir, report_date)
    ).attach(read_open_orders(spark, data_dir))
    return model.risk_while_open(orders_with_promises, report_date).select(
        "order_line_id", "basis", "days_to", "age_days", "risk"
    )


def unseen_lane_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each supplier lane's lead time as if the lane were unseen, to evaluate cold-start accuracy."""
    out = resolve_workspace(spark, out_dir)
    lane_medians = checkpoint(
        supplier_lane_medians(read_usable_deliveries(spark, data_dir))
    ).rows
    model = _save_and_reload(NewLaneModel.fit(lane_medians), out)
    estimates = save_table(
        model.predict_as_new(lane_medians.select(*LANE_COLUMNS, "actual_days")),
        out / "predictions",
    )
    baseline_days = (
        lane_medians.groupBy("actual_days")
        .count()
        .agg(median("actual_days", "count"))
        .first()[0]
    )
    _write_metrics(
        scores.absolute_errors(
            estimates, "actual_days", "estimated_days", lit(baseline_days)
        ),
        out,
    )
    return estimates


def supplier_destination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate supplier and destination effects on lead time, to compare suppliers serving different warehouses."""
    return adjusted_lead_times(
        supplier_lane_medians(read_usable_deliveries(spark, data_dir))
    )


def lane_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    classes: int = 5,
    min_deliveries: int = 10
) -> DataFrame:
    """Cluster lanes into service classes by their lead-time deciles and save the cluster centroids."""
    assignments, centroids = cluster_lanes(
        read_usable_deliveries(spark, data_dir), classes, min_deliveries
    )
    save_table(centroids, resolve_workspace(spark, out_dir) / "centres")
    return assignments


def lane_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = _LASTING_DAYS,
    min_change: float = _NOTABLE_CHANGE
) -> DataFrame:
    """Detect the order dates at which a lane's lead time had a sustained level shift.

    Orders placed before a lane's latest ``change_date`` are no longer representative of that lane.
    """
    return detect_level_shifts(
        order_day_histogram(read_usable_deliveries(spark, data_dir)),
        min_days,
        min_change,
    )


def current_level_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = _LASTING_DAYS,
    min_change: float = _NOTABLE_CHANGE
) -> DataFrame:
    """Compute each lane's range from all deliveries since its last level shift, instead of a fixed lookback.

    Stable lanes use their full history, inactive lanes still get a range, and shifted lanes exclude outdated data.
    """
    histogram = order_day_histogram(read_usable_deliveries(spark, data_dir))
    return ranges_since_last_shift(
        histogram, detect_level_shifts(histogram, min_days, min_change)
    )


def _fit_and_predict(
    kind: type, data_dir: str, out: Location, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    training_data = build_training_data(
        read_usable_deliveries(out.spark, data_dir, Period.before(training_end)),
        training_end,
    )
    test_data = read_usable_deliveries(
        out.spark, data_dir, Period(start=training_end)
    ).select(*_HELD_OUT)
    return training_data, _save_and_reload(kind.fit(training_data), out).predict(
        test_data
    )


def _save_and_reload(model, out: Location):
    save_tables(model.tables(), out / "model")
    return type(model).from_tables(load_tables(out / "model"))


def _write_metrics(metrics: DataFrame, out: Location) -> None:
    """Save and log metrics. Collecting is safe: there is one row, or one per channel and bound."""
    for row in save_table(metrics, out / "scores").collect():
        log.info("Model in %s scores %s", out.path, row.asDict())
