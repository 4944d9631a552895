"""Predict a delivery's lead time from features known when it is ordered: lane, channel, item and order time.

Delays are multiplicative, so the models are fitted on log lead time. This also makes the level a typical lead time
rather than an arithmetic mean, which outliers such as mistyped years could inflate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    rint,
    sequence,
    try_divide,
    weekday,
    when,
)

from lanewise.functions.times import (
    truncate_to_day,
    days_between,
    time_literal,
    whole_days_between,
)
from lanewise.models.additive import AdditiveModel, Factor, GroupIndex, with_predictions
from lanewise.operators.percentiles import (
    bounds,
    group_total,
    roll_up_histogram,
    running_total,
    sum_deliveries,
    with_rounded_bounds,
)
from lanewise.periods import Period
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.storage.scratch import Checkpoint, checkpoint

_CHANNEL_KEYS = ["is_from_supplier"]
_HALF_LIFE_DAYS = 30

# Ordered from coarse to fine, so a new lane falls back to its origin and a new origin to its channel. The last
# factor tracks lane drift by giving recent receipts more weight.
_COARSE_FACTORS = (
    Factor("channel", _CHANNEL_KEYS),
    Factor("origin", ["fabricator_guid", *_CHANNEL_KEYS], prior=3),
    Factor("lane", LANE_CHANNEL_COLUMNS, prior=3),
    Factor("weekday", ["order_weekday", *_CHANNEL_KEYS], prior=10, reach=1),
)
_ITEM_FACTOR = Factor("item", ["item_guid", *_CHANNEL_KEYS], prior=8, reach=1)
_RECENT_LANE_FACTOR = Factor(
    "lane_lately", LANE_CHANNEL_COLUMNS, prior=20, weight="recency", reach=1
)
_FINE_FACTORS = (_ITEM_FACTOR, _RECENT_LANE_FACTOR)
_SPREAD_FACTORS = (
    Factor("channel_spread", _CHANNEL_KEYS, reach=1),
    Factor("lane_spread", LANE_CHANNEL_COLUMNS, prior=50, reach=1),
)

# Errors are quantized in steps of 1/100 of the lane's spread and clipped at 12 spreads. Tables keyed by
# channel and step therefore have at most a few thousand rows and can be broadcast.
_STEPS_PER_SPREAD = 100
_MAX_STEP = 12 * _STEPS_PER_SPREAD
_MIN_SPREAD = 0.02


def build_training_data(usable_deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Build the training histogram from the usable deliveries received before ``cutoff``.

    Deliveries with the same features and lead time are aggregated into one weighted row, so they are scanned only once.
    """
    recency = F.pow(
        0.5, days_between("date_receipt", time_literal(cutoff)) / _HALF_LIFE_DAYS
    )
    received = usable_deliveries.filter(Period.before(cutoff).holds("date_receipt"))
    grouped = received.groupBy(
        *LANE_CHANNEL_COLUMNS, "item_guid", _order_weekday(), "lead"
    )
    histogram = checkpoint(
        grouped.agg(F.count("*").alias("deliveries"), F.sum(recency).alias("recency"))
    ).rows
    return histogram.withColumn("log_lead", log("lead"))


@dataclass(frozen=True)
class LeadTimeModel:
    """Predicts the typical lead time of an order line."""

    level: AdditiveModel

    @classmethod
    def fit(cls, training_df: DataFrame) -> LeadTimeModel:
        """Fit the model on the output of :func:`build_training_data`."""
        level, _, _ = _fit_level(training_df)
        return cls(level)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> LeadTimeModel:
        """Restore a model from the output of :meth:`tables`."""
        return cls(AdditiveModel.from_tables(tables, _COARSE_FACTORS + _FINE_FACTORS))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed to save the model."""
        return self.level.tables()

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``, at least 1, to typed order lines or deliveries."""
        return with_predictions(
            orders.select("*", _order_weekday()), level=self.level
        ).select(*orders.columns, _log_to_days(col("level")).alias("predicted_days"))


@dataclass(frozen=True)
class RangeModel:
    """Predicts the full distribution of an order line's lead time.

    It has three parts: the typical ``level``, the lane's ``spread`` around it, and a per-channel histogram
    of the ``errors`` scaled by that spread. No parametric distribution is assumed.
    """

    level: AdditiveModel
    spread: AdditiveModel
    errors: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> RangeModel:
        """Fit the model on the output of :func:`build_training_data`."""
        level, lane_index, errors = _fit_level(training_df)
        abs_errors = checkpoint(errors).rows.withColumn("miss", F.abs("error"))
        spread = AdditiveModel.fit(
            abs_errors, "miss", lane_index.numbered(*_SPREAD_FACTORS)
        )
        bins = with_predictions(abs_errors, spread=spread).groupBy(
            *_CHANNEL_KEYS, _quantize_error(col("error")).alias("step")
        )
        return cls(level, lane_index.spelled_out(spread), bins.agg(sum_deliveries()))

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> RangeModel:
        """Restore a model from the output of :meth:`tables`."""
        spread = AdditiveModel.from_tables(tables, _SPREAD_FACTORS)
        return cls(LeadTimeModel.from_tables(tables).level, spread, tables["errors"])

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed to save the model."""
        return {**self.level.tables(), **self.spread.tables(), "errors": self.errors}

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add the channel's percentile band as ``days_from`` and ``days_to`` to typed order lines or deliveries."""
        bands = bounds(
            self.errors.withColumnRenamed("step", "lead"), _CHANNEL_KEYS
        ).drop("deliveries")

        def bound_to_days(bound_col: str) -> Column:
            steps = coalesce(bound_col, lit(0.0))
            return _log_to_days(
                col("level") + _clamped_spread() * steps / _STEPS_PER_SPREAD
            ).alias(bound_col)

        with_bands = self._located(orders).join(broadcast(bands), _CHANNEL_KEYS, "left")
        return with_bands.select(
            *orders.columns, bound_to_days("days_from"), bound_to_days("days_to")
        )

    def chances_of_exceeding(
        self,
        orders: DataFrame,
        *lookups: tuple[Checkpoint, Sequence[str]],
        **thresholds: Column,
    ) -> DataFrame:
        """Add one column per keyword argument with the probability that lead time exceeds that threshold in days.

        ``lookups`` are ``(table, join keys)`` pairs joined along with the effects. Thresholds may use their columns.
        """
        count = col("deliveries")
        tail_prob = 1 - (
            running_total(count, _CHANNEL_KEYS, "step") - count
        ) / group_total(count, _CHANNEL_KEYS)
        prev_step = lag("step", default=-_MAX_STEP - 1).over(
            Window.partitionBy(*_CHANNEL_KEYS).orderBy("step")
        )
        tails = self.errors.withColumns(
            {"chance": tail_prob, "steps": sequence(prev_step + 1, "step")}
        )
        tail_lookup = broadcast(
            tails.select(*_CHANNEL_KEYS, explode("steps").alias("step"), "chance")
        )

        df = self._located(orders, *lookups)
        for name, threshold in thresholds.items():
            # Lead times are whole days, so apply a continuity correction: cut midway between adjacent days.
            threshold_step = _quantize_error(log(floor(threshold) + 0.5) - col("level"))
            probability = when(threshold < 1, 1.0).when(
                threshold >= 1, coalesce("chance", lit(0.0))
            )
            joined = df.withColumn("step", threshold_step).join(
                tail_lookup, [*_CHANNEL_KEYS, "step"], "left"
            )
            df = joined.withColumn(name, probability).drop("step", "chance")
        lookup_cols = [
            column
            for table, keys in lookups
            for column in table.rows.columns
            if column not in keys
        ]
        return df.select(*orders.columns, *lookup_cols, *thresholds)

    def risk_while_open(self, orders: DataFrame, as_of: datetime) -> DataFrame:
        """Add ``age_days`` and the ``risk`` of exceeding ``days_to``, given that a line is still open at ``as_of``."""
        with_age = orders.withColumn(
            "age_days", whole_days_between("date_orders", time_literal(as_of))
        )
        scored = self.chances_of_exceeding(
            with_age, _late=col("days_to"), _open=col("age_days") - 1
        )
        late_prob = col("_late")
        open_prob = col("_open")
        risk = when(late_prob >= open_prob, 1.0).otherwise(
            try_divide(late_prob, open_prob)
        )
        return scored.select(*with_age.columns, risk.alias("risk"))

    def _located(
        self, orders: DataFrame, *lookups: tuple[Checkpoint, Sequence[str]]
    ) -> DataFrame:
        return with_predictions(
            orders.select("*", _order_weekday()),
            *lookups,
            level=self.level,
            spread=self.spread,
        )


@dataclass(frozen=True)
class LatenessModel:
    """Predicts the probability that an order line's lead time exceeds its lane's upper bound from training."""

    ranges: RangeModel
    upper_bounds: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> LatenessModel:
        """Fit the model on the output of :func:`build_training_data`."""
        lanes = with_rounded_bounds(
            bounds(
                roll_up_histogram(training_df, *LANE_CHANNEL_COLUMNS),
                LANE_CHANNEL_COLUMNS,
            )
        )
        return cls(
            RangeModel.fit(training_df), lanes.select(*LANE_CHANNEL_COLUMNS, "days_to")
        )

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> LatenessModel:
        """Restore a model from the output of :meth:`tables`."""
        return cls(RangeModel.from_tables(tables), tables["upper_bounds"])

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed to save the model."""
        return {**self.ranges.tables(), "upper_bounds": self.upper_bounds}

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``days_to`` and the ``risk`` of exceeding it. Rows on lanes not seen in training are dropped."""
        upper_bounds = checkpoint(self.upper_bounds), LANE_CHANNEL_COLUMNS
        scored = self.ranges.chances_of_exceeding(
            orders, upper_bounds, risk=col("days_to")
        )
        return scored.filter(isnotnull("days_to")).select(
            *LANE_CHANNEL_COLUMNS, *scored.drop(*LANE_CHANNEL_COLUMNS).columns
        )


def _fit_level(training_df: DataFrame) -> tuple[AdditiveModel, GroupIndex, DataFrame]:
    """Return the fitted level model, the lane index, and the training rows with their surrogate key and ``error``.

    The coarse factors ignore items, so they are fitted on a much smaller rollup. To keep shuffles small as tables grow,
    the training rows join each effect table once, keep a running sum and drop GUIDs that are no longer needed.
    """
    by_weekday = checkpoint(
        roll_up_histogram(
            training_df, *LANE_CHANNEL_COLUMNS, "order_weekday", "log_lead"
        )
    ).rows
    coarse_model = AdditiveModel.fit(by_weekday, "log_lead", _COARSE_FACTORS)
    lane_index = GroupIndex(by_weekday, LANE_CHANNEL_COLUMNS, "lane_number")
    columns = [
        lane_index.column,
        *_CHANNEL_KEYS,
        "deliveries",
        "recency",
        "log_lead",
        "level",
    ]
    error = (col("log_lead") - col("level")).alias("error")

    def add_effects(df: DataFrame, model: AdditiveModel) -> DataFrame:
        return (
            with_predictions(df, rise=model)
            .withColumn("level", col("level") + col("rise"))
            .select(*columns)
        )

    indexed = with_predictions(
        training_df, (lane_index.table, lane_index.keys), level=coarse_model
    ).select("item_guid", *columns)
    # Sort by item so that repeated GUIDs compress well.
    by_item = checkpoint(
        indexed.sortWithinPartitions("item_guid", lane_index.column)
    ).rows
    item_model = AdditiveModel.fit(by_item.select("*", error), "error", [_ITEM_FACTOR])
    by_lane = checkpoint(add_effects(by_item, item_model)).rows
    recency_model = AdditiveModel.fit(
        by_lane.select("*", error), "error", lane_index.numbered(_RECENT_LANE_FACTOR)
    )
    level = AdditiveModel(
        [
            *coarse_model.effects,
            *item_model.effects,
            *lane_index.spelled_out(recency_model).effects,
        ]
    )
    return (
        level,
        lane_index,
        add_effects(by_lane, recency_model).select(
            lane_index.column, *_CHANNEL_KEYS, "deliveries", error
        ),
    )


def _order_weekday() -> Column:
    return weekday(truncate_to_day("date_orders")).alias("order_weekday")


def _log_to_days(log_days: Column) -> Column:
    return greatest(exp(log_days), lit(1.0))


def _clamped_spread() -> Column:
    return greatest("spread", lit(_MIN_SPREAD))


def _quantize_error(error: Column) -> Column:
    steps = rint(error / _clamped_spread() * _STEPS_PER_SPREAD)
    return greatest(least(steps, lit(_MAX_STEP)), lit(-_MAX_STEP)).cast("int")
