"""Cold-start lead time estimates for new supplier lanes, based on other lanes with the same origin or destination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, greatest, least, lit, log, pmod

from lanewise.models.additive import AdditiveModel, Factor, with_predictions
from lanewise.operators.percentiles import build_lead_histogram, compute_medians
from lanewise.operators.prepare import filter_by_channel
from lanewise.rules import SUPPLIER
from lanewise.schemas import LANE_COLUMNS

_NUM_FOLDS = 10
_NO_FOLD = -1

# Number of deliveries at which a lane's median gets full weight.
_FULL_WEIGHT_DELIVERIES = 10

_FACTORS = (
    Factor("overall", ["left_out"], weight="trust"),
    Factor("origin", ["left_out", "fabricator_guid"], prior=0.2, weight="trust"),
    Factor("destination", ["left_out", "warehouse_guid"], prior=1, weight="trust"),
)


def supplier_lane_medians(usable_deliveries: DataFrame) -> DataFrame:
    """Return each supplier lane's number of ``deliveries`` and median lead time as ``actual_days``."""
    return compute_medians(
        build_lead_histogram(
            filter_by_channel(usable_deliveries, SUPPLIER), *LANE_COLUMNS
        ),
        LANE_COLUMNS,
        "actual_days",
    )


@dataclass(frozen=True)
class NewLaneModel:
    """Models a lane's lead time as the product of an overall level, a supplier factor and a destination factor.

    The model is fitted on all lanes and, in the same passes, once with each of ten folds held out. These
    cross-validation fits measure how well it performs on unseen lanes.
    """

    effects: AdditiveModel

    @classmethod
    def fit(cls, lanes: DataFrame) -> NewLaneModel:
        """Fit the model on the output of :func:`supplier_lane_medians`."""
        replicated = lanes.withColumn(
            "left_out", explode(lit([_NO_FOLD, *range(_NUM_FOLDS)]))
        )
        training_df = replicated.filter(col("left_out") != _assign_fold()).withColumns(
            {
                "log_days": log("actual_days"),
                "trust": least(col("deliveries") / _FULL_WEIGHT_DELIVERIES, lit(1.0)),
            }
        )
        return cls(AdditiveModel.fit(training_df, "log_days", _FACTORS))

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> NewLaneModel:
        """Restore a model from the output of :meth:`tables`."""
        return cls(AdditiveModel.from_tables(tables, _FACTORS))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed to save the model."""
        return self.effects.tables()

    def predict(self, lanes: DataFrame) -> DataFrame:
        """Add ``estimated_days`` to seen or unseen supplier-destination pairs, using the fit on all lanes."""
        return self._estimate(lanes, lit(_NO_FOLD))

    def predict_as_new(self, lanes: DataFrame) -> DataFrame:
        """Add each lane's out-of-fold prediction as ``estimated_days``."""
        return self._estimate(lanes, _assign_fold())

    def _estimate(self, lanes: DataFrame, held_out_fold: Column) -> DataFrame:
        predictions = with_predictions(
            lanes.withColumn("left_out", held_out_fold), log_days=self.effects
        )
        return predictions.select(
            *lanes.columns, greatest(exp("log_days"), lit(1.0)).alias("estimated_days")
        )


def _assign_fold() -> Column:
    return pmod(F.hash(*LANE_COLUMNS), lit(_NUM_FOLDS))
