"""Additive models that predict a target as a sum of group effects, such as channel + origin + lane + item."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from lanewise.operators.joins import lookup_join, lookup_join_many
from lanewise.session import run_concurrently
from lanewise.storage.scratch import Checkpoint, checkpoint


@dataclass(frozen=True)
class Factor:
    """A categorical factor with one effect per group of ``keys``.

    ``prior`` is the weight of zero-effect pseudo-observations, which shrinks the effects of small groups toward zero.
    ``weight`` names the sample weight column, and ``reach`` clips each residual to limit the influence of outliers.
    """

    name: str
    keys: Sequence[str]
    prior: float = 0.0
    weight: str = "deliveries"
    reach: float = float("inf")


@dataclass(frozen=True)
class AdditiveModel:
    """A model with one table of effects per factor. Unseen groups and null keys contribute zero."""

    effects: Sequence[tuple[Factor, Checkpoint]] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, target_col: str, factors: Sequence[Factor]
    ) -> AdditiveModel:
        """Fit each factor in order to the residuals of the previous ones. Scans ``rows`` once per factor."""
        return cls().refined(rows, target_col, factors)

    def refined(
        self, rows: DataFrame, target_col: str, factors: Sequence[Factor]
    ) -> AdditiveModel:
        """Return this model extended with more factors. ``rows`` may have a finer grain than in earlier fits."""
        model = self
        for factor in factors:
            residual = col(target_col) - col("_fitted")
            clipped_residual = greatest(
                least(residual, lit(factor.reach)), lit(-factor.reach)
            )
            weight = col(factor.weight)
            effect = try_divide(
                F.sum(weight * clipped_residual), F.sum(weight) + factor.prior
            ).alias("effect")
            groups = (
                with_predictions(rows, _fitted=model)
                .dropna(subset=list(factor.keys))
                .groupBy(*factor.keys)
            )
            model = AdditiveModel(
                [*model.effects, (factor, checkpoint(groups.agg(effect)))]
            )
        return model

    @classmethod
    def from_tables(
        cls, tables: Mapping[str, DataFrame], factors: Sequence[Factor]
    ) -> AdditiveModel:
        """Restore a model from the output of :meth:`tables`."""
        spark = tables[factors[0].name].sparkSession
        checkpoints = run_concurrently(
            spark, *[partial(checkpoint, tables[factor.name]) for factor in factors]
        )
        return cls(list(zip(factors, checkpoints)))

    def tables(self) -> dict[str, DataFrame]:
        """Return the effect tables keyed by factor name, for saving or inspection."""
        return {factor.name: effects.rows for factor, effects in self.effects}


class GroupIndex:
    """A numeric surrogate key per group of ``keys``, stored in ``column`` to replace long keys during fitting."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], column: str):
        self.keys, self.column = list(keys), column
        self.table = checkpoint(
            rows.select(*keys)
            .distinct()
            .withColumn(column, monotonically_increasing_id())
        )

    def numbered(self, *factors: Factor) -> list[Factor]:
        """Return the factors, switching those grouped by this index's keys to the surrogate key."""
        return [
            (
                replace(factor, keys=[self.column])
                if list(factor.keys) == self.keys
                else factor
            )
            for factor in factors
        ]

    def spelled_out(self, model: AdditiveModel) -> AdditiveModel:
        """Restore the natural keys in a model fitted with :meth:`numbered` factors."""
        effects = []
        for factor, table in model.effects:
            if factor.keys == [self.column]:
                table = checkpoint(
                    lookup_join(self.table.rows, table, factor.keys).select(
                        *self.keys, "effect"
                    )
                )
                factor = replace(factor, keys=self.keys)
            effects.append((factor, table))
        return AdditiveModel(effects)


def with_predictions(
    rows: DataFrame, *lookups: tuple[Checkpoint, Sequence[str]], **models: AdditiveModel
) -> DataFrame:
    """Add one prediction column per keyword argument, holding the sum of each row's effects in that model.

    ``lookups`` are extra ``(table, join keys)`` pairs. Their columns are joined on within the same shuffles.
    """
    tables = {}
    predictions = dict.fromkeys(models, lit(0.0))
    for name, model in models.items():
        for factor, effects in model.effects:
            column = f"_{name}_{factor.name}"
            tables[column] = (
                effects.narrowed(effects.rows.withColumnRenamed("effect", column)),
                factor.keys,
            )
            predictions[name] += coalesce(column, lit(0.0))
    return (
        lookup_join_many(rows, [*tables.values(), *lookups], "left")
        .withColumns(predictions)
        .drop(*tables)
    )
