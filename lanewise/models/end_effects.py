"""Decompose lane lead times into supplier and destination effects."""

import math
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import Checkpoint, checkpoint

_END_KEYS = ["role", "guid"]

# Results this close to zero use an absolute tolerance instead of a relative one.
_EPSILON_DAYS = 1e-6


def adjusted_lead_times(
    lanes: DataFrame, tolerance: float = 5e-4, max_steps: int = 1_000
) -> DataFrame:
    """Return each origin's and destination's effect plus the mean ``actual_days`` across all lanes.

    The effects are a ridge regression fit of ``mean + origin effect + destination effect`` with a unit penalty.
    That gives one normal equation per endpoint: its effect times (its lane count + 1), plus the effects of the
    opposite endpoints, equals the sum of those lanes' deviations from the mean. The system is solved by conjugate
    gradients with Jacobi preconditioning, using the Chronopoulos-Gear variant that scans the lanes once per step.

    Every diagonal coefficient exceeds the sum of its row's other coefficients by one, so the largest residual bounds
    the error of every effect. Iteration stops once that bound puts every result within the relative ``tolerance``.
    """
    lanes_checkpoint = checkpoint(lanes, mean=avg("actual_days"))
    mean = lanes_checkpoint.measures["mean"] or 0.0
    edges = _links(lanes_checkpoint.rows)
    state = checkpoint(
        edges.groupBy(*_END_KEYS).agg(
            count("*").alias("lanes"),
            F.sum(col("actual_days") - mean).alias("residual"),
            *[
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ],
        )
    )
    previous_norm_sq, step_size = math.inf, 1.0
    for _ in range(max_steps):
        state = _apply_normal_equations(state, edges, mean)
        metrics = state.measures
        if not state.count or metrics["worst"] <= tolerance * max(
            metrics["smallest"], _EPSILON_DAYS
        ):
            return state.rows.select(
                *_END_KEYS, "lanes", (col("effect") + mean).alias("adjusted_days")
            )
        beta = metrics["size"] / previous_norm_sq
        previous_norm_sq = metrics["size"]
        step_size = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / step_size
        )
        state = state.narrowed(_update_effects(state.rows, beta, step_size))
    raise RuntimeError(f"The effects did not settle within {max_steps} steps")


def _links(lanes: DataFrame) -> DataFrame:
    """Expand each lane into two directed edges, one from each endpoint, with the opposite endpoint as ``far``."""
    endpoints = [
        struct(lit(role).alias("role"), col(column).alias("guid"))
        for role, column in (
            ("origin", "fabricator_guid"),
            ("destination", "warehouse_guid"),
        )
    ]
    edges = [
        struct(src.alias("near"), dst.alias("far"))
        for src, dst in permutations(endpoints)
    ]
    return lanes.select("actual_days", inline(array(*edges))).select(
        "near.*", "far", "actual_days"
    )


def _update_effects(endpoints: DataFrame, beta: float, step_size: float) -> DataFrame:
    """Move the effects by ``step_size`` along a new search direction, which weights the previous one by ``beta``."""
    direction = col("scaled") + beta * col("direction")
    direction_image = col("image") + beta * col("direction_image")
    updates = {
        "effect": col("effect") + step_size * direction,
        "residual": col("residual") - step_size * direction_image,
        "direction": direction,
        "direction_image": direction_image,
    }
    return endpoints.withColumns(updates).drop("scaled", "image")


def _apply_normal_equations(
    state: Checkpoint, edges: DataFrame, mean: float
) -> Checkpoint:
    """Compute the preconditioned residual (``scaled``), its matrix-vector product (``image``) and solver metrics."""
    residual = col("residual")
    endpoints = state.rows.withColumn("scaled", residual / (col("lanes") + 1))
    neighbor_terms = lookup_join(
        edges, state.narrowed(endpoints.select(*_END_KEYS, "scaled")), _END_KEYS
    )
    terms = endpoints.withColumn("image", residual).unionByName(
        neighbor_terms.select("far.*", col("scaled").alias("image")),
        allowMissingColumns=True,
    )
    return checkpoint(
        terms.groupBy(*_END_KEYS).agg(
            *[
                F.sum(column).alias(column)
                for column in terms.columns
                if column not in _END_KEYS
            ]
        ),
        size=F.sum(residual * col("scaled")),
        curvature=F.sum(col("image") * col("scaled")),
        worst=F.max(F.abs(residual)),
        smallest=F.min(F.abs(col("effect") + mean)),
    )
