"""Aggregate expressions over a lead-time histogram (rows of ``lead`` and ``deliveries``).

Levels range from 0 to 100. Percentiles are exact and use linear interpolation at the zero-based rank ``(n - 1) p``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile, try_divide, when

from lanewise.functions import ColumnOrName, as_column
from lanewise.rules import PERCENTILE_BANDS, Bands


def percentiles(
    levels: Sequence[float],
    value: ColumnOrName = "lead",
    weight: ColumnOrName = "deliveries",
) -> Column:
    """Return an array with one percentile per level. Selecting several elements computes the aggregate only once."""
    return percentile(value, [level / 100 for level in levels], as_column(weight))


def named_percentiles(
    value: ColumnOrName = "lead", weight: ColumnOrName = "deliveries", **levels
) -> list[Column]:
    """Return one percentile column per keyword argument, e.g. ``named_percentiles(p50=50, p90=90)``."""
    values = percentiles(list(levels.values()), value, weight)
    return [values[index].alias(name) for index, name in enumerate(levels)]


def median(value: ColumnOrName = "lead", weight: ColumnOrName = "deliveries") -> Column:
    """Return the weighted median, averaging the two middle values for an even count; null if all weights are zero."""
    return percentile(value, 0.5, as_column(weight))


def mean(value: ColumnOrName = "lead", weight: ColumnOrName = "deliveries") -> Column:
    """Return the weighted mean; null if all weights are zero."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def band_levels(bands: Bands = PERCENTILE_BANDS) -> list[float]:
    """Return each channel's lower and upper percentile levels, in the order :func:`select_channel_band` expects."""
    return [level for band in bands.values() for level in band]


def select_channel_band(
    values: Column, bands: Bands = PERCENTILE_BANDS
) -> tuple[Column, Column]:
    """Select the lower and upper bounds for the row's channel from an array of values at :func:`band_levels`.

    Spark requires constant percentile levels, so all channels' bounds are computed and the matching pair is selected.
    """
    channel = col("is_from_supplier")
    lower, upper = (
        coalesce(
            *[
                when(channel == key, values[2 * index + offset])
                for index, key in enumerate(bands)
            ]
        )
        for offset in (0, 1)
    )
    return lower, upper


def round_bound(days: ColumnOrName) -> Column:
    """Round a bound to six decimals. Interpolation can give 7.000000000000001, which must not compare above 7."""
    return F.round(days, 6)
