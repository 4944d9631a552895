"""Column expressions that use only Spark's built-in functions and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column for either a column or a column name, as Spark's built-in functions accept both."""
    return col(value) if isinstance(value, str) else value


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first keyword argument whose condition is true, or ``otherwise`` if none is."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(otherwise)
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Use only as a top-level column.

    Spark inlines a regular column's expression into every filter that references it. Those filters cannot be pushed
    below a generator, so an expensive expression is evaluated once per row regardless of how many filters use it.
    """
    return explode(array(value))
