"""Data quality checks that flag typed deliveries for review. Missing values are not treated as malformed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from lanewise.functions import first_matching_label
from lanewise.functions.deliveries import warehouse_number
from lanewise.operators.prepare import filter_by_channel
from lanewise.periods import Period
from lanewise.rules import SUPPLIER
from lanewise.schemas import UNPARSED_COLUMNS

VALIDATION_ERRORS_SCHEMA = (
    "source string, column_name string, value string, row_count bigint"
)


def has_malformed_time() -> Column:
    """Return a predicate matching deliveries with an unparseable timestamp."""
    return reduce(or_, map(isnotnull, UNPARSED_COLUMNS.values()))


def find_malformed_times(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with an unparseable timestamp."""
    return _find_invalid_rows(deliveries, malformed_time=has_malformed_time())


def find_malformed_supplier_rows(deliveries: DataFrame) -> DataFrame:
    """Return supplier deliveries with an unparseable timestamp or warehouse code."""
    return _find_invalid_rows(
        filter_by_channel(deliveries, SUPPLIER),
        malformed_time=has_malformed_time(),
        malformed_warehouse_code=_has_malformed_code(),
    )


def find_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries that reports cannot parse, or that the next retention shift drops for a null receipt time."""
    return _find_invalid_rows(deliveries, **_delivery_error_conditions())


def is_invalid_delivery() -> Column:
    """Return a predicate matching the rows that :func:`find_invalid_deliveries` returns."""
    return reduce(or_, _delivery_error_conditions().values())


def summarize_validation_errors(
    history: DataFrame, retention_period: Period, batch: DataFrame
) -> DataFrame:
    """Return each invalid value that blocks a strict run from appending ``batch`` to ``history``, with its row count.

    Receipt times are validated in all rows because they determine retention. Order times and supplier warehouse codes
    are validated only in rows the updated history would contain. The chart requires a code, so a null code is an error.
    """
    tagged_history = history.withColumns(
        {"source": lit("history"), "held": retention_period.holds("date_receipt")}
    )
    combined = tagged_history.unionByName(
        batch.withColumns({"source": lit("batch"), "held": lit(True)}),
        allowMissingColumns=True,
    )
    unparsed_receipt, unparsed_order, is_retained = *map(
        col, UNPARSED_COLUMNS.values()
    ), col("held")
    has_invalid_code = (
        col("is_from_supplier") == SUPPLIER
    ) & warehouse_number().isNull()
    checks = {
        "date_receipt": (unparsed_receipt, unparsed_receipt.isNotNull()),
        "date_orders": (unparsed_order, is_retained & unparsed_order.isNotNull()),
        "warehouse_id": (col("warehouse_id"), is_retained & has_invalid_code),
    }
    check_results = [
        struct(
            lit(name).alias("column_name"),
            value.alias("value"),
            is_invalid.alias("fails"),
        )
        for name, (value, is_invalid) in checks.items()
    ]
    errors = combined.select("source", inline(array(*check_results))).filter("fails")
    return errors.groupBy("source", "column_name", "value").agg(
        count("*").alias("row_count")
    )


def _delivery_error_conditions() -> dict[str, Column]:
    return {
        "unreadable_receipt": isnull("date_receipt"),
        "malformed_time": has_malformed_time(),
        "malformed_warehouse_code": _has_malformed_code(),
    }


def _find_invalid_rows(deliveries: DataFrame, **conditions: Column) -> DataFrame:
    """Filter on the conditions directly, rather than on the derived ``reason`` column, to allow predicate pushdown."""
    return deliveries.filter(reduce(or_, conditions.values())).withColumn(
        "reason", first_matching_label(**conditions)
    )


def _has_malformed_code() -> Column:
    return isnotnull("warehouse_id") & warehouse_number().isNull()
