"""Helpers for comparing Spark results with DuckDB results and with each other."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lanewise.catalog import JOBS
from lanewise.schemas import TABLE_SCHEMAS


def get_reference_sql(job_name):
    """Return a job's DuckDB reference query, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*[column.to_pylist() for column in _as_arrow(table).columns]))


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, counting duplicates, ignoring order and tolerating float rounding."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, job_name, data_dir):
    """Assert that a job's result has the same columns, types and rows as its DuckDB reference query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job_name)).to_arrow_table()
    actual = _as_arrow(result)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
