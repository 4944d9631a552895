"""Tests that corpus jobs with a SQL equivalent match their DuckDB reference queries."""

import duckdb
import pytest

from lanewise.llm import jobs, jobs_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("name", ["exact_copies", "benchmark_overlap", "near_copies"])
def test_job_matches_reference_sql_on_sample_tables(
    spark, sample_dir, sample_table, name
):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, sample_table(table))
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    actual = getattr(jobs, name)(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
