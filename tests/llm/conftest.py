"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_rows


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    return lambda name, *columns: pq.read_table(
        f"{sample_dir}/{name}.parquet", columns=list(columns) or None
    )


@pytest.fixture(scope="session")
def sample_docs(sample_table):
    return dict(collect_rows(sample_table("documents", "doc_id", "text")))


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
