"""Compare each job that has an exact expected result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.catalog import EXAMPLES
from lanewise.schemas import TABLE_SCHEMAS
from tests.building import session_settings, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql

EXACT_JOBS = [name for name in EXAMPLES if get_reference_sql(name)]


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs of selected tests using the calling fixture concurrently, as each is too small to saturate Spark."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), EXAMPLES[name]
            )
            for name in job_names
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def usual_awkward_runs(request, spark, awkward_dir):
    return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    assert_matches_sql(sample_runs[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_cases_in_other_time_zone_without_broadcasts(
    awkward_runs, awkward_dir, name
):
    assert_matches_sql(awkward_runs[name].result(), name, awkward_dir)


@pytest.mark.parametrize("name", [name for name in EXAMPLES if name not in EXACT_JOBS])
def test_jobs_without_reference_sql_are_independent_of_time_zone_and_broadcasts(
    awkward_runs, usual_awkward_runs, name
):
    assert awkward_runs[name].result().num_rows or name == "lane_change_points"
    assert_same_rows(awkward_runs[name].result(), usual_awkward_runs[name].result())


@pytest.mark.parametrize("name", EXAMPLES)
def test_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if get_reference_sql(name):
        assert_matches_sql(result, name, empty_dir)
    else:
        assert result.num_rows == 0
