"""Fixtures shared by all tests."""

import os
import threading
from contextlib import ExitStack
from pathlib import Path

import pytest

from lanewise.session import build_session
from lanewise.storage.location import Location
from tests.building import generate_edge_case_tables, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the fake web services defined in the tests.
    project_root = str(Path(__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        cores=os.cpu_count(), settings={"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def out(spark, tmp_path):
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def plans_run(spark):
    """Provide a function that runs an action and returns the physical plans of the queries it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(count):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(i) for i in range(executions.size())]

    def capture_plans(action):
        last_execution_id = max(
            (execution.executionId() for execution in get_latest_executions(1)),
            default=-1,
        )
        action()
        return [
            execution.physicalPlanDescription()
            for execution in get_latest_executions(200)
            if execution.executionId() > last_execution_id
        ]

    return capture_plans


@pytest.fixture
def bytes_shuffled(spark):
    """Provide a function that runs an action and returns its shuffle write size in bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(action):
        bytes_before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - bytes_before

    return measure_shuffle_bytes


@pytest.fixture
def rows_read(spark):
    """Provide a function that runs an action and returns the number of rows its tasks read from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_rows_by_stage():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(200)
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    def count_input_rows(action):
        last_stage_id = max(get_input_rows_by_stage(), default=-1)
        action()
        return sum(
            row_count
            for stage_id, row_count in get_input_rows_by_stage().items()
            if stage_id > last_stage_id
        )

    return count_input_rows


@pytest.fixture
def despite_stops(monkeypatch):
    """Provide a function that reruns a job until it completes, injecting a failure after a few commits per attempt.

    With one commit per attempt, the job fails right after each commit; otherwise it fails just before the first
    commit over the limit.
    """
    original_add_file = Location.add_file

    def run_with_failures(job, commits_per_attempt=1):
        for attempt in range(200):
            commit_permits = threading.Semaphore(commits_per_attempt if attempt else 0)

            def add_file_or_fail(location, name, text, commit_permits=commit_permits):
                if not commit_permits.acquire(blocking=False):
                    raise InterruptedError("stopped on purpose")
                original_add_file(location, name, text)
                if commits_per_attempt == 1:
                    raise InterruptedError("stopped on purpose")

            with monkeypatch.context() as patch:
                patch.setattr(Location, "add_file", add_file_or_fail)
                try:
                    result = job()
                except Exception as error:
                    if "stopped on purpose" not in str(error):
                        raise
                    continue
            assert attempt, "the job committed nothing"
            return result
        raise AssertionError("the job makes no progress")

    return run_with_failures
