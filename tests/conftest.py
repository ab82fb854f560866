"""Shared fixtures for the Spark session, test datasets and job runs."""

import os
from pathlib import Path

import pytest

from tests.gyms import Gym, settings
from tests.messy_gym import generate_messy_tables
from tests.runs import Run, run_concurrently, run_job
from turnstile.session import TASK_ROWS_SETTING, ROUND_ROWS_SETTING, build_session

# Force small tables through the large-table code paths: hot keys, many slices and no
# broadcast joins.
LARGE_TABLE_SETTINGS = {
    TASK_ROWS_SETTING: "6",
    ROUND_ROWS_SETTING: "120",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Whole-stage codegen slows down tiny inputs, but the sample tables use it to match production.
SAMPLE_SETTINGS = {"spark.sql.codegen.wholeStage": "true"}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.wholeStage": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_gym():
    return Gym(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_gym(tmp_path_factory):
    return Gym.write(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_gym(tmp_path_factory):
    return Gym.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "messy"])
def finished_runs(request, spark, tmp_path_factory):
    """Run each job required by the selected tests once. Messy tables use large-table settings."""
    gym = request.getfixturevalue(f"{request.param}_gym")
    out_dir = tmp_path_factory.mktemp("runs")
    dependent_tests = [
        item for item in request.session.items if "finished_runs" in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["run"] for item in dependent_tests)
    with settings(
        spark, LARGE_TABLE_SETTINGS if request.param == "messy" else SAMPLE_SETTINGS
    ):
        return run_concurrently(
            lambda job: run_job(spark, job, gym, out_dir / job.__name__), jobs
        )


@pytest.fixture
def run(request, finished_runs) -> Run:
    return finished_runs[request.param].result()


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def make_gym(tmp_path_factory):
    """Return a factory that writes the given rows as input tables and returns their folder."""
    return lambda **tables: Gym.write(tmp_path_factory.mktemp("gym"), **tables).folder
