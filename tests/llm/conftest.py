"""Fixtures for test corpora and a Spark session that forces the large-corpus code paths."""

import os

import pytest

from tests.conftest import SAMPLE_SETTINGS
from tests.gyms import settings
from tests.llm.corpora import make_dataframe, make_edge_case_documents
from turnstile.llm.blocks import BLOCK_ENTRIES_SETTING, FAN_OUT_SETTING
from turnstile.sources.scratch import materialize


@pytest.fixture(scope="session")
def cluster(spark):
    """Create a session with tiny blocks, multi-hop routing, no coalescing and no broadcast joins."""
    session = spark.newSession()
    session.conf.set(BLOCK_ENTRIES_SETTING, "1500")
    session.conf.set(FAN_OUT_SETTING, "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(cluster, odd_rows):
    return materialize(make_dataframe(cluster, odd_rows))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_dataframe(spark, []))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(autouse=True)
def sample_settings(request, spark):
    with settings(
        spark, SAMPLE_SETTINGS if "sample_dir" in request.fixturenames else {}
    ):
        yield
