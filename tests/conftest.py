import os
import uuid

import pytest

from branchwork.session import build_session
from branchwork.sources.database import Database
from tests.networks import build_small_network, generate_edge_case_network
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("branchwork tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with broadcast joins disabled, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def scattering_spark(spark):
    """Like ``shuffling_spark``, with AQE partition coalescing disabled to expose the row distribution across tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), build_small_network())


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("unruly"), generate_edge_case_network(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def database(spark):
    """An empty Derby database embedded in the Spark JVM, so no server is required."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=4
    )
