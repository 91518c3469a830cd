import pytest

from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="package")
def spark(spark):
    """A session with low parallelism, to avoid starting many Python workers for tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture(scope="package")
def shuffling_spark(spark):
    """Like ``spark``, with broadcast joins disabled so small tables exercise the large-table code paths."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.leafNodeDefaultParallelism"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
