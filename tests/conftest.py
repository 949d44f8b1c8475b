import os

import pytest
from pyspark.sql import SparkSession

from newsloom.jobs.setup import copy_missing_tables
from newsloom.operators import graph, joins, keywords, topics
from newsloom.operators.facts import LoadSettings
from newsloom.sources.warehouse import ParquetDataset, Warehouse
from tests import awkward_data
from tests.random_data import RandomTables
from tests.support import settings, write_tables

# Reduce startup overhead, since the test suite runs thousands of tiny Spark jobs.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time to catch any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(shared_dir))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=FAST_STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated tables with a few thousand records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of handwritten edge cases covering nulls, ties, duplicates and malformed input."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def random_dir(tmp_path_factory):
    """Directory of random low-cardinality data, to cover unforeseen mixes of ties and nulls."""
    return write_tables(
        tmp_path_factory.mktemp("random"), **RandomTables(seed=3).tables()
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def awkward(spark, awkward_dir):
    return ParquetDataset(spark, awkward_dir)


@pytest.fixture
def load_settings(awkward):
    return LoadSettings.read(awkward)


@pytest.fixture
def warehouse(spark, awkward, tmp_path):
    """A warehouse seeded with the edge-case dimensions and no facts."""
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    copy_missing_tables(awkward, seeded_warehouse)
    return seeded_warehouse


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins, inlining and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_COMMON_KEYS", 3)
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(topics, "MAX_INLINE_RULES", 0)
    monkeypatch.setattr(keywords, "MAX_INLINE_STOP_WORDS", 0)
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_settings):
        yield
