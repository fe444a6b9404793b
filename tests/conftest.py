import os
import uuid

import pytest
from pyspark.sql import SparkSession

from stationlake.session import session_options
from stationlake.table.catalog import Database, Table, create_database, create_table

# Without its native library, Hadoop spawns a subprocess for each file it writes.
JVM_OPTIONS = "-XX:+UseParallelGC -Xmn512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    root = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # Codegen dominates small jobs; these two settings share its cache across tests and sessions.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        .config("spark.checkpoint.dir", str(root / "scratch"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def database(spark, tmp_path) -> Database:
    # The space in the directory name makes every test exercise path and URI escaping.
    return create_database(spark, str(tmp_path / "the lake"), f"db_{uuid.uuid4().hex}")


@pytest.fixture
def table(database) -> Table:
    return create_table(database)


@pytest.fixture(params=["mounted", "hadoop_only"])
def root(request, spark, tmp_path):
    """Yield `tmp_path` as a local path or as a ViewFS URI that only Hadoop can resolve."""
    if request.param == "mounted":
        yield str(tmp_path)
        return
    mount_table = f"lake{uuid.uuid4().hex}"
    with session_options(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./root": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/root"
