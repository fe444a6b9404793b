"""Spark sessions configured for the data lake's storage and catalog."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

ENVIRONMENT_PREFIX = "STATIONLAKE_"

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A task needs about 100 MB of memory to sort or group this many observations.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class LakeSettings:
    """Data lake connection settings. Defaults to local paths and an in-memory catalog.

    Without explicit keys, the S3 connector uses its default credential provider chain.
    """

    master: str | None = None
    checkpoint_dir: str | None = None
    metastore_uri: str | None = None
    s3_endpoint: str | None = None
    s3_region: str | None = None
    s3_access_key: str | None = field(default=None, repr=False)
    s3_secret_key: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "LakeSettings":
        """Read each setting from ``STATIONLAKE_<NAME>``, e.g. ``STATIONLAKE_S3_ENDPOINT``."""
        return cls(
            **{
                setting.name: environment.get(ENVIRONMENT_PREFIX + setting.name.upper())
                or None
                for setting in fields(cls)
            }
        )

    def spark_options(self) -> dict[str, str]:
        """Return the Spark configuration for these settings."""
        options = {
            "spark.master": self.master,
            "spark.checkpoint.dir": self.checkpoint_dir,
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.cbo.enabled": "true",
            # Broadcast joins are chosen by file size, but rows are several times larger in memory.
            "spark.sql.sources.fileCompressionFactor": "5",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER,
            "spark.hadoop.fs.s3a.endpoint": self.s3_endpoint,
            "spark.hadoop.fs.s3a.endpoint.region": self.s3_region,
            "spark.hadoop.fs.s3a.access.key": self.s3_access_key,
            "spark.hadoop.fs.s3a.secret.key": self.s3_secret_key,
        }
        if self.s3_endpoint:
            # Self-hosted object stores address buckets by path, not by host name.
            options["spark.hadoop.fs.s3a.path.style.access"] = "true"
        if self.metastore_uri:
            options["spark.sql.catalogImplementation"] = "hive"
            options["spark.hadoop.hive.metastore.uris"] = self.metastore_uri
        return {key: value for key, value in options.items() if value is not None}


def get_spark_session(
    settings: LakeSettings | None = None, name: str = "stationlake"
) -> SparkSession:
    """Get or create a session using `settings`, read from the environment by default."""
    options = (settings or LakeSettings.from_environment()).spark_options()
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set runtime options and restore the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, options: Mapping[str, object]) -> SparkSession:
    """Clone `spark` with `options` overridden, so a lazy plan retains them until execution."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited_options = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in {**inherited_options, **options}.items():
        new_session.conf.set(key, str(value))
    return new_session


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def num_tasks_for_rows(n_rows: int) -> int:
    """Return the number of tasks needed to process `n_rows` with bounded memory per task."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def session_for_rows(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session that limits rows per task when scanning or shuffling `n_rows` observations.

    Spark sizes tasks by compressed bytes, and an observation compresses to about ten, so by default
    a task would group or sort millions of rows. For small inputs, `spark` is returned unchanged.
    """
    if (n_tasks := num_tasks_for_rows(n_rows)) <= get_parallelism(spark):
        return spark
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = {
        "spark.sql.files.maxPartitionBytes": 16 * ROWS_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * ROWS_PER_TASK,
        "spark.sql.shuffle.partitions": max(n_tasks, shuffle_partitions),
    }
    return clone_session(spark, options)


def listing_options(spark: SparkSession) -> dict[str, object]:
    """Return options to list paths with one task per core; one per path is mostly overhead."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        )
    }
