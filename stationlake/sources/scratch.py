"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.storage import NO_CHECKSUM_OPTIONS, OwnedFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_scratch_root()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique scratch folder, deleted when the enclosing `scratch_scope` (if any) exits."""
    folder = OwnedFolder(spark, f"{scratch_root(spark)}/stationlake", prefix)
    register_cleanup(folder.remove)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    return scratch_folder(spark, prefix).path


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run `callback` when the enclosing `scratch_scope` exits. No-op outside a scope."""
    if scope := _current_scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Job output must be stored elsewhere."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, using `spark` if given.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics: a small result is broadcast before the other side of a join is shuffled, and
    a large one falls back to a shuffle join.
    """
    spark = spark or rows.sparkSession
    return _read_materialized(scratch_path(spark, "rows"), rows, spark)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step`, then delete the step's intermediate scratch data."""
    path = scratch_path(spark, "rows")
    with scratch_scope():
        return _read_materialized(path, step(), spark)


def _read_materialized(path: str, rows: DataFrame, spark: SparkSession) -> DataFrame:
    rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@functools.cache
def _local_scratch_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="stationlake-")
