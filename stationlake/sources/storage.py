"""Directory operations on the Hadoop file systems configured for the Spark session.

This module handles only paths and small marker files; Spark tasks read and write the data.
"""

import secrets
import uuid
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.transfer import get_arrow_filesystem

# Writer options for mounted (`file:`) storage; ignored elsewhere. Parquet has its own checksums,
# and Hadoop's `.crc` sidecar files make workloads with many small writes a third slower.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

SHARED_MOUNTS_CONF = "spark.stationlake.mountsAreShared"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_PARALLEL_RENAMES = 16


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self / name)

    @property
    def is_mounted(self) -> bool:
        """Whether this is a `file:` path, where multiple tasks can write ranges of the same file.

        On a cluster such paths are node-local by default, so this raises unless the path is under
        the shared scratch directory or `spark.stationlake.mountsAreShared` is true.
        """
        if not self.path.startswith("file:"):
            return False
        spark = self.spark
        scratch_dir = self.spark.conf.get("spark.checkpoint.dir", None)
        if not (
            spark.sparkContext.master.startswith("local")
            or spark.conf.get(SHARED_MOUNTS_CONF, "false").lower() == "true"
            or (
                scratch_dir
                and self.path.startswith(Folder(spark, scratch_dir).path + "/")
            )
        ):
            raise ValueError(
                f"Set {SHARED_MOUNTS_CONF} if all executors see the same {self.path}"
            )
        return True

    def setting(self, key: str) -> str | None:
        """Return a Hadoop configuration value from the folder's file system."""
        return self._fs.getConf().get(key) or None

    def for_tasks(self) -> SubTreeFileSystem:
        """Return the folder as an Arrow file system for Python tasks, resolving `viewfs:` paths."""
        if not self.path.startswith("viewfs:"):
            return get_arrow_filesystem(self.path, self.setting)
        base = self._at("")
        while not self._fs.exists(base):
            base = base.getParent()
        resolved = self._fs.resolvePath(base).toString() + self.path.removeprefix(
            base.toString()
        )
        return Folder(self.spark, resolved).for_tasks()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._at(name))

    def create(self, name: str = "") -> None:
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"Could not create {self / name}")

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        )

    def data_files(self, name: str = "") -> list[str]:
        """Recursively list the files under `name` that Spark would read, relative to `name`."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        prefix = (self / name).split(":", 1)[1].lstrip("/") + "/"
        paths = input_files(reader.text(escape_glob(self / name)))
        return [path.split(prefix, 1)[1] for path in paths]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str, target: "Folder | None" = None) -> None:
        """Rename an entry within this folder, or into `target` on the same file system."""
        target = target or self
        move_error = OSError(f"Could not move {self / name} to {target / new_name}")
        try:
            moved = self._fs.rename(self._at(name), target._at(new_name))
        except Py4JJavaError as error:
            raise move_error from error
        if not moved:
            raise move_error

    def hand_over(self, files: Collection[str], target: "Folder") -> None:
        """Move `files` to the same relative paths in `target`, skipping those already moved.

        This is idempotent, so it is safe to retry after an interruption.
        """

        def move_file(file: str) -> None:
            try:
                self.move(file, file, target)
            except OSError:
                if self.exists(file) or not target.exists(file):
                    raise

        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(target.create, {file.rpartition("/")[0] for file in files}))
            list(pool.map(move_file, files))

    def adopt(self, source: str, files: Iterable[str]) -> None:
        """Move `files` from the subfolder `source` to the same relative paths in this folder.

        A subfolder that doesn't exist here yet is moved with a single rename. Nothing is ever
        overwritten, so an interrupted move can be retried with the remaining files.
        """

        def merge(name: str, subpaths: list[str]) -> list[tuple[str, list[str]]]:
            if self.exists(name):
                return _group_by_first_path_component(subpaths, f"{name}/")
            self.move(f"{source}/{name}", name)
            return []

        level = _group_by_first_path_component(files, "")
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            while level:
                level = [
                    entry
                    for children in pool.map(merge, *zip(*level))
                    for entry in children
                ]

    def _at(self, name: str):
        return self._path_type(self / name)


class OwnedFolder(Folder):
    """A uniquely named folder. Only this type supports deletion, as it has no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or the entry `name` within it."""
        if ".." in name.split("/"):
            raise ValueError(f"{name} leads out of {self.path}")
        self._fs.delete(self._at(name), True)


def append_options() -> dict[str, object]:
    """Return writer options for a single append to a folder that previous jobs have written to.

    Hadoop commits all completed task output under its application attempt ID, which is otherwise
    always 0. A unique ID prevents the append from committing orphaned output from a killed job.
    """
    return {
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        **NO_CHECKSUM_OPTIONS,
    }


def input_files(df: DataFrame) -> list[str]:
    """Return URL-decoded `df.inputFiles()`, fetched in one Py4J call instead of two per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    uris = string_utils.join("\n", df._jdf.inputFiles())
    return [unquote(uri) for uri in uris.split("\n") if uri]


def count_input_files(df: DataFrame) -> int:
    """Trigger file listing for `df` and return the count, without transferring paths to Python."""
    return len(df._jdf.inputFiles())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def _group_by_first_path_component(
    files: Iterable[str], prefix: str
) -> list[tuple[str, list[str]]]:
    groups: dict[str, list[str]] = {}
    for file in files:
        first, _, rest = file.partition("/")
        subpaths = groups.setdefault(prefix + first, [])
        if rest:
            subpaths.append(rest)
    return list(groups.items())
