"""Tests for file I/O on mounted and non-mounted storage. Names, lines and keys are synthetic."""

import pickle
import uuid

import pyarrow as pa
import pytest

from stationlake.operators.frames import create_local_dataframe
from stationlake.session import session_options
from stationlake.sources import transfer
from stationlake.sources.appends import IdempotentAppender
from stationlake.sources.files import list_files, scan_delimited
from stationlake.sources.line_writer import write_files
from stationlake.sources.storage import SHARED_MOUNTS_CONF, Folder
from stationlake.table.catalog import create_database, create_table, scan_table
from stationlake.table.compaction import compact_partitions
from tests.builders import to_multiset, file_counts, make_observation, store

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def test_write_files_restores_archived_lines_byte_for_byte(spark, root, tmp_path):
    files = {
        "a b%41é.csv": ["\ufefffirst\r", "", *(f"line {i}" for i in range(9_000))],
        "B.csv": [""],
    }
    rows = [(name, 3 * i, line) for name in files for i, line in enumerate(files[name])]
    write_files(
        create_local_dataframe(spark, reversed(rows), LINE_SCHEMA).repartition(3),
        f"{root}/raw",
    )

    expected = {
        name: "".join(f"{line}\n" for line in files[name]).encode() for name in files
    }
    assert {
        path.name: path.read_bytes() for path in tmp_path.glob("raw/[!.]*")
    } == expected
    assert dict(list_files(spark, f"{root}/raw").collect()) == {
        name: len(content) for name, content in expected.items()
    }


def test_round_trips_file_names_spark_treats_as_hidden_or_compressed(spark, root):
    names = ["_a.csv", ".a b+c", "a.gz", "a:b", "a/b", "%_a.csv%", "%", "", "a%b"]
    lines = [(name, 1, f"<{name}>") for name in names]
    write_files(create_local_dataframe(spark, lines, LINE_SCHEMA), f"{root}/raw")
    actual = to_multiset(scan_delimited(spark, f"{root}/raw"), "file_name", "line")
    assert actual == {(name, f"<{name}>"): 1 for name in names}
    assert to_multiset(scan_delimited(spark, f"{root}/raw", ["a.gz"]), "line") == {
        ("<a.gz>",): 1
    }


def test_mounted_folders_on_cluster_require_shared_mounts_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert Folder(spark, f"{spark.conf.get('spark.checkpoint.dir')}/rows").is_mounted
    with pytest.raises(ValueError, match="all executors"):
        write_files(create_local_dataframe(spark, [], LINE_SCHEMA), str(tmp_path))
    with session_options(spark, {SHARED_MOUNTS_CONF: "true"}):
        assert Folder(spark, str(tmp_path)).is_mounted


def test_retries_transient_errors():
    errors = [OSError("busy"), OSError("still busy")]

    def flaky_step(row: dict) -> dict:
        if errors:
            raise errors.pop()
        return {"status": "done"}

    batch = pa.record_batch({"status": ["new"], "error": pa.nulls(1, pa.string())})
    assert next(transfer.make_file_mapper(flaky_step)([batch])).to_pylist() == [
        {"status": "done", "error": None}
    ]


def test_append_is_idempotent_per_token(spark, root):
    for token, n_rows in (("first", 2), ("first", 5), ("second", 1)):
        IdempotentAppender(spark, f"{root}/rows").append(
            token, spark.range(n_rows).write.parquet
        )
    assert to_multiset(spark.read.parquet(f"{root}/rows")) == {(0,): 2, (1,): 1}


def test_compaction(spark, root):
    table = create_table(
        create_database(spark, f"{root}/lake", f"db_{uuid.uuid4().hex}")
    )
    store(table, [make_observation(country="X/'Q")] * 11, rows_per_file=1)
    compact_partitions(table)
    assert file_counts(table) == {("X/'Q", 2016, 1): 1}
    assert scan_table(table).count() == 11


def test_object_store_settings_are_serialized_for_executors():
    settings = {
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
    }
    fs = transfer.get_arrow_filesystem("s3a://bucket/raw zone", settings.get)
    deserialized_fs = pickle.loads(pickle.dumps(fs))
    options = deserialized_fs.base_fs.__reduce__()[1][0]
    assert deserialized_fs.base_path == "bucket/raw zone/"
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.invalid:9000",
    )
    assert options["access_key"] == "made-up-key"
