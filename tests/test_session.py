from types import SimpleNamespace

import pytest

from stationlake.queries.sandbox import Sandbox
from stationlake.session import LakeSettings, session_options, clone_session
from stationlake.sources.scratch import scratch_root, scratch_scope
from stationlake.sources.storage import Folder


def test_default_settings_configure_no_remote_services():
    assert not [
        key
        for key in LakeSettings.from_environment({}).spark_options()
        if "hadoop" in key
    ]


def test_loads_storage_catalog_and_credentials_from_environment():
    # The endpoints and credentials are dummy values.
    settings = LakeSettings.from_environment(
        {
            "STATIONLAKE_S3_ENDPOINT": "https://store.example",
            "STATIONLAKE_S3_ACCESS_KEY": "someone",
            "STATIONLAKE_S3_SECRET_KEY": "not-a-secret",
            "STATIONLAKE_METASTORE_URI": "thrift://catalog.example:9083",
        }
    )
    options = settings.spark_options()
    assert options["spark.hadoop.fs.s3a.endpoint"] == "https://store.example"
    assert options["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert options["spark.hadoop.fs.s3a.secret.key"] == "not-a-secret"
    assert options["spark.sql.catalogImplementation"] == "hive"
    assert "not-a-secret" not in repr(settings)


def test_session_options_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.minPartitionNum": 5,
    }
    with pytest.raises(KeyError), session_options(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_cloned_session_inherits_options_without_modifying_parent(spark):
    timezone_key = "spark.sql.session.timeZone"
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with session_options(spark, {timezone_key: "Asia/Tokyo"}):
        cloned = clone_session(spark, {min_partitions_key: 3})
    assert (cloned.conf.get(timezone_key), cloned.conf.get(min_partitions_key)) == (
        "Asia/Tokyo",
        "3",
    )
    assert (spark.conf.get(timezone_key), spark.conf.get(min_partitions_key, None)) == (
        "UTC",
        None,
    )
    assert scratch_root(cloned) == scratch_root(spark)


def test_scratch_root_uses_shared_checkpoint_dir(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_scope_cleans_up_sandbox_files_and_database(spark, data_dir):
    with scratch_scope():
        sandbox = Sandbox(spark, f"{data_dir}/sf0.001")
        assert sandbox.save("offsets", sandbox.snapshot.committed_offsets()).count() > 0
    assert not Folder(spark, sandbox.root).exists()
    assert not spark.catalog.databaseExists(sandbox.database.name)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))
