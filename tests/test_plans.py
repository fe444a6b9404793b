"""Tests for physical plan properties that the jobs rely on at scale."""

import contextlib
import io
from functools import partial

import pytest

from stationlake.analytics import climate, days, overview, quality, sketches
from stationlake.operators.lookups import filter_to_date_range
from stationlake.operators.messages import decode_messages, encode_json
from stationlake.operators.normalize import normalize_observations
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import validate_files
from stationlake.schema import MEASURES
from stationlake.session import session_options
from stationlake.sources.files import scan_delimited
from stationlake.sources.snapshot import Snapshot
from stationlake.table.catalog import scan_table
from stationlake.table.rewrite import Rewrite
from tests.builders import (
    HEADER,
    write_source_files,
    list_parquet_files,
    make_observation,
    observations,
    record,
    store,
)


@pytest.fixture
def snapshot(spark, data_dir) -> Snapshot:
    return Snapshot(spark, f"{data_dir}/sf0.001")


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(plan: str) -> int:
    return plan.count("Arguments: hashpartitioning") + plan.count(
        "Arguments: SinglePartition"
    )


def test_publishing_has_no_shuffles_or_python_udfs(spark, tmp_path):
    lines_df = scan_delimited(
        spark, write_source_files(tmp_path / "raw", {"a.csv": [HEADER, record()]})
    )
    plan = get_query_plan(
        encode_json(parse_observations(validate_files(lines_df).records()))
    )
    assert count_shuffles(plan) == 0
    assert "Python" not in plan and "Arrow" not in plan


def test_filter_does_not_duplicate_json_parsing(snapshot):
    df = normalize_observations(decode_messages(snapshot.messages()))
    filtered_df = df.filter("station_id IS NOT NULL AND year > 2015")
    assert (
        get_query_plan(filtered_df).count("from_json")
        == get_query_plan(df).count("from_json")
        == 2
    )


def test_partition_pruning_skips_unrelated_partitions(table):
    other_partition_rows = [make_observation(country="XB"), make_observation(date=None)]
    store(table, [make_observation("O'B", country="X'Q"), *other_partition_rows])
    for path in list_parquet_files(table.location):
        if "country_code=XB" in str(path):
            path.write_bytes(b"made-up damage: reading this file would fail")

    lookup_df = overview.lookup_station_year(scan_table(table), "X'Q", 2016, "O'B")
    assert lookup_df.first().n_rows == 1
    assert "EqualTo(station_id,O'B)" in get_query_plan(lookup_df)
    assert (
        len(Rewrite(table).rows_of([("X'Q", 2016, 1), ("XA", None, None)]).collect())
        == 2
    )


@pytest.mark.parametrize(
    "analysis",
    [climate.heat_waves, climate.record_highs, climate.rolling_station_weather],
)
def test_station_windows_use_daily_aggregates_and_two_shuffles(snapshot, analysis):
    plan = get_query_plan(analysis(snapshot.observations()))
    assert count_shuffles(plan) == 2
    assert "partial_max" in plan
    assert "latitude" not in plan


@pytest.mark.parametrize(
    "analysis",
    [overview.wettest_stations, partial(sketches.draw_hashes, size=200, seed=0)],
)
def test_rank_limits_apply_before_shuffle(snapshot, analysis):
    plan = get_query_plan(analysis(snapshot.observations()))
    assert "Partial" in plan.split("WindowGroupLimit", 3)[-1]


def test_lookup_pushes_down_date_filter(spark, snapshot):
    incoming_df = observations(
        spark,
        [make_observation(date="2020-03-01"), make_observation(date="2020-03-04")],
    )
    plan = get_query_plan(filter_to_date_range(snapshot.observations(), incoming_df))
    assert "GreaterThanOrEqual(record_date,2020-03-01)" in plan


def test_monthly_means_shuffle_once_by_month(snapshot):
    plan = get_query_plan(days.compute_monthly_mean_highs(snapshot.observations()))
    assert count_shuffles(plan) == 1
    assert (
        "record_date"
        not in plan.split("Arguments: hashpartitioning")[1].splitlines()[0]
    )


def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(spark):
    is_duplicate = "id % 3 = 0"
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        f"if({is_duplicate}, 'HOT', string(id)) AS station_id",
        "DATE'2016-01-02' AS record_date",
        "'XA' AS country_code",
        "id AS batch_id",
        *(f"rand(1) AS {measure}" for measure in MEASURES),
    )
    skew_join_options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_options(spark, skew_join_options):
        conflicts_df = quality.conflicting_observations(df)
        assert [(row.station_id, row.n_rows) for row in conflicts_df.collect()] == [
            ("HOT", 30_000)
        ]
    assert "skew=true" in get_query_plan(conflicts_df)
