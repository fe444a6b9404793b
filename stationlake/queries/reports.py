"""Reports on stored observations, stations and data quality."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import overview, quality, sketches, stations
from stationlake.queries.sandbox import Sandbox
from stationlake.sources.snapshot import Snapshot
from stationlake.table import catalog
from stationlake.table.sql import query_table

# Lookup filter: the station ID shared by unregistered sites, its country and a sample year.
LOOKUP = {"country_code": "XA", "year": 2018, "station_id": "XA999999999"}

SAVE_EXTREMES_STATEMENT = """
    CREATE TABLE IDENTIFIER(:target) USING parquet AS
    SELECT country_code, year, count(*) AS n_hot_rows, count(DISTINCT station_id) AS n_stations,
           max(temperature_max) AS hottest
    FROM IDENTIFIER(:table)
    WHERE temperature_max >= :least AND temperature_max <= :most
    GROUP BY country_code, year
"""


def monthly_country_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize observations by country and month using SQL on a temporary view."""
    view_name = f"observations_{uuid.uuid4().hex}"
    Snapshot(spark, snapshot_dir).observations().createTempView(view_name)
    try:
        return overview.query_monthly_summary(spark, view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def adhoc_sql(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run parameterized ad hoc SQL to save a summary of hot days and read it back."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.restore_table()
    target_table = f"{sandbox.database.name}.hot_days"
    params = {"table": table.name, "target": target_table, "least": 30, "most": 60}
    query_table(spark, SAVE_EXTREMES_STATEMENT, params, [table.name])
    return query_table(
        spark, "SELECT * FROM IDENTIFIER(:target)", {"target": target_table}
    )


def lookup_station_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one station's monthly statistics, pruning partitions by country and year."""
    table = Sandbox(spark, snapshot_dir).restore_table()
    return overview.lookup_station_year(catalog.scan_table(table), **LOOKUP)


def station_monthly_series(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save monthly aggregates for each station."""
    return _derive_and_save(spark, snapshot_dir, overview.station_monthly_series)


def wettest_stations_per_country(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top ten stations by total precipitation in each country."""
    return overview.wettest_stations(_load_observations(spark, snapshot_dir))


def country_period_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up observations by country, year and month for a drill-down dashboard."""
    return overview.country_period_rollup(_load_observations(spark, snapshot_dir))


def precipitation_month_pivot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pivot mean daily precipitation by month, with one row per country and year."""
    return overview.precipitation_month_pivot(_load_observations(spark, snapshot_dir))


def temperature_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact percentiles of daily highs per country and calendar month."""
    return overview.temperature_percentiles(_load_observations(spark, snapshot_dir))


def station_directory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save each station's latest metadata and period of record."""
    return _derive_and_save(spark, snapshot_dir, stations.station_directory)


def station_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save each station's location and name changes as SCD Type 2 history."""
    return _derive_and_save(spark, snapshot_dir, stations.station_history)


def station_network_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count retained, new, reactivated and lost stations per country and year."""
    return stations.station_network_changes(_load_observations(spark, snapshot_dir))


def station_completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute reporting completeness and the longest gap per station and year."""
    return stations.station_completeness(_load_observations(spark, snapshot_dir))


def conflicting_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find duplicate station-days, distinguishing redelivered records from conflicting values."""
    return quality.conflicting_observations(_load_observations(spark, snapshot_dir))


def observation_quality_flags(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save each row's failed quality checks: missing keys and invalid or inconsistent values."""
    return _derive_and_save(spark, snapshot_dir, quality.quality_flags)


def stuck_sensor_runs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find runs of five or more consecutive days on which a station reported an identical high."""
    return quality.stuck_sensor_runs(_load_observations(spark, snapshot_dir))


def interpolate_short_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Linearly interpolate daily highs across gaps of up to seven days."""
    return quality.interpolate_short_gaps(_load_observations(spark, snapshot_dir))


def late_rows_per_batch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the affected partitions and late-arriving rows for each appended batch."""
    return quality.late_rows_per_batch(Snapshot(spark, snapshot_dir).table_rows())


def approx_distinct_stations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save per-partition sketches and use them to estimate distinct stations at each rollup level."""
    return sketches.distinct_stations(
        _derive_and_save(spark, snapshot_dir, sketches.partition_sketches)
    )


def approx_measure_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per country and year, for scales and outlier thresholds."""
    return sketches.measure_quantiles(_load_observations(spark, snapshot_dir))


def stratified_preview_sample(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Save a deterministic sample of 200 rows per country and year, with sampling weights."""
    return _derive_and_save(spark, snapshot_dir, sketches.stratified_sample)


def _load_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).observations_to_analyze()


def _derive_and_save(spark: SparkSession, snapshot_dir: str, transform) -> DataFrame:
    sandbox = Sandbox(spark, snapshot_dir)
    return sandbox.save(transform.__name__, transform(sandbox.snapshot.observations()))
