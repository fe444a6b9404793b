"""Climate statistics, maps and models from the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import climate, homogenize, models, spatial
from stationlake.sources.scratch import scratch_path
from stationlake.sources.snapshot import Snapshot

FORECAST_YEAR = 2020


def rolling_station_weather(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each station-day's trailing 7-day mean high, 30-day rain and year-to-date rain."""
    return climate.rolling_station_weather(_load_observations(spark, snapshot_dir))


def annual_climate_indices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute annual frost, summer and heavy-rain days, degree days and maximum 5-day rainfall."""
    return climate.annual_climate_indices(_load_observations(spark, snapshot_dir))


def heat_waves(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days that are unusually hot for their station."""
    return climate.heat_waves(_load_observations(spark, snapshot_dir))


def longest_dry_spells(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find each station's longest dry spell and longest wet spell."""
    return climate.longest_spells(_load_observations(spark, snapshot_dir))


def record_highs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the days on which a station broke its record high for the calendar month."""
    return climate.record_highs(_load_observations(spark, snapshot_dir))


def snow_seasons(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return total snowfall and its first, last and 50% accumulation dates per station and winter."""
    return climate.snow_seasons(_load_observations(spark, snapshot_dir))


def monthly_temperature_anomalies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute monthly temperature anomalies relative to each station's calendar-month normal."""
    return climate.monthly_anomalies(_load_observations(spark, snapshot_dir))


def warming_trends(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate each station's seasonally adjusted, outlier-robust temperature trend per decade."""
    return climate.warming_trends(_load_observations(spark, snapshot_dir))


def temperature_break_points(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the month of the strongest change point in each station's temperature series."""
    return climate.temperature_break_points(_load_observations(spark, snapshot_dir))


def country_temperature_series(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each country's monthly temperature anomaly, unbiased by changes in station coverage."""
    return climate.country_temperature_series(_load_observations(spark, snapshot_dir))


def homogenize_station_series(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Homogenize monthly highs by removing level shifts not seen at neighbouring stations."""
    return homogenize.homogenize_station_series(_load_observations(spark, snapshot_dir))


def gridded_monthly_temperature(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute monthly mean highs on a one-degree grid."""
    return spatial.gridded_monthly_temperature(_load_observations(spark, snapshot_dir))


def nearest_stations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return spatial.nearest_stations(_load_observations(spark, snapshot_dir))


def neighbour_temperature_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find daily highs that are outliers relative to the nearest stations."""
    return spatial.neighbour_temperature_check(_load_observations(spark, snapshot_dir))


def colocated_station_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group station IDs with nearly identical locations into connected components."""
    return spatial.colocated_station_groups(_load_observations(spark, snapshot_dir))


def regional_rain_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cluster heavy rain contiguous in space and time into events with duration, extent and peak."""
    return spatial.regional_rain_events(_load_observations(spark, snapshot_dir))


def climate_zones(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cluster stations into five zones by temperature, temperature variability and precipitation."""
    return models.climate_zones(_load_observations(spark, snapshot_dir))


def forecast_next_day_high(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Train on data before 2020 and forecast each daily high in 2020 one day ahead."""
    observations = _load_observations(spark, snapshot_dir)
    model_path = scratch_path(spark, "model")
    return models.forecast_next_day_high(observations, FORECAST_YEAR, model_path)


def predict_rain_tomorrow(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Train on data before 2020 and predict the probability of rain for each day in 2020."""
    observations = _load_observations(spark, snapshot_dir)
    model_path = scratch_path(spark, "model")
    return models.predict_rain_tomorrow(observations, FORECAST_YEAR, model_path)


def impute_missing_highs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Impute missing highs, also predicting the 15th of each month to evaluate accuracy."""
    return models.impute_missing_highs(_load_observations(spark, snapshot_dir))


def _load_observations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).observations_to_analyze()
