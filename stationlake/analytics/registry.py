"""Registry of reports whose only required input is the table or the topic, keyed by name."""

from stationlake.analytics import (
    climate,
    homogenize,
    models,
    overview,
    quality,
    sketches,
    spatial,
    stations,
    traffic,
)
from stationlake.table import statistics

TABLE_REPORTS = {
    report.__name__: report
    for report in (
        overview.monthly_country_summary,
        overview.station_monthly_series,
        overview.wettest_stations,
        overview.country_period_rollup,
        overview.precipitation_month_pivot,
        overview.temperature_percentiles,
        statistics.partition_statistics,
        sketches.partition_sketches,
        sketches.measure_quantiles,
        sketches.stratified_sample,
        stations.station_directory,
        stations.station_history,
        stations.station_network_changes,
        stations.station_completeness,
        quality.conflicting_observations,
        quality.quality_flags,
        quality.stuck_sensor_runs,
        quality.interpolate_short_gaps,
        quality.late_rows_per_batch,
        climate.rolling_station_weather,
        climate.annual_climate_indices,
        climate.heat_waves,
        climate.longest_spells,
        climate.record_highs,
        climate.snow_seasons,
        climate.monthly_anomalies,
        climate.warming_trends,
        climate.temperature_break_points,
        climate.country_temperature_series,
        homogenize.homogenize_station_series,
        spatial.gridded_monthly_temperature,
        spatial.nearest_stations,
        spatial.neighbour_temperature_check,
        spatial.colocated_station_groups,
        spatial.regional_rain_events,
        models.climate_zones,
        models.impute_missing_highs,
    )
}

TOPIC_REPORTS = {
    report.__name__: report
    for report in (
        traffic.schema_drift,
        traffic.default_value_bias,
        traffic.frequent_stations,
    )
}
