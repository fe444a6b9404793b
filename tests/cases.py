"""All snapshot queries whose full result is expressible in SQL, paired with their reference SQL."""

from stationlake.queries import (
    ingest,
    ingest_sql,
    recovery,
    recovery_sql,
    reports,
    reports_sql,
    science,
    science_sql,
    topic,
    topic_sql,
    upkeep,
    upkeep_sql,
)

EXACT_MATCH_CASES = [
    (ingest.audit_raw_zone, ingest_sql.RAW_ZONE_AUDIT),
    (ingest.publishing_backlog, ingest_sql.PUBLISHING_BACKLOG),
    (ingest.validate_file_headers, ingest_sql.HEADER_VERDICTS),
    (ingest.malformed_line_runs, ingest_sql.MALFORMED_RUNS),
    (ingest.file_ingest_report, ingest_sql.INGEST_REPORT),
    (ingest.cell_parse_audit, ingest_sql.CELL_AUDIT),
    (ingest.quarantine_rejected_lines, ingest_sql.REJECTED_LINES),
    (ingest.scan_delimited_files, ingest_sql.SCANNED_LINES),
    (ingest.cut_at_invalid_run, ingest_sql.LINES_BEFORE_ABORT),
    (ingest.parse_observations, ingest_sql.PARSED_RECORDS),
    (ingest.publish_weather_files, ingest_sql.PUBLISHED_RECORDS),
    (ingest.resume_file_ingest, ingest_sql.RESUMED_RECORDS),
    (ingest.backfill_years, ingest_sql.BACKFILLED_PARTITIONS),
    (ingest.reload_year_partitions, ingest_sql.RELOADED_PARTITIONS),
    (ingest.load_missing_observations, ingest_sql.MISSING_OBSERVATIONS),
    (ingest.reconcile_files_with_table, ingest_sql.RECONCILED_DAYS),
    (ingest.stream_new_files, ingest_sql.STREAMED_FILE_PARTITIONS),
    (ingest.load_lake, ingest_sql.LOADED_TABLE),
    (ingest.build_curated_observations, ingest_sql.CURATED_OBSERVATIONS),
    (ingest.parse_multiline_records, ingest_sql.MULTILINE_ENTRIES),
    (recovery.snapshot_and_restore_table, recovery_sql.RESTORED_PARTITIONS),
    (recovery.changes_since_snapshot, recovery_sql.NET_CHANGES),
    (recovery.expire_snapshots, recovery_sql.FILES_AFTER_EXPIRY),
    (recovery.coordinate_table_writers, recovery_sql.PARTITIONS_AFTER_TAKEOVER),
    (recovery.roll_back_partial_loads, recovery_sql.ROLLED_BACK_PARTITIONS),
    (topic.stream_from_latest, topic_sql.PARTITIONS_WITHOUT_BACKLOG),
    (topic.add_measure_column, topic_sql.TABLE_WITH_WIND),
    (topic.stream_messages_to_table, topic_sql.STREAMED_TABLE),
    (topic.stream_to_table_keep_nulls, topic_sql.STREAMED_TABLE_WITH_NULLS),
    (topic.recover_stream_after_stop, topic_sql.STREAMED_PARTITIONS),
    (topic.stream_dead_letters, topic_sql.DEAD_LETTERS),
    (topic.stream_distinct_observations, topic_sql.DISTINCT_OBSERVATIONS),
    (topic.upsert_messages_into_table, topic_sql.UPSERTED_TABLE),
    (topic.consume_from_committed_offsets, topic_sql.CONSUMED_MESSAGES),
    (topic.stream_record_alerts, topic_sql.RECORD_ALERTS),
    (topic.stream_monthly_summary, topic_sql.LIVE_MONTHLY_SUMMARY),
    (topic.stream_intake_windows, topic_sql.INTAKE_WINDOWS),
    (topic.stream_latest_per_station, topic_sql.LATEST_PER_STATION),
    (topic.stream_station_sessions, topic_sql.STATION_SESSIONS),
    (topic.stream_corrections, topic_sql.CORRECTIONS),
    (topic.normalize_messages, topic_sql.NORMALIZED_MESSAGES),
    (topic.touched_partitions, topic_sql.TOUCHED_PARTITIONS),
    (topic.republish_table_as_messages, topic_sql.REPUBLISHED_ROWS),
    (topic.topic_offset_gaps, topic_sql.OFFSET_GAPS),
    (topic.consumer_lag, topic_sql.CONSUMER_LAG),
    (topic.message_schema_drift, topic_sql.SCHEMA_DRIFT),
    (topic.default_value_bias, topic_sql.DEFAULT_VALUE_BIAS),
    (upkeep.create_weather_table, upkeep_sql.TABLE_COLUMNS),
    (upkeep.partition_file_counts, upkeep_sql.FILE_COUNTS),
    (upkeep.list_partitions, upkeep_sql.VISIBLE_PARTITIONS),
    (upkeep.scan_registered_partitions, upkeep_sql.HIDDEN_ROWS),
    (upkeep.register_missing_partitions, upkeep_sql.REPAIRED_CATALOG),
    (upkeep.compact_partitions, upkeep_sql.COMPACTED_PARTITIONS),
    (upkeep.compact_named_partition, upkeep_sql.NAMED_COMPACTIONS),
    (upkeep.compact_worst_partitions, upkeep_sql.WORST_PARTITIONS),
    (upkeep.partition_statistics, upkeep_sql.PARTITION_STATISTICS),
    (upkeep.deduplicate_table, upkeep_sql.DEDUPLICATED_TABLE),
    (upkeep.purge_unusable_rows, upkeep_sql.PURGED_PARTITIONS),
    (upkeep.repair_unknown_country, upkeep_sql.COUNTRY_MOVES),
    (upkeep.refresh_monthly_summary, upkeep_sql.REFRESHED_SUMMARY),
    (reports.monthly_country_summary, reports_sql.MONTHLY_SUMMARY),
    (reports.adhoc_sql, reports_sql.HOT_DAYS),
    (reports.lookup_station_year, reports_sql.STATION_YEAR),
    (reports.station_monthly_series, reports_sql.STATION_MONTHS),
    (reports.wettest_stations_per_country, reports_sql.WETTEST_STATIONS),
    (reports.country_period_rollup, reports_sql.PERIOD_ROLLUP),
    (reports.precipitation_month_pivot, reports_sql.RAIN_PIVOT),
    (reports.temperature_percentiles, reports_sql.TEMPERATURE_PERCENTILES),
    (reports.station_directory, reports_sql.STATION_DIRECTORY),
    (reports.station_history, reports_sql.STATION_HISTORY),
    (reports.station_network_changes, reports_sql.NETWORK_CHANGES),
    (reports.station_completeness, reports_sql.STATION_COMPLETENESS),
    (reports.conflicting_observations, reports_sql.CONFLICTS),
    (reports.observation_quality_flags, reports_sql.QUALITY_FLAGS),
    (reports.stuck_sensor_runs, reports_sql.STUCK_RUNS),
    (reports.interpolate_short_gaps, reports_sql.FILLED_GAPS),
    (reports.late_rows_per_batch, reports_sql.LATE_ROWS),
    (science.rolling_station_weather, science_sql.ROLLING_WEATHER),
    (science.annual_climate_indices, science_sql.CLIMATE_INDICES),
    (science.heat_waves, science_sql.HEAT_WAVES),
    (science.longest_dry_spells, science_sql.LONGEST_SPELLS),
    (science.record_highs, science_sql.RECORD_HIGHS),
    (science.snow_seasons, science_sql.SNOW_SEASONS),
    (science.monthly_temperature_anomalies, science_sql.MONTHLY_ANOMALIES),
    (science.warming_trends, science_sql.WARMING_TRENDS),
    (science.temperature_break_points, science_sql.BREAK_POINTS),
    (science.country_temperature_series, science_sql.COUNTRY_ANOMALIES),
    (science.gridded_monthly_temperature, science_sql.GRIDDED_TEMPERATURE),
    (science.nearest_stations, science_sql.NEAREST_STATIONS),
    (science.neighbour_temperature_check, science_sql.NEIGHBOUR_DISAGREEMENTS),
    (science.colocated_station_groups, science_sql.COLOCATED_GROUPS),
    (science.regional_rain_events, science_sql.RAIN_EVENTS),
]
