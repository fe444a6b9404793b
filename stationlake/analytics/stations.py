"""Station metadata, history and coverage derived from the observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.days import station_day_window
from stationlake.functions.measures import has_station_day, has_valid_position
from stationlake.schema import BATCH_COLUMN, STATION_DAY_KEY
from stationlake.sources.scratch import materialize

_METADATA_COLUMNS = ("name", "elevation", "latitude", "longitude")


def station_directory(observations: DataFrame) -> DataFrame:
    """Return each station's latest metadata and its period of record."""
    valid_rows = observations.filter(has_station_day())
    metadata_columns = ("name", "country_code", "elevation", "latitude", "longitude")
    # Metadata has low cardinality per station, so pre-aggregate before building the metadata struct.
    latest_metadata = (
        valid_rows.groupBy("station_id", *metadata_columns)
        .agg(
            F.expr(
                f"max(struct(record_date, {_arrival_order_sql(valid_rows)})) AS last_seen"
            )
        )
        .groupBy("station_id")
        .agg(
            F.max(F.struct("last_seen", *metadata_columns)).alias("latest"),
            F.expr("count(DISTINCT nullif(name, '')) AS n_names"),
        )
    )
    periods = valid_rows.groupBy("station_id").agg(
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_distinct("record_date").alias("n_days"),
    )
    return latest_metadata.join(periods, "station_id").select(
        "station_id",
        *(f"latest.{column}" for column in metadata_columns),
        *periods.columns[1:],
        "n_names",
    )


def station_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and location."""
    valid_rows = observations.filter(has_station_day() & has_valid_position())
    metadata_by_arrival = F.struct(
        F.expr(_arrival_order_sql(valid_rows)),
        F.struct(*_METADATA_COLUMNS).alias("description"),
    )
    daily_metadata = (
        valid_rows.groupBy(*STATION_DAY_KEY)
        .agg(F.max(metadata_by_arrival).alias("latest"))
        .select(*STATION_DAY_KEY, "latest.description")
    )
    unbounded_window = station_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = daily_metadata.withColumns(
        {
            "before": F.lag("description").over(station_day_window()),
            "day_no": F.row_number().over(station_day_window()),
            "end_no": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("description IS DISTINCT FROM before")
    return version_starts.select(
        "station_id",
        F.row_number().over(station_day_window()).alias("version"),
        F.col("record_date").alias("valid_from"),
        F.lead("record_date").over(station_day_window()).alias("valid_to"),
        "description.*",
        (
            F.coalesce(F.lead("day_no").over(station_day_window()), "end_no")
            - F.col("day_no")
        ).alias("n_days"),
    )


def station_network_changes(observations: DataFrame) -> DataFrame:
    """Count active, retained, new, reactivated and lost stations per country and year."""
    station_window = Window.partitionBy("country_code", "station_id").orderBy("year")
    yearly_counts = materialize(
        observations.filter(has_station_day())
        .select("country_code", "station_id", F.year("record_date").alias("year"))
        .distinct()
        .withColumn("pause", F.col("year") - F.lag("year").over(station_window))
        .groupBy("country_code", "year")
        .agg(
            F.expr("count(*) AS n_active"),
            F.expr("count_if(pause = 1) AS n_kept"),
            F.expr("count_if(pause IS NULL) AS n_new"),
            F.expr("count_if(pause > 1) AS n_returned"),
        )
    )
    max_year = yearly_counts.agg(F.max("year")).scalar()
    count_columns = yearly_counts.columns[2:]
    year_spine = (
        yearly_counts.groupBy("country_code")
        .agg(F.min("year").alias("first_year"))
        .select("country_code", F.sequence("first_year", max_year).alias("years"))
        .select("country_code", F.explode("years"), *(F.lit(0) for _ in count_columns))
    )
    country_window = Window.partitionBy("country_code").orderBy("year")
    return (
        yearly_counts.union(year_spine)
        .groupBy("country_code", "year")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumn(
            "n_lost",
            F.lag("n_active", default=0).over(country_window) - F.col("n_kept"),
        )
    )


def station_completeness(observations: DataFrame) -> DataFrame:
    """Count expected days, reported days and gaps per year of each station's period of record."""
    station_days = (
        observations.filter(has_station_day()).select(*STATION_DAY_KEY).distinct()
    )
    # Each row covers the interval since the previous observation, split at year boundaries.
    interval_start = F.coalesce(
        F.lag("record_date").over(station_day_window()) + 1, "record_date"
    )
    return (
        station_days.withColumn("since", interval_start)
        .withColumn("year", F.expr("explode(sequence(year(since), year(record_date)))"))
        .selectExpr(
            "station_id",
            "year",
            "int(year = year(record_date)) AS reported",
            "datediff(least(record_date - 1, make_date(year, 12, 31)),"
            " greatest(since, make_date(year, 1, 1))) + 1 AS gap",
        )
        .groupBy("station_id", "year")
        .agg(
            F.expr("sum(reported + gap) AS n_expected"),
            F.expr("sum(reported) AS n_reported"),
            F.expr("count_if(gap > 0) AS n_gaps"),
            F.expr("bigint(max(gap)) AS longest_gap"),
        )
    )


def _arrival_order_sql(df: DataFrame) -> str:
    """Return the SQL sort key for arrival order: the batch column, or a constant if it is absent."""
    return BATCH_COLUMN if BATCH_COLUMN in df.columns else "0"
