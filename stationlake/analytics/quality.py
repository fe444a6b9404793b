"""Data quality checks for duplicates, invalid values, stuck sensors and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.analytics.days import (
    station_day_window,
    get_days_with_reading,
    spell_aggregates,
    add_spell_id,
)
from stationlake.functions.measures import (
    amount,
    finite_or_null,
    has_station_day,
    has_coordinates_in_range,
    temperature,
)
from stationlake.operators.repeats import find_duplicate_keys
from stationlake.operators.running import with_running
from stationlake.schema import BATCH_COLUMN, MEASURES, PARTITION_KEYS, STATION_DAY_KEY
from stationlake.sources.scratch import materialize

_N_BLOCKS = 1024


def conflicting_observations(observations: DataFrame) -> DataFrame:
    """Summarize duplicated station-days. An `n_versions` of 1 means the measures are identical."""
    # Multiple distinct aggregates expand their input, so filter to candidate duplicates first.
    return (
        find_duplicate_keys(observations)
        .among(observations)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
            F.count_distinct(BATCH_COLUMN).alias("n_batches"),
            F.count_distinct(F.struct("country_code")).alias("n_countries"),
            *(
                (F.max(finite_or_null(column)) - F.min(finite_or_null(column))).alias(
                    f"{column}_range"
                )
                for column in ("temperature_max", "precipitation")
            ),
        )
        .filter("n_rows > 1")
    )


def quality_flags(observations: DataFrame) -> DataFrame:
    """Return one row per observation and failed check.

    Zeros are not flagged because they may represent missing values.
    """

    def any_out_of_range(clean_fn, *columns: str):
        out_of_range = [
            (finite_or_null(column) != 0) & clean_fn(column).isNull()
            for column in columns
        ]
        return out_of_range[0] | out_of_range[1]

    is_finite_or_null = [
        finite_or_null(measure).isNotNull() | F.col(measure).isNull()
        for measure in MEASURES
    ]
    checks = {
        "no_key": ~has_station_day(),
        "not_finite": ~F.least(*is_finite_or_null),
        "temperature_range": any_out_of_range(
            temperature, "temperature_max", "temperature_min"
        ),
        "amount_range": any_out_of_range(amount, "precipitation", "snow"),
        "min_above_max": temperature("temperature_min")
        > temperature("temperature_max"),
        "bad_position": ~has_coordinates_in_range(),
    }
    id_columns = [
        column
        for column in (*STATION_DAY_KEY, BATCH_COLUMN)
        if column in observations.columns
    ]
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        observations.filter(F.greatest(*checks.values()))
        .select(*id_columns, F.explode(failed_checks).alias("failed_check"))
        .filter("failed_check IS NOT NULL")
    )


def stuck_sensor_runs(observations: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with an identical daily high."""
    return (
        add_spell_id(get_days_with_reading(observations, "high"), "high")
        .groupBy("station_id", "high", "spell")
        .agg(*spell_aggregates())
        .filter(F.col("n_days") >= min_days)
        .select("station_id", "start_date", "end_date", "n_days", "high")
    )


def interpolate_short_gaps(observations: DataFrame, max_days: int = 7) -> DataFrame:
    """Return a linearly interpolated high for each missing day in gaps of up to `max_days`."""
    return (
        get_days_with_reading(observations, "high")
        .select(
            "station_id",
            F.col("record_date").alias("previous_date"),
            F.lead("record_date").over(station_day_window()).alias("next_date"),
            "high",
            (F.lead("high").over(station_day_window()) - F.col("high")).alias("rise"),
        )
        .withColumn("span", F.datediff("next_date", "previous_date"))
        .filter(F.col("span").between(2, max_days + 1))
        .withColumn("step", F.expr("explode(sequence(1, span - 1))"))
        .selectExpr(
            "station_id",
            "previous_date + step AS record_date",
            "previous_date",
            "next_date",
            "high + rise * step / span AS filled_high",
        )
    )


def late_rows_per_batch(observations: DataFrame, grace_days: int = 31) -> DataFrame:
    """Count the partitions written, partitions created and late-arriving rows for each batch.

    A row is late if it is dated more than `grace_days` before the latest date in earlier batches.
    """
    daily_counts = materialize(
        observations.groupBy(BATCH_COLUMN, *PARTITION_KEYS, "record_date").count()
    )
    batch_max_dates = daily_counts.groupBy(BATCH_COLUMN).agg(
        F.max("record_date").alias("newest")
    )
    # Batch IDs may be small integers or microsecond timestamps, so size blocks from the ID range.
    bounds = daily_counts.agg(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
    min_id, max_id = (bound or 0 for bound in bounds)
    block = F.floor(
        (F.col(BATCH_COLUMN).cast("double") - min_id)
        / ((max_id - min_id) / _N_BLOCKS + 1)
    )
    high_watermarks = with_running(
        batch_max_dates,
        "newest_before",
        F.col("newest"),
        keys=[],
        order=[BATCH_COLUMN],
        block=block,
        combine=F.max,
    )
    new_partition_counts = (
        daily_counts.groupBy(*PARTITION_KEYS)
        .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
        .groupBy(BATCH_COLUMN)
        .agg(F.count("*").alias("n_new_partitions"))
    )
    is_late = F.datediff("newest_before", "record_date") > grace_days
    return (
        daily_counts.join(high_watermarks, BATCH_COLUMN)
        .groupBy(BATCH_COLUMN, "newest_before", *PARTITION_KEYS)
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.when(is_late, F.col("count"))).alias("n_late"),
        )
        .groupBy(BATCH_COLUMN, "newest_before")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(*) AS n_partitions"),
            F.expr("coalesce(sum(n_late), 0) AS n_late_rows"),
            F.expr("count(n_late) AS n_late_partitions"),
        )
        .join(new_partition_counts, BATCH_COLUMN, "left")
        .selectExpr(
            BATCH_COLUMN,
            "n_rows",
            "n_partitions",
            "coalesce(n_new_partitions, 0) AS n_new_partitions",
            "newest_before",
            "n_late_rows",
            "n_late_partitions",
        )
    )
