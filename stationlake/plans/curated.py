"""Merges the table, raw files and topic into one clean row per station-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import COLDEST, HOTTEST, amount, has_station_day
from stationlake.operators.messages import decode_messages
from stationlake.operators.normalize import normalize_observations
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import validate_for_load
from stationlake.schema import (
    BATCH_COLUMN,
    MEASURES,
    SEND_ORDER_COLUMNS,
    STATION_DAY_KEY,
)
from stationlake.sources.files import scan_delimited
from stationlake.table.catalog import Database, save_table

CURATED_TABLE = "curated_observations"
# Sources in ascending order of precedence.
SOURCES = ("table", "files", "topic")

_TEMPERATURES = ("temperature_max", "temperature_min")
_LINE_ORDER = ("file_name", "line_no")
# Ordering columns specific to one source are null in rows from the other sources.
_PRECEDENCE = ("source", BATCH_COLUMN, *_LINE_ORDER, *SEND_ORDER_COLUMNS)


def build_curated(
    database: Database,
    observations: DataFrame,
    raw_zone: str,
    messages: DataFrame,
    name: str = CURATED_TABLE,
) -> DataFrame:
    """Overwrite the table `name` with the output of `curate` and read it back."""
    lines = scan_delimited(database.spark, raw_zone)
    return save_table(database, name, curate(observations, lines, messages))


def curate(observations: DataFrame, lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Select the latest valid value of each measure for each station-day.

    Messages (in send order) take precedence over file records (by file name and line), which take
    precedence over table rows (by batch). Ties are broken by greatest value. A value is valid if
    it is plausible; a temperature of 0 in the table is not, as it may represent a missing value.
    `n_entries` counts all entries, and `newest_source` is the source of the latest one.

    This is a single aggregation with partial aggregation before the shuffle, so a station-day with
    many entries does not skew the shuffle.
    """
    records = parse_observations(validate_for_load(lines).records(), _LINE_ORDER)
    file_rows = normalize_observations(records, {}, _LINE_ORDER)
    topic_rows = normalize_observations(
        decode_messages(messages), {}, SEND_ORDER_COLUMNS
    )
    table_rows = observations.withColumns(
        {c: F.nullif(c, F.lit(0.0)) for c in _TEMPERATURES}
    )
    if BATCH_COLUMN not in table_rows.columns:
        table_rows = table_rows.withColumn(BATCH_COLUMN, F.lit(0))

    # Put the file rows first so their session, which determines line numbers, runs the whole plan.
    entries = file_rows.withColumn("source", F.lit(SOURCES.index("files")))
    for source, df in (("table", table_rows), ("topic", topic_rows)):
        entries = entries.unionByName(
            df.withColumn("source", F.lit(SOURCES.index(source))), True
        )
    return (
        entries.filter(has_station_day())
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *(_latest_valid_value(measure).alias(measure) for measure in MEASURES),
            F.count("*").alias("n_entries"),
            F.lit(list(SOURCES))[F.max("source")].alias("newest_source"),
        )
    )


def _latest_valid_value(measure: str) -> Column:
    value = F.col(measure)
    is_temperature = measure in _TEMPERATURES
    is_valid = (
        value.between(COLDEST, HOTTEST)
        if is_temperature
        else amount(measure).isNotNull()
    )
    return F.max(F.when(is_valid, F.struct(*_PRECEDENCE, value)))[measure]
