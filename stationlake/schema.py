"""The three fixed observation schemas: source file cells, message fields and table columns."""

from types import MappingProxyType

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Cell order in a source line, and the first-cell value that identifies a header line.
CELLS = (
    "ghcn_din",
    "date",
    "prcp",
    "snow",
    "tmax",
    "tmin",
    "elevation",
    "name",
    "coordinates",
    "country_code",
)
HEADER_MARKER = "GHCN_DIN"

# Maps each message field to its table column, in message field order.
FIELD_TO_COLUMN = {
    "ghcn_din": "station_id",
    "date": "record_date",
    "prcp": "precipitation",
    "snow": "snow",
    "tmax": "temperature_max",
    "tmin": "temperature_min",
    "elevation": "elevation",
    "name": "name",
    "latitude": "latitude",
    "longitude": "longitude",
    "country_code": "country_code",
}
FIELDS = tuple(FIELD_TO_COLUMN)
TEXT_FIELDS = ("ghcn_din", "date", "name", "country_code")
NUMBER_FIELDS = tuple(field for field in FIELDS if field not in TEXT_FIELDS)
MEASURE_FIELDS = ("prcp", "snow", "tmax", "tmin")

UNKNOWN_COUNTRY = "UNKNOWN"

# Default values written to the table for missing fields.
STORED_DEFAULTS = {
    **dict.fromkeys(NUMBER_FIELDS, 0.0),
    "name": "",
    "country_code": UNKNOWN_COUNTRY,
}

TABLE_SCHEMA = (
    StructType()
    .add("station_id", StringType())
    .add("record_date", DateType())
    .add("temperature_max", DoubleType())
    .add("temperature_min", DoubleType())
    .add("precipitation", DoubleType())
    .add("snow", DoubleType())
    .add("elevation", DoubleType())
    .add("name", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("country_code", StringType())
    .add("year", IntegerType())
    .add("month", IntegerType())
)
TABLE_COLUMNS = tuple(TABLE_SCHEMA.names)
PARTITION_KEYS = ("country_code", "year", "month")
DATA_COLUMNS = tuple(column for column in TABLE_COLUMNS if column not in PARTITION_KEYS)
MEASURES = ("temperature_max", "temperature_min", "precipitation", "snow")
NUMBER_COLUMNS = (*MEASURES, "elevation", "latitude", "longitude")
STATION_DAY_KEY = ("station_id", "record_date")

# Empty default for measures added by schema evolution, which map column name to message key.
NO_MEASURES = MappingProxyType({})

# Optional column identifying the batch that appended a row; higher values are more recent.
BATCH_COLUMN = "batch_id"
TRACKED_SCHEMA = StructType(
    [
        *(TABLE_SCHEMA[column] for column in DATA_COLUMNS),
        StructField(BATCH_COLUMN, LongType()),
        *(TABLE_SCHEMA[key] for key in PARTITION_KEYS),
    ]
)

# Spark's placeholder for a null partition value in folder names and in the catalog.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, sent_at timestamp, payload binary"
)
MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")
# Sort key that defines message send order, regardless of arrival order.
SEND_ORDER_COLUMNS = ("sent_at", *MESSAGE_ID_COLUMNS)
