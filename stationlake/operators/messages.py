"""Encode and decode JSON messages: one object per observation, with the eleven fields as keys.

A payload that is not exactly one UTF-8 JSON object is *malformed*; it decodes to a row of nulls
and is never dropped. Unknown keys are ignored, and a type mismatch nulls only the affected field.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import FIELD_TO_COLUMN, FIELDS, NO_MEASURES, TEXT_FIELDS

# The key and end marker of the envelope that wraps a payload. It is random so that a payload which
# closes the envelope early can't forge it and pass as well-formed.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# NaN and infinity literals that are accepted as numbers even when quoted.
_QUOTED_NUMBERS = "'NaN', 'Infinity', '-Infinity'"
# Spark's parser also accepts infinity literals that the message format does not. The pattern
# matches unquoted occurrences, which make the payload malformed.
_MAY_HAVE_NONSTANDARD_NUMBER = (
    "(contains(_text, 'INF') OR contains(_text, '+Infinity'))"
)
_UNQUOTED_NONSTANDARD_NUMBER = (
    r'\A(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|I(?!NF)|\+(?!I))*+[I+]'
)

# Matches the next entry with a plain string or number, skipping null entries. `\G` stops matching
# at anything more complex, so string contents are never mistaken for an entry.
_KEY = r'[{,] ?"\w++": ?'
_PLAIN_STRING = r'(")[^"\\\x00-\x1f]*+"'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,17}+)?(?=[,}])"
_NEXT_PLAIN_ENTRY = rf"\G((?:{_KEY}null)*+{_KEY})(?:{_PLAIN_STRING}|{_PLAIN_NUMBER})"


def encode_json(
    df: DataFrame,
    passthrough_columns: Sequence[str] = (),
    measures: Mapping[str, str] = NO_MEASURES,
) -> DataFrame:
    """Serialize each row to a JSON `payload` with explicit nulls, after `passthrough_columns`."""
    measure_columns = (F.col(column).alias(key) for column, key in measures.items())
    json_text = F.to_json(
        F.struct(*FIELDS, *measure_columns), {"ignoreNullFields": "false"}
    )
    return df.select(*passthrough_columns, json_text.cast("binary").alias("payload"))


def to_fields(
    observations: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Rename table columns to their message field names for republishing. Values are unchanged."""
    renamed = (f"{column} AS {field}" for field, column in FIELD_TO_COLUMN.items())
    fields = observations.select(*map(F.expr, renamed), *passthrough_columns)
    return fields.withColumn("date", F.col("date").cast("string"))


def decode_payload(payload: Column) -> Column:
    """Decode the payload to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_json(
    messages: DataFrame,
    number_type: str = "float",
    measures: Mapping[str, str] = NO_MEASURES,
) -> DataFrame:
    """Parse `payload` into a `message` struct column, which is null if the payload is malformed.

    Most payloads are parsed once, with a typed schema. That parse can't distinguish a type mismatch
    from a syntax error, so the few that fail are parsed again with variant types.

    Each entry in `measures` adds a numeric field, mapping its column name to its JSON key.
    """
    keys = (*FIELDS, *measures.values())
    fields_sql = ", ".join(
        f"{_typed_field_sql(f'open.{_SENTINEL}[0]', key)} AS `{key}`" for key in keys
    )
    # Emit the message from a generator so that downstream filters can't re-evaluate the parse.
    message_sql = f"""
        explode(if({_is_single_object_sql("_typed")} AND NOT {_MAY_HAVE_NONSTANDARD_NUMBER},
                   array(_typed.{_SENTINEL}[0]),
                   transform(array({_parse_loosely_typed_sql(_fields_type(keys, "variant"))}),
                             open -> if({_is_single_object_sql("open")}, struct({fields_sql}), NULL))))"""
    output_type = _fields_type((*FIELDS, *measures), number_type)
    return (
        messages.withColumn("_text", decode_payload(F.col("payload")))
        .withColumn("_typed", F.expr(_parse_json_sql(_fields_type(keys, "double"))))
        .withColumn("message", F.expr(message_sql))
        .withColumn("message", F.col("message").cast(output_type))
        .drop("_text", "_typed")
    )


def flatten_message(decoded: DataFrame) -> DataFrame:
    """Flatten the `message` struct into top-level columns and add `is_broken`."""
    return decoded.selectExpr("*", "message.*", "message IS NULL AS is_broken").drop(
        "message"
    )


def decode_messages(
    messages: DataFrame,
    number_type: str = "float",
    measures: Mapping[str, str] = NO_MEASURES,
) -> DataFrame:
    """Decode messages into one column per field. Numeric fields are 32-bit floats by default."""
    return flatten_message(decode_json(messages, number_type, measures))


def message_shape(payload: Column) -> Column:
    """Mask plain values in the payload, preserving its keys, types and any syntax errors."""
    return F.regexp_replace(decode_payload(payload), _NEXT_PLAIN_ENTRY, "$1$20$2")


def top_level_entries(messages: DataFrame) -> DataFrame:
    """Return one row per message and top-level key, with its `field_name` and `json_type`."""
    last_entry_per_key = """
        if(size(array_distinct(_keys)) = size(_keys),
           _entries,
           filter(_entries, (e, i) -> !array_contains(slice(_keys, i + 2, size(_keys)), e.key)))"""
    json_type = """
        CASE substring_index(schema_of_variant(_value), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""
    input_columns = messages.columns
    return (
        messages.withColumn("_text", decode_payload(F.col("payload")))
        .selectExpr(
            *input_columns,
            f"explode(array({_parse_loosely_typed_sql('map<string, variant>')})) AS _open",
        )
        .filter(_is_single_object_sql("_open"))
        .selectExpr(
            *input_columns,
            f"map_keys(_open.{_SENTINEL}[0]) AS _keys",
            f"map_entries(_open.{_SENTINEL}[0]) AS _entries",
        )
        .selectExpr(
            *input_columns, f"inline({last_entry_per_key}) AS (field_name, _value)"
        )
        .selectExpr(*input_columns, "field_name", f"{json_type} AS json_type")
    )


def _fields_type(fields: Iterable[str], number_type: str) -> str:
    types = (
        f"`{field}`: {'string' if field in TEXT_FIELDS else number_type}"
        for field in fields
    )
    return f"struct<{', '.join(types)}>"


def _parse_json_sql(message_type: str) -> str:
    """Build SQL to parse `_text` inside an envelope, since `from_json` ignores trailing content."""
    return f"""
        from_json(concat('{{"{_SENTINEL}":[', _text, ',{{"name":"{_SENTINEL}"}}]}}'),
                  '{_SENTINEL} array<{message_type}>, error string',
                  map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'error'))"""


def _parse_loosely_typed_sql(message_type: str) -> str:
    has_nonstandard_number = f"{_MAY_HAVE_NONSTANDARD_NUMBER} AND _text RLIKE r'{_UNQUOTED_NONSTANDARD_NUMBER}'"
    return f"if({has_nonstandard_number}, NULL, {_parse_json_sql(message_type)})"


def _is_single_object_sql(parsed: str) -> str:
    objects = f"{parsed}.{_SENTINEL}"
    return (
        f"({parsed}.error IS NULL AND size({objects}) = 2 AND get({objects}, 0) IS NOT NULL "
        f"AND string(get({objects}, 1)['name']) = '{_SENTINEL}')"
    )


def _typed_field_sql(message: str, field: str) -> str:
    """Build SQL to extract a field from a loosely typed message; invalid numbers become null."""
    value = f"{message}.`{field}`"
    if field in TEXT_FIELDS:
        return value
    return (
        f"CASE WHEN schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN') "
        f"OR string({value}) IN ({_QUOTED_NUMBERS}) THEN try_cast({value} AS double) END"
    )
