"""Tests for the message format and topics, using synthetic and deliberately malformed payloads."""

import json
import math
import random
from collections import Counter

import pytest

from stationlake.analytics.traffic import schema_drift
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.messages import decode_messages, encode_json, to_fields
from stationlake.operators.normalize import normalize_observations
from stationlake.schema import FIELDS, NUMBER_FIELDS, TABLE_COLUMNS
from stationlake.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    read_messages,
)
from tests.builders import NOON, to_multiset, messages, make_observation, observations

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b'{"ghcn_din": "S1", "name": "cut',
    b'{"ghcn_din": "S1", "tmax": 6.',
    b'[{"ghcn_din": "S1"}]',
    b'{"ghcn_din": "S1"} trailing',
    b'{"ghcn_din": "S1"}{"ghcn_din": "S2"}',
    b'{"ghcn_din": "S1"},{"ghcn_din": "S2"}',
    b'{"ghcn_din": "S1"}]}',
    b'{"ghcn_din":"A","date":"2016-01-02"}],"x":[1',
    b'{"ghcn_din":"A"}],"is_complete":true} junk',
    b'{"ghcn_din":"A"}],"message":[{"ghcn_din":"B"}',
    b'{"ghcn_din":"A"},{"name":"seal"}],"x":[1',
    b"{'ghcn_din': 'S1'}",
    b'{"ghcn_din": "S1",}',
    b'{"ghcn_din": "S1", "tmax": +INF}',
    b'{"ghcn_din": "S1", "extra": "\\q"}',
    b'{"ghcn_din": "S\xff"}',
]
# Maps each payload to its expected (ghcn_din, tmax).
PARSEABLE_PAYLOADS = {
    b"{}": (None, None),
    b' {"ghcn_din": " S1 ", "tmax": 3, "extra": {"tmax": 9}}\n': (" S1 ", 3),
    b'{"GHCN_DIN": "S1", "TMAX": 1}': (None, None),
    b'{"ghcn_din": 5, "tmax": NaN}': ("5", "NaN"),
    b'{"ghcn_din": true, "tmax": "-Infinity"}': ("true", -math.inf),
    b'{"ghcn_din": "S1", "tmax": "12.3"}': ("S1", None),
    b'{"ghcn_din": "S1", "tmax": "+INF"}': ("S1", None),
    b'{"ghcn_din": "INFO", "tmax": 1e+1}': ("INFO", 10),
    b'{"ghcn_din": "S1", "snow": false, "tmax": 1.5}': ("S1", 1.5),
    b'{"ghcn_din": "S1", "snow": [1], "tmax": -Infinity}': ("S1", -math.inf),
    b'{"ghcn_din": "S1", "ghcn_din": "S2", "tmax": 1, "tmax": false}': ("S2", None),
    b'{"ghcn_din": "S1", "tmax": 1e40, "error": "x"}': ("S1", math.inf),
}


def test_malformed_payloads_decode_to_null_rows(spark):
    decoded_df = decode_messages(messages(spark, MALFORMED_PAYLOADS))
    assert to_multiset(decoded_df, "is_broken", *FIELDS) == {
        (True, *[None] * len(FIELDS)): len(MALFORMED_PAYLOADS)
    }


def test_type_mismatch_nulls_only_affected_field(spark):
    decoded_df = decode_messages(messages(spark, list(PARSEABLE_PAYLOADS)))
    actual = {
        row[0]: row[1:]
        for row in to_multiset(decoded_df, "payload", "is_broken", "ghcn_din", "tmax")
    }
    assert actual == {
        payload: (False, *values) for payload, values in PARSEABLE_PAYLOADS.items()
    }


def generate_corrupted_payloads(n: int) -> list[bytes]:
    """Generate up to `n` distinct payloads by randomly deleting, inserting or replacing bytes."""
    rng = random.Random(3)
    valid_payload = (
        '{"ghcn_din": "S1", "date": "2016-01-02", "prcp": 1.5, "snow": null, "tmax": -12, '
        '"name": "É \\"A\\"", "extra": [1, {"a": 2}], "latitude": 4e1}'
    ).encode()
    fragments = [
        *(bytes([byte]) for byte in b' \t\n\x00\x0c\xc3"\\/,:{}[]+-.0e'),
        *b"NaN -NaN nan Infinity -Infinity +Infinity INF -INF true null 1e999".split(),
        *(
            b'"NaN"',
            b'"INF"',
            b'"tmax": ',
            b'"a": 1, "a": 2, ',
            b"\\u00e9",
            "\ufeff".encode(),
        ),
        b"1" * 45,
    ]

    def mutate_payload() -> bytes:
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice(
                [0, len(payload), *(rng.randrange(len(payload)) for _ in range(8))]
            )
            fragment = rng.choice(fragments) if rng.random() < 0.8 else b""
            payload = (
                payload[:offset]
                + fragment
                + payload[offset + rng.choice([0, 0, 1, 3, 4]) :]
            )
        return payload

    return list({mutate_payload() for _ in range(n)})


def parse_with_python(payload: bytes) -> dict | None:
    try:
        message = json.loads(payload.decode(), parse_int=float)
    except ValueError:
        return None
    return message if isinstance(message, dict) else None


def test_decoding_corrupted_payloads_matches_python_json(spark):
    def normalize_number(value) -> str | None:
        is_number = isinstance(value, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return repr(float(value) + 0.0) if is_number else None

    decoded_df = decode_messages(
        messages(spark, generate_corrupted_payloads(20_000)), "double"
    )
    for row in decoded_df.collect():
        message = parse_with_python(bytes(row.payload))
        assert row.is_broken == (message is None), row.payload
        for field in NUMBER_FIELDS:
            assert normalize_number(row[field]) == normalize_number(
                (message or {}).get(field)
            ), row.payload


def test_schema_drift_on_corrupted_payloads_matches_python_json(spark):
    payloads = [*generate_corrupted_payloads(20_000), b'{"extra": {"a": 1, "a": 2}}']
    json_types = {
        str: "string",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (key, json_types.get(type(value), "null"))
        for payload in payloads
        for key, value in (parse_with_python(payload) or {}).items()
    )
    actual = schema_drift(messages(spark, payloads)).collect()
    assert {
        (row.field_name, row.json_type): row.n_messages for row in actual
    } == expected


def test_defaults_and_partition_keys(spark):
    payloads = [
        b"broken",
        b'{"date": "2016-02-03", "country_code": "", "tmax": 12.3, "prcp": NaN}',
    ]
    decoded_df = decode_messages(messages(spark, payloads))
    columns = (
        "temperature_max",
        "precipitation",
        "name",
        "country_code",
        "year",
        "month",
    )
    assert set(to_multiset(normalize_observations(decoded_df), *columns)) == {
        (0, 0, "", "UNKNOWN", None, None),
        (12.300000190734863, "NaN", "", None, 2016, 2),
    }
    assert (None, None, None, None, None, None) in to_multiset(
        normalize_observations(decoded_df, defaults={}), *columns
    )


def test_rows_round_trip_through_topic(spark, tmp_path):
    df = observations(
        spark,
        [
            make_observation(
                temperature_max=0.1 + 0.2,
                snow=math.nan,
                elevation=-math.inf,
                name='Ø "q"\n',
            ),
            make_observation(None, None, None),
            make_observation(None, None, None),
        ],
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(encode_json(to_fields(df)))
    published_df = topic.read(spark)
    assert to_multiset(decode_messages(published_df, "double"), *FIELDS) == to_multiset(
        to_fields(df.union(df))
    )
    assert len(to_multiset(published_df, "topic_partition", "topic_offset")) == 6
    assert all(
        list(json.loads(row.payload)) == list(FIELDS) for row in published_df.collect()
    )
    assert normalize_observations(decode_messages(published_df)).columns == list(
        TABLE_COLUMNS
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"tmax": 1, "tmax": "x", "a": {"b": 1}, "c": [], "name": null, "snow": NaN}',
        *MALFORMED_PAYLOADS,
    ]
    assert set(
        to_multiset(
            schema_drift(messages(spark, payloads)),
            "field_name",
            "json_type",
            "is_expected",
        )
    ) == {
        ("tmax", "string", False),
        ("a", "object", False),
        ("c", "array", False),
        ("name", "null", True),
        ("snow", "number", True),
    }


def test_kafka_options(spark):
    topic = open_topic("kafka://a:9092,b:9092/readings")
    assert topic == KafkaTopic("a:9092,b:9092", "readings")
    assert topic.writer_options()["topic"] == "readings"
    assert topic.reader_options("latest", 10_000) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10000",
    }
    committed_df = create_local_dataframe(
        spark, [(1, 42)], "topic_partition bigint, next_offset bigint"
    )
    offsets = json.loads(topic.reader_options(committed_df, None)["startingOffsets"])
    assert offsets == {"readings": {"0": -2, "1": 42, "2": -2}}
    large_topic_options = open_topic(
        "kafka://a:9092/readings?partitions=12"
    ).reader_options(committed_df, None)
    assert len(json.loads(large_topic_options["startingOffsets"])["readings"]) == 12


def test_kafka_records_convert_to_folder_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_local_dataframe(spark, [(None, b"{}", 0, 0, NOON)], schema)
    expected_df = messages(spark, [b"{}"])
    assert from_kafka(kafka_df).dtypes == expected_df.dtypes
    assert to_multiset(from_kafka(kafka_df)) == to_multiset(expected_df)


def test_folder_topic_rejects_path_that_would_duplicate_messages(spark, tmp_path):
    with pytest.raises(ValueError, match="several times"):
        read_messages(spark, FolderTopic(str(tmp_path / "topic[1]")))


def test_folder_topic_requires_end_offsets_to_start_from_latest(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest"):
        read_messages(spark, FolderTopic(str(tmp_path)), "latest")
