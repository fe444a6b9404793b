import gzip
import random

from pyspark.sql import functions as F

from stationlake.llm import frames
from stationlake.llm.revisits import resolve_revisits
from stationlake.llm.warc import canonical_url, parse_records, read_warc
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import in_order, rows_of

URL = "https://a.example/"
PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(record_id, warc_type, time, block: bytes, url=URL, *warc_headers) -> bytes:
    """Build a synthetic WARC record."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    lines += [
        f"WARC-Date: 2024-02-01T{time}:00Z",
        *warc_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block


def http(status: int, headers, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


def response(record_id, time, body, *headers, url=URL, status=200) -> bytes:
    return record(record_id, "response", time, http(status, headers, body), url)


def revisit(record_id, time, *headers, url=URL) -> bytes:
    return record(record_id, "revisit", time, http(304, headers), url, PROFILE_HEADER)


def resolved(spark, records):
    raw_df = create_local_dataframe(spark, [(raw,) for raw in records], "record binary")
    parsed_df = parse_records(raw_df.selectExpr("*", "1 AS block", "2 AS key"))
    conflicting_cols = (
        f"3 AS {name}"
        for name in ("key", "etag", "original", "is_full", "canonical_url")
    )
    return resolve_revisits(parsed_df.selectExpr("*", *conflicting_cols))


def test_resolutions_match_brute_force_search(spark):
    rng = random.Random(4)

    def make_capture(n: int) -> tuple:
        options = {
            "ETag": ['"1"', '"2"', None],
            "Last-Modified": ["Monday", "Friday", None],
        }
        validators = {
            name: value for name in options if (value := rng.choice(options[name]))
        }
        time = f"{rng.randrange(12):02}:{rng.choice(['00', '30'])}"
        return (
            time,
            f"c{n}",
            URL + rng.choice("aaabc"),
            rng.choice([200, 304, 304, 404]),
            validators,
        )

    captures = [*map(make_capture, range(300))]
    records = []
    expected = []
    for time, record_id, url, status, validators in captures:
        headers = (f"{header}: {value}" for header, value in validators.items())
        if status != 304:
            records.append(
                response(
                    record_id,
                    time,
                    record_id.encode(),
                    *headers,
                    url=url,
                    status=status,
                )
            )
            continue
        records.append(revisit(record_id, time, *headers, url=url))
        earlier_responses = [
            other for other in captures if other[2:4] == (url, 200) and other[0] < time
        ]
        if not earlier_responses:
            expected.append((record_id, "no_earlier_response", None, None))
            continue
        _, original_id, _, _, stored_validators = max(earlier_responses)
        is_match = next(
            (
                validators[key] == stored_validators[key]
                for key in validators
                if key in stored_validators
            ),
            None,
        )
        resolution = {
            True: "resolved",
            False: "validator_mismatch",
            None: "no_validator",
        }[is_match]
        expected.append(
            (
                record_id,
                resolution,
                original_id,
                original_id.encode() if is_match else None,
            )
        )

    actual = rows_of(
        resolved(spark, records), "record_id", "resolution", "original_id", "payload"
    )
    assert actual == in_order(expected) and len({row[1] for row in actual}) == 4


def test_revisit_matches_latest_prior_full_response(spark):
    first_body = b"\xff\x00 first\r\n\r\nbody"
    second_body = b"second" * 200_000
    records = [
        *[response("one", "02:00", first_body, 'ETag: "1"', LAST_MODIFIED_HEADER)] * 2,
        response("error", "03:00", b"gone", 'ETag: "1"', status=500),
        response("cut", "03:30", b"cut short", 'ETag: "1"')[:-3],
        response("tie", "08:00", b"tie", 'ETag: "2"'),
        response("two", "08:00", second_body, 'etag: "2"'),
        revisit("early", "01:00", 'ETag: "1"'),
        revisit("at once", "02:00", 'ETag: "1"'),
        *[revisit("twice", "02:01", 'ETag: "1"')] * 2,
        revisit("spelling", "05:00", 'ETag: W/"1"', url="<HTTPS://A.example:443#top>"),
        revisit("by time", "05:00", LAST_MODIFIED_HEADER),
        revisit("tag first", "05:00", 'ETag: "0"', LAST_MODIFIED_HEADER),
        revisit("bare", "05:00"),
        revisit("stale", "09:00", 'ETag: "1"'),
        response("plain 304", "23:00", b"", 'ETag: "2"', status=304),
        record(
            "no block", "revisit", "09:00", b"", URL, PROFILE_HEADER, 'WARC-Etag: "2"'
        ),
        record("other profile", "revisit", "09:00", b"", URL, "WARC-Profile: x"),
        revisit("elsewhere", "09:00", 'ETag: "2"', url="https://a.example/B"),
        revisit("no date", "99:99", 'ETag: "2"'),
        revisit("no url", "09:00", 'ETag: "2"', url=""),
        None,
        b"",
        b"\xff junk",
    ]
    unmatched_ids = ["early", "at once", "elsewhere", "no date", "no url"]
    expected = [
        *(
            (record_id, "no_earlier_response", None, None)
            for record_id in unmatched_ids
        ),
        *(
            (record_id, "resolved", "one", first_body)
            for record_id in ["twice", "twice", "spelling", "by time"]
        ),
        *(
            (record_id, "resolved", "two", second_body)
            for record_id in ["plain 304", "no block"]
        ),
        ("tag first", "validator_mismatch", "one", None),
        ("stale", "validator_mismatch", "two", None),
        ("bare", "no_validator", "one", None),
    ]
    actual = rows_of(
        resolved(spark, records), "record_id", "resolution", "original_id", "payload"
    )
    assert actual == in_order(expected)


def test_updates_only_allowed_headers_with_skewed_join_key(spark, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_SALT", 5)
    original_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "X-Long: a\r\n b",
        'ETag: "1"',
    ]
    revisit_headers = ["Content-Length: 0", "vary: c", "Set-Cookie: x", 'ETag: "1"']
    records = [revisit(f"r{n}", f"02:{n:02d}", *revisit_headers) for n in range(40)]
    result_df = resolved(
        spark, [response("one", "01:00", b"body", *original_headers), *records]
    )
    merged_headers = [
        ("Content-Length", "4"),
        ("X-Long", "a b"),
        ("vary", "c"),
        ("ETag", '"1"'),
    ]
    assert rows_of(result_df, "headers", "payload") == [(merged_headers, b"body")] * 40


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).isEmpty()
    assert resolved(spark, []).isEmpty()


def test_canonical_urls(spark):
    urls = {
        "HTTP://User@A.Example:80?Q=1#x": "http://User@a.example/?Q=1",
        "https://a.example:80/Path": "https://a.example:80/Path",
        "a.example/": None,
    }
    actual = spark.range(1).select(*(canonical_url(F.lit(url)) for url in urls)).first()
    assert list(actual) == list(urls.values())


def test_read_warc_splits_by_content_length_regardless_of_payload(spark, tmp_path):
    inner = response("inner", "01:00", b"x")
    records = [
        response("outer", "01:00", b"\r\n\r\n" + inner),
        revisit("next", "02:00"),
    ]
    warc_dir = tmp_path / "the crawl" / "day 1"
    warc_dir.mkdir(parents=True)
    (warc_dir / "a.warc").write_bytes(b"\r\n\r\n".join([*records, inner[:-1]]))
    gzip_members = [gzip.compress(raw + b"\r\n\r\n") for raw in records]
    (warc_dir / "b.warc.gz").write_bytes(b"".join(gzip_members))
    (warc_dir / "notes.txt").write_bytes(inner)
    expected = [(raw,) for raw in [*records, *records, inner[:-1]]]
    assert rows_of(read_warc(spark, str(warc_dir.parent))) == in_order(expected)
