"""Gives "not modified" records of a web archive back the content that they stand for.

A crawler that is answered 304 stores no payload. The page is then that of the latest earlier full
response for the same URL, provided that the validators agree (RFC 9111, section 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.columns import row_key
from stationlake.llm.frames import salted_lookup_join
from stationlake.llm.warc import canonical_url, header
from stationlake.operators.running import with_running
from stationlake.sources.scratch import materialize

# Headers that a 304 may bring up to date. Those that describe the stored bytes are not among them.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_CAPTURE_KEY = ["canonical_url", "date"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit among parsed `records`, with its `resolution`.

    Revisits are the records of the server-not-modified profile and the responses of status 304.
    Full responses are whole and have status 200; of several at one instant the greatest id is
    taken.

    - 'resolved': `payload` and `headers` are the original's, with the permitted ones updated.
    - 'validator_mismatch': the entity tags differ or, without two tags, the modification times.
    - 'no_validator': the two have no validator in common, so nothing proves the content the same.
    - 'no_earlier_response': none is strictly earlier, or the revisit's URL or date is unreadable.

    `original_id` and `original_date` name the response that was tried. Repeated revisits each get
    their result, and repeated responses count once. Other columns are ignored, no rows give no
    rows, and a payload may have any length that fits in a task's memory. Only headers take part in
    the as-of join; payloads are shuffled once, at the end.
    """
    not_modified = F.col("profile").endswith("/server-not-modified")
    is_revisit = F.expr("type = 'response' AND status = 304") | (
        (F.col("type") == "revisit") & not_modified
    )
    is_full = F.expr("type = 'response' AND status = 200 AND is_whole")
    key = row_key("record_id", "url", F.unix_micros("date"), F.xxhash64("payload"))
    captures = materialize(
        records.select(
            "record_id",
            "url",
            F.when(is_full, key).alias("key"),
            F.coalesce(is_revisit, F.lit(False)).alias("is_revisit"),
            F.coalesce(is_full, F.lit(False)).alias("is_full"),
            canonical_url("url").alias("canonical_url"),
            "date",
            F.coalesce(header("headers", "etag"), "warc_etag").alias("etag"),
            header("headers", "last-modified").alias("modified"),
            "headers",
        )
    )
    revisits = captures.filter("is_revisit")
    is_resolved = F.col("resolution") == "resolved"
    matched = materialize(
        revisits.join(_find_latest_originals(captures), _CAPTURE_KEY, "left")
        .withColumn("resolution", _resolution())
        .select(
            "record_id",
            "url",
            *_CAPTURE_KEY,
            "resolution",
            F.col("original.record_id").alias("original_id"),
            F.col("original.date").alias("original_date"),
            F.when(is_resolved, _merged_headers()).alias("headers"),
            F.when(is_resolved, F.col("original.key")).alias("key"),
        )
    )
    # The other records share an empty key. A filter, or a null key that the join would turn into
    # one, is pushed below the parsing and repeats it for every field that it names.
    payloads = records.select(
        F.coalesce(F.when(is_full, key), F.lit(b"")).alias("key"),
        F.when(is_full, F.col("payload")).alias("payload"),
    )
    spread = F.struct("record_id", "date")
    resolved = salted_lookup_join(matched.filter(is_resolved), payloads, "key", spread)
    return (
        matched.filter(~is_resolved)
        .unionByName(resolved, allowMissingColumns=True)
        .drop("key")
    )


def _find_latest_originals(captures: DataFrame) -> DataFrame:
    """The `original` for each URL and instant at which there is a revisit.

    A URL's captures are combined by instant and then cut into hours, so no task holds all of them.
    """
    response = F.struct("date", "record_id", "key", "etag", "modified", "headers")
    moments = (
        captures.filter("is_revisit OR is_full")
        .dropna(subset=_CAPTURE_KEY)
        .groupBy(*_CAPTURE_KEY)
        .agg(
            F.max(F.when(F.col("is_full"), response)).alias("response"),
            F.bool_or("is_revisit").alias("is_asked"),
        )
    )
    latest = with_running(
        moments,
        "original",
        F.col("response"),
        keys=["canonical_url"],
        order=["date"],
        block=F.floor(F.unix_seconds("date") / 3600),
        combine=F.max,
    )
    return materialize(latest.filter("is_asked").select(*_CAPTURE_KEY, "original"))


def _resolution() -> Column:
    """A weak tag matches with or without its `W/`, while a strong one must match exactly."""
    tag = F.col("etag")
    stored_tag = F.col("original.etag")
    tags_agree = F.when(tag.startswith("W/"), tag == F.concat(F.lit("W/"), stored_tag))
    agrees = F.coalesce(
        (tag == stored_tag) | F.coalesce(tags_agree, tag == stored_tag),
        F.col("modified") == F.col("original.modified"),
    )
    return (
        F.when(F.isnull("original"), "no_earlier_response")
        .when(agrees, "resolved")
        .when(~agrees, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merged_headers() -> Column:
    given = F.coalesce("headers", F.slice("original.headers", 1, 0))
    updates = F.filter(
        given, lambda entry: F.lower(entry["name"]).isin(*PERMITTED_HEADERS)
    )

    def is_kept(stored: Column) -> Column:
        name = F.lower(stored["name"])
        is_given = F.exists(given, lambda entry: F.lower(entry["name"]) == name)
        return ~(name.isin(*PERMITTED_HEADERS) & is_given)

    return F.concat(F.filter("original.headers", is_kept), updates)
