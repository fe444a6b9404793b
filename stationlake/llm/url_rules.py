"""Apply URL allowlists and blocklists with a sort-merge range join.

Reversing the host labels turns the rule `example.net/en/` into the key `net.example/en/`, which
matches the interval of keys with that prefix. These intervals are either nested or disjoint, so a
single pass over the sorted rules and URLs, with a stack of active rules, finds the longest prefix
match for each URL. Neither side is broadcast, so rule lists can be arbitrarily large.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.columns import ascii_lower, null_to_empty, url_host, url_path
from stationlake.llm.frames import bounded_sample, shuffle_partitions
from stationlake.sources.scratch import materialize

_SAMPLES_PER_RANGE = 20
_BOUNDARY_BYTES = 512
_ADDRESS_COLUMNS = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each (`page_id`, `url`) row.

    `rules` has columns `host`, `path` and `verdict`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path; a null rule path matches every path. The
    longest rule takes precedence, then the one with the longer host, then 'block' between identical
    rules. Rules without a host or verdict are ignored.

    If no rule matches, `rule` is null and the verdict is `default`. This includes null URLs and
    URLs without `://`, whose host and path are empty. Duplicate rows are preserved, other columns
    are ignored, empty input gives empty output, and URL length is not limited.
    """
    host = url_host("url").alias("host")
    path = url_path("url").alias("path")
    addresses = pages.select("page_id", host, path)
    rules = materialize(
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(
            ascii_lower(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    matches = _range_join(
        materialize(
            _build_probe_keys(addresses.select(*_ADDRESS_COLUMNS).distinct(), rules)
        ),
        rules,
    )
    priority = F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    best_matches = materialize(
        matches.withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(F.max(priority).alias("best"))
        .select(*_ADDRESS_COLUMNS, "best.rule", "best.verdict")
    )
    # Force a sort-merge join: URLs compress so well that Spark would underestimate their size and
    # broadcast too much data.
    return addresses.join(best_matches.hint("merge"), _ADDRESS_COLUMNS, "left").select(
        "page_id",
        *_ADDRESS_COLUMNS,
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _reversed_host_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _prefix_key(labels: Column) -> Column:
    """Build a binary key from the host labels and the path.

    Hosts never contain a slash, so the separator stops `net.example` from matching `net.examples`.
    """
    return (
        F.concat(F.array_join(labels, "."), F.lit("/"), "path")
        .cast("binary")
        .alias("key")
    )


def _build_probe_keys(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Emit a `key` for each host or parent domain with the same label count as some rule."""
    depths = rules.agg(F.collect_set(F.size(_reversed_host_labels("host")))).first()[0]
    return (
        addresses.withColumn(
            "depth", F.explode(F.lit(sorted(depths)).cast("array<int>"))
        )
        .filter(F.col("depth") <= F.size(_reversed_host_labels("host")))
        .select(
            _prefix_key(F.slice(_reversed_host_labels("host"), 1, F.col("depth"))),
            *_ADDRESS_COLUMNS
        )
    )


def _range_join(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join in balanced range partitions, replicating each rule to every range it overlaps."""
    n_ranges = shuffle_partitions(probes)
    # Append the host to avoid skew: all sites under a domain share keys such as `com//`.
    partition_key = F.concat("key", F.col("host").cast("binary"))
    sample = bounded_sample(probes, _SAMPLES_PER_RANGE * n_ranges, partition_key)
    prefixes = sample.select(partition_key.substr(1, _BOUNDARY_BYTES))
    sampled_keys = sorted(bytes(row[0]) for row in prefixes.collect())
    boundaries = [
        sampled_keys[len(sampled_keys) * i // n_ranges]
        for i in range(1, n_ranges)
        if sampled_keys
    ]

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    intervals = (
        rules.select(
            _prefix_key(_reversed_host_labels("host")), *_ADDRESS_COLUMNS, "verdict"
        )
        .withColumns(
            {
                "first": get_range_id("key"),
                "last": get_range_id(F.concat("key", F.lit(b"\xff"))),
            }
        )
        .select(
            "key",
            *_ADDRESS_COLUMNS,
            "verdict",
            F.explode(F.sequence("first", "last")).alias("range")
        )
    )
    return (
        intervals.unionByName(
            probes.withColumn("range", get_range_id(partition_key)),
            allowMissingColumns=True,
        )
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key", F.isnull("verdict"))
        .select("key", *_ADDRESS_COLUMNS, "verdict")
        .mapInArrow(
            _match_sorted_rules,
            "host string, path string, rule_host string, rule_path string, verdict string",
        )
    )


def _match_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the longest prefix match for each probe in a sorted partition.

    Rows with a verdict are rules; the rest are probes. Stack depth is bounded by the key length.
    """
    names = [*_ADDRESS_COLUMNS, "rule_host", "rule_path", "verdict"]
    active_rules: list[tuple] = []
    for batch in batches:
        matches = []
        for key, host, path, verdict in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            if verdict is not None:
                active_rules.append((key, host, path, verdict))
            elif active_rules:
                matches.append((host, path, *active_rules[-1][1:]))
        if matches:
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*matches)], names
            )
