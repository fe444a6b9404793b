"""Extract the main text of web pages, removing each site's template boilerplate.

Elements marked up as menus, ads or comments can be detected from a single page. The remaining
boilerplate is detected across pages, as DOM subtrees that recur on many pages of the same host.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.columns import url_host, to_utf8_bytes
from stationlake.llm.markup import Page
from stationlake.sources.scratch import materialize


def find_site_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_fraction: float = 0.6,
    absolute_threshold: int = 1000,
) -> DataFrame:
    """Find the templates in pages (`url`, `html`), returned as a `host` and a `subtree` hash.

    A template must appear on at least `min_pages` of its host's pages, and also reach either
    `min_fraction` of them or `absolute_threshold` pages. The absolute threshold covers large hosts
    with several layouts, where no single layout may dominate.

    Pages of the same host are deduplicated by text, ignoring digits, so an article served under
    many URLs is not mistaken for a template, even if it includes a date or a counter. Pages without
    a host are ignored.
    """
    distinct_pages = (
        pages.select(url_host("url").alias("host"), to_utf8_bytes("html").alias("html"))
        .filter("host <> ''")
        .mapInArrow(
            _hash_subtrees, "host string, content bigint, subtrees array<bigint>"
        )
        .groupBy("host", "content")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    # Append a null sentinel per page so the same aggregation also counts pages.
    subtree = F.explode(F.array_append("subtrees", F.lit(None).cast("bigint"))).alias(
        "subtree"
    )
    counts = materialize(
        distinct_pages.select("host", subtree)
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_pages)
    )
    page_counts = counts.filter("subtree IS NULL").selectExpr("host", "n AS n_pages")
    return materialize(
        counts.filter("subtree IS NOT NULL")
        .join(page_counts, "host")
        .filter(
            (F.col("n") >= min_fraction * F.col("n_pages"))
            | (F.col("n") >= absolute_threshold)
        )
        .select("host", "subtree")
    )


def extract_text(
    pages: DataFrame, templates: DataFrame, max_listed: int = 1000
) -> DataFrame:
    """Return `page_id`, `url`, main `text` and `n_chars` for each page (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null pages and pages without an article give empty text.
    Malformed HTML is parsed on a best-effort basis. Duplicate rows each get a result, extra columns
    are ignored, and empty input gives empty output. Page size is limited only by task memory.

    Each host's templates are joined to its pages as an array. The arrays are materialized so Spark
    knows their size: it broadcasts a small table, and otherwise shuffles by host and splits skewed
    partitions. Hosts with more than `max_listed` templates skip the array and use a join on host
    and subtree hash instead, with the same result.
    """

    @F.arrow_udf("string")
    def extract_main_text(sources: pa.Array, hashes: pa.Array) -> pa.Array:
        template_sets = (frozenset(page_hashes.as_py() or ()) for page_hashes in hashes)
        return pa.array(
            map(Page.text, map(_parse_page, sources), template_sets), pa.string()
        )

    pages_with_host = pages.select(
        "page_id", "url", "html", url_host("url").alias("host")
    )
    oversized_hosts = materialize(
        templates.groupBy("host")
        .count()
        .filter(F.col("count") > max_listed)
        .select("host")
    )
    templates_by_host = materialize(
        templates.join(oversized_hosts, "host", "anti")
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("templates"))
    )
    matched = pages_with_host.join(templates_by_host, "host", "left")
    if not oversized_hosts.isEmpty():
        matched = matched.join(oversized_hosts, "host", "anti").unionByName(
            _join_matching_templates(
                pages_with_host.join(oversized_hosts, "host", "semi"), templates
            )
        )
    text = extract_main_text(to_utf8_bytes("html"), "templates").alias("text")
    return matched.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _join_matching_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a `templates` column listing the host's templates that occur in each page."""

    @F.arrow_udf("array<bigint>")
    def get_subtree_hashes(sources: pa.Array) -> pa.Array:
        hashes = [page.subtree_hashes() for page in map(_parse_page, sources)]
        return pa.array(hashes, pa.list_(pa.int64()))

    keyed_pages = pages.withColumn(
        "digest", F.unhex(F.sha2(to_utf8_bytes("html"), 256))
    )
    matched_templates = (
        keyed_pages.select(
            "host",
            "digest",
            F.explode(get_subtree_hashes(to_utf8_bytes("html"))).alias("subtree"),
        )
        .join(templates, ["host", "subtree"], "semi")
        .groupBy("host", "digest")
        .agg(F.collect_set("subtree").alias("templates"))
    )
    return keyed_pages.join(matched_templates, ["host", "digest"], "left").drop(
        "digest"
    )


def _parse_page(source: pa.Scalar) -> Page:
    return Page(source.as_py().decode("utf-8-sig", errors="replace"))


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_hashes, subtree_hashes = [], []
        for page in map(_parse_page, batch["html"]):
            text_without_digits = (
                page.text().encode().translate(None, string.digits.encode())
            )
            content_hashes.append(xxhash.xxh64_intdigest(text_without_digits) >> 1)
            subtree_hashes.append(page.subtree_hashes())
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": pa.array(content_hashes, pa.int64()),
                "subtrees": pa.array(subtree_hashes, pa.list_(pa.int64())),
            }
        )
