"""Read and parse WARC records (ISO 28500)."""

from collections.abc import Iterator
from functools import partial
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.storage import Folder, escape_glob
from stationlake.sources.transfer import get_arrow_filesystem

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#]*)([^#]*)"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `.warc` and `.warc.gz` files under `folder`, one binary `record` per row.

    Files are streamed in parallel, and records are split by Content-Length regardless of content.
    Bytes between records are skipped, and a record truncated by the end of file is returned as is.
    """
    root = Folder(spark, folder)
    files = spark.read.format("binaryFile").load(
        escape_glob(root.path),
        recursiveFileLookup="true",
        pathGlobFilter="*.{warc,warc.gz}",
    )
    relative_path = F.substring_index(
        F.col("path"), root.path.split(":", 1)[1].lstrip("/") + "/", -1
    )
    read = partial(_read_files, get_arrow_filesystem(root.path, root.setting))
    return files.select(relative_path.alias("name")).mapInArrow(read, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into its WARC fields and HTTP `status`, `headers` and `payload`.

    `headers` preserves order and duplicates. `is_whole` is false if the record is shorter than its
    declared length or marked as truncated. Missing or unparseable fields are null, and a null
    record gives a row of nulls.
    """
    block_start = F.octet_length("warc_head") + len(_BLANK_LINE) + 1
    message = F.col("block").cast("string")
    http_head = F.when(
        message.startswith("HTTP/"), F.substring_index(message, _BLANK_LINE, 1)
    )
    payload_start = F.octet_length("http_head") + len(_BLANK_LINE) + 1
    status = F.regexp_extract("http_head", r"\AHTTP/\S+ +([0-9]{3})", 1).try_cast("int")
    return (
        records.select("record")
        .withColumn(
            "warc_head",
            F.substring_index(F.col("record").cast("string"), _BLANK_LINE, 1),
        )
        .withColumn("length", _extract_field("Content-Length").try_cast("int"))
        .withColumn("block", F.substr("record", block_start, "length"))
        .withColumn("http_head", http_head)
        .select(
            _extract_field("WARC-Record-ID").alias("record_id"),
            F.lower(_extract_field("WARC-Type")).alias("type"),
            F.btrim(_extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
            _extract_field("WARC-Date").try_cast("timestamp").alias("date"),
            _extract_field("WARC-Profile").alias("profile"),
            _extract_field("WARC-Etag").alias("warc_etag"),
            (
                (F.length("block") == F.col("length"))
                & _extract_field("WARC-Truncated").isNull()
            ).alias("is_whole"),
            status.alias("status"),
            _parse_headers(F.col("http_head")).alias("headers"),
            F.substr("block", F.coalesce(payload_start, F.lit(1))).alias("payload"),
        )
    )


def header(headers: Column | str, name: str) -> Column:
    """Return the first value of the header `name`, matched case-insensitively."""
    matches = F.filter(headers, lambda entry: F.lower(entry["name"]) == name.lower())
    return F.nullif(F.get(matches, 0)["value"], F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Canonicalize a URL, returning null if it is not absolute.

    Lowercases the scheme and host, strips the default port and fragment, and replaces an empty path
    with `/`.
    """
    scheme, userinfo, host, path_and_query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    default_port = F.when(F.lower(scheme) == "https://", r":(443)?\z").otherwise(
        r":(80)?\z"
    )
    parts = (
        F.nullif(F.lower(scheme), F.lit("")),
        userinfo,
        F.regexp_replace(F.lower(host), default_port, ""),
        F.regexp_replace(path_and_query, r"\A(?!/)", "/"),
    )
    return F.concat(*parts)


def _extract_field(name: str) -> Column:
    value = F.regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _parse_headers(http_head: Column) -> Column:
    lines = F.split(F.regexp_replace(http_head, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )


def _read_files(
    store: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        records, buffered_bytes = [], 0
        with store.open_input_stream(name) as stream:
            for record in _iter_records(BufferedReader(stream)):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_records(stream: BufferedReader) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines, content_length = [line], 0
            for field in stream:
                header_lines.append(field)
                name, _, value = field.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    content_length = int(value)
                if not field.strip():
                    break
            yield b"".join(header_lines) + stream.read(content_length)
