"""Executor-side file operations that preserve exact names and bytes, which Spark's writers can't.

The functions run through `mapInArrow` and are safe to retry after executor loss. The module
imports nothing from the package and is pickled by value, so executors need only PyArrow.
"""

import codecs
import fcntl
import hashlib
import json
import os
import re
import sys
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hidden subfolder of the raw zone that stores the parts of multipart files.
PARTS_DIR = "_parts"
# Limits on part count and size imposed by the readers' line number encoding.
MAX_PARTS, MAX_PART_BYTES = 1 << 20, 4 << 30

_BUFFER_BYTES = 8 << 20
_SEARCH_BYTES = 64 << 10
# Never split just before a byte order mark: Spark would strip it from the start of the part.
_SPLIT_POINT_PATTERN = re.compile(b"\n(?!" + codecs.BOM_UTF8 + b")")
# The CRC-32 polynomial in reversed bit order (lowest power in the most significant bit).
_CRC_POLYNOMIAL = 0xEDB88320
# Backoff delay before each retry of a file operation.
_RETRY_DELAYS_SECONDS = (0.1, 0.5, 2.0)


def get_arrow_filesystem(
    path: str, get_conf: Callable[[str], str | None]
) -> fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at a qualified path, using Hadoop's S3 configuration."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(rest, fs.LocalFileSystem())
    authority, _, subpath = rest.lstrip("/").partition("/")
    if scheme not in ("s3", "s3a"):
        base_fs, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return fs.SubTreeFileSystem(f"{root.rstrip('/')}/{subpath}", base_fs)
    endpoint = get_conf("fs.s3a.endpoint")
    region = get_conf("fs.s3a.endpoint.region")
    base_fs = fs.S3FileSystem(
        endpoint_override=endpoint,
        region=region if region or endpoint else fs.resolve_s3_region(authority),
        scheme=(
            "http" if get_conf("fs.s3a.connection.ssl.enabled") == "false" else "https"
        ),
        access_key=get_conf("fs.s3a.access.key"),
        secret_key=get_conf("fs.s3a.secret.key"),
        session_token=get_conf("fs.s3a.session.token"),
    )
    return fs.SubTreeFileSystem(f"{authority}/{subpath}", base_fs)


def make_file_mapper(step: Callable[[dict], dict]) -> Callable:
    """Build a mapper that updates each row (a file or byte range) with the result of `step`.

    Persistent failures are recorded in the row's `error` field and don't stop the other files.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                try:
                    row.update(_with_retries(step, row))
                except (OSError, ValueError, pa.ArrowException) as error:
                    row["error"] = f"{type(error).__name__}: {error}"
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return map_batches


def inspect(
    source: fs.SubTreeFileSystem, target: fs.SubTreeFileSystem, row: dict
) -> dict:
    """Classify a file as missing, already landed or new, and determine its `parts` folder.

    The folder is derived from the source file's name, size and modification time, so a later run
    reuses the existing parts and their part size (`step`) unless the file has been redelivered.
    """
    name = row["file_name"]
    if ".." in name.split("/") or name.startswith("/"):
        raise ValueError("the name leads out of the folder")
    info = source.get_file_info(name)
    if info.type == fs.FileType.NotFound:
        return {"status": "missing"}
    target_entries = target.get_file_info([row["stored"], row["note"]])
    if any(entry.type != fs.FileType.NotFound for entry in target_entries):
        return {"status": "skipped"}
    if not info.is_file:
        raise ValueError("not a file")
    fingerprint = hashlib.sha256(
        f"{info.size} {info.mtime_ns} {name}".encode()
    ).hexdigest()[:32]
    folder = f"{PARTS_DIR}/version={fingerprint}"
    existing_dirs = target.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    part_sizes = (int(entry.base_name.removeprefix("step=")) for entry in existing_dirs)
    part_size = min(part_sizes, default=max(row["step"], -(-info.size // MAX_PARTS)))
    is_multipart = info.size > part_size and (row["in_parts"] or existing_dirs)
    parts_dir = f"{folder}/step={part_size}" if is_multipart else None
    return {"status": "new", "size": info.size, "step": part_size, "parts": parts_dir}


def copy_range(
    source: fs.SubTreeFileSystem, target: fs.SubTreeFileSystem, row: dict
) -> dict:
    """Copy one byte range of a file and count the lines that end in it.

    The range is written to the temp file (`draft`) or to a part file. Parts are aligned to line
    boundaries so each can be read independently. Existing parts are counted but not copied again.
    """
    start = row["start"]
    end = row["end"]
    size = row["size"]
    with source.open_input_file(row["file_name"]) as reader:
        if not row["parts"]:
            with _open_range_writer(target, row["draft"], start, end) as writer:
                n_lines = _copy_and_count_lines(
                    reader, start, end, end == size, writer.write
                )
            return {"n_lines": n_lines, "n_bytes": end - start, "n_copied": end - start}

        part_path = f"{row['parts']}/part={start // row['step']}/{row['stored']}"
        offset = _find_next_split_point(reader, start, end)
        length = (
            _find_next_split_point(reader, end, size) - offset if offset < end else 0
        )
        is_last = offset + length == size
        if not length:
            return {}
        if target.get_file_info(part_path).size == length:
            with target.open_input_file(part_path) as part_reader:
                return {
                    "n_lines": _copy_and_count_lines(
                        part_reader, 0, length, is_last, len
                    ),
                    "n_bytes": length,
                }
        with _open_atomic_writer(target, part_path) as writer:
            n_lines = _copy_and_count_lines(
                reader, offset, offset + length, is_last, writer.write
            )
        return {"n_lines": n_lines, "n_bytes": length, "n_copied": length}


def complete(target: fs.SubTreeFileSystem, row: dict) -> dict:
    """Commit a fully copied file by renaming its temp file or writing its multipart manifest.

    If the copy failed, this run's temp file is deleted. Completed parts are kept for the next run.
    """
    name, temp_name = row["stored"], row["draft"]
    error = row["error"] or (
        None if row["n_bytes"] == row["size"] else "not wholly copied"
    )
    if row["parts"] and not error:
        manifest = {
            "file_name": row["file_name"],
            "size_bytes": row["size"],
            "parts": row["parts"],
        }
        with _open_atomic_writer(target, row["note"]) as writer:
            writer.write(json.dumps(manifest).encode())
    elif target.get_file_info(temp_name).is_file:
        if error or target.get_file_info(name).is_file:
            target.delete_file(temp_name)
        else:
            target.move(temp_name, name)
    return {"error": error}


def checksum_range(folder: fs.SubTreeFileSystem, row: dict) -> dict:
    """Compute the CRC-32 term of a byte range of `path` that is followed by `bytes_after` bytes.

    CRC-32 is linear, so XORing the terms of all ranges gives the checksum of the whole file.
    """
    checksum = 0
    with folder.open_input_file(row["path"]) as reader:
        for chunk in _read_chunks(reader, row["start"], row["end"]):
            checksum = zlib.crc32(chunk, checksum)
    shift, bytes_after = 1 << 23, row["bytes_after"]
    while bytes_after:
        if bytes_after & 1:
            checksum = _crc_product(shift, checksum)
        shift = _crc_product(shift, shift)
        bytes_after = bytes_after >> 1
    return {"term": checksum}


def list_sizes(
    folder: fs.SubTreeFileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the `file_name` and `size_bytes` of files under each row's `subfolder`."""
    for batch in batches:
        for subfolder in batch["subfolder"].to_pylist():
            entries = folder.get_file_info(fs.FileSelector(subfolder, recursive=True))
            files = [entry for entry in entries if entry.is_file]
            yield pa.record_batch(
                {
                    "file_name": pa.array([file.path for file in files], pa.string()),
                    "size_bytes": pa.array([file.size for file in files], pa.int64()),
                }
            )


def write_chunks(mounted_folder: str) -> Callable:
    """Build a mapper that writes each row's `data` to `file_name` at byte offset `start`."""
    folder = mounted_folder.removeprefix("file:")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                start = chunk["start"]
                end = chunk["start"] + len(chunk["data"])
                with _open_mounted(
                    f"{folder}/{chunk['file_name']}", start, end
                ) as writer:
                    writer.write(chunk["data"])
            yield batch.select(["file_name"])

    return write_batches


def _with_retries(step: Callable[[dict], dict], row: dict) -> dict:
    for delay in _RETRY_DELAYS_SECONDS:
        try:
            return step(row)
        except OSError:
            time.sleep(delay)
    return step(row)


def _read_chunks(reader: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    while start < end:
        if not (chunk := reader.read_at(min(_BUFFER_BYTES, end - start), start)):
            raise OSError("the file shrank while it was read")
        yield chunk
        start += len(chunk)


def _copy_and_count_lines(
    reader: pa.NativeFile, start: int, end: int, is_last: bool, write: Callable
) -> int:
    """Pass a byte range to `write` and count its lines, including an unterminated line at EOF."""
    n_lines, chunk = 0, b"\n"
    for chunk in _read_chunks(reader, start, end):
        write(chunk)
        n_lines += chunk.count(b"\n")
    return n_lines + (is_last and not chunk.endswith(b"\n"))


def _find_next_split_point(reader: pa.NativeFile, start: int, limit: int) -> int:
    """Return the first valid part boundary at or after `start`, or `limit` if there is none."""
    if start == 0:
        return 0
    for pos in range(start - 1, limit - 1, _SEARCH_BYTES):
        match = _SPLIT_POINT_PATTERN.search(
            reader.read_at(_SEARCH_BYTES + len(codecs.BOM_UTF8), pos)
        )
        if match and match.start() < _SEARCH_BYTES:
            return min(pos + match.end(), limit)
    return limit


@contextmanager
def _open_atomic_writer(
    folder: fs.SubTreeFileSystem, name: str
) -> Iterator[pa.NativeFile]:
    parent, separator, _ = name.rpartition("/")
    temp_name = f"{parent}{separator}.landing-{uuid.uuid4().hex}"
    if parent:
        folder.create_dir(parent)
    try:
        with folder.open_output_stream(temp_name, compression=None) as writer:
            yield writer
        folder.move(temp_name, name)
    except BaseException:
        with suppress(OSError):
            folder.delete_file(temp_name)
        raise


def _crc_product(a: int, b: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in range(31, -1, -1):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC_POLYNOMIAL * (b & 1)
    return product


def _open_range_writer(folder: fs.SubTreeFileSystem, name: str, start: int, end: int):
    if isinstance(folder.base_fs, fs.LocalFileSystem):
        return _open_mounted(folder.base_path + name, start, end)
    return folder.open_output_stream(name, compression=None)


def _open_mounted(path: str, start: int, end: int):
    """Open a byte range of the file for writing without truncating data written by other tasks."""
    writer = open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    # Without a lock, an NFS client may write back bytes outside its own range.
    fcntl.lockf(writer, fcntl.LOCK_EX, end - start, start)
    writer.seek(start)
    return writer
