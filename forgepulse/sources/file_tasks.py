"""Executor-side file and directory operations that Spark does not provide natively.

Files are streamed in chunks, so a task's memory usage does not depend on file size.
"""

import codecs
import enum
import gzip
import hashlib
import itertools
import posixpath
import re
import sys
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.operators.skew import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 * 1024 * 1024
HTTP_TIMEOUT_SECONDS = 120
HTTP_MISSING_STATUSES = (404, 410)
ROWS_PER_BATCH = 1000
CORRUPT_ARCHIVE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


class RefetchPolicy(enum.IntEnum):
    """When to re-download a file already in the lake. All policies but NEVER verify every archive."""

    NEVER = 0
    IF_CORRUPT = 1
    IF_DIFFERENT = 2
    ALWAYS = 3


def for_each_file(
    task_inputs: DataFrame, task: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Run `task` on the executors for each input row, passing its columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_kwargs in batch.to_pylist():
                for results in itertools.batched(task(**task_kwargs), ROWS_PER_BATCH):
                    rows = [dict(zip(arrow_schema.names, result)) for result in results]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Each row is tiny but represents a whole file, so size-based partitioning would give one task.
    spark = task_inputs.sparkSession
    num_partitions = min(
        task_inputs.count(),
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    return task_inputs.repartition(max(num_partitions, 1)).mapInArrow(
        process_batches, schema
    )


def land_file(
    lake: str,
    staging: str,
    url: str,
    file_path: str,
    refetch: RefetchPolicy = RefetchPolicy.NEVER,
) -> Iterator[tuple]:
    """Download `url` to the lake unless an existing copy satisfies `refetch`; yield path, status and size.

    The staged file is moved to the target only if it is complete and passes any enabled verification.
    """
    filesystem, root = resolve(lake)
    target_path = f"{root}/{file_path}"
    staged_path = f"{resolve(staging)[1]}/{uuid.uuid4().hex}"

    def is_usable(path: str) -> bool:
        return (
            refetch == RefetchPolicy.NEVER or _count_lines(filesystem, path) is not None
        )

    existing_size = filesystem.get_file_info(target_path).size
    if (
        not existing_size
        or refetch == RefetchPolicy.ALWAYS
        or not is_usable(target_path)
    ):
        existing_size = None
    status, size = "landed", existing_size
    if not existing_size or refetch == RefetchPolicy.IF_DIFFERENT:
        fetched_size = _fetch(url, filesystem, staged_path, unless_size=existing_size)
        if fetched_size and is_usable(staged_path):
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(staged_path, target_path)
            size = fetched_size
        elif not existing_size:
            status = {None: "missing", 0: "empty"}.get(fetched_size, "corrupt")
            size = 0
    yield file_path, status, size


def list_folder(lake: str, folder: str) -> Iterator[tuple]:
    """Yield the lake-relative path, size and modification time of every file under `folder`."""
    filesystem, root = resolve(lake)
    selector = fs.FileSelector(f"{root}/{folder}", allow_not_found=True, recursive=True)
    base_info = filesystem.get_file_info(selector.base_dir)
    for info in (
        [base_info] if base_info.is_file else filesystem.get_file_info(selector)
    ):
        if info.is_file:
            yield posixpath.relpath(info.path, root), info.size, info.mtime


def verify_file(lake: str, file_path: str) -> Iterator[tuple]:
    """Fully decompress a file and yield its name, status (`ok` or `corrupt`) and line count."""
    filesystem, root = resolve(lake)
    line_count = _count_lines(filesystem, f"{root}/{file_path}")
    yield posixpath.basename(file_path), (
        "corrupt" if line_count is None else "ok"
    ), line_count


def lines_containing(lake: str, text: bytes, file_path: str) -> Iterator[tuple]:
    """Yield (path, line) for each line containing `text`, and (path, None) if the archive is corrupt."""
    filesystem, root = resolve(lake)
    try:
        for _, line in _iter_lines(filesystem, f"{root}/{file_path}"):
            if text in line:
                yield file_path, line
    except CORRUPT_ARCHIVE_ERRORS:
        yield file_path, None


def remove_lines(
    lake: str, staging: str, file_path: str, digests: list[str]
) -> Iterator[tuple]:
    """Rewrite an archive without the lines whose SHA-256 hash is in `digests`; yield its path."""
    filesystem, root = resolve(lake)
    target_path = f"{root}/{file_path}"
    staged_path = f"{resolve(staging)[1]}/{uuid.uuid4().hex}"
    digests_to_remove = set(digests)
    with filesystem.open_output_stream(staged_path, compression=None) as raw:
        with gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0) as archive:
            for raw_line, line in _iter_lines(filesystem, target_path):
                if hashlib.sha256(line).hexdigest() not in digests_to_remove:
                    archive.write(raw_line)
    filesystem.move(staged_path, target_path)
    yield (file_path,)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, accepting Hadoop's `s3a` and `s3n` schemes."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _open_source(url: str) -> tuple[BinaryIO | None, int | None]:
    """Return the source's input stream and its size if known, or (None, None) if it is missing."""
    if url.startswith(("http://", "https://")):
        try:
            response = urllib.request.urlopen(url, timeout=HTTP_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as error:
            if error.code in HTTP_MISSING_STATUSES:
                return None, None
            raise
        return response, response.length
    filesystem, path = resolve(url)
    info = filesystem.get_file_info(path)
    if not info.is_file:
        return None, None
    return filesystem.open_input_stream(path, compression=None), info.size


def _fetch(
    url: str, filesystem: fs.FileSystem, path: str, unless_size: int | None
) -> int | None:
    """Download `url` to `path` and return its size, or None if the source is missing or skipped.

    When `unless_size` is set, the source is skipped if its size matches or is unknown.
    """
    source, expected_size = _open_source(url)
    if source is None:
        return None
    size = 0
    with source:
        if unless_size and expected_size in (None, unless_size):
            return None
        with filesystem.open_output_stream(path, compression=None) as output:
            while chunk := source.read(CHUNK_BYTES):
                size += output.write(chunk)
    if expected_size not in (None, size):
        raise OSError(f"{url} broke off after {size} of {expected_size} bytes")
    return size


def _iter_lines(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each line both raw and as Spark reads it, without the newline or byte order mark."""
    with filesystem.open_input_file(path) as raw, gzip.open(raw) as archive:
        for index, raw_line in enumerate(archive):
            line = raw_line.removesuffix(b"\n")
            yield raw_line, line if index else line.removeprefix(codecs.BOM_UTF8)


def _count_lines(filesystem: fs.FileSystem, path: str) -> int | None:
    """Return a gzip file's line count, or None if it is corrupt, truncated or zero bytes long."""
    newline_count, last_byte = 0, b"\n"
    try:
        with filesystem.open_input_file(path) as raw, gzip.open(raw) as archive:
            while chunk := archive.read(CHUNK_BYTES):
                newline_count, last_byte = (
                    newline_count + chunk.count(b"\n"),
                    chunk[-1:],
                )
            return newline_count + (last_byte != b"\n") if raw.size() else None
    except CORRUPT_ARCHIVE_ERRORS:
        return None
