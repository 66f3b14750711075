"""Read WARC records directly from ZIP packages in the WACZ layout, without extracting them.

Reading takes two steps. ``read_index`` parses each package's ZIP directory and index into a DataFrame of byte ranges,
which can be filtered or joined like any other. ``read_records`` then repartitions those ranges, so that a large
package is read by many tasks in parallel, and fetches only the requested ranges.
"""

import gzip
import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmweave.llm import warc
from firmweave.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    read_data_offset,
    list_members,
    open_member,
)
from firmweave.sizing import get_shuffle_partitions
from firmweave.workspace import ship_library

SPLIT_BYTES = 2 * 2**20

_INDEX_SCHEMA = "path string, url string, mime string, offset long, length long"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_ROWS_PER_BATCH = 10_000
# Ranges separated by at most this many bytes are coalesced into one request, which also reads the gap.
_MAX_RANGE_GAP_BYTES = 64 * 2**10


def find_packages(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of every ``.wacz`` file in a directory or glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(location, pathGlobFilter="*.wacz")
        .select("path")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """List the records in the CDXJ indexes of each package ``path``. Indexes may be deflated or gzipped.

    Duplicate paths are read once, null paths are skipped, and other columns are ignored. Empty input returns no rows.
    The job fails with the package's path if a package is corrupt, has no index, or stores a WARC file as a compressed
    ZIP member.

    Returns:
        The ``path``, and each record's ``url``, ``mime`` type, and ``offset`` and ``length`` within the package.
    """
    spark = packages_df.sparkSession
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _read_package_index(path)
        )
        while rows := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
            yield _batch(rows, schema)

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(spark), "path")
        .distinct()
    )
    return paths_df.mapInArrow(read_partition, _INDEX_SCHEMA)


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch and parse the record for each index row. A corrupt record fails the job with its package's path.

    Args:
        split_bytes: Input split size. Records that start in the same split are fetched and held in memory together.

    Returns:
        A DataFrame with the fields of ``warc.WarcRecord``.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(warc.RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, package_entries in groupby(entries, itemgetter("path")):
            with _open_package(path) as package:
                for _, split_entries in groupby(package_entries, itemgetter("split")):
                    raw_records = _fetch_byte_ranges(
                        package, map(itemgetter("offset", "length"), split_entries)
                    )
                    yield _batch([warc.decode(data) for data in raw_records], schema)

    ranges_df = index_df.select(
        "path", expr(f"`offset` DIV {split_bytes} AS split"), "offset", "length"
    )
    # Fix the partition count: AQE would size the tasks by these small index rows, not by the data they point to.
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(spark), "path", "split"
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, warc.RECORD_SCHEMA
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI that has a scheme and is unescaped, as Spark writes it."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def _open_package(location: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(location)
    with file_system.open_input_file(path) as package:
        try:
            yield package
        except (
            ValueError,
            KeyError,
            EOFError,
            struct.error,
            zlib.error,
            gzip.BadGzipFile,
        ) as error:
            raise ArchiveError(f"Cannot read {location}: {error}") from error


def _read_package_index(path: str) -> Iterator[tuple]:
    with _open_package(path) as package:
        members = [
            member for member in list_members(package) if not member.name.endswith("/")
        ]
        archives = [member for member in members if member.name.startswith("archive/")]
        indexes = [member for member in members if _is_index_file(member.name)]
        if any(member.method != STORED for member in archives):
            raise ArchiveError(
                "A WARC file is compressed as a ZIP member, so it has no byte ranges."
            )
        if archives and not indexes:
            raise ArchiveError("The package has no index.")
        data_offsets = {
            member.name.removeprefix("archive/"): read_data_offset(package, member)
            for member in archives
        }
        for entry in (
            entry
            for member in indexes
            for entry in _parse_index_entries(package, member)
        ):
            offset = data_offsets[entry["filename"].removeprefix("archive/")] + int(
                entry["offset"]
            )
            yield path, entry.get("url"), entry.get("mime"), offset, int(
                entry["length"]
            )


def _is_index_file(name: str) -> bool:
    return name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)


def _parse_index_entries(package: pa.NativeFile, member: ZipMember) -> Iterator[dict]:
    """Parse the JSON object after each CDXJ line's search key and timestamp, skipping ``!`` metadata lines."""
    stream = open_member(package, member)
    lines = gzip.open(stream) if member.name.endswith(".gz") else stream
    return (
        json.loads(line.split(b" ", 2)[-1])
        for line in lines
        if line.strip() and not line.startswith(b"!")
    )


def _fetch_byte_ranges(
    package: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby ranges into one request. Ranges must be sorted by offset."""
    requests: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        if not requests or offset > sum(requests[-1][-1]) + _MAX_RANGE_GAP_BYTES:
            requests.append([])
        requests[-1].append((offset, length))
    for request in requests:
        start = request[0][0]
        data = package.read_at(max(map(sum, request)) - start, start)
        yield from (
            data[offset - start : offset - start + length] for offset, length in request
        )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
