"""Write web pages as WACZ packages: ZIP files that contain a WARC file as an uncompressed member, plus its index."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from firmweave.llm import warc
from firmweave.llm.archive_reader import resolve_filesystem
from firmweave.operators.skew import look_up
from firmweave.workspace import qualify_path, ship_library, stage, store

PACKAGE_BYTES = 2**30

# A package's index is sorted in memory, so the writer also rolls over to a new package after this many records.
_MAX_RECORDS_PER_PACKAGE = 250_000
_WARC_NAME = "data.warc.gz"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, deduplicating payloads.

    Among pages with identical payloads, the one with the smallest id is written as a response record and the others
    as revisit records. Null HTML becomes an empty payload. A null URL is written as ``urn:page:<id>``, and unsafe
    characters are percent-encoded. Duplicate rows produce duplicate records. A page with a null id is written as a
    revisit if a page with a non-null id has the same payload. Other columns are ignored, and empty input produces no
    packages.

    Each task streams its pages into uniquely named packages. Only packages from successful task attempts are listed
    in the ``manifest`` table in the output directory, so read paths from the manifest instead of listing the directory.

    Args:
        captured_at: Capture timestamp of the records. Defaults to the current time.
        min_revisit_bytes: Payloads smaller than this are never deduplicated.
        package_bytes: Roll over to a new package once its records reach this size.

    Returns:
        The manifest: each package's ``path`` and its number of ``records``.
    """
    ship_library(pages_df.sparkSession)
    output_dir = qualify_path(pages_df.sparkSession, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed_df = payloads_df.withColumn("content", sha2("payload", 256))
    by_content = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = by_content.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    joined_df = look_up(
        hashed_df, stage(originals_df.drop("pages"), "originals"), ["content"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            warc.build_record(*(value.as_py() for value in row), date) for row in rows
        )
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                path, chain([first_record], records), date, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest_df = joined_df.select("page_id", "url", "payload", "original").mapInArrow(
        write_partition, "path string, records long"
    )
    return store(manifest_df, f"{output_dir}/manifest")


def _write_package(
    location: str, records: Iterator[warc.WarcRecord], date: str, package_bytes: int
) -> int:
    """Write records until the package is full or the iterator is exhausted, and return the number written."""
    index_lines: list[bytes] = []

    def encode_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            data = warc.encode(record)
            index_lines.append(_format_index_line(record, offset, len(data)))
            yield data
            offset += len(data)
            if offset >= package_bytes or len(index_lines) == _MAX_RECORDS_PER_PACKAGE:
                return

    file_system, path = resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(
        path, buffer_size=2**20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        warc_resource = _add_member(package, f"archive/{_WARC_NAME}", encode_records())
        resources = [
            warc_resource,
            _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor, indent=2))
    return len(index_lines)


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Stream a ZIP member into the package and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_index_line(record: warc.WarcRecord, offset: int, length: int) -> bytes:
    entry = {
        "url": record.url,
        "mime": "warc/revisit" if record.refers_to else "text/html",
        "status": 200,
        "digest": f"sha1:{record.payload_digest}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    timestamp = re.sub(r"\D", "", record.captured_at)
    return f"{warc.search_key(record.url)} {timestamp} {json.dumps(entry)}\n".encode()
