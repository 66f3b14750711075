"""Tests for WACZ packages of synthetic pages, including deliberately corrupted ones."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from firmweave.llm import warc
from firmweave.llm.archive_reader import find_packages, read_index, read_records
from firmweave.llm.archive_writer import write_archives
from firmweave.llm.jobs import archive_pages
from firmweave.llm.zip_directory import ArchiveError, list_members, open_member
from firmweave.operators.frames import create_local_dataframe
from tests.llm.corpus import with_reserved_columns
from tests.tables import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2025-03-01T00:00:00Z"
PAGES = [
    (7, "https://www.a.test/x?y=1", "<p>same é🙂</p>"),
    (3, "https://b.test/ spaced\r\nWARC-Type: x", "<p>same é🙂</p>"),
    (9, None, "<p>same é🙂</p>"),
    (5, "https://c.test/", None),
    (4, "", ""),
    (
        6,
        "https://c.test/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06\x00",
    ),
    (8, "https://d.test/long", random.Random(0).randbytes(1_500_000).hex()),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_zip_members(content: bytes) -> dict[str, bytes]:
    reader = pa.BufferReader(content)
    return {
        member.name: open_member(reader, member).read()
        for member in list_members(reader)
    }


def write_third_party_package(
    path: Path, index_name: str | None, warc_compression: int = zipfile.ZIP_STORED
) -> None:
    """Simulate another tool's package: one plain WARC file, one gzipped, and an optional compressed index."""
    lines = [b'!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        package.mkdir("archive")
        for name, page_numbers in {
            "plain.warc": range(3),
            "packed.warc.gz": range(3, 6),
        }.items():
            content = b""
            for i in page_numbers:
                record = warc.encode(
                    warc.build_record(
                        None, f"https://a.test/{i}", b"body %d" % i, None, DATE
                    )
                )
                record = record if name.endswith(".gz") else gzip.decompress(record)
                entry = {
                    "filename": name,
                    "offset": str(len(content)),
                    "length": str(len(record)),
                }
                lines.append(
                    b"test,a)/ 2025 "
                    + json.dumps(entry | {"url": f"https://a.test/{i}"}).encode()
                )
                content += record + bytes(100_000 * (i % 2))
            package.writestr(f"archive/{name}", content, warc_compression)
        if index_name:
            index = b"\n".join(lines)
            gzipped_index = gzip.compress(index[:50]) + gzip.compress(index[50:])
            package.writestr(
                index_name,
                gzipped_index if index_name.endswith(".gz") else index,
                zipfile.ZIP_DEFLATED,
            )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_written_by_standard_library(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    contents = {
        "first": b"x" * 100,
        "é/empty": b"",
        "deflated": b"text " * 900_000,
        "last": b"PK\x05\x06",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"a comment with PK\x05\x06" + b"." * 30 + b"PK\x05\x06"
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    assert read_zip_members(buffer.getvalue()) == contents


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as reader:
        (member,) = list_members(reader)
        assert (member.header_offset, open_member(reader, member).read()) == (
            5 * 2**30,
            b"away",
        )


@pytest.mark.parametrize(
    "content",
    [b"", b"PK\x05\x06", b"no archive" * 9, b"PK\x05\x06--------\x09" + bytes(9)],
)
def test_rejects_corrupt_zip_directory(content):
    with pytest.raises(ArchiveError):
        read_zip_members(content)


def test_rejects_truncated_record():
    record = gzip.decompress(
        warc.encode(warc.build_record(1, None, b"some payload", None, DATE))
    )
    with pytest.raises(ArchiveError):
        warc.decode(record[:-9])


def test_pages_round_trip_losslessly(any_spark, tmp_path):
    rows = [*PAGES, PAGES[1], (None, None, "<p>same é🙂</p>"), (None, None, "own")]
    pages_df = with_reserved_columns(
        create_local_dataframe(any_spark, rows, PAGE_SCHEMA)
    ).coalesce(2)
    output_dir = tmp_path / "a b%20"
    manifest_df = write_archives(
        pages_df, str(output_dir), datetime(2025, 3, 1, tzinfo=UTC), package_bytes=500
    )
    records = read_records(read_index(manifest_df), split_bytes=300).collect()

    payloads = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    assert Counter(
        (r.page_id, payloads[r.refers_to or r.record_id].decode(), r.payload_digest)
        for r in records
    ) == (Counter((page_id, html or "", digest(html)) for page_id, _, html in rows))
    assert Counter(r.page_id for r in records if r.record_type == "revisit") == Counter(
        [7, 9, 5, None]
    )
    assert {"urn:page:9", "https://b.test/%20spaced%0D%0AWARC-Type:%20x"} < {
        record.url for record in records
    }
    assert {record.captured_at for record in records} == {DATE}

    assert (
        to_multiset(find_packages(any_spark, str(output_dir))).total()
        == manifest_df.count()
        > 2
    )
    assert read_index(find_packages(any_spark, str(output_dir))).count() == len(rows)
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_min_revisit_bytes_skips_deduplication_of_small_payloads(spark, tmp_path):
    manifest_df = write_archives(
        create_local_dataframe(spark, PAGES[:5], PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    revisits_df = read_records(read_index(manifest_df).where("mime = 'warc/revisit'"))
    assert to_multiset(revisits_df, "page_id") == {(7,): 1, (9,): 1}


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd pages", "no pages"])
def test_archive_pages_reports_full_payloads_for_revisits(spark, tmp_path, pages):
    create_local_dataframe(spark, pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    revisits = {7: ("revisit", 3), 9: ("revisit", 3), 5: ("revisit", 4)}
    assert to_multiset(archive_pages(spark, str(tmp_path))) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in pages
    )


@pytest.mark.parametrize("index_name", ["indexes/index.cdx", "indexes/index.cdx.gz"])
def test_reads_only_selected_byte_ranges_of_third_party_package(
    spark, tmp_path, index_name
):
    path = tmp_path / "foreign.wacz"
    write_third_party_package(path, index_name)
    path.write_bytes(path.read_bytes().replace(b"WARC/1.1", b"damaged!", 1))
    index_df = read_index(
        create_local_dataframe(
            spark, [(path.as_uri(),), (path.as_uri(),), (None,)], "path string"
        )
    )
    assert to_multiset(
        read_records(index_df.where("url <> 'https://a.test/0'")), "url", "payload"
    ) == {(f"https://a.test/{i}", b"body %d" % i): 1 for i in range(1, 6)}
    with pytest.raises(Exception, match="foreign.wacz: The range does not hold"):
        read_records(index_df).collect()


@pytest.mark.parametrize(
    ("index_name", "method", "complaint"),
    [
        (None, zipfile.ZIP_STORED, "has no index"),
        ("indexes/index.cdx", zipfile.ZIP_DEFLATED, "has no byte ranges"),
    ],
)
def test_error_identifies_package_without_random_access(
    spark, tmp_path, index_name, method, complaint
):
    write_third_party_package(tmp_path / "unfit.wacz", index_name, method)
    with pytest.raises(Exception, match=f"unfit.wacz: .*{complaint}"):
        read_index(find_packages(spark, str(tmp_path))).collect()
