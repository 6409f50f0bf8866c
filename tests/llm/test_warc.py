"""Tests for WARC I/O. All pages and archives are synthetic; some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from footfall.llm import reports, warc_reader, warc_writer, zip_files
from tests.helpers import assert_same_rows, make_df, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_package_records(packages_df):
    return warc_reader.read_records(warc_reader.read_index(packages_df))


def test_round_trip_deduplicates_payloads(spark, tmp_path):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
    payloads = [*EDGE_CASE_TEXTS, fake_header, "x" * 3_000_000] + ["same"] * 40
    urls = [
        None,
        "",
        "http://a.test/x y\r\nWARC-Type: revisit",
        "https://www.é.test/ ",
        "!",
    ]
    pages = [(50 - n, urls[n % 5], html) for n, html in enumerate(payloads)]
    pages += [pages[-1], pages[-2], (None, None, "same"), (None, None, "nameless")]
    write_table(tmp_path / "pages.parquet", pages, PAGES_SCHEMA)

    expected, response_ids = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", response_ids[payload])
            if payload in response_ids
            else ("response", None)
        )
        response_ids.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    actual_df = reports.warc_round_trip(
        spark, str(tmp_path), str(tmp_path / "archive é 100%")
    )
    assert_same_rows(actual_df, expected)


def test_packages_are_valid_zip_files_and_orphan_files_are_ignored(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}", "tiny" if n < 4 else "long enough") for n in range(7)
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, PAGES_SCHEMA), "page", "size"
    )
    settings = warc_writer.PackageSettings(min_revisit_bytes=5, package_records=2)
    warc_writer.write_packages(pages_df, str(tmp_path), settings)

    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            archive = gzip.decompress(package.read("archive/data.warc.gz"))
            assert 1 <= archive.count(b"WARC/1.1") <= 2
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    (tmp_path / "lost-attempt.wacz").write_bytes(path.read_bytes())
    actual_df = read_package_records(
        warc_reader.find_packages(spark, str(tmp_path))
    ).select("url", "payload")
    assert_same_rows(
        actual_df, [(url, html.encode() if n < 5 else b"") for n, url, html in pages]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc_writer.write_packages(pages_df, str(tmp_path))


def test_empty_table(spark, tmp_path):
    write_table(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert reports.warc_round_trip(spark, str(tmp_path)).isEmpty()


def write_third_party_package(path, archive_compression=zipfile.ZIP_STORED):
    """Write two non-gzipped records separated by a corrupt one, plus a multi-member gzip index."""
    records = [
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
        b"junk",
    ]
    records.append(records[0].replace(b"hi", b"ho"))
    index = [b"!meta 0 {}"]
    for i, record in enumerate(records):
        byte_range = {"offset": str(len(b"".join(records[:i]))), "length": len(record)}
        entry = json.dumps({"url": f"u{i}", "filename": "é.warc", **byte_range})
        index.append(f"test,a)/ 2024 {entry}".encode())
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 is the signature of the closing record"
        package.writestr("readme.txt", "first")
        package.writestr("archive/é.warc", b"".join(records), archive_compression)
        compressed_index = b"".join(gzip.compress(line + b"\n") for line in index)
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_packages_by_byte_range(spark, tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "a crawl.zip")
    assert (b"PK\x06\x06" in (tmp_path / "a crawl.zip").read_bytes()) == zip64

    packages_df = warc_reader.find_packages(spark, str(tmp_path))
    members_df = warc_reader.list_members(packages_df).select("name", "method")
    assert_same_rows(
        members_df,
        [("readme.txt", 0), ("archive/é.warc", 0), ("indexes/index.cdx.gz", 8)],
    )
    filtered_index_df = warc_reader.read_index(packages_df).filter("url != 'u0'")
    actual_df = warc_reader.read_records(filtered_index_df).selectExpr(
        "record_type", "payload", "isnull(error)"
    )
    assert_same_rows(actual_df, [(None, None, False), ("resource", b"ho", True)])


def test_rejects_zip_compressed_archive(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="crawl.wacz.*compressed by ZIP"):
        warc_reader.read_index(
            warc_reader.find_packages(spark, str(tmp_path))
        ).collect()


@pytest.mark.parametrize("kept", [slice(0, 0), slice(0, -70), slice(9, None)])
def test_rejects_truncated_file(tmp_path, kept):
    write_third_party_package(tmp_path / "crawl.zip")
    with pytest.raises(ValueError, match="ZIP"):
        list(
            zip_files.read_central_directory(
                pa.BufferReader((tmp_path / "crawl.zip").read_bytes()[kept])
            )
        )
