"""Write pages as WARC records in ZIP packages with the WACZ layout, deduplicating payloads."""

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import zip_files
from footfall.llm.batches import map_rows
from footfall.llm.warc_reader import MANIFEST, find_packages
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.scratch import materialize, scratch_scope
from footfall.sources.folders import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
# The standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f\s]")
_URI_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*))?([^#]*)")


class PackageSettings(NamedTuple):
    """Settings for writing packages.

    Payloads under `min_revisit_bytes` are not deduplicated. A package is closed once it reaches
    `package_bytes` or `package_records`, which bounds the index a task holds in memory. Pages have
    no timestamp, so all records use `captured_at`.
    """

    min_revisit_bytes: int = 0
    package_bytes: int = 1 << 30
    package_records: int = 100_000
    captured_at: str = "1970-01-01T00:00:00Z"
    gzip_level: int = 1


@scratch_scope()
def write_packages(
    pages: DataFrame, folder: str, packaging: PackageSettings = PackageSettings()
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new folder and return the package URIs.

    Among rows with the same html, the first by page_id (nulls last) and then url is the response.
    All others, including duplicate rows, are revisits. Null html is treated as empty, and a missing
    url becomes a URN. Each task attempt uses new file names, and only successful attempts are added
    to the manifest, so an executor failure neither drops nor duplicates a record.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    html = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", url)
    rows = pages.select(F.unhex(F.sha2(html, 256)), page, html).toDF(
        "key", "page", "html"
    )
    should_deduplicate = F.length("html") >= packaging.min_revisit_bytes

    # With partial aggregation, each task shuffles one copy of a payload, however many it reads.
    responses = (
        rows.filter(should_deduplicate)
        .groupBy("key")
        .agg(F.min(F.struct("page", "html")).alias("first"))
    )
    records = responses.select("key", "first.*").unionByName(
        _find_revisits(rows.filter(should_deduplicate)), True
    )
    if packaging.min_revisit_bytes > 0:
        records = records.unionByName(
            rows.filter(~should_deduplicate).drop("key"), True
        )
    manifest = map_rows(
        records, partial(_write_packages, target.uri, packaging), "package string"
    )
    manifest.write.parquet(target.child(MANIFEST).path)
    return find_packages(spark, folder)


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return all but the first row per payload, with key, page, sha1, size and original page."""
    metadata = rows.select(
        "key", "page", F.sha1("html").alias("sha1"), F.length("html").alias("size")
    )
    metadata = materialize(metadata, "payloads")
    payload_counts = metadata.groupBy("key").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(
        payload_counts.filter("n > 1").drop("n"), "repeated-payloads"
    )
    duplicates = lookup_join(metadata, duplicate_keys, "key", stored=True)
    duplicates = materialize(
        duplicates.withColumn("number", F.monotonically_increasing_id()), "copies"
    )
    response_row_ids = (
        duplicates.filter("page <=> original")
        .groupBy("key")
        .agg(F.min("number"))
        .drop("key")
    )
    return shuffle_join(
        duplicates, response_row_ids.toDF("number"), "number", "left_anti"
    ).drop("number")


def _write_packages(
    folder: str, packaging: PackageSettings, rows: Iterator[dict]
) -> Iterator[dict]:
    for first_row in rows:
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        filesystem, path = zip_files.resolve_filesystem(uri)
        with filesystem.open_output_stream(path, buffer_size=1 << 20) as file:
            with zipfile.ZipFile(file, "w") as package:
                _write_package_contents(package, packaging, chain([first_row], rows))
        yield {"package": uri}


def _write_package_contents(
    package: zipfile.ZipFile, packaging: PackageSettings, rows: Iterator[dict]
) -> None:
    """Write rows until the package is full, then its index, page list and datapackage.json."""
    index = []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]
    timestamp = re.sub(r"\D", "", packaging.captured_at)

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record, entry = _serialise_record(row, packaging)
            entry |= {
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(f"{_sort_key(entry['url'])} {timestamp} {json.dumps(entry)}")
            pages.append({"url": entry["url"], "ts": packaging.captured_at})
            yield record
            offset += len(record)
            if (
                offset >= packaging.package_bytes
                or len(index) >= packaging.package_records
            ):
                return

    resources = [_add_member(package, f"archive/{_ARCHIVE_NAME}", iter_records())]
    lines_by_path = {
        "indexes/index.cdxj": sorted(index),
        "pages/pages.jsonl": map(json.dumps, pages),
    }
    for path, lines in lines_by_path.items():
        resources.append(_add_member(package, path, ["\n".join([*lines, ""]).encode()]))
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            member.write(chunk)
    name = path.rpartition("/")[2]
    size = package.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialise_record(row: dict, packaging: PackageSettings) -> tuple[bytes, dict]:
    """Serialise a record as a standalone gzip member and return it with its index entry."""
    is_revisit = row["html"] is None
    payload = row["html"] or b""
    page = row["page"]
    sha1 = bytes.fromhex(row["sha1"]) if is_revisit else hashlib.sha1(payload).digest()
    digest = f"sha1:{base64.b32encode(sha1).decode()}"
    uri = _target_uri(page)
    block = (
        _HTTP_HEADER_TEMPLATE.format(
            row["size"] if is_revisit else len(payload)
        ).encode()
        + payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(None if is_revisit else row["key"]),
        "WARC-Date": packaging.captured_at,
        "WARC-Target-URI": uri,
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(row["key"]),
            "WARC-Refers-To-Target-URI": _target_uri(row["original"]),
            "WARC-Refers-To-Date": packaging.captured_at,
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": uri, "mime": mime, "status": 200, "digest": digest}
    return zlib.compress(record, packaging.gzip_level, zip_files.GZIP_WBITS), entry


def _record_id(payload_hash: bytes | None) -> str:
    """Derive an id from the payload hash so revisits in any task can reference it; else random."""
    return f"<{(uuid.uuid5(uuid.NAMESPACE_OID, payload_hash.hex()) if payload_hash else uuid.uuid4()).urn}>"


def _target_uri(page: dict) -> str:
    url = page["url"] or f"urn:page:{'unknown' if page['unnamed'] else page['page_id']}"
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _sort_key(uri: str) -> str:
    """Return the SURT-style key (the URI with its host reversed) used to sort CDXJ lines."""
    host, path_and_query = _URI_PARTS.match(uri.lower()).groups("")
    return f"{','.join(reversed(host.split('.')))}){path_and_query}".replace("!", "%21")
