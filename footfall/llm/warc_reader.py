"""Read WARC records from ZIP packages such as WACZ files, without extracting them.

A package stores its archives without ZIP compression, alongside CDXJ indexes, so the central
directory and an index line give any record's byte range. The index is a DataFrame: filter it to
fetch only the selected ranges. Reads are distributed across the cluster regardless of package size.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import zip_files
from footfall.llm.batches import map_rows
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.scratch import materialize
from footfall.sources.folders import Folder

MANIFEST = "manifest"

_MEMBER_SCHEMA = (
    "package string, name string, method int, offset long, stored_bytes long, size long"
)
_INDEX_ENTRY_SCHEMA = (
    "package string, archive string, offset long, length long, url string, timestamp string,"
    " mime string, digest string"
)
_RECORD_SCHEMA = (
    "package string, offset long, record_type string, record_id string, url string,"
    " refers_to string, headers map<string, string>, payload binary, error string"
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_STRIPE_BYTES = 1 << 20
_MAX_GAP_BYTES = 1 << 12


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List package URIs from the folder's manifest, falling back to its .wacz and .zip files."""
    manifest = Folder(spark, folder).child(MANIFEST)
    if manifest.exists():
        if not manifest.is_complete():
            raise ValueError(f"The packages in {folder} were not written to the end.")
        return spark.read.schema("package string").parquet(manifest.path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{wacz,zip}")
    files = files.option("recursiveFileLookup", True).load(folder)
    return files.select(F.col("_metadata.file_path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """List the files in each package with their data offsets. Null packages are ignored."""
    return map_rows(_repartition_packages(packages), _iter_members, _MEMBER_SCHEMA)


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per index line, with the offset and length of its record in the package.

    The job fails if a package is not a ZIP file, has no index, or has an index that points outside
    its stored archives, since its records would otherwise be silently dropped.
    """
    return map_rows(
        _repartition_packages(packages), _iter_index_entries, _INDEX_ENTRY_SCHEMA
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch and parse the record for each index row; rows without a byte range are ignored.

    Header names are lowercased. payload is the block as stored, without its HTTP headers.
    A corrupt record has only package, offset and error set.
    """
    ranges = entries.select("package", "offset", "length").dropna()
    # Set the partition count explicitly, or Spark would coalesce based only on index row size.
    stripe = F.floor(F.col("offset") / _STRIPE_BYTES)
    partitioned = ranges.repartition(
        get_shuffle_partitions(entries.sparkSession), "package", stripe
    )
    return map_rows(
        partitioned.sortWithinPartitions("package", "offset"),
        _fetch_records,
        _RECORD_SCHEMA,
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`: a struct of `columns` from the record a revisit refers to, or null."""
    records = materialize(records, "records")
    revisits = records.filter(F.isnotnull("refers_to"))
    referenced_ids = materialize(revisits.select("refers_to").distinct(), "revisited")
    candidates = records.select("record_id", F.struct(*columns)).toDF(
        "refers_to", "original"
    )
    candidates = lookup_join(
        candidates, referenced_ids, "refers_to", "left_semi", stored=True
    ).groupBy("refers_to")
    originals = materialize(
        candidates.agg(F.min("original").alias("original")), "originals"
    )
    resolved = lookup_join(revisits, originals, "refers_to", "left")
    return records.filter(F.isnull("refers_to")).unionByName(
        resolved, allowMissingColumns=True
    )


def _repartition_packages(packages: DataFrame) -> DataFrame:
    package_uris = packages.select("package").dropna()
    return package_uris.repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    ).distinct()


def _iter_members(packages: Iterable[dict]) -> Iterator[dict]:
    for row in packages:
        with zip_files.open_random_access(row["package"]) as file:
            yield from (
                row | member._asdict()
                for member in zip_files.read_central_directory(file)
            )


def _iter_index_entries(packages: Iterable[dict]) -> Iterator[dict]:
    for row in packages:
        with zip_files.open_random_access(row["package"]) as file:
            try:
                yield from (row | entry for entry in _parse_package_index(file))
            except (ValueError, KeyError) as error:
                raise ValueError(f"Cannot index {row['package']}: {error}") from error


def _parse_package_index(file: pa.NativeFile) -> Iterator[dict]:
    members = list(zip_files.read_central_directory(file))
    archives = {basename(member.name): member for member in members}
    archives |= {member.name.removeprefix("archive/"): member for member in members}
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("It has no CDXJ index.")
    for line in (
        line for index in indexes for line in zip_files.read_lines(file, index)
    ):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, fields = line.decode(errors="replace").split(" ", 2)
        fields = json.loads(fields)
        archive = archives[fields["filename"]]
        offset = fields["offset"]
        length = fields["length"]
        if (
            archive.method != zip_files.STORED
            or int(offset) + int(length) > archive.size
        ):
            raise ValueError(
                f"{archive.name} is compressed by ZIP or shorter than its index says."
            )
        yield {
            "archive": archive.name,
            "offset": archive.offset + int(offset),
            "length": int(length),
            "timestamp": timestamp,
            **{name: fields.get(name) for name in ("url", "mime", "digest")},
        }


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for package, package_entries in groupby(entries, itemgetter("package")):
        with zip_files.open_random_access(package) as file:
            for group in _coalesce_ranges(
                (row["offset"], row["offset"] + row["length"])
                for row in package_entries
            ):
                base_offset = group[0][0]
                data = file.read_at(
                    max(end for _, end in group) - base_offset, base_offset
                )
                for start, end in group:
                    try:
                        record = _parse_record(
                            data[start - base_offset : end - base_offset]
                        )
                    except (ValueError, zlib.error) as error:
                        record = {"error": str(error)}
                    yield {"package": package, "offset": start, **record}


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group nearby sorted byte ranges so that each group can be fetched in one request."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES or end - group[0][0] > _STRIPE_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record(data: bytes) -> dict:
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, zip_files.GZIP_WBITS)
    raw_headers, _, body = data.partition(b"\r\n\r\n")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("The range holds no whole WARC record.")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }
