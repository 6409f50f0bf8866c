"""Locate and read the members of a ZIP file by byte range, without extracting the archive."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8
GZIP_WBITS = 16 + zlib.MAX_WBITS


class _ZipRecord(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if offset + self.size > len(data) or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(f"A ZIP record lacks its signature {self.signature!r}.")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, offset))


# ZIP record layouts. Unused fields are skipped as padding.
_EOCD = _ZipRecord(b"PK\x05\x06", "<10xHIIH")
_ZIP64_EOCD_LOCATOR = _ZipRecord(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipRecord(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipRecord(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipRecord(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _SEE_ZIP64_FIELD = 1, 0xFFFFFFFF
_UTF8_NAME_FLAG = 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A file in a ZIP archive: `stored_bytes` bytes at `offset`, or `size` bytes uncompressed."""

    name: str
    method: int
    offset: int
    stored_bytes: int
    size: int


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_central_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. A corrupt or truncated file raises ValueError."""
    entry_count, length, start = _find_central_directory(file)
    directory, pos = file.read_at(length, start), 0
    for _ in range(entry_count):
        entry = _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            stored_bytes,
            size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = entry
        pos += _CENTRAL_DIRECTORY_HEADER.size + name_bytes
        name = directory[pos - name_bytes : pos]
        extra = directory[pos : pos + extra_bytes]
        pos += extra_bytes + comment_bytes
        size, stored_bytes, header_offset = _apply_zip64_extra(
            [size, stored_bytes, header_offset], extra
        )
        # The local header has its own name and extra field, whose lengths may differ.
        offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        name = name.decode("utf-8" if flags & _UTF8_NAME_FLAG else "cp437")
        yield ZipMember(name, method, offset, stored_bytes, size)


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a .gz file."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}."
        )
    end = member.offset + member.stored_bytes
    starts = range(member.offset, end, _CHUNK_BYTES)
    chunks = (file.read_at(min(_CHUNK_BYTES, end - start), start) for start in starts)
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, GZIP_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, length and offset of the central directory."""
    length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(length, file.size() - length)
    max_pos = len(tail) - _EOCD.size
    # The signature can also appear inside a comment. The real EOCD record's comment ends at EOF.
    for match in re.finditer(re.escape(_EOCD.signature), tail):
        pos = match.start()
        if pos <= max_pos and _EOCD.unpack(tail, pos)[-1] == max_pos - pos:
            locator = tail[max(pos - _ZIP64_EOCD_LOCATOR.size, 0) : pos]
            if not locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
                return _EOCD.unpack(tail, pos)[:-1]
            return _ZIP64_EOCD.read(file, *_ZIP64_EOCD_LOCATOR.unpack(locator))
    raise ValueError("The file has no ZIP directory.")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == _SEE_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()
