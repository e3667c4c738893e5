"""Locate ZIP members using range reads of the central directory, with ZIP64 support."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class _RecordLayout:
    """The binary layout of a ZIP record type: its signature and ``struct`` format."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"the ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.fields, data, offset + len(self.signature))

    def read(self, source: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(source.read_at(self.size, min(offset, source.size())))


# ZIP record layouts (PKWARE APPNOTE 4.3). Unused fields are skipped.
_END = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT = 0xFFFF
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def start(self, source: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        field_lengths = _LOCAL_HEADER.read(source, self.header_offset)
        return self.header_offset + _LOCAL_HEADER.size + sum(field_lengths)

    def chunks(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} has the unsupported compression method {self.method}"
            )
        start = self.start(source)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for bytes_read in range(0, self.size, _CHUNK_BYTES):
            chunk = source.read_at(
                min(_CHUNK_BYTES, self.size - bytes_read), start + bytes_read
            )
            yield chunk if self.method == STORED else decompressor.decompress(chunk)


def read_members(source: pa.NativeFile) -> dict[str, Member]:
    """Return members by name. Raises ValueError for a truncated, encrypted or non-ZIP file."""
    num_entries, size, offset = _directory_extent(source)
    directory = source.read_at(size, offset)
    pos = 0
    members = {}
    for _ in range(num_entries):
        entry = _DIRECTORY_ENTRY.parse(directory, pos)
        flags, method, compressed_size, file_size, *field_lengths, header_offset = entry
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + field_lengths[0]
        pos = name_start + sum(field_lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + field_lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, file_size, compressed_size, header_offset
        )
        members[name] = Member(name, method, compressed_size, header_offset)
    return members


def _directory_extent(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(source.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = source.read_at(tail_size, source.size() - tail_size)
    # The EOCD signature can also appear in the comment. The real record's comment ends at EOF.
    eocd_pos = tail.rfind(
        _END.signature, 0, max(tail_size - _END.size + len(_END.signature), 0)
    )
    while (
        eocd_pos >= 0
        and eocd_pos + _END.size + _END.parse(tail, eocd_pos)[-1] != tail_size
    ):
        eocd_pos = tail.rfind(_END.signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise ValueError("no ZIP directory found")
    locator_pos = eocd_pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        return _ZIP64_END.read(source, *_ZIP64_LOCATOR.parse(tail, locator_pos))
    return _END.parse(tail, eocd_pos)[:-1]


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace each overflow sentinel in ``values`` with the next value in the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{min(size, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + size :]
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ValueError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
