"""Parse and serialize WARC 1.1 records and CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"

_END_OF_HEADERS = b"\r\n\r\n"
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse one uncompressed or gzipped record. Header names are lowercased."""
        if data.startswith(GZIP_MAGIC):
            data = zlib.decompress(data, GZIP)
        header, _, body = data.partition(_END_OF_HEADERS)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _END_OF_HEADERS, self.block, _END_OF_HEADERS])

    @property
    def payload(self) -> bytes:
        """A parsed record's content block with HTTP headers stripped and no decoding applied."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_END_OF_HEADERS)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so the URL cannot break its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def format_index_line(url: str, timestamp: str, **entry: str | int) -> str:
    """Format a CDXJ line: SURT-style URL key (reversed host), timestamp and JSON object."""
    host, path_and_query = _URL_PARTS.match(url.lower()).groups()
    surt_key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    return f"{surt_key} {timestamp} {json.dumps({'url': url, **entry})}\n"


def parse_index_entries(chunks: Iterable[bytes], is_gzip: bool) -> Iterator[dict]:
    """Yield the JSON entries of a CDXJ index from a stream of byte chunks."""
    partial_line = b""
    for chunk in chain(_gunzip(chunks) if is_gzip else chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!meta "):
                yield json.loads(line.split(b" ", 2)[-1])


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(GZIP)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("the index is cut off")
