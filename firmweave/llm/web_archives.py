"""Read and write WARC records in WACZ-style ZIP packages.

A package holds WARC files under ``archive/``, stored without ZIP compression, and their CDXJ
indexes under ``indexes/``. Packages are read without extraction: the first stage locates members
through the ZIP central directory and converts index entries to byte ranges, and the second reads
those ranges. Many tasks can therefore read one large package in parallel, and a lookup reads only
the requested records.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmweave.llm import zip_directory
from firmweave.llm.frames import materialize_lookup, sanitize_text
from firmweave.llm.storage import (
    commit_manifest,
    new_task_file,
    open_file,
    create_dataset_folder,
)
from firmweave.llm.warc_format import (
    GZIP,
    Record,
    escape_header_url,
    parse_index_entries,
    format_index_line,
    payload_digest,
)
from firmweave.operators.skew import repartition_if_small, task_count
from firmweave.sources.scratch import materialize

# Constants defined by the WARC and WACZ specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_ARCHIVES = "archive/"
_INDEXES = "indexes/"
_DESCRIPTION = "datapackage.json"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# Extension headers that let readers interpret a record without fetching the one it references.
_PAGE_ID = "Page-ID"
_REFERS_TO = "Refers-To-Page-ID"
_PAYLOAD_LENGTH = "Payload-Length"

_WARC_NAME = "data.warc.gz"
_RANGE_BYTES = 32 << 20
_BATCH_ROWS = 256

_LOCATIONS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, package_bytes: int = 1 << 30
) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) as new packages at ``folder``; return the manifest.

    Payloads are deduplicated: the page with the lowest id is written as a response record, and its
    duplicates as revisit records with no payload. Each task rolls over to a new package after
    ``package_bytes``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Pages with
    a null id are always responses. Duplicate rows are all written, with the same record type.
    Pages are never truncated, and empty input produces no packages.
    """
    folder = create_dataset_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(F.col("page_id").cast("long"), sanitize_text("url"), payload)
    df = repartition_if_small(df, "page_id").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )

    digests = materialize(df.drop("payload").where("page_id IS NOT NULL"), "digests")
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    revisits = digests.join(
        materialize(originals.where("n > 1"), "originals"), "digest"
    )
    revisits = revisits.where("page_id != original").select(
        "page_id", "digest", "original"
    )
    df = df.join(
        materialize_lookup(revisits.distinct(), "revisits"),
        ["page_id", "digest"],
        "left",
    )
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _rows(batches)
        for package_idx, page in zip(count(), page_iter):
            with new_task_file(folder, package_idx, ".wacz") as (name, stream):
                num_records = _write_package(
                    stream, chain([page], page_iter), captured_at_utc, package_bytes
                )
            yield pa.record_batch({"file": [name], "n_records": [num_records]})

    return commit_manifest(
        df.mapInArrow(write_partition, "file string, n_records long"), folder
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return ``offset``, ``length`` and ``url`` for the indexed records of each package ``path``.

    Null paths are dropped and the rest are deduplicated. The job fails, reporting the path, if a
    package is corrupt, has no index or contains a WARC file with ZIP-level compression.
    """

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in _rows(batches):
            with _open_package(package["path"]) as source:
                yield from _to_record_batches(
                    _iter_locations(source, package["path"]), _LOCATIONS_SCHEMA
                )

    paths = (
        packages.select("path")
        .dropna()
        .repartition(task_count(packages.sparkSession), "path")
    )
    return paths.distinct().mapInArrow(
        read_indexes, from_arrow_schema(_LOCATIONS_SCHEMA)
    )


def read_records(locations: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records at any subset of the locations returned by :func:`locate_records`.

    Each row has ``url``, ``record_type``, ``payload``, ``payload_bytes`` and ``payload_digest``.
    Revisit records have a null payload and report the size and digest of the original payload.
    ``page_id`` and ``refers_to`` are null for records written by other tools.
    """
    schema = (
        _RECORDS_SCHEMA
        if with_payload
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, ranges in groupby(_rows(batches), itemgetter("path")):
            with _open_package(path) as source:
                records = (
                    Record.parse(source.read_at(r["length"], r["offset"]))
                    for r in ranges
                )
                yield from _to_record_batches(map(_record_to_row, records), schema)

    ranges = locations.select("path", "offset", "length").repartition(
        task_count(locations.sparkSession), "path", F.expr(f"offset div {_RANGE_BYTES}")
    )
    return ranges.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    with open_file(path) as source:
        try:
            yield source
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"cannot read the package {path}: {error}") from error


def _iter_locations(source: pa.NativeFile, path: str) -> Iterator[dict]:
    members = zip_directory.read_members(source)
    index_names = [
        n for n in members if n.startswith(_INDEXES) and n.endswith(_INDEX_SUFFIXES)
    ]
    if not index_names:
        raise ValueError("it has no index")
    data_offsets = {
        name: member.start(source)
        for name, member in members.items()
        if name.startswith(_ARCHIVES) and member.method == zip_directory.STORED
    }
    for index_name in index_names:
        for entry in parse_index_entries(
            members[index_name].chunks(source), index_name.endswith(".gz")
        ):
            name = _ARCHIVES + entry["filename"]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if (
                name not in data_offsets
                or not 0 <= offset <= members[name].size - length
            ):
                raise ValueError(
                    f"its index points outside the stored members, at {name}"
                )
            byte_range = {"offset": data_offsets[name] + offset, "length": length}
            yield {"path": path, "url": entry.get("url"), **byte_range}


def _record_to_row(record: Record) -> dict:
    def get_int_field(name: str) -> int | None:
        value = record.fields.get(name.lower())
        return None if value is None else int(value)

    row = {
        "page_id": get_int_field(_PAGE_ID),
        "url": record.fields.get("warc-target-uri"),
        "record_type": record.fields.get("warc-type"),
        "refers_to": get_int_field(_REFERS_TO),
    }
    if row["record_type"] == "revisit":
        digest = (
            record.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        return {
            **row,
            "payload_bytes": get_int_field(_PAYLOAD_LENGTH),
            "payload_digest": digest,
        }
    payload = record.payload
    metadata = {
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }
    return {**row, **metadata, "payload": payload}


def _page_to_record(page: dict, warc_date: str) -> Record:
    payload = page["payload"]
    page_id = page["page_id"]
    original_id = page["original"]
    digest = payload_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        """Derive the id from the content so a revisit can reference its response with no lookup."""
        content_uuid = uuid.uuid5(uuid.NAMESPACE_OID, f"{warc_date} {digest} {page_id}")
        return f"<{(uuid.uuid4() if page_id is None else content_uuid).urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_header_url(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _HTTP_RESPONSE,
        **({} if page_id is None else {_PAGE_ID: page_id}),
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return Record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
    }
    extension_fields = {_REFERS_TO: original_id, _PAYLOAD_LENGTH: len(payload)}
    return Record(fields | revisit_fields | extension_fields, http_headers)


def _write_package(
    stream: pa.NativeFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages until the WARC file reaches ``package_bytes`` and return the record count."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines: list[str] = []

    def iter_gzip_members() -> Iterator[bytes]:
        offset = 0
        while offset < package_bytes and (page := next(pages, None)):
            record = _page_to_record(page, warc_date)
            data = zlib.compress(record.to_bytes(), zlib.Z_BEST_SPEED, GZIP)
            url = record.fields["WARC-Target-URI"]
            digest = record.fields["WARC-Payload-Digest"]
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(data)}
            mime = "text/html" if page["original"] is None else "warc/revisit"
            index_lines.append(
                format_index_line(
                    url, timestamp, mime=mime, status=200, digest=digest, **location
                )
            )
            offset += len(data)
            yield data

    with zipfile.ZipFile(stream, "w") as package:
        resources = [
            _add_member(package, _ARCHIVES + _WARC_NAME, iter_gzip_members()),
            _add_member(
                package,
                f"{_INDEXES}index.cdxj",
                ["".join(sorted(index_lines)).encode()],
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        _add_member(package, _DESCRIPTION, [json.dumps(descriptor).encode()])
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its ``datapackage.json`` resource entry."""
    checksum, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    metadata = {"hash": f"sha256:{checksum.hexdigest()}", "bytes": size}
    return {"name": name.rpartition("/")[2], "path": name, **metadata}
