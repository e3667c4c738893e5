"""Tests for WACZ round trips and for reading archives built with zipfile. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from firmweave.llm import queries, sql, zip_directory
from firmweave.llm.web_archives import locate_records, read_records, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples, utc

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 5\r\n\r\nhello\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_stores_duplicate_pages_as_revisit_records(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "é" * 2_000_000,
        *["<p>copy</p>"] * 60,
    ]
    rows = [(100 - n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    rows += [rows[0], rows[-1], (None, "http://a.example/", "a")]
    rows += [(200, None, "b"), (201, "x\r\ny", "b")]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    archives_df = write_archives(
        pages_df, str(tmp_path), utc(2024, 1, 1), package_bytes=2000
    )

    expected = []
    sanitized_urls = {None: "about:blank", "x\r\ny": "x%0D%0Ay"}
    for id_, url, text in rows:
        payload = (text or "").encode()
        canonical_id = min(
            row[0] for row in rows if row[0] and (row[2] or "") == (text or "")
        )
        record = (
            ("response", None, payload)
            if id_ in (canonical_id, None)
            else ("revisit", canonical_id, None)
        )
        payload_metadata = len(payload), digest(payload)
        expected.append(
            (
                id_,
                sanitized_urls.get(url, url),
                *record[:2],
                *payload_metadata,
                record[2],
            )
        )
    locations_df = locate_records(archives_df)
    assert_same_rows(read_records(locations_df), expected)
    assert to_sorted_tuples(
        read_records(locations_df.filter("url = 'about:blank'"))
    ) == [expected[-2]]

    assert archives_df.count() > 8
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                checksum = hashlib.sha256(archive.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{checksum}"


def test_empty_input_writes_no_records(spark, tmp_path):
    archives_df = write_archives(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path), utc(2024, 1, 1)
    )
    assert read_records(locate_records(archives_df)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir, corpus):
    expected = corpus.select(sql.get_query_sql("archived_pages"))
    result_df = queries.archived_pages(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def build_third_party_archive(compression=zipfile.ZIP_STORED):
    """Build a WACZ archive with two plain WARC files and a gzipped, deflated index.

    The ZIP comment mimics an end-of-central-directory record.
    """
    location = {
        "url": "urn:a",
        "offset": len(WARC_RECORD),
        "length": str(len(WARC_RECORD)),
    }
    lines = [
        f"a) 2024 {json.dumps({**location, 'filename': n})}\n"
        for n in ("é.warc", "b.warc")
    ]
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = b"PK\x05\x06" + bytes(30)
        archive.writestr("archive/é.warc", WARC_RECORD * 2, compression)
        archive.writestr("archive/b.warc", WARC_RECORD * 3, compression)
        index = b"".join(
            gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines]
        )
        archive.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def test_reads_third_party_zip_and_zip64_archives(spark, tmp_path, monkeypatch):
    (tmp_path / "plain.wacz").write_bytes(build_third_party_archive())
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    (tmp_path / "wide.wacz").write_bytes(zip64_bytes := build_third_party_archive())
    assert b"PK\x06\x06" in zip64_bytes and b"\xff" * 8 in zip64_bytes
    paths = [(str(path),) for path in tmp_path.iterdir()] * 2 + [(None,)]
    records_df = read_records(locate_records(make_df(spark, "path string", paths)))
    assert (
        to_sorted_tuples(records_df)
        == [(None, None, "resource", None, 5, digest(b"hello"), b"hello")] * 4
    )


@pytest.mark.parametrize("size", [0, 3, 200, -1])
def test_truncated_archive_raises_missing_directory_error(size):
    with pytest.raises(ValueError, match="no ZIP directory"):
        zip_directory.read_members(pa.BufferReader(build_third_party_archive()[:size]))


def test_archive_without_range_read_support_raises_with_filename(spark, tmp_path):
    (tmp_path / "bad.wacz").write_bytes(build_third_party_archive(zipfile.ZIP_DEFLATED))
    with pytest.raises(
        Exception, match="bad.wacz: its index points outside the stored members"
    ):
        locate_records(
            make_df(spark, "path string", [(str(tmp_path / "bad.wacz"),)])
        ).collect()
