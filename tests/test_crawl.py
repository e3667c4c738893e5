"""Tests for the crawler using injected transports and synthetic responses, with no network access."""

from __future__ import annotations

import io
import time
from dataclasses import replace
from email.message import Message
from urllib.error import HTTPError

import pytest

from firmweave.jobs.directory_fetch import Crawl
from firmweave.jobs.launcher import Run
from firmweave.plans import directory
from firmweave.plans.inputs import DEFAULT_RUN_TIME
from firmweave.schemas import PREPARED_CLIENTS, SEARCH
from firmweave.sources.directory import DirectoryClient, Response
from tests import brute_force
from tests.support import Database, assert_same_rows, make_df, to_sorted_tuples, utc

URL = "https://directory.example/search?cp=1"
FRESHNESS_CUTOFF = utc(2024, 1, 1)


@pytest.fixture
def request_log(tmp_path):
    return tmp_path / "requests"


@pytest.fixture
def client(request_log):
    def fake_transport(url, timeout):
        with open(request_log, "a") as log:
            log.write(f"{url.partition('cp=1&')[2]} {timeout}\n")
        if "type=rc" in url:
            raise TimeoutError
        return Response(200, b"<html></html>")

    return DirectoryClient(URL, tasks=2, transport=fake_transport)


def test_each_pending_search_is_requested_once_per_run(
    spark, tmp_path, client, request_log
):
    rows = [
        (1, "x", "", "5", "9"),
        (2, "y", "", "", "9"),
        (3, "z", "", "5", ""),
        (4, "é & b", "", "", None),
        (5, None, "", "", ""),
    ]
    for day in (1, 1, 2):
        crawl = Crawl(Run(spark, utc(2024, 2, day)), str(tmp_path / "pages"))
        crawl.send_due(
            make_df(spark, PREPARED_CLIENTS, rows), client.fetch, FRESHNESS_CUTOFF
        )

    assert crawl.pages().select("page_id").distinct().count() == 4
    expected = [
        ("ice", "9", 200),
        ("name", "é & b", 200),
        ("rc", "5", None),
        ("rc", "5", None),
    ]
    assert_same_rows(crawl.pages().select(*SEARCH, "http_status"), expected)
    requests = sorted(request_log.read_text().splitlines())
    assert requests == [
        "q=%C3%A9+%26+b&type= 10.0",
        *["q=5&type=rc 10.0"] * 2,
        "q=9&type=ice 10.0",
    ]


def test_interrupted_crawl_resumes_without_refetching_stored_pages(
    spark, tmp_path, client, request_log
):
    rows = [(n, "x", "", str(n), str(n) * (n % 2)) for n in range(30)]
    clients_df = make_df(spark, PREPARED_CLIENTS, rows)
    run = Run(spark, DEFAULT_RUN_TIME)
    fetchers = iter([client.fetch])
    path = str(tmp_path / "pages")
    with pytest.raises(StopIteration):
        Crawl(run, path).send_due(
            clients_df, lambda batch: next(fetchers)(batch), FRESHNESS_CUTOFF, 10
        )
    crawl = Crawl(run, path)
    assert 0 < crawl.new_pages().count() < 30

    crawl.send_due(clients_df, client.fetch, FRESHNESS_CUTOFF, 15)
    page_ids = [row.page_id for row in crawl.new_pages().collect()]
    requests = request_log.read_text().splitlines()
    assert (
        len(page_ids) == len(set(page_ids)) == len(requests) == len(set(requests)) == 30
    )


def build_recorded_pages(database, searches, first_page_id):
    recordings = database.select(
        "FROM directory_responses ORDER BY response_id"
    ).to_pylist()
    latest_responses = {
        (row["request_type"], row["request_q"]): row for row in recordings
    }
    for page_id, (search_type, search_text) in enumerate(searches, first_page_id):
        response = latest_responses.get((search_type.replace("name", ""), search_text))
        responded_in_time = (
            response
            and response["http_status"] is not None
            and response["delay_ms"] <= 10_000
        )
        status, html = (
            (response["http_status"], response["body"])
            if responded_in_time
            else (None, None)
        )
        page = {
            "page_id": page_id,
            "search_type": search_type,
            "search_text": search_text,
        }
        yield {
            **page,
            "fetched_at": DEFAULT_RUN_TIME,
            "http_status": status,
            "html": html,
        }


def test_fetch_returns_recorded_response_for_each_lookup(spark, data_dir):
    database = Database(data_dir)
    lookup_keys = {
        row[-2:] for row in to_sorted_tuples(database.query("route_lookup_key"))
    } - {(None, None)}
    expected = [
        tuple(page.values())[1:]
        for page in build_recorded_pages(database, lookup_keys, 1)
    ]
    assert_same_rows(
        directory.fetch_directory_pages(spark, data_dir).drop("page_id"), expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_refresh_enriches_clients_from_existing_and_new_pages(
    request, spark, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    database = Database(data_dir)
    fetch_queue = [
        row[:2] for row in to_sorted_tuples(database.query("directory_fetch_queue"))
    ]
    new_pages = list(build_recorded_pages(database, fetch_queue, 2**62))
    pages = database.select("FROM directory_pages").to_pylist() + new_pages
    statuses = {
        s: "fetched" if brute_force.is_usable(p) else "failed"
        for s, p in zip(fetch_queue, new_pages)
    }
    statuses[None, None] = "no_lookup"
    routed_rows = to_sorted_tuples(database.query("route_lookup_key"))
    expected = [
        (*row[:-1], statuses.get(lookup[-2:], "not_due"))
        for lookup, row in zip(
            routed_rows,
            brute_force.enrich_clients([row[:5] for row in routed_rows], pages),
        )
    ]
    for _ in range(2):
        assert_same_rows(
            directory.directory_refresh_job(spark, data_dir, str(tmp_path)), expected
        )
        page_ids = to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "directory_pages")).select("page_id")
        )
        assert len(page_ids) == len(set(page_ids)) == len(pages)


def mock_http_response(monkeypatch, status, charset, body):
    def raise_http_error(url, timeout):
        headers = Message()
        headers["Content-Type"] = f"text/html; charset={charset}"
        raise HTTPError(url, status, "made up", headers, body)

    monkeypatch.setattr("firmweave.sources.directory.urlopen", raise_http_error)


@pytest.mark.parametrize(
    ("declared", "used"), [("latin-1", "latin-1"), ("x-unknown", "utf-8")]
)
def test_http_error_is_decoded_with_declared_or_fallback_charset(
    monkeypatch, declared, used
):
    mock_http_response(monkeypatch, 429, declared, io.BytesIO("réessayez".encode(used)))
    assert DirectoryClient(URL).request("ice", "1") == (429, "réessayez")


def test_slow_response_hits_total_request_timeout(monkeypatch):
    class SlowStream(io.BytesIO):
        def read1(self, size=-1):
            time.sleep(0.05)
            return b"."

    mock_http_response(monkeypatch, 500, "utf-8", SlowStream())
    start_time = time.monotonic()
    assert replace(DirectoryClient(URL), timeout_seconds=0.3).request("ice", "1") == (
        None,
        None,
    )
    assert time.monotonic() - start_time < 3
