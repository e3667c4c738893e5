"""Send searches to the web directory from the executors, and keep every outcome as a row."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from threading import Thread
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from firmweave.schemas import SEARCH
from firmweave.session import register_module_by_value

# The value of the directory's ``type`` parameter for each kind of search.
TYPE_PARAMETER = {"ice": "ice", "rc": "rc", "name": ""}

_FETCH_RESULT_SCHEMA = (
    "search_type string, search_text string, http_status int, html string"
)
_PAGES_PER_BATCH = 500


@dataclass(frozen=True)
class Response:
    """What came back for a request, with the encoding that it declared, if any."""

    status: int
    body: bytes | None
    charset: str | None = None

    def text(self) -> str | None:
        """The body in its declared encoding, or in UTF-8 if that is missing or unknown."""
        if self.body is None:
            return None
        try:
            return self.body.decode(self.charset or "utf-8", errors="replace")
        except (LookupError, ValueError):
            return self.body.decode("utf-8", errors="replace")


# Takes a URL, the seconds that the whole response may take, and any further columns of the search.
Transport = Callable[..., Response]

# Takes distinct searches and returns each with its ``http_status`` and ``html``.
Fetcher = Callable[[DataFrame], DataFrame]


def http_get(url: str, timeout: float) -> Response:
    """The default transport. An error status is a response like any other.

    A socket's timeout starts anew with every byte. So the download runs in a thread of its own,
    which is waited for only ``timeout`` seconds and stops reading after that.
    """
    deadline = time.monotonic() + timeout
    outcome = Future()

    def download() -> None:
        try:
            outcome.set_result(_download(url, timeout, deadline))
        except Exception as error:
            outcome.set_exception(error)

    Thread(target=download, daemon=True).start()
    return outcome.result(timeout)


def _download(url: str, timeout: float, deadline: float) -> Response:
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        chunks = []
        while chunk := response.read1():
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} seconds")
            chunks.append(chunk)
        if getattr(response, "length", None):
            raise ConnectionError("the answer broke off")
        return Response(
            response.status, b"".join(chunks), response.headers.get_content_charset()
        )


@dataclass(frozen=True)
class DirectoryClient:
    """How the directory is reached. At most ``tasks`` x ``threads`` requests are open at a time.

    Parameters that every search carries, such as a capital range, belong in ``url`` itself.
    """

    url: str
    timeout_seconds: float = 10.0
    tasks: int = 8
    threads: int = 4
    transport: Transport = http_get

    def search_url(self, search_type: str, search_text: str) -> str:
        query = urlencode({"q": search_text, "type": TYPE_PARAMETER[search_type]})
        return f"{self.url}{'&' if urlsplit(self.url).query else '?'}{query}"

    def request(
        self, search_type: str, search_text: str, *further: Any
    ) -> tuple[int | None, str | None]:
        """Status and body of one search. Both are None if no whole response came in time."""
        url = self.search_url(search_type, search_text)
        try:
            response = self.transport(url, self.timeout_seconds, *further)
        except (OSError, HTTPException, ValueError):
            return None, None
        return response.status, response.text()

    def fetch(self, searches: DataFrame) -> DataFrame:
        """The searches with their outcomes. Every action on the result sends them again."""
        register_module_by_value(sys.modules[__name__])
        ordered = searches.select(*SEARCH, *searches.drop(*SEARCH).columns)
        return ordered.repartition(self.tasks, *SEARCH).mapInArrow(
            self._answer, _FETCH_RESULT_SCHEMA
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                    sent = batch.slice(start, _PAGES_PER_BATCH)
                    statuses, bodies = zip(
                        *pool.map(self.request, *sent.to_pydict().values())
                    )
                    yield (
                        sent.select(SEARCH)
                        .append_column("http_status", pa.array(statuses, pa.int32()))
                        .append_column("html", pa.array(bodies, pa.string()))
                    )
