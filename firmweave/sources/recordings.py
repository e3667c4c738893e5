"""Replay recorded web directory responses to run a crawl offline."""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.schemas import SEARCH
from firmweave.session import register_module_by_value
from firmweave.sources.directory import (
    TYPE_PARAMETER,
    DirectoryClient,
    Fetcher,
    Response,
)

_REQUEST_KEY = ["request_type", "request_q"]


def make_replay_fetcher(client: DirectoryClient, recordings_df: DataFrame) -> Fetcher:
    """Build a fetcher that replays the latest recording of each request through ``client``.

    A request without a recording fails with a connection error, and one whose recorded delay
    exceeds the client's timeout times out. Recordings are distributed to the tasks by a join.
    """
    register_module_by_value(sys.modules[__name__])
    response = F.struct("delay_ms", "http_status", "charset", "body")
    latest_df = recordings_df.groupBy(_REQUEST_KEY).agg(
        F.max_by(response, "response_id").alias("recording")
    )
    type_map = F.create_map(
        *(F.lit(v) for pair in TYPE_PARAMETER.items() for v in pair)
    )

    def fetch(searches_df: DataFrame) -> DataFrame:
        key_exprs = [type_map[F.col("search_type")], F.col("search_text")]
        requests_df = searches_df.select(SEARCH).withColumns(
            dict(zip(_REQUEST_KEY, key_exprs))
        )
        joined_df = requests_df.join(latest_df, _REQUEST_KEY, "left").drop(
            *_REQUEST_KEY
        )
        return replace(client, transport=_replay_response).fetch(joined_df)

    return fetch


def _replay_response(url: str, timeout: float, recording: dict | None) -> Response:
    if recording is None or recording["http_status"] is None:
        raise ConnectionError(f"no connection for {url}")
    if recording["delay_ms"] > timeout * 1000:
        raise TimeoutError(f"no whole answer within {timeout} seconds")
    body = None if recording["body"] is None else recording["body"].encode()
    return Response(recording["http_status"], body, recording["charset"])
