"""Run one of the streaming jobs on directories of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from firmweave.jobs.launcher import Run, launch
from firmweave.sources.tables import read_stream, read_table
from firmweave.streaming.clients import EnrichmentStream, PreparedClientStream
from firmweave.streaming.matching import (
    ExactMatchStream,
    NameScreeningStream,
    TwoSidedMatchStream,
)
from firmweave.streaming.registry import FreshnessStream, RegistryFeedStream

STREAMS = {
    "prepare_clients": PreparedClientStream,
    "directory_enrichment": EnrichmentStream,
    "registry_feed": RegistryFeedStream,
    "registry_freshness": FreshnessStream,
    "exact_match": ExactMatchStream,
    "two_sided_match": TwoSidedMatchStream,
    "name_screening": NameScreeningStream,
}


@dataclass(frozen=True)
class StreamSettings:
    """Settings for a streaming job.

    Attributes:
        stream: A key of :data:`STREAMS`.
        data_dir: Directory of the static tables.
        inbox_dir: Landing directory with one subdirectory named after each streaming source table.
        state_dir: Contains one subdirectory per stream, with its checkpoint and tables.
        trigger_interval: Processing-time interval, such as ``1 minute``. If empty, the job stops
            after processing all available input.
        max_batch_bytes: Maximum input file bytes per micro-batch.
    """

    stream: str
    data_dir: str
    inbox_dir: str
    state_dir: str
    trigger_interval: str = ""
    max_batch_bytes: int = 10 << 30


def run_job(run: Run, settings: StreamSettings) -> None:
    """Incrementally update a table from incoming files, resuming from the last checkpoint."""
    if settings.stream not in STREAMS:
        raise ValueError(f"stream must be one of {', '.join(STREAMS)}")
    load_table = partial(read_table, run.spark, settings.data_dir)
    state_dir = f"{settings.state_dir}/{settings.stream}"
    job = STREAMS[settings.stream](run.spark, state_dir, load_table, run.config)
    read_options = {"maxBytesPerTrigger": settings.max_batch_bytes}
    streams = [
        read_stream(run.spark, f"{settings.inbox_dir}/{name}", name, **read_options)
        for name in job.sources
    ]
    trigger = (
        {"processingTime": settings.trigger_interval}
        if settings.trigger_interval
        else {}
    )
    job.start(*streams, **trigger).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    launch("stream", StreamSettings, run_job, argv)


if __name__ == "__main__":
    main()
