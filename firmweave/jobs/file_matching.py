"""File job: read the two prepared CSV directories and write the matches from all three stages."""

from __future__ import annotations

from collections.abc import Sequence

from firmweave import schemas
from firmweave.jobs.file_preparation import read_prepared
from firmweave.jobs.launcher import Run, launch
from firmweave.jobs.settings import FileSettings
from firmweave.operators.names import english_stop_words
from firmweave.operators.waterfall import Waterfall
from firmweave.sources.tables import write_csv


def run_job(run: Run, settings: FileSettings) -> None:
    """Match by ICE, register number and name, and overwrite the matches directory."""
    if settings.stop_words:
        stop_words = run.spark.read.schema(schemas.STOP_WORDS).parquet(
            settings.stop_words
        )
    else:
        stop_words = english_stop_words(run.spark)
    waterfall = Waterfall(
        *read_prepared(run.spark, settings), stop_words, run.time, run.config
    )
    write_csv(waterfall.matches, settings.matches_csv, settings.single_file)


def main(argv: Sequence[str] | None = None) -> None:
    launch("file-matching", FileSettings, run_job, argv, may_miss_names=True)


if __name__ == "__main__":
    main()
