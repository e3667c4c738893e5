"""Replay stored tables through a streaming job to test it on data with a known result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.session import run_concurrently
from firmweave.sources.files import Location
from firmweave.sources.scratch import scratch_path
from firmweave.sources.tables import read_stream, read_table
from firmweave.streaming.base import StreamJob


def replay(
    job_type: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Run a new job on all rows of its source tables in several batches and return its result.

    Rows are split into batches regardless of the source file layout. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    load_table = partial(read_table, spark, data_dir)
    job = job_type(spark, scratch_path(spark, "state"), load_table)
    staging_dirs = run_concurrently(
        spark,
        *(
            partial(_write_round_robin_batches, load_table(name), batches)
            for name in job.sources
        ),
    )
    input_dirs = [scratch_path(spark, "inbox") for _ in job.sources]
    for batch_id in range(batches):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs):
            Location(spark, input_dir).make_folder()
            batch_dir = Location(spark, f"{staging_dir}/instalment={batch_id}")
            batch_dir.make_folder()
            batch_dir.move_to(f"{input_dir}/{batch_id}")
        streams = [
            read_stream(spark, f"{path}/*", name)
            for path, name in zip(input_dirs, job.sources)
        ]
        job.start(*streams).awaitTermination()
    return job.result()


def _write_round_robin_batches(rows: DataFrame, batches: int) -> str:
    """Write rows round-robin into batch partitions so each batch spans the full time range."""
    staging_dir = scratch_path(rows.sparkSession, "waiting")
    batched = rows.withColumn("instalment", F.monotonically_increasing_id() % batches)
    batched.write.partitionBy("instalment").parquet(staging_dir)
    return staging_dir
