"""Replay stored tables through a streaming job in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lotpulse.session import temporary_settings
from lotpulse.streaming.running import StartedQueries, await_termination
from lotpulse.streaming.stream_time import NO_DATA_BATCHES_SETTING


def replay(
    start_job: Callable[..., StartedQueries],
    input_dir: str,
    *sources: Sequence[DataFrame],
) -> None:
    """Feed each source's DataFrames to a job, one micro-batch per DataFrame.

    `start_job` receives one stream per source and must start the job with `AVAILABLE_NOW_TRIGGER`.
    It is called once per batch, so the job resumes from its checkpoint each time and batch order
    does not depend on file modification times. Calling `replay` again with the same `input_dir`
    continues the previous replay.
    """
    spark = sources[0][0].sparkSession
    steps = list(zip(*sources, strict=True))
    for step_number, batches in enumerate(steps, start=1):
        streams = []
        for source_index, batch in enumerate(batches):
            source_dir = f"{input_dir}/source-{source_index}"
            batch.write.mode("append").parquet(source_dir)
            streams.append(spark.readStream.schema(batch.schema).parquet(source_dir))
        with temporary_settings(
            spark, {NO_DATA_BATCHES_SETTING: str(step_number == len(steps))}
        ):
            queries = start_job(*streams)
        await_termination(queries)


def stream_in_batches(batches: Sequence[DataFrame], input_dir: str) -> DataFrame:
    """Return `batches` as one stream of at least as many micro-batches, in no guaranteed order."""
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
    spark = batches[0].sparkSession
    schema = batches[0].schema
    num_files = len(spark.read.schema(schema).parquet(input_dir).inputFiles())
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", num_files // len(batches)
    )
    return reader.parquet(input_dir)
