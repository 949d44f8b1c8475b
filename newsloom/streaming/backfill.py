"""Backfill a new streaming job from archived data.

History is replayed in chunks (``waves``), oldest first. The job stops after each chunk and resumes
from its checkpoint, as it does between daily runs. Micro-batches within a chunk have a byte limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx

from newsloom.sources.landing import Landing
from newsloom.streaming.job import RecordStreamJob, StreamJob, read_record_stream

DEFAULT_NUM_BATCHES = 3


def backfill_records(
    job: RecordStreamJob, records: DataFrame, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay pulled records through the job's inbox and return the job's result."""
    for batch in _split_into_batches(records, "pulled_at", waves):
        batch.select(*job.fields).write.mode("append").parquet(job.inbox)
        job.catch_up(read_record_stream(job.spark, job.inbox))
    return job.result()


def backfill_pages(
    job: StreamJob, pages: DataFrame, landing: Landing, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived pages through the landing zone and return the job's result.

    A final run picks up any other files that landed during the backfill.
    """
    for batch in _split_into_batches(pages, "file_id", waves):
        landing.write(batch)
        job.catch_up(landing.read_stream())
    job.catch_up(landing.read_stream())
    return job.result()


def _split_into_batches(df: DataFrame, order_col: str, waves: int) -> list[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the non-null ``order_col``.

    The filters are simple comparisons, so predicate pushdown lets an archive clustered by
    ``order_col`` be scanned only once across all batches.
    """
    if waves < 2:
        return [df]
    probabilities = [i / waves for i in range(1, waves)]
    quantiles = array_distinct(
        percentile_approx(order_col, probabilities, 100).cast("array<string>")
    )
    batches = []
    for upper_bound in df.select(quantiles).first()[0] or []:
        in_batch = col(order_col) <= lit(upper_bound).cast(
            df.schema[order_col].dataType
        )
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]
