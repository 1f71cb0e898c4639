"""Replay a stored table through a streaming job for backfills or testing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.streaming.job import StreamJob


def split_into_batches(
    df: DataFrame, order_col: str, batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by the numeric column ``order_col``, nulls last."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    filters = [
        F.col(order_col).isNotNull() & (F.col(order_col) <= bound)
        for bound in bounds or []
    ]
    cumulative_filters = [F.lit(False), *filters, F.lit(True)]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]


def replay(
    df: DataFrame, order_col: str, job: StreamJob, batches: int = 3
) -> DataFrame:
    """Write ``df`` to the job's input folder batch by batch, and return the job's result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    for batch_df in split_into_batches(df, order_col, batches):
        batch_df.write.mode("append").parquet(job.inbox)
        job.catch_up()
    return job.read()
