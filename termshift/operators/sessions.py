"""Gap-based sessionization that scales to any number of events per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, make_dt_interval, when

from termshift.functions.dates import time_bucket


def sessionize_events(
    events: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    gap_seconds: int,
    *aggregations: Column
) -> DataFrame:
    """Aggregate events into time buckets of ``gap_seconds`` and assign each bucket to a session.

    An event at most ``gap_seconds`` after the previous one belongs to the same session, so a bucket
    never spans two sessions. Only the buckets are sorted, and their number per key is bounded by
    the time range regardless of event volume.

    Returns the ``key_columns``, ``cell`` (see :func:`time_bucket`), ``first_at``, ``last_at``,
    ``events``, the ``aggregations`` and ``session_start``.
    """
    buckets = events.groupBy(
        *key_columns, time_bucket(col(time_column), gap_seconds).alias("cell")
    ).agg(
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
        count("*").alias("events"),
        *aggregations,
    )
    window = Window.partitionBy(*key_columns).orderBy("cell")
    gap = col("first_at") - lag("last_at").over(window)
    is_new_session = gap.isNull() | (gap > make_dt_interval(secs=lit(gap_seconds)))
    marked_buckets = buckets.withColumn(
        "session_start", when(is_new_session, col("first_at"))
    )
    return marked_buckets.withColumn(
        "session_start", F.max("session_start").over(window)
    )
