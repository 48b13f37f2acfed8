"""Cheap, bounded-error statistics for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_dataset_stats(log: DataFrame, session: str = "SessionId", item: str = "ItemId",
                         rsd: float = 0.01) -> DataFrame:
    """Exact event count; HyperLogLog++ estimates of distinct sessions and items.

    The sketches are merged partial aggregates, so the job is one pass and one
    tiny shuffle whatever the size of the log.
    """
    return log.agg(F.count(F.lit(1)).alias("events"),
                   F.approx_count_distinct(session, rsd).alias("sessions"),
                   F.approx_count_distinct(item, rsd).alias("items"))


def approx_popular_items(log: DataFrame, threshold: float = 0.01, item: str = "ItemId",
                         candidate_support: float | None = None) -> DataFrame:
    """Items whose share of events may reach ``threshold``, with their counts.

    Pass one is Spark's frequent-items sketch (a Misra-Gries style summary, no
    false negatives at the candidate support), which returns at most
    1 / candidate_support candidates.  Pass two counts only those candidates,
    a filter on a bounded literal list followed by a map-side-combined count.
    """
    support = candidate_support or threshold / 2
    candidates = log.stat.freqItems([item], support).first()[0] or []
    total = log.count()
    if not candidates or total == 0:
        return log.sparkSession.createDataFrame([], f"{item} string, support bigint")
    counted = (log.where(F.col(item).isin(list(candidates)))
               .groupBy(item).agg(F.count(F.lit(1)).alias("support")))
    return counted.where(F.col("support") >= F.lit(threshold * total))
