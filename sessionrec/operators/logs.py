"""Interaction-log operators: counts, support filters and the time split.

A log has a session, an item and a time column, named by the caller.  Counts
are aggregations joined back to the rows rather than windows over a session or
an item, so a very long session or a very popular item is pre-aggregated on
the map side and never has to fit in one window buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.session import materialize

# Hold-out length of the job's time split, in seconds (one day).
DEFAULT_HOLDOUT = 86_400


def item_support(log: DataFrame, item: str = "ItemId") -> DataFrame:
    """Events per item; repeats and several events of one session all count."""
    return log.groupBy(item).agg(F.count(F.lit(1)).alias("support"))


def session_summary(log: DataFrame, session: str = "SessionId", time: str = "Time") -> DataFrame:
    """Length, first and last time of every session."""
    return log.groupBy(session).agg(F.count(F.lit(1)).alias("events"),
                                    F.min(time).alias("first_time"), F.max(time).alias("last_time"))


def dataset_stats(log: DataFrame, session: str = "SessionId", item: str = "ItemId") -> DataFrame:
    """One row: events, distinct sessions, distinct items."""
    return log.agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct(session).alias("sessions"),
                   F.count_distinct(item).alias("items"))


def min_item_support(log: DataFrame, n: int = 4, item: str = "ItemId") -> DataFrame:
    """Rows of items with at least ``n`` events in the whole input."""
    keep = item_support(log, item).where(F.col("support") >= n).select(item)
    return log.join(keep, item, "left_semi").select(*log.columns)


def min_session_length(log: DataFrame, n: int = 4, session: str = "SessionId") -> DataFrame:
    """Rows of sessions with at least ``n`` events in the whole input."""
    keep = (log.groupBy(session).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= n).select(session))
    return log.join(keep, session, "left_semi").select(*log.columns)


def seed_items(log: DataFrame, item: str = "ItemId") -> DataFrame:
    """Distinct items of a log: the items that receive recommendations."""
    return log.select(item).distinct()


def time_split(log: DataFrame, holdout: float = DEFAULT_HOLDOUT, session: str = "SessionId", time: str = "Time",
               train_label: str = "train", test_label: str = "test", min_length: int = 1) -> DataFrame:
    """Adds ``split``: whole sessions ending strictly before max(time) - holdout are train.

    Sessions of fewer than ``min_length`` events go, before the maximum is taken.
    One stored row per session serves the length, the maximum and the split.
    """
    ends = materialize(log.groupBy(session).agg(F.max(time).alias("_end"), F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") >= min_length).drop("_n"))
    last = ends.agg(F.max("_end")).first()[0]
    label = F.when(F.col("_end") < F.lit(last) - F.lit(holdout), F.lit(train_label)).otherwise(F.lit(test_label))
    return log.join(ends, session).select(*log.columns, (F.lit(None).cast("string") if last is None else label).alias("split"))


def tuning_split(log: DataFrame, holdout: float = DEFAULT_HOLDOUT, session: str = "SessionId",
                 time: str = "Time") -> DataFrame:
    """Splits the train side of a time split again into 'train_tr' and 'valid'."""
    train = materialize(time_split(log, holdout, session, time).where(F.col("split") == "train").drop("split"))
    return time_split(train, holdout, session, time, train_label="train_tr", test_label="valid")


def without_repeats(log: DataFrame, session: str = "SessionId", item: str = "ItemId", time: str = "Time") -> DataFrame:
    """Drops every event whose item is that of the session's event just before it, by time and then item."""
    before = F.lag(item).over(Window.partitionBy(session).orderBy(time, item))
    return log.withColumn("_before", before).where(~F.col(item).eqNullSafe(F.col("_before"))).drop("_before")


def dense_log(log: DataFrame, min_support: int = 4, min_length: int = 4, session: str = "SessionId", item: str = "ItemId") -> DataFrame:
    """The largest part of ``log`` in which every item has ``min_support`` rows and every session ``min_length``.

    Both filters are repeated until neither drops a row, since each can push
    rows below the other's limit.  The result does not depend on their order.
    """
    rows = materialize(log)
    size, before = rows.count(), None
    while size != before:
        rows = materialize(min_session_length(min_item_support(rows, min_support, item), min_length, session))
        size, before = rows.count(), size
    return rows


def holdout_pair(log: DataFrame, holdout: float = DEFAULT_HOLDOUT, session: str = "SessionId", item: str = "ItemId",
                 time: str = "Time") -> tuple[DataFrame, DataFrame]:
    """Train and test side of a time split; the test side keeps known items, and of its sessions those that still have two rows."""
    split = materialize(time_split(log, holdout, session, time))
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    known = test.join(seed_items(train, item), item, "left_semi").select(*log.columns)
    return train, min_session_length(known, 2, session)
