"""Item vocabulary, item indexing, session sequences and next-item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.operators.ids import dense_ids


def item_vocabulary(log: DataFrame, session: str = "SessionId", item: str = "ItemId",
                    time: str = "Time") -> DataFrame:
    """Dense item index from 0 in order of first appearance, with support.

    First appearance is the least (session, time) pair; equal pairs are ordered
    by item code.  Items are pre-aggregated, then numbered without a global window.
    """
    firsts = log.groupBy(item).agg(F.min(F.struct(F.col(session).alias("s"), F.col(time).alias("t"))).alias("_first"),
                                   F.count(F.lit(1)).alias("support"))
    numbered = dense_ids(firsts, [F.col("_first.s").asc(), F.col("_first.t").asc(), F.col(item).asc()],
                         "item_idx", start=0)
    return numbered.select(item, F.col("item_idx").cast("int"), "support")


def index_items(log: DataFrame, vocabulary: DataFrame, item: str = "ItemId") -> DataFrame:
    """Rows whose item the vocabulary knows, with its item_idx; unknown items are dropped."""
    return log.join(vocabulary.select(item, "item_idx"), item).select(*log.columns, "item_idx")


def event_order(session: str = "SessionId", time: str = "Time", item: str = "ItemId") -> Window:
    """Order of events inside a session: by time, equal times by item code."""
    return Window.partitionBy(session).orderBy(F.col(time), F.col(item))


def session_sequences(indexed: DataFrame, session: str = "SessionId", time: str = "Time",
                      item: str = "ItemId") -> DataFrame:
    """One row per session: its item indexes in event order, length, first time, ordinal.

    ``ordinal`` numbers sessions from 0 by first time, ties by session id.
    Sessions are numbered without their items, so only narrow rows are sorted.
    """
    firsts = indexed.groupBy(F.col(session).alias("_session")).agg(F.min(time).alias("first_time"))
    numbered = dense_ids(firsts, [F.col("first_time").asc(), F.col("_session").asc()], "ordinal", start=0)
    seqs = (indexed.groupBy(session)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(item).alias("i"),
                                                      F.col("item_idx").alias("x")))).alias("_events"))
            .select(session, F.transform("_events", lambda e: e["x"]).alias("items")))
    return seqs.join(numbered, F.col(session).eqNullSafe(F.col("_session"))).select(
        session, "first_time", F.size("items").alias("length"), "items", "ordinal")


def next_item_pairs(indexed: DataFrame, session: str = "SessionId", time: str = "Time",
                    item: str = "ItemId") -> DataFrame:
    """One (input, target) row per adjacent pair of known items; self-pairs stay."""
    w = event_order(session, time, item)
    return (indexed.select(session, "item_idx",
                           F.row_number().over(w).alias("position"),
                           F.lead("item_idx").over(w).alias("target_idx"))
            .where(F.col("target_idx").isNotNull())
            .select(session, F.col("position").cast("int"), F.col("item_idx").alias("input_idx"),
                    F.col("target_idx").cast("int")))
