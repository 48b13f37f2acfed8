"""Preparation jobs over exported training rows and interaction logs.

The export job turns warehouse rows ``(vtime, SessionId, uid)`` into a
fitting log ``(SessionId, ItemId, Time)`` with support filters and a time
split; the interaction jobs count, split, index and sequence a public-style
``(SessionId, ItemId, Time)`` log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.functions.keys import parse_minute_label
from sessionrec.operators import approx as ap
from sessionrec.operators import logs as lg
from sessionrec.operators import sampling as sm
from sessionrec.operators import sequences as sq
from sessionrec.operators.neighbours import item_neighbours
from sessionrec.session import fresh_path, materialize, report, standing_path
from sessionrec.sources.tables import publish, read_positional, read_table, require_columns, write_delimited

# Column names of the fitting log.
SESSION, ITEM, TIME = "SessionId", "ItemId", "Time"


# ---------------------------------------------------------------- training export

def export_log(export: DataFrame) -> DataFrame:
    """The export's first three columns, by position, as time text, session and item.

    Fails before reading any row when fewer than three columns are present.
    """
    return read_positional(export, ["vtime", SESSION, "uid"])


def parse_minute_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with Time, the minute label in UTC epoch seconds; bad labels fail the job."""
    export = read_table(spark, folder, "training_export")
    return export.select("vtime", SESSION, "uid", parse_minute_label(F.col("vtime")).alias(TIME))


def min_item_support(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Training rows of items with at least ``n`` rows."""
    return lg.min_item_support(read_table(spark, folder, "training_export"), n, item="uid")


def min_session_length(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Training rows of sessions with at least ``n`` rows."""
    return lg.min_session_length(read_table(spark, folder, "training_export"), n, session=SESSION)


@dataclass
class PreparedLog:
    """A prepared fitting log: every row with its split, plus where the sides were written."""

    rows: DataFrame
    train_path: str
    test_path: str
    stats: dict

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test").drop("split")


def _finish(spark: SparkSession, rows: DataFrame, out: str | None) -> PreparedLog:
    base = out or fresh_path(spark, "prepared_log")
    rows = materialize(rows.select(F.col(SESSION).cast("long"), F.col(ITEM).cast("long"),
                                   F.col(TIME).cast("long"), "split"))
    train = rows.where(F.col("split") == "train").select(SESSION, ITEM, TIME)
    train_path = write_delimited(train, f"{base}/train_tsv", sep="\t", header=True)
    test_path = f"{base}/test"
    rows.where(F.col("split") == "test").select(SESSION, ITEM, TIME).write.mode("overwrite").parquet(test_path)
    stats = lg.dataset_stats(train).first().asDict()
    report("prepared train side", **stats)
    return PreparedLog(rows, train_path, test_path, stats)


def split_export(export: DataFrame, min_support: int = 4, min_length: int = 4,
                 holdout: int = lg.DEFAULT_HOLDOUT) -> DataFrame:
    """Item support filter, minute parsing, session length filter and time split.

    Items are not filtered again after the session filter, so an item may end
    with fewer than ``min_support`` rows.  The export is read twice, to count
    items and to filter them; what stays is stored.
    """
    rows = lg.min_item_support(export_log(export), min_support, item="uid")
    rows = materialize(rows.select(SESSION, F.col("uid").alias(ITEM), parse_minute_label(F.col("vtime")).alias(TIME)))
    return lg.time_split(rows, holdout, SESSION, TIME, min_length=min_length)


def prepare_export(export: DataFrame, out: str | None = None) -> PreparedLog:
    """The split export, with both sides written."""
    return _finish(export.sparkSession, split_export(export), out)


def prepare_numeric(log: DataFrame, out: str | None = None) -> PreparedLog:
    """The notebook variant: sessions of 2+, items of 1+, sessions of 1+, a 15-second holdout."""
    rows = materialize(lg.min_session_length(log, 2, SESSION))
    rows = lg.time_split(lg.min_item_support(rows, 1, ITEM), 15, SESSION, TIME)
    return _finish(log.sparkSession, rows, out)


def numeric_log(export: DataFrame) -> DataFrame:
    """The export as a numeric log: SessionId, Time in epoch seconds, ItemId the uid."""
    rows = export_log(export)
    return rows.select(SESSION, parse_minute_label(F.col("vtime")).alias(TIME), F.col("uid").alias(ITEM))


def preprocess_training_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared export rows with their split; the train side is also written as TSV."""
    export = read_table(spark, folder, "training_export")
    return prepare_export(export, out).rows


def preprocess_numeric_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The numeric log prepared with light filters and a 15-second holdout."""
    return prepare_numeric(numeric_log(read_table(spark, folder, "training_export")), out).rows


def seed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct train items of the prepared export: the items that get recommendations."""
    rows = split_export(read_table(spark, folder, "training_export"))
    return lg.seed_items(rows.where(F.col("split") == "train").select(F.col(ITEM).cast("long")), ITEM)


def item_neighbour_recommendations(spark: SparkSession, folder: str, k: int = 31) -> DataFrame:
    """For every train item of the prepared export, the items that share most sessions with it.

    A yardstick for the fitted model's lists, and what to publish when a fit fails.
    """
    rows = split_export(read_table(spark, folder, "training_export"))
    train = rows.where(F.col("split") == "train").select(F.col(SESSION).cast("long"), F.col(ITEM).cast("long"))
    return item_neighbours(materialize(train), k, SESSION, ITEM)


# ---------------------------------------------------------------- interaction log

def read_interactions(df: DataFrame, session_key: str = SESSION, item_key: str = ITEM,
                      time_key: str = TIME) -> DataFrame:
    """The three key columns, checked and typed: session bigint, item text, time double."""
    require_columns(df, [session_key, item_key, time_key])
    return df.select(F.col(session_key).cast("long").alias(SESSION), F.col(item_key).cast("string").alias(ITEM),
                     F.col(time_key).cast("double").alias(TIME))


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_interactions(read_table(spark, folder, "interactions"))


def read_interaction_log(spark: SparkSession, folder: str, session_key: str = SESSION, item_key: str = ITEM,
                         time_key: str = TIME) -> DataFrame:
    """The log by configured column names; a missing column fails before any row is read."""
    return read_interactions(read_table(spark, folder, "interactions"), session_key, item_key, time_key)


def item_support(spark: SparkSession, folder: str) -> DataFrame:
    """Events per item."""
    return lg.item_support(interactions(spark, folder), ITEM)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Length and time range of every session."""
    return lg.session_summary(interactions(spark, folder), SESSION, TIME)


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Events, sessions and items of the log."""
    return lg.dataset_stats(interactions(spark, folder), SESSION, ITEM)


def time_split(spark: SparkSession, folder: str, holdout: float = lg.DEFAULT_HOLDOUT) -> DataFrame:
    """Every row with its split: whole sessions, the last day held out."""
    return lg.time_split(interactions(spark, folder), holdout, SESSION, TIME)


def tuning_split(spark: SparkSession, folder: str, holdout: float = lg.DEFAULT_HOLDOUT) -> DataFrame:
    """The train side split again into 'train_tr' and 'valid'."""
    return lg.tuning_split(interactions(spark, folder), holdout, SESSION, TIME)


def experiment_datasets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The datasets of an offline experiment, each published as a table of its own below ``out``.

    ``train_full`` and ``test`` are the two sides of the time split of the
    cleaned log, ``train_tr`` and ``train_valid`` those of ``train_full``.
    """
    base = out or standing_path(spark, "experiment", folder)
    clean = lg.dense_log(lg.without_repeats(interactions(spark, folder)), 4, 4)
    full, test = lg.holdout_pair(clean)
    train, valid = lg.holdout_pair(full)
    stored = []
    for name, rows in {"train_full": full, "test": test, "train_tr": train, "train_valid": valid}.items():
        stored.append(publish(rows, f"{base}/{name}").select(F.lit(name).alias("dataset"), SESSION, ITEM, TIME))
        report(f"dataset {name}", **lg.dataset_stats(stored[-1]).first().asDict())
    return reduce(DataFrame.unionByName, stored)


def item_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense item index by first appearance, with support."""
    return sq.item_vocabulary(interactions(spark, folder), SESSION, ITEM, TIME)


def model_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_items").select(ITEM, "item_idx")


def index_items(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows the saved model knows, with its item index."""
    return sq.index_items(interactions(spark, folder), model_vocabulary(spark, folder), ITEM)


def session_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One time-ordered item-index sequence per session."""
    return sq.session_sequences(index_items(spark, folder), SESSION, TIME, ITEM)


def next_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One (input, target) example per adjacent pair of known items."""
    return sq.next_item_pairs(index_items(spark, folder), SESSION, TIME, ITEM)


def sampling_distribution(spark: SparkSession, folder: str, alpha: float = 0.5) -> DataFrame:
    """Popularity-based negative-sampling distribution of the saved model's items."""
    return sm.sampling_distribution(read_table(spark, folder, "model_items"), alpha)


def sample_negatives(spark: SparkSession, folder: str, n: int = 16, alpha: float = 0.5, seed: int = 42) -> DataFrame:
    """``n`` popularity-weighted draws per session of the log."""
    dist = materialize(sm.sampling_distribution(read_table(spark, folder, "model_items"), alpha))
    return sm.sample_negatives(interactions(spark, folder).select(SESSION), dist, n, seed, SESSION)


def approx_dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact events; sketched distinct sessions and items."""
    return ap.approx_dataset_stats(interactions(spark, folder), SESSION, ITEM)


def approx_popular_items(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Items that may hold at least ``threshold`` of all events, with counts."""
    return ap.approx_popular_items(interactions(spark, folder), threshold, ITEM)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EPOCH = "CAST(epoch(strptime(vtime, '%Y-%m-%d_%H_%M')) AS BIGINT)"

PARSE_MINUTE_LABELS_SQL = f"SELECT vtime, SessionId, uid, {_EPOCH} AS Time FROM training_export"

MIN_ITEM_SUPPORT_SQL = """
SELECT * FROM training_export WHERE uid IN (SELECT uid FROM training_export GROUP BY uid HAVING count(*) >= 4)
"""

MIN_SESSION_LENGTH_SQL = """
SELECT * FROM training_export
WHERE SessionId IN (SELECT SessionId FROM training_export GROUP BY SessionId HAVING count(*) >= 4)
"""


def _split_sql(source: str, holdout: int, train: str = "train", test: str = "test") -> str:
    return f"""
SELECT r.*, CASE WHEN e.m < (SELECT max(Time) FROM ({source}) t) - {holdout} THEN '{train}' ELSE '{test}' END AS split
FROM ({source}) r JOIN (SELECT SessionId, max(Time) AS m FROM ({source}) s GROUP BY SessionId) e
  ON r.SessionId = e.SessionId
"""


_EXPORT_STEP1 = f"""
SELECT SessionId, uid AS ItemId, {_EPOCH} AS Time FROM training_export
WHERE uid IN (SELECT uid FROM training_export GROUP BY uid HAVING count(*) >= 4)
"""
_EXPORT_STEP2 = f"""
SELECT * FROM ({_EXPORT_STEP1}) a
WHERE SessionId IN (SELECT SessionId FROM ({_EXPORT_STEP1}) b GROUP BY SessionId HAVING count(*) >= 4)
"""
PREPROCESS_TRAINING_EXPORT_SQL = _split_sql(_EXPORT_STEP2, 86400)

_NUMERIC = f"SELECT SessionId, uid AS ItemId, {_EPOCH} AS Time FROM training_export"
_NUMERIC_STEP1 = f"""
SELECT * FROM ({_NUMERIC}) a
WHERE SessionId IN (SELECT SessionId FROM ({_NUMERIC}) b GROUP BY SessionId HAVING count(*) >= 2)
"""
PREPROCESS_NUMERIC_LOG_SQL = _split_sql(_NUMERIC_STEP1, 15)

ITEM_NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH held AS (SELECT DISTINCT SessionId, ItemId FROM ({PREPROCESS_TRAINING_EXPORT_SQL}) p WHERE split = 'train'),
alone AS (SELECT ItemId, count(*) AS n FROM held GROUP BY ItemId),
pairs AS (SELECT x.ItemId AS a, y.ItemId AS b, count(*) AS c FROM held x JOIN held y ON x.SessionId = y.SessionId AND x.ItemId <> y.ItemId
          GROUP BY x.ItemId, y.ItemId),
ranked AS (SELECT a, b, c / sqrt(s.n * t.n) AS score,
                  row_number() OVER (PARTITION BY a ORDER BY CAST(c * c AS DOUBLE) / t.n DESC, b) AS rank
           FROM pairs JOIN alone s ON a = s.ItemId JOIN alone t ON b = t.ItemId)
SELECT a AS pkey, b AS recs, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 31
"""

SEED_ITEMS_SQL = f"SELECT DISTINCT ItemId FROM ({PREPROCESS_TRAINING_EXPORT_SQL}) p WHERE split = 'train'"

READ_INTERACTION_LOG_SQL = """
SELECT CAST(SessionId AS BIGINT) AS SessionId, CAST(ItemId AS VARCHAR) AS ItemId, CAST(Time AS DOUBLE) AS Time
FROM interactions
"""

ITEM_SUPPORT_SQL = "SELECT ItemId, CAST(count(*) AS BIGINT) AS support FROM interactions GROUP BY ItemId"

SESSION_SUMMARY_SQL = """
SELECT SessionId, CAST(count(*) AS BIGINT) AS events, min(Time) AS first_time, max(Time) AS last_time
FROM interactions GROUP BY SessionId
"""

DATASET_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT SessionId) AS BIGINT) AS sessions,
       CAST(count(DISTINCT ItemId) AS BIGINT) AS items
FROM interactions
"""

TIME_SPLIT_SQL = _split_sql("SELECT SessionId, ItemId, Time FROM interactions", 86400)

TUNING_SPLIT_SQL = _split_sql(
    f"SELECT SessionId, ItemId, Time FROM ({TIME_SPLIT_SQL}) x WHERE split = 'train'", 86400, "train_tr", "valid")

ITEM_VOCABULARY_SQL = """
WITH first_session AS (SELECT ItemId, min(SessionId) AS s, count(*) AS support FROM interactions GROUP BY ItemId),
firsts AS (
  SELECT f.ItemId, f.s, min(i.Time) AS t, f.support
  FROM first_session f JOIN interactions i ON i.ItemId = f.ItemId AND i.SessionId = f.s
  GROUP BY f.ItemId, f.s, f.support
)
SELECT ItemId, CAST(row_number() OVER (ORDER BY s, t, ItemId) - 1 AS INTEGER) AS item_idx,
       CAST(support AS BIGINT) AS support
FROM firsts
"""

INDEX_ITEMS_SQL = """
SELECT i.SessionId, i.ItemId, i.Time, m.item_idx FROM interactions i JOIN model_items m ON i.ItemId = m.ItemId
"""

SESSION_SEQUENCES_SQL = f"""
WITH s AS (
  SELECT SessionId, min(Time) AS first_time, CAST(count(*) AS INTEGER) AS length,
         list(item_idx ORDER BY Time, ItemId) AS items
  FROM ({INDEX_ITEMS_SQL}) x GROUP BY SessionId
)
SELECT SessionId, first_time, length, items,
       CAST(row_number() OVER (ORDER BY first_time, SessionId) - 1 AS BIGINT) AS ordinal
FROM s
"""

NEXT_ITEM_PAIRS_SQL = f"""
SELECT SessionId, position, input_idx, target_idx FROM (
  SELECT SessionId, CAST(row_number() OVER w AS INTEGER) AS position, item_idx AS input_idx,
         lead(item_idx) OVER w AS target_idx
  FROM ({INDEX_ITEMS_SQL}) x
  WINDOW w AS (PARTITION BY SessionId ORDER BY Time, ItemId)
) WHERE target_idx IS NOT NULL
"""

SAMPLING_DISTRIBUTION_SQL = """
WITH w AS (SELECT item_idx, pow(CAST(support AS DOUBLE), 0.5) AS weight FROM model_items),
p AS (SELECT item_idx, weight / sum(weight) OVER () AS probability FROM w)
SELECT item_idx, probability,
       CASE WHEN item_idx = (SELECT max(item_idx) FROM model_items) THEN 1.0
            ELSE sum(probability) OVER (ORDER BY item_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative
FROM p
"""

# Candidates are counted exactly, so the result is every item holding at least
# 1% of all events, with its exact count.
APPROX_POPULAR_ITEMS_SQL = """
SELECT ItemId, CAST(count(*) AS BIGINT) AS support FROM interactions GROUP BY ItemId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM interactions)
"""
