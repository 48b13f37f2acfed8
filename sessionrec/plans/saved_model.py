"""Jobs that apply a saved next-item model to an interaction log.

The saved model is two tables in the input folder: ``model_items`` (item
index, code, support, vector, bias) and ``model_weights`` (one recurrent
layer).  Its item vectors are both the input embedding and the output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.model import scoring as sc
from sessionrec.model.saved import SessionModel
from sessionrec.operators.neighbours import item_neighbours
from sessionrec.operators.sequences import index_items
from sessionrec.plans.logs import interactions, read_interactions
from sessionrec.session import materialize, report, standing_path
from sessionrec.sources.tables import (RECOMMENDATION_FILE_SCHEMA, publish, read_delimited, read_table,
                                       write_delimited)


def saved_model(spark: SparkSession, folder: str) -> SessionModel:
    """The model stored as ``model_items`` and ``model_weights`` in ``folder``."""
    items = read_table(spark, folder, "model_items")
    weights = read_table(spark, folder, "model_weights")
    model = SessionModel.from_tables(items, weights, params={"constrained_embedding": True})
    model.params["layers"] = [model.hidden]
    return model


def session_states(spark: SparkSession, folder: str) -> DataFrame:
    """State after every known event of every session."""
    return sc.session_states(saved_model(spark, folder), interactions(spark, folder))


def session_states_long(spark: SparkSession, folder: str) -> DataFrame:
    """State after every known event of a log in which one session holds most events.

    The state runs through the whole session: it is carried from batch to batch,
    so memory does not grow with the session's length.
    """
    return sc.session_states(saved_model(spark, folder), read_interactions(read_table(spark, folder, "long_sessions")))


def score_next_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw score of the true next item of every pair."""
    return sc.score_next_items(saved_model(spark, folder), interactions(spark, folder))


def target_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every true next item among all items, three tie rules."""
    return sc.target_ranks(saved_model(spark, folder), interactions(spark, folder))


def evaluate_saved_model(spark: SparkSession, folder: str, cutoffs=sc.DEFAULT_CUTOFFS) -> DataFrame:
    """Recall and MRR at 1, 5, 10 and 20 over every pair, conservative ranks."""
    metrics = materialize(sc.evaluate(saved_model(spark, folder), interactions(spark, folder), cutoffs,
                                      "conservative"))
    report("primary metric", **sc.primary_metric(metrics, cutoffs))
    return metrics


def cross_entropy_loss(spark: SparkSession, folder: str, logq: float = 1.0) -> DataFrame:
    """Popularity-corrected cross-entropy of every pair over all items."""
    return sc.cross_entropy_loss(saved_model(spark, folder), interactions(spark, folder), logq)


def bpr_max_loss(spark: SparkSession, folder: str, elu_param: float = 0.0, bpreg: float = 0.25) -> DataFrame:
    """BPR-max loss of every pair over all items."""
    return sc.bpr_max_loss(saved_model(spark, folder), interactions(spark, folder), elu_param, bpreg)


def next_item_recommendations(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 best next items of every session."""
    return sc.next_item_recommendations(saved_model(spark, folder), interactions(spark, folder), k)


def ranked_candidates(model: SessionModel, log: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of any ``candidates(SessionId, item_idx)`` for every session, by the model's score."""
    best = Window.partitionBy("SessionId").orderBy(F.col("score").desc(), "item_idx")
    scored = sc.score_candidates(model, log, candidates).withColumn("rank", F.row_number().over(best).cast("int"))
    return scored.where(F.col("rank") <= k).join(model.items.select("item_idx", "ItemId"), "item_idx").select(
        "SessionId", "rank", "item_idx", "ItemId", "score")


#: Most candidates, counted before repeats are dropped, that a task gets on average.
TASK_CANDIDATES = 2 ** 20


def neighbour_candidates(viewed: DataFrame, near: DataFrame, neighbours: int, task_candidates: int = TASK_CANDIDATES) -> DataFrame:
    """``SessionId, item_idx`` of the up to ``neighbours`` items ``near(item_idx, recs)`` each that a session ``viewed``.

    They are dealt by session into as many tasks as their number asks for.  Stored
    sizes say little about it: the rows are narrow and compress well, so tasks of
    equal size on disk would need memory that grows with the log.
    """
    tasks = max(int(viewed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-viewed.count() * neighbours // task_candidates))
    return viewed.join(near, "item_idx").select("SessionId", F.col("recs").alias("item_idx")).repartition(tasks, "SessionId")


def two_stage_recommendations(spark: SparkSession, folder: str, k: int = 20, neighbours: int = 31) -> DataFrame:
    """The best next items of every session among the neighbours of the items that it viewed.

    The whole catalogue is never scored: a session has at most ``neighbours``
    candidates for each of its items.
    """
    model, log = saved_model(spark, folder), interactions(spark, folder)
    viewed = materialize(index_items(log, model.items).select("SessionId", "item_idx").distinct())
    near = item_neighbours(viewed, neighbours, item="item_idx").select(F.col("pkey").alias("item_idx"), "recs")
    return ranked_candidates(model, log, neighbour_candidates(viewed, near, neighbours), k)


def top_k_item_recommendations(spark: SparkSession, folder: str, k: int = 31) -> DataFrame:
    """Item-to-item lists: the best k items after each item alone, minus itself."""
    return sc.item_to_item(saved_model(spark, folder), k)


def decode_recommendations(recs: DataFrame, dictionary: DataFrame, key: str, code: str) -> DataFrame:
    """Replace pkey and recs by their codes through ``dictionary(key, code)``; nothing is re-ranked."""
    d = dictionary.select(F.col(key).alias("_k"), F.col(code).alias("_c"))
    seed = recs.join(d.withColumnRenamed("_k", "pkey").withColumnRenamed("_c", "_pcode"), "pkey")
    both = seed.join(d.withColumnRenamed("_k", "recs").withColumnRenamed("_c", "_rcode"), "recs")
    return both.select(F.col("_pcode").cast("string").alias("pkey"), F.col("_rcode").cast("string").alias("recs"),
                       "score", "rank")


def publish_recommendations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Item-to-item lists in item codes, published as a table replacing the old one."""
    model = saved_model(spark, folder)
    decoded = decode_recommendations(sc.item_to_item(model, 31), model.items, "item_idx", "ItemId")
    table = publish(decoded.orderBy("pkey", "rank"), out or standing_path(spark, "published_recommendations", folder))
    report("published recommendations", rows=table.count())
    return table.orderBy("pkey", "rank")  # a stored table of several files has no order of its own


def export_and_load(recs: DataFrame, text_path: str, table_path: str) -> DataFrame:
    """Write encoded recommendations as headerless CSV, load them back typed, replace the table.

    The load fails on any malformed line, and no first line is taken for a header.
    """
    spark = recs.sparkSession
    write_delimited(recs.select(F.col("pkey").cast("long"), F.col("recs").cast("long"), "score",
                                F.col("rank").cast("long")), text_path, sep=",", header=False)
    loaded = read_delimited(spark, text_path, RECOMMENDATION_FILE_SCHEMA, sep=",", header=False)
    table = publish(loaded, table_path)
    report("loaded recommendations", rows=table.count())
    return table


def recommendation_file_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encoded item-to-item lists through headerless text and back, no row lost."""
    base = out or standing_path(spark, "recommendation_file", folder)
    return export_and_load(sc.item_to_item(saved_model(spark, folder), 31), f"{base}/text", f"{base}/table")


def save_and_load_model(spark: SparkSession, folder: str, cutoffs=sc.DEFAULT_CUTOFFS) -> DataFrame:
    """Save the model, load it back, and evaluate the loaded copy."""
    path = saved_model(spark, folder).save(standing_path(spark, "model", folder))
    loaded = SessionModel.load(spark, path)
    return sc.evaluate(loaded, interactions(spark, folder), cutoffs, "conservative")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _vec_mat(vec: str, mat: str) -> str:
    """Component j of vec . mat, with mat a list of rows (row i is input position i)."""
    return f"list_sum(list_transform(range(1, len({vec}) + 1), lambda i: {vec}[i] * m.{mat}[i][j]))"


def _gate(x: str, h: str, gate: str) -> str:
    pre = (f"({_vec_mat(x, 'W_i' + gate)} + m.b_i{gate}[j] + {_vec_mat(h, 'W_h' + gate)} "
           f"+ m.b_h{gate}[j])")
    return f"(1.0 / (1.0 + exp(-{pre})))"


def _gru_step(x: str, h: str) -> str:
    r, z = _gate(x, h, "r"), _gate(x, h, "z")
    n = f"tanh({_vec_mat(x, 'W_in')} + m.b_in[j] + {r} * ({_vec_mat(h, 'W_hn')} + m.b_hn[j]))"
    return f"list_transform(range(1, len(m.b_ir) + 1), lambda j: (1.0 - {z}) * {n} + {z} * {h}[j])"


_WEIGHT_COLUMNS = ",\n  ".join(
    [f"(SELECT list(CAST(vals AS DOUBLE[]) ORDER BY row_idx) FROM w WHERE matrix = '{n}') AS {n}"
     for n in ("W_ir", "W_iz", "W_in", "W_hr", "W_hz", "W_hn")]
    + [f"(SELECT first(CAST(vals AS DOUBLE[])) FROM w WHERE matrix = '{n}') AS {n}"
       for n in ("b_ir", "b_iz", "b_in", "b_hr", "b_hz", "b_hn")])

# The state after every known event: a recursive walk along each session's
# events, one GRU step per event from a zero state (h in double precision).
_STATES_CTE = f"""
WITH RECURSIVE
w AS (SELECT DISTINCT matrix, row_idx, vals FROM model_weights),
m AS (SELECT
  {_WEIGHT_COLUMNS}),
ev AS (
  SELECT i.SessionId,
         CAST(row_number() OVER (PARTITION BY i.SessionId ORDER BY i.Time, i.ItemId) AS INTEGER) AS position,
         mi.item_idx, CAST(mi.vector AS DOUBLE[]) AS x
  FROM interactions i JOIN model_items mi ON i.ItemId = mi.ItemId
),
rec(SessionId, position, item_idx, h) AS (
  SELECT e.SessionId, e.position, e.item_idx, {_gru_step('e.x', 'list_transform(m.b_ir, lambda v: 0.0)')}
  FROM ev e, m WHERE e.position = 1
  UNION ALL
  SELECT e.SessionId, e.position, e.item_idx, {_gru_step('e.x', 'r.h')}
  FROM rec r JOIN ev e ON e.SessionId = r.SessionId AND e.position = r.position + 1, m
)"""

SESSION_STATES_SQL = _STATES_CTE + """
SELECT SessionId, position, item_idx, CAST(h AS FLOAT[]) AS state FROM rec
"""

# Every adjacent pair scored against every model item; the target's score is
# one of them, so ties are counted among identically computed values.
TARGET_RANKS_SQL = _STATES_CTE + """,
pairs AS (
  SELECT r.SessionId, r.position, n.item_idx AS target_idx, r.h
  FROM rec r JOIN rec n ON n.SessionId = r.SessionId AND n.position = r.position + 1
),
scored AS (
  SELECT p.SessionId, p.position, p.target_idx, mi.item_idx,
         list_dot_product(p.h, CAST(mi.vector AS DOUBLE[])) + CAST(mi.bias AS DOUBLE) AS s
  FROM pairs p, model_items mi
),
t AS (SELECT SessionId, position, s AS st FROM scored WHERE item_idx = target_idx)
SELECT c.SessionId, c.position, c.target_idx,
       CAST(sum(CASE WHEN c.s > t.st THEN 1 ELSE 0 END) + 1 AS BIGINT) AS rank_standard,
       CAST(sum(CASE WHEN c.s > t.st THEN 1 ELSE 0 END) + sum(CASE WHEN c.s = t.st THEN 1 ELSE 0 END) AS BIGINT)
         AS rank_conservative,
       sum(CASE WHEN c.s > t.st THEN 1 ELSE 0 END) + (sum(CASE WHEN c.s = t.st THEN 1 ELSE 0 END) + 1) / 2.0
         AS rank_median
FROM scored c JOIN t ON c.SessionId = t.SessionId AND c.position = t.position
GROUP BY c.SessionId, c.position, c.target_idx
"""

# Recall and MRR at 1, 5, 10 and 20 over every pair, conservative ranks.
EVALUATE_SAVED_MODEL_SQL = f"""
WITH ranks AS ({TARGET_RANKS_SQL})
SELECT CAST(c.cutoff AS INTEGER) AS cutoff,
       avg(CASE WHEN rank_conservative <= c.cutoff THEN 1.0 ELSE 0.0 END) AS recall,
       avg(CASE WHEN rank_conservative <= c.cutoff THEN 1.0 / rank_conservative ELSE 0.0 END) AS mrr,
       CAST(count(*) AS BIGINT) AS n
FROM ranks, (VALUES (1), (5), (10), (20)) c(cutoff)
GROUP BY c.cutoff
"""

# The true next item's raw score for every adjacent pair.
SCORE_NEXT_ITEMS_SQL = _STATES_CTE + """
SELECT r.SessionId, r.position, n.item_idx AS target_idx,
       list_dot_product(r.h, CAST(mi.vector AS DOUBLE[])) + CAST(mi.bias AS DOUBLE) AS score
FROM rec r JOIN rec n ON n.SessionId = r.SessionId AND n.position = r.position + 1
JOIN model_items mi ON mi.item_idx = n.item_idx
"""

# The 20 best items from each session's state after its last known event.
NEXT_ITEM_RECOMMENDATIONS_SQL = _STATES_CTE + """,
last AS (
  SELECT r.SessionId, r.h FROM rec r
  JOIN (SELECT SessionId, max(position) AS p FROM rec GROUP BY SessionId) l
    ON l.SessionId = r.SessionId AND l.p = r.position
),
scored AS (
  SELECT l.SessionId, mi.item_idx, mi.ItemId,
         list_dot_product(l.h, CAST(mi.vector AS DOUBLE[])) + CAST(mi.bias AS DOUBLE) AS score
  FROM last l, model_items mi
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY SessionId ORDER BY score DESC, item_idx) AS INTEGER) AS rank
  FROM scored
)
SELECT SessionId, rank, item_idx, ItemId, score FROM ranked WHERE rank <= 20
"""

# Every item as a one-event session from the zero state: its 31 best items,
# the seed dropped afterwards, the rest ranked from 1.
_SEED_SCORES = f"""
WITH
w AS (SELECT DISTINCT matrix, row_idx, vals FROM model_weights),
m AS (SELECT
  {_WEIGHT_COLUMNS}),
seeds AS (
  SELECT s.item_idx AS pkey, {_gru_step('CAST(s.vector AS DOUBLE[])', 'list_transform(m.b_ir, lambda v: 0.0)')} AS h
  FROM model_items s, m
),
scored AS (
  SELECT s.pkey, mi.item_idx AS recs,
         list_dot_product(s.h, CAST(mi.vector AS DOUBLE[])) + CAST(mi.bias AS DOUBLE) AS score
  FROM seeds s, model_items mi
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pkey ORDER BY score DESC, recs) AS r FROM scored
  ) WHERE r <= 31 AND recs <> pkey
),
ranked AS (
  SELECT pkey, recs, score, CAST(row_number() OVER (PARTITION BY pkey ORDER BY score DESC, recs) AS INTEGER) AS rank
  FROM best
)"""

TOP_K_ITEM_RECOMMENDATIONS_SQL = _SEED_SCORES + """
SELECT pkey, recs, score, rank FROM ranked
"""

PUBLISH_RECOMMENDATIONS_SQL = _SEED_SCORES + """
SELECT p.ItemId AS pkey, q.ItemId AS recs, r.score, r.rank
FROM ranked r JOIN model_items p ON p.item_idx = r.pkey JOIN model_items q ON q.item_idx = r.recs
"""

RECOMMENDATION_FILE_ROUNDTRIP_SQL = _SEED_SCORES + """
SELECT CAST(pkey AS BIGINT) AS pkey, CAST(recs AS BIGINT) AS recs, score, CAST(rank AS BIGINT) AS rank FROM ranked
"""

_PAIR_SCORES = _STATES_CTE + """,
pairs AS (
  SELECT r.SessionId, r.position, n.item_idx AS target_idx, r.h
  FROM rec r JOIN rec n ON n.SessionId = r.SessionId AND n.position = r.position + 1
),
scored AS (
  SELECT p.SessionId, p.position, p.target_idx, mi.item_idx, CAST(mi.support AS DOUBLE) AS support,
         list_dot_product(p.h, CAST(mi.vector AS DOUBLE[])) + CAST(mi.bias AS DOUBLE) AS s
  FROM pairs p, model_items mi
)"""

# Popularity-corrected softmax cross-entropy (logq = 1), every item a candidate once.
CROSS_ENTROPY_LOSS_SQL = _PAIR_SCORES + """,
corrected AS (SELECT SessionId, position, target_idx, item_idx, s - 1.0 * ln(support) AS s FROM scored),
top AS (SELECT SessionId, position, max(s) AS mx FROM corrected GROUP BY SessionId, position),
sums AS (
  SELECT c.SessionId, c.position, t.mx, sum(exp(c.s - t.mx)) AS z,
         max(CASE WHEN c.item_idx = c.target_idx THEN c.s END) AS st
  FROM corrected c JOIN top t ON c.SessionId = t.SessionId AND c.position = t.position
  GROUP BY c.SessionId, c.position, t.mx
)
SELECT SessionId, position, -ln(exp(st - mx) / z + 1e-24) AS loss FROM sums
"""

# BPR-max (elu_param = 0, bpreg = 0.25): softmax weights over the negatives.
BPR_MAX_LOSS_SQL = _PAIR_SCORES + """,
target AS (SELECT SessionId, position, s AS st FROM scored WHERE item_idx = target_idx),
neg AS (
  SELECT c.SessionId, c.position, c.s, t.st FROM scored c
  JOIN target t ON c.SessionId = t.SessionId AND c.position = t.position
  WHERE c.item_idx <> c.target_idx
),
top AS (SELECT SessionId, position, max(s) AS mx FROM neg GROUP BY SessionId, position),
sums AS (
  SELECT n.SessionId, n.position, sum(exp(n.s - t.mx)) AS z,
         sum(exp(n.s - t.mx) / (1.0 + exp(-(n.st - n.s)))) AS a, sum(exp(n.s - t.mx) * n.s * n.s) AS q
  FROM neg n JOIN top t ON n.SessionId = t.SessionId AND n.position = t.position
  GROUP BY n.SessionId, n.position
)
SELECT SessionId, position, -ln(a / z + 1e-24) + 0.25 * q / z AS loss FROM sums
"""
