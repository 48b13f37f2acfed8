"""Scoring jobs of a fitted model: states, target scores, ranks, losses, top-k.

Plan shape, for every job:

1. look up the log's item indexes (unknown items drop out here, before any
   pairing);
2. one shuffle of item indexes by SessionId: a window numbers each session's
   events and attaches the next event's index with ``lead``;
3. add the items' vectors, from a broadcast copy of the item table if that fits
   in one block;
4. ``mapInArrow`` streams each partition's events in session order through the
   recurrence (state carried across Arrow batches, memory bounded by a batch),
   then scores the states against one broadcast block of items.

Only the top ``k`` items, or two counts per example, ever leave a task: scores
of every (example, item) pair are never rows.  When the item table is larger
than one broadcast block, vectors are joined by item and shuffled with the
events, step 4 runs once per block and the partial results are merged by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sessionrec.model import gru
from sessionrec.model.saved import DEFAULT_BLOCK_BYTES, ItemBlock, SessionModel
from sessionrec.session import materialize, ship_package

SESSION, ITEM, TIME = "SessionId", "ItemId", "Time"
DEFAULT_CUTOFFS = (1, 5, 10, 20)
#: Tasks for each core over which sessions or items are spread.
TASKS_PER_CORE = 4


def _matrix(arr: pa.Array, rows: int) -> np.ndarray:
    if rows == 0:
        return np.zeros((0, 0))
    values = arr.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(rows, -1)


def spread(model: SessionModel, rows: DataFrame, key: str = SESSION) -> DataFrame:
    """Rows dealt by ``key`` into enough tasks to keep every core busy to the end.

    Scoring takes long for few bytes, so tasks merged by their size would be too few.
    """
    conf, sc = model.spark.conf, model.spark.sparkContext
    return rows.repartition(max(int(conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * sc.defaultParallelism), key)


def model_events(model: SessionModel, log: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Known events in session order, each with its input vector and the next event's item."""
    known = log.select(SESSION, ITEM, TIME).join(model.items.select(ITEM, "item_idx"), ITEM)
    w = Window.partitionBy(SESSION).orderBy(TIME, ITEM)
    events = spread(model, known).select(SESSION, TIME, ITEM, F.row_number().over(w).cast("int").alias("position"),
                          "item_idx", F.lead("item_idx").over(w).alias("target_idx"))
    inputs = model.items.select("item_idx", F.col(model.input_column).alias("input"))
    targets = model.items.select(F.col("item_idx").alias("target_idx"), F.col("vector").alias("target_vector"),
                                 F.col("bias").alias("target_bias"), F.col("support").alias("target_support"))
    if model.item_bytes() <= block_bytes:
        # Broadcast joins leave the events where the window put them, in its order.
        events = events.join(F.broadcast(inputs), "item_idx").join(F.broadcast(targets), "target_idx", "left")
    else:
        events = spread(model, events.join(inputs, "item_idx").join(targets, "target_idx", "left"))
    return events.select(SESSION, TIME, ITEM, "position", "item_idx", "input", "target_idx", "target_vector", "target_bias",
                         "target_support").sortWithinPartitions(SESSION, TIME, ITEM, "position")


def _scan(events: DataFrame, model: SessionModel, per_batch: Callable, schema: str | StructType,
          all_layers: bool = False) -> DataFrame:
    """Run the recurrence over session-ordered events and apply ``per_batch`` to each batch and its last layer's states."""
    ship_package(model.spark)
    rnn_bc = model.spark.sparkContext.broadcast(model.recurrent)

    def run(batches):
        scan = gru.SessionScan(gru.layers_from_named(rnn_bc.value))
        first = 0 if all_layers else scan.width - scan.layers[-1].hidden
        for batch in batches:
            if batch.num_rows == 0:
                continue
            sessions = batch.column(SESSION).to_numpy()
            states = scan.states(sessions, _matrix(batch.column("input"), batch.num_rows))[:, first:]
            out = per_batch(batch, states)
            if out is not None and out.num_rows:
                yield out

    return events.mapInArrow(run, schema)


def _with_target(batch: pa.RecordBatch, states: np.ndarray):
    """Rows that have a next item: their keys, states, target index, vector, bias and support."""
    valid = batch.column("target_idx").is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(valid)
    mask = pa.array(valid)
    tv = _matrix(batch.column("target_vector").filter(mask), len(rows))
    return dict(
        rows=rows,
        session=batch.column(SESSION).to_numpy()[rows],
        position=batch.column("position").to_numpy()[rows],
        target=batch.column("target_idx").filter(mask).to_numpy(),
        H=states[rows],
        tv=tv,
        tb=batch.column("target_bias").filter(mask).to_numpy().astype(np.float64),
        ts=batch.column("target_support").filter(mask).to_numpy().astype(np.float64),
    )


# ---------------------------------------------------------------- states and target scores

def session_states(model: SessionModel, log: DataFrame, all_layers: bool = False) -> DataFrame:
    """The last layer's state after every known event, or those of all layers side by side; sessions start from zeros."""
    def per_batch(batch, states):
        return pa.RecordBatch.from_arrays(
            [batch.column(SESSION), batch.column("position"), batch.column("item_idx"),
             pa.FixedSizeListArray.from_arrays(pa.array(states.astype(np.float32).reshape(-1)),
                                               states.shape[1]).cast(pa.list_(pa.float32()))],
            names=[SESSION, "position", "item_idx", "state"])

    return _scan(model_events(model, log), model, per_batch,
                 f"{SESSION} long, position int, item_idx int, state array<float>", all_layers)


def score_candidates(model: SessionModel, log: DataFrame, candidates: DataFrame) -> DataFrame:
    """``SessionId, item_idx, score`` of given ``candidates(SessionId, item_idx)`` as the session's next item.

    The state is that after the session's last known event.  Repeated candidates
    count once; sessions and items that the log or the model lack give no row.
    """
    def per_batch(batch, states):
        last = np.flatnonzero(~batch.column("target_idx").is_valid().to_numpy(zero_copy_only=False))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(states[last].reshape(-1)), states.shape[1])
        return pa.RecordBatch.from_arrays([batch.column(SESSION).take(pa.array(last)), lists.cast(pa.list_(pa.float64()))],
                                          names=[SESSION, "state"])

    last = _scan(model_events(model, log), model, per_batch, f"{SESSION} long, state array<double>")
    items = model.items.select("item_idx", "vector", "bias")
    if model.item_bytes() <= DEFAULT_BLOCK_BYTES:
        items = F.broadcast(items)
    dot = F.aggregate(F.zip_with("state", "vector", lambda h, v: h * v), F.lit(0.0), lambda total, x: total + x)
    return (candidates.select(SESSION, "item_idx").distinct().join(last, SESSION).join(items, "item_idx")
            .select(SESSION, "item_idx", (dot + F.col("bias")).alias("score")))


def score_next_items(model: SessionModel, log: DataFrame) -> DataFrame:
    """Raw score of the true next item for every adjacent pair."""
    def per_batch(batch, states):
        t = _with_target(batch, states)
        score = gru.canonical_scores(t["H"], t["tv"], t["tb"])
        return pa.RecordBatch.from_arrays(
            [pa.array(t["session"]), pa.array(t["position"]), pa.array(t["target"]), pa.array(score)],
            names=[SESSION, "position", "target_idx", "score"])

    return _scan(model_events(model, log), model, per_batch,
                 f"{SESSION} long, position int, target_idx int, score double")


# ---------------------------------------------------------------- ranks and metrics

def _per_block(model: SessionModel, block_bytes: int, make: Callable, schema: str,
               events: DataFrame) -> list[DataFrame]:
    """One scored frame per item block.

    A single block stays lazy.  With several, the recurrence runs once and its
    states are stored with the events; each block is broadcast, scored into a
    stored partial result and released before the next, so the driver never
    holds more than one block.
    """
    ranges = model.item_ranges(block_bytes)
    if len(ranges) == 1:
        return [_scan(events, model, make(model.broadcast_block(*ranges[0])), schema)]

    def with_states(batch: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
        lists = pa.FixedSizeListArray.from_arrays(pa.array(states.reshape(-1)), states.shape[1])
        return batch.append_column("state", lists.cast(pa.list_(pa.float64())))

    stated = materialize(_scan(events, model, with_states, StructType(events.schema.fields + [
        StructField("state", ArrayType(DoubleType()))])))
    parts = []
    for lo, hi in ranges:
        block = model.broadcast_block(lo, hi)
        parts.append(materialize(stated.mapInArrow(_from_states(make(block)), schema)))
        block.broadcast.destroy()
    return parts


def _from_states(per_batch: Callable) -> Callable:
    """Apply ``per_batch`` to batches that carry their states."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield per_batch(batch, _matrix(batch.column("state"), batch.num_rows))
    return run


def target_ranks(model: SessionModel, log: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Rank of every true next item among all items under the three tie rules."""
    events = model_events(model, log, block_bytes)

    def make(block: ItemBlock):
        def per_batch(batch, states):
            t = _with_target(batch, states)
            arrays = block.broadcast.value
            st = gru.canonical_scores(t["H"], t["tv"], t["tb"])
            above, equal = gru.rank_counts(t["H"], st, arrays["V"], arrays["b"])
            return pa.RecordBatch.from_arrays(
                [pa.array(t["session"]), pa.array(t["position"]), pa.array(t["target"]), pa.array(above),
                 pa.array(equal)], names=[SESSION, "position", "target_idx", "above", "equal"])
        return per_batch

    parts = _per_block(model, block_bytes, make, f"{SESSION} long, position int, target_idx int, above long, equal long",
                       events)
    counts = parts[0]
    if len(parts) > 1:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = union.groupBy(SESSION, "position", "target_idx").agg(F.sum("above").alias("above"),
                                                                      F.sum("equal").alias("equal"))
    return counts.select(SESSION, "position", "target_idx",
                         (F.col("above") + 1).alias("rank_standard"),
                         (F.col("above") + F.col("equal")).alias("rank_conservative"),
                         (F.col("above") + (F.col("equal") + 1) / F.lit(2.0)).alias("rank_median"))


def recall_mrr(ranks: DataFrame, cutoffs=DEFAULT_CUTOFFS, rank: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Recall@k and MRR@k over pairs (not sessions), one row per cutoff and group of the columns ``by``; a null rank is a miss."""
    r = F.col(rank)
    exploded = ranks.select(*by, F.explode(F.array(*[F.lit(int(c)) for c in cutoffs])).alias("cutoff"), r.alias("_r"))
    hit = F.col("_r") <= F.col("cutoff")
    return (exploded.groupBy(*by, "cutoff")
            .agg(F.avg(F.when(hit, 1.0).otherwise(0.0)).alias("recall"),
                 F.avg(F.when(hit, 1.0 / F.col("_r")).otherwise(0.0)).alias("mrr"),
                 F.count(F.lit(1)).alias("n"))
            .select(*by, F.col("cutoff").cast("int"), "recall", "mrr", "n"))


RANK_COLUMNS = {"standard": "rank_standard", "conservative": "rank_conservative", "median": "rank_median"}


def evaluate(model: SessionModel, log: DataFrame, cutoffs=DEFAULT_CUTOFFS, mode: str = "conservative",
             block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Recall and MRR at each cutoff over every next-item pair of ``log``; refuses a failed model."""
    if mode not in RANK_COLUMNS:
        raise ValueError(f"unknown tie mode '{mode}'; use one of {sorted(RANK_COLUMNS)}")
    model.require_usable()
    ranks = target_ranks(model, log, block_bytes)
    return recall_mrr(ranks, cutoffs, RANK_COLUMNS[mode])


def primary_metric(metrics: DataFrame, cutoffs=DEFAULT_CUTOFFS) -> dict:
    """Recall and MRR at the first cutoff."""
    row = metrics.where(F.col("cutoff") == int(cutoffs[0])).first()
    return {"cutoff": int(cutoffs[0]), "recall": row["recall"], "mrr": row["mrr"]} if row else {}


# ---------------------------------------------------------------- losses over every item

def cross_entropy_loss(model: SessionModel, log: DataFrame, logq: float = 1.0,
                       block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Popularity-corrected softmax cross-entropy of every pair, every item a candidate once."""
    events = model_events(model, log, block_bytes)

    def make(block: ItemBlock):
        def per_batch(batch, states):
            t = _with_target(batch, states)
            a = block.broadcast.value
            st = gru.canonical_scores(t["H"], t["tv"], t["tb"])
            m, z, stc = gru.cross_entropy_partials(t["H"], st, t["ts"], a["V"], a["b"], a["support"], logq)
            return pa.RecordBatch.from_arrays([pa.array(t["session"]), pa.array(t["position"]), pa.array(m),
                                               pa.array(z), pa.array(stc)],
                                              names=[SESSION, "position", "m", "z", "st"])
        return per_batch

    parts = _per_block(model, block_bytes, make, f"{SESSION} long, position int, m double, z double, st double", events)
    merged = _merge_softmax(parts, ["z"], extra=["st"])
    return merged.select(SESSION, "position",
                         (-F.log(F.exp(F.col("st") - F.col("m")) / F.col("z") + F.lit(gru.LOSS_EPSILON)))
                         .alias("loss"))


def bpr_max_loss(model: SessionModel, log: DataFrame, elu_param: float = 0.0, bpreg: float = 0.25,
                 block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Softmax-weighted pairwise loss with score regularisation, every other item a negative."""
    events = model_events(model, log, block_bytes)

    def make(block: ItemBlock):
        def per_batch(batch, states):
            t = _with_target(batch, states)
            a = block.broadcast.value
            st = gru.canonical_scores(t["H"], t["tv"], t["tb"])
            m, z, s, q = gru.bpr_max_partials(t["H"], st, t["target"], a["V"], a["b"], block.lo, elu_param)
            return pa.RecordBatch.from_arrays([pa.array(t["session"]), pa.array(t["position"]), pa.array(m),
                                               pa.array(z), pa.array(s), pa.array(q)],
                                              names=[SESSION, "position", "m", "z", "a", "q"])
        return per_batch

    parts = _per_block(model, block_bytes, make,
                       f"{SESSION} long, position int, m double, z double, a double, q double", events)
    merged = _merge_softmax(parts, ["z", "a", "q"])
    return merged.select(SESSION, "position",
                         (-F.log(F.col("a") / F.col("z") + F.lit(gru.LOSS_EPSILON))
                          + F.lit(float(bpreg)) * F.col("q") / F.col("z")).alias("loss"))


def _merge_softmax(parts: list[DataFrame], sums: list[str], extra: list[str] | None = None) -> DataFrame:
    """Merge per-block (max, sums of exp(s - max)) partials into one per example."""
    if len(parts) == 1:
        return parts[0]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    keyed = union.groupBy(SESSION, "position").agg(
        F.max("m").alias("m"), F.collect_list(F.struct("m", *sums)).alias("_p"),
        *[F.first(c).alias(c) for c in (extra or [])])
    def rescale(field: str):
        return F.aggregate("_p", F.lit(0.0), lambda acc, x: acc + x[field] * F.exp(x["m"] - F.col("m"))).alias(field)

    rescaled = [rescale(s) for s in sums]
    return keyed.select(SESSION, "position", "m", *rescaled, *(extra or []))


# ---------------------------------------------------------------- top-k

def _top_k_merge(parts: list[DataFrame], key: str, k: int) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("item_idx").asc())
    return union.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def next_item_recommendations(model: SessionModel, log: DataFrame, k: int = 20,
                              block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """The k best next items of every session, from the state after its last known event."""
    events = model_events(model, log, block_bytes)

    def make(block: ItemBlock):
        def per_batch(batch, states):
            last = np.flatnonzero(~batch.column("target_idx").is_valid().to_numpy(zero_copy_only=False))
            a = block.broadcast.value
            r, c, s = gru.top_k(states[last], a["V"], a["b"], k, offset=block.lo)
            sessions = batch.column(SESSION).to_numpy()[last][r]
            return pa.RecordBatch.from_arrays([pa.array(sessions), pa.array(c.astype(np.int32)), pa.array(s)],
                                              names=[SESSION, "item_idx", "score"])
        return per_batch

    parts = _per_block(model, block_bytes, make, f"{SESSION} long, item_idx int, score double", events)
    best = _top_k_merge(parts, SESSION, k) if len(parts) > 1 else parts[0]
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy(SESSION).orderBy(F.col("score").desc(), F.col("item_idx").asc())).cast("int"))
    return (ranked.join(model.items.select("item_idx", ITEM), "item_idx")
            .select(SESSION, "rank", "item_idx", ITEM, "score"))


def item_to_item(model: SessionModel, k: int = 31, exclude_self: bool = True,
                 block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """For every item as a one-event session from the zero state: the k best items, minus itself.

    Seeds are independent (the state is reset for each), so the result does not
    depend on seed order or partitioning.
    """
    ship_package(model.spark)
    ranges = model.item_ranges(block_bytes)
    rnn_bc = model.spark.sparkContext.broadcast(model.recurrent)
    seeds = spread(model, model.items.select("item_idx", model.input_column), "item_idx")

    def make(block: ItemBlock):
        def run(batches):
            layers = gru.layers_from_named(rnn_bc.value)
            a = block.broadcast.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                X = _matrix(batch.column(1), batch.num_rows)
                H = gru.stack_step(X, np.zeros((batch.num_rows, sum(w.hidden for w in layers))), layers)[:, -layers[-1].hidden:]
                r, c, s = gru.top_k(H, a["V"], a["b"], k, offset=block.lo)
                seed = batch.column("item_idx").to_numpy()[r]
                yield pa.RecordBatch.from_arrays([pa.array(seed.astype(np.int32)), pa.array(c.astype(np.int32)),
                                                  pa.array(s)], names=["pkey", "item_idx", "score"])
        return run

    schema = "pkey int, item_idx int, score double"
    if len(ranges) == 1:
        parts = [seeds.mapInArrow(make(model.broadcast_block(*ranges[0])), schema)]
    else:
        parts = []
        for lo, hi in ranges:
            block = model.broadcast_block(lo, hi)
            parts.append(materialize(seeds.mapInArrow(make(block), schema)))
            block.broadcast.destroy()
    best = _top_k_merge(parts, "pkey", k) if len(parts) > 1 else parts[0]
    if exclude_self:
        best = best.where(F.col("item_idx") != F.col("pkey"))
    w = Window.partitionBy("pkey").orderBy(F.col("score").desc(), F.col("item_idx").asc())
    return best.select("pkey", F.col("item_idx").alias("recs"), "score",
                       F.row_number().over(w).cast("int").alias("rank"))
