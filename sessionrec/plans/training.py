"""Training, evaluation, tuning and the scheduled recommendation jobs."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionrec.model import scoring as sc
from sessionrec.model import training as tr
from sessionrec.model.saved import SessionModel
from sessionrec.operators import logs as lg
from sessionrec.operators.sampling import uniform
from sessionrec.plans import labels as lb
from sessionrec.plans.logs import prepare_export, read_interactions
from sessionrec.plans.saved_model import decode_recommendations, export_and_load
from sessionrec.session import fresh_path, materialize, report, standing_path
from sessionrec.sources.tables import publish, read_table

# Parameters of the scheduled job's config.
JOB_PARAMS = tr.JOB_PARAMS
HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("batches_per_s", T.DoubleType()),
    T.StructField("events_per_s", T.DoubleType()), T.StructField("failed", T.BooleanType()),
])


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    rows = [(int(h["epoch"]), float(h["loss"]), float(h["seconds"]), float(h["batches_per_s"]),
             float(h["events_per_s"]), bool(h["failed"])) for h in history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_interactions(read_table(spark, folder, "interactions"))


# ---------------------------------------------------------------- fitting

def fit_session_model(spark: SparkSession, folder: str, params: dict | None = None, seed: int = 42,
                      out: str | None = None, shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """Fit on the whole interaction log; the saved item table with learned vectors and biases."""
    result = tr.fit(_log(spark, folder), dict(JOB_PARAMS, **(params or {})), seed, shards)
    path = result.model.save(out or standing_path(spark, "session_model", folder))
    return SessionModel.load(spark, path).items


def training_history(spark: SparkSession, folder: str, params: dict | None = None, seed: int = 42,
                     shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """Loss, wall time and throughput of every training epoch."""
    result = tr.fit(_log(spark, folder), dict(JOB_PARAMS, **(params or {})), seed, shards)
    return history_frame(spark, result.history)


@dataclass
class TrainEvaluation:
    model_path: str
    model: SessionModel
    metrics: DataFrame


def train_and_evaluate_run(log: DataFrame, params: dict | None = None, seed: int = 42,
                           cutoffs=sc.DEFAULT_CUTOFFS, holdout: float = lg.DEFAULT_HOLDOUT,
                           out: str | None = None, shards: int = tr.DEFAULT_SHARDS) -> TrainEvaluation:
    """Time split, fit on the train side, save, evaluate on the held-out sessions."""
    spark = log.sparkSession
    split = lg.time_split(log, holdout)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    result = tr.fit(train, dict(JOB_PARAMS, **(params or {})), seed, shards)
    path = result.model.save(out or fresh_path(spark, "session_model"))
    metrics = materialize(sc.evaluate(result.model, test, cutoffs, "conservative"))
    report("held-out primary metric", **sc.primary_metric(metrics, cutoffs))
    return TrainEvaluation(path, result.model, metrics)


def train_and_evaluate(spark: SparkSession, folder: str, session_key: str = "SessionId", item_key: str = "ItemId",
                       time_key: str = "Time") -> DataFrame:
    """Read the log by column names, fit on its train side, save, and report held-out Recall and MRR."""
    log = read_interactions(read_table(spark, folder, "interactions"), session_key, item_key, time_key)
    return train_and_evaluate_run(log).metrics


def evaluate_stored_model(spark: SparkSession, folder: str, model: str, logs: list[str],
                          cutoffs=sc.DEFAULT_CUTOFFS) -> DataFrame:
    """Recall and MRR of the model saved at ``model`` on each of the tables ``logs``."""
    loaded = SessionModel.load(spark, model)
    return reduce(DataFrame.unionByName, [
        sc.evaluate(loaded, read_interactions(read_table(spark, folder, name)), cutoffs).withColumn("log", F.lit(name))
        for name in logs])


# ---------------------------------------------------------------- random search

def trial_table_of(space: DataFrame, name: str = "xe", n_trials: int = 50, seed: int = 42) -> DataFrame:
    """Parameter sets for a random search: one row per (trial, parameter), values as text.

    Each draw is a hash of (seed, trial, parameter), so the same seed gives the same table.
    """
    params = space.where(F.col("space") == name).dropDuplicates(["space", "name"])
    t = params.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1))))
    u = uniform(F.lit(seed), F.col("trial"), F.col("name"))
    lo = F.col("values")[0].cast("double")
    hi = F.col("values")[1].cast("double")
    is_log = F.coalesce(F.col("log"), F.lit(False))
    step = F.when(F.col("dtype") == "int", F.coalesce(F.col("step"), F.lit(1.0))).otherwise(F.col("step"))
    k_max = F.floor((hi - lo) / step + F.lit(1e-9))
    on_log = F.exp(F.log(lo) + u * (F.log(hi) - F.log(lo)))
    k = F.when(is_log, F.least(F.greatest(F.round((on_log - lo) / step), F.lit(0)), k_max)) \
        .otherwise(F.least(F.floor(u * (k_max + 1)), k_max))
    stepped = lo + k * step
    continuous = F.when(is_log, on_log).otherwise(lo + u * (hi - lo))
    numeric = F.when(step.isNotNull(), stepped).otherwise(continuous)
    value = (F.when(F.col("dtype") == "categorical",
                    F.element_at(F.col("values"), (F.floor(u * F.size("values")) + 1).cast("int")))
             .when(F.col("dtype") == "int", numeric.cast("long").cast("string"))
             .otherwise(F.round(numeric, 10).cast("string")))
    return t.select(F.col("trial").cast("int"), "name", "dtype", value.alias("value"))


def trial_table(spark: SparkSession, folder: str, space: str = "xe", n_trials: int = 50, seed: int = 42) -> DataFrame:
    """50 random parameter sets drawn from the 'xe' search space."""
    return trial_table_of(read_table(spark, folder, "search_space"), space, n_trials, seed)


def _typed(name: str, dtype: str, value: str):
    if name == "layers":
        return [int(float(value))]
    if dtype == "int":
        return int(float(value))
    if dtype == "float":
        return float(value)
    if value in ("True", "False"):
        return value == "True"
    try:
        return int(value)
    except ValueError:
        return float(value)


@dataclass
class TuningResult:
    trials: DataFrame
    best_parameters: dict
    best_metrics: DataFrame


#: The trials already train side by side, so each needs few shards.
TUNING_SHARDS = 2


def tune(log: DataFrame, space: DataFrame, space_name: str = "xe", n_trials: int = 50, seed: int = 42,
         cutoff: int = 20, final_cutoffs=sc.DEFAULT_CUTOFFS, fixed: dict | None = None,
         parallel: int = 8, metric: str = "recall", shards: int = TUNING_SHARDS) -> TuningResult:
    """Fit and evaluate every trial on the tuning split; pick the best ``metric``, ties to the lowest trial.

    The train side is sequenced once, and all trials train in the same Spark
    jobs, each in ``shards`` tasks.  ``parallel`` of them are evaluated at a time.  A trial that failed
    scores 0 and is never the best.
    """
    if metric not in ("recall", "mrr"):
        raise ValueError(f"unknown metric '{metric}'; use recall or mrr")
    spark = log.sparkSession
    split = materialize(lg.tuning_split(log))
    valid = split.where(F.col("split") == "valid").drop("split")
    prepared = tr.prepare(split.where(F.col("split") == "train_tr").drop("split"), shards)
    drawn: dict[int, dict] = {}
    for r in trial_table_of(space, space_name, n_trials, seed).orderBy("trial", "name").collect():
        drawn.setdefault(r["trial"], {})[r["name"]] = (r["dtype"], r["value"])
    trials = [JOB_PARAMS | (fixed or {}) | {n: _typed(n, d, v) for n, (d, v) in drawn[t].items()} for t in sorted(drawn)]

    def scored(result: tr.FitResult) -> tuple[float, float]:
        if result.model.failed:
            return 0.0, 0.0
        row = sc.evaluate(result.model, valid, [cutoff], "conservative").first()
        return float(row["recall"]), float(row["mrr"])

    fitted = tr.fit_trials(prepared, trials, seed)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        scores = list(pool.map(scored, fitted))
    able = [t for t, result in enumerate(fitted) if not result.model.failed]
    if not able:
        raise RuntimeError("every trial failed: their losses became NaN")
    best = max(able, key=lambda t: (scores[t][metric == "mrr"], -t))
    rows = [(t, ",".join(f"{n}={v}" for n, (_, v) in sorted(drawn[t].items())), *scores[t], t == best) for t in range(len(trials))]
    trials_df = spark.createDataFrame(rows, "trial int, parameters string, recall double, mrr double, best boolean")
    report("best parameters", **trials[best])
    # Fitting the best trial anew would give the model that it has.
    return TuningResult(trials_df, trials[best], sc.evaluate(fitted[best].model, valid, final_cutoffs, "conservative"))


def tune_parameters(spark: SparkSession, folder: str, space: str = "xe", n_trials: int = 50,
                    seed: int = 42, out: str | None = None) -> DataFrame:
    """Random search over the 'xe' space: every trial's validation recall and MRR at 20, and the best."""
    result = tune(_log(spark, folder), read_table(spark, folder, "search_space"), space, n_trials, seed)
    base = out or standing_path(spark, "tuning", folder)
    publish(result.best_metrics, f"{base}/best_metrics")
    return publish(result.trials, f"{base}/trials")


def bpr_max_fit(spark: SparkSession, folder: str, n_trials: int = 50, seed: int = 42, params: dict | None = None,
                out: str | None = None) -> DataFrame:
    """Search parameters under the bpr-max loss, fit the best on the whole train side, and report held-out Recall and MRR."""
    log, fixed = _log(spark, folder), dict(params or {}, loss="bpr-max")
    result = tune(log, read_table(spark, folder, "search_space"), "bprmax", n_trials, seed, fixed=fixed)
    base = out or standing_path(spark, "bpr_max", folder)
    publish(result.trials, f"{base}/trials")
    return train_and_evaluate_run(log, result.best_parameters, seed, out=f"{base}/model").metrics


#: How an item enters the first layer: by its output vector, by a second vector, or by gate inputs of its own.
INPUT_MODES = {"shared": {}, "separate": {"constrained_embedding": False, "embedding": 100}, "none": {"constrained_embedding": False}}


def multi_layer_fit(spark: SparkSession, folder: str, layers: tuple[int, ...] = (100, 100), params: dict | None = None,
                    seed: int = 42, out: str | None = None) -> DataFrame:
    """Held-out Recall and MRR of stacked layers in each input mode; all modes train side by side, and each model is stored."""
    split = lg.time_split(_log(spark, folder))
    test = materialize(split.where(F.col("split") == "test").drop("split"))
    prepared = tr.prepare(split.where(F.col("split") == "train").drop("split"))
    fitted = tr.fit_trials(prepared, [JOB_PARAMS | (params or {}) | {"layers": list(layers)} | mode for mode in INPUT_MODES.values()], seed)
    base = out or standing_path(spark, "multi_layer", folder)
    metrics = [sc.evaluate(SessionModel.load(spark, result.model.save(f"{base}/{mode}")), test).select(F.lit(mode).alias("mode"), "*")
               for mode, result in zip(INPUT_MODES, fitted, strict=True)]
    return materialize(reduce(DataFrame.unionByName, metrics))


# ---------------------------------------------------------------- scheduled jobs

def recommend_from_rows(export: DataFrame, out: str, k: int = 31, params: dict | None = None, seed: int = 42,
                        labels: dict[str, DataFrame] | None = None, shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """Prepare exported rows, fit on the train side, save the model, and write item-to-item lists.

    Seeds and recommendations are item labels; every list is written as
    headerless text, loaded back typed, and the output table replaced.
    """
    spark = export.sparkSession
    prepared = prepare_export(export, f"{out}/prepared")
    result = tr.fit(prepared.train, dict(JOB_PARAMS, **(params or {})), seed, shards)
    result.model.labels = dict(labels or {})
    result.model.save(f"{out}/model")
    if result.model.failed:
        raise RuntimeError("training failed: the loss became NaN")
    encoded = sc.item_to_item(result.model, k)
    by_label = decode_recommendations(encoded, result.model.items, "item_idx", "ItemId")
    by_label = by_label.select(F.col("pkey").cast("long"), F.col("recs").cast("long"), "score", "rank")
    loaded = export_and_load(by_label, f"{out}/recommendations_text", f"{out}/recommendations")
    return loaded.select("pkey", "recs", "score", F.col("rank").cast("int"))


def recommendation_job(spark: SparkSession, folder: str, out: str | None = None, params: dict | None = None,
                       shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """The scheduled job over exported training rows: 30 or 31 recommendations per train item."""
    export = read_table(spark, folder, "training_export")
    return recommend_from_rows(export, out or standing_path(spark, "recommendation_job", folder), params=params, shards=shards)


def scheduled_recommendations(spark: SparkSession, folder: str, as_of: str = lb.DEFAULT_AS_OF,
                              out: str | None = None, params: dict | None = None, shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """Clickstream and catalog to a published table of product-to-product recommendations."""
    base = out or standing_path(spark, "scheduled", folder)
    tables = lb.label_tables(spark, folder, as_of, f"{base}/labels")
    recs = recommend_from_rows(tables["training_rows"], f"{base}/job", params=params, shards=shards,
                               labels={"product_labels": tables["product_labels"],
                                       "session_labels": tables["session_labels"]})
    decoded = decode_recommendations(recs, tables["product_labels"], "pid", "product_id")
    return publish(decoded.orderBy("pkey", "rank"), f"{base}/published").orderBy("pkey", "rank")


#: The last days of the quarters that are filled in by default.
BACKFILL_DATES = ("2024-12-31", "2025-03-31", "2025-06-30")


def backfill_recommendations(spark: SparkSession, folder: str, dates: Sequence[str] = BACKFILL_DATES, out: str | None = None,
                             params: dict | None = None, shards: int = tr.DEFAULT_SHARDS) -> DataFrame:
    """The scheduled job for several past dates, each published below ``out`` in a folder of its own.

    Running one date again replaces its rows and leaves the other dates alone.
    A date without anything to train on gets an empty table.
    """
    tr.coerce_params(dict(JOB_PARAMS, **(params or {})))  # an unknown parameter fails before any work
    base = out or standing_path(spark, "backfill", folder)
    published = []
    for as_of in sorted({str(date.fromisoformat(d)) for d in dates}):
        try:
            rows = scheduled_recommendations(spark, folder, as_of, f"{base}/{as_of}", params, shards)
        except tr.NothingToTrain:
            report("nothing to train on", as_of=as_of)
            rows = publish(spark.createDataFrame([], "pkey string, recs string, score double, rank int"), f"{base}/{as_of}/published")
        published.append(rows.select(F.lit(as_of).cast("date").alias("as_of"), "*"))
    return reduce(DataFrame.unionByName, published)


# ---------------------------------------------------------------- popularity baseline

def popularity_ranks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Conservative rank of every held-out next item when items are ranked by train support.

    The rank of an item is the number of items whose support is at least its
    own: a running sum over the distinct support values (at most about the
    square root of twice the number of events), never a window over items.
    """
    from sessionrec.operators import sequences as sq
    from sessionrec.operators.ids import running_sum

    vocab = sq.item_vocabulary(train)
    hist = vocab.groupBy("support").agg(F.count(F.lit(1)).alias("_items"))
    at_least = running_sum(hist, [F.col("support").desc()], "_items", "rank")
    pairs = sq.next_item_pairs(sq.index_items(test, vocab))
    target_support = vocab.select(F.col("item_idx").alias("target_idx"), "support")
    return (pairs.join(target_support, "target_idx")
            .join(at_least.select("support", F.col("rank").cast("long")), "support")
            .select("SessionId", "position", "target_idx", "rank"))


def popularity_baseline(spark: SparkSession, folder: str, cutoffs=sc.DEFAULT_CUTOFFS) -> DataFrame:
    """Recall and MRR of ranking by train support on the held-out side of the time split."""
    split = lg.time_split(_log(spark, folder))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return sc.recall_mrr(popularity_ranks(train, test), cutoffs, "rank")


POPULARITY_BASELINE_SQL = """
WITH split AS (
  SELECT i.*, CASE WHEN e.m < (SELECT max(Time) FROM interactions) - 86400 THEN 'train' ELSE 'test' END AS split
  FROM interactions i JOIN (SELECT SessionId, max(Time) AS m FROM interactions GROUP BY SessionId) e
    ON i.SessionId = e.SessionId
),
support AS (SELECT ItemId, count(*) AS support FROM split WHERE split = 'train' GROUP BY ItemId),
ranked AS (SELECT ItemId, (SELECT count(*) FROM support s2 WHERE s2.support >= s1.support) AS rank FROM support s1),
test AS (SELECT s.SessionId, s.ItemId, s.Time FROM split s JOIN support u ON s.ItemId = u.ItemId WHERE split = 'test'),
pairs AS (
  SELECT lead(ItemId) OVER (PARTITION BY SessionId ORDER BY Time, ItemId) AS target FROM test
),
ranks AS (SELECT r.rank FROM pairs p JOIN ranked r ON p.target = r.ItemId)
SELECT CAST(c.cutoff AS INTEGER) AS cutoff,
       avg(CASE WHEN rank <= c.cutoff THEN 1.0 ELSE 0.0 END) AS recall,
       avg(CASE WHEN rank <= c.cutoff THEN 1.0 / rank ELSE 0.0 END) AS mrr,
       CAST(count(*) AS BIGINT) AS n
FROM ranks, (VALUES (1), (5), (10), (20)) c(cutoff)
GROUP BY c.cutoff
"""
