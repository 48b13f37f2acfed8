"""End-to-end jobs on the smallest tables: the invariants their outputs promise."""

from __future__ import annotations

import pandas as pd
import pytest

from sessionrec.plans import training
from sessionrec.plans.logs import prepare_export

FAST = dict(n_epochs=2, n_sample=64, layers=[32])


def _check_lists(recs: pd.DataFrame, train_items: set) -> None:
    assert set(recs["pkey"]) <= train_items
    assert set(recs["recs"]) <= train_items
    assert (recs["pkey"] != recs["recs"]).all()
    for _, g in recs.groupby("pkey"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert len(g) in (30, 31) or len(g) == len(train_items) - 1
        assert (g["score"].diff().dropna() <= 1e-12).all()


def test_recommendation_job(spark, small_dir, tmp_path):
    export = spark.read.parquet(f"{small_dir}/training_export.parquet")
    recs = training.recommend_from_rows(export, str(tmp_path / "job"), params=FAST).toPandas()
    train_items = set(prepare_export(export, str(tmp_path / "prep")).train.select("ItemId").toPandas()["ItemId"])
    assert set(recs["pkey"]) == train_items
    _check_lists(recs, train_items)


def test_scheduled_recommendations(spark, small_dir, tmp_path):
    from sessionrec.plans import labels

    out = str(tmp_path / "scheduled")
    tables = labels.label_tables(spark, small_dir, out=f"{out}/labels")
    recs = training.recommend_from_rows(tables["training_rows"], f"{out}/job", params=FAST)
    from sessionrec.plans.saved_model import decode_recommendations

    decoded = decode_recommendations(recs, tables["product_labels"], "pid", "product_id").toPandas()
    blocked = set(spark.read.parquet(f"{small_dir}/blocked_products.parquet").toPandas()["product_id"])
    assert not (set(decoded["pkey"]) | set(decoded["recs"])) & blocked
    assert decoded["pkey"].map(type).eq(str).all()
    train_products = set(decoded["pkey"]) | set(decoded["recs"])
    _check_lists(decoded, train_products)


def test_train_and_evaluate_metrics(spark, small_dir):
    from sessionrec.plans.logs import interactions

    run = training.train_and_evaluate_run(interactions(spark, small_dir), params=FAST)
    m = run.metrics.orderBy("cutoff").toPandas()
    assert list(m["cutoff"]) == [1, 5, 10, 20]
    assert ((m["mrr"] <= m["recall"] + 1e-12) & (m["recall"] <= 1) & (m["mrr"] >= 0)).all()
    assert m["recall"].is_monotonic_increasing and m["mrr"].is_monotonic_increasing
    assert m["n"].nunique() == 1
    from sessionrec.model import scoring as sc
    from sessionrec.model.saved import SessionModel

    reloaded = SessionModel.load(spark, run.model_path)
    again = sc.evaluate(reloaded, _test_side(spark, small_dir)).orderBy("cutoff").toPandas()
    pd.testing.assert_frame_equal(m.reset_index(drop=True), again.reset_index(drop=True))


def _test_side(spark, folder):
    from sessionrec.operators import logs as lg
    from sessionrec.plans.logs import interactions

    return lg.time_split(interactions(spark, folder)).where("split = 'test'").drop("split")


def test_history_invariants(spark, small_dir):
    hist = training.training_history(spark, small_dir, params=dict(FAST, n_epochs=3)).toPandas()
    assert list(hist["epoch"]) == [1, 2, 3]
    assert (hist[["loss", "seconds", "batches_per_s", "events_per_s"]] > 0).all().all()
    assert not hist["failed"].any()


def test_tuning_picks_one_best(spark, small_dir):
    from sessionrec.plans.logs import interactions

    space = spark.read.parquet(f"{small_dir}/search_space.parquet")
    result = training.tune(interactions(spark, small_dir), space, "xe", n_trials=3, seed=5,
                           fixed=dict(n_epochs=1), parallel=2)
    trials = result.trials.toPandas().sort_values("trial")
    assert list(trials["trial"]) == [0, 1, 2]
    assert trials["best"].sum() == 1
    best = trials[trials["best"]].iloc[0]
    assert best["recall"] == trials["recall"].max()
    assert best["trial"] == trials[trials["recall"] == trials["recall"].max()]["trial"].min()
    for params in trials["parameters"]:
        names = [kv.split("=")[0] for kv in params.split(",")]
        assert names == sorted(names)
    assert ((trials["mrr"] <= trials["recall"] + 1e-12) & (trials["recall"] <= 1)).all()
    assert result.best_metrics.count() == 4
