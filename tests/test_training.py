"""Training: gradients, learning a planted pattern, determinism, failure handling."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from sessionrec.model.gru import SessionScan, layers_from_named, stack_step
from sessionrec.plans.training import trial_table_of


MODES = {"shared": {}, "separate": dict(constrained_embedding=False, embedding=3), "none": dict(constrained_embedding=False)}


def planted_log(spark, sessions: int, seed: int, start: float = 0.0):
    """Made-up sessions over 100 items where the next item is (7 * item + 3) % 100 nine times in ten."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(sessions):
        item = int(rng.integers(0, 100))
        t = start + s * 10.0
        for _ in range(int(rng.integers(4, 13))):
            rows.append((s + int(start), str(item), t))
            t += 1.0
            item = (7 * item + 3) % 100 if rng.random() < 0.9 else int(rng.integers(0, 100))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["SessionId", "ItemId", "Time"]))


SMALL = dict(layers=[32], n_sample=32, batch_size=32, n_epochs=3, learning_rate=0.1, momentum=0.0,
             dropout_p_embed=0.0, dropout_p_hidden=0.0, logq=0.0, sample_alpha=0.0)


@pytest.fixture(scope="module")
def planted(spark):
    return planted_log(spark, 1200, 1), planted_log(spark, 300, 2, start=100000.0)


def vectors(result):
    return np.stack(result.model.items.orderBy("item_idx").toPandas()["vector"])


def test_trial_table(spark, small_dir):
    space = spark.read.parquet(f"{small_dir}/search_space.parquet")
    table = trial_table_of(space, "xe", 50, 42).toPandas()
    again = trial_table_of(space, "xe", 50, 42).toPandas()
    pd.testing.assert_frame_equal(table.sort_values(["trial", "name"]).reset_index(drop=True),
                                  again.sort_values(["trial", "name"]).reset_index(drop=True))
    spec = space.where("space = 'xe'").toPandas().drop_duplicates(["name"]).set_index("name")
    assert len(table) == 50 * len(spec)
    for r in table.itertuples():
        s = spec.loc[r.name]
        if s["dtype"] == "categorical":
            assert r.value in list(s["values"])
            continue
        lo, hi, v = float(s["values"][0]), float(s["values"][1]), float(r.value)
        assert lo - 1e-9 <= v <= hi + 1e-9
        step = s["step"] if not pd.isna(s["step"]) else (1.0 if s["dtype"] == "int" else None)
        if step:
            k = (v - lo) / step
            assert abs(k - round(k)) < 1e-6


def test_spark_ml_interface(spark, planted, tmp_path):
    from sessionrec.model.estimator import NextItemEvaluator, SessionRecommender, SessionRecommenderModel

    train, test = planted
    renamed = train.withColumnRenamed("SessionId", "s").withColumnRenamed("ItemId", "i").withColumnRenamed("Time", "t")
    model = SessionRecommender(sessionCol="s", itemCol="i", timeCol="t", k=5, modelParams=SMALL, numShards=1).fit(
        renamed)
    recs = model.transform(test.withColumnRenamed("SessionId", "s").withColumnRenamed("ItemId", "i")
                           .withColumnRenamed("Time", "t"))
    assert recs.groupBy("SessionId").count().where("count != 5").count() == 0
    ranks = SessionRecommenderModel.load(spark, model.save(str(tmp_path / "m"))).target_ranks(test)
    assert NextItemEvaluator(metricName="recall", cutoff=1).evaluate(ranks) > 0.6
    assert 0 < NextItemEvaluator(metricName="mrr", cutoff=5).evaluate(ranks) <= 1
