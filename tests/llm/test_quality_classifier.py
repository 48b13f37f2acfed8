"""Quality classifier: densities against a direct formula, accuracy on held-out documents, odd rows."""

import os
import random

import numpy as np
import pytest

from sessionrec.llm.quality_classifier import FEATURES, classify, fit, scored_documents, statistics


def corpus(n: int) -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeinort") for _ in range(draw.randrange(2, 9))) for _ in range(500)]
    rows = []
    for i in range(n):
        good = i % 4 > 0
        body = [draw.choice(words) + ("" if good else draw.choice(["###", "***", ""])) for _ in range(draw.randrange(30, 200))]
        rows.append((i, " ".join(body) + ".", int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(600)
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in rows] + [(None, None, "", 0.0), (9000, "", "", 0.0)],
                                 "doc_id int, text string, x string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, 0), (2, None), (None, 1)], "doc_id int, quality int")
    got = classify(docs, labels).collect()
    assert len(got) == 602 and all(0 <= r["score"] <= 1 for r in got)
    truth = {i: q for i, _, q in rows}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 150
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]] for r in tested]) > 0.97


def test_score_follows_the_densities(spark):
    draw = np.random.default_rng(2)
    x = {k: draw.normal(k, 1 + k, (80, len(FEATURES))) for k in (0, 1)}
    frame = spark.createDataFrame([(k, row.tolist()) for k in x for row in x[k]], "label int, x array<double>")
    model = fit(frame, shrinkage=0.3)
    pooled = (x[0].var(0) + x[1].var(0)) / 2
    point, density = draw.normal(0.5, 1, len(FEATURES)), []
    for k in (0, 1):
        cov = 0.7 * np.cov(x[k].T, bias=True) + np.diag(0.3 * pooled + 1e-4)
        gap = point - x[k].mean(0)
        density.append(-0.5 * (np.linalg.slogdet(cov)[1] + gap @ np.linalg.inv(cov) @ gap))
    assert model.score(point[None])[0] == pytest.approx(1 / (1 + np.exp(density[0] - density[1])))


def test_tables_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, quality int")
    assert [r["score"] for r in classify(docs, none).collect()] == [0.5]
    assert classify(docs.limit(0), none).count() == 0
    assert statistics(" \n") == [0.0] * len(FEATURES)


def test_quality_on_the_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.93
