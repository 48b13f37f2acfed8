"""Scoring jobs of a fixed-weight model against plain per-session NumPy loops."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionrec.model import gru
from sessionrec.model import scoring as sc
from sessionrec.model.saved import ITEMS_SCHEMA, SessionModel
from sessionrec.sources.tables import newest_version
from sessionrec.plans.logs import interactions, read_interactions
from sessionrec.plans.saved_model import saved_model, session_states_long


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


class PlainModel:
    """The model's equations written out plainly, one event at a time."""

    def __init__(self, model: SessionModel):
        items = model.items.toPandas().sort_values("item_idx")
        self.idx = dict(zip(items["ItemId"], items["item_idx"]))
        self.V = np.stack(items["vector"].to_numpy()).astype(np.float64)
        self.b = items["bias"].to_numpy().astype(np.float64)
        self.support = items["support"].to_numpy().astype(np.float64)
        self.w = model.recurrent

    def step(self, x, h):
        w = self.w
        r = sigmoid(x @ w["W_ir"] + w["b_ir"][0] + h @ w["W_hr"] + w["b_hr"][0])
        z = sigmoid(x @ w["W_iz"] + w["b_iz"][0] + h @ w["W_hz"] + w["b_hz"][0])
        n = np.tanh(x @ w["W_in"] + w["b_in"][0] + r * (h @ w["W_hn"] + w["b_hn"][0]))
        return (1 - z) * n + z * h

    def sessions(self, log: pd.DataFrame):
        log = log[log["ItemId"].isin(self.idx)].sort_values(["SessionId", "Time", "ItemId"], kind="stable")
        for sid, g in log.groupby("SessionId"):
            items = [self.idx[i] for i in g["ItemId"]]
            h = np.zeros(self.V.shape[1])
            states = []
            for it in items:
                h = self.step(self.V[it], h)
                states.append(h)
            yield sid, items, states


@pytest.fixture(scope="module")
def setup(spark, small_dir):
    model = saved_model(spark, small_dir)
    log = interactions(spark, small_dir)
    return model, log, PlainModel(model), log.toPandas()


def test_session_states(setup):
    model, log, ref, pdf = setup
    got = {(r["SessionId"], r["position"]): (r["item_idx"], np.array(r["state"]))
           for r in sc.session_states(model, log).collect()}
    n = 0
    for sid, items, states in ref.sessions(pdf):
        for p, (it, h) in enumerate(zip(items, states), start=1):
            gi, gh = got[(sid, p)]
            assert gi == it
            assert np.allclose(gh, h, atol=1e-6)
            n += 1
    assert n == len(got)


def test_states_run_through_a_very_long_session(spark, small_dir, setup):
    _, _, ref, _ = setup
    log = read_interactions(spark.read.parquet(f"{small_dir}/long_sessions.parquet"))
    rows = session_states_long(spark, small_dir).toPandas().sort_values(["SessionId", "position"])
    got = {sid: part for sid, part in rows.groupby("SessionId")}
    n = 0
    for sid, items, states in ref.sessions(log.toPandas()):
        assert got[sid]["position"].tolist() == list(range(1, len(items) + 1))
        assert got[sid]["item_idx"].tolist() == list(items)
        assert np.allclose(np.stack(got[sid]["state"]), np.stack(states), atol=1e-6)
        n += len(items)
    assert n == len(rows)


def test_ranks_scores_and_losses(setup):
    model, log, ref, pdf = setup
    ranks = {(r["SessionId"], r["position"]): r for r in sc.target_ranks(model, log).collect()}
    scores = {(r["SessionId"], r["position"]): r["score"] for r in sc.score_next_items(model, log).collect()}
    ce = {(r["SessionId"], r["position"]): r["loss"] for r in sc.cross_entropy_loss(model, log, 1.0).collect()}
    bpr = {(r["SessionId"], r["position"]): r["loss"] for r in sc.bpr_max_loss(model, log, 0.5, 0.25).collect()}
    n = 0
    for sid, items, states in ref.sessions(pdf):
        for p in range(1, len(items)):
            h, t = states[p - 1], items[p]
            s = ref.V @ h + ref.b
            key = (sid, p)
            assert scores[key] == pytest.approx(s[t], abs=1e-9)
            g, e = int((s > s[t]).sum()), int((s == s[t]).sum())
            assert ranks[key]["rank_standard"] == g + 1
            assert ranks[key]["rank_conservative"] == g + e
            assert ranks[key]["rank_median"] == g + (e + 1) / 2
            sl = s - np.log(ref.support)
            assert ce[key] == pytest.approx(-np.log(np.exp(sl[t]) / np.exp(sl).sum() + 1e-24), rel=1e-9)
            se = np.where(s > 0, s, 0.5 * np.expm1(np.minimum(s, 0)))
            neg = np.arange(len(s)) != t
            pn = np.exp(se[neg]) / np.exp(se[neg]).sum()
            want = -np.log((pn * sigmoid(se[t] - se[neg])).sum() + 1e-24) + 0.25 * (pn * se[neg] ** 2).sum()
            assert bpr[key] == pytest.approx(want, rel=1e-9)
            n += 1
    assert n == len(ranks) == len(scores) == len(ce) == len(bpr)


def test_recommendations(setup):
    model, log, ref, pdf = setup
    recs = sc.next_item_recommendations(model, log, 20).toPandas()
    for sid, items, states in list(ref.sessions(pdf))[:40]:
        s = ref.V @ states[-1] + ref.b
        want = sorted(range(len(s)), key=lambda j: (-s[j], j))[:20]
        got = recs[recs["SessionId"] == sid].sort_values("rank")
        assert list(got["item_idx"]) == want
        assert list(got["rank"]) == list(range(1, 21))


def test_item_to_item_independent_of_partitioning(setup, spark):
    model, log, ref, pdf = setup
    a = sc.item_to_item(model, 31).toPandas().sort_values(["pkey", "rank"]).reset_index(drop=True)
    shuffled = SessionModel(items=model.items.repartition(7).orderBy("ItemId"), recurrent=model.recurrent)
    b = sc.item_to_item(shuffled, 31).toPandas().sort_values(["pkey", "rank"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    for seed in range(0, len(ref.V), 37):
        s = ref.V @ ref.step(ref.V[seed], np.zeros(ref.V.shape[1])) + ref.b
        top = sorted(range(len(s)), key=lambda j: (-s[j], j))[:31]
        want = [j for j in top if j != seed]
        assert list(a[a["pkey"] == seed]["recs"]) == want


def test_blocked_scoring_matches_one_block(setup):
    """A vocabulary over the broadcast budget is scored block by block with the same result."""
    model, log, ref, pdf = setup
    tiny = 40 * (model.hidden + 2) * 8  # 40 items per block
    assert len(model.item_ranges(tiny)) > 1
    for job in (sc.target_ranks, sc.cross_entropy_loss, sc.bpr_max_loss):
        one = job(model, log).toPandas().sort_values(["SessionId", "position"]).reset_index(drop=True)
        many = job(model, log, block_bytes=tiny).toPandas().sort_values(["SessionId", "position"])
        many = many.reset_index(drop=True)[one.columns]
        pd.testing.assert_frame_equal(one, many, check_exact=False, rtol=1e-9, check_dtype=False)
    one = sc.next_item_recommendations(model, log, 20).toPandas().sort_values(["SessionId", "rank"])
    many = sc.next_item_recommendations(model, log, 20, block_bytes=tiny).toPandas().sort_values(["SessionId", "rank"])
    assert list(one["item_idx"]) == list(many["item_idx"])
    one = sc.item_to_item(model, 31).toPandas().sort_values(["pkey", "rank"])
    many = sc.item_to_item(model, 31, block_bytes=tiny).toPandas().sort_values(["pkey", "rank"])
    assert list(one["recs"]) == list(many["recs"])


def test_metrics_worked_case(spark):
    ranks = spark.createDataFrame([(1,), (2,), (4,), (25,)], "rank long")
    row = sc.recall_mrr(ranks, [20]).first()
    assert row["recall"] == pytest.approx(0.75)
    assert row["mrr"] == pytest.approx(0.4375)
    assert row["n"] == 4


def test_tie_counts(spark):
    from sessionrec.model import gru
    H = np.array([[1.0]])
    V = np.array([[0.9], [0.5], [0.5], [0.5], [0.1]])
    above, equal = gru.rank_counts(H, np.array([0.5]), V, np.zeros(5))
    assert (above[0] + 1, above[0] + equal[0], above[0] + (equal[0] + 1) / 2) == (2, 4, 3)


def test_loss_worked_cases():
    from sessionrec.model import gru
    H = np.array([[1.0]])
    V = np.array([[2.0], [1.0], [0.0]])
    m, z, st = gru.cross_entropy_partials(H, np.array([2.0]), np.array([1.0]), V, np.zeros(3), np.ones(3), 0.0)
    assert gru.cross_entropy_from_partials(m, z, st)[0] == pytest.approx(0.407606, abs=1e-6)
    m, z, a, q = gru.bpr_max_partials(H, np.array([2.0]), np.array([0]), V, np.zeros(3), 0, 0.0)
    assert gru.bpr_max_from_partials(z, a, q, 1.0)[0] == pytest.approx(0.990698, abs=1e-6)


def test_losses_of_hopeless_targets_and_large_scores():
    """A target far below the negatives has a loss of about the distance, and scores beyond exp() still have one."""
    from sessionrec.model import gru
    H = np.array([[1.0], [0.5]])
    for scale in (40.0, 2000.0):
        V = np.array([[0.0], [scale], [scale]])
        m, z, a, q = gru.bpr_max_partials(H * 40 / scale, np.zeros(2), np.zeros(2, int), V, np.zeros(3), 0, 0.0)
        assert gru.bpr_max_from_partials(z, a, q, 0.0) == pytest.approx([40.0, 20.0], abs=1e-5)
        m, z, st = gru.cross_entropy_partials(H, V[:2, 0], np.ones(2), V, np.zeros(3), np.ones(3), 0.0)
        assert np.log(z) + m == pytest.approx(scale * H[:, 0] + np.log(2), rel=1e-9)


def test_ranks_over_many_items_match_every_score():
    """Copies of the target tie with it and items a hair away do not, in every tile."""
    from sessionrec.model import gru
    draw = np.random.default_rng(3)
    H, V, b = draw.normal(size=(150, 6)), draw.normal(size=(3 * gru.TILE_ITEMS + 5, 6)), draw.normal(size=3 * gru.TILE_ITEMS + 5)
    V[-200:], b[-200:] = V[:200], b[:200]
    b[200:400], V[200:400] = b[:200] + 1e-12, V[:200]
    target = np.arange(150)
    scores = np.array([gru.canonical_scores(np.broadcast_to(h, V.shape), V, b) for h in H])
    wanted = scores[target, target]
    above, equal = gru.rank_counts(H, wanted, V, b)
    assert (above == (scores > wanted[:, None]).sum(axis=1)).all()
    assert (equal == (scores == wanted[:, None]).sum(axis=1)).all() and (equal == 2).all()


def test_save_load_and_refusals(setup, spark, tmp_path):
    model, log, ref, pdf = setup
    path = model.save(str(tmp_path / "model"))
    loaded = SessionModel.load(spark, path)
    a = sc.evaluate(model, log).orderBy("cutoff").collect()
    b = sc.evaluate(loaded, log).orderBy("cutoff").collect()
    assert a == b
    stopped = SessionModel(items=model.items.limit(3), recurrent=model.recurrent, labels={"x": log.selectExpr("raise_error('stopped') AS x")})
    with pytest.raises(Exception, match="stopped"):
        stopped.save(path)
    assert SessionModel.load(spark, path).items.count() == model.items.count()  # the save before it still stands
    version = os.path.join(path, newest_version(spark, path))
    os.rename(os.path.join(version, "weights"), os.path.join(version, "weights_moved"))
    with pytest.raises(ValueError, match="incomplete"):
        SessionModel.load(spark, path)
    broken = SessionModel(items=model.items, recurrent={k: v * np.nan for k, v in model.recurrent.items()})
    with pytest.raises(ValueError, match="NaN"):
        sc.evaluate(broken, log)
    failed = SessionModel(items=model.items, recurrent=model.recurrent, failed=True)
    with pytest.raises(ValueError, match="failed"):
        sc.evaluate(failed, log)


def test_a_small_log_is_scored_by_all_cores(spark):
    items = spark.createDataFrame([(i, str(i), 1, [0.1 * i, 1.0], 0.0) for i in range(5)], ITEMS_SCHEMA)
    log = spark.range(3000).selectExpr("id % 600 as SessionId", "cast(id % 5 as string) as ItemId", "cast(id as double) as Time")
    events = sc.model_events(SessionModel(items, {}), log)
    tasks = events.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("SessionId").alias("sessions")).collect()
    assert len(tasks) > spark.sparkContext.defaultParallelism
    assert sum(len(t["sessions"]) for t in tasks) == 600  # each session lies in one task


def test_best_items_are_exact_where_single_precision_cannot_tell_them_apart():
    rng = np.random.default_rng(4)
    H, V = np.tanh(rng.normal(size=(20, 8))), np.repeat(rng.normal(size=(1000, 8)), 3, axis=0)
    b = np.tile([0.0, 1e-12, 0.0], 1000)
    row, item, score = gru.top_k(H, V, b, 10)
    exact = np.cumsum(H[:, None] * V, axis=2)[:, :, -1] + b
    want = [np.lexsort((np.arange(3000), -s))[:10] for s in exact]
    assert np.array_equal(item.reshape(20, 10), want)
    assert np.array_equal(score, exact[row, item])
    wide, items = gru.with_bias(H, V, b)
    found, _ = gru._top_k_candidates(wide.astype(np.float32), items.astype(np.float32), np.full(20, 1e-5), 10)
    assert 10 * 20 <= len(found) < 40 * 20  # few of the 3,000 are scored again in double precision


@pytest.mark.parametrize("items", [3, 2051])
def test_ranks_count_every_item_above_and_equal(items):
    rng = np.random.default_rng(4)
    H, V, b = rng.normal(size=(70, 5)), rng.normal(size=(items, 5)), rng.normal(size=items)
    V[-1], b[-1] = V[0], b[0]
    target = rng.integers(0, items, 70)
    target[:2] = 0, items - 1
    scores = np.stack([gru.canonical_scores(np.repeat(h[None], items, axis=0), V, b) for h in H])
    own = scores[np.arange(70), target]
    above, equal = gru.rank_counts(H, own, V, b)
    assert (above == (scores > own[:, None]).sum(axis=1)).all() and (equal == (scores == own[:, None]).sum(axis=1)).all()
    assert equal[0] == equal[1] == 2
