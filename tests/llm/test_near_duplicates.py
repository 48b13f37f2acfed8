"""Near-duplicate documents and vectors against brute force, with groups of copies and odd rows."""

import random

import numpy as np
import pytest

from sessionrec.llm.near_documents import Shingler, close_groups, holding_links, link_documents, one_of_each
from sessionrec.llm.near_vectors import close_blocks, grid_blocks, link_vectors, principal_dimensions


def groups(n: int, links) -> list:
    group = list(range(n))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        group[top(a)] = top(b)
    return [top(i) for i in range(n)]


def smallest(ids: list, links) -> list:
    group, least = groups(len(ids), links), {}
    for g, key in zip(group, ids, strict=True):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return [least.get(g) for g in group]


def texts() -> list:
    draw = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    made = [None, "", " \n", "One", "one", "a b", "A  b\n", "a b a b"]
    for group in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([12, 60, 400]))]
        for _ in range(draw.choice([1, 2, 40])):
            copy = list(base)
            for _ in range(int(len(base) * draw.choice([0, 0.02, 0.05, 0.08]))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            made.append(" ".join(copy))
    return made


@pytest.mark.parametrize("width", [2, 5])
def test_documents_match_brute_force(spark, width):
    rows = [(i if i != 20 else None, t, "x") for i, t in enumerate(texts())] + [(30, texts()[30], "x"), (9, "other text", "x")]
    split = [(t or "").lower().split() for _, t, _ in rows]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in split]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest([r[0] for r in rows], links)
    docs = spark.createDataFrame(rows, "doc_id int, text string, node string").selectExpr(
        "*", "1 AS _hash", "2 AS kept_id", "3 AS kept_hash", "4 AS hash", "5 AS row")
    got = link_documents(docs, width).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == sorted(
        (str(r[0]), len(s), str(c)) for r, s, c in zip(rows, sets, want, strict=True))
    left = one_of_each(docs, width)
    assert left.columns == docs.columns
    assert left.count() == len(set(groups(len(rows), links)))


def test_unrelated_texts_stay_whatever_their_ids(spark):
    """Each group keeps one text, also where ids are null or shared by unrelated texts."""
    text = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdefgh"]
    near = [f"{t} more" for t in text]
    rows = [(None, text[0]), (None, text[1]), (None, near[1]), (None, text[2]), (7, text[3]), (7, text[4]), (8, near[4]),
            (7, text[5]), (7, near[5]), (None, near[5]), (7, text[6]), (7, text[6]), (9, text[7]), (None, near[7]), (None, ""), (7, None)]
    left = one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["text"] or "-")[0] for r in left if r["text"] != "") == sorted("abcdefgh-")
    assert len(left) == 10 and {(7, text[4]), (9, text[7]), (None, "")} <= {tuple(r) for r in left}


def test_minhashes_estimate_similarity():
    shingler = Shingler(1)
    a, b = (" ".join(map(str, range(k, k + 1000))) for k in (0, 100))
    x, y = (shingler.minhashes(shingler.shingles(t)) for t in (a, b))
    assert abs((x == y).mean() - 900 / 1100) < 0.12


def test_documents_of_many_bands_meet_once(spark):
    """Texts near a large group share up to 256 bands with it, and are still compared with it in one place."""
    draw = np.random.default_rng(4)
    base = draw.integers(0, 256, 128, dtype=np.uint8)
    rows = [(i, 0 if i < 300 else i, bytearray(base.tobytes())) for i in range(320)]
    far = base.copy()
    far[4:] += 1  # the same first half, and hardly another equal minhash
    rows += [(i, i, bytearray(far.tobytes())) for i in (400,)]
    found = close_groups(spark.createDataFrame(rows, "node long, component long, sketch binary"), 80).collect()
    assert sorted(r["node"] for r in found) == list(range(320))
    assert len({r["group"] for r in found}) == 1


def test_links_join_the_components_of_a_block():
    draw = np.random.default_rng(3)
    for _ in range(40):
        bases = [draw.choice(10_000, 40, replace=False) for _ in range(4)]
        sets = [np.unique(np.append(bases[draw.integers(4)][draw.random(40) > 0.08], draw.integers(0, 10_000, 2))) for _ in range(30)]
        before = np.minimum(np.arange(30), draw.integers(0, 60, 30))
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        similar = [(i, j) for i in range(30) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
        links = holding_links(before, starts, np.concatenate(sets), 80)
        held = [(i, int(c)) for i, c in enumerate(before + 30)]  # a node per component joins its sets
        want = groups(90, held + similar)
        got = groups(90, held + [(int(a) + 30, int(b) + 30) for a, b in links])
        assert len(links) < len(set(before.tolist()))
        assert [want.index(g) for g in want[:30]] == [got.index(g) for g in got[:30]]


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1e300] * 8, [1e-200] * 8, [3.0]]
    for _ in range(12):
        centre = draw.normal(size=8)
        vectors += [(centre + draw.normal(size=8) * 0.12).tolist() for _ in range(draw.integers(1, 30))]
    vectors += [vectors[20]] * 40
    ids = [i if i != 15 else None for i in range(len(vectors))]
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = {i: np.pad(np.array(vectors[i]) / max(map(abs, vectors[i])), (0, 8 - len(vectors[i]))) for i in good}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(i, j) for i in good for j in good if i != j and unit[i] @ unit[j] >= 0.95]
    want = smallest(ids, links)
    frame = spark.createDataFrame(list(zip(ids, vectors, strict=True)), "vec_id int, embedding array<double>")
    got = link_vectors(frame, block_vectors=16).collect()
    count = [sum(a == i for a, _ in links) for i in range(len(ids))]
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == sorted((str(i), n, str(c)) for i, n, c in zip(ids, count, want, strict=True))


def test_pairs_of_blocks_are_not_shuffled(spark):
    draw = np.random.default_rng(6)
    rows = [(i, 1, draw.normal(size=6).tolist()) for i in range(200)]
    nodes = spark.createDataFrame(rows, "key1 long, weight long, vector array<float>")
    blocks = grid_blocks(nodes, principal_dimensions(nodes.select("vector"), 6), 0.3, 20).localCheckpoint()
    pairs = close_blocks(blocks, 6, 3.0)  # no two unit vectors are further apart, so every pair of blocks is close
    assert pairs.count() == blocks.count() * (blocks.count() + 1) // 2 > 50
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_empty_tables(spark):
    assert link_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0
