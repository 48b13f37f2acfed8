"""NumPy kernels of the recurrent next-item model, run inside Spark tasks.

These are small per-batch helpers: Spark partitions, orders and shuffles the
data; a task hands Arrow batches of ordered events to these functions.

Model (a GRU layer over the vector x of the item seen, then any number of further layers, each over the last one's h'):

    r  = sigmoid(x W_ir + b_ir + h W_hr + b_hr)
    z  = sigmoid(x W_iz + b_iz + h W_hz + b_hz)
    n  = tanh(x W_in + b_in + r * (h W_hn + b_hn))
    h' = (1 - z) * n + z * h
    score(item j) = h' . V[j] + bias[j]

x is the item's output vector or a second learned vector.  Without either, the
item has learned gate inputs g of its own, and the first layer is

    r  = sigmoid(g_r + b_ir + h W_hr)
    z  = sigmoid(g_z + b_iz + h W_hz)
    n  = tanh(g_n + b_in + (r * h) W_hn)
    h' = (1 - z) * h + z * n

Scores are compared in float64.  The fast path multiplies with BLAS; any
decision within a hair of a tie is re-decided with the canonical score, a
sequential sum over the vector positions, so equal items always tie exactly
and the target's score is computed the same way as every other score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Names of the recurrent weights: input-to-gate, state-to-gate, and the biases.
INPUT_MATRICES = ("W_ir", "W_iz", "W_in")
STATE_MATRICES = ("W_hr", "W_hz", "W_hn")
BIASES = ("b_ir", "b_iz", "b_in", "b_hr", "b_hz", "b_hn")

# Added inside the logarithm of both losses.
LOSS_EPSILON = 1e-24

# Scores (examples x items) that a task holds at once: 32 MB in float64.
TILE_SCORES = 2 ** 22
# Scores within +-PLAIN_SCORES go through exp() and sums of it as they are.
PLAIN_SCORES = 300.0
# Where scores are only counted or summed: the examples and items of a tile that fits the processor's cache.
TILE_EXAMPLES = 64
TILE_ITEMS = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class Recurrent:
    """The recurrent weights of one layer, gates stacked as [r | z | n].

    A layer fed with gate inputs has no ``Wi`` and no ``bh``.
    """

    Wi: np.ndarray | None  # (embedding, 3H)
    Wh: np.ndarray  # (H, 3H)
    bi: np.ndarray  # (3H,)
    bh: np.ndarray | None  # (3H,)

    @property
    def hidden(self) -> int:
        return self.Wh.shape[0]

    @staticmethod
    def from_named(named: dict[str, np.ndarray], layer: int = 0) -> "Recurrent":
        """From matrices named W_ir ... b_hn, with _2 and so on behind for further layers; rows are input (or state) positions."""
        end = f"_{layer + 1}" if layer else ""

        def gates(names: tuple[str, ...]) -> np.ndarray | None:
            found = [np.atleast_2d(np.asarray(named[n + end], dtype=np.float64)) for n in names if n + end in named]
            return np.concatenate(found, axis=1) if len(found) == 3 else None

        Wi, Wh, bi, bh = (gates(names) for names in (INPUT_MATRICES, STATE_MATRICES, BIASES[:3], BIASES[3:]))
        if Wh is None or bi is None or (Wi is None) != (bh is None) or (layer and Wi is None):
            raise ValueError(f"the recurrent weights of layer {layer + 1} are not complete")
        return Recurrent(Wi, Wh, bi[0], None if bh is None else bh[0])

    def to_named(self, layer: int = 0) -> dict[str, np.ndarray]:
        end, parts = f"_{layer + 1}" if layer else "", {STATE_MATRICES: self.Wh, BIASES[:3]: self.bi}
        if self.Wi is not None:
            parts |= {INPUT_MATRICES: self.Wi, BIASES[3:]: self.bh}
        return {name + end: gate for names, matrix in parts.items()
                for name, gate in zip(names, np.split(np.atleast_2d(matrix), 3, axis=1), strict=True)}


def layers_from_named(named: dict[str, np.ndarray]) -> list[Recurrent]:
    """All layers, the first first."""
    count = 1
    while f"W_hr_{count + 1}" in named:
        count += 1
    return [Recurrent.from_named(named, layer) for layer in range(count)]


def gru_step(X: np.ndarray, H: np.ndarray, w: Recurrent) -> np.ndarray:
    """One step for a batch of sessions: inputs X (n, E), states H (n, H)."""
    hd = w.hidden
    if w.Wi is None:
        g = X + w.bi
        r, z = np.split(sigmoid(g[:, :2 * hd] + H @ w.Wh[:, :2 * hd]), 2, axis=1)
        return (1.0 - z) * H + z * np.tanh(g[:, 2 * hd:] + (r * H) @ w.Wh[:, 2 * hd:])
    gi = X @ w.Wi + w.bi
    gh = H @ w.Wh + w.bh
    r = sigmoid(gi[:, :hd] + gh[:, :hd])
    z = sigmoid(gi[:, hd:2 * hd] + gh[:, hd:2 * hd])
    n = np.tanh(gi[:, 2 * hd:] + r * gh[:, 2 * hd:])
    return (1.0 - z) * n + z * H


def stack_step(X: np.ndarray, H: np.ndarray, layers: list[Recurrent]) -> np.ndarray:
    """One step through all layers; ``H`` has their states side by side, the last layer's at the end."""
    out, at = [], 0
    for w in layers:
        X = gru_step(X, H[:, at:at + w.hidden], w)
        out.append(X)
        at += w.hidden
    return out[0] if len(out) == 1 else np.concatenate(out, axis=1)


class SessionScan:
    """States after every event of session-ordered rows, carried across batches.

    Rows must arrive grouped by session and in event order.  Within a batch the
    recurrence is vectorised across sessions: step k advances every session that
    has a k-th row in the batch.  The states of all layers stand side by side.
    """

    def __init__(self, layers: list[Recurrent]):
        self.layers = layers
        self.width = sum(w.hidden for w in layers)
        self.carry_session = None
        self.carry_state = None

    def states(self, sessions: np.ndarray, X: np.ndarray) -> np.ndarray:
        n = len(sessions)
        out = np.empty((n, self.width))
        if n == 0:
            return out
        new_run = np.empty(n, dtype=bool)
        new_run[0] = True
        new_run[1:] = sessions[1:] != sessions[:-1]
        starts = np.flatnonzero(new_run)
        lengths = np.diff(np.append(starts, n))
        H = np.zeros((len(starts), self.width))
        if self.carry_session is not None and sessions[0] == self.carry_session:
            H[0] = self.carry_state
        order = np.argsort(-lengths, kind="stable")  # longest runs first, so active runs are a prefix
        starts_o, lengths_o = starts[order], lengths[order]
        H_o = H[order]
        for k in range(int(lengths_o[0])):
            active = int(np.searchsorted(-lengths_o, -k, side="left"))  # runs with length > k
            rows = starts_o[:active] + k
            H_o[:active] = stack_step(X[rows], H_o[:active], self.layers)
            out[rows] = H_o[:active]
        self.carry_session = sessions[-1]
        self.carry_state = out[-1].copy()
        return out


def canonical_scores(H: np.ndarray, V: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-paired scores: bias plus a left-to-right sum of h_k * v_k in float64."""
    if H.shape[0] == 0:
        return np.zeros(0)
    return np.cumsum(H * V, axis=1)[:, -1] + b


def _tolerance(H: np.ndarray, V: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A bound far above the BLAS rounding error of each row's scores."""
    vmax = np.abs(V).max() if V.size else 0.0
    bmax = np.abs(b).max() if b.size else 0.0
    return 1e-9 * (1.0 + np.abs(H).sum(axis=1) * vmax + bmax)


def check_finite(S: np.ndarray) -> None:
    if np.isnan(S).any():
        raise ValueError("a score is NaN; the model is broken")


def row_tiles(examples: int, items: int) -> list[slice]:
    """Slices of the examples whose scores of all ``items`` stay within ``TILE_SCORES``, one example at least."""
    step = max(1, TILE_SCORES // max(1, items))
    return [slice(at, at + step) for at in range(0, max(1, examples), step)]


def with_bias(H: np.ndarray, V: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """H and V widened by a column, so that their product holds the bias."""
    return np.column_stack([H, np.ones(len(H))]), np.column_stack([V, b])


def score_tiles(H: np.ndarray, V: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray]]:
    """(examples, first item, scores) of all examples and items, a small tile at a time; the next tile overwrites the last."""
    space = np.empty(TILE_EXAMPLES * TILE_ITEMS, H.dtype)
    for row in range(0, len(H), TILE_EXAMPLES):
        rows = slice(row, min(row + TILE_EXAMPLES, len(H)))
        for first in range(0, len(V), TILE_ITEMS):
            items = V[first:first + TILE_ITEMS]
            shape = rows.stop - row, len(items)
            yield rows, first, np.matmul(H[rows], items.T, out=space[:shape[0] * shape[1]].reshape(shape))


def rank_counts(H: np.ndarray, target_scores: np.ndarray, V: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: items scoring strictly above the target score, and items scoring equal to it.

    Scores are multiplied in float32; those that its rounding could put on the
    wrong side of the target's are decided by the canonical score.
    """
    above, equal = np.zeros(len(H), np.int64), np.zeros(len(H), np.int64)
    if not len(H) or not len(V):
        return above, equal
    H1, V1 = with_bias(H, V, b)
    size = np.linalg.norm(H1, axis=1) * np.linalg.norm(V1, axis=1).max()  # no score is larger
    check_finite(size)
    single = size.max() < 1e30
    tol = (H1.shape[1] + 8) * 2.0 ** -23 * size + 1e-30 if single else _tolerance(H, V, b)
    kind = np.float32 if single else np.float64
    low, high = ((target_scores + by)[:, None].astype(kind) for by in (-tol, tol))
    near: list[tuple[np.ndarray, np.ndarray]] = []
    for rows, first, S in score_tiles(H1.astype(kind), V1.astype(kind)):
        if not single:
            check_finite(S)
        over, close = S > high[rows], S >= low[rows]
        above[rows] += np.bitwise_count(np.packbits(over, axis=1)).sum(axis=1, dtype=np.int64)
        row, item = np.divmod(np.flatnonzero(over != close), S.shape[1])
        near.append((row + rows.start, item + first))
        if first + TILE_ITEMS >= len(V):
            row, item = (np.concatenate(part) for part in zip(*near))
            near.clear()
            exact, ts = canonical_scores(H[row], V[item], b[item]), target_scores[row]
            np.add.at(above, row[exact > ts], 1)
            np.add.at(equal, row[exact == ts], 1)
    return above, equal


def top_k(H: np.ndarray, V: np.ndarray, b: np.ndarray, k: int, offset: int = 0):
    """The k best items of each row by (score descending, item index ascending).

    Returns (row, item index + offset, score) arrays, rows in order, best first.
    """
    kk = min(k, len(V))
    if kk == 0 or len(H) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    H1, V1 = with_bias(H, V, b)
    size = np.linalg.norm(H1, axis=1) * np.linalg.norm(V1, axis=1).max()  # no score is larger
    check_finite(size)
    single = (H1.astype(np.float32), V1.astype(np.float32)) if size.max() < 1e30 else None
    tol = (H1.shape[1] + 8) * 2.0 ** -23 * size + 1e-30
    parts = []
    for tile in row_tiles(len(H), len(V)):
        found = None if single is None else _top_k_candidates(single[0][tile], single[1], tol[tile], kk)
        row, item, score = _top_k_tile(H[tile], V, b, kk) if found is None else _best(H[tile], V, b, kk, *found)
        parts.append((row + tile.start, item + offset, score))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _top_k_candidates(H: np.ndarray, V: np.ndarray, tol: np.ndarray, kk: int) -> tuple[np.ndarray, np.ndarray] | None:
    """(row, item) of all that can be among the ``kk`` best by float32 scores, which are off by ``tol`` at most; none if that leaves too many.

    The kk-th best of the maxima of groups of items is no higher than the kk-th best score.
    """
    S = H @ V.T
    height = max(1, min(32, len(V) // (2 * kk)))
    groups = len(V) // height
    best = S[:, :height * groups].reshape(len(S), height, groups).max(axis=1)
    least = np.partition(best, groups - kk, axis=1)[:, groups - kk]
    close = S >= (least - 3 * tol)[:, None].astype(np.float32)
    if np.count_nonzero(close) > 16 * kk * len(S):
        return None
    return np.divmod(np.flatnonzero(close), len(V))


def _top_k_tile(H: np.ndarray, V: np.ndarray, b: np.ndarray, kk: int):
    n_items = len(V)
    S = H @ V.T + b
    check_finite(S)
    kth = np.partition(S, n_items - kk, axis=1)[:, n_items - kk]
    tol = _tolerance(H, V, b)
    return _best(H, V, b, kk, *np.nonzero(S >= (kth - tol)[:, None]))


def _best(H: np.ndarray, V: np.ndarray, b: np.ndarray, kk: int, cand_r: np.ndarray, cand_c: np.ndarray):
    """The ``kk`` best candidates of each row by their canonical scores."""
    exact = canonical_scores(H[cand_r], V[cand_c], b[cand_c])
    order = np.lexsort((cand_c, -exact, cand_r))
    cand_r, cand_c, exact = cand_r[order], cand_c[order], exact[order]
    first = np.searchsorted(cand_r, cand_r, side="left")
    keep = (np.arange(len(cand_r)) - first) < kk
    return cand_r[keep], cand_c[keep], exact[keep]


def references(H: np.ndarray, V: np.ndarray, target_scores: np.ndarray) -> np.ndarray | None:
    """The least references of a softmax for each row, or none where all scores are small enough without."""
    if not len(H) or not len(V):
        return np.full(len(H), -np.inf)
    size = np.linalg.norm(H, axis=1).max() * np.linalg.norm(V, axis=1).max()  # no score is larger
    check_finite(size)
    return None if max(size, np.abs(target_scores).max()) < PLAIN_SCORES else np.full(len(H), -np.inf)


def softmax_exp(S: np.ndarray, m: np.ndarray | None, rows: slice, *sums: np.ndarray) -> np.ndarray:
    """exp(S - m) in the place of S, after ``m`` and the ``sums`` so far were brought up to the row maxima of S."""
    if m is not None:
        check_finite(S)
        top = np.maximum(m[rows], S.max(axis=1))
        base = np.where(np.isfinite(top), top, 0.0)
        for total in sums:
            total[rows] *= np.exp(m[rows] - base)
        m[rows] = top
        S -= base[:, None]
    return np.exp(S, out=S)


def settled(m: np.ndarray | None, rows: int) -> np.ndarray:
    """The references of ``softmax_exp``, zero where there are none."""
    return np.zeros(rows) if m is None else np.where(np.isfinite(m), m, 0.0)


def elu(S: np.ndarray, alpha: float) -> np.ndarray:
    return np.where(S > 0, S, alpha * np.expm1(np.minimum(S, 0.0)))


def cross_entropy_partials(H, target_scores, target_support, V, b, support, logq):
    """Per row: a reference m and the sum of exp(s - m) of the popularity-corrected scores, and the target's corrected score."""
    if logq > 0:
        b = b - logq * np.log(support)
        target_scores = target_scores - logq * np.log(target_support)
    H, V = with_bias(H, V, b)
    m, z = references(H, V, target_scores), np.zeros(len(H))
    for rows, _, S in score_tiles(H, V):
        z[rows] += softmax_exp(S, m, rows, z).sum(axis=1)
    return settled(m, len(H)), z, target_scores


def bpr_max_partials(H, target_scores, target_idx, V, b, offset, elu_param):
    """Per row, over the negatives (every item but the target) of this block: a reference m,
    Z = sum exp(s - m), A = sum exp(s - m) sigmoid(s_t - s), Q = sum exp(s - m) s^2.
    """
    st = elu(target_scores, elu_param) if elu_param > 0 else target_scores
    H, V = with_bias(H, V, b)
    m, z, a, q = references(H, V, target_scores), np.zeros(len(H)), np.zeros(len(H)), np.zeros(len(H))
    for rows, first, S in score_tiles(H, V):
        if elu_param > 0:
            S = elu(S, elu_param)
        column = target_idx[rows] - offset - first
        own = np.flatnonzero((column >= 0) & (column < S.shape[1]))
        own = own, column[own]
        work = S * S
        work[own], S[own] = 0.0, -np.inf
        e = softmax_exp(S, m, rows, z, a, q)
        z[rows] += e.sum(axis=1)
        q[rows] += np.einsum("ij,ij->i", e, work)
        # sigmoid(s_t - s) is 1 / (1 + exp(s - m) exp(m - s_t)); beyond exp(700) it is zero in effect.
        m_now = 0.0 if m is None else settled(m[rows], len(S))
        np.multiply(e, np.exp(np.minimum(m_now - st[rows], 700.0))[:, None], out=work)
        work += 1.0
        a[rows] += np.divide(e, work, out=work).sum(axis=1)
    return settled(m, len(H)), z, a, q


def cross_entropy_from_partials(m, z, st):
    return -np.log(np.exp(st - m) / z + LOSS_EPSILON)


def bpr_max_from_partials(z, a, q, bpreg):
    return -np.log(a / z + LOSS_EPSILON) + bpreg * q / z
