"""A small causal self-attention model in numpy that predicts the class of the next subword."""

from __future__ import annotations

import math

import numpy as np

WINDOW = 32   # subwords that a prediction can see, at most
STEP = 24     # how far windows are apart; later windows score only what the one before didn't
SIZE = 16     # of embeddings, queries, keys and values
HIDDEN = 32
STEPS = 600
BATCH = 128
AT_ONCE = 32  # windows whose numbers fit a core's cache


def windows(ids: np.ndarray, start: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and weights of the windows, ``step`` apart, of a text that ends with its last id.

    Each id is the target of weight one exactly once, seen from at least WINDOW - step ids before
    it where the text has them. ``start`` stands before the first id and fills the last window.
    """
    count = 1 + max(0, -(-(len(ids) - WINDOW) // step))
    padded = np.full((count - 1) * step + WINDOW + 1, start, np.int64)
    padded[1:len(ids) + 1] = ids
    weights = np.ones((count, WINDOW), bool)
    weights[-1, len(ids) - (count - 1) * step:] = False
    weights[1:, :WINDOW - step] = False
    runs = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    return runs[:-1:step], runs[1::step], weights


class CausalAttention:
    """One masked attention layer and one hidden layer over subword embeddings."""

    def __init__(self, vocabulary: int, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"place": 0.1 * make(WINDOW, SIZE), "query": make(SIZE, SIZE), "key": make(SIZE, SIZE), "value": make(SIZE, SIZE),
                  "seen": make(SIZE, HIDDEN), "now": make(SIZE, HIDDEN), "out": make(HIDDEN, classes), "bias": np.zeros(classes, np.float32)}
        self.embed = (0.3 * rng.standard_normal((vocabulary, SIZE))).astype(np.float32)

    def forward(self, inputs: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
        """Logits of each class after each input from place ``first`` on, and what the gradient needs."""
        p = self.p
        x = np.take(self.embed, inputs, 0) + p["place"]
        now = np.ascontiguousarray(x[:, first:])
        q, k, v = now @ (p["query"] / SIZE ** 0.5), x @ p["key"], x @ p["value"]
        a = _levelled(q @ k.transpose(0, 2, 1), _SEEN[first:])
        np.exp(a, out=a)
        a *= _SEEN[first:]
        total = _row_sums(a)
        z = a @ v
        z /= total
        h = z @ p["seen"]
        h += now @ p["now"]
        np.maximum(h, 0, out=h)
        logits = h @ p["out"]
        flat = logits.reshape(len(logits), -1)
        flat += np.tile(p["bias"], WINDOW - first)
        return logits, x, q, k, v, a, total, z, h

    def log_probability(self, inputs: np.ndarray, classes: np.ndarray, first: int = 0) -> np.ndarray:
        """Natural log-probability of the given class after each input from place ``first`` on."""
        logits, classes = _levelled(self.forward(inputs, first)[0]), classes[:, first:]
        chosen = logits.ravel()[_cells(classes, logits.shape[-1])]
        return (chosen - np.log(_row_sums(np.exp(logits, out=logits))).ravel()).reshape(classes.shape)

    def rows(self) -> np.ndarray:
        """All weights in rows of SIZE numbers: the embedding of each subword, then the layers."""
        flat = np.concatenate([v.ravel() for v in self.p.values()])
        return np.concatenate([self.embed, np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)])

    def set_rows(self, rows: np.ndarray) -> None:
        self.embed, flat = rows[:len(self.embed)].copy(), rows[len(self.embed):].ravel()
        for name, v in self.p.items():
            self.p[name], flat = flat[:v.size].reshape(v.shape).copy(), flat[v.size:]

    def train(self, inputs: np.ndarray, classes: np.ndarray, weights: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam over random batches of windows."""
        rng, adam = np.random.default_rng(seed), Adam(self)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(inputs), BATCH)
            adam.step(inputs[pick], classes[pick], weights[pick], 0.01 * min(1, 2 * (1 - step / (steps + 1))))

    def gradient(self, inputs: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over the weighted targets; for ``embed``, the subwords met and their slopes."""
        shares = weights / max(1, weights.sum())
        parts = [slice(k, k + AT_ONCE) for k in range(0, len(inputs), AT_ONCE)]
        slopes, moved = zip(*(self._slopes(inputs[part], classes[part], shares[part]) for part in parts))
        total = {name: sum(slope[name] for slope in slopes) for name in self.p}
        met = np.flatnonzero(np.bincount(inputs.ravel(), minlength=len(self.embed)))
        turn = np.empty(len(self.embed), np.int64)
        turn[met] = np.arange(len(met))
        place, flat = turn[inputs.ravel()], np.concatenate(moved).reshape(-1, SIZE)
        embed = np.stack([np.bincount(place, flat[:, k], len(met)) for k in range(SIZE)], 1).astype(np.float32)
        return total | {"embed": (met, embed)}

    def _slopes(self, inputs: np.ndarray, classes: np.ndarray, shares: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the layers, and of the embedding at each place."""
        p = self.p
        logits, x, q, k, v, a, total, z, h = self.forward(inputs)
        d, shares = np.exp(_levelled(logits), out=logits), shares.astype(logits.dtype)
        d *= shares[..., None] / _row_sums(d)
        d.ravel()[_cells(classes, d.shape[-1])] -= shares.ravel()
        dh = d @ p["out"].T.copy()
        dh *= h > 0
        dz = dh @ p["seen"].T.copy()
        dz /= total
        ds = dz @ v.transpose(0, 2, 1)
        ds -= _row_sums(dz * z)
        ds *= a
        dx = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dz, dh], 2)
        layers = np.concatenate([p["query"] / SIZE ** 0.5, p["key"], p["value"], p["now"]], 1)
        query, key, value, now = np.split(_over_places(x, dx), [SIZE, 2 * SIZE, 3 * SIZE], 1)
        dx = dx @ layers.T.copy()
        return {"place": dx.sum(0), "query": query / SIZE ** 0.5, "key": key, "value": value, "seen": _over_places(z, dh),
                "now": now, "out": _over_places(h, d), "bias": d.sum(0).sum(0)}, dx


class Adam:
    """Adam steps on a model; embeddings move only when their subword is met."""

    def __init__(self, model: CausalAttention):
        self.model, self.steps = model, 0
        self.first = {n: np.zeros_like(v) for n, v in [*model.p.items(), ("embed", model.embed)]}
        self.second = {n: np.zeros_like(v) for n, v in self.first.items()}

    def step(self, inputs: np.ndarray, classes: np.ndarray, weights: np.ndarray, rate: float) -> None:
        self.steps += 1
        for name, slope in self.model.gradient(inputs, classes, weights).items():
            at, slope = slope if name == "embed" else (slice(None), slope)
            first = self.first[name][at] * 0.9 + 0.1 * slope
            second = self.second[name][at] * 0.99 + 0.01 * slope ** 2
            self.first[name][at], self.second[name][at] = first, second
            change = rate * first / (1 - 0.9 ** self.steps) / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)
            (self.model.embed if name == "embed" else self.model.p[name])[at] -= change


_SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))  # by each place: itself and those before it


def _levelled(logits: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Take each row's greatest number that is ``seen`` from it, in place, if exponentials could overflow or vanish."""
    if max(logits.max(), -logits.min()) > 40:
        if seen is not None:
            np.copyto(logits, -np.inf, where=seen == 0)
        logits -= logits.max(-1, keepdims=True)
    return logits


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones((rows.shape[-1], 1), rows.dtype)


def _cells(classes: np.ndarray, count: int) -> np.ndarray:
    """Where the numbers of the given classes stand among those of all ``count`` classes at each place."""
    return np.arange(classes.size) * count + classes.ravel()


def _over_places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of each column of ``left`` with each of ``right``, summed over all places of all windows."""
    groups = len(left) // math.gcd(len(left), 8)  # of eight windows where possible, which is fastest
    left, right = left.reshape(groups, -1, left.shape[-1]), right.reshape(groups, -1, right.shape[-1])
    return (left.transpose(0, 2, 1) @ right).sum(0)
