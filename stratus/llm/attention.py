"""A small causal self-attention model in numpy: one head over a window of token classes.

The logits of the next class are a given base, its log frequency after the last token, plus what
attention reads from the window. Only the attention part has trained weights. Inside, logits and
``base`` are logarithms to base 2, as numpy raises 2 to a power in less than half the time that e takes.
"""

from __future__ import annotations

import numpy as np

CLASSES = 128
WINDOW = 64
STRIDE = 32
WIDTH = 16
TOGETHER = 16  # windows worked on at once; their logits stay in the processor's cache
NEAR = 256  # rows of a long product that are multiplied at once

_SHAPES = {"embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
N_WEIGHTS = sum(a * b for a, b in _SHAPES.values())
_EARLIER = np.tri(WINDOW, dtype=np.float32)  # applied to powers of 2: numpy is slow at those that are too small for a float
_ONES = np.ones(CLASSES, np.float32)
_LOG2_E = np.float32(np.log2(np.e))
_SCALE = np.float32(WIDTH**-0.5)


def first_weights() -> np.ndarray:
    """Seeded start; the output layer is zero, so an untrained model is the base alone."""
    flat = np.random.default_rng(3).normal(scale=0.3, size=N_WEIGHTS).astype(np.float32)
    flat[-WIDTH * CLASSES :] = 0
    return flat


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([a * b for a, b in _SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), np.split(flat, ends))}


def windows_of(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a sequence of classes, and from which place each one scores.

    The last window is padded at its end, where causal attention can't see it.
    """
    n = len(classes)
    count = 1 + max(0, -(-(n - WINDOW) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, classes.dtype)
    padded[:n] = classes
    starts = np.arange(count) * STRIDE
    return padded[starts[:, None] + np.arange(WINDOW)], np.where(starts > 0, WINDOW - STRIDE, 0)


def _capped(values: np.ndarray) -> np.ndarray:
    """At most 86, so that powers of 2 stay finite. Values are rarely above, and looking is faster than capping them all."""
    return np.minimum(values, 86, out=values) if values.max() > 86 else values


def _turned(values: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed, laid out anew: products of many small matrices are then several times faster."""
    return np.ascontiguousarray(values.transpose(0, 2, 1))


def _crossed(narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """``narrow.T @ wide``, added up over stretches of rows that stay in the processor's nearest cache."""
    return sum(narrow[at : at + NEAR].T @ wide[at : at + NEAR] for at in range(0, len(narrow), NEAR))


def _added_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class; rows of a class are brought together first."""
    counts = np.bincount(classes, minlength=CLASSES)
    found = np.flatnonzero(counts)
    added = np.zeros((CLASSES, rows.shape[1]), np.float32)
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    added[found] = np.add.reduceat(rows.take(order, 0), (np.cumsum(counts) - counts)[found], 0)
    return added


def placed(weights: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Queries, keys and values of every class, each with what every place adds to them.

    Values end with a one, so that reading them adds up the attention too.
    """
    values = np.ones((CLASSES, WIDTH + 1), np.float32), np.zeros((WINDOW, WIDTH + 1), np.float32)
    for table, rows in zip(values, (weights["embed"], weights["place"])):
        table[:, :WIDTH] = rows @ weights["v"]
    sharp = weights["q"] * (_SCALE * _LOG2_E)
    return [*((weights["embed"] @ matrix, weights["place"] @ matrix) for matrix in (sharp, weights["k"])), values]


def _looked_up(table: tuple[np.ndarray, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """Rows of a table of :func:`placed` for the last places of the windows."""
    rows = table[0].take(seen, 0)
    rows += table[1][WINDOW - seen.shape[1] :]
    return rows


def _attend(queries: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the last places of the windows read, the sums of their attention, and the attention before division."""
    attention = queries @ _turned(keys)
    np.exp2(_capped(attention), out=attention)
    attention *= _EARLIER[WINDOW - queries.shape[1] :]
    read = attention @ values
    total = read[..., WIDTH:]
    return read[..., :WIDTH] / total, total, attention


def log_chances(
    weights: dict[str, np.ndarray], base: np.ndarray, seen: np.ndarray, following: np.ndarray, first: int = 0,
    tables: list[tuple[np.ndarray, np.ndarray]] | None = None,
) -> np.ndarray:
    """Log probability of the ``following`` class after each place of the windows from ``first`` on.

    ``tables`` are those of :func:`placed`, if there are more windows to come.
    """
    queries, keys, values = tables or placed(weights)
    read, _, _ = _attend(_looked_up(queries, seen[:, first:]), _looked_up(keys, seen), _looked_up(values, seen))
    logits = read.reshape(-1, WIDTH) @ (weights["out"] * _LOG2_E)
    logits += base.reshape(-1, CLASSES)
    _capped(logits)
    chosen = logits.ravel().take(np.arange(0, logits.size, CLASSES) + following.ravel())
    return ((chosen - np.log2(np.exp2(logits, out=logits) @ _ONES)) / _LOG2_E).reshape(following.shape)


def gradient(weights: dict[str, np.ndarray], base: np.ndarray, seen: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Gradient of the summed log loss, flat like the weights; places followed by -1 have no loss."""
    slopes = np.empty((*seen.shape, 3 * WIDTH), np.float32)
    d_out = _learn(weights, placed(weights), base, seen, following, slopes)
    return _gathered(weights, seen, slopes, d_out)


def _learn(
    weights: dict[str, np.ndarray], tables: list[tuple[np.ndarray, np.ndarray]], base: np.ndarray, seen: np.ndarray,
    following: np.ndarray, slopes: np.ndarray,
) -> np.ndarray:
    """Fill ``slopes`` with those of every place's query, key and value; return the gradient of the output layer."""
    q, k, v = (_looked_up(table, seen) for table in tables)
    read, total, attention = _attend(q, k, v)
    flat_read, following = read.reshape(-1, WIDTH), following.ravel()
    error = flat_read @ (weights["out"] * _LOG2_E)
    error += base.reshape(-1, CLASSES)
    np.exp2(_capped(error), out=error)
    # Errors stay multiplied by the sum of their row; the narrow arrays beside them are divided by it instead.
    sums = error @ _ONES
    known = np.flatnonzero(following >= 0)
    error.ravel()[known * CLASSES + following[known]] -= sums[known]
    share = ((following >= 0) / sums).astype(np.float32)[:, None]
    d_out = _crossed(flat_read * share, error)
    d_read = error @ np.ascontiguousarray(weights["out"].T)
    d_read *= share / total.reshape(-1, 1)
    # What a place read, times its slope, is the mean slope of its attention.
    centred = np.empty((*seen.shape, WIDTH + 1), np.float32)
    centred[..., :WIDTH] = d_read = d_read.reshape(read.shape)
    centred[..., WIDTH] = -np.einsum("nij,nij->ni", d_read, read)
    d_scores = centred @ _turned(v)
    d_scores *= attention
    np.matmul(d_scores, k, out=slopes[..., :WIDTH])
    np.matmul(d_scores.transpose(0, 2, 1), q, out=slopes[..., WIDTH : 2 * WIDTH])
    np.matmul(attention.transpose(0, 2, 1), d_read, out=slopes[..., 2 * WIDTH :])
    return d_out


def _gathered(weights: dict[str, np.ndarray], seen: np.ndarray, slopes: np.ndarray, d_out: np.ndarray) -> np.ndarray:
    """The whole gradient, from slopes added up by class and by place: what enters a place is its class's row plus its own."""
    added = np.concatenate([_added_by_class(seen.ravel(), slopes.reshape(-1, 3 * WIDTH)), slopes.sum(0)])
    added *= np.repeat(np.array([_SCALE, 1 / _LOG2_E, 1], np.float32), WIDTH)
    d_rows = added @ np.concatenate([weights[name].T for name in "qkv"])
    d_matrices = np.split(np.concatenate([weights["embed"], weights["place"]]).T @ added, 3, 1)
    return np.concatenate([part.ravel() for part in (d_rows, *d_matrices, d_out)])


class Trainer:
    """Adam on batches of windows."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.steps = weights.copy(), rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, base: np.ndarray, kinds: np.ndarray, classes: np.ndarray, following: np.ndarray) -> None:
        """Learn from windows of ``kinds``, whose rows in ``base`` and ``classes`` say what is known of them."""
        weights, seen = unpack(self.weights), classes.take(kinds)
        tables, slopes, d_out = placed(weights), np.empty((*kinds.shape, 3 * WIDTH), np.float32), 0
        for k in range(0, len(kinds), TOGETHER):
            part = slice(k, k + TOGETHER)
            d_out += _learn(weights, tables, base.take(kinds[part], 0), seen[part], following[part], slopes[part])
        slope = _gathered(weights, seen, slopes, d_out) / np.float32((following >= 0).sum())
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        self.weights -= np.float32(self.rate) * mean / (np.sqrt(square) + np.float32(1e-8))
