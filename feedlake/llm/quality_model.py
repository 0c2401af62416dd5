"""Quality classifier: gradient-boosted trees over histograms of document statistics.

Trees are grown on a bounded sample of labelled rows and flattened into
arrays, so that tasks score whole batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import store
from feedlake.llm.words import gram_hashes, text_pieces, word_hashes, word_spans

#: Most labelled rows that the trees are grown on, those of the least hashes.
TRAIN_ROWS = 20_000
TREES, DEPTH, RATE, BINS, LEAST_ROWS, SHRINK = 60, 4, 0.15, 64, 10, 1.0
_BYTE_CLASSES = {
    "capitals": range(65, 91), "digits": range(48, 58), "ends": b".,;:?'\"", "exclamations": b"!", "bars": b"|",
    "symbols": b"#*$%&<>=@~^_{}[]\\", "lines": b"\n", "beyond_ascii": range(128, 256),
}
FEATURES = ("log_bytes", "log_words", "word_bytes", *_BYTE_CLASSES, "distinct_words", "doubled_words", "repeated_grams")


def text_features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES for every text: lengths, and shares of byte classes, distinct words and repeats."""
    out = np.zeros((len(column), len(FEATURES)))
    for first, last, raw, at in text_pieces(column):
        starts, ends, word_at = word_spans(raw, at)
        words, size = word_hashes(raw, starts, ends), np.diff(at)
        n, f = np.diff(word_at), out[first:last]
        f[:, 0], f[:, 1] = np.log1p(size), np.log1p(n)
        f[:, 2] = np.add.reduceat(np.append(ends - starts, 0), word_at[:-1]) * (n > 0) / np.maximum(n, 1)
        for k, some in enumerate(_BYTE_CLASSES.values(), 3):
            one = np.zeros(256, np.uint8)
            one[list(some)] = 1
            sums = np.concatenate([[0], np.cumsum(one[raw], dtype=np.int64)])
            f[:, k] = np.diff(sums[at]) / np.maximum(size, 1)
        grams = gram_hashes(words, 5)
        for row, (a, b) in enumerate(zip(word_at[:-1].tolist(), word_at[1:].tolist())):
            if b - a > 1:
                own = np.sort(words[a:b])
                f[row, -3] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a)
                f[row, -2] = np.count_nonzero(words[a + 1 : b] == words[a : b - 1]) / (b - a)
            if b - a > 5:
                own = np.sort(grams[a : b - 4])
                f[row, -1] = np.count_nonzero(own[1:] == own[:-1]) / (b - a - 4)
    return out


class Trees(NamedTuple):
    """Nodes of all trees end to end; a leaf is its own child on both sides."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float


def grow_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss of y (0 or 1); with no rows, or one class, every score is the share of ones."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots = []
    if len(set(y.tolist())) == 2:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        cell = binned + np.arange(x.shape[1]) * BINS
        margin = np.full(len(y), base)

        def grow(rows: np.ndarray, depth: int) -> int:
            me = len(nodes)
            g, h = gradient[rows].sum(), hessian[rows].sum()
            value = -RATE * g / (h + SHRINK)
            nodes.append([0, np.inf, me, me, value])
            if depth < DEPTH and len(rows) >= 2 * LEAST_ROWS:
                flat, n = cell[rows].ravel(), x.shape[1]
                sums = [np.bincount(flat, np.repeat(w[rows], n), BINS * n).reshape(n, BINS).cumsum(axis=1) for w in (gradient, hessian, np.ones(len(y)))]
                gl, hl, nl = sums
                gain = gl**2 / (hl + SHRINK) + (g - gl) ** 2 / (h - hl + SHRINK) - g**2 / (h + SHRINK)
                gain[(nl < LEAST_ROWS) | (len(rows) - nl < LEAST_ROWS)] = 0
                f, b = divmod(int(gain.argmax()), BINS)
                if gain[f, b] > 1e-6:
                    low = binned[rows, f] <= b
                    nodes[me][:2] = [f, edges[f][b]]
                    nodes[me][2], nodes[me][3] = grow(rows[low], depth + 1), grow(rows[~low], depth + 1)
                    return me
            margin[rows] += value
            return me

        for _ in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            gradient, hessian = p - y, p * (1 - p)
            roots.append(grow(np.arange(len(y)), 0))
    flat = np.array(nodes, float).reshape(-1, 5)
    whole = flat[:, [0, 2, 3]].astype(np.int32)
    return Trees(np.array(roots, np.int32), whole[:, 0], flat[:, 1], whole[:, 1], whole[:, 2], flat[:, 4], base)


def score_rows(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for every row, all rows going down each tree together."""
    margin, row = np.full(len(x), trees.base), np.arange(len(x))
    for root in trees.roots:
        node = np.full(len(x), root)
        for _ in range(DEPTH):
            low = x[row, trees.feature[node]] <= trees.threshold[node]
            node = np.where(low, trees.left[node], trees.right[node])
        margin += trees.value[node]
    return 1 / (1 + np.exp(-margin))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = text_features(batch.column(1))
        at = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(at, x.ravel())], ["id", "x"])


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  train_rows: int = TRAIN_ROWS) -> DataFrame:
    """(key, score) of every document, learnt from the rows of ``labels`` and from nothing but the texts.

    ``key`` must be a whole number.  Rows without a label are left out of the
    training; with none at all every score is 0.5.  Null and empty texts are
    scored like any other; repeated rows have the same score.
    """
    measured = store(docs.select(F.col(key).cast("long"), text).mapInArrow(_measure, "id long, x array<double>"), "features")
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("y"))
    sample = measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "y").limit(train_rows).select("x", "y").toPandas()
    x = np.array(sample["x"].tolist()).reshape(-1, len(FEATURES))
    trees = docs.sparkSession.sparkContext.broadcast(grow_trees(x, sample["y"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), pa.array(score_rows(Trees(*trees.value), x))], [key, "score"])

    return measured.mapInArrow(score, f"`{key}` long, score double")
