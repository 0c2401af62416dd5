"""Periodic runs of words: maximal pairs from the intervals of common prefixes.

A run is a stretch that repeats itself every ``period`` words, as menus, logs
and broken generators leave them.  If the text from i on and the text from j on
share exactly L words, and the words left of them differ, (i, j) is a maximal
pair; where L is at least twice the distance j - i, words i to j + L are a run
with that period, and no run arises in another way.  All suffixes with a common
prefix form an interval of the suffix array.  The intervals are visited from
the longest prefix to the shortest, each with its places in order and the
class of the word left of each place, so that pairs come from neighbours of
different classes only.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedlake.llm.words import gram_hashes, text_pieces, word_hashes, word_spans

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_TIMES = 24, 3
_PARTS = ("start", "length", "period")
_RUNS = ArrayType(StructType([StructField(name, LongType()) for name in _PARTS]))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their words, and the number of words that each shares with the one before it."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels, step, order = [rank], 1, np.argsort(rank, kind="stable")
    while step < n and rank[order[-1]] < n - 1:
        after = np.full(n, -1, np.int64)
        after[:-step] = rank[step:]
        key = rank * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        levels.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        # Equal ranks may also mean that both suffixes end within the step, which two different ones can't.
        shared[1:][same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    return order, shared


def _pairs_with(places: list[int], added: list[int]) -> Iterator[tuple[int, int]]:
    """The pairs of neighbours in ``places`` that one of ``added`` belongs to, each once."""
    at = {bisect_left(places, x) for x in added}
    for k in at | {k + 1 for k in at}:
        if 0 < k < len(places):
            yield places[k - 1], places[k]


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` words and ``times`` periods, by start and period.

    ``words`` holds a number for each word, the same for equal words.  The
    period is the smallest one, and no neighbouring word continues it.
    """
    if len(words) < least:
        return []
    # Shorter prefixes give no run, so that only places with longer ones are visited.
    shortest = -(-least * (times - 1) // times)
    order, shared = suffix_order(words)
    shared = np.append(np.where(shared >= shortest, shared, 0), 0)
    visited = np.flatnonzero((shared[:-1] > 0) | (shared[1:] > 0))
    # The word beyond the last differs from all others, as does the one before the first.
    words = [*words.tolist(), None]
    runs = []
    # Open intervals, each with its prefix's length, its places in order, and those of all parts but the largest.
    intervals: list[tuple[int, list[int], list[int]]] = []

    def add(part: list[int]) -> None:
        prefix, places, smaller = intervals.pop()
        if len(part) > len(places):
            places, part = part, places
        smaller.extend(part)
        intervals.append((prefix, places, smaller))

    def close() -> list[int]:
        prefix, places, smaller = intervals.pop()
        if 8 * len(smaller) > len(places):
            places = sorted(places + smaller)
            pairs = zip(places, places[1:])
        else:
            for x in smaller:
                insort(places, x)
            pairs = _pairs_with(places, smaller)
        for i, j in pairs:
            if (times - 1) * (j - i) <= prefix and prefix + j - i >= least:
                if (i == 0 or words[i - 1] != words[j - 1]) and words[i + prefix] != words[j + prefix]:
                    runs.append((i, prefix + j - i, j - i))
        return places

    for place, following in zip(order[visited].tolist(), shared[visited + 1].tolist()):
        part = [place]
        while intervals and intervals[-1][0] > following:
            add(part)
            part = close()
        if intervals and intervals[-1][0] == following:
            add(part)
        elif following:
            intervals.append((following, part, []))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by single spaces, each run cut down to its first period."""
    words = text.split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, depth in zip(words, np.cumsum(edges).tolist()) if not depth]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """Cut every periodic run of words in ``text`` down to one period, and list the runs found in a new column.

    Words are what the space and the controls 0x09-0x0D separate; they end up
    joined by single spaces.  ``runs`` holds (start, length, period), counted in words of
    the text as it was, by start and period.  A null text counts as empty, and
    an empty one has no runs.  Rows are independent, so repeated ones give
    repeated results.  Memory grows with the longest text only.  A column already named as ``runs`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, runs)]
    schema = docs.select(*others).schema.add(text, "string").add(runs, _RUNS)
    gram = -(-least * (times - 1) // times)

    def of_column(column: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
        for _, _, raw, at in text_pieces(column):
            starts, ends, word_at = word_spans(raw, at)
            words = word_hashes(raw, starts, ends, exact=True)
            grams = gram_hashes(words, gram)
            for a, b, first, last in zip(at[:-1].tolist(), at[1:].tolist(), word_at[:-1].tolist(), word_at[1:].tolist()):
                # A text with a run has some stretch of this length twice.
                own = np.sort(grams[first : max(first, last - gram + 1)])
                found = periodic_runs(words[first:last], least, times) if (own[1:] == own[:-1]).any() else []
                yield _collapse(raw[a:b].tobytes(), found), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for one, own in of_column(batch.column(batch.num_columns - 1)):
                texts.append(one)
                found.append([dict(zip(_PARTS, r)) for r in own])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in _PARTS])))], names=schema.names)

    return docs.select(*others, F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)
