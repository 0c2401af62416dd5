"""Periodic runs of words against a plain search, and texts cut down to one period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlake.llm.periodic import collapse_runs, periodic_runs


def plain_runs(words, least, times):
    """Try every period from the smallest on; a stretch found with a smaller one is not reported again."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, times * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("least", "times"), [(24, 3), (6, 3), (10, 2)])
def test_runs_agree_with_plain_search(least, times):
    dice = random.Random(least)
    for size in [0, 1, 23, 24, *[dice.randrange(30, 200) for _ in range(300)]]:
        words = []
        while len(words) < size:
            block = [dice.randrange(dice.choice([1, 2, 4])) for _ in range(dice.randrange(1, 12))]
            words += block * dice.randrange(1, 9)
        words = words[:size]
        assert periodic_runs(np.array(words, np.int64), least, times) == plain_runs(words, least, times)


def test_long_texts_with_one_word_or_one_frequent_passage():
    assert periodic_runs(np.ones(100_000, np.int64)) == [(0, 100_000, 1)]
    passage = list(range(20))
    assert periodic_runs(np.array([x for k in range(5_000) for x in [100 + k, *passage]])) == []


def test_collapse_keeps_one_period_and_all_other_words(spark):
    texts = [
        "Start " + "a b\tc\n" * 10 + "end", "A a " * 12, " x " * 24, "x " * 23, None, "", " \n ", "é ü " * 12 + "é", "x " * 24, "own  words\nonly",
    ]
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, words int")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert [found[i]["text"] for i in range(10)] == [
        "Start a b c end", "A a", "x", " ".join(["x"] * 23), "", "", "", "é ü", "x", "own words only",
    ]
    runs = {i: [tuple(r) for r in found[i]["runs"]] for i in range(10) if found[i]["runs"]}
    assert runs == {0: [(1, 30, 3)], 1: [(0, 24, 2)], 2: [(0, 24, 1)], 7: [(0, 25, 2)], 8: [(0, 24, 1)]}
    assert {(r["start"], r["words"]) for r in found.values()} == {("kept", 7)}
    assert collapse_runs(docs.limit(0)).collect() == []
