"""The similarity join against all pairs of small texts."""

from __future__ import annotations

import random

import pytest

from feedlake.llm.jaccard import similar_texts


def brute_force(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = [(key, shingles(text)) for key, text in rows]
    least = list(range(len(sets)))
    label = [key for key, _ in sets]
    changed = True
    while changed:
        changed = False
        for i in least:
            for j in least:
                x, y = sets[i][1], sets[j][1]
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return sorted((key, len(s), label[i]) for i, (key, s) in enumerate(sets))


def near_copies(seed, n):
    """Made-up texts: copies of a few bases with some words changed, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(20, 90))] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "a b c d e"), (6, "A b c\nd e"), (7, "é ü " * 400), (8, "é ü " * 400)]
    for key in range(10, 10 + n):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((key, " ".join(text)))
    return rows


@pytest.mark.parametrize("cell_texts", [2048, 5])
def test_same_classes_as_all_pairs(spark, cell_texts):
    rows = near_copies(cell_texts, 60)
    docs = spark.createDataFrame([(key, text, "x") for key, text in rows], "doc_id long, text string, sig string")
    found = similar_texts(docs, cell_texts=cell_texts)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other")], "doc_id long, text string")
    assert sorted(map(tuple, similar_texts(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert similar_texts(docs.limit(0)).collect() == []
