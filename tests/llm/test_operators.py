"""Text operators on small made-up rows against plain versions, with odd rows among them."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from feedlake.llm import bpe, licenses, lines, mixing, privacy, quality_model, quality_rules, topk, urls
from feedlake.llm.queries import ranks_path

PROSE = "the cat of the house was in a garden and it ran to the tree for a while"
ODD_TEXTS = [None, "", " \t\n ", "word", "é ü ß 漢字   x", "a b c d e " * 300, "x" * 3000, "1 2\n\n  3's it'll", PROSE, PROSE]


def texts_frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "src", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, size int")


def test_quality_measures(spark):
    texts = [*ODD_TEXTS, "same line\nsame line\n\nother # $ line", PROSE + " " + PROSE]
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(texts_frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(5)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
    kept = quality_rules.keep_good(texts_frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == [8, 9]
    assert kept.columns == ["doc_id", "text", "source", "n_words", "size"]


def test_a_filter_on_the_verdict_keeps_the_plan_small(spark):
    judged = quality_rules.judge_quality(texts_frame(spark, ODD_TEXTS))

    def plan_size(df):
        return len(df._jdf.queryExecution().optimizedPlan().toString())

    assert [r["doc_id"] for r in judged.where("kept AND n_repeat_words < 9 AND NOT symbol_ratio > 1").collect()] == [8, 9]
    assert plan_size(judged.where("kept AND n_repeat_words < 9")) < 1.2 * plan_size(judged)


def test_line_dedup_removes_later_long_passages(spark):
    def line(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    long, a, b, c = line("l", 60), line("a", 20), line("b", 20), line("c", 20)
    texts = [f"start\n{long}\nend", f"{long}\nown text", f"{a}\n{b}\n{c}", f"x\n{a}\n{b}\n{c}\ny", f"{a}\n{b}", f"{long}\n\n{long}", None, "", "short", "short",
             f"{a}\r\n {b}\t\r\n{c}\r\nnew"]
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(texts_frame(spark, texts)).collect()}
    expected = [texts[0], "own text", texts[2], "x\ny", texts[4], "", None, "", "short", "short", "new"]
    assert [found[i] if found[i] is None else found[i].strip() for i in range(11)] == expected
    assert lines.remove_repeated_lines(texts_frame(spark, texts).limit(0)).collect() == []


@pytest.mark.parametrize(("chunk", "overlap"), [(16_384, 1_024), (40, 12)])
def test_bpe_agrees_with_whole_texts_and_back(spark, chunk, overlap):
    path = ranks_path()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, " \n\n  a\n \nb   " * 20, "don't we'll " * 30, "<|endoftext|>!!!???" * 9]
    tokens = bpe.encode_texts(texts_frame(spark, texts), path, chunk=chunk, overlap=overlap)
    for r in bpe.decode_ids(tokens, path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == whole.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_top_scores_agree_with_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(70)]
    rows += [(i, rows[3][1]) for i in range(70, 90)] + [(90, None), (91, [1.0, None]), (92, [float("nan")] * 6), (93, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:90]}
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    found = topk.top_scores(vectors.where("vec_id % 10 = 0"), vectors, k=7, block_rows=16)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_copies_of_query_blocks_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(200)], "vec_id long, embedding array<double>")
    found = topk.top_scores(vectors.where("vec_id % 2 = 0"), vectors, k=3, block_rows=16)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan
    # The cutoffs may be: they are a few numbers for each query.
    assert "BroadcastHashJoin [block" not in plan.split("SortMergeJoin [block")[0]
    assert found.count() == 300


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), s) for i, s in enumerate(["big"] * 500 + ["mid"] * 90 + ["tiny"] * 5 + [None] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = sorted(map(tuple, mixing.mix_plan(docs).collect()))
    assert plan == sorted(map(tuple, mixing.mix_plan(docs).collect()))
    taken, target, size = Counter(), {}, Counter()
    for _, source, n, own, goal, copies in plan:
        taken[source] += n * copies
        size[source] += n
        target[source] = goal
        assert copies <= mixing.MOST_PASSES and (n or not copies)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 16 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    mixed = Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert mixed == {i: c for i, *_, c in plan if c}


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    rows = [(1000 * s + i, "w " * (3000 if i == 0 else 5), f"s{s}") for s in range(6) for i in range(1000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        gap = own[0]["target"] - sum(r["size"] * r["copies"] for r in own)
        least = min(r["copies"] for r in own)
        assert 0 <= gap < min(r["size"] for r in own if r["copies"] == least)


def test_urls_rules_and_aliases(spark):
    def canonical(to):
        return f'<html><link rel="canonical" href="{to}"></html>'

    pages = spark.createDataFrame([
        (1, "http://a.example.net/en/x?q", None), (2, "https://Spam.NET/", None), (3, "http://nice.info/a", canonical("http://spam.net/b")),
        (4, "http://alias.info/z", canonical("http://nice.info/a/")), (5, "http://free.info/", "<p>"), (6, None, None), (7, "no address", canonical("http://spam.net/b")),
        (8, "http://x.org/fr/1", canonical("http://spam.net/b2")), (9, "http://y.info/#top", '<META http-equiv="refresh" content="0; url=http://x.org/fr/1">'),
    ], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.filter_urls(pages, "page_id", "url", "html").collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("spam.net", "/", "net/", "block"),
        3: ("nice.info", "/a", None, "block"), 4: ("alias.info", "/z", None, "block"), 5: ("free.info", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("x.org", "/fr/1", "org/fr/", "allow"), 9: ("y.info", "/", None, "allow"),
    }


def test_privacy_patterns_and_disclosing_terms(spark):
    # Invented people and numbers.
    texts = [f"the contactline: user{i}@mail.example.com was here" for i in range(12)] + ["the day was fine here"] * 60
    texts += [None, "", "call +1 (555) 555-0100 or 10.0.0.256 and 10.0.0.1, card 4111 1111 1111 1111."]
    found = {r["doc_id"]: r for r in privacy.sanitise(texts_frame(spark, texts)).collect()}
    assert found[0]["clean"] == "the  [EMAIL] was here"
    assert found[20]["clean"] == texts[20] and found[72]["clean"] == ""
    assert found[74]["clean"] == "call [PHONE] or 10.0.0.256 and [IP], card [CARD]."


def test_terms_need_no_more_support_in_a_large_corpus(spark):
    # Invented addresses.
    many = [" ".join(f"u{i}x{k}@mail.example.com and so on it went" for k in range(1000)) for i in range(60)]
    texts = [f"é the contactline: user{i}@mail.example.com was here" for i in range(5)] + ["the was here of é"] * 60
    found = {r["doc_id"]: r for r in privacy.sanitise(texts_frame(spark, texts + many)).collect()}
    assert found[0]["clean"] == "é the  [EMAIL] was here"
    assert [tuple(s) for s in found[0]["spans"]] == [(6, 18, "term"), (19, 41, "email")]


def test_names_beside_a_single_value_disclose_it(spark):
    # Invented people.
    texts = ["ask Zebedee at z.q@mail.example.com today", "zebedee has z.q@mail.example.com now", "to zebedee z.q@mail.example.com or"]
    texts += ["ask at has now today to or"] * 9
    found = {r["doc_id"]: r["clean"] for r in privacy.sanitise(texts_frame(spark, texts)).collect()}
    assert [found[i] for i in range(4)] == ["ask  at [EMAIL] today", " has [EMAIL] now", "to  [EMAIL] or", texts[3]]


@pytest.mark.parametrize("text", ["a@b.cd+x@e.fg", "@@a@b.c", "a@b", "é" * 5 + "x.y@a-b.c.d.", "1.2.3.4.5.6.7.8", "a" * 50_000 + "@"])
def test_emails_are_those_of_the_plain_pattern(text):
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text[-100:] if len(text) > 1000 else text)
    assert [(s.start, s.end) for s in privacy.protected_spans(text) if s.kind == 0] == [m.span() for m in plain]


def test_licenses(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "LICENSED under the apache license version 2.0", "the licence of a driver", None, ""]
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(texts_frame(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: []}


def test_quality_model_on_held_out_rows(spark):
    good = [f"{PROSE} number {i} and more of it in the sun" for i in range(150)]
    bad = [" ".join(f"{w}***" for w in PROSE.split()[: 5 + i % 9]) for i in range(150)]
    docs = texts_frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    score = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, labels).collect()}
    assert len(score) == 302 and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] >= 0.7) == (i < 150) for i in range(1, 300, 2))
    none = quality_model.score_quality(docs, labels.limit(0)).collect()
    assert {r["score"] for r in none} == {0.5}


def test_features_of_odd_texts_are_finite():
    assert np.isfinite(quality_model.text_features(pa.array(ODD_TEXTS, pa.string()))).all()
    assert os.path.isfile(ranks_path())
