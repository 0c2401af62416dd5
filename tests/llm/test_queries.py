"""The ready-made runs, and the pipeline made of them, on small made-up tables with odd rows, against plain versions."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from feedlake.llm import bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FORM = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def prose(dice, n):
    common = "the of and to in a is that it for was with as on be".split()
    return " ".join(dice.choice(common) if dice.random() < 0.4 else f"w{dice.randrange(5000)}" for _ in range(n))


def sample_texts():
    dice = random.Random(8)
    texts = [prose(dice, dice.randrange(30, 120)) for _ in range(60)]
    near = texts[5].split()
    near[-1] = "changed"
    shared = prose(dice, 70)
    texts += [texts[3], texts[3], " ".join(near), f"own start {prose(dice, 40)}\n{shared}", f"{shared}\nother end {prose(dice, 40)}"]
    # Invented contact data.
    texts += ["write to ann.lee@mail.example.com or 10.0.0.7, +1 555 555 0100, card 4111 1111 1111 1111", "1.2.3.999 a@b 12345"]
    return [*texts, None, "", " \n\t ", "word", "a b c", "x " * 40, "é ü 漢字 " * 9, "# $ | " * 30, prose(dice, 20_000)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    sources = ["big", "big", "big", "small", None]
    docs = [(3 * i, t, "en", sources[i % 5], None if t is None else len(t)) for i, t in enumerate(sample_texts())]
    spark.createDataFrame(docs, FORM).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], int(i % 2)) for i, d in enumerate(docs)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, {d[0]: d[1] for d in docs}


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, tables):
    folder, texts = tables
    with open(queries.ranks_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {k: whole.encode_ordinary(t or "") for k, t in texts.items()}
    found = {k: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for k, r in by_id(queries.encode_documents(spark, folder)).items()}
    assert found == {k: (len(i), sha(",".join(map(str, i))), sha(texts[k] or "")) for k, i in ids.items()}


def test_similar_documents(spark, tables):
    folder, texts = tables
    sets = {}
    for k, t in texts.items():
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")]
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {k: (r["n_shingles"], r["component_id"]) for k, r in by_id(queries.link_similar_documents(spark, folder)).items()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_quality_verdicts(spark, tables):
    folder, texts = tables
    for k, r in by_id(queries.judge_documents(spark, folder)).items():
        words = WORD.findall(texts[k] or "")
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["base_failed"] == (len(words) < 10 or 100 * r["n_repeat_words"] > 20 * len(words))
        assert r["kept"] == (not r["failed"]) and not (r["kept"] and r["base_failed"])


def test_personal_data(spark, tables):
    folder, texts = tables
    found = by_id(queries.find_private_spans(spark, folder))
    key = next(k for k, t in texts.items() if t and "ann.lee" in t)
    text = texts[key]
    values = [("email", "ann.lee@mail.example.com"), ("ip", "10.0.0.7"), ("phone", "+1 555 555 0100"), ("card", "4111 1111 1111 1111")]
    spans = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in values)
    assert found[key]["base_sha256"] == sha(spans) and set(spans.split(",")) <= set(found[key]["spans"].split(","))
    assert [found[key][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    assert {r["base_sha256"] for k, r in found.items() if k != key} == {sha("")}


def test_scores_and_mix(spark, tables):
    folder, texts = tables
    scored = by_id(queries.score_documents(spark, folder))
    assert {k: r["held_out"] for k, r in scored.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored.values())
    mixed = by_id(queries.mix_documents(spark, folder))
    assert {k: r["size"] for k, r in mixed.items()} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert all(r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"] for r in mixed.values())


def test_top_scores(spark, scratch):
    dice = np.random.default_rng(2)
    rows = [(i, dice.normal(size=5).astype(float).tolist()) for i in range(60)] + [(None, [1.0] * 5), (100, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = np.floor(64 * np.array([v for _, v in rows[:60]])).astype(int)
    expected = []
    for q in (0, 20, 40):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = queries.search_top_scores(spark, scratch).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == expected


def test_pipeline_stages(spark, tables, scratch):
    folder, texts = tables
    kept = {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = [tuple(r) for r in docs.select("doc_id", docs.columns[1]).collect()]
        assert name == "token ids" or docs.columns == columns
    good = {k for k, r in by_id(queries.judge_documents(spark, folder)).items() if r["kept"]}
    assert {k for k, _ in kept["quality rules"]} == good and len(good) > 60
    # Of exact copies the first one stays; a passage that two documents share stays in the first one only.
    first, second = [k for k, t in texts.items() if t and ("own start" in t or "other end" in t)]
    own = dict(kept["line dedup"])
    assert own[first] == texts[first] and own[second].startswith("other end")
    copies = [k for k, t in texts.items() if t == texts[9]]
    assert [k for k in copies if k in own] == copies[:1]
    assert {k for k, _ in kept["similar documents"]} < own.keys()
    assert {k for k, _ in kept["source mix"]} <= {k for k, _ in kept["similar documents"]}
    assert sorted(k for k, _ in kept["token ids"]) == sorted(k for k, _ in kept["source mix"])


def test_pipeline_on_an_empty_table(spark, tables, scratch):
    spark.read.parquet(f"{tables[0]}/documents.parquet").where(F.lit(False)).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
