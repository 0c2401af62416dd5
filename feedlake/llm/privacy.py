"""Personal data: patterns for protected values, and terms that give such values away.

A term that stands beside protected values far more often than elsewhere
discloses them even where the value is blanked.  Counts over the whole corpus
give each term's disclosure, the share of its occurrences that are beside a
protected value.  That holds for labels, which stand beside many values, and
for names, which stand beside one: the share for all values is never below the
share for a single one, which is the term's pointwise mutual information with
it less the value's own information, as a probability.  Terms above one
threshold are generalised, above a second removed.  The terms are a table that is joined to the words of the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import store
from feedlake.llm.words import text_pieces, word_hashes, word_spans

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Names of the kinds of spans by number; the last one is for terms that are removed.
NAMES = (*KINDS, TERM, TERM)
#: Words on either side of a protected value that count as beside it.
BESIDE_WORDS = 3
#: Least share of a term's occurrences beside protected values for generalising and for removing it.
GENERALISE, REMOVE = 0.5, 0.9
#: A term counts when it stands beside protected values this many times, be it one value or many, in a corpus of any size.
LEAST_TIMES = 3
#: Size of the sieve that spares most words the join with the terms.
SIEVE_BITS = 1 << 25
#: Word counts that a task holds before it adds them up.
COUNTS_HELD = 1 << 20

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
#: Fits every word that can stand in a protected value: one with a digit or @, or the marks between digits alone.
_PART = re.compile(r"[0-9@]|^[().-]+$")
_SMALL = {c: c + 32 for c in range(65, 91)}


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield Span(start, 0, done)
        at = text.find("@", done)


def protected_spans(text: str) -> list[Span]:
    """Addresses and numbers in a text, by start and kind; each kind is searched from left to right without overlaps."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, hash) of every word that stands beside protected values, once for each place."""
    for batch in batches:
        terms = []
        for text in batch.column(0).to_pylist():
            spans = protected_spans(text) if text else []
            if not spans:
                continue
            words = list(_WORD.finditer(text))
            starts, ends = [m.start() for m in words], [m.end() for m in words]
            near = set()
            for start, _, end in spans:
                first, last = bisect_right(ends, start), bisect_left(starts, end)
                near.update(range(max(0, first - BESIDE_WORDS), min(len(words), last + BESIDE_WORDS)))
            terms += [words[k][0].translate(_SMALL) for k in near if not _PART.search(words[k][0])]
        yield pa.record_batch([pa.array(terms, pa.string()), pa.array(_hashes_of(terms).view(np.int64))], ["term", "hash"])


def _hashes_of(terms: list[str]) -> np.ndarray:
    out = np.zeros(len(terms), np.uint64)
    for first, last, raw, at in text_pieces(pa.array(terms, pa.string())):
        out[first:last] = word_hashes(raw, *word_spans(raw, at)[:2])
    return out


def _sieve(terms: DataFrame) -> np.ndarray | None:
    """Bits for the ``hash`` column, of the same size for any number of terms; None without terms.

    A word whose bit is not set is no term.  The others are joined to the
    table, which decides.
    """
    slot = F.col("hash").bitwiseAND(F.lit(SIEVE_BITS - 1))
    parts = terms.select(F.floor(slot / 32768).alias("part"), (slot % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    if not parts:
        return None
    sieve = np.zeros((SIEVE_BITS // 32768, 4096), np.uint8)
    for part, bits in parts:
        sieve[part] = np.frombuffer(bits, np.uint8)
    return sieve.reshape(-1)


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes whose bit is set."""
    slot = hashes & np.uint64(SIEVE_BITS - 1)
    return np.flatnonzero(sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def _count_words(sieve: Broadcast):
    """(hash, n): how often each word that passes the sieve occurs; counts are added up before they leave the task."""

    def added(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("hash").aggregate([("n", "sum")]).rename_columns(["hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for _, _, raw, at in text_pieces(batch.column(0)):
                own = word_hashes(raw, *word_spans(raw, at)[:2])
                some, counts = np.unique(own[_passes(sieve.value, own)], return_counts=True)
                parts.append(pa.table({"hash": some.view(np.int64), "n": counts.astype(np.int64)}))
                rows += len(some)
                if rows >= COUNTS_HELD:
                    parts = [added(parts)]
                    rows = parts[0].num_rows
                    if rows >= COUNTS_HELD // 2:
                        yield from parts[0].to_batches()
                        parts, rows = [], 0
        if parts:
            yield from added(parts).to_batches()

    return run


def _place_words(sieve: Broadcast):
    """(of, hash, start, end) of each word that passes the sieve, in code points, for texts with their digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, raw, at in text_pieces(batch.column(1)):
                starts, ends, word_at = word_spans(raw, at)
                own = word_hashes(raw, starts, ends)
                some = _passes(sieve.value, own)
                row = np.searchsorted(word_at, some, side="right") - 1
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                begin = points[at[row]]
                yield pa.record_batch([
                    batch.column(0).take(pa.array(first + row)), pa.array(own[some].view(np.int64)),
                    pa.array((points[starts[some]] - begin).astype(np.int32)), pa.array((points[ends[some]] - begin).astype(np.int32)),
                ], ["of", "hash", "start", "end"])

    return run


def disclosing_terms(docs: DataFrame, text: str = "text", least: float = GENERALISE) -> DataFrame:
    """(term, hash, disclosure) of the terms that give protected values away."""
    near = docs.select(text).mapInArrow(_beside, "term string, hash long").groupBy("term", "hash").agg(F.count("*").alias("near"))
    near = store(near.where(F.col("near") >= LEAST_TIMES), "beside")
    sieve = _sieve(near)
    if sieve is None:
        return near.select("term", "hash", F.lit(0.0).alias("disclosure"))
    counted = docs.select(text).mapInArrow(_count_words(docs.sparkSession.sparkContext.broadcast(sieve)), "hash long, n long")
    share = F.col("near") / F.greatest("near", F.coalesce("n", F.lit(0)))
    shares = near.join(counted.groupBy("hash").agg(F.sum("n").alias("n")), "hash", "left").select("term", "hash", share.alias("disclosure"))
    return store(shares.where(F.col("disclosure") >= least), "terms")


def _term_spans(docs: DataFrame, text: str) -> DataFrame | None:
    """(of, terms): the spans of disclosing terms in each text that has some, by the text's digest; None without terms."""
    terms = disclosing_terms(docs, text)
    sieve = _sieve(terms)
    if sieve is None:
        return None
    placed = docs.select(_digest(text), text).mapInArrow(
        _place_words(docs.sparkSession.sparkContext.broadcast(sieve)), "of binary, hash long, start int, end int").distinct()
    kind = F.when(F.col("disclosure") >= REMOVE, F.lit(len(KINDS) + 1)).otherwise(F.lit(len(KINDS)))
    spans = placed.join(terms, "hash").groupBy("of").agg(F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("terms"))
    return store(spans, "term-spans")


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text))).alias("of")


def _find(with_text: bool):
    """(id, of, spans): the protected values of each text, and the text itself if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = pa.array([[s._asdict() for s in protected_spans(t or "")] for t in batch.column(2).to_pylist()], kind)
            yield pa.record_batch([batch.column(0), batch.column(1), spans, batch.column(2)][: 3 + with_text], ["id", "of", "spans", "text"][: 3 + with_text])

    return run


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, spans, clean): the texts with their spans replaced or taken out."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist()):
            text, out, done = text or "", [], 0
            for span in spans:
                if span["start"] >= done:
                    out += [text[done : span["start"]], "" if span["kind"] > len(KINDS) else f"[{NAMES[span['kind']].upper()}]"]
                done = max(done, span["end"])
            texts.append("".join([*out, text[done:]]))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "spans", "clean"])


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """(key, spans, clean): every protected value and disclosing term, and the text without them.

    ``spans`` lists start, end (exclusive, in code points) and kind by start.
    In ``clean`` (left out unless ``with_text``) values and generalised terms
    give way to their kind in brackets; terms above REMOVE are taken out.  A
    null text counts as empty.  Rows are treated one by one.
    """
    terms = _term_spans(docs, text)
    form = f"id {docs.schema[key].dataType.simpleString()}, "
    spans = "spans array<struct<start: int, kind: int, end: int>>"
    found = docs.select(F.col(key).alias("id"), _digest(text), F.col(text).alias("text")).mapInArrow(
        _find(with_text), f"{form}of binary, {spans}" + ", text string" * with_text)
    if terms is not None:
        found = found.join(terms, "of", "left").withColumn(
            "spans", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms"))))
    if with_text:
        found = found.select("id", "spans", "text").mapInArrow(_clean, f"{form}{spans}, clean string")
    names = F.array(*[F.lit(name) for name in NAMES])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
    return found.select(F.col("id").alias(key), named.alias("spans"), *["clean"] * with_text)
