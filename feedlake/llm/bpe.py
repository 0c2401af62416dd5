"""Byte-level BPE over whole texts, however long: overlapping chunks, joined where their boundaries agree.

The split pattern looks only ahead, so once two readings of a text have a
boundary at the same place they agree from there on.  A long text is cut into
overlapping chunks, every chunk is split into pre-tokens on its own, and
neighbours are joined at the first boundary that both have.  The pieces between
those places are encoded in parallel and their ids put in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 16_384, 1_024
#: A boundary this near to the end of a cut text may change with what follows.
_UNSURE = 4


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end by id, and where each begins (one more at the end)."""
    by_id = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    all_ = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return np.frombuffer(b"".join(all_), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in all_])])


def read_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (a line for each token: base64 bytes and rank), whose size the vocabulary fixes."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _chunks(size: int, overlap: int):
    """Rows (row, key, text) to overlapping chunks with the boundaries that could join them to their neighbours."""

    def bounds(text: str, low: int, high: int, is_last: bool) -> list[int]:
        sure = len(text) if is_last else len(text) - _UNSURE
        return [b for b in (m.start() for m in split.finditer(text)) if low <= b < min(high, sure) and (b == 0 or not text[b - 1].isspace())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, at, text, last in zip(*(c.to_pylist() for c in batch.columns)):
                head = bounds(text, 0, overlap, last) if at else []
                tail = [] if last else [b - size for b in bounds(text, size, size + overlap, False)]
                yield pa.record_batch([pa.array([x], t) for x, t in zip((row, key, at, text, last, head, tail), types)], names)

    split = regex.compile(SPLIT_PATTERN)
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = ["row", "key", "at", "text", "last", "head", "tail"]
    return run


def _cut(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                n = -(-len(text) // size)
                for first in range(0, n, 64):
                    at = range(first, min(n, first + 64))
                    yield pa.record_batch([
                        pa.array([row] * len(at), pa.int64()), pa.array([key] * len(at), pa.int64()), pa.array(at, pa.int32()),
                        pa.array([text[k * size : (k + 1) * size + overlap] for k in at], pa.string()), pa.array([k == n - 1 for k in at]),
                    ], ["row", "key", "at", "text", "last"])

    return run


def long_pieces(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Pieces (row, key, at, text) of long texts (row, key, text) that can be encoded apart from one another."""
    chunks = texts.mapInArrow(_cut(size, overlap), "row long, key long, at int, text string, last boolean").repartition("row", "at")
    read = chunks.mapInArrow(_chunks(size, overlap), "row long, key long, at int, text string, last boolean, head array<int>, tail array<int>")
    in_order = Window.partitionBy("row").orderBy("at")
    joined = read.withColumn("start", F.when(F.col("at") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))))
    joined = joined.withColumn("next", F.lead("start").over(in_order)).withColumn("apart", F.max(F.col("start").isNull()).over(Window.partitionBy("row")))
    end = F.when(F.col("last"), F.length("text")).otherwise(F.lit(size) + F.col("next"))
    pieces = joined.where("NOT apart").select("row", "key", "at", F.substring("text", F.col("start") + 1, end - F.col("start")).alias("text"))
    # A text with a run so long that two chunks share no boundary is put together again and encoded as one piece.
    own = F.struct("at", F.when(F.col("last"), F.col("text")).otherwise(F.substring("text", 1, size)).alias("text"))
    whole = joined.where("apart").groupBy("row", "key").agg(F.array_join(F.sort_array(F.collect_list(own))["text"], "").alias("text"))
    return pieces.unionByName(whole.select("row", "key", F.lit(0).alias("at"), "text"))


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [encoding.encode_to_numpy(x or "", disallowed_special=()) for x in some.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                rest = [some.column(i) for i in range(some.num_columns - 1)]
                yield pa.record_batch([*rest, pa.ListArray.from_arrays(offsets, flat)], [*some.schema.names[:-1], "ids"])

    return run


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(key, ids) of every row: the token ids of its whole text, without special tokens.

    ``key`` must be a whole number or null.  A null or empty text has no ids;
    repeated rows are encoded each on its own.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).select("key", "text").mapInArrow(_encode(ranks), "key long, ids array<int>")
    pieces = long_pieces(texts.where(F.length("text") > chunk), chunk, overlap)
    encoded = pieces.mapInArrow(_encode(ranks), "row long, key long, at int, ids array<int>")
    long = encoded.groupBy("row", "key").agg(F.flatten(F.sort_array(F.collect_list(F.struct("at", "ids")))["ids"]).alias("ids"))
    return short.unionByName(long.select("key", "ids")).withColumnRenamed("key", key)


def decode_ids(tokens: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for, end to end, as the binary column ``out``; null ids give no bytes."""
    ranks = read_ranks(tokens.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts = _token_bytes(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                lists = some.column(batch.schema.get_field_index(ids)).fill_null([])
                own = lists.flatten().to_numpy(zero_copy_only=False)
                length = starts[own + 1] - starts[own]
                ends = np.concatenate([[0], np.cumsum(length)])
                data = flat[np.repeat(starts[own] - ends[:-1], length) + np.arange(ends[-1])]
                bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
                offsets = ends[bounds].astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), some.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.record_batch([*some.columns, texts.cast(pa.binary())], [*some.schema.names, out])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(out, BinaryType())]))
