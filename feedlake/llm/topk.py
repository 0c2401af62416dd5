"""Exact search for the highest inner products, in three phases with a uniform threshold.

Vectors are cut into parts by dimension, so that a score is the sum of its
parts' scores.  First every block gives, for each query, the best entries of
each part's list; the k-th best score among them is a safe cutoff.  Second,
since a score that reaches the cutoff reaches an equal share of it in one part
at least, only entries above that share are collected.  Third, those are
scored in full.  No step drops an entry that could be among the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import store

PARTS = 2
#: Vectors in a block; a block of candidates meets a block of queries in one task.
BLOCK_ROWS = 1024
_LINE = 256


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v): components as floor(scale * x); rows with a null id or vector, or a null or non-finite component, are left out."""
    x = F.col(vector)
    usable = x.isNotNull() & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(usable & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v"))


def pack_blocks(vectors: DataFrame, rows: int, purpose: str) -> DataFrame:
    """Blocks of at most ``rows`` vectors: (block, ids, width, v), with the vectors end to end and zeros for missing components."""
    n = vectors.count()
    blocks = max(1, -(-n // rows))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        width = max(1, max((len(v) for v in table["v"]), default=1))
        full = np.zeros((len(table), width))
        for row, v in enumerate(table["v"]):
            full[row, : len(v)] = v.values.to_numpy(zero_copy_only=False)
        return pa.table({
            "block": table["block"][:1], "ids": pa.array([table["id"].to_numpy()], pa.list_(pa.int64())),
            "width": pa.array([width], pa.int32()), "v": pa.array([full.tobytes()], pa.binary()),
        })

    return store(dealt.groupBy("block").applyInArrow(pack, "block int, ids array<long>, width int, v binary"), purpose)


def _matrix(row: dict, width: int) -> np.ndarray:
    m = np.zeros((len(row["ids"]), width))
    m[:, : row["width"]] = np.frombuffer(row["v"]).reshape(len(row["ids"]), row["width"])
    return m


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores of a row, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= least)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def _meet(k: int, final: bool):
    """Score a block of queries against a block of candidates: the first phase, or with cutoffs the second and third."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["q"]["width"], row["c"]["width"])
                q, c = _matrix(row["q"], width), _matrix(row["c"], width)
                q_ids, c_ids = np.asarray(row["q"]["ids"]), np.asarray(row["c"]["ids"])
                cutoffs = dict(zip(row["cut_ids"] or [], row["cuts"] or [])) if final else {}
                edges = np.linspace(0, width, PARTS + 1).astype(int)
                out_q, out_c, out_s = [], [], []
                for at in range(0, len(q), _LINE):
                    parts = [q[at : at + _LINE, a:b] @ c[:, a:b].T for a, b in zip(edges[:-1], edges[1:])]
                    total = sum(parts)
                    for i in range(len(total)):
                        own = q_ids[at + i]
                        if final:
                            cut = cutoffs.get(own, -np.inf)
                            enough = parts[0][i] >= cut / PARTS
                            for p in parts[1:]:
                                enough |= p[i] >= cut / PARTS
                            entries = np.flatnonzero(enough)
                            entries = entries[(total[i, entries] >= cut) & (c_ids[entries] != own)]
                        else:
                            tops = [np.argpartition(p[i], -k - 1)[-k - 1 :] if p.shape[1] > k + 1 else np.arange(p.shape[1]) for p in parts]
                            entries = np.unique(np.concatenate(tops))
                            entries = entries[c_ids[entries] != own]
                        best = entries[_best(total[i, entries], c_ids[entries], k)]
                        out_q.append(np.full(len(best), own))
                        out_c.append(c_ids[best])
                        out_s.append(total[i, best].astype(np.int64))
                if out_q:
                    yield pa.record_batch([np.concatenate(x) for x in (out_q, out_c, out_s)], ["query_id", "id", "score"])

    return run


def top_scores(queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
               scale: int = 64, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of every query with all vectors of another id.

    Vectors count as whole numbers floor(scale * x), so scores are exact as
    long as they stay below 2**53.  Ties go to the smaller id; a query with
    fewer than k other vectors gets them all.  Shorter vectors count as filled up with
    zeros.  Rows with a null id or vector, or a null or non-finite component, take
    no part.  A repeated id takes part once for each row.
    """
    spark, form = queries.sparkSession, "query_id long, id long, score long"
    q = pack_blocks(whole_vectors(queries, key, vector, scale), block_rows, "query-blocks")
    c = pack_blocks(whole_vectors(vectors, key, vector, scale), block_rows, "vector-blocks")
    if q.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    last = c.agg(F.max("block")).first()[0]
    candidates = c.select("block", F.struct("ids", "width", "v").alias("c"))

    def grid(blocks: DataFrame, *cuts: str) -> DataFrame:
        """Every block of queries beside every block of candidates.

        Each block of queries is copied once for each block of candidates; both meet under the latter's number.  The copies
        are far larger than the table they come from, by which Spark would judge them fit to be gathered and broadcast.
        """
        every = F.explode(F.sequence(F.lit(0), F.lit(last)))
        # The few blocks may lie in one file, and one task would make all copies.
        spread = blocks.repartition(spark.sparkContext.defaultParallelism)
        copies = spread.select(F.struct("ids", "width", "v").alias("q"), *cuts, every.alias("block"))
        return copies.hint("merge").join(candidates, "block").select("q", "c", *cuts)

    def k_best(scores: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return scores.withColumn("rank", place).where(F.col("rank") <= k)

    cutoffs = k_best(grid(q).mapInArrow(_meet(k, False), form)).where(F.col("rank") == k)
    by_block = q.select("block", F.explode("ids").alias("query_id")).join(cutoffs, "query_id").groupBy("block").agg(
        F.collect_list("query_id").alias("cut_ids"), F.collect_list("score").alias("cuts"))
    known = grid(q.join(store(by_block, "cutoffs"), "block", "left"), "cut_ids", "cuts")
    return k_best(known.mapInArrow(_meet(k, True), form)).select("query_id", "rank", "id", "score")
