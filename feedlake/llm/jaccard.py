"""N-gram Jaccard join: which texts share enough of their word shingles, and what they are linked with.

A grouped prefix join.  With the shingles of every text in one order, rare ones
first, two similar texts share a shingle among the first few of each.  Texts
with the same prefix and size are one group.  Groups that share a prefix
shingle are candidates; they meet under one of them, their hub, so that copies of
a passage bring a row for each text and not for each pair.  The members of
the groups under a hub are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import link_components, store
from feedlake.llm.words import mix, shingle_sets

#: Documents are linked when 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
SHINGLE_WORDS = 5
#: Shingles are counted by the first bits of their hashes; the counts' size is fixed, whatever the input.
COUNT_BITS, COUNT_PARTS = 20, 256
#: Texts that one task compares with one another.
CELL_TEXTS = 2048
#: Bins of the small count of shingles by which most pairs are told apart without their texts.
SKETCH_BINS = 512
#: Tokens counted this often are never gathered in one task.
COMMON_TOKEN = 1_000_000


def _signature(hashes: np.ndarray) -> int:
    """One number for a set of hashes."""
    both = np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))])
    return int(mix(both[:1] * np.uint64(0x9E3779B97F4A7C15) + both[1:])[0].astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, sig) of every text, and at last how often shingles fall into each bin."""
    names, counts = ["id", "n", "sig", "part", "counts"], np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        sizes, signatures = [], []
        for _, hashes, at in shingle_sets(batch.column(1), SHINGLE_WORDS):
            counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                sizes.append(b - a)
                signatures.append(_signature(hashes[a:b]))
        n = batch.num_rows
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
    if counts.any():
        n = COUNT_PARTS
        packed = [x.astype(np.min_scalar_type(int(x.max()))).tobytes() for x in counts.reshape(n, -1)]
        yield pa.record_batch([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(packed, pa.binary())], names)


def _unpack(packed: bytes) -> np.ndarray:
    each = (1 << COUNT_BITS) // COUNT_PARTS
    return np.frombuffer(packed, np.dtype(f"u{len(packed) // each}")).astype(np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = _unpack(packed)
            total[part] = total[part] + own if part in total else own
    for part, own in total.items():
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["part", "counts"])


def _prefixes(counts):
    """(sig, grp, size, sketch, tokens): the rarest shingles of each text, enough to share one with every similar text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.minimum(counts.value, (1 << 23) - 1).astype(np.uint64) << np.uint64(40)
        low = np.uint64((1 << 40) - 1)
        for batch in batches:
            for _, hashes, at in shingle_sets(batch.column(0), SHINGLE_WORDS):
                order = often[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] | (hashes & low)
                sigs, groups, sizes, sketches, tokens = [], [], [], [], []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    if b > a:
                        size = b - a
                        first = size - -(-LEAST_PERCENT * size // 100) + 1
                        own = np.partition(order[a:b], first - 1)[:first]
                        sigs.append(_signature(hashes[a:b]))
                        groups.append(_signature(np.append(own, np.uint64(size))))
                        sizes.append(size)
                        bins = np.bincount((hashes[a:b] & np.uint64(SKETCH_BINS - 1)).astype(np.int64), minlength=SKETCH_BINS)
                        sketches.append(np.minimum(bins, 255).astype(np.uint8).tobytes())
                        tokens.append(own)
                if sigs:
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in tokens])]).astype(np.int32)
                    yield pa.record_batch([
                        pa.array(sigs, pa.int64()), pa.array(groups, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(tokens).view(np.int64)),
                    ], ["sig", "grp", "size", "sketch", "tokens"])

    return run


def _could_link(table: pa.Table) -> pa.Table:
    """The members of a cluster that may be similar to another one.

    Two sets differ in at least as many elements as their sketches do in
    counts, so no similar pair is lost.
    """
    size = table["size"].to_numpy().astype(np.int32)
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BINS).astype(np.int16)
    keep = np.zeros(len(size), bool)
    for i in range(len(size) - 1):
        both = size[i] + size[i + 1 :]
        near = np.flatnonzero(100 * np.minimum(size[i], size[i + 1 :]) >= LEAST_PERCENT * np.maximum(size[i], size[i + 1 :]))
        apart = np.abs(sketch[i + 1 + near] - sketch[i]).sum(axis=1, dtype=np.int32)
        # With c in common, 100 * c >= P * (both - c) and apart <= both - 2 * c.
        near = near[(100 + LEAST_PERCENT) * (both[near] - apart).astype(np.int64) >= 2 * LEAST_PERCENT * both[near].astype(np.int64)]
        keep[i] |= len(near) > 0
        keep[i + 1 + near] = True
    return table.select(["hub", "sig"]).filter(pa.array(keep))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    in_order = np.argsort(column, kind="stable")
    row, column = row[in_order], column[in_order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        total += has @ has.T
    return total


def _links(table: pa.Table) -> pa.Table:
    """Links that connect all similar texts of a cell; apart: those that are not connected with the cell's centre."""
    by_sig = {}
    for _, hashes, at in shingle_sets(pa.concat_arrays(table["text"].chunks), SHINGLE_WORDS):
        by_sig |= {_signature(hashes[a:b]): hashes[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())}
    sigs = np.array(sorted(set(table["sig"].to_pylist()) & set(by_sig)), np.int64)
    sets = [by_sig[x] for x in sigs.tolist()]
    size = np.array([len(s) for s in sets], np.float32)
    common = common_counts(sets)
    similar = 100 * common.astype(np.float64) >= LEAST_PERCENT * (size[:, None] + size[None, :] - common)
    centre = table["centre"][0].as_py()
    root, out_a, out_b = np.full(len(sigs), -1), [], []
    for seed in range(len(sigs)):
        if root[seed] >= 0:
            continue
        root[seed], open_ = seed, [seed]
        while open_:
            x = open_.pop()
            new = np.flatnonzero(similar[x] & (root < 0))
            root[new] = seed
            open_.extend(new.tolist())
            out_a.extend([sigs[x]] * len(new))
            out_b.extend(sigs[new])
    apart = sigs[root != root[np.searchsorted(sigs, centre)]] if table["parts"][0].as_py() > 1 and centre in sigs else sigs[:0]
    hub = table["hub"][0].as_py()
    return pa.table({
        "hub": pa.array([hub] * (len(out_a) + len(apart)), pa.int64()),
        "a": pa.array([*out_a, *apart], pa.int64()), "b": pa.array([*out_b, *apart], pa.int64()),
    })


def _compare(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(hub, a, b) from the cells (hub, part, parts, centre, sig, id); a = b marks a text apart from the centre."""
    filled = members.join(texts, "id").select("hub", "part", "parts", "centre", "sig", "text")
    return filled.groupBy("hub", "part").applyInArrow(_links, "hub long, a long, b long")


def _under_hubs(postings: DataFrame) -> DataFrame:
    """(hub, grp) for all groups that share a token (token, grp); the hub is the least group of the token.

    Tokens are sorted with their groups.  Those of very many texts, which the
    counts in their first bits show, are summed up and joined instead, so that
    none of them has to fit a single task.
    """
    common = F.col("token") >= COMMON_TOKEN << 40
    least = F.first("grp").over(Window.partitionBy("token").orderBy("grp"))
    rare = postings.where(~common).select(least.alias("hub"), "grp").where("hub < grp")
    hubs = postings.where(common).groupBy("token").agg(F.min("grp").alias("hub"))
    met = rare.unionByName(postings.where(common).join(hubs, "token").where("hub < grp").select("hub", "grp")).distinct()
    met = store(met, "hubs")
    return met.unionByName(met.select("hub", F.col("hub").alias("grp")).distinct())


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", cell_texts: int = CELL_TEXTS) -> DataFrame:
    """(key, n_shingles, component_id) of every row; component_id is the smallest key that links lead to.

    ``key`` must be a whole number.  A text of fewer than five words has its
    whole sequence as one shingle.  A null or empty text has none and stands
    alone, and so does a text without a link.  Rows that repeat a text are linked with
    one another.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    seen = store(texts.mapInArrow(_describe, "id long, n long, sig long, part int, counts binary"), "texts")
    rows = seen.where("part IS NULL").select("id", "n", "sig")
    summed = seen.where("part IS NOT NULL").select("part", "counts").repartition(COUNT_PARTS, "part").mapInArrow(_add_counts, "part int, counts binary")
    counts = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    for part, packed in summed.collect():
        counts[part] = _unpack(bytes(packed))
    counts = spark.sparkContext.broadcast(np.minimum(counts.ravel(), 2**31 - 1).astype(np.int32))

    prefixes = store(texts.select("text").mapInArrow(_prefixes(counts), "sig long, grp long, size long, sketch binary, tokens array<long>"), "prefixes")
    postings = prefixes.select(F.explode("tokens").alias("token"), "grp")
    under = _under_hubs(postings)
    groups = prefixes.select("grp", "sig").distinct()
    alike = groups.groupBy("grp").agg(F.min("sig").alias("x"), F.max("sig").alias("y")).where("x < y").select(F.col("grp").alias("hub"), "grp")
    members = store(under.unionByName(alike).join(groups, "grp").select("hub", "sig").distinct(), "members")

    size = members.groupBy("hub").agg(F.count("*").alias("texts"), F.min("sig").alias("centre"))
    parts = F.ceil(F.col("texts") / cell_texts).cast("int")
    dealt = members.join(size.select("hub", "centre", parts.alias("parts")), "hub").withColumn("part", F.pmod(F.xxhash64("sig"), F.col("parts")).cast("int"))
    sketches = prefixes.groupBy("sig").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    small = dealt.where("parts = 1").join(sketches, "sig").select("hub", "sig", "size", "sketch")
    small = store(small.groupBy("hub").applyInArrow(_could_link, "hub long, sig long"), "likely")
    ids = rows.groupBy("sig").agg(F.min("id").alias("id"))
    dealt = dealt.where("parts > 1").unionByName(dealt.where("parts = 1").join(small, ["hub", "sig"], "left_semi")).join(ids, "sig")
    # The centre of a large cluster takes part in each of its cells.
    everywhere = dealt.where("parts > 1 AND sig = centre").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = store(_compare(dealt.unionByName(everywhere), texts), "similar")
    links = found.where("a != b").select("a", "b")

    # Texts apart from the centre may be like any other of their cluster.
    apart = found.where("a = b").select("hub", F.col("a").alias("sig")).distinct().join(ids, "sig")
    if not apart.isEmpty():
        lots = apart.groupBy("hub").agg(F.ceil(F.count("*") / cell_texts).cast("int").alias("lots"))
        apart = apart.join(lots, "hub").withColumn("lot", F.pmod(F.xxhash64("sig"), F.col("lots")).cast("int"))
        large = dealt.join(lots, "hub").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        shape = dealt.where("sig = centre").select("hub", "parts", "centre")
        spread = apart.join(shape, "hub").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        cells = large.select("hub", "parts", "centre", "part", "lot", "sig", "id").unionByName(spread.select("hub", "parts", "centre", "part", "lot", "sig", "id"))
        cells = cells.withColumn("part", F.col("lot") * F.col("parts") + F.col("part"))
        links = links.unionByName(_compare(cells, texts).where("a != b").select("a", "b"))

    classes = link_components(links)
    named = rows.join(classes.withColumnRenamed("node", "sig"), "sig", "left").withColumn("class", F.coalesce("component", "sig"))
    named = store(named.select("id", "n", "class"), "classes")
    least = named.where("n > 0").groupBy("class").agg(F.min("id").alias("least"))
    return named.join(least, "class", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are linked with one of a smaller key."""
    later = similar_texts(docs, key, text).where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_later"))
    return docs.join(later, docs[key] == F.col("_later"), "left_anti")
