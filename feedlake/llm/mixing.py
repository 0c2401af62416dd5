"""Mix sources to target weights: whole passes over a source, then a weighted random part of it.

The random part follows Efraimidis and Spirakis: every document draws an
exponential key, divided by its quality weight, and documents are taken in
the order of their keys, leaving out those that the rest of the source's token
budget has no room for, until no other fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import store

#: A source gives at most this many times its own size.
MOST_PASSES = 3
#: Weights by the sources' order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Key ranges for which sizes are summed before single documents are ordered.
KEY_RANGES = 4096


def text_size(text: str) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(F.col(text), "[ \\t-\\r]+"), "")), F.lit(0)).cast("long")


def prose_weight(text: str) -> Column:
    """A quality weight from 0.1 to 1: the share of letters and white space among the characters of a text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    other = F.regexp_count(whole, F.lit("[!-&(-+/-@\\[-`{-~]"))
    return F.greatest(F.lit(0.1), 1 - other / F.greatest(F.length(whole), F.lit(1)))


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = SOURCE_WEIGHTS) -> dict[str | None, float]:
    """Share the total size among the sources (in code point order, null last) by their weights.

    No target exceeds MOST_PASSES times its source; what is above it is shared
    again by weight among the rest until nothing is above.
    """
    order = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    size = dict(order)
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(order)}
    target: dict[str | None, float] = {}
    left, open_ = float(sum(size.values())), [s for s, _ in order]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > MOST_PASSES * size[s]]
        for s in full or open_:
            target[s] = float(MOST_PASSES * size[s]) if full else unit * weight[s]
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def with_draws(docs: DataFrame, key: str, source: str, text: str, seed: int) -> DataFrame:
    """Add _id, _source, _size and _draw: the exponential key of the document divided by its quality weight."""
    even = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    return docs.withColumns({
        "_id": F.col(key), "_source": F.col(source), "_size": text_size(text), "_draw": -F.log(even) / prose_weight(text),
    }).withColumn("_span", F.floor(F.lit(KEY_RANGES) * (1 - F.exp(-F.col("_draw")))).cast("int"))


def source_cuts(slim: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """One row for each source: its size, target, whole passes, and the runs in the order of draws that spend its budget.

    Sums over ranges of draws find the range in which the budget ends, and only
    the documents of that range are put in order, so that no source is gathered
    in one task.  Spark's driver holds the list of sources: one
    row each, whatever their documents.
    """
    sums = [(r[0], r[1]) for r in slim.groupBy("_source").agg(F.sum("_size")).collect()]
    total, target = dict(sums), source_targets(sums, weights)
    rows = []
    for i, (s, t) in enumerate(target.items()):
        passes = min(MOST_PASSES, int(t // total[s])) if total[s] else 0
        rows.append((s, i, total[s], t, passes, max(0.0, t - passes * total[s])))
    cuts = slim.sparkSession.createDataFrame(rows, "_name string, part int, source_size long, target double, passes int, budget double")
    worded = slim.where("_size > 0").join(F.broadcast(cuts.select("_name", "part")), F.col("_source").eqNullSafe(F.col("_name")))

    # Each turn takes documents by their draws up to the first that does not fit, and the next one goes on after it.
    place = f"struct<_draw: double, _id: {dict(slim.dtypes)['_id']}>"
    cuts = store(cuts.withColumns({
        "gap": F.col("budget"), "after": F.lit(None).cast(place), "runs": F.array().cast(f"array<struct<after: {place}, stop: {place}, most: double>>"),
    }), "mix-cuts")
    while not cuts.where("gap >= 1").isEmpty():
        fits = worded.join(F.broadcast(cuts.where("gap >= 1").select("part", "gap", "after")), "part").where(
            (F.col("_size") <= F.col("gap")) & (F.col("after").isNull() | (_place() > F.col("after"))))
        spans = fits.groupBy("part", "_span").agg(F.sum("_size").alias("span_size"), F.first("gap").alias("gap"))
        earlier = Window.partitionBy("part").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        spans = spans.withColumn("before", F.coalesce(F.sum("span_size").over(earlier), F.lit(0)))
        edges = store(spans.where("before <= gap AND before + span_size > gap").select("part", "_span", "before"), "mix-edges")
        reached = F.col("before") + F.sum("_size").over(Window.partitionBy("part").orderBy("_draw", "_id"))
        ends = fits.join(F.broadcast(edges), ["part", "_span"]).withColumn("reached", reached).groupBy("part").agg(
            F.min(F.when(F.col("reached") > F.col("gap"), _place())).alias("stop"),
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))), F.first("before")).alias("taken"))
        # Without a stop all that is left fits, or nothing is left.
        run = F.array(F.struct("after", "stop", F.col("gap").alias("most")))
        cuts = store(cuts.join(F.broadcast(ends), "part", "left").withColumns({
            "runs": F.when(F.col("gap") >= 1, F.concat("runs", run)).otherwise(F.col("runs")),
            "gap": F.when(F.col("stop").isNull(), 0.0).otherwise(F.col("gap") - F.col("taken")),
            "after": F.col("stop"),
        }).drop("stop", "taken"), "mix-cuts")
    return cuts


def _place() -> Column:
    """A document's place in the order of draws."""
    return F.struct("_draw", "_id")


def _chosen() -> Column:
    """Whether a document is in one of the runs that spend its source's budget."""
    return F.exists("runs", lambda r: (F.col("_size") <= r["most"]) & (r["after"].isNull() | (_place() > r["after"]))
                    & (r["stop"].isNull() | (_place() < r["stop"])))


def with_copies(drawn: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and copies: how often the mix takes a document; never where it has no words."""
    joined = drawn.join(F.broadcast(cuts), F.col("_source").eqNullSafe(F.col("_name")))
    part = _chosen().cast("int")
    return joined.withColumn("copies", F.when(F.col("_size") > 0, F.col("passes") + part).otherwise(0))


def mix_plan(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, copies) of every document.

    Runs agree: the draws depend on ids and seed alone, and rows that repeat an
    id share its draw.  Sources stand in code point order; a null source is one
    of its own, the last.  A null or empty text has size 0 and is never taken.
    """
    slim = store(with_draws(docs, key, source, text, seed).select("_id", "_source", "_size", "_draw", "_span"), "mix")
    return with_copies(slim, source_cuts(slim)).select(
        F.col("_id").alias("id"), F.col("_source").alias("source"), F.col("_size").alias("size"), "source_size", "target", "copies")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7) -> DataFrame:
    """The mixed documents with their own columns: each as many times as the mix takes it, or not at all."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    drawn = with_draws(rows, f"_row.{key}", f"_row.{source}", f"_row.{text}", seed)
    cuts = source_cuts(store(drawn.select("_id", "_source", "_size", "_draw", "_span"), "mix"))
    taken = with_copies(drawn, cuts).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
