"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every round each node takes the
least label among itself and its neighbours, then the label of its label.
Labels only decrease and always name a node of the same component, so the
fixed point labels every node with its component's least node; pointer
jumping makes long chains (a bus route is a path of stops) converge in a
logarithmic number of rounds instead of one round per hop.  Each round's
labels are checkpointed, so lineage stays one round deep and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint_root

MAX_ROUNDS = 200


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node with an edge; component is the least node id reachable."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    nodes = sym.select(F.col("a").alias("node")).distinct()
    labels = sym.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("label")
    ).checkpoint()
    for _ in range(max_rounds):
        neighbour = sym.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("n")
        )
        step = labels.join(neighbour, "node", "left").select("node", F.least("label", F.coalesce("n", "label")).alias("label"))
        jumped = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        ).checkpoint()
        changed = jumped.alias("x").join(labels.alias("y"), "node").filter(F.col("x.label") != F.col("y.label")).limit(1).count()
        labels = jumped
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return nodes.join(labels, "node").select("node", F.col("label").alias("component"))


def least_costs(links: DataFrame, src: str = "src", dst: str = "dst", cost: str = "cost") -> DataFrame:
    """(src, dst, cost): the cheapest way along directed links from each node to every other that it reaches.

    Costs are not negative.  Each turn lengthens by one link only the ways
    found or improved in the turn before, so the work follows the pairs that
    still change, and ends when none does.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    steps = links.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.min(cost).alias("cost")).checkpoint()
    onward = steps.select(F.col("src").alias("dst"), F.col("dst").alias("_next"), F.col("cost").alias("_step"))
    best = latest = steps
    while not latest.isEmpty():
        longer = latest.join(onward, "dst").where("src != _next").groupBy("src", F.col("_next").alias("dst")).agg(
            F.min(F.col("cost") + F.col("_step")).alias("cost"))
        known = best.select("src", "dst", F.col("cost").alias("_known"))
        latest = longer.join(known, ["src", "dst"], "left").where("_known IS NULL OR cost < _known").select("src", "dst", "cost").checkpoint()
        best = best.join(latest, ["src", "dst"], "left_anti").unionByName(latest).checkpoint()
    return best
