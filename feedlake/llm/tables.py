"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import new_work_dir


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it as read from there.

    The work is done once, the lineage ends here, and a lost executor costs
    no more than reading the files again.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link in ``links`` (a, b); component is its least reachable node.

    Each turn hangs every node below its least neighbour, shortens the paths
    and replaces the links by links between the parents, so that their number
    falls quickly.  Nothing is gathered by node: a hub with very many links
    costs one row for each task.  Links to a null or to the node itself count
    for nothing.
    """
    a, b = F.col("a"), F.col("b")
    links = store(links.select("a", "b").where(a != b).distinct(), "links")
    labels = None
    while not links.isEmpty():
        least = links.union(links.select(b, a)).groupBy("a").agg(F.min("b").alias("b"))
        parents = store(least.select(a.alias("node"), F.least("a", "b").alias("parent")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        parents = store(parents.join(above, "parent").select("node", F.col("top").alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(up, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        labels = store(labels, "components")
        links = (
            links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("new_a")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("new_b")), "b")
            .where(F.col("new_a") != F.col("new_b"))
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        )
        links = store(links.distinct(), "links")
    if labels is None:
        return links.select(a.alias("node"), b.alias("component"))
    return labels
