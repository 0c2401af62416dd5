"""Remove passages of whole lines that an earlier text, or the same one, already has.

Winnowing over line hashes: in every run of lines that just reaches the least
length, the smallest line hash is a fingerprint.  Any longer passage that two
texts share holds such a run, so both have its fingerprint.  Runs with a
shared fingerprint are compared as wholes, one starting at each line, which
extends a match line by line in both directions.  What repeats an earlier run is
removed.  All of it is DataFrame work on hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words (separated by blanks) that a repeated passage has at least.
LEAST_WORDS = 50


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(id, of, places): the places of lines to remove from the text ``id`` whose hash is ``of``.

    Earlier means a smaller id, then a smaller place.  Rows that repeat id and
    text count as one text.
    """
    # Copies may differ in their line ends and in blanks at either end of a line.
    line = F.btrim(F.col("line"), F.lit(" \t\r"))
    lines = docs.where(F.col(text) != "").select(F.col(key).alias("id"), _text_key(F.col(text)).alias("of"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.where(line != "").select(
        "id", "of", "place", F.xxhash64(line).alias("hash"),
        (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"),
    )
    one = ["id", "of"]
    lines = lines.repartition(*one).groupBy(*one, "place").agg(F.first("hash").alias("hash"), F.first("words").alias("words"))
    in_text = Window.partitionBy(*one).orderBy("place")
    lines = lines.withColumn("start", F.coalesce(F.sum("words").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    run = Window.partitionBy(*one).orderBy("start").rangeBetween(0, least_words - 1)
    runs = lines.withColumns({
        "mark": F.min("hash").over(run), "whole": F.xxhash64(F.collect_list("hash").over(run)), "run_words": F.sum("words").over(run),
    }).where(F.col("run_words") >= least_words).select(*one, "start", "mark", "whole")

    at = F.struct(*one, "start")
    shared = runs.groupBy("mark").agg(F.min(at).alias("x"), F.max(at).alias("y")).where("x < y").select("mark")
    met = runs.join(shared, "mark").select(*one, "start", "whole")
    first = met.groupBy("whole").agg(F.min(at).alias("x"), F.max(at).alias("y")).where("x < y").select("whole", "x")
    later = met.join(first, "whole").where(at > F.col("x")).select(*one, "start", F.lit(1).alias("again"))

    # A line goes if a repeated run begins at it or less than the least length before it.
    touched = lines.select(*one, "place", "start", F.lit(0).alias("again")).join(later.select(*one).distinct(), one, "left_semi")
    marked = touched.unionByName(later.withColumn("place", F.lit(None).cast("int")), allowMissingColumns=True)
    reach = Window.partitionBy(*one).orderBy("start").rangeBetween(1 - least_words, 0)
    gone = marked.withColumn("gone", F.max("again").over(reach)).where("gone = 1 AND place IS NOT NULL")
    return gone.groupBy(*one).agg(F.collect_list("place").alias("places"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                          removed: str | None = None) -> DataFrame:
    """The documents without repeated passages of ``least_words`` or more; the first occurrence of each stays.

    Every row stays, with its columns; one whose lines all repeat has an empty
    text.  Null and empty texts stay as they are, and so do rows with a null
    key.  ``removed`` names a column for the number of removed lines.
    """
    gone = repeated_lines(docs.where(F.col(key).isNotNull()), key, text, least_words).select(
        F.col("id").alias("_id"), F.col("of").alias("_of"), F.col("places").alias("_places"))
    joined = docs.join(gone, (docs[key] == F.col("_id")) & (_text_key(docs[text]) == F.col("_of")), "left")
    joined = joined.withColumn("_lines", F.when(F.col("_places").isNotNull(), F.split(docs[text], "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_places")
    joined = joined.withColumn("_text", F.when(
        F.col("_places").isNotNull(), F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")).otherwise(docs[text]))
    columns = [F.col("_text").alias(text) if c == text else docs[c] for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)
