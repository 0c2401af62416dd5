"""Prepare a corpus for training: filter, remove repeats, mix sources and encode.

Every stage takes the documents that the stage before it kept, written as
Parquet and read again, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, jaccard, lines, mixing, quality_rules
from feedlake.llm.queries import ranks_path
from feedlake.llm.tables import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return quality_rules.keep_good(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing of their own go."""
    own = lines.remove_repeated_lines(docs, removed="_removed").where((F.col("_removed") == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    length = F.when(F.col("_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return own.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of those that similar texts link."""
    return jaccard.keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks_path()), ranks_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
