"""Ready-made runs of the operators over the text tables, each a function of ``(spark, folder of tables)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, jaccard, licenses, lines, main_text, mixing, privacy, quality_model, quality_rules, topk, urls, whitening

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return urls.filter_urls(_table(spark, tables_dir, "pages"), "page_id", "url", "html")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes decoded from them."""
    tokens = bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks_path())
    return bpe.decode_ids(tokens, ranks_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the basic rules, and whether it is kept."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.array(*[F.lit(name) for name in quality_rules.BASE_RULES])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", base).alias("base_failed"), "kept", "failed",
    )


def search_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.top_scores(vectors.where("vec_id % 20 = 0"), vectors).withColumnRenamed("id", "vec_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with the size and target of its source."""
    plan = mixing.mix_plan(_table(spark, tables_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest document that similar texts lead to."""
    return jaccard.similar_texts(_table(spark, tables_dir, "documents"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have, and how many lines went."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, removed="removed_lines")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside one fold in four by the ids' check sums."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_model.score_quality(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = privacy.sanitise(_table(spark, tables_dir, "documents"), with_text=False)
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"size(filter(spans, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    base = listed.format(f"filter(spans, x -> x.kind <> '{privacy.TERM}')")
    return found.select("doc_id", *counts, F.sha2(F.expr(base), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    found = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector along the four strongest components, fitted to the distinct vectors."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
