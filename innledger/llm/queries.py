"""Queries that run the operators with production settings on a directory of ``<table>.parquet``.

Long outputs are reduced to counts and digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from innledger.llm.bpe import Vocabulary, round_trip
from innledger.llm.decontamination import find_contamination
from innledger.llm.documents import read_table, valid_text
from innledger.llm.main_text import extract_main_text
from innledger.llm.near_duplicates import near_duplicate_clusters
from innledger.llm.search import build_index, search
from innledger.llm.substrings import remove_repeated_passages
from innledger.llm.toxicity import is_held_out, train_toxicity
from innledger.llm.words import WHITE_SPACE
from innledger.sources.scratch import Scratch


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the 20% holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.where(~is_held_out()))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates. Each cluster's smallest id is its label and is flagged ``keep``."""
    clusters = near_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        size("round_trip.token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("round_trip.token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        sha2("round_trip.text", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and summarise the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    remaining_words = regexp_extract_all(valid_text(), lit(f"[^{WHITE_SPACE}]+"), 0)
    return deduplicated.select(
        "doc_id", "n_removed", remaining_words.alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        _digest(col("kept"), " ").alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word benchmark matches and summarise the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document."""
    docs = read_table(spark, data_dir, "documents")
    index = build_index(docs, Scratch(spark, "search").path("index"))
    return search(
        index, docs.where("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _digest(parts: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, parts), 256)
