"""Schema conventions and shared helpers for document tables.

A document has an integer ``doc_id`` and a ``text``. Null text is treated as empty, and invalid
UTF-8 bytes are read as U+FFFD. Other columns are left unchanged, regardless of name. Results are
keyed by the row's id and a 64-bit hash of its text, so ids may be null or duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from innledger.operators.joins import prefilter_by_keys
from innledger.operators.sieve import split_join_candidates
from innledger.sources.sizing import broadcast_if_small

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def valid_text(column: Column | str = "text") -> Column:
    return coalesce(make_valid_utf8(column), lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null composite key that is equal for rows with the same id and text."""
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(docs["text"]).alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and sanitized ``text``."""
    return docs.select(row_key(docs).alias("key"), valid_text().alias("text"))


def join_texts(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings to their texts on ``key``. With few findings, only their texts are shuffled.

    Duplicate text rows are deduplicated within each task before the shuffle and joined only once.
    """
    candidate_texts = prefilter_by_keys(texts, findings, "key").dropDuplicates(["key"])
    return candidate_texts.join(broadcast_if_small(findings), "key")


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match ``keys`` and rows that can bypass the join."""
    return split_join_candidates(docs, [row_key(docs)], keys.select("key"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``key`` column of ``keys``."""
    candidates, unmatched = split_by_keys(docs, keys)
    keys = broadcast_if_small(keys.select(col("key").alias("unwanted")))
    return candidates.join(
        keys, row_key(candidates) == keys["unwanted"], "left_anti"
    ).union(unmatched)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent word spans ``[start, end)`` for each ``key``.

    Returns ``key``, its sorted ``spans``, and ``n_covered``, the number of words they cover.
    """
    window_prefix = (
        "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "key",
            "start",
            "end",
            f"max(end) OVER ({window_prefix} 1 PRECEDING) AS reach",
        )
        .selectExpr(
            "*",
            f"count_if(start > reach) OVER ({window_prefix} CURRENT ROW) AS stretch",
        )
        .groupBy("key", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS n_covered"),
        )
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, so the result is independent of partitioning."""
    row_hash = xxhash64(*df.columns)
    fraction = 2 * max_rows / max(df.count(), 1)
    # Prefiltering keeps the final top-N input small regardless of the number of partitions.
    candidates = df.where(row_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(row_hash, *df.columns).limit(max_rows)
