"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Null or empty text, null or duplicate
ids and empty tables are handled as documented by the operators in ``innledger.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from innledger.llm.bpe import Vocabulary, encode
from innledger.llm.decontamination import decontaminate
from innledger.llm.documents import read_table
from innledger.llm.near_duplicates import drop_near_duplicates
from innledger.llm.substrings import remove_repeated_passages
from innledger.llm.toxicity import is_held_out, train_toxicity
from innledger.llm.words import WHITE_SPACE
from innledger.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and ``labels``, and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return train_toxicity(docs, labels).drop_toxic(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    If the ``n_chars`` column is present, it is recomputed for shortened documents.
    """
    original_row = struct("*").withField("text", lit("")).alias("given")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", original_row))
    is_unchanged = col("n_removed") == 0
    doc = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", when(is_unchanged, col("given.n_chars")).otherwise(n_chars)
        )
    retained_docs = deduplicated.where(
        is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return retained_docs.select(doc.alias("doc")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with ``benchmark``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    Encoding uses the most non-heap memory of any stage, so Arrow batches sent to Python are
    capped at 4 MB unless the session already sets a limit.
    """
    batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(batch_limit_key, spark.conf.get(batch_limit_key, "4m"))
    encoded = encode(docs, Vocabulary.load())
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result under ``spark.checkpoint.dir``.

    The result stays readable until the application ends; those of earlier stages are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark, "corpus").save(final_stage(spark, docs, sf_dir))
