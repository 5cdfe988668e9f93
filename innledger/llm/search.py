"""Exact BM25 top-k search, scaling from a few queries to a fraction of the corpus.

Each task builds inverted index segments from the documents it reads, so indexing shuffles only
term counts. A search partitions the segments into shards and the queries into blocks of bounded
size, then runs every block against every shard using block-max WAND. All shards use corpus-wide
statistics, so their scores are comparable and merging their results gives the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
)

from innledger.llm.batches import Columns, iter_chunks, map_batches, map_chunks
from innledger.llm.documents import valid_text
from innledger.llm.wand import BM25, Segment, Shard
from innledger.llm.words import NOT_PUNCTUATION, Words
from innledger.operators.joins import salted_join, lookup
from innledger.sources.scratch import Scratch

_SEGMENT_BYTES = 8 << 20
_SHARDS_PER_TASK = 8
_SEGMENT_SCHEMA = """number bigint, doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>,
    sizes array<int>, postings binary"""


@dataclass(frozen=True)
class InvertedIndex:
    """Compressed posting list ``segments`` and the document frequency ``df`` of each ``term``."""

    segments: DataFrame
    terms: DataFrame

    @staticmethod
    def read(spark: SparkSession, path: str) -> InvertedIndex:
        return InvertedIndex(
            *(spark.read.parquet(f"{path}/{n}") for n in ("segments", "terms"))
        )


def build_index(docs: DataFrame, path: str) -> InvertedIndex:
    """Index the full ``text`` of every document and write the index to a new directory.

    Terms are lowercased runs of letters, digits and non-ASCII characters, stored as 64-bit hashes.
    A null or empty text counts as a document but never matches. Rows with a null ``doc_id`` are
    skipped, duplicate rows are indexed as separate documents, and other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for i, chunk in enumerate(iter_chunks(batches, size=_SEGMENT_BYTES)):
            yield {"number": [chunk["task"][0].as_py() + i], **_build_segment(chunk)}

    spark = docs.sparkSession
    texts = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", valid_text().alias("text"), spark_partition_id().alias("task")
    )
    segments = map_batches(texts, build_segments, _SEGMENT_SCHEMA)
    segments.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/segments"
    )
    sizes = spark.read.parquet(f"{path}/segments").select(
        inline(arrays_zip("terms", "sizes"))
    )
    terms = sizes.groupBy(col("terms").alias("term")).agg(F.sum("sizes").alias("df"))
    terms.write.parquet(f"{path}/terms")
    return InvertedIndex.read(spark, path)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_postings: int = 6_000_000,
    block_terms: int = 4_000_000,
) -> DataFrame:
    """Find the top ``k`` documents for each of the ``queries`` (``query_id``, ``text``).

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Each distinct query term is
    scored once, in single precision, and ties go to the smaller id. Only documents that share a
    term with the query are returned, so a null or empty query yields no rows. Duplicate queries
    yield one set of results, and a null query id is treated like any other. A text shared by
    several queries is searched only once.

    ``shard_postings`` and ``block_terms`` limit per-task memory and do not affect the result.
    """
    if min(k, shard_postings, block_terms) < 1:
        raise ValueError("k, shard_postings and block_terms must be at least 1")
    spark = queries.sparkSession
    scratch = Scratch(queries.sparkSession, "queries")
    texts = queries.select(col("query_id").cast("bigint"), valid_text().alias("text"))
    texts = scratch.save(
        texts.withColumn("key", expr("unhex(left(sha2(text, 256), 32))"))
    )
    query_terms = _with_doc_frequencies(
        texts.select("key", "text").distinct(), index, scratch
    )
    n_terms = query_terms.selectExpr("nvl(sum(size(terms)), 1)").first()[0]
    n_postings = index.terms.selectExpr("nvl(sum(df), 0)").first()[0]
    lengths = index.segments.select(explode("lengths"))
    scorer = BM25(*lengths.selectExpr("count(*)", "nvl(avg(col), 0)").first(), k1, b)

    n_blocks = math.ceil(n_terms / block_terms)
    n_groups = max(
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
        math.ceil(n_postings / (shard_postings * _SHARDS_PER_TASK)),
    )
    query_terms = query_terms.withColumn("block", pmod(F.hash("key"), lit(n_blocks)))
    query_terms = query_terms.withColumn(
        "group", expr(f"explode(sequence(0, {n_groups - 1}))")
    )
    segments = index.segments.select(struct("*").alias("segment"))
    segments = segments.withColumn("group", col("segment.number") % n_groups)
    segments = segments.withColumn(
        "block", expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    partitioned = (
        query_terms.unionByName(segments, allowMissingColumns=True)
        .withColumn("cell", expr(f"int(block * {n_groups} + group)"))
        .repartitionById(n_blocks * n_groups, "cell")
        .sortWithinPartitions("cell", col("segment").isNotNull())
    )

    def run_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield from _search_partition(batches, scorer, k, shard_postings)

    hits = map_batches(
        partitioned, run_queries, "key binary, doc_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "doc_id"))
    top_k = hits.withColumn("rank", rank).where(col("rank") <= k)
    results = salted_join(
        texts.select("query_id", "key").distinct(), top_k, "key", "query_id"
    )
    return results.select("query_id", "rank", "doc_id", "score")


def _postings(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, the sorted terms, and each posting's term index, text index and count.

    Postings are ordered by term, then by text.
    """
    words = Words.of(pc.utf8_lower(texts), NOT_PUNCTUATION)
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    terms, term_idx = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    pairs = term_idx[encoded.indices.to_numpy()] * len(texts) + words.owners()
    pairs, counts = np.unique(pairs, return_counts=True)
    return words, terms, *np.divmod(pairs, len(texts)), counts


def _build_segment(chunk: pa.RecordBatch) -> Columns:
    words, terms, term_idx, docs, counts = _postings(chunk["text"])
    packed = np.concatenate([docs, counts], dtype=np.int32)
    return {
        "doc_ids": [chunk["doc_id"].to_numpy().astype(np.int64)],
        "lengths": [words.counts()],
        "terms": [terms],
        "sizes": [np.bincount(term_idx).astype(np.int32)],
        "postings": [pa.compress(packed, "zstd", asbytes=True)],
    }


def _unpack_segment(row: pa.StructScalar) -> Segment:
    arrays = {
        name: row[name].values.to_numpy()
        for name in ("doc_ids", "lengths", "terms", "sizes")
    }
    packed = pa.decompress(
        row["postings"].as_buffer(), 8 * arrays["sizes"].sum(), "zstd"
    )
    docs, counts = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        for values in np.split(np.frombuffer(packed, np.int32), 2)
    )
    return Segment(**arrays, docs=docs, counts=counts)


def _with_doc_frequencies(
    texts: DataFrame, index: InvertedIndex, scratch: Scratch
) -> DataFrame:
    """Return each text's ``key``, its indexed ``terms`` and their document frequencies ``dfs``."""

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        _, terms, term_idx, text_idx, _ = _postings(chunk["text"])
        return {"key": chunk["key"].take(text_idx), "term": terms[term_idx]}

    terms = scratch.save(map_chunks(texts, tokenize, "key binary, term bigint"))
    indexed_terms = lookup(terms, index.terms, "term", "key", "inner").groupBy("key")
    term_lists = indexed_terms.agg(expr("collect_list(struct(term, df)) AS known"))
    return scratch.save(
        term_lists.selectExpr("key", "known.term AS terms", "known.df AS dfs")
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], scorer: BM25, k: int, shard_postings: int
) -> Iterator[Columns]:
    """Run a partition's queries against the segment rows that follow them, one shard at a time."""
    query_batches, segments = [], iter(())
    for batch in batches:
        query_batches.append(
            batch.select(["key", "terms", "dfs"])[: batch["segment"].null_count]
        )
        if len(query_batches[-1]) < len(batch):
            rows = (row for b in chain([batch], batches) for row in b["segment"])
            segments = (_unpack_segment(row) for row in rows if row.is_valid)
            break
    if not any(map(len, query_batches)):
        return
    keys, queries, terms, doc_freqs = _encode_query_terms(
        pa.concat_batches(query_batches)
    )
    query_batches.clear()

    # Queries with the same most frequent terms tend to read the same blocks, so sort them next to
    # each other to compute their score bounds together.
    query_order = sorted(
        range(len(queries)),
        key=lambda i: np.sort(doc_freqs[queries[i]])[:-5:-1].tolist(),
    )
    keys, queries = keys.take(query_order), [queries[i] for i in query_order]
    top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    for shard_segments in _iter_shards(segments, shard_postings):
        shard = Shard(shard_segments, terms, scorer.idf(doc_freqs), scorer)
        shard_segments.clear()
        thresholds = [scores[-1] if len(scores) == k else 0.0 for _, scores in top_k]
        for i, (shard_doc_ids, shard_scores) in enumerate(
            shard.tops(queries, k, thresholds)
        ):
            doc_ids, scores = top_k[i]
            doc_ids, scores = np.append(doc_ids, shard_doc_ids), np.append(
                scores, shard_scores
            )
            order = np.lexsort((doc_ids, -scores))[:k]
            top_k[i] = doc_ids[order], scores[order]
        del shard
    doc_ids, scores = zip(*top_k)
    key = keys.take(
        np.repeat(np.arange(len(keys)), [len(query_scores) for query_scores in scores])
    )
    yield {
        "key": key,
        "doc_id": np.concatenate(doc_ids),
        "score": np.concatenate(scores),
    }


def _encode_query_terms(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the keys, distinct term indices per query, sorted terms and document frequencies."""
    encoded = batch["terms"].flatten().dictionary_encode()
    terms, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_idx = inverse.astype(np.int32)[encoded.indices.to_numpy()]
    doc_freqs = np.empty(len(terms))
    doc_freqs[term_idx] = batch["dfs"].flatten().to_numpy()
    queries = np.split(
        term_idx, batch["terms"].value_lengths().to_numpy().cumsum()[:-1]
    )
    return batch["key"], [np.unique(query) for query in queries], terms, doc_freqs


def _iter_shards(
    segments: Iterable[Segment], target_postings: int
) -> Iterator[list[Segment]]:
    shard: list[Segment] = []
    for segment in segments:
        shard.append(segment)
        if sum(len(seg.docs) + len(seg.doc_ids) for seg in shard) >= target_postings:
            yield shard
            shard = []
    if shard:
        yield shard
