"""Exact substring deduplication across documents using super-k-mer partitioning.

A window's minimiser is its smallest n-gram hash. Consecutive windows usually share a minimiser and
are shuffled to its bucket as one packed string, a super-k-mer (Li et al., "Memory Efficient Minimum
Substring Partitioning", 2013). Identical windows always land in the same bucket, where sorting them
by their words identifies the earliest document containing each one.

Buckets are counted before any text is shuffled. Single-document buckets are never packed, which
skips most of the corpus. Oversized buckets are salted into sub-buckets. Each sub-bucket marks all
but the earliest document for every window as duplicates, and only the remaining occurrences are
compared across sub-buckets, by SHA-256.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from innledger.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    concat_ranges,
)
from innledger.llm.documents import (
    KEY_TYPE,
    keyed_texts,
    merge_spans,
    split_by_keys,
    row_key,
    valid_text,
    join_texts,
)
from innledger.llm.words import WHITE_SPACE, Words, minimiser_runs
from innledger.operators.joins import lookup
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, gram: int = 12, bucket_size: int = 2000
) -> DataFrame:
    """Remove all words in any window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and repeats within a document are kept. ``gram`` (words per
    minimiser) and ``bucket_size`` (super-k-mers sorted together) do not affect the result.

    Every row is returned with the deduplicated ``text``, ``removed_spans`` (0-based, end-exclusive
    word offsets in the input) and ``n_removed``, replacing any columns with those names. Whitespace
    between remaining words is preserved, and a text with no removals is unchanged, even if null.
    Rows with a null ``doc_id`` are excluded from matching. Rows with the same id are not
    deduplicated against each other. Duplicate rows are evaluated once and get the same removals.
    """
    if min(window, gram, bucket_size) < 1:
        raise ValueError("window, gram and bucket_size must be at least 1")
    spans = _find_repeated_spans(docs, window, min(gram, window), bucket_size)
    candidates, unaffected = (
        part.select(struct("*").alias("doc"), row_key(part).alias("key"))
        for part in split_by_keys(docs, spans)
    )
    text = when(col("spans").isNull(), col("doc.text")).otherwise(
        _remove_spans(valid_text("doc.text"), col("spans"))
    )
    doc = (
        col("doc")
        .withField("text", text)
        .withField("removed_spans", coalesce("spans", array()))
        .withField("n_removed", coalesce("n_covered", lit(0)))
    )
    joined = candidates.join(broadcast_if_small(spans), "key", "left")
    rows = joined.unionByName(unaffected, allowMissingColumns=True)
    return rows.select(doc.alias("doc")).select("doc.*")


def _find_repeated_spans(
    docs: DataFrame, window: int, gram: int, bucket_size: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = keyed_texts(docs.where(col("doc_id").isNotNull()))
    with Scratch(spark, "super-k-mers") as scratch:
        runs = scratch.save(_super_kmers(texts, window, gram))
        assignments = scratch.save(_assign_buckets(runs, bucket_size, scratch))
        packed = _pack_super_kmers(join_texts(texts, assignments))
        classified = scratch.save(_sorted_in_buckets(packed, window))

        unresolved = classified.where("digest IS NOT NULL")
        min_doc_ids = unresolved.groupBy("digest").agg(
            F.min("key.doc_id").alias("earliest")
        )
        cross_bucket_duplicates = lookup(
            unresolved, min_doc_ids, "digest", ["key", "start"]
        ).where("key.doc_id > earliest")
        duplicates = classified.where("digest IS NULL").unionByName(
            cross_bucket_duplicates.drop("earliest")
        )
        return Scratch(spark, "repeated-spans").save(merge_spans(duplicates))


def _super_kmers(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def find_runs(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        runs = minimiser_runs(words, words.hashes(), window, gram)
        return {"key": chunk["key"].take(runs.text), **vars(runs)}

    return map_chunks(
        texts, find_runs, f"key {KEY_TYPE}, start int, n_words int, minimiser bigint"
    )


def _assign_buckets(runs: DataFrame, bucket_size: int, scratch: Scratch) -> DataFrame:
    """Bucket the super-k-mers whose minimiser occurs in multiple documents, grouped by document."""
    shared = scratch.save(
        runs.groupBy("minimiser")
        .agg(
            ceil(count("*") / bucket_size).alias("pieces"),
            expr("min(key.doc_id) < max(key.doc_id) AS is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    assignment = struct(
        "start",
        "n_words",
        expr("xxhash64(minimiser, pmod(xxhash64(key, start), pieces)) AS bucket"),
        expr("pieces > 1 AS is_piece"),
    )
    shared_runs = lookup(runs, shared, "minimiser", ["key", "start"], "inner")
    return shared_runs.groupBy("key").agg(collect_set(assignment).alias("routes"))


def _pack_super_kmers(routed_texts: DataFrame) -> DataFrame:
    def pack(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        text_idx = chunk["routes"].value_parent_indices().to_numpy()
        start, n_words, bucket, is_salted = chunk["routes"].flatten().flatten()
        return {
            "bucket": bucket,
            "is_piece": is_salted,
            "key": chunk["key"].take(text_idx),
            "start": start,
            "packed": words.joined(
                words.bounds[text_idx] + start.to_numpy(), n_words.to_numpy()
            ),
        }

    schema = (
        f"bucket bigint, is_piece boolean, key {KEY_TYPE}, start int, packed string"
    )
    return map_chunks(routed_texts, pack, schema)


def _sorted_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """Return confirmed duplicate spans (null ``digest``) and unresolved windows with a digest."""

    def classify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _chunk_by_bucket(batches):
            yield from _classify_windows(chunk, window)

    partitioned = packed.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        partitioned,
        classify_partition,
        f"key {KEY_TYPE}, start int, end int, digest binary",
    )


def _chunk_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks split only at bucket boundaries. The input must be sorted by bucket."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, "packed"):
        bucket = chunk["bucket"].to_numpy()
        if buffer and buffer[0]["bucket"][0].as_py() != bucket[-1]:
            split_idx = int(np.searchsorted(bucket, bucket[-1]))
            yield pa.concat_batches([*buffer, chunk[:split_idx]])
            buffer, chunk = [], chunk[split_idx:]
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _classify_windows(rows: pa.RecordBatch, window: int) -> Iterator[Columns]:
    words = Words.of(rows["packed"])
    n_windows = words.counts() - window + 1
    first_word = concat_ranges(words.bounds[:-1], n_windows)
    row = np.repeat(np.arange(len(rows)), n_windows)
    start = first_word - words.bounds[row] + rows["start"].to_numpy()[row]
    doc_id = rows["key"].field("doc_id").to_numpy()[row]

    codes = (
        words.take(np.arange(words.bounds[-1])).dictionary_encode().indices.to_numpy()
    )
    windows = sliding_window_view(codes, window)[first_word]
    order = np.argsort(windows.view(f"V{windows.strides[0]}").ravel(), kind="stable")
    windows = windows[order]
    group_starts = np.flatnonzero(
        np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    )
    group_sizes = np.diff(group_starts, append=len(order))
    min_doc_id = np.empty_like(doc_id)
    min_doc_id[order] = np.repeat(
        np.minimum.reduceat(doc_id[order], group_starts), group_sizes
    )

    is_duplicate = doc_id > min_doc_id
    continues = is_duplicate[:-1] & is_duplicate[1:] & (row[:-1] == row[1:])
    is_span_start = is_duplicate & ~np.append(False, continues)
    is_span_end = is_duplicate & ~np.append(continues, False)
    yield {
        "key": rows["key"].take(row[is_span_start]),
        "start": start[is_span_start],
        "end": start[is_span_end] + window,
        "digest": pa.nulls(is_span_start.sum()),
    }

    is_unresolved = ~is_duplicate & rows["is_piece"].to_numpy(zero_copy_only=False)[row]
    byte_starts = words.edges[2 * first_word[is_unresolved]].tolist()
    byte_ends = words.edges[2 * (first_word[is_unresolved] + window) - 1].tolist()
    yield {
        "key": rows["key"].take(row[is_unresolved]),
        "start": start[is_unresolved],
        "end": start[is_unresolved] + window,
        "digest": [
            hashlib.sha256(words.data[a:b]).digest()
            for a, b in zip(byte_starts, byte_ends)
        ],
    }


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""

    def join_remaining(parts: Column) -> Column:
        """Join the parts outside the spans.

        ``parts`` alternates between whitespace and words, starting and ending with whitespace.
        """
        last = size(parts) - 1

        def get_removal_start(span: Column) -> Column:
            trim_leading = (2 * span["end"] == last) & (span["start"] > 0)
            return 2 * span["start"] + when(trim_leading, 0).otherwise(1)

        starts = array_prepend(
            transform(spans, lambda s: least(2 * s["end"] + 1, last)), 0
        )
        stops = array_append(transform(spans, get_removal_start), last + 1)
        slices = zip_with(starts, stops, lambda a, b: F.slice(parts, a + 1, b - a))
        return concat_ws("", flatten(slices))

    padded = concat(lit(" "), text, lit(" "))
    parts = regexp_extract_all(padded, lit(rf"[{WHITE_SPACE}]+|[^{WHITE_SPACE}]+"), 0)
    # Pass the parts as a lambda argument so the text is split once rather than once per span.
    return regexp_replace(transform(array(parts), join_remaining)[0], r"\A | \z", "")
