"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each window of words is kept as its fingerprint (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Identical windows have identical fingerprints, so joining the two
sides on fingerprint finds every shared span at least one window long. Each hit is then expanded
to the full windows that selected it, and these are compared word for word, so hash collisions
cannot affect the result. This comparison is also a join, which avoids pairing every document with
every item when many of them share a phrase.

Documents are scanned once and their texts are not shuffled. A fixed-size bitmap filters out nearly
all fingerprints that are absent from the benchmark before they leave the task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    split,
)

from innledger.llm.batches import Columns, to_list_array, map_chunks
from innledger.llm.documents import (
    KEY_TYPE,
    keyed_texts,
    merge_spans,
    valid_text,
    exclude_keys,
)
from innledger.llm.words import NOT_PUNCTUATION, MinimiserRuns, Words, minimiser_runs
from innledger.operators.joins import salted_join, lookup
from innledger.sources.scratch import Scratch

_BITMAP_BITS = 1 << 24
_FINGERPRINT_SCHEMA = "fingerprint bigint, width int, start int, passage string"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find the words in each row of ``docs`` that match a window of a ``benchmark`` item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_size`` consecutive words of an item (``item_id``, ``text``), or the whole item if it is
    shorter. ``ngram_size`` only affects how many fingerprints are compared, never the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words (zero-based,
    half-open) and the sorted, distinct ``item_ids``. Null and empty texts on either side have no
    words and match nothing. An item with a null id still matches but is not listed. Rows with a
    null or duplicate ``doc_id`` are each evaluated on their own text. Other columns are ignored.
    """
    return _find_contaminated_spans(docs, benchmark, window_size, ngram_size).select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, where :func:`find_contamination` finds no match."""
    contaminated_keys = (
        _find_contaminated_spans(docs, benchmark, window_size, ngram_size)
        .where("n_hit > 0")
        .select("key")
    )
    return exclude_keys(
        docs, Scratch(docs.sparkSession, "contaminated").save(contaminated_keys)
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    if min(window_size, ngram_size) < 1:
        raise ValueError("window and gram must be at least 1")
    scratch = Scratch(docs.sparkSession, "winnowing")
    item_fingerprints = scratch.save(
        _item_fingerprints(benchmark, window_size, ngram_size)
    )
    doc_fingerprints = scratch.save(
        _document_fingerprints(docs, item_fingerprints, ngram_size)
    )

    candidates = doc_fingerprints.select("key", inline("fingerprints"))
    benchmark_keys = item_fingerprints.select("fingerprint", "width").distinct()
    hits = lookup(
        candidates, benchmark_keys, ["fingerprint", "width"], ["key", "start"], "inner"
    )
    item_windows = (
        _expand_to_windows(item_fingerprints, "item_id")
        .select("words", "item_id")
        .distinct()
    )
    doc_windows = _expand_to_windows(hits, "key")
    item_phrases = item_windows.select("words").distinct()
    matches = scratch.save(
        lookup(doc_windows, item_phrases, "words", ["key", "start"], "inner").distinct()
    )

    matched_items = (
        salted_join(
            matches.select("key", "words").distinct(), item_windows, "words", "key"
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contamination = merge_spans(matches).join(matched_items, "key")
    return doc_fingerprints.join(contamination, "key", "left").select(
        "key",
        "n_words",
        coalesce("n_covered", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _item_fingerprints(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def winnow(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch)
        hashes = words.hashes()
        widths = np.minimum(words.counts(), window_size)
        runs_by_width = {}
        for width in np.unique(widths[widths > 0]).tolist():
            runs = minimiser_runs(words, hashes, width, min(ngram_size, width))
            runs_by_width[width] = runs.where(widths[runs.text] == width)
        return {
            "item_id": batch["item_id"],
            "fingerprints": _group_fingerprints_by_text(words, runs_by_width),
        }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = benchmark.select("item_id", valid_text().alias("text"))
    schema = f"item_id {id_type}, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return map_chunks(texts, winnow, schema).select("item_id", inline("fingerprints"))


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, ngram_size: int
) -> DataFrame:
    """Fingerprint documents at each window width in the benchmark and prefilter with the bitmap."""
    widths = item_fingerprints.agg(collect_set("width")).first()[0]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(item_fingerprints))

    def winnow(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch)
        hashes, runs_by_width = words.hashes(), {}
        for width in widths:
            runs = minimiser_runs(words, hashes, width, min(ngram_size, width))
            bit = runs.minimiser % _BITMAP_BITS
            runs_by_width[width] = runs.where(
                (bitmap.value[bit // 64] >> bit % 64) & 1 == 1
            )
        fingerprints = _group_fingerprints_by_text(words, runs_by_width)
        return {
            "key": batch["key"],
            "n_words": words.counts(),
            "fingerprints": fingerprints,
        }

    schema = f"key {KEY_TYPE}, n_words bigint, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return map_chunks(keyed_texts(docs), winnow, schema)


def _build_bitmap(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set per fingerprint. It is 2 MB regardless of benchmark size."""
    cells = (
        item_fingerprints.selectExpr(f"pmod(fingerprint, {_BITMAP_BITS}) AS bit")
        .groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Expand each fingerprint to the windows in which it is the minimum hash."""
    return (
        fingerprints.withColumn("passage", split("passage", " "))
        .withColumn("shift", expr("explode(sequence(0, size(passage) - width))"))
        .selectExpr(
            id_col,
            "start + shift AS start",
            "start + shift + width AS end",
            "array_join(slice(passage, shift + 1, width), ' ') AS words",
        )
    )


def _tokenize(batch: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(batch["text"]), NOT_PUNCTUATION)


def _group_fingerprints_by_text(
    words: Words, runs_by_width: dict[int, MinimiserRuns]
) -> pa.Array:
    """Return one list of fingerprints per text, each with the passage its windows cover."""
    n_texts = len(words.counts())
    if not runs_by_width:
        return pa.array([[]] * n_texts)
    fingerprint_arrays = [
        pa.StructArray.from_arrays(
            [
                runs.minimiser,
                np.full(len(runs.text), width),
                runs.start,
                words.joined(words.bounds[runs.text] + runs.start, runs.n_words),
            ],
            ["fingerprint", "width", "start", "passage"],
        )
        for width, runs in runs_by_width.items()
    ]
    text_indices = np.concatenate([runs.text for runs in runs_by_width.values()])
    sorted_fingerprints = pa.concat_arrays(fingerprint_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return to_list_array(
        sorted_fingerprints, np.bincount(text_indices, minlength=n_texts)
    )
