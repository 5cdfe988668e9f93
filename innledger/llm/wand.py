"""An in-memory inverted index shard, searched with block-max WAND.

WAND scores a document only if the upper bounds of its terms reach the threshold, the k-th best
score so far. Block maxima tighten those bounds to the block containing the document (Ding and
Suel, "Faster top-k document retrieval using block-max indexes", 2011). Here blocks are document
ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013), so all pivots in a
shard are found with a few vectorized operations instead of advancing one cursor at a time.

A document-length query has a term in nearly every block, so block maxima prune little unless a
block's documents share a vocabulary. Documents are therefore clustered into blocks by vocabulary,
and blocks that cannot be skipped get tight bounds from one matrix product batched across queries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from innledger.llm.batches import counts_to_offsets, concat_ranges

_NUM_BLOCKS = 12
_NUM_CLUSTERING_TERMS = 192

_LONG_LIST_SHARE = 1 / 16
_MIN_LONG_LIST_SIZE = 16
_CELLS_PER_POSTING = 4
_BOUNDS_BATCH_SIZE = 1 << 22
_SKIPPED_SHARE = 0.5
"""Maximum fraction of the threshold that a skipped block's long lists may contribute.

Higher values leave more pivots to score.
"""

_FLOAT32_EPSILON = 2.0**-23
"""Bounds are summed in float32 and may underestimate a score by this relative error per term."""

_QUANTIZATION_SCALE = 2.0**30
_POSTING_DTYPE = np.dtype([("doc", np.int32), ("impact", np.float32)])
_RUN = 4
"""Postings per run. Short lists are padded to whole runs, and each run is fetched in one step."""


@dataclass(frozen=True)
class Segment:
    """Posting lists for a set of documents, which are numbered by their index in ``doc_ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    """Length of each term's posting list. The lists are concatenated in ``docs`` and ``counts``."""
    docs: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BM25:
    """The BM25 scoring function, with corpus-wide statistics."""

    n_docs: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def impacts(
        self, idf: np.ndarray, tf: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return term scores, quantized so that sums and ties are exact in any summation order."""
        norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        scores = idf * tf * (self.k1 + 1) / (tf + norm)
        return (np.ceil(scores * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE).astype(
            np.float32
        )


class Shard:
    """Segments merged into scored posting lists, restricted to the sorted query ``terms``.

    In a block where a posting list is long, it is stored as a dense column of the block's matrix,
    along with its block maximum. The term's remaining postings form its sparse short list.
    """

    def __init__(
        self, segments: list[Segment], terms: np.ndarray, idf: np.ndarray, scorer: BM25
    ) -> None:
        term_matches = [
            _intersect_indices(terms, segment.terms) for segment in segments
        ]
        sizes = np.zeros(len(terms), np.int64)
        for segment, (local_idx, term_idx) in zip(segments, term_matches):
            sizes[term_idx] += segment.sizes[local_idx]
        segment_ends = counts_to_offsets(
            [len(segment.lengths) for segment in segments]
        )[1:]
        block_ids = _cluster_by_vocabulary(
            segments, terms[np.sort(np.argsort(-sizes)[:_NUM_CLUSTERING_TERMS])]
        )
        order = np.argsort(block_ids, kind="stable")
        self._doc_ids = np.concatenate([segment.doc_ids for segment in segments])[order]
        self._block_of = block_ids[order]
        self._width = len(order)
        block_sizes = np.bincount(block_ids, minlength=_NUM_BLOCKS)
        self.pivots_scored = self.blocks_skipped = 0

        long_terms, counts = _find_long_posting_lists(
            segments,
            term_matches,
            sizes,
            np.split(block_ids, segment_ends),
            block_sizes,
        )
        sizes[long_terms] -= counts.sum(axis=1)
        self._long_of = np.full(len(terms), -1)
        self._long_of[long_terms] = np.arange(len(long_terms))
        # Each block's column 0 and the last row here stay zero, as sentinels for all other terms.
        self._column_of = np.zeros((len(long_terms) + 1, _NUM_BLOCKS), np.int32)
        self._column_of[:-1] = np.where(counts, np.cumsum(counts > 0, axis=0), 0)
        n_columns = self._column_of.max(axis=0) + 1
        self._first_cell = counts_to_offsets(n_columns[self._block_of])
        self._cells = np.zeros(self._first_cell[-1], np.float32)

        self._runs = -(-sizes // _RUN)
        self._first_run = counts_to_offsets(self._runs)[:-1]
        postings = np.zeros(self._runs.sum() * _RUN, _POSTING_DTYPE)
        write_offsets = self._first_run * _RUN
        for segment, (local_idx, term_idx), doc_map in zip(
            segments, term_matches, np.split(np.argsort(order), segment_ends)
        ):
            sizes = segment.sizes[local_idx]
            source_idx = concat_ranges(
                counts_to_offsets(segment.sizes)[local_idx], sizes
            )
            docs = segment.docs[source_idx].astype(np.int64)
            impacts = scorer.impacts(
                np.repeat(idf[term_idx], sizes),
                segment.counts[source_idx],
                segment.lengths[docs],
            )
            row_offsets = np.repeat(self._long_of[term_idx] * _NUM_BLOCKS, sizes)
            columns = self._column_of.take(row_offsets + self._block_of[doc_map][docs])
            self._cells[self._first_cell[doc_map][docs] + columns] = impacts
            short_idx = np.flatnonzero(columns == 0)
            sizes = np.diff(short_idx.searchsorted(counts_to_offsets(sizes)))
            target_idx = concat_ranges(write_offsets[term_idx], sizes)
            postings["doc"][target_idx] = doc_map[docs[short_idx]]
            postings["impact"][target_idx] = impacts[short_idx]
            write_offsets[term_idx] += sizes
        self._cells[self._first_cell[:-1]] = 0
        self._postings = postings.view(np.int64).reshape(-1, _RUN)

        self._blocks = []
        for block, (start, end) in enumerate(pairwise(counts_to_offsets(block_sizes))):
            cells = self._cells[self._first_cell[start] : self._first_cell[end]]
            matrix = cells.reshape(end - start, n_columns[block])[:, 1:]
            list_ids = np.flatnonzero(self._column_of[:, block])
            self._blocks.append(
                (slice(start, end), list_ids, matrix, matrix.max(axis=0, initial=0))
            )

    def top(
        self, query: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores for at least the top k of the documents reaching ``threshold``."""
        return next(self.tops([query], k, [threshold]))

    def tops(
        self, queries: Sequence[np.ndarray], k: int, thresholds: Sequence[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield :meth:`top` for each query. Fastest if queries with similar terms are adjacent."""
        batch_size = max(
            1, _BOUNDS_BATCH_SIZE // max(self._width, len(self._column_of))
        )
        bounds = np.empty((min(batch_size, len(queries)), self._width), np.float32)
        for start in range(0, len(queries), batch_size):
            batch, batch_thresholds = (
                queries[start : start + batch_size],
                thresholds[start : start + batch_size],
            )
            long_lists = [
                list_ids[list_ids >= 0] for list_ids in map(self._long_of.take, batch)
            ]
            self._bound_long_lists(
                long_lists, np.asarray(batch_thresholds), bounds[: len(batch)]
            )
            for query, list_ids, row, threshold in zip(
                batch, long_lists, bounds, batch_thresholds
            ):
                yield self._best(self._sum_of(query), list_ids, row, k, threshold)

    def _bound_long_lists(
        self, long_lists: list[np.ndarray], thresholds: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Fill ``bounds`` with per-document score upper bounds for each query's ``long_lists``."""
        query_matrix = np.zeros((len(long_lists), len(self._column_of)), np.float32)
        for row, list_ids in zip(query_matrix, long_lists):
            row[list_ids] = 1
        for doc_slice, list_ids, matrix, maxima in self._blocks:
            block_queries = query_matrix.take(list_ids, axis=1)
            block_bounds = block_queries @ maxima
            needs_scan = block_bounds > _SKIPPED_SHARE * thresholds
            self.blocks_skipped += np.count_nonzero(block_bounds[~needs_scan])
            bounds[~needs_scan, doc_slice] = block_bounds[~needs_scan, None]
            bounds[needs_scan, doc_slice] = block_queries[needs_scan] @ matrix.T

    def _best(
        self,
        partial_scores: np.ndarray,
        long_lists: np.ndarray,
        bounds: np.ndarray,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the pivots, given short-list partial scores and upper bounds for ``long_lists``."""

        def score_docs(docs: np.ndarray) -> np.ndarray:
            self.pivots_scored += len(docs)
            columns = self._column_of.take(long_lists, axis=0).T[self._block_of[docs]]
            impacts = self._cells.take(self._first_cell[docs, None] + columns)
            return partial_scores[docs] + impacts.sum(axis=1, dtype=np.float64)

        tolerance_factor = max(0.0, 1 - (len(long_lists) + 4) * _FLOAT32_EPSILON)
        bounds += partial_scores.astype(np.float32)
        (pivots,) = (bounds > np.float32(threshold * tolerance_factor)).nonzero()
        if len(pivots) > 3 * k:
            # Score the highest-bound pivots first to raise the threshold and prune most others.
            top_pivots = pivots[np.argpartition(bounds[pivots], -k)[-k:]]
            threshold = max(threshold, score_docs(top_pivots).min())
            pivots = pivots[bounds[pivots] > np.float32(threshold * tolerance_factor)]

        scores = score_docs(pivots)
        is_hit = (scores >= threshold) & (scores > 0)
        return self._doc_ids[pivots[is_hit]], scores[is_hit]

    def _sum_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each document's partial score from the short posting lists of ``terms``."""
        runs = concat_ranges(self._first_run.take(terms), self._runs.take(terms))
        postings = self._postings.take(runs, axis=0).ravel().view(_POSTING_DTYPE)
        return np.bincount(postings["doc"], postings["impact"], self._width)


def _cluster_by_vocabulary(segments: list[Segment], terms: np.ndarray) -> np.ndarray:
    """Assign documents to blocks by a few k-means steps on the presence of the sorted ``terms``."""
    offsets = counts_to_offsets([len(segment.lengths) for segment in segments])
    has_term = np.zeros((len(terms), offsets[-1]), bool)
    for segment, start in zip(segments, offsets):
        local_idx, term_idx = _intersect_indices(terms, segment.terms)
        has_term[
            np.repeat(term_idx, segment.sizes[local_idx]),
            _get_posting_docs(segment, local_idx) + start,
        ] = True
    batch_size = _BOUNDS_BATCH_SIZE // _NUM_CLUSTERING_TERMS // 4
    sample = has_term[
        :, np.random.default_rng(0).permutation(offsets[-1])[:batch_size]
    ].astype(np.float32)
    centroids = sample[:, :_NUM_BLOCKS].T.copy()
    for _ in range(6):
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1)
        assignments = (centroids @ sample).argmax(axis=0) == np.arange(_NUM_BLOCKS)[
            :, None
        ]
        centroids = assignments.astype(np.float32) @ sample.T
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1)
    batches = np.split(has_term, range(batch_size, offsets[-1], batch_size), axis=1)
    return np.concatenate(
        [(centroids @ batch.astype(np.float32)).argmax(axis=0) for batch in batches]
    )


def _find_long_posting_lists(
    segments: list[Segment],
    term_matches: list[tuple[np.ndarray, np.ndarray]],
    sizes: np.ndarray,
    segment_blocks: list[np.ndarray],
    block_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms with a long list in any block, and their posting counts in those blocks."""
    min_postings = np.maximum(_LONG_LIST_SHARE * block_sizes, _MIN_LONG_LIST_SIZE)
    frequent_terms = np.flatnonzero(sizes >= min_postings.mean())
    counts = np.zeros(len(frequent_terms) * _NUM_BLOCKS, np.int64)
    for segment, (local_idx, term_idx), block_ids in zip(
        segments, term_matches, segment_blocks
    ):
        is_frequent = sizes[term_idx] >= min_postings.mean()
        row_offsets = np.repeat(
            frequent_terms.searchsorted(term_idx[is_frequent]) * _NUM_BLOCKS,
            segment.sizes[local_idx[is_frequent]],
        )
        counts += np.bincount(
            row_offsets + block_ids[_get_posting_docs(segment, local_idx[is_frequent])],
            minlength=len(counts),
        )
    counts = counts.reshape(-1, _NUM_BLOCKS)
    counts[counts < min_postings] = 0
    # Cap the dense matrices at twice the memory of the postings.
    max_columns = _CELLS_PER_POSTING * sizes.sum() // block_sizes.sum()
    np.put_along_axis(counts, np.argsort(-counts, axis=0)[max_columns:], 0, axis=0)
    is_long = counts.any(axis=1)
    return frequent_terms[is_long], counts[is_long]


def _get_posting_docs(segment: Segment, list_ids: np.ndarray) -> np.ndarray:
    """Return the concatenated document indices of the given posting lists in a segment."""
    indices = concat_ranges(
        counts_to_offsets(segment.sizes)[list_ids], segment.sizes[list_ids]
    )
    return segment.docs[indices].astype(np.int64)


def _intersect_indices(
    vocabulary: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common terms in ``terms`` and in the sorted ``vocabulary``."""
    vocab_idx = vocabulary.searchsorted(terms).clip(max=len(vocabulary) - 1)
    matched_idx = np.flatnonzero(vocabulary[vocab_idx] == terms)
    return matched_idx.astype(np.int32), vocab_idx[matched_idx].astype(np.int32)
