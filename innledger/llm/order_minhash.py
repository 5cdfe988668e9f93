"""Order MinHash text sketches and edit distance alignment for verifying candidate matches.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019), and Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances"
(2003).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innledger.llm.words import Words, ngram_hashes, mix64

_HASH_BATCH_SIZE = 1 << 18
_INITIAL_BAND_WIDTH = 256


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``n_sketches`` sketches, each of the ``length`` smallest k-mers in text order.

    A k-mer is ``k`` consecutive words. If two texts have their k-mers in the same order and a
    Jaccard index J, a sketch matches with probability J ** length. With the defaults, the false
    negative rate is 1 in 75,000 for a pair with 20% of its k-mers replaced, and 1 in 10 ** 11 for
    a pair with 10% replaced.
    """

    k: int = 5
    length: int = 3
    n_sketches: int = 32

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Hash each text's lowercased word k-mers. A short or empty text is padded to one k-mer."""
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, self.k)
        return [
            (
                ngrams[start : end - self.k + 1]
                if end - start >= self.k
                else ngram_hashes(
                    np.pad(hashes[start:end], (0, start + self.k - end)), self.k
                )
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sketches(self, kmers: list[np.ndarray]) -> np.ndarray:
        """Return one row of hashed sketches per text. Sketches in different columns never match."""
        seeds = mix64(np.arange(1, self.n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
        samples = np.array(
            [self._samples(label_occurrences(sequence), seeds) for sequence in kmers]
        )
        sketches = seeds
        for i in range(self.length):
            sketches = mix64(sketches + samples[:, :, i])
        return sketches.view(np.int64)

    def _samples(self, kmers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample the smallest k-mers under each hash permutation (multiplying by an odd seed)."""
        positions = np.empty((len(seeds), self.length), np.intp)
        step = max(_HASH_BATCH_SIZE // len(kmers), 1)
        for start in range(0, len(seeds), step):
            ranks = seeds[start : start + step, None] * kmers
            rows = np.arange(len(ranks))
            for i in range(self.length):
                positions[start : start + step, i] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_positions] = 2**64 - 1
        positions.sort(axis=1)
        return kmers[positions]


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers distinct by rehashing each repeat with its occurrence index."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[kmers.argsort(kind="stable")] = np.arange(
        len(kmers)
    ) - sorted_kmers.searchsorted(sorted_kmers)
    return np.where(occurrence, mix64(kmers + occurrence), kmers)


def within_edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    upper_bound = len(a) - np.count_nonzero(a[: len(b)] == b)
    return bool(upper_bound <= limit) or edit_distance(a, b, limit) <= limit


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if it exceeds the limit."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    limit = len(a) if limit is None else limit
    shared = np.intersect1d(
        label_occurrences(a), label_occurrences(b), assume_unique=True
    )
    lower_bound = len(a) - min(len(shared), len(b))
    if lower_bound > limit:
        return lower_bound
    # Widen the band as needed so the cost scales with the distance rather than the limit.
    longer = a.tolist()
    shorter = b.tolist()
    band = max(_INITIAL_BAND_WIDTH, 2 * lower_bound)
    while band < limit:
        if (distance := _banded_edit_distance(longer, shorter, band)) <= band:
            return distance
        band *= 4
    return _banded_edit_distance(longer, shorter, limit)


def _banded_edit_distance(longer: list[int], shorter: list[int], limit: int) -> int:
    """Compute the edit distance column by column, over the diagonals reachable within ``limit``.

    Each column of the band is stored as two bit vectors marking the rows where the distance
    increases and decreases (the positive and negative vertical deltas).
    """
    distance = length_diff = len(longer) - len(shorter)
    upper_width = (limit - length_diff) // 2
    lower_width = length_diff + upper_width
    high_bit = 1 << (upper_width + lower_width)
    final_diagonal = 1 << lower_width
    mask = 2 * high_bit - 1
    v_neg = (1 << upper_width) - 1
    v_pos = mask ^ v_neg
    match_masks: dict[int, tuple[int, int]] = {}
    for row in range(len(shorter) + lower_width):
        if row < len(longer):
            last_row, bits = match_masks.get(longer[row], (row, 0))
            match_masks[longer[row]] = row, bits >> (row - last_row) | high_bit
        if row < lower_width:
            continue
        last_row, bits = match_masks.get(shorter[row - lower_width], (row, 0))
        matches = bits >> (row - last_row)
        diag_zero = ((((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg) & mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > limit:
                break
        h_pos = v_neg | mask ^ (diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = h_neg | mask ^ (diag_zero >> 1 | h_pos)
        v_neg = diag_zero >> 1 & h_pos
    return distance
