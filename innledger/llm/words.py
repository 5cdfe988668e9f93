"""Tokenization, word n-grams and minimisers for a batch of texts, computed on Arrow buffers."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innledger.llm.batches import to_list_array, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


WHITE_SPACE = r"\x20\x09-\x0D"

NOT_SPACE = _byte_class(f"[^{WHITE_SPACE}]".encode())
"""Byte lookup table for splitting words on ASCII whitespace."""

NOT_PUNCTUATION = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")
"""Byte lookup table for words made of ASCII letters, digits and non-ASCII characters."""

LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)
"""Masks that keep the first 0 to 8 bytes of a little-endian integer."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    edges: np.ndarray
    """Alternating start and end byte offsets of each word in ``data``."""
    bounds: np.ndarray
    """Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    @staticmethod
    def of(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        """Split texts into words, treating nulls as empty strings."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_ends = np.cumsum(pc.binary_length(delimited).to_numpy())
        content = delimited.buffers()[2][: text_ends[-1]] if len(text_ends) else b""
        data = b"".join([b" ", content, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        bounds = np.concatenate([[0], np.searchsorted(edges, text_ends, "right") // 2])
        return Words(np.frombuffer(data, np.uint8), edges, bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return self.edges[1::2] - self.edges[::2]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a 64-bit integer."""
        return self._load(self.edges[::2], self.lengths())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.lengths()
        sums = mix64(self.heads()) + lengths.astype(np.uint64)
        long_ids = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_ids), extra_blocks)
        blocks = self._load(
            self.edges[2 * word_ids] + offsets, lengths[word_ids] - offsets
        )
        np.add.at(sums, word_ids, mix64(mix64(blocks) + offsets.astype(np.uint64)))
        return mix64(sums)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        offsets = pa.py_buffer(np.append(self.edges, len(self.data)))
        buffers = [None, offsets, pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self.edges), buffers
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def joined(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each span of consecutive words with single spaces."""
        return pc.binary_join(
            to_list_array(self.take(concat_ranges(starts, counts)), counts), " "
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & LOW_BYTES[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into a hash for each n-gram of ``size`` words."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@dataclass(frozen=True)
class MinimiserRuns:
    """Text spans whose windows all share the same minimiser (smallest n-gram hash)."""

    text: np.ndarray
    start: np.ndarray
    """Zero-based index of the run's first word within its text."""
    n_words: np.ndarray
    minimiser: np.ndarray

    def where(self, mask: np.ndarray) -> MinimiserRuns:
        return MinimiserRuns(*(column[mask] for column in vars(self).values()))


def minimiser_runs(
    words: Words, hashes: np.ndarray, window: int, gram: int
) -> MinimiserRuns:
    """Group sliding windows of ``window`` words into runs with the same ``gram``-gram minimiser.

    The minimiser depends only on the window's words, so identical windows have the same minimiser
    at any position. A run is capped at ``window`` windows, even in repetitive text.
    """
    minimisers = _sliding_minimum(ngram_hashes(hashes, gram), window - gram + 1)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts() - window + 1, 0)
    )
    minimisers = minimisers[window_starts]
    text_ids = words.owners()[window_starts]
    is_run_start = np.ones(len(text_ids), np.bool_)
    is_run_start[1:] = (minimisers[1:] != minimisers[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    splits = -(-np.diff(run_starts, append=len(text_ids)) // window)
    run_starts = np.repeat(run_starts, splits) + window * concat_ranges(
        np.zeros_like(splits), splits
    )
    return MinimiserRuns(
        text=text_ids[run_starts],
        start=window_starts[run_starts] - words.bounds[text_ids[run_starts]],
        n_words=np.diff(run_starts, append=len(text_ids)) + window - 1,
        minimiser=minimisers[run_starts].view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
