"""Byte-level BPE encoding and decoding between text and token ids, without a shuffle."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from innledger.llm.batches import (
    chunk_slices,
    to_list_array,
    counts_to_offsets,
    cache_per_worker,
    release_memory,
)
from innledger.llm.documents import valid_text
from innledger.llm.transducer import Transducer, TransducerTable, Utf8StreamDecoder

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_DECODE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of tokens to ranks. A rank is both the token's id and its merge priority."""

    ranks: dict[bytes, int]
    version: str
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @staticmethod
    def load(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, from ``$TOKENIZER_DIR`` by default.

        The version combines the file stem with a hash of the file content and the pattern.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        content = file.read_bytes()
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        digest = hashlib.sha256(content + pattern.encode()).hexdigest()
        return Vocabulary(ranks, f"{file.stem}@{digest[:8]}", pattern)


class Encoder:
    """Batch BPE encoder. Pre-tokens found in the vocabulary map to their id without merging."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = regex.compile(vocabulary.pattern)
        self._table = TransducerTable(Transducer(vocabulary.ranks))
        self._tokens = pa.array(vocabulary.ranks.keys())
        self._packed_ids = pa.array(
            array("i", [i]).tobytes() for i in vocabulary.ranks.values()
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        # Convert pre-tokens to Arrow one text at a time, as Python strings use 10x the memory.
        pretokens = [
            pa.array(self._pattern.findall(t, concurrent=False), pa.binary())
            for t in texts
        ]
        dict_encoded = (
            pa.chunked_array(pretokens, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        exact_match_ids = self._packed_ids.take(
            pc.index_in(dict_encoded.dictionary, self._tokens)
        )
        packed_ids = pc.coalesce(
            exact_match_ids, self._table.encode(dict_encoded.dictionary)
        ).take(dict_encoded.indices)
        offsets = counts_to_offsets(pc.binary_length(packed_ids).to_numpy() // 4)
        ids = np.frombuffer(packed_ids.buffers()[2] or b"", np.intc, offsets[-1])
        return to_list_array(
            ids,
            np.diff(offsets[counts_to_offsets([len(pieces) for pieces in pretokens])]),
        )


class Decoder:
    """Streaming BPE decoder. Null and unknown ids decode to U+FFFD."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(id_to_token) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [id_to_token.get(i, replacement) for i in range(self._unknown + 1)]
        )

    def stream(self, id_batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each batch of ids, then flush any incomplete UTF-8 sequence."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in id_batches:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            _, offsets, data = self._tokens.take(lookup_ids).buffers()
            yield utf8_decoder.feed(
                data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()
            )
        yield utf8_decoder.finish()

    def decode(self, ids: np.ndarray) -> str:
        batch_size = _DECODE_BATCH_SIZE
        return "".join(
            self.stream(ids[i : i + batch_size] for i in range(0, len(ids), batch_size))
        )

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        end_offsets = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        ids_per_row = np.split(ids.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
        return pa.array(map(self.decode, ids_per_row), pa.string(), size=len(ids))


def worker_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder, so tasks reuse previously built transducer states."""
    return cache_per_worker(spark, lambda: Encoder(vocabulary))


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for the full text, encoding each split-pattern match separately.

    Null or empty text yields no tokens, and special-token strings are treated as ordinary text.
    All rows are kept, including duplicates, and an existing ``into`` column is overwritten. Letter
    and digit classes follow the Unicode version of the installed ``regex`` package.
    """
    get_encoder = worker_encoder(df.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, get_encoder())

    return df.withColumn(into, encode_udf(valid_text(text_col)))


def count_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    into: str = "n_tokens",
) -> DataFrame:
    """Add a token count column. Like :func:`encode`, but only counts are returned to the JVM."""
    get_encoder = worker_encoder(df.sparkSession, vocabulary)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            ids.value_lengths().cast(pa.int64())
            for ids in _encode_batches(batches, get_encoder())
        )

    return df.withColumn(into, count_tokens_udf(valid_text(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add a column of text decoded from each array of token ids.

    A null or empty array yields an empty string. Null ids, unknown ids and invalid UTF-8 decode to
    U+FFFD. All rows are kept, and an existing ``into`` column is overwritten.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(vocabulary).decode_all, batches)

    return df.withColumn(into, decode_udf(ids_col))


def round_trip(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    into: str = "round_trip",
) -> DataFrame:
    """Encode and decode in a single UDF, adding a struct column of ``token_ids`` and ``text``."""
    get_encoder = worker_encoder(df.sparkSession, vocabulary)

    @arrow_udf("struct<token_ids: array<int>, text: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for ids in _encode_batches(batches, get_encoder()):
            yield pc.make_struct(
                ids, decoder.decode_all(ids), field_names=["token_ids", "text"]
            )

    return df.withColumn(into, round_trip_udf(valid_text(text_col)))


def _encode_batches(
    batches: Iterable[pa.Array], encoder: Encoder
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for chunk_slice in chunk_slices(texts):
            yield encoder.encode(texts[chunk_slice].to_pylist())
        release_memory(collect=False)
