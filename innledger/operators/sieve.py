"""A Bloom filter on join keys, used to avoid shuffling rows that cannot match.

The filter is a table of at most 2 ** 20 64-bit words, regardless of the number of keys, so it can
always be broadcast. Each key sets four bits in one word. The false positive rate is about 1% with
five million keys and 25% with twenty million.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, lit, pmod, xxhash64

from innledger.sources.sizing import input_bytes, is_small

_BLOOM_FILTER_WORDS = 1 << 20
_MAX_KEY_BYTES = 1 << 30


def should_use_bloom_filter(df: DataFrame, keys: DataFrame) -> bool:
    """Check that the input size of ``keys`` is within the limit and at most half that of ``df``."""
    return input_bytes(keys) <= min(_MAX_KEY_BYTES, input_bytes(df) / 2)


def split_by_bloom_filter(
    df: DataFrame, on: Sequence[Column], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` values may be in ``keys`` and rows that cannot match."""
    word_index, mask = _get_bloom_word_and_mask([keys[name] for name in keys.columns])
    bloom_filter = (
        keys.groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
        .hint("broadcast")
    )
    word_index, mask = _get_bloom_word_and_mask(
        [value.try_cast(field.dataType) for value, field in zip(on, keys.schema)]
    )
    might_match = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def split_join_candidates(
    df: DataFrame, on: Sequence[Column], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into join candidates and rows that bypass the join, if that saves a shuffle."""
    if is_small(keys) or not should_use_bloom_filter(df, keys):
        return df, df.limit(0)
    return split_by_bloom_filter(df, on, keys)


def _get_bloom_word_and_mask(key_cols: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Shifts use only the low six bits of each hash."""
    mask = lit(0).cast("bigint")
    for seed in range(4):
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), F.hash(lit(seed), *key_cols)
        )
        mask = mask.bitwiseOR(bit)
    return pmod(xxhash64(*key_cols), lit(_BLOOM_FILTER_WORDS)), mask
