"""Helpers for running NumPy and Arrow code over a DataFrame in bounded-size chunks."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
"""Text bytes per chunk: large enough to amortize call overhead, small enough to fit in cache."""

_ROWS_PER_BLOCK = 512

T = TypeVar("T")
Columns = Mapping[str, object]
"""Result columns by name, as Arrow arrays, NumPy arrays or lists."""


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of Arrow record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        release_memory(collect=False)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, sizing chunks by the bytes in ``text_col``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, text_col)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through the generator ``func``. Requires a ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = func(
            row for chunk in iter_chunks(batches) for row in chunk.to_pylist()
        )
        while block := list(islice(results, _ROWS_PER_BLOCK)):
            yield {name: [row[name] for row in block] for name in block[0]}

    return map_batches(df, process_partition, schema)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily creates and caches one object per Python worker.

    The object is stored in a broadcast value because workers retain those across tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            release_memory()
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def release_memory(collect: bool = True) -> None:
    """Release unused allocator memory, since workers stay alive alongside the executor's heap."""
    if collect:
        gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes in ``text_col``."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch[text_col], size):
            yield batch[chunk_slice]


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group flat ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
