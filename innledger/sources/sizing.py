"""Estimate table sizes from file metadata without running a Spark job."""

from contextlib import closing
from string import ascii_lowercase

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 400_000
_MAX_LOOKUP_TABLE_BYTES = 2_000_000
_FOOTERS_PER_INPUT = 8


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``.

    This is an upper bound for any table with no more rows than its inputs. Spark's own estimate is
    unsuitable because it computes the size of a join as the product of its sides.
    """
    return sum(source.stats().sizeInBytes() for source in _inputs(rows))


def estimate_input_rows(rows: DataFrame) -> int | None:
    """Estimate the row count of the input files of ``rows``; return None unless all are Parquet.

    Each input's rows per byte is sampled from a few footers, so use this only to choose a plan.
    """
    total_rows = 0
    for source in _inputs(rows):
        if (
            source.nodeName() != "LogicalRelation"
            or source.relation().toString() != "parquet"
        ):
            return None
        files = source.relation().inputFiles()
        sample_indices = range(0, len(files), len(files) // _FOOTERS_PER_INPUT + 1)
        file_stats = [
            _read_parquet_file_stats(rows.sparkSession, files[i])
            for i in sample_indices
        ]
        if sampled_bytes := sum(length for _, length in file_stats):
            total_rows += (
                source.stats().sizeInBytes()
                * sum(count for count, _ in file_stats)
                // sampled_bytes
            )
    return total_rows


def may_be_small_relative_to(rows: DataFrame, other_df: DataFrame) -> bool:
    """Return True unless ``rows`` has over half the estimated input rows of ``other_df``.

    Also returns True if either estimate is unavailable.
    """
    row_count = estimate_input_rows(rows)
    other_count = estimate_input_rows(other_df)
    return row_count is None or other_count is None or row_count <= other_count / 2


def is_small(rows: DataFrame) -> bool:
    """Whether the inputs are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_size_setting(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return input_bytes(rows) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return df.hint("broadcast") if is_small(df) else df


def broadcast_lookup(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a fixed-size lookup table, such as the statuses or the calendar.

    A shuffle on its low-cardinality key would be badly skewed, so it is broadcast even when
    automatic broadcast joins are disabled, unless it exceeds the lookup table size limit.
    """
    return df.hint("broadcast") if is_lookup_table(df) else df


def is_lookup_table(df: DataFrame) -> bool:
    return input_bytes(df) <= _MAX_LOOKUP_TABLE_BYTES


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The value of ``spark.sql.files.maxPartitionBytes``."""
    return _get_size_setting(spark, "spark.sql.files.maxPartitionBytes")


def repartition_if_small(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small input so that expensive per-row work does not run in a single task.

    Inputs larger than a few megabytes are already read in parallel and are not shuffled.
    """
    num_partitions = min(
        get_shuffle_task_count(rows.sparkSession),
        input_bytes(rows) // _MIN_BYTES_PER_TASK,
    )
    return (
        rows.repartition(num_partitions, id_col)
        if num_partitions > 1 and is_small(rows)
        else rows
    )


def _inputs(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _read_parquet_file_stats(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the row count and size in bytes of a Parquet file.

    Zero-byte files have no footer and return ``(0, 0)``; Spark skips them too.
    """
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    file = parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    if not file.getLength():
        return 0, 0
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRecordCount(), file.getLength()


def _get_size_setting(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10MB``, ``64m`` or ``-1`` into bytes."""
    size = spark.conf.get(key).strip().lower()
    number = size.rstrip(ascii_lowercase)
    unit = size.removeprefix(number)[:1] or "b"
    return int(number) * 1024 ** "bkmgtp".index(unit)
