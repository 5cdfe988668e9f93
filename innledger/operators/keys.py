"""Generate surrogate keys above the stored maximum, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from innledger.operators.joins import Keys, key_list
from innledger.operators.merge import filter_new_rows
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Table


def highest_key(table: Table, column: str | None = None) -> int:
    """Return the maximum surrogate key, or the maximum of ``column``; 0 if the table is empty.

    The maximum is usually in the latest batch, which lets file statistics skip the older files.
    """
    if table.is_empty():
        return 0
    key = col(column or table.spec.key)
    batch_max = table.newest_batch().agg(F.max(key)).first()[0] or 0
    if len(table.version().rows) == 1:
        return batch_max
    return table.read().where(key > batch_max).agg(F.max(key)).first()[0] or batch_max


def next_surrogate_keys(table: Table) -> Column:
    """Generate unique keys above the stored maximum without a shuffle, using one range per task.

    The keys have gaps and are nondeterministic until written, so add them in the last step before
    the write and read them back from the table.
    """
    return monotonically_increasing_id() + (highest_key(table) + 1)


def number_rows(
    rows: DataFrame, order_by: Keys, output_col: str, scratch: Scratch, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1``, sorted ascending by ``order_by``.

    Each task sorts and counts one range partition. The partitions are materialized so that their
    sizes and contents stay consistent, even if an executor is lost between steps.
    """
    partitioned = scratch.save(
        rows.repartitionByRange(*key_list(order_by))
        .sortWithinPartitions(*key_list(order_by))
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select(
            "_range", (preceding_rows - col("_first_id") + (after + 1)).alias("_shift")
        )
    )
    with_offsets = partitioned.join(broadcast(partition_offsets), "_range")
    return with_offsets.select(*rows.columns, expr("_id + _shift").alias(output_col))


def append_with_gapless_keys(table: Table, incoming: DataFrame) -> None:
    """Append rows with new natural keys, assigning consecutive surrogate keys in that key order."""
    table, spec = table.pinned(), table.spec
    new_rows = filter_new_rows(incoming, table.read(), spec.alternate_key)
    with Scratch(table.spark, "numbering") as scratch:
        table.append(
            number_rows(
                new_rows, spec.alternate_key, spec.key, scratch, highest_key(table)
            )
        )
