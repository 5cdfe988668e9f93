"""Helpers for reading a landing directory as a stream and running streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from innledger.schema.spec import TableSpec
from innledger.session import session_settings


def read_landing(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, oldest file first."""
    reader = spark.readStream.schema(spec.ddl()).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available_now(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint_dir: str,
    partitions: int | None = None,
) -> None:
    """Process all data available since the last checkpoint, then stop.

    ``checkpoint_dir`` must be on shared storage. The first run permanently fixes the number of
    state store ``partitions``, and every micro-batch commits all of them, so size it for the state
    rather than for the session's largest shuffle.

    To run a job continuously instead, set a checkpoint and a trigger and call ``start()``.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    with session_settings(spark, settings):
        query = (
            job.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
