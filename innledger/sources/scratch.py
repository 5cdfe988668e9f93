"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from innledger.sources.files import Folder, TemporaryFolder

ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
"""Write options for full rows. Key-only data compresses so well it risks oversized broadcasts."""


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="innledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class Scratch:
    """A temporary folder under the checkpoint root.

    When used as a context manager, it is removed on exit. Otherwise it is kept until the
    application ends, so that DataFrames backed by it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_root(spark), prefix)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def save(self, df: DataFrame, *, wide: bool = False) -> DataFrame:
        """Materialize ``df`` and return it with truncated lineage and known size statistics.

        Set ``wide`` to use stronger compression for wide rows.
        """
        path = self.path(uuid4().hex)
        df.write.options(**(ZSTD_OPTIONS if wide else {})).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def split(
        self, df: DataFrame, label: Column, *, wide: bool = False
    ) -> dict[str, DataFrame]:
        """Write ``df`` partitioned by ``label`` in one pass and return one DataFrame per label.

        Labels must be low-cardinality, path-safe strings.
        """
        spark, path = self._spark, self.path(uuid4().hex)
        # Dictionary encoding of raw text costs more than it saves for short-lived files.
        writer = df.withColumn("label", label).write.option(
            "parquet.enable.dictionary", False
        )
        writer.options(**(ZSTD_OPTIONS if wide else {})).parquet(
            path, partitionBy="label"
        )
        return {
            name.removeprefix("label="): spark.read.schema(df.schema).parquet(
                f"{path}/{name}"
            )
            for name in Folder(spark, path).names()
            if name.startswith("label=")
        }
