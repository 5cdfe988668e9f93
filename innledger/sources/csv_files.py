"""Read and write CSV files with a header. ``<table>.csv`` is a single file or a folder of files."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.csv import split_fields
from innledger.schema.spec import TableSpec
from innledger.sources.csv_lines import find_records, read_lines
from innledger.sources.files import Folder
from innledger.sources.scratch import Scratch

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, spec: TableSpec) -> None:
    """Export a table losslessly, writing nulls as empty fields and empty strings as ``""``."""
    df.select(*spec.columns).write.options(
        **_CSV_OPTIONS, header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(f"{folder}/{spec.name}.csv")


def read_csv_folder(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec], scratch: Scratch
) -> DataFrame:
    """Read the records of every table that has a CSV file in ``folder``.

    The result has the columns of :func:`find_records`, plus ``target_table`` and ``fields`` (as
    strings, or null if the quoting is malformed). It is readable only while ``scratch`` exists.
    """
    file_names = Folder(spark, folder).names()
    table_dfs = [
        read_lines(spark, f"{folder}/{spec.name}.csv").selectExpr(
            "*", f"'{spec.name}' AS target_table", f"{len(spec.fields)} AS n_fields"
        )
        for spec in specs
        if f"{spec.name}.csv" in file_names
    ]
    if not table_dfs:
        raise FileNotFoundError(f"{folder} holds no <table>.csv")
    records_df = find_records(reduce(DataFrame.union, table_dfs), scratch).drop(
        "n_fields"
    )
    return records_df.withColumn("fields", split_fields("raw_text"))
