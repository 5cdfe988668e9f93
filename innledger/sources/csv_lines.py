"""Detect record boundaries in CSV files of any size, with support for multiline quoted fields.

Lines end with LF, CRLF or a lone CR, and line 1 is the header. Each remaining line, even an empty
one, is a record, with one exception: a line with an odd number of quotes extends through the next
such line if the combined text is a well-formed record. Otherwise it stays a single-line record, so
an unclosed quote corrupts only one line.

Files are read in blocks. A range of lines is validated using a running total of per-line field
counts, computed within each block and offset by the totals of the preceding blocks. Lines are
therefore concatenated only once they are known to form one record, and no task processes more than
a block of a file.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
)

from innledger.functions.csv import count_fields_sql
from innledger.operators.joins import lookup
from innledger.operators.sieve import split_join_candidates
from innledger.sources.files import Folder
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import (
    broadcast_if_small,
    get_max_partition_bytes,
    input_bytes,
)

_BLOCK_KEY = ["file_name", "file_offset"]
_LINE_KEY = ["file_name", "line_no"]
_TOO_MANY_FIELDS = 100_000
"""Sentinel for malformed quoting: a record with such a line never has the expected field count."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into ``text`` with its line ending, preserving order within a file block."""
    lines_df = _read_with_line_separator(spark, [path], "\n")
    if cr_files := _find_large_files_without_line_feeds(spark, path):
        escaped_paths = [
            re.sub(r"([][{}*?\\])", r"\\\1", file.path) for file in cr_files
        ]
        not_in_cr_files = ~col("file_name").isin([file.file_name for file in cr_files])
        return lines_df.where(not_in_cr_files).union(
            _read_with_line_separator(spark, escaped_paths, "\r")
        )
    return lines_df


def find_records(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Group :func:`read_lines` output into records. The caller must add each file's ``n_fields``.

    Returns any columns the caller added, plus ``file_name``, a unique ``record_id``, the starting
    ``line_no``, ``line_count``, and the original ``raw_text`` without its trailing line ending.
    """
    extra_cols = [
        name for name in lines_df.columns if name not in (*_BLOCK_KEY, "text")
    ]
    saved_df = scratch.save(
        lines_df.withColumn("record_id", monotonically_increasing_id()), wide=True
    )
    numbered_df = _with_line_numbers(saved_df, scratch).where("line_no > 1")
    multiline_df = scratch.save(_find_multiline_record_lines(numbered_df, scratch))

    candidates_df, unmatched_df = split_join_candidates(
        numbered_df, [col(name) for name in _LINE_KEY], multiline_df.select(*_LINE_KEY)
    )
    multiline_df = broadcast_if_small(multiline_df)
    single_line_df = candidates_df.join(
        multiline_df, _LINE_KEY, "left_anti"
    ).unionByName(unmatched_df)
    merged_df = (
        candidates_df.join(multiline_df, _LINE_KEY)
        .groupBy("file_name", *extra_cols, "first_line")
        .agg(
            F.min("record_id").alias("record_id"),
            count("*").alias("line_count"),
            expr(
                "array_join(sort_array(collect_list(struct(line_no, text))).text, '') AS text"
            ),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    records_df = merged_df.union(
        single_line_df.withColumn("line_count", lit(1)).select(*merged_df.columns)
    )
    return records_df.withColumn("raw_text", btrim("text", lit("\r\n"))).drop("text")


def _read_with_line_separator(
    spark: SparkSession, paths: list[str], separator: str
) -> DataFrame:
    """Read text delimited by ``separator``, then split each chunk on any other line endings.

    When splitting on CR, the LF of a CRLF stays at the start of the next line.
    """
    other_separator, prefix_pattern = (
        ("\r", "") if separator == "\n" else ("\n", r"(?:\A\n)?+")
    )
    chunk = concat("value", lit(separator))
    split_lines = regexp_extract_all(
        chunk, lit(rf"{prefix_pattern}[^\r\n]*+(?:\r\n|\r|\n)"), 0
    )
    lines = when(col("value").contains(other_separator), split_lines).otherwise(
        array(chunk)
    )
    return spark.read.text(paths, lineSep=separator, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("file_offset"),
        explode(lines).alias("text"),
    )


def _find_large_files_without_line_feeds(spark: SparkSession, path: str) -> list[Row]:
    """Find files that must be split on CR to be read in blocks. Their lines are unaffected."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    if input_bytes(files_df) <= get_max_partition_bytes(spark):
        return []
    large_files_df = files_df.where(col("length") > get_max_partition_bytes(spark))
    large_files = large_files_df.selectExpr(
        "path", "length", "_metadata.file_path AS file_name"
    ).collect()
    folder = Folder(spark, path)

    def has_cr_line_endings(file: Row) -> bool:
        if not re.match(rb"[^\r\n]*\r[^\n]", folder.read_bytes(file.path, 0, 16_384)):
            return False
        return folder.read_bytes(file.path, file.length - 1, 1) != b"\n"

    with ThreadPoolExecutor(32) as pool:
        return list(compress(large_files, pool.map(has_cr_line_endings, large_files)))


def _with_line_numbers(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``line_no``. Record IDs are consecutive within a block, so each needs one offset."""
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("file_offset")
    )
    offsets_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(count("*").alias("size"), F.max("record_id").alias("last_id"))
        .select(*_BLOCK_KEY, (cumulative_lines - col("last_id")).alias("shift"))
    )
    joined_df = lookup(lines_df, scratch.save(offsets_df), _BLOCK_KEY, "record_id")
    return joined_df.withColumn("line_no", expr("record_id + shift")).drop("shift")


def _find_multiline_record_lines(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    ``opened`` is the field count of a line that ends inside quotes, and ``added`` is the number of
    additional fields on a line that starts inside quotes.
    """

    def build_field_count_sql(text_sql: str) -> str:
        return f"nvl({count_fields_sql(text_sql)}, {_TOO_MANY_FIELDS})"

    quote = """'"'"""
    field_counts_df = scratch.save(
        lines_df.where(col("text").contains('"'))
        .withColumn("body", btrim("text", lit("\r\n")))
        .withColumn(
            "is_odd", expr(f"(length(body) - length(replace(body, {quote}))) % 2 = 1")
        )
        .withColumn("inside", expr(f"{quote} || body || if(is_odd, '', {quote})"))
        .selectExpr(
            *_BLOCK_KEY,
            "line_no",
            "n_fields",
            "is_odd",
            f"if(is_odd, {build_field_count_sql(f'(body || {quote})')}, NULL) AS opened",
            f"{build_field_count_sql('inside')} - 1 AS added",
        )
    )
    running_totals_df = _with_preceding_aggregate(
        field_counts_df, "sum", total="added", turn="int(is_odd)"
    )
    odd_quotes_df = scratch.save(
        running_totals_df.where("is_odd").withColumn("total", expr("total + added"))
    )
    paired_df = _with_preceding_aggregate(
        odd_quotes_df, "max", opener="struct(line_no, opened, total)"
    )
    closes_record_sql = "(opener.opened + total - opener.total) <=> n_fields AS closes"
    paired_df = scratch.save(paired_df.selectExpr("*", closes_record_sql))
    # A line that closes one record cannot open the next, so keep every other overlapping pair.
    return (
        _with_preceding_aggregate(
            paired_df, "max", chain_start="if(closes, NULL, turn)"
        )
        .where("closes AND (turn - chain_start) % 2 = 1")
        .selectExpr(
            "file_name",
            "opener.line_no AS first_line",
            "explode(sequence(opener.line_no, line_no)) AS line_no",
        )
    )


def _with_preceding_aggregate(
    lines_df: DataFrame, agg_func: str, **exprs: str
) -> DataFrame:
    """Add the ``sum`` or ``max`` of each SQL expression over the preceding lines of the file."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = (
        f"OVER (PARTITION BY file_name, file_offset ORDER BY line_no {frame})"
    )
    file_window = f"OVER (PARTITION BY file_name ORDER BY file_offset {frame})"
    block_aggs_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        *(expr(f"{agg_func}({sql}) AS {name}") for name, sql in exprs.items())
    )
    block_aggs_df = block_aggs_df.selectExpr(
        *_BLOCK_KEY, *(f"{agg_func}({name}) {file_window} AS _{name}" for name in exprs)
    )
    within_block_aggs = {
        name: expr(f"{agg_func}({sql}) {block_window}") for name, sql in exprs.items()
    }
    merge_template = (
        "nvl({0}, 0) + nvl(_{0}, 0)" if agg_func == "sum" else "greatest({0}, _{0})"
    )
    joined_df = lines_df.withColumns(within_block_aggs).join(block_aggs_df, _BLOCK_KEY)
    return joined_df.selectExpr(
        *lines_df.columns,
        *(f"{merge_template.format(name)} AS {name}" for name in exprs),
    )
