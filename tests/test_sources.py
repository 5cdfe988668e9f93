import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, expr, input_file_name, lit

from innledger.schema.operational import COUNTRIES
from innledger.schema.spec import Field, TableSpec
from innledger.session import session_settings
from innledger.sources.layers import (
    Extract,
    clone_extract,
    open_source,
    reset_layer,
    warehouse_layer,
)
from innledger.sources.scratch import Scratch, get_checkpoint_root
from innledger.sources.sizing import get_max_partition_bytes
from innledger.sources.tables import IGNORED, REJECTS, ROWS, Layer, Table, WriteConflict
from tests.inn import inn
from tests.support import make_df, get_query_plan, collect_sorted_rows

NUMBERS = TableSpec("numbers", (Field("id", "bigint"),))


def collect_ids(df):
    return [value for (value,) in collect_sorted_rows(df)]


@pytest.fixture
def table(spark, tmp_path):
    numbers_table = Table(spark, str(tmp_path / "my numbers"), NUMBERS)
    numbers_table.append(spark.range(2))
    return numbers_table


def test_reads_are_snapshot_isolated(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert collect_ids(snapshot_df) == [0, 1]
    assert collect_ids(Table(spark, table.path, NUMBERS).read()) == [0, 10, 11]


def test_failed_write_is_not_committed(spark, table):
    failing_df = spark.range(0, 80, numPartitions=8).selectExpr(
        "if(id = 79, raise_error('x'), id) id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert collect_ids(table.read()) == [0, 1]
    assert len(table.unused_batches()) == 1


def test_rows_and_rejects_are_committed_atomically(spark, table):
    route = element_at(lit([ROWS, REJECTS, IGNORED]), expr("int(id - 4)"))
    version = table.version().number
    assert collect_ids(table.append(spark.range(5, 8), route)) == [5, 6, 7]
    assert table.version().number == version + 1
    assert collect_ids(table.read()) == [0, 1, 5]
    assert collect_ids(table.rejects("id bigint")) == [6]

    table.append(spark.range(0), keep_rejects=False)
    assert collect_ids(table.rejects("id bigint")) == []


def test_empty_batch_does_not_create_version(spark, table):
    version = table.version()
    assert collect_ids(table.append(spark.range(9).where("id > 9"))) == []
    assert table.version() == version


def test_concurrent_writer_cannot_overwrite_version(spark, table):
    stale_version = table.version()
    Table(spark, table.path, NUMBERS).append(spark.range(2, 3))
    with pytest.raises(FileExistsError):
        table.publish(stale_version, [], [])
    assert collect_ids(table.read()) == [0, 1, 2]


def test_compaction_preserves_rows_and_leaves_old_batches_unreferenced(spark, table):
    table.append(spark.range(2, 3))
    table.compact()
    assert collect_ids(table.read()) == [0, 1, 2]
    assert (len(table.version().rows), len(table.unused_batches())) == (1, 2)


def test_files_are_written_in_declared_sort_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(NUMBERS, sorted_by=("id",)))
    table.append(spark.range(3, 0, -1, numPartitions=1))
    assert [row.id for row in table.read().collect()] == [1, 2, 3]
    table.update(spark.range(1, 2), lambda df: df.replace(1, 9))
    assert [row.id for row in table.read().collect()] == [2, 3, 9]


def test_compaction_skips_large_batches(spark, table):
    table.append(spark.range(2, 3))
    table.append(spark.range(3, 100_000))
    large_batch = table.version().rows[-1]
    table.compact(below_bytes=10_000)
    assert collect_ids(table.read()) == list(range(100_000))
    assert (len(table.version().rows), table.version().rows[0]) == (2, large_batch)


def test_bookmark_separates_old_and_new_batches(spark, table):
    bookmark = table.bookmark()
    table.note_inputs({"source": "any"})
    assert table.bookmark() == bookmark

    table.append(spark.range(2, 4))
    increment = Table(spark, table.path, NUMBERS).since(bookmark)
    assert (collect_ids(increment.old), collect_ids(increment.new)) == ([0, 1], [2, 3])
    assert collect_ids(table.since(table.bookmark()).new) == []
    assert table.version().loaded_from == {"source": "any"}


def test_clone_invalidates_bookmarks_and_clears_recorded_inputs(spark, table, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "plain"))
    table.clone(str(tmp_path / "plain"))
    bookmark = table.bookmark()
    table.note_inputs({"source": "any"})
    table.clone(str(tmp_path / "plain"))
    assert (table.since(bookmark), table.version().loaded_from) == (None, {})


@pytest.mark.parametrize("key, untouched", [(1, [1, 2]), (3, [0, 2]), (9, [0, 1, 2])])
def test_update_is_merge_on_read_and_compaction_rewrites_only_affected_batches(
    spark, table, tmp_path, key, untouched
):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    table.clone(str(tmp_path / "plain"))
    table.append(spark.range(2, 4))
    table.append(spark.range(4, 6))
    original_batches = table.version().rows
    bookmark = table.bookmark()
    expected = sorted(-n if n == key else n for n in range(6))

    table.update(spark.range(key, key + 1), lambda df: df.replace(key, -key))
    assert (collect_ids(table.read()), table.version().rows[:3]) == (
        expected,
        original_batches,
    )
    assert collect_ids(table.since(bookmark).new) == [n for n in expected if n < 0]

    table.compact(below_bytes=0)
    assert (collect_ids(table.read()), table.version().retired) == (expected, [])
    assert [
        i for i, batch in enumerate(original_batches) if batch in table.version().rows
    ] == untouched


def test_deleted_key_can_be_reinserted_without_shuffling_other_rows(
    spark, table, as_if_large
):
    table.append(spark.range(2, 20_000))
    for _ in range(2):
        table.update(spark.range(5, 7), lambda df: df.where("id = 5"))
    assert collect_ids(table.read().where("id < 8")) == [0, 1, 2, 3, 4, 5, 7]
    table.append(spark.range(6, 7))
    assert collect_ids(table.read()) == list(range(20_000))
    assert "Union" in get_query_plan(table.read())


def test_pinned_table_ignores_concurrent_writes_and_raises_on_conflict(spark, table):
    pinned_table = table.pinned()
    pinned_table.append(spark.range(2, 3))
    table.append(spark.range(3, 4))
    assert collect_ids(pinned_table.read()) == [0, 1, 2]
    with pytest.raises(WriteConflict):
        pinned_table.append(spark.range(3, 5))
    assert collect_ids(table.read()) == [0, 1, 2, 3]


def test_each_file_contains_one_partition_value(spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(NUMBERS, filed_by="id div 10"))
    assert collect_ids(table.append(spark.range(0, 30, numPartitions=1))) == list(
        range(30)
    )
    file_ranges_df = (
        table.read().groupBy(input_file_name()).agg(F.min("id"), F.max("id"))
    )
    assert [row[1:] for row in collect_sorted_rows(file_ranges_df)] == [
        (0, 9),
        (10, 19),
        (20, 29),
    ]


@pytest.mark.parametrize(
    "size, expected", [("7", 7), ("7b", 7), ("2k", 2048), ("1GB", 2**30)]
)
def test_max_partition_bytes_parses_size_units(spark, size, expected):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": size}):
        assert get_max_partition_bytes(spark) == expected


def test_copied_table_reads_from_new_location(spark, table, tmp_path):
    copied_df = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "copy")), NUMBERS
    ).read()
    assert collect_ids(copied_df) == [0, 1]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_writes_to_clone_do_not_modify_source_extract(spark, tmp_path):
    extract = inn(spark, tmp_path / "extract")
    layer = clone_extract(extract, str(tmp_path / "layer"))
    layer.tables["countries"].append(make_df(spark, COUNTRIES, ("C2", "Osk")))
    assert layer["countries"].count() == 2
    layer.reset()
    assert (layer["countries"].count(), extract["countries"].count()) == (0, 1)
    assert isinstance(open_source(spark, layer.path), Layer)
    assert isinstance(open_source(spark, extract.path), Extract)


def test_resetting_missing_layer_creates_empty_tables_with_schema(spark, tmp_path):
    for _ in range(2):
        layer = reset_layer(spark, "warehouse", str(tmp_path))
        assert [len(df.columns) for df in layer.values()] == [
            13,
            5,
            7,
            4,
            12,
            3,
            4,
            3,
            13,
            10,
        ]
    assert ("nights", "smallint") in layer["fact_bookings"].dtypes
    assert layer["fact_bookings"].count() == 0


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_bookings"):
        warehouse_layer(spark, str(tmp_path / "mistyped"))["fact_bookings"]


def test_scratch_uses_checkpoint_root_and_deletes_only_its_own_directory(spark):
    other_scratch_df = Scratch(spark, "kept").save(spark.range(1))
    with Scratch(spark, "brief") as scratch:
        assert collect_ids(scratch.save(spark.range(3))) == [0, 1, 2]
        scratch_dir = Path(urlparse(scratch.path("x")).path).parent
        assert scratch_dir.parent == Path(urlparse(get_checkpoint_root(spark)).path)
    assert not scratch_dir.exists()
    assert collect_ids(other_scratch_df) == [0]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
