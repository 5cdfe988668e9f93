"""Versioned tables, stored as folders of Parquet batches with atomic commits.

Each write goes to a new batch folder and is then committed by a small, numbered JSON manifest that
lists the table's folders::

    bookings/_versions/00000003.json
    bookings/batch-1f0c.../part=rows/*.parquet
    bookings/batch-1f0c.../part=rejects/*.parquet
    bookings/batch-77ab.../part=retired/*.parquet

Committed files are never modified or deleted. A DataFrame is therefore a snapshot of the version
it was read from, and an interrupted job leaves only unreferenced files. An update appends the
changed rows and writes tombstones (``retired`` keys), which hide the older rows until compaction.
If two writers start from the same version, the second commit fails (optimistic concurrency).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, when, zeroifnull
from pyspark.sql.types import StructType

from innledger.operators.joins import prefilter_by_keys, probing
from innledger.operators.sieve import split_join_candidates
from innledger.schema.operational import OPERATIONAL_TABLES
from innledger.schema.spec import TableSpec
from innledger.schema.warehouse import WAREHOUSE_TABLES
from innledger.sources.files import Folder
from innledger.sources.scratch import ZSTD_OPTIONS, Scratch
from innledger.sources.sizing import broadcast_if_small

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name: a layer, an extract or a plain dict."""

ROWS = "rows"
REJECTS = "rejects"
IGNORED = "ignored"
VERSIONS = "_versions"

_RETIRED = "retired"
_BATCH_PATH_PATTERN = rf"(batch-\w+/part={ROWS})/(?:period=[^/]+/)?[^/]+$"
_DECLARED_NAMES = {spec.name for spec in OPERATIONAL_TABLES + WAREHOUSE_TABLES}


class WriteConflict(FileExistsError):
    """Raised when another writer commits first. ``rows`` holds the uncommitted batch's rows."""

    def __init__(self, message: str, rows: DataFrame) -> None:
        super().__init__(message)
        self.rows = rows


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: its schema and the folders of its rows and rejects."""

    number: int = 0
    schema: str = ""
    rows: list[str] = field(default_factory=list)
    rejects: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    """Folders of tombstones: keys whose rows in earlier batches are logically deleted."""
    generation: str = ""
    """A random ID, regenerated whenever the table is reset or overwritten."""
    changed_in: int = 0
    """The number of the last version that changed the rows."""
    loaded_from: dict[str, str] = field(default_factory=dict)
    """The last processed bookmark of each upstream table."""


@dataclass(frozen=True)
class Increment:
    """A table's rows, split into batches that existed at a bookmark and batches written since.

    ``new`` holds all inserted or updated rows, as well as rows rewritten by compaction.
    """

    old: DataFrame
    new: DataFrame


class Table:
    """A versioned table, together with the rows rejected while loading it."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._versions = Folder(spark, f"{path}/{VERSIONS}")
        self._last_seen = Version()
        self._is_pinned = False
        self._check: Callable[[DataFrame], None] | None = None

    def checked_by(self, validator: Callable[[DataFrame], None]) -> Table:
        """Return a table handle that commits written rows only if ``validator`` does not raise."""
        checked_table = copy(self)
        checked_table._check = validator
        return checked_table

    def pinned(self) -> Table:
        """Return a table handle pinned to the current version, seeing only its own later writes.

        This provides snapshot isolation: a job's reads, generated keys and commits are all based on
        one version, and its commit fails if another writer has committed in the meantime.
        """
        if self._is_pinned:
            return self
        pinned_table = copy(self)
        pinned_table._last_seen, pinned_table._is_pinned = self.version(), True
        return pinned_table

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if the table has not been created."""
        version = self._last_seen
        if not self._is_pinned and self._versions.has(
            _version_file_name(version.number + 1)
        ):
            latest_manifest = max(
                name for name in self._versions.names() if name.endswith(".json")
            )
            version = self._last_seen = self._read_version(latest_manifest)
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def is_empty(self) -> bool:
        """Return whether the table has no committed row batches, without running a Spark job."""
        return not self.version().rows

    def read(self, lineage: bool = False) -> DataFrame:
        """Read the current rows using the committed schema, or with lineage columns included."""
        version = self.version()
        schema = (
            self.spec.ddl(lineage) if lineage or not version.schema else version.schema
        )
        return self._current(version, version.rows, schema)

    def newest_batch(self) -> DataFrame:
        return self._read(self.version().rows[-1:], self.spec.ddl())

    def rejects(self, schema: str) -> DataFrame:
        """Read the rejected rows using the given schema."""
        return self._read(self.version().rejects, schema)

    def bookmark(self) -> str:
        """Return an identifier for the committed data. Equal bookmarks imply identical rows."""
        version = self.version()
        return f"{version.generation}:{version.changed_in}"

    def since(self, bookmark: str) -> Increment | None:
        """Split the rows at a bookmark, or return None if all of them were written after it."""
        latest = self.version()
        generation, _, version_number = bookmark.partition(":")
        if not generation or generation != latest.generation:
            return None
        bookmarked_folders = set(
            self._read_version(_version_file_name(int(version_number))).rows
        )
        old_folders = [folder for folder in latest.rows if folder in bookmarked_folders]
        new_folders = [
            folder for folder in latest.rows if folder not in bookmarked_folders
        ]
        if not old_folders:
            return None
        return Increment(
            *(
                self._current(latest, folders, latest.schema)
                for folders in (old_folders, new_folders)
            )
        )

    def rows_unknown_to(self, other: Table) -> DataFrame:
        """Return a superset of the rows missing from another snapshot, by comparing manifests."""
        version = self.version()
        other_version = other.version()
        schema = self.spec.ddl()
        missing_df = self._read(
            [folder for folder in version.rows if folder not in other_version.rows],
            schema,
        )
        if tombstone_folders := [
            folder for folder in other_version.retired if folder not in version.retired
        ]:
            key_cols = [*self.spec.primary_key]
            tombstones_df = other._retired(
                replace(other_version, retired=tombstone_folders)
            )
            candidates_df = prefilter_by_keys(
                self._read(version.rows, schema), tombstones_df, key_cols
            )
            missing_df = missing_df.unionByName(
                candidates_df.join(
                    broadcast_if_small(tombstones_df), key_cols, "left_semi"
                )
            )
        return missing_df

    def note_inputs(self, bookmarks: dict[str, str]) -> None:
        """Commit upstream bookmarks, which are kept until the table is reset or overwritten."""
        base = self.version()
        self.publish(replace(base, loaded_from=bookmarks), base.rows, base.rejects)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.reset()

    def reset(self) -> None:
        self._start_over(self.version(), rows=[], rejects=[])

    def clone(self, parquet_path: str) -> None:
        """Replace the table with a shallow clone that references a Parquet table's files."""
        self._start_over(
            self.version(), rows=[str(Folder(self.spark, parquet_path))], rejects=[]
        )

    def append(
        self,
        batch_df: DataFrame,
        route: Column | None = None,
        *,
        keep_rejects: bool = True,
        retiring: DataFrame | None = None,
        ignored: DataFrame | None = None,
    ) -> DataFrame:
        """Append a batch in one pass and return it as written.

        ``route`` sends each row to ``ROWS`` (the default) or ``REJECTS``, which are committed
        together, or to ``IGNORED``, which is only returned. If ``keep_rejects`` is False, the new
        rejects replace the existing ones. Existing rows whose primary key is in ``retiring`` are
        deleted in the same commit.

        All rows in ``ignored`` go to ``IGNORED`` and bypass the table's sort. Their schema may
        differ from the batch's, in which case the result uses their schema.
        """
        base = self.version()
        batch_name, row_folders, reject_folders = self._write(
            base, batch_df, route, ignored
        )
        reject_folders = (
            base.rejects + reject_folders if keep_rejects else reject_folders
        )
        tombstone_folders = (
            [] if retiring is None else [self._write_retired(base, retiring)]
        )
        if row_folders or tombstone_folders or reject_folders != base.rejects:
            try:
                self.publish(
                    base,
                    base.rows + row_folders,
                    reject_folders,
                    base.retired + tombstone_folders,
                )
            except FileExistsError as error:
                message = f"another writer published {self.spec.name} first"
                raise WriteConflict(
                    message, self._read(row_folders, self.spec.ddl())
                ) from error
        schema = batch_df.schema if ignored is None else ignored.schema
        return self._reader(schema).parquet(f"{self.path}/{batch_name}")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        base = self.version()
        _, row_folders, _ = self._write(base, rows)
        self._start_over(base, row_folders, base.rejects)

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the rows that match ``keys_df``, whose columns must exist in the table.

        ``transform`` receives the matched rows, including lineage columns, and returns their
        replacements. It may also drop or add rows.
        """
        table = self.pinned()
        existing_df = probing(table.read(lineage=True), keys_df, keys_df.columns)
        with Scratch(self.spark, "update") as scratch:
            matched_df = scratch.save(
                existing_df.join(
                    broadcast_if_small(keys_df), keys_df.columns, "left_semi"
                )
            )
            table.append(
                transform(matched_df),
                retiring=None if matched_df.isEmpty() else matched_df,
            )

    def compact(self, below_bytes: int = 2**30) -> None:
        """Merge batches that are smaller than ``below_bytes`` or contain tombstoned rows.

        Live rows and their lineage are unchanged, and readers no longer need to apply tombstones.
        """
        base = self.version()
        sizes = (Folder(self.spark, path).size() for path in self._locate(base.rows))
        stale_folders = (
            self._batches_holding(base.rows, self._retired(base))
            if base.retired
            else []
        )
        folders_to_compact = [
            name
            for name, size in zip(base.rows, sizes)
            if size < below_bytes or name in stale_folders
        ]
        if len(folders_to_compact) > 1 or base.retired:
            _, compacted_folders, _ = self._write(
                base,
                self._current(base, folders_to_compact, self.spec.ddl(lineage=True)),
            )
            unchanged_folders = [
                folder for folder in base.rows if folder not in folders_to_compact
            ]
            self.publish(base, unchanged_folders + compacted_folders, base.rejects, [])

    def publish(
        self,
        base: Version,
        rows: list[str],
        rejects: list[str],
        tombstone_folders: list[str] | None = None,
    ) -> None:
        """Commit written folders as the version after ``base``; fail if that version exists."""
        tombstone_folders = (
            base.retired if tombstone_folders is None else tombstone_folders
        )
        rows_unchanged = base.generation and (rows, tombstone_folders) == (
            base.rows,
            base.retired,
        )
        version = Version(
            number=base.number + 1,
            schema=self.spec.ddl(),
            rows=rows,
            rejects=rejects,
            retired=tombstone_folders,
            generation=base.generation or uuid4().hex,
            changed_in=base.changed_in if rows_unchanged else base.number + 1,
            loaded_from=base.loaded_from,
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version

    def unused_batches(self) -> list[str]:
        """Return batch folders not referenced by the latest version, as cleanup candidates."""
        latest = self.version()
        referenced_folders = latest.rows + latest.rejects + latest.retired
        used_names = {folder.partition("/")[0] for folder in referenced_folders}
        unused_names = (
            set(Folder(self.spark, self.path).names()) - used_names - {VERSIONS}
        )
        return self._locate(sorted(unused_names))

    def _start_over(self, base: Version, rows: list[str], rejects: list[str]) -> None:
        """Commit the folders as a new generation, invalidating all existing bookmarks."""
        self.publish(Version(base.number), rows, rejects)

    def _read_version(self, file_name: str) -> Version:
        return Version(**json.loads(self._versions.read_text(file_name)))

    def _batches_holding(self, folders: list[str], keys_df: DataFrame) -> list[str]:
        """Return the folders containing any of the keys. A single folder is returned unscanned."""
        if len(folders) < 2:
            return folders
        key_cols = list(self.spec.primary_key)
        batch_col = regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1).alias(
            "_batch"
        )
        batch_keys_df = self._read(folders, self.spec.ddl()).select(
            *key_cols, batch_col
        )
        matched_df = probing(batch_keys_df, keys_df, key_cols).join(
            broadcast_if_small(keys_df), key_cols, "left_semi"
        )
        matched_folders = {
            name for (name,) in matched_df.select("_batch").distinct().collect()
        }
        has_clone_match = not matched_folders.issubset(folders)
        return [
            folder
            for folder in folders
            if (folder in matched_folders if _is_own_batch(folder) else has_clone_match)
        ]

    def _current(self, version: Version, folders: list[str], schema: str) -> DataFrame:
        """Read the rows in ``folders``, excluding those deleted by a later tombstone."""
        if not (folders and version.retired):
            return self._read(folders, schema)
        key_cols = [col(name) for name in self.spec.primary_key]
        df, tombstones_df = self._read(
            folders, f"{schema}, _version bigint"
        ), self._retired(version)
        candidates_df, unmatched_df = split_join_candidates(
            df, key_cols, tombstones_df.select(*key_cols)
        )
        tombstones_df = broadcast_if_small(
            tombstones_df.toDF(*(f"_retired{name}" for name in tombstones_df.columns))
        )
        key_conditions = [
            col(name) == col(f"_retired{name}") for name in self.spec.primary_key
        ]
        is_older = zeroifnull("_version") < col("_retired_version")
        return (
            candidates_df.join(tombstones_df, [*key_conditions, is_older], "anti")
            .union(unmatched_df)
            .drop("_version")
        )

    def _retired(self, version: Version) -> DataFrame:
        tombstones_df = self._read(
            version.retired, f"{self.spec.ddl()}, _version bigint"
        )
        return tombstones_df.select(*self.spec.primary_key, "_version")

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self._reader(schema).parquet(*self._locate(folders))

    def _reader(self, schema: StructType | str) -> DataFrameReader:
        return self.spark.read.schema(schema).option("recursiveFileLookup", True)

    def _write(
        self,
        base: Version,
        batch_df: DataFrame,
        route: Column | None = None,
        ignored: DataFrame | None = None,
    ) -> tuple[str, list[str], list[str]]:
        batch_name = f"batch-{uuid4().hex}"
        partition_cols = {"part": lit(ROWS) if route is None else route}
        if self.spec.filed_by:
            partition_cols["period"] = when(
                partition_cols["part"] == ROWS, expr(self.spec.filed_by)
            )
        output_df = batch_df.withColumns(
            {**partition_cols, "_version": _next_version_number(base)}
        )
        if self.spec.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, *self.spec.sorted_by
            )
        if ignored is not None:
            unsorted_df = ignored.withColumn("part", lit(IGNORED))
            output_df = output_df.unionByName(unsorted_df, allowMissingColumns=True)
        output_df.write.options(**ZSTD_OPTIONS).parquet(
            f"{self.path}/{batch_name}", partitionBy=list(partition_cols)
        )
        batch_folder = Folder(self.spark, f"{self.path}/{batch_name}")
        row_folders, reject_folders = (
            [f"{batch_name}/part={part}"] if batch_folder.has(f"part={part}") else []
            for part in (ROWS, REJECTS)
        )
        if row_folders and self._check:
            self._check(self._read(row_folders, self.spec.ddl()))
        return batch_name, row_folders, reject_folders

    def _write_retired(self, base: Version, rows: DataFrame) -> str:
        folder = f"batch-{uuid4().hex}/part={_RETIRED}"
        tombstones_df = rows.select(
            *self.spec.primary_key, _next_version_number(base).alias("_version")
        )
        tombstones_df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _locate(self, folders: list[str]) -> list[str]:
        """Resolve full paths. The table's own batches use relative paths so it can be moved."""
        return [
            f"{self.path}/{folder}" if _is_own_batch(folder) else folder
            for folder in folders
        ]


class Layer(Mapping[str, DataFrame]):
    """A set of versioned tables under one folder. ``layer[name]`` reads the latest version."""

    def __init__(
        self, spark: SparkSession, path: str, specs: Iterable[TableSpec]
    ) -> None:
        self.spark = spark
        self.path = path
        self.specs = tuple(specs)
        self.tables = {spec.name: self.side_table(spec) for spec in self.specs}

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        if not table.exists():
            raise FileNotFoundError(f"there is no table at {table.path}")
        return table.read()

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def side_table(self, spec: TableSpec) -> Table:
        """Return a table in the layer's folder, which may be an auxiliary table such as a log."""
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def create(self) -> None:
        """Create any tables that do not exist yet."""
        for table in self.tables.values():
            table.create()

    def pinned(self) -> Layer:
        """Return a copy of the layer with every table pinned by :meth:`Table.pinned`."""
        pinned_layer = copy(self)
        pinned_layer.tables = {
            name: table.pinned() for name, table in self.tables.items()
        }
        return pinned_layer

    def reset(self) -> None:
        """Truncate the layer's tables and all auxiliary tables, resetting keys and history.

        Streaming checkpoint names include :meth:`resets`, so streams also restart from the start.
        """
        side_table_names = (
            set(Folder(self.spark, self.path).names())
            - _DECLARED_NAMES
            - set(self.tables)
        )
        side_tables = (
            self.side_table(TableSpec(name, ())) for name in side_table_names
        )
        for table in (*self.tables.values(), *filter(Table.exists, side_tables)):
            table.reset()
        Folder(self.spark, f"{self.path}/_resets").create_text(
            f"{uuid4().hex}.done", ""
        )

    def resets(self) -> int:
        """Return the number of times the layer has been reset."""
        file_names = Folder(self.spark, f"{self.path}/_resets").names()
        return sum(name.endswith(".done") for name in file_names)

    @contextmanager
    def expecting_no_change(self) -> Iterator[None]:
        """Check that a rerun is idempotent: raise if it commits row changes to any table."""

        def get_data_folders(table: Table) -> list[str]:
            return table.version().rows + table.version().retired

        folders_before = {
            name: get_data_folders(table) for name, table in self.tables.items()
        }
        yield
        changed_tables = [
            name
            for name, table in self.tables.items()
            if get_data_folders(table) != folders_before[name]
        ]
        if changed_tables:
            raise RuntimeError(f"a rerun changed {', '.join(changed_tables)}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) row) WHERE false"
    )


def _is_own_batch(folder: str) -> bool:
    """Return whether a manifest entry is one of the table's batches rather than a clone source."""
    return folder.startswith("batch-")


def _next_version_number(base: Version) -> Column:
    return lit(base.number + 1).cast("bigint")


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"
