"""Load CSV records into the operational tables.

Loads are append-only and idempotent. Each table's new rows are committed atomically, after those
of its parent tables, so both interrupted and completed loads are safe to rerun.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from innledger.operators.joins import Keys, prefilter_by_keys
from innledger.operators.merge import (
    deduplicate_new_rows,
    deduplicate_new_wide_rows,
    filter_new_rows,
    union_all,
)
from innledger.operators.records import (
    UNKNOWN_TABLE,
    parse_data_records,
    stage_records,
    with_defaults,
)
from innledger.operators.sieve import split_join_candidates, should_use_bloom_filter
from innledger.plans import admission
from innledger.plans.admission import (
    FILE_REJECTED,
    INSERTED,
    NOT_UNIQUE,
    ORPHAN,
    SKIPPED,
    LoadPolicy,
)
from innledger.plans.audit import log_counts
from innledger.plans.parallel import load_in_dependency_order
from innledger.schema.spec import Field, TableSpec, text
from innledger.session import session_settings
from innledger.sources.csv_files import read_csv_folder
from innledger.sources.layers import operational_layer
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import broadcast_if_small, is_small
from innledger.sources.tables import IGNORED, ROWS, Layer, Table, create_empty_df

OUTCOMES = TableSpec(
    "outcomes",
    (
        Field("record_id", "bigint"),
        text("file_name"),
        text("target_table"),
        text("outcome"),
    ),
)

_DIAGNOSTIC_FIELDS = (
    Field("line_no", "bigint"),
    text("detail", required=False),
    text("raw_text"),
)

QUARANTINE = TableSpec(
    "quarantine", (*OUTCOMES.fields, *_DIAGNOSTIC_FIELDS), key_width=4
)

REJECTED_FILES = TableSpec(
    "refused_files",
    (
        text("file_name"),
        text("target_table"),
        Field("first_offender", "bigint"),
        text("reason"),
    ),
    key_width=3,
)

_UNKNOWN_TABLE_RECORDS = TableSpec(UNKNOWN_TABLE, OUTCOMES.fields)
_IS_REJECTED = f"outcome NOT IN ('{INSERTED}', '{SKIPPED}')"


@dataclass(frozen=True)
class RecordSource:
    """A source's record ordering and the column that identifies a record across loads."""

    load_order: str
    known_by: str


DELIVERIES = RecordSource(load_order="record_id", known_by="record_id")
CSV_FILES = RecordSource(load_order="struct(file_name, line_no)", known_by="raw_text")


@dataclass(frozen=True)
class LoadResult:
    outcomes: DataFrame
    """One row per record: ``record_id``, ``file_name``, ``target_table`` and ``outcome``."""
    row_counts: DataFrame
    """``table_name`` and ``row_count`` of the ten tables after the load."""


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    target_dir: str,
    *,
    reset: bool = False,
    whole_files: bool = False,
) -> LoadResult:
    """Load each ``<table>.csv`` in a folder into the operational layer at ``target_dir``.

    With ``reset`` the layer is first replaced by empty tables. With ``whole_files`` each file is
    loaded completely or not at all.
    """
    layer = operational_layer(spark, target_dir)
    policy = (
        admission.whole_files_only if whole_files else admission.smallest_key_decides
    )
    with Scratch(spark, "csv") as scratch:
        records = read_csv_folder(spark, csv_dir, layer.specs, scratch).drop(
            "line_count"
        )
        if reset:
            layer.reset()
        outcomes = load_records(layer, records, policy, origin=CSV_FILES)
    return _finalize_load(layer, outcomes, whole_files)


def run_initial_load(spark: SparkSession, csv_dir: str, target_dir: str) -> DataFrame:
    """Reset the layer and load the CSV files, then rerun the load to check idempotency.

    Returns each table's ``row_count``, ``rejected_count`` and the number of rows the rerun added.
    """
    initial_counts = load_csv_folder(spark, csv_dir, target_dir, reset=True).row_counts
    rerun_counts = load_csv_folder(spark, csv_dir, target_dir).row_counts
    rejected_counts = (
        quarantine(operational_layer(spark, target_dir)).groupBy("target_table").count()
    )
    return (
        rerun_counts.join(
            initial_counts.toDF("table_name", "first_count"), "table_name"
        )
        .join(rejected_counts.toDF("table_name", "refused"), "table_name", "left")
        .selectExpr(
            "table_name",
            "row_count",
            "coalesce(refused, 0) AS rejected_count",
            "row_count - first_count AS rerun_added",
        )
    )


def load_deliveries(
    layer: Layer,
    csv_records: DataFrame,
    *,
    whole_files: bool = False,
    defaults_at: datetime | None = None,
) -> LoadResult:
    """Load delivered records, quarantining the invalid ones.

    With ``whole_files`` each file is loaded completely or not at all. A record with too few fields
    is malformed unless ``defaults_at`` is given, in which case missing trailing fields take their
    declared defaults, with ``defaults_at`` as the run timestamp.
    """
    records = parse_data_records(csv_records).drop("received_at")
    if defaults_at:
        records = with_defaults(records, defaults_at)
    policy = (
        admission.whole_files_only if whole_files else admission.first_record_decides
    )
    return _finalize_load(layer, load_records(layer, records, policy), whole_files)


def summarize_files(outcomes: DataFrame) -> DataFrame:
    """Return each file's total, invalid and inserted record counts and first rejection reason."""
    is_invalid = ~col("outcome").isin(INSERTED, SKIPPED, FILE_REJECTED)
    invalid_record_id = when(is_invalid, col("record_id"))
    return outcomes.groupBy("file_name", "target_table").agg(
        count("*").alias("records"),
        count_if(is_invalid).alias("offending"),
        bool_and(~is_invalid).alias("accepted"),
        count_if(col("outcome") == INSERTED).alias("inserted"),
        F.min(invalid_record_id).alias("first_offender"),
        min_by("outcome", invalid_record_id).alias("reason"),
    )


def load_records(
    layer: Layer,
    records: DataFrame,
    policy: LoadPolicy,
    specs: Sequence[TableSpec] | None = None,
    origin: RecordSource = DELIVERIES,
) -> DataFrame:
    """Validate and load parsed records, parent tables first, and return each record's outcome.

    A record that an earlier load rejected for the same reason is not quarantined again.
    """
    specs = specs or layer.specs
    layer.create()
    layer = layer.pinned()
    # Each task keeps one writer open per table, plus one for unknown-table records. On reaching
    # this limit (0 by default), it would instead buffer its records and sort them by partition.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(len(specs) + 2)}
    with Scratch(layer.spark, "staging") as scratch, session_settings(
        layer.spark, writer_settings
    ):
        staged = stage_records(records, scratch, specs, valid_texts=False)

        def load_table(spec: TableSpec) -> DataFrame:
            if spec is _UNKNOWN_TABLE_RECORDS:
                unknown_table_records = staged[spec.name].withColumn(
                    "outcome", col("fault")
                )
                return _write_rows_and_outcomes(
                    layer.side_table(spec), unknown_table_records
                )
            ordered = staged[spec.name].withColumn(
                "load_order", expr(origin.load_order)
            )
            decisions = policy(ordered, spec, layer, scratch)
            classified_records = _with_outcomes(staged[spec.name], decisions)
            is_cheap_to_reread = is_small(decisions.listed) or should_use_bloom_filter(
                ordered, decisions.listed
            )
            return _write_rows_and_outcomes(
                layer.tables[spec.name], classified_records, is_cheap_to_reread
            )

        staged_specs = [
            spec for spec in (*specs, _UNKNOWN_TABLE_RECORDS) if spec.name in staged
        ]
        table_outcomes = load_in_dependency_order(layer.spark, staged_specs, load_table)
        outcomes = union_all(
            [create_empty_df(layer.spark, OUTCOMES.ddl()), *table_outcomes]
        )
        if staged:
            rejected = scratch.save(outcomes.where(_IS_REJECTED))
            _quarantine_records(layer, rejected, records, staged.values(), origin)
    return outcomes


def quarantine(layer: Layer) -> DataFrame:
    """Return all quarantined records, with their ``raw_text``, ``outcome`` and ``detail``."""
    return layer.side_table(QUARANTINE).read()


def insert_ignore(
    table: Table,
    batch: DataFrame,
    order_by: Keys = "record_id",
    scratch: Scratch | None = None,
) -> None:
    """Append the first row for each new primary key, without checking foreign keys.

    Pass ``scratch`` if the batch is cheap to reread, so that only a few of its rows are shuffled.
    """
    table, key = table.pinned(), table.spec.primary_key
    if scratch:
        table.append(
            deduplicate_new_wide_rows(batch, table.read(), key, order_by, scratch)
        )
    else:
        table.append(deduplicate_new_rows(batch, table.read(), key, order_by))


def _with_outcomes(staged: DataFrame, decisions: admission.LoadDecisions) -> DataFrame:
    """Add each record's ``outcome``, avoiding a full shuffle if ``decisions.listed`` is small."""
    candidates, unmatched = split_join_candidates(
        staged, [col("record_id")], decisions.listed.select("record_id")
    )
    return (
        candidates.join(broadcast_if_small(decisions.listed), "record_id", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("outcome", coalesce("fault", "outcome", lit(decisions.otherwise)))
    )


def _quarantine_records(
    layer: Layer,
    rejected: DataFrame,
    records: DataFrame,
    staged: Iterable[DataFrame],
    origin: RecordSource,
) -> None:
    """Append newly rejected records and their diagnostics to the quarantine table.

    Raw text is not read until this step, and is shuffled only for rejected records.
    """

    def with_diagnostics(
        outcomes: DataFrame, sources: Iterable[DataFrame]
    ) -> DataFrame:
        columns = ["record_id", *(field.name for field in _DIAGNOSTIC_FIELDS)]
        diagnostics = union_all(df.select(*columns) for df in sources)
        return prefilter_by_keys(diagnostics, outcomes, "record_id").join(
            broadcast_if_small(outcomes), "record_id"
        )

    is_well_formed = col("outcome").isin(ORPHAN, NOT_UNIQUE, FILE_REJECTED)
    invalid_batches = (df.where("fault IS NOT NULL") for df in staged)
    all_records = records.withColumn("detail", lit(None).cast("string"))
    quarantine_rows = with_diagnostics(rejected.where(~is_well_formed), invalid_batches)
    quarantine_rows = quarantine_rows.unionByName(
        with_diagnostics(rejected.where(is_well_formed), [all_records])
    )
    quarantine_table = layer.side_table(QUARANTINE)
    dedup_keys = ["file_name", origin.known_by, "outcome"]
    quarantine_table.append(
        filter_new_rows(quarantine_rows, quarantine_table.read(), dedup_keys)
    )


def _finalize_load(layer: Layer, outcomes: DataFrame, whole_files: bool) -> LoadResult:
    """Record the rejected files if ``whole_files`` is set, and log the row counts."""
    if whole_files:
        rejected_files = (
            summarize_files(outcomes)
            .where("NOT accepted")
            .select(*REJECTED_FILES.columns)
        )
        table = layer.side_table(REJECTED_FILES)
        table.append(
            filter_new_rows(rejected_files, table.read(), REJECTED_FILES.primary_key)
        )
    return LoadResult(outcomes, log_counts(layer))


def _write_rows_and_outcomes(
    table: Table, records: DataFrame, is_cheap_to_reread: bool = False
) -> DataFrame:
    """Append the inserted rows and store every record's outcome alongside them, in one job.

    Set ``is_cheap_to_reread`` if the outcomes were assigned without a full shuffle.
    """
    data_columns = [
        column for column in table.spec.columns if column not in OUTCOMES.columns
    ]
    is_inserted = f"outcome = '{INSERTED}'"
    if table.spec.sorted_by and is_cheap_to_reread:
        # Keep rows narrow: a task buffers all it sorts, and a file name can be longer than its row.
        rows = records.where(is_inserted).select(*data_columns, "record_id")
        written = table.append(rows, ignored=records.select(*OUTCOMES.columns))
        return written.where("outcome IS NOT NULL")
    batch = records.selectExpr(
        *(f"if({is_inserted}, {column}, NULL) AS {column}" for column in data_columns),
        *OUTCOMES.columns,
    )
    route = when(expr(is_inserted), ROWS).otherwise(IGNORED)
    return table.append(batch, route).select(*OUTCOMES.columns)
