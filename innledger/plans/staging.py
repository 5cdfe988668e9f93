"""Stage CSV files: load valid records into typed tables and quarantine the rest.

Uniqueness and foreign keys are not validated here, so duplicate records are all staged.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from innledger.operators.merge import union_all
from innledger.operators.records import stage_records
from innledger.plans.parallel import run_concurrently
from innledger.schema.operational import OPERATIONAL_TABLES
from innledger.schema.spec import Field, TableSpec, text
from innledger.sources.csv_files import read_csv_folder
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Layer

_POSITION_FIELDS = (
    text("file_name"),
    Field("line_no", "bigint"),
    Field("line_count", "bigint"),
)
_RECORD_FIELDS = (*_POSITION_FIELDS, text("raw_text"))
_RECORD_COLUMNS = [field.name for field in _RECORD_FIELDS]

STAGING_TABLES = tuple(
    replace(spec, lineage=_RECORD_FIELDS) for spec in OPERATIONAL_TABLES
)
STAGING_QUARANTINE = TableSpec(
    "quarantine",
    (
        *_RECORD_FIELDS,
        text("target_table"),
        text("fault"),
        text("detail", required=False),
    ),
    key_width=2,
)


def stage_csv_folder(spark: SparkSession, csv_dir: str, target_dir: str) -> Layer:
    """Truncate the staging tables at ``target_dir`` and reload them from each ``<table>.csv``.

    Every line after a header belongs to exactly one record, either staged or quarantined.
    """
    staging = Layer(spark, target_dir, (*STAGING_TABLES, STAGING_QUARANTINE))
    with Scratch(spark, "staging") as scratch:
        staged = stage_records(
            read_csv_folder(spark, csv_dir, STAGING_TABLES, scratch), scratch
        )
        batches = {name: df.where("fault IS NULL") for name, df in staged.items()}
        if staged:
            all_records = union_all(
                df.select(*STAGING_QUARANTINE.columns) for df in staged.values()
            )
            batches[STAGING_QUARANTINE.name] = all_records.where("fault IS NOT NULL")

        def write_table(name: str) -> None:
            table = staging.tables[name]
            table.append(
                batches[name].select(*(f.name for f in table.spec.stored_fields(True)))
            )

        staging.reset()
        run_concurrently(spark, list(batches), write_table)
    return staging


def get_staging_outcomes(staging: Layer) -> DataFrame:
    """Return each record's table, position, text and ``outcome``: staged, malformed or invalid."""
    outcome_sql = "if(fault = 'malformed', fault, 'invalid') AS outcome"
    quarantined_df = staging[STAGING_QUARANTINE.name].selectExpr(
        "target_table", *_RECORD_COLUMNS, outcome_sql
    )
    staged_dfs = (
        staging.tables[spec.name]
        .read(lineage=True)
        .selectExpr(
            f"'{spec.name}' AS target_table", *_RECORD_COLUMNS, "'staged' AS outcome"
        )
        for spec in STAGING_TABLES
    )
    return union_all([quarantined_df, *staged_dfs])
