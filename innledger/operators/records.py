"""Parse raw CSV records into typed rows, recording each record's validation errors.

Records for all tables are validated in a single pass, using expressions that are generated from
the table specs and branch on the record's target table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    expr,
    inline,
    struct,
    when,
)

from innledger.functions.csv import (
    CONVERSION_PROBLEMS,
    MISSING,
    conversion_sql,
    validation_error_sql,
    split_fields,
)
from innledger.functions.text import matching_condition_names_sql
from innledger.schema.operational import OPERATIONAL_TABLES
from innledger.schema.spec import RUN_TIME, Field, TableSpec
from innledger.sources.scratch import Scratch
from innledger.sources.sizing import repartition_if_small

UNKNOWN_TABLE = "unknown_table"


def parse_data_records(csv_records: DataFrame) -> DataFrame:
    """Skip file headers and parse records into ``fields``, which is null for malformed quoting."""
    records = repartition_if_small(csv_records.where("line_no > 1"), "record_id")
    return records.withColumn("fields", split_fields("raw_text"))


def get_records_for_tables(
    csv_records: DataFrame, specs: Iterable[TableSpec]
) -> DataFrame:
    """Apply :func:`parse_data_records` to the records that target one of the given tables."""
    return parse_data_records(
        csv_records.where(col("target_table").isin([s.name for s in specs]))
    )


def with_defaults(records: DataFrame, run_time: datetime) -> DataFrame:
    """Fill missing trailing fields with their column defaults, or null if there is no default.

    Supplied fields are left unchanged, even if null. The ``supplied`` column holds their count.
    """

    def default_sql(field: Field) -> str:
        text = (
            run_time.isoformat(sep=" ") if field.default == RUN_TIME else field.default
        )
        return "string(NULL)" if text is None else f"'{text}'"

    defaults = build_per_field_array(
        OPERATIONAL_TABLES, lambda _, field: default_sql(field)
    )
    trailing_defaults = F.slice(defaults, col("supplied") + 1, array_size(defaults))
    return (
        _with_pushdown_barrier(records, "fields")
        .withColumn("supplied", array_size("fields"))
        .withColumn("fields", concat("fields", trailing_defaults))
    )


def validate_records(
    records: DataFrame, specs: Sequence[TableSpec] = OPERATIONAL_TABLES
) -> DataFrame:
    """Run row-level validation, excluding uniqueness and foreign key checks. Adds these columns:

    * ``problems``: per-field errors (see :func:`validation_error_sql`); null if malformed.
    * ``broken_checks``: the names of the check constraints that the converted values violate.
    * ``fault``: the first of malformed, bad_type, missing_value and failed_check; null if valid.
    """
    well_formed = array_size("fields") == build_per_table_expr(
        specs, lambda spec: str(len(spec.fields))
    )
    field_errors = build_per_field_array(
        specs, lambda index, field: validation_error_sql(f"get(fields, {index})", field)
    )
    error_type_sql = f"""CASE
        WHEN problems IS NULL THEN 'malformed'
        WHEN arrays_overlap(problems, array{CONVERSION_PROBLEMS}) THEN 'bad_type'
        WHEN array_contains(problems, '{MISSING}') THEN 'missing_value'
        WHEN broken_checks != '' THEN 'failed_check' END"""
    # A higher-order function keeps this step out of whole-stage code generation, which would put
    # the checks of all tables into one method, too long for the JVM to compile.
    validated = records.withColumns(
        {
            "problems": when(well_formed, field_errors),
            "fields": expr("transform(fields, f -> f)"),
        }
    )
    return (
        _with_pushdown_barrier(validated, "fields", "problems")
        .withColumn("broken_checks", build_per_table_expr(specs, _failed_checks_sql))
        .withColumn("fault", expr(error_type_sql))
    )


def converted_sql(spec: TableSpec, column: str) -> str:
    """Build SQL that casts a validated record's field to its column type, or null on failure."""
    index = spec.columns.index(column)
    cast_sql = conversion_sql(f"get(fields, {index})", spec.fields[index])
    return (
        f"if(problems IS NOT NULL AND get(problems, {index}) IS NULL, {cast_sql}, NULL)"
    )


def build_per_table_expr(
    specs: Iterable[TableSpec], build_sql: Callable[[TableSpec], str]
) -> Column:
    """Build a CASE expression that evaluates ``build_sql(spec)`` for each record's target table."""
    branches = " ".join(f"WHEN '{spec.name}' THEN {build_sql(spec)}" for spec in specs)
    return expr(f"CASE target_table {branches} END")


def build_per_field_array(
    specs: Iterable[TableSpec], build_sql: Callable[[int, Field], str]
) -> Column:
    """Build an array of ``build_sql(index, field)`` for each field of the record's target table."""

    def array_sql(spec: TableSpec) -> str:
        return f"array({', '.join(build_sql(index, field) for index, field in enumerate(spec.fields))})"

    return build_per_table_expr(specs, array_sql)


def column_names(specs: Iterable[TableSpec] = OPERATIONAL_TABLES) -> Column:
    """Return the column names of the record's target table as an array."""
    return build_per_field_array(specs, lambda _, field: f"'{field.name}'")


def get_typed_records(csv_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate one table's data records and add that table's typed columns."""
    records = get_records_for_tables(csv_records, [spec])
    typed_cols = (
        f"{converted_sql(spec, column)} AS {column}" for column in spec.columns
    )
    return validate_records(records, [spec]).selectExpr("*", *typed_cols)


def get_valid_rows(csv_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's valid records in that table's schema, plus ``record_id``."""
    valid_records = get_typed_records(csv_records, spec).where("fault IS NULL")
    return valid_records.select(*spec.columns, "record_id")


def stage_records(
    records: DataFrame,
    scratch: Scratch,
    specs: Sequence[TableSpec] = OPERATIONAL_TABLES,
    *,
    valid_texts: bool = True,
) -> dict[str, DataFrame]:
    """Validate records once and materialize them by table, for jobs that read them repeatedly.

    Maps each table that has records to a DataFrame with ``fault``, a readable ``detail`` and the
    table's columns, which are null for invalid records. Records with no known target table go under
    ``UNKNOWN_TABLE``. If ``valid_texts`` is false, only invalid records keep their ``raw_text``.
    """
    metadata_cols = [
        *(column for column in records.columns if column != "fields"),
        "fault",
        "detail",
    ]
    max_fields = max(len(spec.fields) for spec in specs)
    detail_sql = """CASE WHEN fault = 'failed_check' THEN broken_checks WHEN fault IS NOT NULL THEN
        array_join(zip_with(names, problems, (name, problem) -> name || ': ' || problem), ',')
        END"""
    # Store each field in its own column so jobs that need only keys benefit from column pruning.
    field_exprs = (
        f"if(fault IS NULL, get(fields, {i}), NULL) AS field_{i}"
        for i in range(max_fields)
    )
    flattened = (
        validate_records(records, specs)
        .withColumn("names", column_names(specs))
        .withColumn("detail", expr(detail_sql))
        .selectExpr(*metadata_cols, *field_exprs)
    )
    if not valid_texts:
        flattened = flattened.withColumn(
            "raw_text", expr("if(fault IS NULL, NULL, raw_text)")
        )
    is_known_table = col("target_table").isin([spec.name for spec in specs])
    partition_key = when(is_known_table, col("target_table")).otherwise(UNKNOWN_TABLE)
    staged = scratch.split(flattened, partition_key, wide=True)

    casts_by_table = {spec.name: _build_field_casts(spec) for spec in specs}
    return {
        name: df.selectExpr(*metadata_cols, *casts_by_table.get(name, ()))
        for name, df in staged.items()
    }


def _build_field_casts(spec: TableSpec) -> list[str]:
    return [
        f"{conversion_sql(f'field_{i}', f)} AS {f.name}"
        for i, f in enumerate(spec.fields)
    ]


def _failed_checks_sql(spec: TableSpec) -> str:
    column_sql = partial(converted_sql, spec)
    return matching_condition_names_sql(
        {check.name: check.broken_sql(column_sql) for check in spec.checks}
    )


def _with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent the optimizer from inlining expensive columns into every filter that uses them.

    Filters are pushed below projections by substitution, but not below a generator.
    """
    other_cols = (column for column in df.columns if column not in columns)
    return df.select(*other_cols, inline(array(struct(*columns))))
