"""Data quality checks for incoming CSV records, on their own and against the stored tables.

A load reports only a record's first error. These checks list every error so that the files can be
fixed. Keys are compared as strings, so that all ten tables share one scan and one shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    sha2,
    unhex,
)

from innledger.functions.csv import CONVERSION_PROBLEMS, MISSING
from innledger.operators.joins import lookup, prefilter_by_keys
from innledger.operators.merge import differing_columns, pack_row_struct, union_all
from innledger.operators.records import (
    column_names,
    converted_sql,
    parse_data_records,
    validate_records,
    build_per_field_array,
    build_per_table_expr,
    get_records_for_tables,
    stage_records,
    with_defaults,
)
from innledger.schema.operational import OPERATIONAL_TABLES
from innledger.schema.spec import Field, TableSpec, text
from innledger.sources.scratch import Scratch
from innledger.sources.tables import Tables, create_empty_df


def parse_text_columns(csv_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Split one table's records into string columns, which are all null unless ``well_formed``."""
    well_formed_sql = f"array_size(fields) <=> {len(spec.fields)}"
    return get_records_for_tables(csv_records, [spec]).selectExpr(
        "record_id",
        f"{well_formed_sql} AS well_formed",
        *(
            f"if({well_formed_sql}, get(fields, {i}), NULL) AS {name}"
            for i, name in enumerate(spec.columns)
        ),
    )


def find_defaulted_values(csv_records: DataFrame, run_time: datetime) -> DataFrame:
    """For each record and column with a default, return its value and whether it was defaulted."""

    def build_column_name_sql(_: int, field: Field) -> str:
        return "string(NULL)" if field.default is None else f"'{field.name}'"

    return (
        with_defaults(parse_data_records(csv_records), run_time)
        .withColumn(
            "names", build_per_field_array(OPERATIONAL_TABLES, build_column_name_sql)
        )
        .where("supplied <= array_size(names)")
        .selectExpr("*", "posexplode(names) AS (place, column_name)")
        .where("column_name IS NOT NULL")
        .selectExpr(
            "record_id",
            "target_table",
            "column_name",
            "place >= supplied AS defaulted",
            "get(fields, place) AS field_value",
        )
    )


def find_type_errors(csv_records: DataFrame) -> DataFrame:
    """Find values that are unparseable, out of range for their type or over the length limit."""
    return _find_fields_with_problems(
        csv_records, OPERATIONAL_TABLES, *CONVERSION_PROBLEMS
    ).select("record_id", "target_table", "column_name", "raw_value", "problem")


def find_missing_values(csv_records: DataFrame) -> DataFrame:
    """Find nulls in required columns, including columns that declare a default."""
    specs = [_restrict_typed_columns(spec) for spec in OPERATIONAL_TABLES]
    return _find_fields_with_problems(csv_records, specs, MISSING).select(
        "record_id", "target_table", "column_name", "row_key"
    )


def broken_checks(csv_records: DataFrame) -> DataFrame:
    """Find check constraint violations (range, date order, allowed values) after conversion."""
    specs = [spec for spec in OPERATIONAL_TABLES if spec.checks]
    return _get_validation_results(csv_records, specs).selectExpr(
        "record_id",
        "target_table",
        "explode(split(nullif(broken_checks, ''), ',')) AS rule_name",
        "get(fields, 0) AS row_key",
    )


def find_duplicate_keys(csv_records: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find keys of well-formed records that are duplicated in the input or already stored."""
    specs = [_restrict_typed_columns(spec, spec.key) for spec in OPERATIONAL_TABLES]
    key_value = build_per_table_expr(
        specs, lambda spec: _record_text_sql(spec, spec.key)
    )
    incoming_keys = (
        _get_validation_results(csv_records, specs)
        .withColumn("key_value", key_value)
        .where("key_value IS NOT NULL")
        # Compare SHA-256 digests to avoid shuffling the raw text.
        .withColumn("digest", unhex(sha2("raw_text", 256)))
        .groupBy("target_table", "key_value")
        .agg(
            count("*").alias("records"),
            count_distinct("digest").alias("distinct_texts"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    stored_keys = union_all(
        _select_stored_keys(stored_tables, spec) for spec in OPERATIONAL_TABLES
    )
    join_keys = ["target_table", "key_value"]
    return (
        incoming_keys.join(
            prefilter_by_keys(stored_keys, incoming_keys, join_keys), join_keys, "left"
        )
        .where("is_stored OR records > 1")
        .fillna({"is_stored": False})
        .select(
            "target_table",
            "key_value",
            "is_stored",
            "records",
            "distinct_texts",
            "first_record_id",
        )
    )


def find_alternate_key_conflicts(
    csv_records: DataFrame, stored_tables: Tables
) -> DataFrame:
    """Find valid records that share an alternate key with another stored or incoming primary key.

    Primary keys are counted per alternate key rather than compared pairwise.
    """
    specs = [spec for spec in OPERATIONAL_TABLES if spec.alternate_key]

    def build_alternate_key_sql(
        spec: TableSpec, to_text_sql: Callable[[TableSpec, str], str]
    ) -> str:
        return f"array({', '.join(to_text_sql(spec, column) for column in spec.alternate_key)})"

    incoming_keys = Scratch(csv_records.sparkSession, "claims").save(
        _get_valid_records(csv_records, specs).select(
            "record_id",
            "target_table",
            build_per_table_expr(
                specs, lambda spec: build_alternate_key_sql(spec, _record_text_sql)
            ).alias("alternate"),
            build_per_table_expr(
                specs, lambda spec: _record_text_sql(spec, spec.key)
            ).alias("key_value"),
        )
    )
    stored_keys = union_all(
        _select_stored_keys(
            stored_tables,
            spec,
            f"{build_alternate_key_sql(spec, _stored_text_sql)} AS alternate",
        )
        for spec in specs
    )
    stored_keys = prefilter_by_keys(
        stored_keys, incoming_keys, ["target_table", "alternate"]
    )
    conflicting_keys = (
        incoming_keys.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy("target_table", "alternate", "key_value")
        .agg(bool_or("is_stored").alias("is_stored"))
        .groupBy("target_table", "alternate")
        .agg(
            expr("count(*) - 1 AS other_keys"),
            expr("count_if(is_stored) AS stored_keys"),
            expr("min(if(is_stored, key_value, NULL)) AS stored_key"),
        )
        .where("other_keys > 0")
    )
    conflicting_records = lookup(
        incoming_keys,
        conflicting_keys,
        ["target_table", "alternate"],
        "record_id",
        "inner",
    )
    return conflicting_records.selectExpr(
        "record_id",
        "target_table",
        "other_keys",
        "stored_keys > if(stored_key = key_value, 1, 0) AS clashes_with_stored",
    )


def find_missing_parents(csv_records: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find foreign key values with no parent among the stored rows or valid incoming records.

    ``stored_rows`` and ``records`` count the orphans with each value. Child and parent values are
    unioned and grouped by foreign key and value, and groups without a parent are reported.
    """
    foreign_keys = [
        (spec, fk) for spec in OPERATIONAL_TABLES for fk in spec.foreign_keys
    ]

    def build_key_values_sql(
        spec: TableSpec, to_text_sql: Callable[[TableSpec, str], str]
    ) -> str:
        child_keys = [
            (i, fk.column, False)
            for i, (child, fk) in enumerate(foreign_keys)
            if child is spec
        ]
        parent_keys = [
            (i, spec.key, True)
            for i, (_, fk) in enumerate(foreign_keys)
            if fk.parent is spec
        ]
        structs = (
            f"struct({i} AS link_no, {to_text_sql(spec, column)} AS value, {is_parent} AS is_parent)"
            for i, column, is_parent in child_keys + parent_keys
        )
        return f"array({', '.join(structs)})"

    incoming_keys = _get_valid_records(csv_records, OPERATIONAL_TABLES).select(
        inline(
            build_per_table_expr(
                OPERATIONAL_TABLES,
                lambda spec: build_key_values_sql(spec, _record_text_sql),
            )
        ),
        lit(False).alias("is_stored"),
    )
    stored_key_dfs = (
        stored_tables[spec.name].selectExpr(
            f"inline({build_key_values_sql(spec, _stored_text_sql)})",
            "true AS is_stored",
        )
        for spec in OPERATIONAL_TABLES
    )
    return (
        union_all([incoming_keys, *stored_key_dfs])
        .where("value IS NOT NULL")
        .groupBy("link_no", "value")
        .agg(
            expr("bool_or(is_parent) AS has_parent"),
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(NOT is_stored) AS records"),
        )
        .where("NOT has_parent")
        .select(
            get(lit([child.name for child, _ in foreign_keys]), "link_no").alias(
                "table_name"
            ),
            get(lit([fk.column for _, fk in foreign_keys]), "link_no").alias(
                "column_name"
            ),
            col("value").alias("missing_value"),
            "stored_rows",
            "records",
        )
    )


def find_ignored_changes(csv_records: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find valid records that differ from the stored row with the same key. Loads ignore them."""
    spark = csv_records.sparkSession
    records = parse_data_records(csv_records).selectExpr(
        "record_id", "target_table", "fields", "'' AS raw_text"
    )
    staged = stage_records(records, Scratch(spark, "staging"))

    def diff_table(spec: TableSpec) -> DataFrame:
        valid_records = staged[spec.name].where("fault IS NULL")
        old_rows = pack_row_struct(stored_tables[spec.name], spec.key, "old")
        return lookup(valid_records, old_rows, spec.key, "record_id", "inner").select(
            "record_id",
            "target_table",
            col(spec.key).cast("string").alias("key_value"),
            differing_columns(spec.columns, "old").alias("changed_columns"),
        )

    schema = "record_id bigint, target_table string, key_value string, changed_columns string"
    diffs = (diff_table(spec) for spec in OPERATIONAL_TABLES if spec.name in staged)
    return union_all([create_empty_df(spark, schema), *diffs]).where(
        "changed_columns != ''"
    )


def _restrict_typed_columns(spec: TableSpec, *columns: str) -> TableSpec:
    """Return a spec with all but ``columns`` as free text, to skip unnecessary type conversion."""
    fields = (
        f if f.name in columns else text(f.name, required=f.required)
        for f in spec.fields
    )
    return TableSpec(spec.name, tuple(fields))


def _get_validation_results(
    csv_records: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    return validate_records(get_records_for_tables(csv_records, specs), specs)


def _get_valid_records(csv_records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    return _get_validation_results(csv_records, specs).where("fault IS NULL")


def _find_fields_with_problems(
    csv_records: DataFrame, specs: Sequence[TableSpec], *problems: str
) -> DataFrame:
    """Return one row per field of a well-formed record that has one of the given ``problems``."""
    return (
        _get_validation_results(csv_records, specs)
        .where(arrays_overlap("problems", lit(list(problems))))
        .selectExpr("*", "posexplode(problems) AS (place, problem)")
        .where(col("problem").isin(*problems))
        .withColumn("column_name", get(column_names(), "place"))
        .selectExpr(
            "record_id",
            "target_table",
            "column_name",
            "get(fields, place) AS raw_value",
            "get(fields, 0) AS row_key",
            "problem",
        )
    )


def _record_text_sql(spec: TableSpec, column: str) -> str:
    return f"string({converted_sql(spec, column)})"


def _stored_text_sql(spec: TableSpec, column: str) -> str:
    return f"string({column})"


def _select_stored_keys(
    stored_tables: Tables, spec: TableSpec, *extra_exprs: str
) -> DataFrame:
    key_sql = f"string({spec.key}) AS key_value"
    table_name_sql = f"'{spec.name}' AS target_table"
    return stored_tables[spec.name].selectExpr(
        table_name_sql, key_sql, "true AS is_stored", *extra_exprs
    )
