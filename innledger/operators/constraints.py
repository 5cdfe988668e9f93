"""Constraint validation and row counts for stored tables."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit

from innledger.functions.text import matching_condition_names
from innledger.operators.joins import common_ranges, probing
from innledger.operators.merge import union_all
from innledger.schema.spec import TableSpec
from innledger.sources.sizing import is_lookup_table, is_small
from innledger.sources.tables import Tables


class ConstraintError(ValueError):
    """Raised when stored tables violate their declared constraints."""


@dataclass(frozen=True)
class _KeyRule:
    """A foreign key constraint if ``parent`` is set, otherwise a uniqueness constraint."""

    table: TableSpec
    kind: str
    columns: tuple[str, ...]
    parent: TableSpec | None = None

    @property
    def name(self) -> str:
        return " ".join([self.kind, *self.columns])


def row_counts(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    return union_all(
        rows.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, rows in tables.items()
    )


def violations(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Return all constraint violations for ``specs``; ``tables`` must include their parent tables.

    The columns are ``table_name``, ``rule``, ``value`` and the number of affected ``rows``.
    ``value`` is the duplicate or orphaned key, or otherwise the primary key of the invalid row.
    """
    rules = [rule for spec in specs for rule in _key_rules(spec)]
    parents = {parent: tables[parent.name] for spec in specs for parent in spec.parents}
    small_parents = {
        parent
        for parent, rows in parents.items()
        if is_lookup_table(rows) or is_small(rows)
    }
    results = [
        _key_violations(
            tables, [rule for rule in rules if rule.parent not in small_parents]
        )
    ]
    for spec in specs:
        results.append(_row_violations(tables[spec.name], spec))
        if fk_rules := [
            rule
            for rule in rules
            if rule.table is spec and rule.parent in small_parents
        ]:
            results.append(
                _foreign_key_violations(tables[spec.name], fk_rules, parents)
            )
    return union_all(results)


def describe_key_conflicts(rows: DataFrame, stored: DataFrame, spec: TableSpec) -> str:
    """Describe how many rows have an already stored primary or alternate key; empty if none do."""
    keys = [list(key) for key in (spec.primary_key, spec.alternate_key) if key]
    conflicts, ranges = [], {}
    if not (is_small(rows) or is_small(stored)):
        # New surrogate keys exceed all stored ones, so the range filter leaves none to shuffle.
        ranges = common_ranges(stored, rows, [key[0] for key in keys])
    for key in keys:
        incoming = rows.select(*key)
        existing = stored.select(*key)
        if ranges:
            incoming = incoming.where(ranges[key[0]])
            existing = existing.where(ranges[key[0]])
            if incoming.isEmpty():
                continue
        if count := incoming.join(
            probing(existing, incoming, key), key, "left_semi"
        ).count():
            conflicts.append(
                f"{spec.name} {' '.join(key)} is stored already ({count} rows)"
            )
    return "; ".join(conflicts)


def validate_constraints(tables: Tables, specs: Sequence[TableSpec]) -> None:
    """Raise :class:`ConstraintError` listing the violated constraints, if there are any."""
    failures = (
        violations(tables, specs).groupBy("table_name", "rule").sum("rows").collect()
    )
    if failures:
        messages = (
            f"{table} {rule} ({count} rows)" for table, rule, count in sorted(failures)
        )
        raise ConstraintError("; ".join(messages))


def _row_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find NOT NULL, length and CHECK constraint violations without a shuffle.

    The filter references columns directly, so Parquet null counts can be used to skip whole files.
    """
    conditions = {f"check {check.name}": check.broken_sql() for check in spec.checks}
    for field in spec.fields:
        if field.required:
            conditions[f"not_null {field.name}"] = f"{field.name} IS NULL"
        if field.max_length:
            conditions[f"length {field.name}"] = (
                f"length({field.name}) > {field.max_length}"
            )
    return (
        rows.where(
            " OR ".join(f"({condition})" for condition in conditions.values())
            or "false"
        )
        .withColumn("_broken", matching_condition_names(conditions))
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "explode(split(_broken, ',')) AS rule",
            f"concat_ws(' ', {_encode_key_sql(spec, spec.primary_key)}) AS value",
            "1L AS rows",
        )
    )


def _foreign_key_violations(
    rows: DataFrame, rules: Sequence[_KeyRule], parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Check foreign keys to parent tables small enough to broadcast. Only orphans are shuffled."""
    orphan_exprs = []
    for i, rule in enumerate(rules):
        (column,), parent_key_col = rule.columns, f"_found_{i}"
        parent_keys = parents[rule.parent].select(
            col(rule.parent.key).alias(parent_key_col)
        )
        parent_keys = broadcast(parent_keys.coalesce(1).distinct())
        rows = rows.join(parent_keys, col(column) == col(parent_key_col), "left")
        orphan_exprs.append(
            f"'{rule.name}', if({parent_key_col} IS NULL, string({column}), NULL)"
        )
    return (
        rows.where(" OR ".join(f"_found_{i} IS NULL" for i in range(len(rules))))
        .selectExpr(f"stack({len(rules)}, {', '.join(orphan_exprs)}) AS (rule, value)")
        .where("value IS NOT NULL")
        .groupBy(lit(rules[0].table.name).alias("table_name"), "rule", "value")
        .agg(F.count("*").alias("rows"))
    )


def _key_violations(tables: Tables, rules: Sequence[_KeyRule]) -> DataFrame:
    """Check primary keys, alternate keys and foreign keys to large parent tables.

    Uses one scan per table and a single shuffle. Each row emits its key for every applicable rule,
    and each parent row emits a flagged key for every foreign key that references it. Aggregating
    by rule and value finds both duplicates and orphans, and combines hot keys before the shuffle.
    """
    specs = dict.fromkeys(
        spec for rule in rules for spec in (rule.table, rule.parent) if spec
    )
    occurrences = union_all(
        _key_occurrences(tables[spec.name], spec, rules) for spec in specs
    )
    rule_structs = ", ".join(
        f"struct('{rule.table.name}' AS table_name, '{rule.name}' AS rule, "
        f"{rule.parent is not None} AS needs_parent)"
        for rule in rules
    )
    return (
        occurrences.where("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("rule_no", "number", "text")
        .agg(F.count("*").alias("rows"), bool_or("vouches").alias("has_parent"))
        .withColumn("declared", expr(f"get(array({rule_structs}), rule_no)"))
        .where("if(declared.needs_parent, NOT has_parent, rows > 1)")
        .withColumn("value", expr("concat_ws(' ', string(number), text)"))
        .select("declared.table_name", "declared.rule", "value", "rows")
    )


def _key_rules(spec: TableSpec) -> Iterator[_KeyRule]:
    yield _KeyRule(spec, "primary_key", spec.primary_key)
    if spec.alternate_key:
        yield _KeyRule(spec, "unique", spec.alternate_key)
    for foreign_key in spec.foreign_keys:
        yield _KeyRule(spec, "foreign_key", (foreign_key.column,), foreign_key.parent)


def _key_occurrences(
    rows: DataFrame, spec: TableSpec, rules: Sequence[_KeyRule]
) -> DataFrame:
    key_exprs = []
    for rule_no, rule in enumerate(rules):
        if rule.table is spec:
            key_exprs.append(f"{rule_no}, {_encode_key_sql(spec, rule.columns)}, false")
        if rule.parent is spec:
            key_exprs.append(
                f"{rule_no}, {_encode_key_sql(spec, spec.primary_key)}, true"
            )
    stack_expr = f"stack({len(key_exprs)}, {', '.join(key_exprs)})"
    return rows.selectExpr(f"{stack_expr} AS (rule_no, number, text, vouches)")


def _encode_key_sql(spec: TableSpec, columns: Sequence[str]) -> str:
    """Return SQL encoding a key as a (bigint, string) pair, so integer keys stay numeric."""
    cols = list(columns)
    int_sql = cols.pop() if spec.field(cols[-1]).kind in ("int", "bigint") else "NULL"
    str_sql = (
        f"to_json(struct({', '.join(cols)}))"
        if len(cols) > 1
        else next(iter(cols), "NULL")
    )
    return f"bigint({int_sql}), string({str_sql})"
