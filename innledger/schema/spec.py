"""Classes and helpers for declaring table schemas and constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

RUN_TIME = "run_time"
"""Sentinel default that resolves to the load's run timestamp."""

MONEY = "decimal(12,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``kind`` is a Spark type name, or ``time`` for ``HH:mm:ss`` strings."""

    name: str
    kind: str
    max_length: int | None = None
    required: bool = True
    default: str | None = None

    @property
    def spark_type(self) -> str:
        return "string" if self.kind == "time" else self.kind


@dataclass(frozen=True)
class Check:
    """A row-level check constraint.

    ``condition`` is a SQL template with one ``{}`` per column. A null result passes the check.
    """

    name: str
    columns: tuple[str, ...]
    condition: str

    def broken_sql(self, column_sql: Callable[[str], str] = str) -> str:
        return f"NOT ({self.condition.format(*map(column_sql, self.columns))})"


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must match a primary key in ``parent``."""

    column: str
    parent: TableSpec


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition whose first ``key_width`` fields form the primary key.

    ``lineage`` columns record a row's origin. They are stored with the row, but are not part of
    the logical schema and are only read on request. Each file is sorted by ``sorted_by``, which
    enables data skipping for filters on those columns. Each file also holds a single value of
    the SQL expression ``filed_by``, so date range filters can prune whole files.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    alternate_key: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    lineage: tuple[Field, ...] = ()
    sorted_by: tuple[str, ...] = ()
    filed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def primary_key(self) -> tuple[str, ...]:
        return tuple(self.columns[: self.key_width])

    @property
    def key(self) -> str:
        """The primary key column name. Not valid for composite keys."""
        (column,) = self.primary_key
        return column

    @property
    def parents(self) -> list[TableSpec]:
        return list(
            dict.fromkeys(foreign_key.parent for foreign_key in self.foreign_keys)
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def stored_fields(self, lineage: bool = False) -> tuple[Field, ...]:
        return self.fields + self.lineage if lineage else self.fields

    def ddl(self, lineage: bool = False) -> str:
        return ", ".join(
            f"{f.name} {f.spark_type}" for f in self.stored_fields(lineage)
        )


def text(name: str, max_length: int | None = None, *, required: bool = True) -> Field:
    return Field(name, "string", max_length, required)


def greater_than(column: str, bound: int) -> Check:
    return Check(column, (column,), f"{{}} > {bound}")


def at_least(column: str, bound: int) -> Check:
    return Check(column, (column,), f"{{}} >= {bound}")


def between(column: str, low: int, high: int) -> Check:
    return Check(column, (column,), f"{{}} BETWEEN {low} AND {high}")


def one_of(column: str, allowed_values: tuple[str, ...]) -> Check:
    return Check(column, (column,), f"{{}} IN ({', '.join(map(repr, allowed_values))})")


def date_order(start_column: str, end_column: str) -> Check:
    return Check("date_order", (start_column, end_column), "{} < {}")


def with_ancestors(specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the given tables and all their foreign key ancestors, ordered parents first."""
    ordered_specs: list[TableSpec] = []
    for spec in specs:
        ordered_specs += [*with_ancestors(spec.parents), spec]
    return list(dict.fromkeys(ordered_specs))
