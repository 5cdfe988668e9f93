"""String expressions for names and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    left,
    lit,
    lower,
    split,
    substr,
    transform,
    upper,
)


def full_name() -> Column:
    """Join ``first_name`` and ``last_name`` with a space. Returns null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def readable_label(code: Column | str) -> Column:
    """Convert a code such as ``credit_card`` to ``Credit Card``."""

    def capitalize(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))

    return array_join(transform(split(code, "[_ ]"), capitalize), " ")


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the true SQL conditions, in order; empty if none match."""
    return expr(matching_condition_names_sql(conditions))


def matching_condition_names_sql(conditions: Mapping[str, str]) -> str:
    name_exprs = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs) or 'NULL'})"
