"""Strict CSV record parsing and conversion of fields to their declared types.

``from_csv`` and ``cast`` are too permissive for validation: ``from_csv`` repairs malformed quoting
and reads ``""`` as null, and ``cast`` accepts ``2024-3`` as a date and ``1e3`` as a price.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from innledger.schema.spec import Field

MISSING = "missing"
CONVERSION_PROBLEMS = ("too_long", "out_of_range", "unreadable")

# Possessive quantifiers avoid recursion in the JVM regex engine, so fields can be any length.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r":[0-5][0-9]"

# Data type -> (format regex, error code for a value that matches the regex but fails to cast).
_TYPE_FORMATS = {
    "date": (_DAY, "unreadable"),
    "timestamp_ntz": (rf"{_DAY} {_MINUTE}{_SECOND}(?:\.[0-9]{{1,6}})?", "unreadable"),
    "time": (rf"{_MINUTE}(?:{_SECOND})?", None),
    "boolean": (r"(?i:true|t|yes|y|1|false|f|no|n|0)", None),
    "smallint": (_INTEGER, "out_of_range"),
    "int": (_INTEGER, "out_of_range"),
    "bigint": (_INTEGER, "out_of_range"),
    "decimal": (_DECIMAL, "out_of_range"),
}


def split_fields(record_col: str) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed.

    An empty field becomes null, while a quoted empty field becomes an empty string. Most records
    have no quotes or line breaks and take a fast path that skips regex matching.
    """
    return expr(rf"""CASE
        WHEN NOT (contains({record_col}, '"') OR contains({record_col}, '\n') OR contains({record_col}, '\r'))
            THEN transform(split({record_col}, ','), token -> if(token = '', NULL, token))
        WHEN {record_col} RLIKE r'{_RECORD}'
            THEN transform(regexp_extract_all({record_col} || ',', r'\G({_FIELD}),'), token -> CASE
                WHEN startswith(token, '"')
                    THEN replace(substring(token, 2, length(token) - 2), '""', '"')
                WHEN token != '' THEN token END)
        END""")


def count_fields_sql(record_sql: str) -> str:
    """Build SQL that counts a record's fields, or returns null if its quoting is malformed."""
    count_sql = rf"regexp_count({record_sql} || ',', r'\G{_FIELD},')"
    return f"if({record_sql} RLIKE r'{_RECORD}', {count_sql}, NULL)"


def validation_error_sql(value_sql: str, field: Field) -> str:
    """Build SQL for a raw value's error code: ``MISSING``, a conversion error or null if valid."""
    when_clauses = [
        f"WHEN {value_sql} IS NULL THEN {repr(MISSING) if field.required else 'string(NULL)'}"
    ]
    if field.max_length:
        when_clauses.append(
            f"WHEN length({value_sql}) > {field.max_length} THEN 'too_long'"
        )
    if field.kind != "string":
        pattern, cast_error = _TYPE_FORMATS[field.kind.partition("(")[0]]
        when_clauses.append(
            rf"WHEN NOT {value_sql} RLIKE r'\A *+{pattern} *+\z' THEN 'unreadable'"
        )
        if cast_error:
            when_clauses.append(
                f"WHEN try_cast({value_sql} AS {field.kind}) IS NULL THEN '{cast_error}'"
            )
    return f"CASE {' '.join(when_clauses)} END"


def conversion_sql(value_sql: str, field: Field) -> str:
    """Build SQL that converts a raw value to the field's type, assuming it passed validation."""
    if field.kind == "time":
        return f"rpad(trim({value_sql}), 8, ':00')"
    return (
        value_sql
        if field.kind == "string"
        else f"try_cast({value_sql} AS {field.kind})"
    )
