"""Checks for table constraints that Parquet does not enforce."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from hourmill.functions.events import all_not_null, any_of
from hourmill.schemas import EVENT_FIELDS, MAX_TEXT_LENGTH, EventField

INT_RANGE = (-(2**31), 2**31 - 1)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def is_too_long(column: str) -> Column:
    """Check whether a string exceeds the fact table's limit in code points; false for null."""
    # Check the byte length first: it is constant time, while counting code points needs a scan.
    checks = (
        f"{func}({column}) > {MAX_TEXT_LENGTH}" for func in ("octet_length", "length")
    )
    return F.expr(f"coalesce({' AND '.join(checks)}, false)")


def has_oversized_field(fields: Sequence[EventField] = EVENT_FIELDS) -> Column:
    """Check whether any string field is too long. Such events are quarantined, never truncated."""
    return any_of(
        is_too_long(field.column) for field in fields if field.clean_type == "string"
    )


def constraint_violation(key: Sequence[str], schema: StructType) -> Column:
    """Describe a row's first violation of the primary ``key`` or ``schema``; null if valid."""
    int_columns = [column.name for column in schema if column.dataType == IntegerType()]
    has_overflow = any_of(~F.col(name).between(*INT_RANGE) for name in int_columns)
    return (
        F.when(~all_not_null(*key), "a null key")
        .when(
            F.row_number().over(Window.partitionBy(*key).orderBy(*key)) > 1,
            "a repeated key",
        )
        .when(has_overflow, "a number beyond 32 bits")
    )


def raise_for_violations(violations: Collection[str], table: str) -> None:
    """Raise ``ConstraintError`` if there are any violations."""
    if violations:
        raise ConstraintError(
            f"{table} refuses rows with {' and '.join(sorted(violations))}"
        )
