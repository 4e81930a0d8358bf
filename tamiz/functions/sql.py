"""Quoting and composition of Spark SQL expressions."""

import datetime
import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral, Real
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control characters, plus those that would end a string literal or start an escape or ${variable} substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def ident(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [ident(name) for name in names]


def column_list_sql(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(quote_identifiers(names))


def literal(value: Any) -> str:
    """Format a Python value as a SQL literal of the corresponding Spark type."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return str(int(value))
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, datetime.datetime):
        return f"{'TIMESTAMP' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat(' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
            + "'"
        )
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def array_literal(values: Iterable[Any]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expr: str, values: Iterable[Any]) -> str:
    """Build an IN predicate from Python values; false if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "FALSE"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def all_not_null(names: Iterable[str]) -> str:
    """Check that all the named columns are non-null."""
    return all_of(f"{ident(name)} IS NOT NULL" for name in names)


def case_when(branches: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {default} END" if when_clauses else default


def map_lookup(expr: str, mapping: Mapping[Any, Any], default: str = "NULL") -> str:
    """Look up ``expr`` in ``mapping``. Keys with equal results share an IN list, which Spark turns into a hash set."""
    keys_by_result: dict[str, list[Any]] = {}
    for key, result in mapping.items():
        keys_by_result.setdefault(literal(result), []).append(key)
    return case_when(
        ((is_in(expr, keys), result) for result, keys in keys_by_result.items()),
        default,
    )


def aliased_columns(
    exprs: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {ident(name)}")
        for name, expr in {**(exprs or {}), **named_exprs}.items()
    ]


def with_columns(
    df: DataFrame, exprs: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add or replace the columns given as ``name=expression`` in a single projection."""
    columns = {
        name: F.expr(expr) for name, expr in {**(exprs or {}), **named_exprs}.items()
    }
    return df.withColumns(columns) if columns else df
