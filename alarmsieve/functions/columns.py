"""Helpers for tables whose column names and values are not known in advance."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

# Placeholder category for null values.
UNKNOWN = "Unknown"

# Largest feature magnitude used in training; sums of squares still fit in a double.
MAX_FEATURE_MAGNITUDE = 1e150


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col(quote_identifier(name))


def by_value(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values to results with a null-safe CASE expression; unmapped values return null."""
    case_expr = when(lit(False), None)
    for key, result in mapping.items():
        case_expr = case_expr.when(value.eqNullSafe(key), result)
    return case_expr


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a generator expression to block predicate pushdown.

    Otherwise Spark inlines an expensive expression into the filter, once per reference.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(f"nanvl(double({quote_identifier(name)}), NULL)")


def to_finite_number(name: str, fill_value: float) -> Column:
    """Cast a numeric column to a finite double for training.

    Null and NaN become ``fill_value``; infinities become +/- ``MAX_FEATURE_MAGNITUDE``.
    """
    value_sql = f"double({quote_identifier(name)})"
    bounded_sql = f"if(abs({value_sql}) = double('inf'), sign({value_sql}) * {MAX_FEATURE_MAGNITUDE}, {value_sql})"
    return coalesce(expr(f"nanvl({bounded_sql}, NULL)"), lit(fill_value))


def to_category_string(name: str) -> Column:
    """Cast a column of any type to a category string, replacing null with ``Unknown``."""
    return coalesce(named(name).cast("string"), lit(UNKNOWN))
