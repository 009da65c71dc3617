"""Column expressions for security advisory (CVE) fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    current_date,
    datediff,
    lit,
    when,
)

from alarmsieve.functions.columns import by_value

# Ordinal rank of each severity level.
SEVERITY_RANKS = {"low": 1, "medium": 2, "high": 3, "critical": 4}
UNKNOWN_AGE_DAYS = -1


def severity_rank(severity: Column) -> Column:
    """Map a severity level to a rank from 1 to 4; null and unrecognised values map to 0."""
    return by_value(severity, SEVERITY_RANKS).otherwise(0)


def deterministic_mean(score: Column) -> Column:
    """Compute a mean that is bit-identical in any row order by summing as decimals.

    Floating-point sums are order-dependent, which would make the row ids, splits and shuffle keys
    derived from a feature nondeterministic. Falls back to ``avg`` for scores too large for the
    decimal type.
    """
    decimal_mean = F.sum(score.try_cast("decimal(24, 18)")).cast("double") / count(
        score
    )
    return when(F.max(F.abs(score)) < 1e5, decimal_mean).otherwise(avg(score))


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def binary_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return null_to_zero(condition.cast("int"))


def age_in_days(published: Column, as_of: date | None) -> Column:
    """Return calendar days from publication to ``as_of`` (default today), or -1 if undated."""
    end_date = current_date() if as_of is None else lit(as_of)
    return coalesce(datediff(end_date, published.cast("date")), lit(UNKNOWN_AGE_DAYS))


def version_match(version: Column, exact_version: Column, range_text: Column) -> Column:
    """Classify how a version matches an advisory: ``exact``, ``range`` or ``none``.

    The range is free text, so it is matched by substring rather than parsed: ``1.2`` matches
    ``<1.25``, and ``1.5`` does not match ``>=1.0,<2.0``.
    """
    return (
        when(version == exact_version, "exact")
        .when(range_text.contains(version), "range")
        .otherwise("none")
    )
