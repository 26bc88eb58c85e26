"""Flags, labels and ratios with explicit null handling."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, try_divide, when

from parcelclock.functions import ColumnOrName, to_column


def flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(to_column(condition), 1).otherwise(0)


def matched_flag(lookup_col: ColumnOrName) -> Column:
    """Return 1 if an outer join matched (the lookup column is non-null), otherwise 0."""
    return flag(isnotnull(lookup_col))


def null_safe_isin(value: ColumnOrName, allowed: Collection) -> Column:
    """Null-safe ``IN``: never returns null, and None in ``allowed`` matches null values."""
    matches = to_column(value).isin([item for item in allowed if item is not None])
    return isnull(value) | matches if None in allowed else isnotnull(value) & matches


def null_safe_not_in(value: ColumnOrName, excluded: Collection) -> Column:
    """Null-safe ``NOT IN``: unlike SQL, true for null values unless ``excluded`` contains None."""
    return ~null_safe_isin(value, excluded)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or the default. Null is treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
