"""Column expressions shared by every operator.

All helpers return plain Spark ``Column`` objects built from built-in functions, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Text that stands in for NULL inside a multi-column surrogate key, so the key is never NULL.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Money columns are stored with this type everywhere.
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case MD5 hex of the columns as text, joined by '-'; NULL parts use a sentinel."""
    if len(cols) == 1:
        return F.md5(F.coalesce(col(cols[0]).cast("string"), F.lit(SURROGATE_NULL)))
    parts = [F.coalesce(col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round a number to ``scale`` places, ties away from zero, returning a double.

    Going through a fixed decimal first makes ties such as 2.675 round as written in decimal,
    not as the nearest binary double happens to fall.
    """
    return F.round(col(c).cast("decimal(38,10)"), scale).cast("double")


def round_money(c: str | Column) -> Column:
    """Round a money amount to cents (ties away from zero) as ``decimal(18,2)``."""
    return F.round(col(c).cast("decimal(38,10)"), 2).cast(MONEY)


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; NULL when the denominator is 0 or NULL."""
    n = col(num).cast("double")
    if scale != 1.0:
        n = n * F.lit(float(scale))
    return F.try_divide(n, col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """Percentage ``100 * num / den``; NULL on a zero denominator."""
    return ratio(num, den, 100.0)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) * 100 / previous``; NULL without a previous value or when it is 0."""
    prev = col(previous).cast("double")
    return F.try_divide((col(current).cast("double") - prev) * F.lit(100.0), prev)


def cap(c: str | Column, limit: float = 100.0) -> Column:
    """Cap at ``limit`` while letting NULL through (unlike ``least``, which drops NULLs)."""
    c = col(c)
    return F.when(c > F.lit(limit), F.lit(limit)).otherwise(c)


def ladder(rules: Sequence[tuple[Column, Any]], default: Any) -> Column:
    """First-match ``CASE WHEN`` ladder; a NULL condition falls through to the next rule."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: NULL conditions become false."""
    return F.coalesce(cond, F.lit(False))


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks, Unicode)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("DAY", col(start), col(end))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the quarter of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "quarter")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-month difference between two dates (day of month ignored)."""
    a, b = col(later), col(earlier)
    return ((F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))).cast("bigint")


def quarters_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-quarter difference between two dates."""
    a, b = col(later), col(earlier)
    return ((F.year(a) * 4 + F.quarter(a)) - (F.year(b) * 4 + F.quarter(b))).cast("bigint")


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def is_first(value: str, *group: str) -> Column:
    """Whether a row is the first of its group with this value; never for NULL.

    Counting these rows counts distinct values. Where rows of a group are already in one place, that needs
    no shuffle, whereas several distinct counts send each row once for every one of them.
    """
    same = Window.partitionBy(*group, value).orderBy(value)
    return F.col(value).isNotNull() & (F.row_number().over(same) == 1)


def sorted_distinct_join(values: Column, sep: str = ", ") -> Column:
    """Distinct values ascending, joined by ``sep``; NULL when there are none.

    Intended for columns with a small value domain (payment types, categories), whose set per
    group is bounded by that domain.
    """
    s = F.array_sort(F.collect_set(values))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def select_as(df_cols: Iterable[tuple[str, Column]]) -> list[Column]:
    return [c.alias(name) for name, c in df_cols]
