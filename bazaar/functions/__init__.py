"""Shared column expressions: keys, rounding, ratios, ladders and date arithmetic."""

from bazaar.functions.expressions import (
    MONEY,
    cap,
    count_if,
    flag,
    growth_pct,
    ladder,
    month_start,
    months_between_starts,
    pct,
    quarter_start,
    quarters_between_starts,
    ratio,
    round_half_away,
    round_money,
    sorted_distinct_join,
    surrogate_key,
    trim_ws,
    whole_days,
)
