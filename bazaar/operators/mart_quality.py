"""The tests that every mart must pass, and a runner that needs one pass over each table.

A test that looks at single rows is a condition, true for rows that fail. All conditions on a table are
counted in one aggregate, and so are its repeated keys. If that can't be planned or ends with an error,
the table's tests run one by one, so that only the broken ones report it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT = "test_name string, failures bigint, status string"


@dataclass(frozen=True)
class TableTest:
    """One test: rows for which ``fails`` is true, or values of ``key`` that occur more than once."""

    name: str
    table: str
    fails: str = ""
    key: tuple[str, ...] = ()


# Columns that are never null.
NOT_NULL = {
    "sales_daily": ("order_date", "total_orders", "total_revenue"),
    "sales_monthly": ("month_date", "total_orders", "total_revenue"),
    "customer_cohorts": ("cohort_month", "cohort_size"),
    "retention_monthly": (
        "cohort_month", "activity_month", "months_since_cohort", "cohort_size", "active_customers", "retention_rate_pct",
    ),
    "retention_quarterly": ("cohort_quarter_start", "customer_state", "customer_city", "quarters_since_cohort", "retention_rate_pct"),
    "unit_economics": ("cac", "cohort_health_score", "unit_economics_status"),
    "churn_risk": ("customer_key", "churn_risk_score", "churn_probability", "churn_status", "churn_risk_segment", "retention_priority"),
    "product_performance": ("month_date", "product_id", "total_orders", "total_revenue"),
    "category_performance": ("category", "total_revenue", "strategic_tier", "performance_status"),
    "geographic_performance": ("customer_state", "customer_city", "total_revenue", "expansion_priority", "market_maturity"),
    "executive_summary": ("quarter_start", "total_revenue", "strategic_health_score"),
}

# Least and greatest value of a column; None is open. Nulls pass.
RANGES = {
    "sales_daily": {
        "total_orders": (0, None), "total_revenue": (0, None), "delivery_rate_pct": (0, 100), "on_time_rate_pct": (0, 100),
    },
    "sales_monthly": {
        "total_orders": (0, None), "total_revenue": (0, None), "avg_daily_orders": (0, None), "avg_daily_revenue": (0, None),
    },
    "customer_cohorts": {
        "cohort_size": (1, None), "customer_ltv": (0, None), "avg_orders_per_customer": (0, None),
        "loyal_pct": (0, 100), "repeat_pct": (0, 100), "one_time_pct": (0, 100),
    },
    "retention_monthly": {
        "months_since_cohort": (0, None), "cohort_size": (1, None), "active_customers": (0, None),
        "retention_rate_pct": (0, 100), "mom_retention_pct": (0, 100), "cumulative_revenue": (0, None),
    },
    "retention_quarterly": {"quarters_since_cohort": (0, 20), "retention_rate_pct": (0, 100), "ltv_to_date": (0, 100000)},
    "unit_economics": {"cac": (0, 1000), "ltv_cac_ratio": (0, 100), "cohort_health_score": (0, 100)},
    "churn_risk": {"churn_risk_score": (0, 100), "churn_probability": (0, 1)},
    "product_performance": {
        "total_orders": (0, None), "total_revenue": (0, None), "avg_review_score": (1, 5), "category_revenue_rank": (1, None),
        "overall_revenue_rank": (1, None), "on_time_delivery_pct": (0, 100), "freight_pct": (0, 100),
    },
    "category_performance": {"total_revenue": (0, None), "revenue_share_pct": (0, 100)},
    "geographic_performance": {"total_revenue": (0, None), "retention_rate_pct": (0, 100)},
    "executive_summary": {"total_revenue": (0, None), "quarterly_retention_rate_pct": (0, 100), "strategic_health_score": (0, 100)},
}

# The only values of a column. Nulls pass.
VALUES = {
    ("geographic_performance", "expansion_priority"): ("Expand Aggressively", "Expand Cautiously", "Fix Operations First", "Monitor"),
    ("geographic_performance", "market_maturity"): ("High Potential", "Established", "Premium Niche", "Developing", "Mature"),
    ("unit_economics", "unit_economics_status"): (
        "CRITICAL: Not recovering CAC", "WARNING: Low margins", "ACCEPTABLE: Room for improvement",
        "GOOD: Healthy unit economics", "EXCELLENT: Strong unit economics",
    ),
    ("churn_risk", "churn_status"): ("Churned", "At Risk", "Declining", "Active"),
    ("churn_risk", "churn_risk_segment"): ("Critical Risk", "High Risk", "Medium Risk", "Low Risk", "Healthy"),
    ("category_performance", "strategic_tier"): ("Core Category", "Growth Category", "Emerging Category", "Niche Category"),
    ("category_performance", "performance_status"): (
        "Star Performer", "Solid Performer", "Needs Improvement", "Under Development", "Stable",
    ),
}

# Columns that together tell the rows of a mart apart.
KEYS = {
    "sales_daily": ("order_date", "customer_state", "customer_city", "product_category", "product_tier"),
    "sales_monthly": ("month_date", "customer_state", "product_category", "product_tier"),
    "customer_cohorts": ("cohort_month", "customer_state"),
    "retention_monthly": ("cohort_month", "activity_month", "customer_state"),
    "retention_quarterly": ("cohort_quarter_start", "customer_state", "customer_city", "quarters_since_cohort"),
    "unit_economics": ("cohort_quarter_start", "customer_state", "customer_city", "quarters_since_cohort"),
    "churn_risk": ("customer_key",),
    "product_performance": ("month_date", "product_id", "seller_state", "seller_tier"),
    "category_performance": ("category",),
    "geographic_performance": ("customer_state", "customer_city"),
    "executive_summary": ("quarter_start",),
}


def _outside(column: str, low: float | None, high: float | None) -> str:
    return " OR ".join([f"{column} < {low}"] * (low is not None) + [f"{column} > {high}"] * (high is not None))


def mart_tests() -> list[TableTest]:
    """All declared tests, named ``<kind>:<mart>.<column or columns>``."""
    tests = [TableTest(f"not_null:{t}.{c}", t, f"{c} IS NULL") for t, columns in NOT_NULL.items() for c in columns]
    tests += [TableTest(f"range:{t}.{c}", t, _outside(c, *ends)) for t, columns in RANGES.items() for c, ends in columns.items()]
    for (table, column), allowed in VALUES.items():
        listed = ", ".join(f"'{value}'" for value in allowed)
        tests.append(TableTest(f"values:{table}.{column}", table, f"{column} NOT IN ({listed})"))
    return tests + [TableTest(f"unique:{t}.{'+'.join(key)}", t, key=key) for t, key in KEYS.items()]


def _failures(df: DataFrame, tests: list[TableTest]) -> list[int]:
    """Failures of each test on one table: rows, or repeated keys."""
    rows = [t for t in tests if not t.key]
    found = dict(zip([t.name for t in rows], df.agg(*[F.count_if(F.expr(t.fails)) for t in rows]).first())) if rows else {}
    for t in tests:
        if t.key:
            found[t.name] = df.groupBy(*t.key).count().where("count > 1").count()
    return [found[t.name] for t in tests]


def run_tests(spark: SparkSession, table: Callable[[str], DataFrame], tests: Iterable[TableTest]) -> DataFrame:
    """(test_name, failures, status) for each test: ``pass``, ``fail``, or ``error`` if it can't run.

    ``table`` reads a table by name. A table that can't be read is an error of its own tests only.
    """
    by_table: dict[str, list[TableTest]] = {}
    for test in tests:
        by_table.setdefault(test.table, []).append(test)
    report = []

    def run(own: list[TableTest]) -> None:
        try:
            counts = _failures(table(own[0].table), own)
        except (PySparkException, Py4JJavaError):
            if len(own) == 1:
                report.append((own[0].name, None, "error"))
            else:
                for test in own:
                    run([test])
            return
        report.extend((t.name, n, "fail" if n else "pass") for t, n in zip(own, counts))

    for own in by_table.values():
        run(own)
    return spark.createDataFrame(report, RESULT)
