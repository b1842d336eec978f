"""Data-quality checks.

A check is a DataFrame of the rows (or values) that fail it, so it runs on executors and can be
stored or counted like any other result. A NULL value passes every check except ``not_null`` (and composite keys, where NULL parts
group together).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.expressions import count_if, trim_ws

# Allowed values and ranges the raw tables are declared with.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders_raw": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "customers_raw": ("customer_id", "customer_unique_id", "customer_state"),
    "order_items_raw": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments_raw": ("order_id", "payment_sequential", "payment_type", "payment_value"),
    "order_reviews_raw": ("review_id", "order_id", "review_score"),
    "products_raw": ("product_id",),
    "sellers_raw": ("seller_id", "seller_state"),
}
UNIQUE_COLUMNS: dict[str, str] = {
    "orders_raw": "order_id",
    "customers_raw": "customer_id",
    "products_raw": "product_id",
    "sellers_raw": "seller_id",
}
UNIQUE_COMBINATIONS: dict[str, tuple[str, str]] = {
    "order_items_raw": ("order_id", "order_item_id"),
    "order_payments_raw": ("order_id", "payment_sequential"),
}
# (child table, child column, parent table, parent column)
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("orders_raw", "customer_id", "customers_raw", "customer_id"),
    ("order_items_raw", "order_id", "orders_raw", "order_id"),
    ("order_payments_raw", "order_id", "orders_raw", "order_id"),
    ("order_reviews_raw", "order_id", "orders_raw", "order_id"),
    ("order_items_raw", "product_id", "products_raw", "product_id"),
    ("order_items_raw", "seller_id", "sellers_raw", "seller_id"),
)
# (check name, table, inclusive low, inclusive high)
RANGES: tuple[tuple[str, str, float, float], ...] = (
    ("delivery_days", "orders_raw", 0, 365),
    ("price", "order_items_raw", 0, 10000),
    ("freight_value", "order_items_raw", 0, 1000),
    ("payment_value", "order_payments_raw", 0, 100000),
    ("product_weight_g", "products_raw", 0, 100000),
    ("review_score", "order_reviews_raw", 1, 5),
)
RECONCILIATION_TOLERANCE = 10


# --- generic checks: each returns the failing rows or values -----------------------------------


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys occurring in more than one row; NULL parts group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values without a parent row, with the number of child rows holding them."""
    parents = parent.select(F.col(key).alias(column))
    return (
        child.filter(F.col(column).isNotNull())
        .join(parents, column, "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )


def accepted_values(df: DataFrame, column: str | Column, values: Iterable[str], name: str = "value") -> DataFrame:
    """Non-NULL values outside the allowed set, with their row count."""
    c = F.col(column) if isinstance(column, str) else column
    return (
        df.select(c.alias(name))
        .filter(F.col(name).isNotNull() & ~F.col(name).isin(*values))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def out_of_range(c: Column, lo: float | None, hi: float | None, inclusive: bool = True) -> Column:
    """True for a non-NULL value outside [lo, hi] (or the open interval); NULL is never out."""
    conds = []
    if lo is not None:
        conds.append(c < lo if inclusive else c <= lo)
    if hi is not None:
        conds.append(c > hi if inclusive else c >= hi)
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return c.isNotNull() & out


def accepted_range(
    df: DataFrame,
    column: str,
    lo: float | None = None,
    hi: float | None = None,
    inclusive: bool = True,
    where: str | Column | None = None,
) -> DataFrame:
    """Rows whose value lies outside the bounds; ``where`` pre-filters the rows checked."""
    if where is not None:
        df = df.filter(where)
    return df.filter(out_of_range(F.col(column), lo, hi, inclusive))


def expression_is_true(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is false; a NULL predicate passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(F.coalesce(~p, F.lit(False)))


# --- declared tests over the raw tables ---------------------------------------------------------


def _long(rows: list[tuple[str, Column]], key_names: tuple[str, str], value_name: str, df: DataFrame) -> DataFrame:
    """One aggregate over ``df`` with a column per check, turned into (key..., value) rows."""
    wide = df.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(rows)])
    stack = F.explode(
        F.array(*[F.struct(F.lit(label).alias("_label"), F.col(f"c{i}").alias(value_name)) for i, (label, _) in enumerate(rows)])
    )
    return wide.select(stack.alias("_s")).select(
        F.split(F.col("_s._label"), r"\|").getItem(0).alias(key_names[0]),
        F.split(F.col("_s._label"), r"\|").getItem(1).alias(key_names[1]),
        F.col(f"_s.{value_name}").alias(value_name),
    )


def not_null_check(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULL row count per declared not-null column: one aggregate per table."""
    parts = []
    for table, cols in columns.items():
        rows = [(f"{table}|{c}", count_if(F.col(c).isNull())) for c in cols]
        parts.append(_long(rows, ("table_name", "column_name"), "null_rows", tables[table]))
    out = _union(parts)
    return out.withColumn("passed", F.col("null_rows") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_check(tables: dict[str, DataFrame], columns: dict[str, str] = UNIQUE_COLUMNS) -> DataFrame:
    parts = [
        unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "occurrences"
        )
        for t, c in columns.items()
    ]
    return _union(parts)


def unique_combination_check(
    tables: dict[str, DataFrame], combos: dict[str, tuple[str, str]] = UNIQUE_COMBINATIONS
) -> DataFrame:
    parts = [
        unique_combination(tables[t], [a, b]).select(
            F.lit(t).alias("table_name"),
            F.col(a).cast("string").alias("key_1"),
            F.col(b).cast("bigint").alias("key_2"),
            "occurrences",
        )
        for t, (a, b) in combos.items()
    ]
    return _union(parts)


def relationship_check(tables: dict[str, DataFrame], rels=RELATIONSHIPS) -> DataFrame:
    parts = [
        relationships(tables[ct], cc, tables[pt], pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), F.col(cc).cast("string").alias("value"),
            "child_rows",
        )
        for ct, cc, pt, pc in rels
    ]
    return _union(parts)


def accepted_values_check(tables: dict[str, DataFrame]) -> DataFrame:
    status = accepted_values(tables["orders_raw"], "order_status", ORDER_STATUSES)
    types = accepted_values(tables["order_payments_raw"], F.lower(trim_ws("payment_type")), PAYMENT_TYPES)
    return status.select(
        F.lit("orders_raw").alias("table_name"), F.lit("order_status").alias("column_name"), "value", "rows"
    ).unionByName(
        types.select(F.lit("order_payments_raw").alias("table_name"), F.lit("payment_type").alias("column_name"), "value", "rows")
    )


def _range_input(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """A cleaned table as the range checks see it."""
    from bazaar.operators import staging

    if table == "orders_raw":
        return staging.clean_orders(tables[table]).filter(F.col("order_delivered_customer_date").isNotNull())
    clean = {
        "order_items_raw": staging.clean_order_items,
        "order_payments_raw": staging.clean_payments,
        "products_raw": staging.clean_products,
        "order_reviews_raw": staging.clean_reviews,
    }
    return clean[table](tables[table])


def accepted_range_check(tables: dict[str, DataFrame], ranges=RANGES) -> DataFrame:
    """Failing row count per declared range; checks on one table share one aggregate."""
    by_table: dict[str, list] = {}
    for name, table, lo, hi in ranges:
        by_table.setdefault(table, []).append((f"{name}|{table}", count_if(out_of_range(F.col(name), lo, hi))))
    parts = [_long(rows, ("check_name", "table_name"), "failures", _range_input(tables, t)) for t, rows in by_table.items()]
    return _union(parts).select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


def payment_difference(fact: DataFrame) -> Column:
    return F.abs(F.col("total_payment_value") - F.col("total_order_value"))


def expression_check(fact: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE) -> DataFrame:
    """Fact rows off by ``tolerance`` or more yet not flagged as a payment mismatch."""
    pred = (payment_difference(fact) < tolerance) | F.col("has_payment_mismatch")
    return expression_is_true(fact, pred).select("order_id", "total_order_value", "total_payment_value")


def payment_reconciliation(
    fact: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE, exclude_statuses=("canceled", "unavailable")
) -> DataFrame:
    """Orders in scope whose payments differ from their item total by ``tolerance`` or more."""
    diff = payment_difference(fact)
    return fact.filter(~F.col("order_status").isin(*exclude_statuses) & (diff >= tolerance)).select(
        "order_id", "total_order_value", "total_payment_value", diff.cast("decimal(18,2)").alias("difference")
    )


def source_freshness(
    ledger: DataFrame,
    as_of: str | _dt.datetime | None = None,
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Pass, warn or error per table from its latest successful load, as of an instant.

    Without ``as_of`` the reference instant is the newest load attempt in the ledger.
    """
    per = ledger.groupBy("table_name").agg(
        F.max(F.when(F.col("status") == "SUCCESS", F.col("load_timestamp"))).alias("last_loaded"),
        F.lit(1).alias("_one"),
    )
    if as_of is None:
        ref = ledger.agg(F.max("load_timestamp").alias("_as_of")).withColumn("_one", F.lit(1))
        per = per.join(F.broadcast(ref), "_one")
        ref_col = F.col("_as_of")
    else:
        ref_col = F.lit(str(as_of)).cast("timestamp_ntz")
    hours = F.timestamp_diff("HOUR", F.col("last_loaded"), ref_col)
    status = (
        F.when(F.col("last_loaded").isNull(), "error")
        .when(hours <= warn_hours, "pass")
        .when(hours <= error_hours, "warn")
        .otherwise("error")
    )
    return per.select("table_name", "last_loaded", hours.cast("bigint").alias("hours_since"), status.alias("status"))


def stale_tables(fact: DataFrame, as_of: str | _dt.date = "2018-11-15", days: int = 30) -> DataFrame:
    """The order fact, if its newest purchase is more than ``days`` days before ``as_of``."""
    ref = F.to_date(F.lit(str(as_of)))
    return (
        fact.agg(F.max("order_purchase_timestamp").alias("last_updated"))
        .select(
            F.lit("order_fact").alias("table_name"),
            "last_updated",
            F.datediff(ref, F.to_date("last_updated")).cast("bigint").alias("days_since_last_update"),
        )
        .filter(F.col("days_since_last_update") > days)
    )


def require_columns(
    df: DataFrame, table_name: str, required: Sequence[str], non_null: Sequence[str]
) -> DataFrame:
    """One guard row: row count, missing required columns, non-null columns holding NULLs, ok."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    checked = [c for c in non_null if c in present]
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.max(F.col(c).isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(checked)],
    )
    nulls = F.concat_ws(
        ",", *[F.when(F.col(f"_n{i}") == 1, F.lit(c)) for i, c in enumerate(checked)]
    ) if checked else F.lit("")
    out = agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(",".join(missing)).alias("missing_columns"),
        nulls.alias("null_columns"),
    )
    return out.withColumn(
        "ok", (F.col("row_count") > 0) & (F.col("missing_columns") == "") & (F.col("null_columns") == "")
    )


def require(df: DataFrame, required: Sequence[str], non_null: Sequence[str] = ()) -> DataFrame:
    """Raise ``ValueError`` unless the table is non-empty, has the columns and no NULLs there."""
    row = require_columns(df, "table", required, non_null).first()
    if not row["ok"]:
        raise ValueError(
            f"table check failed: rows={row['row_count']}, missing={row['missing_columns']!r}, "
            f"nulls={row['null_columns']!r}"
        )
    return df


def row_count_between(df: DataFrame, table_name: str, lo: int, hi: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(lo).cast("bigint").alias("lo"),
        F.lit(hi).cast("bigint").alias("hi"),
        F.col("row_count").between(lo, hi).alias("passed"),
    )


@dataclass(frozen=True)
class MostlyRange:
    column: str
    lo: float
    hi: float
    mostly: float


MOSTLY_CHECKS = (
    MostlyRange("total_order_value", 0, 100000, 0.99),
    MostlyRange("review_score", 1, 5, 0.95),
    MostlyRange("delivery_days", 0, 365, 0.99),
)


def mostly_check(df: DataFrame, checks: Sequence[MostlyRange] = MOSTLY_CHECKS) -> DataFrame:
    """Range expectations that pass when at least ``mostly`` of the non-NULL values comply."""
    aggs = []
    for i, m in enumerate(checks):
        c = F.col(m.column)
        aggs += [
            F.count(c).alias(f"k{i}"),
            count_if(c.between(m.lo, m.hi)).alias(f"p{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m.column).alias("column_name"),
                    F.col(f"k{i}").alias("checked"),
                    F.col(f"p{i}").alias("compliant"),
                    F.lit(m.mostly).alias("mostly"),
                )
                for i, m in enumerate(checks)
            ]
        )
    )
    share = F.try_divide(F.col("compliant").cast("double"), F.col("checked").cast("double"))
    return wide.select(rows.alias("r")).select("r.*").select(
        "column_name",
        F.col("checked").cast("bigint").alias("checked"),
        F.col("compliant").cast("bigint").alias("compliant"),
        share.alias("share"),
        F.when(F.col("checked") == 0, True).otherwise(share >= F.col("mostly")).alias("passed"),
    )


def mean_between(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    return df.agg(F.avg(column).cast("double").alias("mean")).select(
        F.lit(column).alias("column_name"),
        "mean",
        F.lit(float(lo)).alias("lo"),
        F.lit(float(hi)).alias("hi"),
        F.coalesce(F.col("mean").between(lo, hi), F.lit(False)).alias("passed"),
    )


def severity(failures: Column, warn_above: int = 10, error_above: int = 50) -> Column:
    return F.when(failures > error_above, "error").when(failures > warn_above, "warn").otherwise("pass")


def graded_failures(
    failing: DataFrame, test_name: str, store_path: str | None = None, warn_above: int = 10, error_above: int = 50
) -> DataFrame:
    """Summary row grading a test by its failure count; the failing rows are stored if asked."""
    if store_path is not None:
        failing.write.mode("overwrite").parquet(store_path)
        failing = failing.sparkSession.read.parquet(store_path)
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test_name).alias("test_name"), "failures", severity(F.col("failures"), warn_above, error_above).alias("severity")
    )


# --- the whole suite ----------------------------------------------------------------------------


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


class TablesOnDemand(Mapping):
    """Tables by name, each read when a test first asks for it, so that a missing one fails only its own tests."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read, self._found = read, {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._found:
            self._found[table] = self._read(table)
        return self._found[table]

    def __iter__(self):
        return iter(self._found)

    def __len__(self) -> int:
        return len(self._found)


def declared_tests(tables: Mapping[str, DataFrame], fact: Callable[[], DataFrame]) -> list[tuple[str, str, callable]]:
    """(test name, severity when failing, builder of a one-row failures frame) per declared test."""
    tests: list[tuple[str, str, callable]] = []
    for table, cols in NOT_NULL_COLUMNS.items():
        for c in cols:
            tests.append((f"not_null:{table}.{c}", "fail", lambda t=table, c=c: _count(not_null(tables[t], c))))
    for table, c in UNIQUE_COLUMNS.items():
        tests.append((f"unique:{table}.{c}", "fail", lambda t=table, c=c: _count(unique(tables[t], c))))
    for table, (a, b) in UNIQUE_COMBINATIONS.items():
        tests.append(
            (f"unique_combination:{table}.{a}+{b}", "fail", lambda t=table, a=a, b=b: _count(unique_combination(tables[t], [a, b])))
        )
    for ct, cc, pt, pc in RELATIONSHIPS:
        tests.append(
            (f"relationships:{ct}.{cc}", "fail", lambda ct=ct, cc=cc, pt=pt, pc=pc: _count(relationships(tables[ct], cc, tables[pt], pc)))
        )
    tests.append(
        ("accepted_values:orders_raw.order_status", "fail",
         lambda: _count(accepted_values(tables["orders_raw"], "order_status", ORDER_STATUSES)))
    )
    tests.append(
        ("accepted_values:order_payments_raw.payment_type", "fail",
         lambda: _count(accepted_values(tables["order_payments_raw"], F.lower(trim_ws("payment_type")), PAYMENT_TYPES)))
    )
    for name, table, lo, hi in RANGES:
        tests.append(
            (f"accepted_range:{table}.{name}", "fail",
             lambda name=name, table=table, lo=lo, hi=hi: _count(accepted_range(_range_input(tables, table), name, lo, hi)))
        )
    tests.append(("expression:order_fact.payment_reconciliation", "warn", lambda: _count(expression_check(fact()))))
    return tests


def run_suite(spark: SparkSession, tests: list[tuple[str, str, callable]]) -> DataFrame:
    """Status per test: pass, the test's failing severity, or error when it cannot run.

    Every test is a one-row aggregate; they are unioned into one job. A test whose plan fails to resolve
    (a missing table or column) is left out of it. If the job itself fails, the tests run one by one.
    """
    planned, report = {}, []
    for name, failing_status, build in tests:
        try:
            counted = build()
            _ = counted.schema  # resolving the schema analyses the plan, so a broken test fails here
            status = F.when(F.col("failures") == 0, "pass").otherwise(failing_status).alias("status")
            planned[name] = counted.select(F.lit(name).alias("test_name"), "failures", status)
        except (AnalysisException, KeyError, ValueError):
            report.append((name, None, "error"))
    try:
        report += map(tuple, _union(list(planned.values())).collect()) if planned else []  # a row for each test
    except (PySparkException, Py4JJavaError):
        for name, counted in planned.items():
            try:
                report.append(tuple(counted.first()))
            except (PySparkException, Py4JJavaError):
                report.append((name, None, "error"))
    return spark.createDataFrame(report, "test_name string, failures bigint, status string")
