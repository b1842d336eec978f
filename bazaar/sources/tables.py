"""Reading the stored raw tables.

Tables are Parquet datasets named ``<dir>/<table>.parquet``. Each read is conformed to the declared
schema with a projection, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.functions.short_ids import with_short_ids
from bazaar.sources.schemas import LANDING_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMAS


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, ddl: str, strict: bool = True) -> DataFrame:
    """Project ``df`` onto a declared schema: same names and order, declared types.

    A missing column raises ``ValueError``, or is left out unless ``strict``.
    """
    schema = StructType.fromDDL(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have and not strict:
            continue
        if f.name not in have:
            raise ValueError(f"column {f.name!r} is missing; found {sorted(have)}")
        c = F.col(f.name)
        cols.append(c if have[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, table: str, strict: bool = True) -> DataFrame:
    """Read one stored table; raw tables, the ledger and the landing manifest are conformed."""
    df = spark.read.parquet(table_path(base_dir, table))
    ddl = RAW_SCHEMAS.get(table) or {"load_ledger": LEDGER_SCHEMA, "landing_files": LANDING_SCHEMA}.get(table)
    return conform(df, ddl, strict) if ddl else df


@dataclass(frozen=True)
class RawTables:
    """The seven raw marketplace tables as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    sellers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        def r(table: str) -> DataFrame:
            return read_table(spark, base_dir, table)

        return cls(
            orders=r("orders_raw"),
            customers=r("customers_raw"),
            items=r("order_items_raw"),
            payments=r("order_payments_raw"),
            reviews=r("order_reviews_raw"),
            products=r("products_raw"),
            sellers=r("sellers_raw"),
        )

    def with_short_ids(self) -> "RawTables":
        """The same tables with ids in half their length (see :mod:`bazaar.functions.short_ids`)."""
        return RawTables(**{f.name: with_short_ids(getattr(self, f.name)) for f in fields(self)})

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "orders_raw": self.orders,
            "customers_raw": self.customers,
            "order_items_raw": self.items,
            "order_payments_raw": self.payments,
            "order_reviews_raw": self.reviews,
            "products_raw": self.products,
            "sellers_raw": self.sellers,
        }
