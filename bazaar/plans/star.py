"""Lazy assembly of the star schema from the raw tables.

``Star`` wires the operators together once, so every mart and report reads the same fact and
dimension plans. Nothing runs until an action; call :meth:`Star.persist` (or publish the tables
with :func:`bazaar.plans.build.build_warehouse`) when several reports read the fact in one job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import staging, warehouse
from bazaar.sources.tables import RawTables


@dataclass
class Star:
    raw: RawTables

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Star":
        return cls(RawTables.load(spark, base_dir))

    @classmethod
    def stored(cls, spark: SparkSession, raw: RawTables, folder: str) -> "Star":
        """The star with the fact and dimensions as they are stored under ``folder``."""
        star = cls(raw)
        star.fact = spark.read.parquet(f"{folder}/order_fact").select(*warehouse.FACT_COLUMNS)
        for name, table in (("customers", "customer"), ("products", "product"), ("sellers", "seller"), ("dates", "date")):
            setattr(star, name, spark.read.parquet(f"{folder}/{table}_dimension"))
        return star

    @cached_property
    def fact(self) -> DataFrame:
        r = self.raw
        return warehouse.order_fact(r.orders, r.customers, r.items, r.payments, r.reviews)

    @cached_property
    def customers(self) -> DataFrame:
        return warehouse.customer_dimension(self.raw.customers, self.raw.orders, self.raw.reviews)

    @cached_property
    def products(self) -> DataFrame:
        return warehouse.product_dimension(self.raw.products, self.raw.items, self.raw.reviews)

    @cached_property
    def sellers(self) -> DataFrame:
        return warehouse.seller_dimension(self.raw.sellers, self.raw.items)

    @cached_property
    def dates(self) -> DataFrame:
        return warehouse.date_dimension(self.raw.orders)

    @cached_property
    def items(self) -> DataFrame:
        """Cleaned item lines (the raw table holds no exact repeats)."""
        return staging.clean_order_items(self.raw.items)

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Star":
        """Keep the fact and dimensions once computed, for jobs that read them many times."""
        for df in (self.fact, self.customers, self.products, self.sellers):
            df.persist(level)
        return self
