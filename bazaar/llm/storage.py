"""Intermediate tables, written once and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaar.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and return it as a plain scan.

    Later uses read the files instead of computing the table again, also after an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
