"""Ids in half their length, for tables that are sent between machines many times.

Most ids are 32 hexadecimal digits. As 16 bytes they join, group and count alike, and a shuffled row that is
little more than ids shrinks by a third. Other texts get a prefix that makes them longer than 16 bytes, so
no two ids ever become equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import col, surrogate_key

IDS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")
# Surrogate keys and the ids they are made from.
KEYS = {"order_key": "order_id", "customer_key": "customer_id", "product_key": "product_id", "seller_key": "seller_id"}
SHORT = 16
PREFIX = bytes(SHORT + 1)


def short_id(c: str | Column) -> Column:
    """An id's text as bytes: 16 for 32 lower-case hexadecimal digits, else the text behind a prefix."""
    text = col(c)
    return F.when(text.rlike(r"^[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(F.lit(PREFIX), text.cast("binary")))


def id_text(c: str | Column) -> Column:
    """The text from which :func:`short_id` was made."""
    short = col(c)
    rest = F.substring(short, len(PREFIX) + 1, 2**31 - 1).cast("string")
    return F.when(F.length(short) == SHORT, F.lower(F.hex(short))).otherwise(rest)


def with_short_ids(df: DataFrame) -> DataFrame:
    """The same rows with short ids. Ids that are short already stay so."""
    return df.withColumns({name: short_id(name) for name, kind in df.dtypes if kind == "string" and name in IDS})


def with_id_texts(df: DataFrame) -> DataFrame:
    """Short ids as texts again, and the surrogate keys that belong to them."""
    short = [name for name, kind in df.dtypes if kind == "binary" and name in IDS]
    texts = df.withColumns({c: id_text(c) for c in short}) if short else df
    keys = {key: surrogate_key(c) for key, c in KEYS.items() if key in df.columns and c in short}
    return texts.withColumns(keys) if keys else texts
