"""From raw documents to packed training sequences.

``STAGES`` names the steps. Each takes (spark, docs, folder) and returns a table; the next one reads
it as its documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import language, line_dedup, near_duplicates, packing
from bazaar.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language; those without a letter go.

    ``lang`` becomes the language found in the text where the source names none. It stays null if there
    are no labelled documents to learn from.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text", "lang")
    found = F.nullif("language.lang", F.lit(language.UNDETERMINED))
    kept = language.identify(row).where(found.isNotNull() | F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", found)
    return kept.select(*[lang.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that others share, and with their new lengths."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, with the sequence each belongs to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.place(packing.cut(docs, path))


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
