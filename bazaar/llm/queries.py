"""One query per operator over a folder of corpus tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    bpe,
    hash_forest,
    language,
    line_dedup,
    near_duplicates,
    packing,
    sharding,
    threshold_search,
    token_counts,
    url_rules,
    warc,
)


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the fold kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return language.identify(docs).select(
        "doc_id",
        language.held_out("doc_id").alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.bits_per_byte").alias("bits_per_byte"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document after lines shared by many have gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id",
        "line_report.n_lines",
        "line_report.n_dropped",
        F.sha2("text", 256).alias("kept_sha256"),
        "line_report.most_docs",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits a window of 2,048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    count = token_counts.token_counts(tokenizer("word_bpe_49k.json"), budget=2048)
    return docs.withColumn("count", count("text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "count.n_tokens",
        (F.col("count.n_tokens") > 2048).alias("over_limit"),
        "count.fitting_chars",
    )


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = bpe.encode_and_decode(tokenizer("word_bpe_49k.json"))
    return docs.select("doc_id", both("text").alias("made")).select(
        "doc_id",
        (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1,024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.cut(docs, tokenizer("byte_bpe_50k.json"))
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The record of every page, read back from compressed web archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return warc.archived(pages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


# Hosts and paths whose pages are taken or left out by hand.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES).select("page_id", "judged.*")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others of largest inner product in whole numbers."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return threshold_search.largest_products(vectors, F.col("vec_id") % 20 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, 20 others of about the largest inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return hash_forest.nearest(vectors, F.col("vec_id") % 20 == 0)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for 40 shards of about equal size in bytes.

    A document takes its text and 16 bytes. A shard holds a run of ids.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.byte_shards(sized, "doc_id", "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
