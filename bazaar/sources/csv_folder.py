"""Loading a folder of CSV files, one for each raw table.

``orders.csv`` is loaded into ``orders_raw``. Spark reads the files, so they may lie in any store that it
reaches, and ``orders.csv`` may also be a folder of part files. Large files are read in blocks by many tasks.
As quoted fields may hold line breaks, the quotes in each block are counted first: they tell whether the next
one starts within a field. That needs quotes to be used as in RFC 4180. A file where they are not is read again
by one task, in a stream.

A load is all or nothing: one pass over the file counts its rows, looks for rows and values that don't fit
the table, and takes a fingerprint. Only then is the table written. Every attempt is noted in the ledger.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.sources import csv_records
from bazaar.sources.landing import _exists, read_if_exists
from bazaar.sources.schemas import LEDGER_SCHEMA, RAW_SCHEMAS
from bazaar.sources.storage import store
from bazaar.sources.tables import table_path

CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}
MALFORMED = "_malformed"
LOAD_STATUS = "file_name string, table_name string, status string, rows_loaded bigint"


class UnreadableFileError(ValueError):
    """A file that doesn't fit its table."""


def csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the entries of ``folder`` that end in ``.csv``, by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {entry.getPath().getName(): entry.getPath().toString() for entry in fs.listStatus(path)}
    return {name: found[name] for name in sorted(found) if name.endswith(".csv")}


def _columns(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def _text_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns) + f", {MALFORMED} string"


def read_in_one_task(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_csv`, with one task for each file. Quotes may also stand within fields without quotes."""
    schema = _text_schema(_columns(spark, path))
    return spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord=MALFORMED).schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a CSV file as text, verbatim, and whether the row has too many or too few of them."""
    columns = _columns(spark, path)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS key", "value",
        "_metadata.file_path AS file", "_metadata.file_block_start AS start", "monotonically_increasing_id() AS place",
    )
    found = lines.groupBy("file", "start", "key").agg(
        F.expr("sum(length(value) - length(replace(value, '\"', ''))) % 2 = 1 AS odd"),
        F.expr("min_by(endswith(value, '\r'), place) AS cr"),
    )
    blocks, inside, file, cr = {}, False, None, False
    for i, block in enumerate(found.orderBy("file", "start").collect()):  # one row a block
        first = block["file"] != file
        inside, file = inside and not first, block["file"]
        blocks[block["key"]] = (i, inside, first)
        inside, cr = inside != block["odd"], cr or (first and block["cr"])
    cloudpickle.register_pickle_by_value(csv_records)
    joined = lines.select("key", "value").mapInArrow(partial(csv_records.join_lines, blocks=blocks), csv_records.JOINED_SCHEMA)
    records = joined.where("opens IS NULL").select("text")
    if inside or any(b[1] for b in blocks.values()):
        # At most two pieces a block: the end of one record and the start of another.
        pieces = joined.where("opens IS NOT NULL").selectExpr("*", "sum(int(opens)) OVER (ORDER BY block, opens) AS record")
        whole = pieces.groupBy("record").agg(F.expr("array_sort(collect_list(struct(block, opens, text))).text AS texts"))
        records = records.union(whole.selectExpr("array_join(texts, '\n') AS text"))
    if cr:
        records = records.selectExpr("if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text")
    options = {k: str(v) for k, v in CSV_OPTIONS.items()} | {"lineSep": "\n", "columnNameOfCorruptRecord": MALFORMED}
    # With each quoted part cut down to one quote, a field has either nothing else or no quote.
    misused = r"""contains(text, '\n') AND regexp_replace(text, '"[^"]*"', '"') RLIKE '[^,"]"|"[^,"]'"""
    parsed = records.select(F.from_csv("text", _text_schema(columns), options).alias("row"), F.expr(misused).alias("misused"))
    malformed = F.when(F.col("misused"), "").otherwise(F.col(f"row.{MALFORMED}"))
    return parsed.select(*[F.col(f"row.`{c}`") for c in columns], malformed.alias(MALFORMED))


def typed(fields: DataFrame, table: str) -> DataFrame:
    """The columns of ``table`` in their types. A value that doesn't parse becomes null.

    Columns are matched by name, in any order. A table without a declared schema keeps its text.
    """
    found = [c for c in fields.columns if c != MALFORMED]
    if table not in RAW_SCHEMAS:
        return fields.select(*[F.col(f"`{c}`") for c in found])
    schema = StructType.fromDDL(RAW_SCHEMAS[table])
    if sorted(found) != sorted(schema.names):
        raise UnreadableFileError(f"{table} has the columns {schema.names}, the file {found}")
    return fields.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def inspect(fields: DataFrame, table: str) -> tuple[int, str]:
    """Number of rows and fingerprint of a file's content; an error if a row or value doesn't fit.

    The fingerprint is the same for the same rows in any order.
    """
    values = typed(fields, table)
    names = values.columns
    pairs = fields.select(
        F.col(MALFORMED).isNotNull().alias("bad"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("raw"),
        F.struct(*[F.col(f"`{c}`").try_cast(values.schema[c].dataType).alias(c) for c in names]).alias("value"),
    )
    wrong = F.col("bad")
    for c in names:
        wrong = wrong | (F.col("raw")[c].isNotNull() & F.col("value")[c].isNull())
    # A null is given a text of its own, as hashing passes over nulls.
    text = [F.coalesce(F.col("raw")[c], F.lit("\0")) for c in names]
    sums = [F.sum(F.xxhash64(F.lit(seed), *text).cast("decimal(38,0)")) for seed in (1, 2)]
    found = pairs.agg(F.count("*").alias("n"), F.count_if(wrong).alias("wrong"), *[s.alias(f"s{i}") for i, s in enumerate(sums)])
    found = found.select("n", "wrong", F.md5(F.concat_ws(",", F.lit(",".join(names)), "n", "s0", "s1")).alias("print")).first()
    if found["wrong"]:
        raise UnreadableFileError(f"{found['wrong']} rows don't fit {table}")
    return found["n"], found["print"]


def load_folder(spark: SparkSession, folder: str, warehouse_dir: str, force: bool = False, mode: str = "replace") -> DataFrame:
    """Load every ``<name>.csv`` of ``folder`` into ``<name>_raw`` under ``warehouse_dir``; status per file.

    A file whose content equals that of the table's latest successful load is ``skipped`` unless ``force``
    is set; one that can't be read or doesn't fit the table is ``failed``, and the others are still loaded.
    ``mode`` is one of ``replace``, ``append`` and ``if_empty``, which skips tables that hold rows.
    The tables and the ledger can be read by all jobs as ``<warehouse_dir>/<table>.parquet``.
    """
    ledger_path = table_path(warehouse_dir, "load_ledger")
    ledger = read_if_exists(spark, ledger_path, LEDGER_SCHEMA).where("status = 'SUCCESS'")
    newest = ledger.groupBy("table_name").agg(F.max_by("file_hash", "load_timestamp").alias("file_hash"))
    known = {r["table_name"]: r["file_hash"] for r in newest.collect()}  # a row for each table
    report = []
    for name, path in csv_files(spark, folder).items():
        table = f"{name.removesuffix('.csv')}_raw"
        target = table_path(warehouse_dir, table)
        rows, hash_ = 0, None
        try:
            try:
                fields = read_csv(spark, path)
                n, print_ = inspect(fields, table)
            except (UnreadableFileError, PySparkException, Py4JJavaError):
                fields = read_in_one_task(spark, path)
                n, print_ = inspect(fields, table)
            # A table whose last write was broken off has no _SUCCESS and is loaded anew.
            if not force and known.get(table) == print_ and _exists(spark, f"{target}/_SUCCESS"):
                status = "skipped"
            elif store(typed(fields, table), target, mode):
                status, rows, hash_ = "loaded", n, print_
            else:
                status = "skipped"
        except (UnreadableFileError, PySparkException, Py4JJavaError):
            status = "failed"
        report.append((name, table, status, rows))
        if status != "skipped":
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            outcome = "SUCCESS" if status == "loaded" else "FAILED"
            attempt = (str(uuid.uuid4()), table, path, rows, now, hash_, outcome)
            spark.createDataFrame([attempt], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
    return spark.createDataFrame(report, LOAD_STATUS)
