"""Drop lines that repeat across documents, keeping each in one document.

Documents are spread over blocks by a hash of their id. Counts of line hashes are added up within
blocks and then over blocks, so a line that stands in every third document costs a row a block. The
hashes of repeated lines go back to the blocks that hold them. There a minimal perfect hash over
them indexes arrays of fingerprints, counts and keepers, and the block's documents probe these
arrays. No line of text is ever shuffled or joined apart from its document.

Lines are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.perfect_hash import PerfectHash
from bazaar.llm.storage import stored

BLANKS = " \t\n\v\f\r"
BLOCK_BYTES = 1 << 25  # of text, that a task holds at once


def _lines(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Lines of each text; a null text has one empty line. Also every line's text row."""
    lines = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    return lines, pc.list_parent_indices(lines)


def _hashes(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the lines whose key has ``min_chars`` characters or more.

    The key is the line without blanks at its ends, A-Z in lower case.
    """
    keys = pc.ascii_lower(pc.utf8_trim(lines, characters=BLANKS))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digest = xxhash.xxh3_64_intdigest
    found = (digest(k) for k in keys.take(pa.array(long)).cast(pa.large_binary()).to_pylist())
    return long, np.fromiter(found, np.uint64, long.size)


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, parents = _lines(batch["text"])
            at, hashes = _hashes(lines.flatten(), min_chars)
            of = parents.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [batch["block"].take(of), batch["doc_id"].take(of), pa.array(hashes.view(np.int64))],
                ["block", "doc_id", "line"],
            )

    return rows


def _drop_repeated(min_chars: int, schema: pa.Schema):
    def drop(docs: pa.Table, index: pa.Table) -> pa.Table:
        """One block: its documents probe the arrays built from its repeated lines."""
        hashes = index["line"].to_numpy().view(np.uint64)
        places = PerfectHash(hashes)
        order = np.empty(places.size, np.int64)
        order[places.places(hashes)] = np.arange(hashes.size)
        prints, keepers = hashes[order], index["keeper"].to_numpy()[order]
        counts = index["docs"].to_numpy()[order]

        out = []
        for batch in docs.to_batches():
            lines, parents = _lines(batch["text"])
            all_lines = lines.flatten()
            at, own = _hashes(all_lines, min_chars)
            of = parents.to_numpy()
            ids = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False)
            dropped = np.zeros(len(all_lines), bool)
            repeats = np.zeros(len(all_lines), np.int64)
            if prints.size:
                place = places.places(own)
                known = (place >= 0) & (prints[place] == own)
                at, place = at[known], place[known]
                dropped[at] = keepers[place] != ids[of[at]]
                repeats[at] = counts[place]
            kept = np.bincount(of[~dropped], minlength=len(batch))
            offsets = pa.array(np.append(0, np.cumsum(kept)), pa.int64())
            texts = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, all_lines.filter(pa.array(~dropped)).cast(pa.large_string())),
                pa.scalar("\n", pa.large_string()),
            )
            most = np.zeros(len(batch), np.int64)
            np.maximum.at(most, of, repeats)
            n_lines = np.bincount(of, minlength=len(batch))
            columns = [batch["row"], texts.cast(pa.string()), pa.array(n_lines), pa.array(n_lines - kept), pa.array(most)]
            out.append(pa.RecordBatch.from_arrays(columns, schema.names))
        return pa.Table.from_batches(out) if out else schema.empty_table()

    return drop


def block_of(doc_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def repeated_lines(docs: DataFrame, blocks: int, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(block, line, docs, keeper): line hashes that stand in at least ``min_docs`` documents.

    A row for each block that holds the line. ``keeper`` is the largest id of a document with it.
    Documents are counted by distinct id; those without an id are not counted.
    """
    rows = docs.select(block_of(F.col("doc_id"), blocks).alias("block"), "doc_id", "text").mapInArrow(
        _line_rows(min_chars), "block int, doc_id long, line long"
    )
    # A document lies in one block whole, so counts of distinct documents add up over blocks.
    by_block = stored(
        rows.groupBy("block", "line").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper")),
        "line-counts",
    )
    repeated = (
        by_block.groupBy("line")
        .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    return by_block.select("block", "line").join(repeated, "line")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more of them share.

    Lines are split at \\n and compared without blanks at their ends and with A-Z in lower case; only
    those of ``min_chars`` characters or more count. A repeated line stays in the document with the
    largest ``doc_id`` that holds it, as often as it stands there, and goes from all others.

    Returns the columns of ``docs`` with the new ``text``, and ``line_report``: ``n_lines`` before,
    ``n_dropped``, and ``most_docs``, the largest number of documents that share a line of this one.
    A null or empty text has one empty line and comes back empty. A document without an id loses
    its repeated lines. Repeated rows stay repeated. A column of ``docs`` named ``line_report`` is replaced.
    """
    docs = docs.drop("line_report")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    index = repeated_lines(docs, blocks, min_chars, min_docs)
    by_block = docs.select(
        block_of(F.col("doc_id"), blocks).alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
    )
    schema = T.StructType(
        [
            by_block.schema["row"],
            T.StructField("text", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
            T.StructField("most_docs", T.LongType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    done = by_block.groupBy("block").cogroup(index.groupBy("block")).applyInArrow(
        _drop_repeated(min_chars, to_arrow_schema(schema)), schema
    )
    report = F.struct("n_lines", "n_dropped", "most_docs").alias("line_report")
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], report)
