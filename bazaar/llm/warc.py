"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each record is a frame of its
own after it. Of records with the same payload one is a full response, and the others are revisits
that refer to it. Archives are files in a folder that all machines share; any file system that
pyarrow knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bazaar.llm.storage import stored
from bazaar.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
COLUMNS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class BadArchive(ValueError):
    """An archive breaks the format, or a record its own headers."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: dict, date: str) -> bytes:
    """One page as a record; without its payload if ``refers_to`` names the page that has it."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http.encode() + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "WARC-Refers-To": _name(page["refers_to"]) if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write(out: BinaryIO, records: Iterator[bytes], samples: int = 200, dictionary_bytes: int = 1 << 15) -> int:
    """Write an archive and return its number of records.

    The dictionary is trained on the first ``samples`` records; with too few, there is none.
    """
    first = list(islice(records, samples))
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, [r[: 1 << 16] for r in first])
    except zstandard.ZstdError:
        trained = None
    if trained:
        content = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor, n = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True), 0
    for n, one in enumerate(chain(first, records), 1):
        out.write(compressor.compress(one))
    return n


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time."""
    data, trained = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        content = source.read(size)
        if len(content) < size:
            raise BadArchive("the dictionary is cut off")
        if content[:4] == FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        data, trained = b"", zstandard.ZstdCompressionDict(content)
    decoder = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or source.read(CHUNK):
        frame, parts = decoder.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = source.read(CHUNK)
                if not data:
                    raise BadArchive("the last frame is cut off")
        except zstandard.ZstdError as e:
            raise BadArchive(f"a frame can't be decoded: {e}") from e
        data = frame.unused_data
        yield b"".join(parts)


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    version, *lines = head.split(b"\r\n")
    if not version.startswith(first) or not all(b":" in x for x in lines):
        raise BadArchive(f"not a header: {head[:60]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}


def parse(data: bytes) -> dict:
    """A record's fields and payload, once its headers, lengths and digest are found right."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not gap or missing:
        raise BadArchive(f"a record lacks {', '.join(missing) or 'the end of its header'}")
    size = int(fields["content-length"]) if fields["content-length"].isdigit() else -1
    if size < 0 or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise BadArchive(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where {fields['content-length']} are declared")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_fields(http, b"HTTP/")["content-length"])
    found = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or digest(payload) != found):
        raise BadArchive(f"{fields['warc-record-id']}: the payload differs from its length or digest")

    def page(name: str) -> int | None:
        return int(x) if (x := name.removeprefix("<urn:page:").rstrip(">")) else None

    return {
        "page_id": page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page(fields.get("warc-refers-to", "")),
        "payload_bytes": length,
        "payload_digest": found,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page (page_id, url, html) to an archive in ``folder``, one archive a task.

    Of pages with equal payloads, the largest ``page_id`` is a response and the others revisit it; if
    that page is there more than once, each of its rows is a response. A null ``html`` is an empty
    payload. Returns (path, records) of the finished archives; a task that had to start again leaves
    a file that isn't listed.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.octet_length(html).alias("size"), F.sha1(html).alias("sha1")
    )
    repeated = own.groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    told = own.join(repeated.drop("n"), "sha1", "left").withColumn("refers_to", refers_to).drop("keeper")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist())
        records = (record(row, date) for row in rows)
        first = next(records, None)
        if first is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, name = fs.FileSystem.from_uri(path)
        with store.open_output_stream(name) as out:
            n = write(out, chain([first], records))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    return stored(told.mapInArrow(archive, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives at ``path``. Without ``payloads`` these are checked but left out.

    A broken archive raises ``BadArchive``.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as source:
                found = (parse(frame) | ({} if payloads else {"payload": None}) for frame in frames(source))
                while part := list(islice(found, 100)):
                    yield pa.RecordBatch.from_pylist(part, COLUMNS)

    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(records, from_arrow_schema(COLUMNS))



def archived(pages: DataFrame, payloads: bool = True) -> DataFrame:
    """Write all pages to new archives under the session's shared folder and read them back."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "warc")), payloads)
