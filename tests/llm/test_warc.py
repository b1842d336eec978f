"""Web archives: exact round trips and broken files, with pages made up for the test."""

import io
import random

import pytest

from bazaar.llm import warc


def page(i, html):
    data = (html or "").encode()
    sha1 = warc.base64.b32decode(warc.digest(data)).hex()
    return {"page_id": i, "url": f"http://a.example/{i}", "html": html, "size": len(data), "sha1": sha1, "refers_to": None}


def archive(n):
    rng = random.Random(1)
    pages = [page(i, f"<p>{' '.join(rng.choices(['one', 'two', 'three', 'é'], k=60))}</p>\r\n\r\n") for i in range(n)]
    out = io.BytesIO()
    assert warc.write(out, (warc.record(p, "2020-01-01T00:00:00Z") for p in pages)) == n
    return pages, out.getvalue()


@pytest.mark.parametrize("n", [1, 500])
def test_round_trip(n):
    pages, data = archive(n)
    assert (data[:4] == b"\x5d\x2a\x4d\x18") == (n == 500)  # the dictionary's frame
    found = [warc.parse(frame) for frame in warc.frames(io.BytesIO(data))]
    assert [(r["page_id"], r["url"], r["payload"].decode()) for r in found] == [(p["page_id"], p["url"], p["html"]) for p in pages]


def test_broken_archives():
    _, data = archive(500)
    for broken in (data[:-3], data[:100], data[:-50] + b"x" * 50):
        with pytest.raises(warc.BadArchive):
            list(map(warc.parse, warc.frames(io.BytesIO(broken))))
    good = warc.record(page(1, "text"), "2020-01-01T00:00:00Z")
    for wrong in (good + b"x", good.replace(b"text", b"tixt"), good.replace(b"WARC/1.1", b"HTML"), good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(warc.BadArchive):
            warc.parse(wrong)


def test_pages(spark):
    rows = [(1, "http://a/1", "same"), (2, None, "same"), (3, "http://a/\r\n3 é", "own"), (4, "x", None), (5, "x", "")]
    rows += [(None, "x", "same"), (3, "again", "own"), (6, "x", "é" * 500_000), (None, "x", "alone")]
    rows += [(i, "hot", "a page with many copies") for i in range(100, 700)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = []
    for i, _, html in rows:
        data, to = (html or "").encode(), largest[html or ""]
        response = to in (i, -1)
        expected.append((i, len(data), warc.digest(data), "response" if response else "revisit", None if response else to))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = [tuple(r) for r in warc.archived(df).select(columns).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert warc.archived(df.limit(0)).count() == 0
