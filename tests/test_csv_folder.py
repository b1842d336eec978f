"""Loading CSV files from a folder on disk. The files' rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bazaar.sources.csv_folder import load_folder, read_csv
from bazaar.sources.tables import read_table

SELLERS = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
ODD_SELLERS = SELLERS + 'a,00123," two\r\nlines, ""quoted"" ",SP\nb,,\xa0x\ty ,\n' + f"c,1,{'long ' * 5000}end,RJ\nc,1,é,RJ\nc,1,é,RJ\n"
CUSTOMERS = "customer_state,customer_id,customer_unique_id,customer_zip_code_prefix,customer_city\nSP,c1,u1,01000,x\n"


def put(folder: str, **files: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.fixture()
def load(spark, scratch):
    def run(**options):
        found = load_folder(spark, f"{scratch}/in", f"{scratch}/out", **options).collect()
        return {r["file_name"]: (r["table_name"], r["status"], r["rows_loaded"]) for r in found}

    return run


def rows(spark, scratch, table):
    return sorted((tuple(r) for r in read_table(spark, f"{scratch}/out", table).collect()), key=repr)


def test_text_survives_and_unchanged_files_are_skipped(spark, scratch, load):
    put(f"{scratch}/in", **{"sellers.csv": ODD_SELLERS, "customers.csv": CUSTOMERS, "notes.txt": "not a table"})
    assert load() == {"customers.csv": ("customers_raw", "loaded", 1), "sellers.csv": ("sellers_raw", "loaded", 5)}
    expected = [
        ("a", "00123", ' two\r\nlines, "quoted" ', "SP"),
        ("b", None, "\xa0x\ty ", None),
        ("c", "1", "é", "RJ"),
        ("c", "1", "é", "RJ"),
        ("c", "1", "long " * 5000 + "end", "RJ"),
    ]
    assert rows(spark, scratch, "sellers_raw") == sorted(expected, key=repr)
    assert rows(spark, scratch, "customers_raw") == [("c1", "u1", "01000", "x", "SP")]

    put(f"{scratch}/in", **{"customers.csv": CUSTOMERS + "RJ,c2,u2,,\n"})
    assert load() == {"customers.csv": ("customers_raw", "loaded", 2), "sellers.csv": ("sellers_raw", "skipped", 0)}
    assert load(force=True)["sellers.csv"] == ("sellers_raw", "loaded", 5)
    assert len(rows(spark, scratch, "sellers_raw")) == 5
    ledger = read_table(spark, f"{scratch}/out", "load_ledger")
    assert sorted((r["table_name"], r["rows_loaded"]) for r in ledger.collect()) == [
        ("customers_raw", 1), ("customers_raw", 2), ("customers_raw", 2), ("sellers_raw", 5), ("sellers_raw", 5),
    ]


def test_unreadable_files_fail_alone_and_leave_their_table(spark, scratch, load):
    put(f"{scratch}/in", **{"sellers.csv": SELLERS + "a,1,x,SP\n", "customers.csv": CUSTOMERS})
    load()
    items = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    put(
        f"{scratch}/in",
        **{
            "sellers.csv": SELLERS + "b,1,x,SP\nc,too,few\n",
            "customers.csv": "\x00\x01 junk",
            "order_items.csv": items + "o,1,p,s,2018-01-01 00:00:00,not a price,1.00\n",
            "products.csv": "",
            "regions.csv": "name,size\nnorth,01\n",
        },
    )
    assert {k: v[1:] for k, v in load().items()} == {
        "customers.csv": ("failed", 0),
        "order_items.csv": ("failed", 0),
        "products.csv": ("failed", 0),
        "regions.csv": ("loaded", 1),
        "sellers.csv": ("failed", 0),
    }
    assert rows(spark, scratch, "sellers_raw") == [("a", "1", "x", "SP")]
    assert rows(spark, scratch, "regions_raw") == [("north", "01")]
    failed = read_table(spark, f"{scratch}/out", "load_ledger").where("status = 'FAILED'").collect()
    assert {(r["rows_loaded"], r["file_hash"]) for r in failed} == {(0, None)} and len(failed) == 4


def test_write_modes(spark, scratch, load):
    put(f"{scratch}/in", **{"sellers.csv": SELLERS})
    assert load()["sellers.csv"] == ("sellers_raw", "loaded", 0)
    put(f"{scratch}/in", **{"sellers.csv": SELLERS + "a,1,x,SP\n"})
    assert load(mode="if_empty")["sellers.csv"] == ("sellers_raw", "loaded", 1)  # a table without rows is empty
    put(f"{scratch}/in", **{"sellers.csv": SELLERS + "b,1,x,SP\n"})
    assert load(mode="if_empty")["sellers.csv"] == ("sellers_raw", "skipped", 0)
    assert load(mode="append")["sellers.csv"] == ("sellers_raw", "loaded", 1)
    assert [r[0] for r in rows(spark, scratch, "sellers_raw")] == ["a", "b"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_file_is_read_in_blocks_that_may_start_within_a_field(spark, scratch, load, end):
    cities = ["x", 'two\nlines, ""quoted""', "\n\n" + "long\n" * 100, "y\r\nz", '""\n']
    lines = [f'{i},0{i},"{cities[i % 5]}",SP' for i in range(60)]
    put(f"{scratch}/in", **{"sellers.csv": SELLERS.replace("\n", end) + end.join(lines) + end})
    expected = sorted((str(i), f"0{i}", cities[i % 5].replace('""', '"'), "SP") for i in range(60))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # less than the longest field
    try:
        fields = read_csv(spark, f"{scratch}/in/sellers.csv")
        most = fields.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most < 30
        assert load() == {"sellers.csv": ("sellers_raw", "loaded", 60)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows(spark, scratch, "sellers_raw")) == expected


def test_quotes_within_plain_fields_are_kept(spark, scratch, load):
    put(f"{scratch}/in", **{"sellers.csv": SELLERS + 'a,1,5" pipe,SP\nb,2,x,SP\nc,3,6" pipe,SP\n'})
    assert load() == {"sellers.csv": ("sellers_raw", "loaded", 3)}
    assert [r[2] for r in rows(spark, scratch, "sellers_raw")] == ['5" pipe', "x", '6" pipe']
