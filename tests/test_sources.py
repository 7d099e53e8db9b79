"""Sources and sinks: raw CSV, staged CSV, the segment warehouse, and loads into files and JDBC.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, modeling
from tillroll.plans import load_job
from tillroll.session import scratch_dir
from tillroll.sources import files
from tillroll.sources.raw_csv import read_raw_csv
from tillroll.sources.staged_csv import IncompleteStagingError, read_staged_tables, write_staged_tables
from tillroll.sources.warehouse import ParquetWarehouse
from tillroll.specs import WAREHOUSE_SPECS, WarehouseTables

RAW_CSV = (
    " InvoiceNo ,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "1001,A1,  RED MUG ,2,01/12/2010 08:26,2.50,1,France\n"
    '1001,B2,"7"" CAFÉ TRAY, OAK",1,01/12/2010 08:25,10.00,1.0,France\n'
    "1002,C3,CANDLE,NA,15/12/2010 10:01,1.015,3,Spain\n"
)


def test_raw_csv_reads_latin1_quotes_and_trims_header(spark):
    folder = scratch_dir(spark, "test-raw-csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "till_20101201.csv"), "wb") as fh:
        fh.write(RAW_CSV.encode("iso-8859-1"))
    raw = read_raw_csv(spark, folder)
    assert raw.columns[:2] == ["InvoiceNo", "StockCode"]
    lines = cleaning.clean_invoice_lines(raw).orderBy("src_line").collect()
    assert [r["description"] for r in lines] == ["RED MUG", '7" CAFÉ TRAY, OAK']
    assert {r["src_file"] for r in lines} == {"till_20101201.csv"}
    assert lines[0]["src_line"] < lines[1]["src_line"]


def test_raw_csv_keeps_line_breaks_within_quotes(spark, tmp_path):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    records = [f'{k},A{k} ,"TWO\nLINES, ""{k}""",1,01/12/2010 08:26,2.50,1,France\n' for k in range(50)]
    for name in ("a_20101201.csv", "b_20101201.csv"):
        (tmp_path / name).write_text(header + "".join(records), "iso-8859-1", newline="")
    rows = read_raw_csv(spark, str(tmp_path)).orderBy("src_file", "src_line").collect()
    assert [(r.src_file, r.InvoiceNo, r.StockCode, r.Description) for r in rows] == [(f"{f}_20101201.csv", str(k), f"A{k} ", f'TWO\nLINES, "{k}"') for f in "ab" for k in range(50)]
    (tmp_path / "c_20101202.csv").write_text(header.replace("StockCode,", ""), newline="")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_csv(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="(?i)path"):
        read_raw_csv(spark, f"{tmp_path}/missing")


def test_an_incomplete_staging_is_refused(spark, tmp_path):
    with pytest.raises(IncompleteStagingError, match="customers"):
        read_staged_tables(spark, str(tmp_path))
    tables = _tables(spark)
    with pytest.raises(Exception):
        write_staged_tables(tables._replace(orders=tables.orders.select(F.raise_error(F.lit("stopped")))), str(tmp_path))
    with pytest.raises(IncompleteStagingError):
        read_staged_tables(spark, str(tmp_path))
    write_staged_tables(tables, str(tmp_path))
    assert read_staged_tables(spark, str(tmp_path)).orders.count() == 2


def _tables(spark) -> WarehouseTables:
    return WarehouseTables(
        spark.createDataFrame([(1, " Spain "), (2, None)], "customer_id bigint, country string"),
        spark.createDataFrame(
            [("A1", 'MUG, "BIG"\nTWO LINES', Decimal("2.50")), ("B2 ", None, None), ("C3", "  ", Decimal("0.01"))],
            "stock_code string, description string, unit_price decimal(10,2)",
        ),
        spark.createDataFrame([("1001", 1, dt.datetime(2011, 1, 5, 9, 0, 7)), ("1002", None, None)], "invoice_no string, customer_id bigint, invoice_date timestamp_ntz"),
        spark.createDataFrame([("1001", "A1", 5), ("1001", "B2 ", None)], "invoice_no string, stock_code string, quantity int"),
    )


def test_staged_csv_round_trip_keeps_awkward_values(spark):
    tables = _tables(spark)
    folder = scratch_dir(spark, "test-staged")
    write_staged_tables(tables, folder)
    back = read_staged_tables(spark, folder)
    for before, after in zip(tables, back):
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_segment_warehouse_creates_once_and_publishes_whole_segments(spark):
    store = ParquetWarehouse(spark, scratch_dir(spark, "test-store"))
    assert set(store.ensure_tables().values()) == {True}
    assert set(store.ensure_tables().values()) == {False}
    assert store.ensure_tables(None) == {n: False for n in ("customers", "products", "orders", "order_items")}
    tables = _tables(spark)
    assert store.append("customers", tables.customers, "s1")
    assert not store.append("customers", tables.customers, "s1")
    assert store.read("customers").count() == 2
    assert not any(n.startswith("seg=") for n in files.list_names(spark, f"{store.table_dir('customers')}/_staging"))


def test_new_tables_have_their_schema_for_any_reader(spark, tmp_path):
    ParquetWarehouse(spark, str(tmp_path)).ensure_tables()
    for spec in WAREHOUSE_SPECS:
        assert pyarrow.dataset.dataset(f"{tmp_path}/{spec.name}/seg=0-schema").schema.names == spec.columns


def test_compaction_keeps_every_row_and_survives_a_stop(spark, tmp_path, monkeypatch):
    store = ParquetWarehouse(spark, str(tmp_path))
    rows = [(1, "Spain"), (1, "Spain"), (None, None)]
    customers = lambda *rows: spark.createDataFrame(rows, "customer_id bigint, country string")
    store.append("customers", customers(*rows), "a")
    store.append("customers", customers((2, "Italy")), "b")
    before = sorted(map(str, store.read("customers").collect()))
    with monkeypatch.context() as stopping:
        stopping.setattr(files, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.compact("customers")
    assert sorted(map(str, store.read("customers").collect())) == before
    replaced = store.compact("customers")
    assert len(replaced) == 2 and len(store.data_folders("customers")) == 1
    store.remove_replaced(replaced)
    assert not any(files.exists(spark, f) for f in replaced)
    assert sorted(map(str, store.read("customers").collect())) == before
    # A segment that was replaced still counts as published.
    assert not store.append("customers", customers(*rows), "a")
    assert store.append("customers", customers((3, None)), "c")
    store.compact("customers")
    assert store.read("customers").count() == 5
    # Another object knows the table as it is now, but removes nothing that it didn't write.
    other = ParquetWarehouse(spark, str(tmp_path))
    assert other.read("customers").count() == 5
    assert other.compact("customers") == []


def _stored(spark) -> WarehouseTables:
    return WarehouseTables(
        spark.createDataFrame([(1, "Germany")], "customer_id bigint, country string"),
        spark.createDataFrame([("A1", "RED MUG V2", Decimal("3.00"))], "stock_code string, description string, unit_price decimal(10,2)"),
        spark.createDataFrame([("1001", 1, dt.datetime(2011, 1, 6, 12, 0))], "invoice_no string, customer_id bigint, invoice_date timestamp_ntz"),
        spark.createDataFrame([("1001", "A1", 5)], "invoice_no string, stock_code string, quantity int"),
    )


def _batch(spark, extra_items=()) -> WarehouseTables:
    return WarehouseTables(
        spark.createDataFrame([(1, "Norway"), (5, "Poland")], "customer_id bigint, country string"),
        spark.createDataFrame([("A1", "RED MUG V3", Decimal("9.99")), ("H8", "JUG", Decimal("7.00"))], "stock_code string, description string, unit_price decimal(10,2)"),
        spark.createDataFrame(
            [("1020", 5, dt.datetime(2011, 1, 10, 9, 0)), ("1021", 1, dt.datetime(2011, 1, 6, 12, 0)), ("1022", 1, dt.datetime(2010, 12, 20, 9, 0))],
            "invoice_no string, customer_id bigint, invoice_date timestamp_ntz",
        ),
        spark.createDataFrame([("1020", "H8", 2), ("1001", "A1", 99), ("1001", "H8", 1), *extra_items], "invoice_no string, stock_code string, quantity int"),
    )


def _report(df):
    return {r["table_name"]: (r["inserted_rows"], r["violations"]) for r in df.collect()}


def test_validated_load_inserts_only_unseen_rows_and_replays_to_nothing(spark):
    store = ParquetWarehouse(spark, scratch_dir(spark, "test-validated"))
    store.copy_from(_stored(spark))
    work = scratch_dir(spark, "test-validated-work")
    first = _report(load_job.validated_load(spark, store, _batch(spark), work))
    assert first == {"customers": (1, 0), "products": (1, 0), "orders": (1, 0), "order_items": (2, 0)}
    assert {tuple(r) for r in store.read("customers").collect()} == {(1, "Germany"), (5, "Poland")}
    again = _report(load_job.validated_load(spark, store, _batch(spark), scratch_dir(spark, "test-validated-again")))
    assert all(v == (0, 0) for v in again.values())


def test_validated_load_refuses_an_item_of_a_skipped_order(spark):
    store = ParquetWarehouse(spark, scratch_dir(spark, "test-refused"))
    store.copy_from(_stored(spark))
    got = _report(load_job.validated_load(spark, store, _batch(spark, [("1022", "A1", 1)]), scratch_dir(spark, "test-refused-work")))
    assert got["order_items"] == (0, 1) and all(v[0] == 0 for v in got.values())
    assert store.read("orders").count() == 1
