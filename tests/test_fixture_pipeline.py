"""A small dirty extract, built here, through cleaning, modelling, the gate and the reports.

The rows are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import cleaning, modeling, profiling, quality
from tillroll.specs import WarehouseTables

HEADER = [" InvoiceNo ", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
ROWS = [
    ("1001", "A1", "  RED MUG ", "2", "01/12/2010 08:26", "2.50", "1", "France"),
    ("1001", "A1", "RED MUG", "3", "01/12/2010 08:26", "2.50", "1", "France"),
    ("1001", "B2", '7" CAFÉ TRAY, OAK', "1", "01/12/2010 08:25", "10.00", "1.0", "France"),
    ("1002", "A1", "RED MUG V2", "4", "15/12/2010 10:00", "2.75", "2", "Spain"),
    ("1002", "C3", " CANDLE ", "10", "15/12/2010 10:01", "1.015", "3", "Spain"),
    ("1002", "F6", "SPOON", "2", "15/12/2010 10:00", "6.00", "2", "Spain"),
    ("1002", "G7", "PEG", "1", "15/12/2010 10:00", "0.50", "2", "Spain"),
    ("1003", "A1", "", "1", "05/01/2011 09:00", "3.00", "1", "Germany"),
    ("1004", "D4", "BOWL XL", "2", "05/01/2011 09:00", "6.00", "2", ""),
    ("1004", "D4", "BOWL", "1", "05/01/2011 09:00", "5.00", "2", ""),
    ("1005", "", "NO CODE", "1", "06/01/2011 12:00", "1.00", "4", "Italy"),
    ("C1006", "A1", "RED MUG", "1", "07/01/2011 09:00", "9.99", "1", "Norway"),
    ("1007", "A1", "RED MUG", "1", "07/01/2011 09:00", "9.99", "", "France"),
    ("1008", "A1", "RED MUG", "1", "31/02/2011 09:00", "9.99", "1", "France"),
    ("1009", "A1", "RED MUG", "-2", "08/01/2011 09:00", "9.99", "1", "France"),
    ("1010", "A1", "RED MUG", "0", "08/01/2011 09:00", "9.99", "1", "France"),
    ("1011", "E5", "PADS", "1", "08/01/2011 09:00", "0.005", "1", "France"),
    ("1012", "E5", "PADS", "1", "08/01/2011 09:00", "free", "1", "France"),
    ("1013", "E5", "PADS", "1", "08/01/2011 09:00", "NaN", "1", "France"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r + ("till_20110110.csv", i + 2) for i, r in enumerate(ROWS)]
    schema = ", ".join(f"`{c}` string" for c in HEADER) + ", src_file string, src_line bigint"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def model(raw):
    return modeling.model_sales(cleaning.clean_invoice_lines(raw))


def test_cleaning_keeps_eleven_lines_and_rejects_the_rest_with_reasons(raw):
    assert cleaning.clean_invoice_lines(raw).count() == 11
    reasons = {r["src_line"]: r["reason"] for r in cleaning.rejected_invoice_lines(raw).collect()}
    assert reasons == {
        13: "cancelled_or_no_invoice",
        14: "missing_customer",
        15: "bad_date",
        16: "bad_quantity_or_price",
        17: "bad_quantity_or_price",
        18: "bad_quantity_or_price",
        19: "bad_quantity_or_price",
        20: "bad_quantity_or_price",
    }


def test_missing_required_column_fails_naming_it(raw):
    with pytest.raises(cleaning.MissingColumnsError, match="CustomerID"):
        cleaning.clean_invoice_lines(raw.drop("CustomerID"))


def test_dimensions(model):
    assert sorted(tuple(r) for r in model.customers.collect()) == [
        (1, "Germany"), (2, "Spain"), (3, "Spain"), (4, "Italy")
    ]
    assert sorted(tuple(r) for r in model.products.collect()) == [
        ("A1", "RED MUG V2", Decimal("3.00")),
        ("B2", '7" CAFÉ TRAY, OAK', Decimal("10.00")),
        ("C3", "CANDLE", Decimal("1.01")),
        ("D4", "BOWL", Decimal("5.00")),
        ("F6", "SPOON", Decimal("6.00")),
        ("G7", "PEG", Decimal("0.50")),
    ]


def test_facts(model):
    assert sorted(tuple(r) for r in model.orders.collect()) == [
        ("1001", 1, dt.datetime(2010, 12, 1, 8, 25)),
        ("1002", 2, dt.datetime(2010, 12, 15, 10, 0)),
        ("1003", 1, dt.datetime(2011, 1, 5, 9, 0)),
        ("1004", 2, dt.datetime(2011, 1, 5, 9, 0)),
        ("1005", 4, dt.datetime(2011, 1, 6, 12, 0)),
    ]
    assert sorted(tuple(r) for r in model.order_items.collect()) == [
        ("1001", "A1", 5), ("1001", "B2", 1), ("1002", "A1", 4), ("1002", "C3", 10),
        ("1002", "F6", 2), ("1002", "G7", 1), ("1003", "A1", 1), ("1004", "D4", 3),
    ]


def test_gate_passes_and_profiles(spark, model):
    report = quality.run_quality_gate(spark, model)
    assert [r["violations"] for r in report.collect()] == [0] * 11
    shapes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in profiling.profile_modelled_tables(model).collect()}
    assert shapes == {"customers": (4, 2), "products": (6, 3), "orders": (5, 3), "order_items": (8, 3)}


def test_audits_on_a_broken_warehouse(spark):
    wh = WarehouseTables(
        spark.createDataFrame([(1, "A"), (1, "B"), (None, "C")], "customer_id bigint, country string"),
        spark.createDataFrame(
            [("A1", "x", Decimal("2.00")), ("A1", "y", Decimal("0.00")), (None, "z", Decimal("-1.00")), ("B2", "w", None)],
            "stock_code string, description string, unit_price decimal(10,2)",
        ),
        spark.createDataFrame(
            [("1001", 1, None), ("1001", 1, None), ("1002", 9, None), ("1003", None, None), (None, 1, None)],
            "invoice_no string, customer_id bigint, invoice_date timestamp_ntz",
        ),
        spark.createDataFrame(
            [("1001", "A1", 1), ("1001", "A1", 0), ("1999", "B2", -1), ("1002", "Z9", None), (None, "B2", 1)],
            "invoice_no string, stock_code string, quantity int",
        ),
    )
    got = {r["check"]: r["violations"] for r in quality.warehouse_audit_report(wh).collect()}
    assert got == {
        "null_customer_id": 1, "null_stock_code": 1, "null_invoice_no": 1,
        "duplicate_customers": 1, "duplicate_products": 1, "duplicate_orders": 1, "duplicate_order_items": 1,
        "orphan_orders_customers": 1, "orphan_items_orders": 2, "orphan_items_products": 1,
        "non_positive_qty": 2, "non_positive_price": 2,
    }
    with pytest.raises(quality.QualityGateError, match="customers_key_not_null"):
        quality.run_quality_gate(spark, wh)
