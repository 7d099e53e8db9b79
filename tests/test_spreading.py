"""How work is cut: values are parsed once, and shuffle tasks are bounded by rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions import file_day_text
from tillroll.operators import loading, quality, spreading
from tillroll.operators.cleaning import annotate_lines
from tillroll.operators.modeling import model_by_parts, sale_heads
from tillroll.plans import load_job
from tillroll.specs import ORDERS, WAREHOUSE_SPECS, WarehouseTables


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _dealt(df) -> set[int]:
    """The numbers of tasks that a plan fixes for its shuffles."""
    return {int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", _optimized(df))}


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)


@pytest.fixture(scope="module")
def items(spark):
    return spark.range(40).selectExpr("concat('A', id % 8) AS invoice_no", "concat('P', id) AS stock_code", "1 AS quantity")


def test_filters_on_the_reason_do_not_parse_lines_again(spark):
    names = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    raw = spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
    kept = annotate_lines(raw.repartition(2)).where(F.col("StockCode").isNotNull() & F.col("reason").isNull()).select("_quantity")
    assert "try_cast" not in "".join(line for line in _optimized(kept).splitlines() if "Filter" in line)


def test_day_in_the_name_of_an_extract_file(spark):
    names = ["pos00_20220701.csv", "20240229.csv", "a_20230229.csv", "a_00000101.csv", "a_2022011T.csv", "a_2022011 .csv", "0220701.csv", "a_20220701.txt", None]
    found = spark.createDataFrame([(n,) for n in names], "f string").select(file_day_text("f"))
    assert [r[0] for r in found.collect()] == ["20220701", "20240229"] + [None] * 7


@pytest.mark.parametrize("batches", [["0"], ["0", "1"]])
def test_order_lines_are_planned_in_tasks_of_bounded_size(spark, items, small_tasks, batches):
    empty = WarehouseTables(*[spark.createDataFrame([], spec.schema) for spec in WAREHOUSE_SPECS])
    batch = load_job.with_batch(empty._replace(order_items=items))
    plan = loading.plan_load(spark, batch, empty, batches)
    assert _dealt(plan.order_items) == {4}
    assert {tuple(r.rules) for r in plan.order_items.collect()} == {(loading.ITEM_ORDER_MISSING, loading.ITEM_PRODUCT_MISSING)}
    plan.release()


def test_order_lines_of_one_batch_are_planned_without_sorting_them_by_invoice(spark, items):
    empty = WarehouseTables(*[spark.createDataFrame([], spec.schema) for spec in WAREHOUSE_SPECS])
    orders = spark.createDataFrame([("A1", None, None), ("A2", None, None)], ORDERS.schema)
    products = items.selectExpr("stock_code", "'tin' AS description", "CAST(1 AS decimal(10,2)) AS unit_price")
    stored = empty._replace(orders=orders, products=products, order_items=items.where("stock_code = 'P1'"))
    written = lambda name, df: df if name == "order_items" else spark.createDataFrame(df.collect(), df.schema)
    plan = loading.plan_load(spark, load_job.with_batch(empty._replace(order_items=items)), stored, ["0"], materialize=written)
    assert "Sort [invoice_no" not in plan.order_items._jdf.queryExecution().executedPlan().toString()
    assert {(r.inserted, tuple(r.rules)): r["count"] for r in plan.order_items.groupBy("inserted", "rules").count().collect()} == {
        (True, ()): 9,
        (False, (loading.ITEM_ORDER_MISSING,)): 30,
    }
    plan.release()


def test_heads_of_sales_are_grouped_in_tasks_of_bounded_size(spark):
    names = "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id bigint, country string, src_file string, src_line bigint"
    lines = spark.createDataFrame([], names)
    tables = model_by_parts(lines, sale_heads(lines).repartition(1), 7)
    assert _dealt(tables.customers) == _dealt(tables.orders) == {7}


def test_rows_are_staged_in_tasks_of_bounded_size(items, small_tasks):
    assert _dealt(load_job._by_group(items.withColumn("batch", F.lit("20240101")), True, 25, "stock_code")) == {3}


def test_rows_are_joined_once_with_new_and_stored_parents(spark, items):
    events = items.selectExpr("'2' AS batch", "stock_code")
    new = spark.createDataFrame([("P1", "1", True), ("P2", "3", True), ("P3", "1", False)], "stock_code string, batch string, inserted boolean")
    stored = spark.createDataFrame([("P2",), ("P4",), (None,)], "stock_code string")
    found = loading._with_parent(events, new, stored, "stock_code", "p", True, [])
    assert _optimized(found).count("Join LeftOuter") == 1
    assert {r.stock_code for r in found.where(loading._available("p")).collect()} == {"P1", "P2", "P4"}
