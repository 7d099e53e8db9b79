"""Repair, refresh, compaction and backfill of the warehouse, on landed tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import loading, modeling, quality
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.plans import load_job
from tillroll.session import scratch_dir
from tillroll.sources.tables import read_invoice_lines, read_landed_warehouse
from tillroll.sources.warehouse import ParquetWarehouse
from tillroll.specs import SPECS_BY_NAME, WarehouseTables


def _store(spark, label: str) -> tuple[ParquetWarehouse, str]:
    work = scratch_dir(spark, label)
    return ParquetWarehouse(spark, f"{work}/warehouse"), work


def _tables(spark, customers=(), products=(), orders=(), items=()) -> WarehouseTables:
    rows = (customers, products, orders, items)
    return WarehouseTables(*[spark.createDataFrame(list(r), spec.schema) for r, spec in zip(rows, SPECS_BY_NAME.values(), strict=True)])


def _counts(report) -> dict[str, tuple]:
    return {r[0]: tuple(r[1:]) for r in report.collect()}


def test_backfill_loads_skipped_orders_once(spark, sf0001):
    stored = read_landed_warehouse(spark, sf0001)
    batch = modeling.model_sales(clean_invoice_lines(read_invoice_lines(spark, sf0001)))
    work = scratch_dir(spark, "test-backfill")
    store = ParquetWarehouse(spark, f"{work}/warehouse", stored)
    load_job.quarantine_load(spark, store, batch, f"{work}/load")
    mark = loading.high_water_mark(store.read("orders")).first()
    skipped = loading.late_orders_skipped(batch, stored.orders)
    n_orders, before = skipped.count(), store.read("orders").count()
    first = _counts(load_job.backfill_late_orders(spark, store, batch, stored.orders, f"{work}/first"))
    assert n_orders and sum(first["orders"]) == n_orders and first["orders"][0]
    assert store.read("orders").count() == before + first["orders"][0]
    assert loading.high_water_mark(store.read("orders")).first() == mark
    again = _counts(load_job.backfill_late_orders(spark, store, batch, stored.orders, f"{work}/again"))
    assert again["orders"][0] == again["order_items"][0] == 0
