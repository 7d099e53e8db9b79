"""The multi-day load plan equals loading the days one after another, simulated in plain Python.

The extract lines are made up for the test: late lines, a re-dated invoice,
an invoice older than the watermark, and parents that are set aside one day
and valid the next.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import modeling
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.plans import load_job
from tillroll.session import scratch_dir
from tillroll.sources.warehouse import ParquetWarehouse
from tillroll.specs import TABLE_NAMES, WarehouseTables

LONG = "X" * 300
FAR = "Y" * 120

# (day, invoice, code, description, qty, sale time, price, customer, country)
LINES = [
    ("20230101", "I1", "P1", "PEN", "2", "1/1/2023 10:00", "1.00", "101", "Spain"),
    ("20230101", "I1", "PL", LONG, "1", "1/1/2023 10:00", "2.00", "101", "Spain"),
    ("20230101", "I9", "P1", "PEN", "1", "1/1/2023 11:00", "1.00", "100", "France"),
    ("20230102", "I1", "PL", "LONG ITEM", "1", "1/1/2023 10:00", "2.00", "101", "Spain"),
    ("20230102", "I2", "P1", "PEN", "1", "15/12/2022 09:00", "1.00", "101", "Spain"),
    ("20230102", "I4", "P2", "CUP", "3", "2/1/2023 09:00", "3.00", "100", "France"),
    ("20230103", "W1", "P1", "PEN", "5", "3/1/2023 08:00", "1.00", "100", "France"),
    ("20230103", "I3", "P2", "CUP", "1", "3/1/2023 10:00", "3.00", "102", FAR),
    ("20230103", "I5", "P1", "PEN", "1", "3/1/2023 12:00", "1.00", "101", "Spain"),
    ("20230104", "I3", "P1", "PEN", "2", "3/1/2023 10:00", "1.00", "102", "Italy"),
    ("20230104", "I4", "P1", "PEN", "1", "4/1/2023 10:00", "1.00", "100", "France"),
    ("20230104", "I6", "P2", "CUP", "1", "4/1/2023 11:00", "3.00", "102", "Italy"),
    ("20230105", "I7", "P1", "PEN", "0", "5/1/2023 11:00", "1.00", "101", "Spain"),
]


def _raw(spark):
    rows = [
        (inv, code, desc, q, t, p, c, ctry, f"till_{day}.csv", i + 2)
        for i, (day, inv, code, desc, q, t, p, c, ctry) in enumerate(LINES)
    ]
    cols = "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, " \
           "UnitPrice string, CustomerID string, Country string, src_file string, src_line bigint"
    return spark.createDataFrame(rows, cols)


def _stored(spark) -> WarehouseTables:
    return WarehouseTables(
        spark.createDataFrame([(100, "France")], "customer_id bigint, country string"),
        spark.createDataFrame([("P1", "PEN", Decimal("1.00"))], "stock_code string, description string, unit_price decimal(10,2)"),
        spark.createDataFrame([("W1", 100, dt.datetime(2022, 12, 31, 9, 0))], "invoice_no string, customer_id bigint, invoice_date timestamp_ntz"),
        spark.createDataFrame([("W1", "P1", 1)], "invoice_no string, stock_code string, quantity int"),
    )


def _simulate(spark, raw, stored: WarehouseTables, days):
    """Day-by-day insert-only load with quarantine, in plain Python over collected rows."""
    C = {r[0] for r in stored.customers.collect()}
    P = {r[0] for r in stored.products.collect()}
    O = {r[0] for r in stored.orders.collect()}
    I = {(r[0], r[1]) for r in stored.order_items.collect()}
    W = max(r[2] for r in stored.orders.collect())
    rows = {n: [tuple(r) for r in df.collect()] for n, df in stored.by_name().items()}
    counts = {}
    lines = clean_invoice_lines(raw)
    for day in days:
        m = modeling.model_sales(lines.where(lines.src_file == f"till_{day}.csv"))
        bc, bp, bo, bi = ([tuple(r) for r in df.collect()] for df in m)
        nc = [c for c in bc if c[0] not in C]
        ic = [c for c in nc if c[1] is None or len(c[1]) <= 100]
        np_ = [p for p in bp if p[0] not in P]
        ip = [p for p in np_ if len(p[0]) <= 50 and (p[1] is None or len(p[1]) <= 255)]
        icids, ipcodes = {c[0] for c in ic}, {p[0] for p in ip}
        no = [o for o in bo if o[2] > W]
        io = [o for o in no if o[0] not in O and (o[1] in C or o[1] in icids) and len(o[0]) <= 50]
        ioinv = {o[0] for o in io}
        ni = [i for i in bi if (i[0], i[1]) not in I]
        ii = [i for i in ni if (i[0] in O or i[0] in ioinv) and (i[1] in P or i[1] in ipcodes)]
        for name, new, ins in (("customers", nc, ic), ("products", np_, ip), ("orders", no, io), ("order_items", ni, ii)):
            counts[(day, name)] = (len(ins), len(new) - len(ins))
            rows[name] += ins
        C |= icids
        P |= ipcodes
        O |= ioinv
        I |= {(i[0], i[1]) for i in ii}
        if io:
            W = max(W, max(o[2] for o in io))
    return counts, rows


@pytest.fixture(scope="module")
def loaded(spark):
    raw = _raw(spark)
    store = ParquetWarehouse(spark, f"{scratch_dir(spark, 'test-daily')}/wh")
    store.copy_from(_stored(spark))
    work = scratch_dir(spark, "test-daily-work")
    report = load_job.load_extracts_in_order(spark, store, raw, work, f"{work}/progress")
    return raw, store, report


def test_daily_plan_matches_day_by_day_simulation(spark, loaded):
    raw, store, report = loaded
    days = sorted({d for d, *_ in LINES})
    want_counts, want_rows = _simulate(spark, raw, _stored(spark), days)
    got = {(r["batch_day"].strftime("%Y%m%d"), r["table_name"]): (r["inserted_rows"], r["quarantined_rows"]) for r in report.collect()}
    assert got == want_counts
    for name, df in store.tables().by_name().items():
        assert sorted(tuple(r) for r in df.collect()) == sorted(want_rows[name]), name


def test_cases_exercised(loaded):
    _, _, report = loaded
    got = {(r["batch_day"].strftime("%Y%m%d"), r["table_name"]): (r["inserted_rows"], r["quarantined_rows"]) for r in report.collect()}
    assert got[("20230101", "products")] == (0, 1)       # description too long
    assert got[("20230102", "products")] == (2, 0)       # PL valid the next day, P2 new
    assert got[("20230103", "customers")] == (0, 1)      # country too long
    assert got[("20230104", "orders")][1] >= 1          # re-dated invoice already inserted
    assert got[("20230105", "orders")] == (0, 0)         # only a zero-quantity line that day


def test_restart_skips_finished_days(spark):
    raw = _raw(spark)
    full = ParquetWarehouse(spark, f"{scratch_dir(spark, 'test-full')}/wh")
    full.copy_from(_stored(spark))
    w1 = scratch_dir(spark, "test-full-work")
    load_job.load_extracts_in_order(spark, full, raw, w1, f"{w1}/progress")

    part = ParquetWarehouse(spark, f"{scratch_dir(spark, 'test-part')}/wh")
    part.copy_from(_stored(spark))
    w2 = scratch_dir(spark, "test-part-work")
    early = raw.where(raw.src_file < "till_20230103.csv")
    load_job.load_extracts_in_order(spark, part, early, w2, f"{w2}/progress")
    report = load_job.load_extracts_in_order(spark, part, raw, w2, f"{w2}/progress")
    assert report.count() == 5 * len(TABLE_NAMES)
    for name in TABLE_NAMES:
        a = sorted(tuple(r) for r in full.read(name).collect())
        b = sorted(tuple(r) for r in part.read(name).collect())
        assert a == b, name


class _Stopped(Exception):
    """Raised where a load is made to stop."""


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_restart_after_a_crash_inside_a_month(spark, loaded, table):
    raw, full, report = loaded
    store = ParquetWarehouse(spark, f"{scratch_dir(spark, 'test-crash')}/wh")
    store.copy_from(_stored(spark))
    work = scratch_dir(spark, "test-crash-work")
    publish = store.publish

    def stop_before(name, *args):
        if name == table:
            raise _Stopped
        return publish(name, *args)

    store.publish = stop_before
    with pytest.raises(_Stopped):
        load_job.load_extracts_in_order(spark, store, raw, work, f"{work}/progress")
    store.publish = publish
    resumed = load_job.load_extracts_in_order(spark, store, raw, work, f"{work}/progress")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, report.collect()))
    for name in TABLE_NAMES:
        assert sorted(map(tuple, store.read(name).collect())) == sorted(map(tuple, full.read(name).collect())), name
