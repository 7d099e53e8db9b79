"""Jobs after the daily loads, and loads of separate till groups, against plain-Python counts and the jobs they follow."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tillroll.operators import line_reports
from tillroll.operators.cleaning import annotate_lines, clean_invoice_lines
from tillroll.plans import load_job
from tillroll.session import scratch_dir
from tillroll.sources.tables import read_invoice_lines, read_landed_warehouse, read_table
from tillroll.sources.warehouse import ParquetWarehouse


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def replayed(spark, request):
    """The landed warehouse after the daily loads, with the raw lines and the loads' report."""
    folder = request.getfixturevalue(request.param)
    raw, work = read_invoice_lines(spark, folder), scratch_dir(spark, "test-after-load")
    store = ParquetWarehouse(spark, f"{work}/warehouse", read_landed_warehouse(spark, folder))
    report = load_job.load_extracts_in_order(spark, store, raw, work, f"{work}/progress")
    return raw, store, report.collect()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_till_group_loads_as_if_alone(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw, stored = read_table(spark, folder, "till_lines"), read_landed_warehouse(spark, folder)
    work = scratch_dir(spark, "test-till-groups")
    together = {r.till_group: r for r in load_job.load_by_till_group(spark, stored, raw, work).collect()}
    assert set(together) == {r[0].rpartition("_")[0] for r in raw.select("src_file").distinct().collect()}
    for group in sorted(together)[:2]:
        alone, work_alone = raw.where(raw.src_file.startswith(f"{group}_")), scratch_dir(spark, "test-one-group")
        store = ParquetWarehouse(spark, f"{work_alone}/warehouse", stored)
        days = load_job.load_extracts_in_order(spark, store, alone, work_alone, f"{work_alone}/progress").collect()
        got = together[group]
        assert (got.inserted_rows, got.quarantined_rows) == (sum(d.inserted_rows for d in days), sum(d.quarantined_rows for d in days))
        assert got.quarantine_rate == pytest.approx(got.quarantined_rows / (got.inserted_rows + got.quarantined_rows))
        late = line_reports.late_arrivals_by_file(clean_invoice_lines(alone)).collect()
        assert (got.lines, got.late_lines) == (sum(r.lines for r in late), sum(r.late_lines for r in late))
        aside = spark.read.parquet(f"{work}/quarantine").where(f"till_group = '{group}'")
        assert Counter((r.batch_day, r.table_name) for r in aside.collect()) == Counter({(d.batch_day, d.table_name): d.quarantined_rows for d in days if d.quarantined_rows})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_returns_take_earlier_purchases_unit_by_unit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    annotated, stored = annotate_lines(read_invoice_lines(spark, folder)), read_landed_warehouse(spark, folder)
    got = line_reports.match_returns_to_purchases(annotated, stored).collect()
    bought, returned = defaultdict(list), defaultdict(Counter)
    for r in annotated.where("StockCode IS NOT NULL").collect():
        key = r._customer_id, r.StockCode
        if r.reason is None:
            bought[key].append((r._invoice_date, r._quantity))
        elif r.reason == "cancelled_or_no_invoice" and (r.InvoiceNo or "").startswith("C") and (r._quantity or 0) < 0 and (r._unit_price or 0) > 0:
            returned[key][r._invoice_date] -= r._quantity
    for r in stored.orders.join(stored.order_items, "invoice_no").collect():
        if None not in (r.customer_id, r.stock_code, r.invoice_date, r.quantity) and r.quantity > 0:
            bought[r.customer_id, r.stock_code].append((r.invoice_date, r.quantity))
    want = set()
    for key, times in returned.items():
        taken = 0
        for at in sorted(times):
            matched = min(times[at], sum(n for t, n in bought[key] if t <= at) - taken)
            taken += matched
            want.add((*key, at, times[at], matched))
    assert len(got) == len(want) and set(map(tuple, got)) == want
