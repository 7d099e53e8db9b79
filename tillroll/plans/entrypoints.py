"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of landed Parquet tables: ``invoice_lines`` (the
raw extract lines) and ``wh_customers``, ``wh_products``, ``wh_orders``,
``wh_order_items`` (the warehouse as earlier loads left it). Jobs that write
put their output in a fresh folder under the session's checkpoint directory
and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    baskets,
    cleaning,
    customer_models,
    estimates,
    line_reports,
    loading,
    modeling,
    profiling,
    quality,
    reports,
)
from tillroll.plans import after_load, load_job, transform_job, upkeep_job
from tillroll.session import scratch_dir
from tillroll.sources.tables import (
    INVOICE_LINES,
    read_invoice_lines,
    read_landed_warehouse,
    read_table,
    read_table_stream,
)
from tillroll.streaming import jobs as stream_jobs
from tillroll.sources.jdbc_warehouse import DERBY_DRIVER, JdbcWarehouse, embedded_derby_url
from tillroll.sources.warehouse import ParquetWarehouse
from tillroll.specs import TABLE_NAMES, WarehouseTables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_invoice_lines(read_invoice_lines(spark, tables_dir))


def _model_once(spark: SparkSession, tables_dir: str) -> WarehouseTables:
    """The modelled batch, written once: for jobs that use several tables or read them many times."""
    return load_job.model_lines_once(_lines(spark, tables_dir))


def _wh(spark: SparkSession, tables_dir: str) -> WarehouseTables:
    return read_landed_warehouse(spark, tables_dir)


# --- cleaning and modelling -------------------------------------------------


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale lines that survive cleaning; repeated raw lines stay."""
    return _lines(spark, tables_dir)


def rejected_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejected lines to a fresh quarantine folder and returns their identities."""
    out = scratch_dir(spark, "rejected-lines")
    cleaning.write_rejected_lines(read_invoice_lines(spark, tables_dir), out)
    return spark.read.parquet(out).select("src_file", "src_line", "reason")


def build_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: latest non-null country per customer."""
    return modeling.build_customers(_lines(spark, tables_dir))


def build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: latest non-null description and latest price per stock code."""
    return modeling.build_products(_lines(spark, tables_dir))


def build_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers: first line's customer and earliest time per invoice."""
    return modeling.build_orders(_lines(spark, tables_dir))


def build_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines: units per invoice and stock code, repeated lines added."""
    return modeling.build_order_items(_lines(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven key and reference rules on the modelled tables; raises on the first failing one."""
    return quality.run_quality_gate(spark, _model_once(spark, tables_dir))


def profile_modelled_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each modelled table."""
    return profiling.profile_modelled_tables(_model_once(spark, tables_dir))


def preview_modelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest keys of each modelled table."""
    return profiling.preview_modelled_rows(_model_once(spark, tables_dir))


def raw_extract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw column, ranked, with the extract's row count."""
    # One aggregation pass combines on the map side; spreading the scan first would only add a shuffle.
    return profiling.raw_extract_profile(read_table(spark, tables_dir, INVOICE_LINES))


def raw_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines: model the tables, then revenue of the 20 largest countries."""
    return reports.revenue_by_country(_model_once(spark, tables_dir))


# --- reports on the stored warehouse -----------------------------------------


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each stored warehouse table."""
    return reports.table_row_counts(_wh(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with most units sold."""
    wh = _wh(spark, tables_dir)
    return reports.top_products_by_quantity(wh.order_items, wh.products)


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer country at catalogue prices, the 20 largest."""
    return reports.revenue_by_country(_wh(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with most revenue at catalogue prices."""
    return reports.top_customers_by_revenue(_wh(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month of the order date."""
    return reports.monthly_revenue(_wh(spark, tables_dir))


def monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers per calendar month."""
    return reports.monthly_order_count(_wh(spark, tables_dir).orders)


def monthly_average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and count of invoice revenue per month."""
    return reports.monthly_average_order_value(_wh(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products by revenue per country, dense ranks 1 to 3."""
    return reports.top_products_per_country(_wh(spark, tables_dir))


def top_customers_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with most distinct invoices."""
    wh = _wh(spark, tables_dir)
    return reports.top_customers_by_orders(wh.orders, wh.customers)


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and customer country."""
    return reports.monthly_revenue_by_country(_wh(spark, tables_dir))


def customer_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order, invoices and revenue."""
    return reports.customer_revenue_summary(_wh(spark, tables_dir))


def invoice_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: line count, units and revenue."""
    wh = _wh(spark, tables_dir)
    return reports.invoice_revenue(wh.order_items, wh.products)


def product_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and invoices per product and month."""
    wh = _wh(spark, tables_dir)
    return reports.product_monthly_units(wh.orders, wh.order_items)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers of each first-order-month cohort by months since."""
    return reports.customer_cohort_retention(_wh(spark, tables_dir).orders)


# --- audits --------------------------------------------------------------------


def null_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers with a null key."""
    return quality.null_customer_id(_wh(spark, tables_dir).customers)


def null_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products with a null code."""
    return quality.null_stock_code(_wh(spark, tables_dir).products)


def null_invoice_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order headers with a null invoice number."""
    return quality.null_invoice_no(_wh(spark, tables_dir).orders)


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids stored more than once."""
    return quality.duplicate_customers(_wh(spark, tables_dir).customers)


def duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes stored more than once."""
    return quality.duplicate_products(_wh(spark, tables_dir).products)


def duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers stored more than once in the headers."""
    return quality.duplicate_orders(_wh(spark, tables_dir).orders)


def duplicate_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Invoice, code) pairs stored more than once."""
    return quality.duplicate_order_items(_wh(spark, tables_dir).order_items)


def orphan_orders_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers whose non-null customer is not stored."""
    wh = _wh(spark, tables_dir)
    return quality.orphan_orders_customers(wh.orders, wh.customers)


def orphan_items_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose invoice has no header."""
    wh = _wh(spark, tables_dir)
    return quality.orphan_items_orders(wh.order_items, wh.orders)


def orphan_items_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose code is not a stored product."""
    wh = _wh(spark, tables_dir)
    return quality.orphan_items_products(wh.order_items, wh.products)


def non_positive_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with a quantity of zero or less."""
    return quality.non_positive_qty(_wh(spark, tables_dir).order_items)


def non_positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a catalogue price of zero or less."""
    return quality.non_positive_price(_wh(spark, tables_dir).products)


def warehouse_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve audits as one report; never raises."""
    return quality.warehouse_audit_report(_wh(spark, tables_dir))


# --- reports from the extract lines ------------------------------------------


def catalog_vs_line_price_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, sales at till-line prices versus latest catalogue prices."""
    return line_reports.catalog_vs_line_price_revenue(_lines(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines sold before the file's arrival day and the worst lag."""
    return line_reports.late_arrivals_by_file(_lines(spark, tables_dir))


def stale_customer_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers whose country differs from the latest extract country."""
    return line_reports.stale_customer_countries(_wh(spark, tables_dir).customers, _lines(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's periods of unbroken sales at one price."""
    return line_reports.price_change_history(_lines(spark, tables_dir))


def product_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per product."""
    return line_reports.product_returns(cleaning.annotate_lines(read_invoice_lines(spark, tables_dir)))


def match_returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units that the customer's earlier purchases explain."""
    return line_reports.match_returns_to_purchases(cleaning.annotate_lines(read_invoice_lines(spark, tables_dir)), _wh(spark, tables_dir))


# --- incremental loading -------------------------------------------------------


def _fresh_warehouse(spark: SparkSession, tables_dir: str, label: str) -> tuple[ParquetWarehouse, str]:
    """A new warehouse under the checkpoint root that stands on the landed tables, which stay where they are."""
    work = scratch_dir(spark, label)
    return ParquetWarehouse(spark, f"{work}/warehouse", _wh(spark, tables_dir)), work


def _copied_warehouse(spark: SparkSession, tables_dir: str, label: str) -> tuple[ParquetWarehouse, str]:
    """A new warehouse with its own copy of the landed tables, for jobs that rewrite or create tables."""
    work = scratch_dir(spark, label)
    store = ParquetWarehouse(spark, f"{work}/warehouse")
    store.copy_from(_wh(spark, tables_dir))
    return store, work


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored order time (1900-01-01 when there is none)."""
    return loading.high_water_mark(_wh(spark, tables_dir).orders)


def new_customers_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch customers the warehouse does not hold."""
    return loading.new_customers_delta(build_customers(spark, tables_dir), _wh(spark, tables_dir).customers)


def new_products_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch products whose code the warehouse does not hold."""
    return loading.new_products_delta(build_products(spark, tables_dir), _wh(spark, tables_dir).products)


def new_orders_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch headers dated strictly after the watermark."""
    return loading.new_orders_delta(build_orders(spark, tables_dir), _wh(spark, tables_dir).orders)


def new_order_items_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch lines whose (invoice, code) pair the warehouse does not hold."""
    return loading.new_order_items_delta(build_order_items(spark, tables_dir), _wh(spark, tables_dir).order_items)


def late_orders_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseen batch headers at or before the watermark, with their stranded lines."""
    return loading.late_orders_skipped(_model_once(spark, tables_dir), _wh(spark, tables_dir).orders)


def load_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new row and the key, reference or length rule it breaks."""
    batch, store = load_job.with_batch(_model_once(spark, tables_dir)), _wh(spark, tables_dir)
    write = load_job.plan_writer(scratch_dir(spark, "load-violations"))
    plan = loading.plan_load(spark, batch, store, [load_job.SINGLE_BATCH], cascade=False, materialize=write)
    plan.release()
    return loading.plan_violations(plan).drop(loading.BATCH)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing load of the modelled batch into a copy of the warehouse."""
    store, work = _fresh_warehouse(spark, tables_dir, "warehouse-load")
    return load_job.validated_load(spark, store, _model_once(spark, tables_dir), work)


def warehouse_load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into a copy of the warehouse: valid new rows appended, the rest set aside."""
    store, work = _fresh_warehouse(spark, tables_dir, "quarantine-load")
    return load_job.quarantine_load(spark, store, _model_once(spark, tables_dir), work)


def revenue_by_country_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by country on the warehouse after the quarantining load."""
    store, work = _fresh_warehouse(spark, tables_dir, "quarantine-load")
    load_job.quarantine_load(spark, store, _model_once(spark, tables_dir), work)
    return reports.revenue_by_country(store.tables())


def replay_load_is_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantining load run twice on a copy; the second run adds nothing."""
    store, work = _fresh_warehouse(spark, tables_dir, "replay-load")
    batch = _model_once(spark, tables_dir)
    first = {r["table_name"]: r["inserted_rows"] for r in load_job.quarantine_load(spark, store, batch, work).collect()}
    second = {r["table_name"]: r["inserted_rows"] for r in load_job.quarantine_load(spark, store, batch, work).collect()}
    rows = [(n, first[n], second[n]) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, first_inserted bigint, second_inserted bigint")


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after customers and products, then run again from the start."""
    store, work = _fresh_warehouse(spark, tables_dir, "resumed-load")
    batch = _model_once(spark, tables_dir)
    load_job.quarantine_load(spark, store, batch, work, tables=("customers", "products"))
    load_job.quarantine_load(spark, store, batch, work)
    return reports.table_row_counts(store.tables())


def load_extracts_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily loads: each arrival day's lines modelled and loaded in turn into a copy."""
    store, work = _fresh_warehouse(spark, tables_dir, "daily-load")
    raw = read_invoice_lines(spark, tables_dir)
    return load_job.load_extracts_in_order(spark, store, raw, work, f"{work}/progress")


def backfill_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the quarantining load: the orders its watermark skipped, with their lines."""
    store, work = _fresh_warehouse(spark, tables_dir, "backfill")
    batch = _model_once(spark, tables_dir)
    load_job.quarantine_load(spark, store, batch, f"{work}/load")
    return load_job.backfill_late_orders(spark, store, batch, _wh(spark, tables_dir).orders, f"{work}/backfill")


def _after_daily_loads(spark: SparkSession, tables_dir: str) -> tuple[ParquetWarehouse, str]:
    """The warehouse that the daily loads of all extracts leave."""
    store, work = _fresh_warehouse(spark, tables_dir, "daily-load")
    load_job.load_extracts_in_order(spark, store, read_invoice_lines(spark, tables_dir), work, f"{work}/progress")
    return store, work


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the daily loads set aside, by arrival day, table and rule."""
    return load_job.quarantine_summary(spark, _after_daily_loads(spark, tables_dir)[0])


def retry_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the daily loads: the rows set aside that fit by now are loaded."""
    store, work = _after_daily_loads(spark, tables_dir)
    return after_load.retry_quarantined_rows(spark, store, load_job.read_quarantine(spark, store), f"{work}/retry")


def reconcile_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the daily loads: what the warehouse lacks of the extracts."""
    store, _ = _after_daily_loads(spark, tables_dir)
    return after_load.reconcile_warehouse(store.tables(), _model_once(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as reported after each month of daily loads, and its changes."""
    store, _ = _after_daily_loads(spark, tables_dir)
    return after_load.revenue_restatements(store, load_job.arrival_days(read_invoice_lines(spark, tables_dir)))


def load_extracts_by_till_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily loads of each till group on its own, with late-line and quarantine rates."""
    lines = read_table(spark, tables_dir, "till_lines")
    return load_job.load_by_till_group(spark, _wh(spark, tables_dir), lines, scratch_dir(spark, "till-groups"))


# --- upkeep --------------------------------------------------------------------


def compact_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily loads' many segments rewritten into fewer, larger files."""
    store, work = _copied_warehouse(spark, tables_dir, "compaction")
    load_job.load_extracts_in_order(spark, store, read_invoice_lines(spark, tables_dir), work, f"{work}/progress")
    return upkeep_job.compact_warehouse(spark, store)


def correct_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the daily loads: units stored twice because a file was delivered twice, taken back out."""
    store, work = _after_daily_loads(spark, tables_dir)
    return upkeep_job.correct_redelivered_files(spark, store, read_invoice_lines(spark, tables_dir), f"{work}/correction")


def merge_split_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the quarantining load: products stored under several spellings of one code, merged."""
    store, work = _copied_warehouse(spark, tables_dir, "merge-products")
    load_job.quarantine_load(spark, store, _model_once(spark, tables_dir), f"{work}/load")
    return upkeep_job.merge_split_products(store, f"{work}/merge")


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows that keep all keys, references and lengths, in a new warehouse; the rest set aside."""
    work = scratch_dir(spark, "repair")
    return upkeep_job.repair_warehouse(spark, _wh(spark, tables_dir), ParquetWarehouse(spark, f"{work}/warehouse"), work)


def refresh_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers and products brought up to date with the extracts, in a new warehouse."""
    work, batch = scratch_dir(spark, "refresh"), _model_once(spark, tables_dir)
    store = ParquetWarehouse(spark, f"{work}/warehouse")
    return upkeep_job.refresh_dimensions(spark, _wh(spark, tables_dir), batch.customers, batch.products, store, work)


def ensure_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run table creation on a warehouse already holding the landed tables."""
    store, _ = _copied_warehouse(spark, tables_dir, "ensure-tables")
    created = store.ensure_tables()
    counts = {r["table_name"]: r["row_count"] for r in reports.table_row_counts(store.tables()).collect()}
    rows = [(n, created[n], counts[n]) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


# --- staging -------------------------------------------------------------------


def stage_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform job: clean, model, gate, then write the four staged tables."""
    staging = f"{scratch_dir(spark, 'staged')}/processed"
    return transform_job.stage_warehouse_tables(spark, read_invoice_lines(spark, tables_dir), staging)


def staged_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the modelled tables as staged CSV, read them back typed, count differences."""
    staging = f"{scratch_dir(spark, 'staged-csv')}/processed"
    return transform_job.staged_round_trip(spark, _model_once(spark, tables_dir), staging)


def warehouse_load_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated load into an embedded in-memory Derby database private to this process."""
    work = scratch_dir(spark, "database-load")
    name = work.rsplit("/", 1)[-1].replace("-", "_")
    store = JdbcWarehouse(spark, embedded_derby_url(name), work, driver=DERBY_DRIVER)
    store.copy_from(_wh(spark, tables_dir))
    return load_job.validated_load(spark, store, _model_once(spark, tables_dir), work)


# --- streaming ---------------------------------------------------------------------


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "invoice_lines")


def stream_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines appended once each as the extract streams in."""
    work = scratch_dir(spark, "stream-clean-lines")
    stream_jobs.stream_clean_lines(_line_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return stream_jobs.read_clean_lines(spark, f"{work}/out")


def stream_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running units per (invoice, code) maintained from the stream."""
    work = scratch_dir(spark, "stream-order-items")
    stream_jobs.stream_order_items(_line_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return stream_jobs.read_order_items(spark, f"{work}/out")


def stream_products_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest description and price per code maintained from the stream."""
    work = scratch_dir(spark, "stream-products")
    stream_jobs.stream_products_latest(_line_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return stream_jobs.read_products_latest(spark, f"{work}/out")


def stream_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per invoice maintained from the stream."""
    work = scratch_dir(spark, "stream-order-headers")
    stream_jobs.stream_order_headers(_line_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return stream_jobs.read_order_headers(spark, f"{work}/out")


def stream_monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per month of their earliest line, maintained from the stream."""
    work = scratch_dir(spark, "stream-monthly-orders")
    stream_jobs.stream_monthly_order_count(_line_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return stream_jobs.read_monthly_order_count(spark, f"{work}/out")


def stream_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival day loaded into a copy of the warehouse as it lands."""
    store, work = _fresh_warehouse(spark, tables_dir, "stream-load")
    stream_jobs.stream_warehouse_load(_line_stream(spark, tables_dir), store, work)
    stream_jobs.close_open_day(spark, store, work)
    return stream_jobs.read_load_report(spark, work)


# --- estimates, baskets and models ----------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return estimates.approx_distinct_customers_by_month(_wh(spark, tables_dir).orders)


def approx_distinct_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products bought per customer country."""
    return estimates.approx_distinct_products_by_country(_wh(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of invoice revenue per month."""
    return estimates.approx_order_value_quantiles(_wh(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes holding at least one percent of all units, with their units."""
    return estimates.approx_heavy_products(_wh(spark, tables_dir).order_items)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product sets on at least two percent of baskets."""
    return baskets.frequent_itemsets(_wh(spark, tables_dir).order_items)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules from the frequent sets with support, confidence and lift."""
    return baskets.association_rules(_wh(spark, tables_dir).order_items)


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 product pairs on most baskets."""
    return baskets.product_pair_counts(_wh(spark, tables_dir).order_items)


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores per customer, and a segment."""
    return customer_models.customer_rfm_segments(_wh(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's units per product from its whole monthly history."""
    wh = _wh(spark, tables_dir)
    return customer_models.product_demand_forecast(wh.orders, wh.order_items)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products per customer from implicit-feedback ALS."""
    wh = _wh(spark, tables_dir)
    return customer_models.product_recommendations(wh.orders, wh.order_items)


def repeat_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of a model of ordering again within 90 days."""
    return customer_models.repeat_purchase_model(spark, _wh(spark, tables_dir))


# Reference SQL (DuckDB dialect): a warehouse already holding the landed
# tables keeps them, and no table is created.
ENSURE_WAREHOUSE_TABLES_SQL = """
SELECT 'customers' AS table_name, false AS created, COUNT(*) AS row_count FROM wh_customers
UNION ALL SELECT 'products', false, COUNT(*) FROM wh_products
UNION ALL SELECT 'orders', false, COUNT(*) FROM wh_orders
UNION ALL SELECT 'order_items', false, COUNT(*) FROM wh_order_items
"""
