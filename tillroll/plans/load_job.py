"""The load job: stage a plan, then publish it batch by batch into the warehouse.

Planning reads the warehouse it is about to change, so the plan is written
to a staging area first (which also cuts its lineage); publishing then only
renames fully written folders into new table segments, parents before
children. Every batch is planned on its own, in order; consecutive daily
batches of one calendar month are published together as one commit group,
which keeps files and renames few. After each group a progress marker
records the counts of its batches; a restarted load skips recorded batches
and plans the rest against the warehouse as it then stands, so it neither
repeats nor skips rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import file_day_text, till_group
from tillroll.operators import loading
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.operators.loading import BATCH
from tillroll.operators.modeling import model_by_parts, sale_heads
from tillroll.operators.spreading import ROWS_PER_TASK, parts_for, parts_for_rows
from tillroll.sources import files
from tillroll.session import scratch_dir
from tillroll.sources.staged_csv import read_staged_tables
from tillroll.sources.warehouse import ParquetWarehouse
from tillroll.specs import SPECS_BY_NAME, TABLE_NAMES, WarehouseTables

log = logging.getLogger(__name__)

SINGLE_BATCH = "0"
QUARANTINE = "quarantine"
REPORT_SCHEMA = f"{BATCH} string, table_name string, inserted_rows bigint, quarantined_rows bigint"


def with_batch(tables: WarehouseTables, batch_id: str = SINGLE_BATCH) -> WarehouseTables:
    """Tag every row of a single modelled batch with one batch id."""
    return WarehouseTables(*[df.withColumn(BATCH, F.lit(batch_id)) for df in tables])


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table: computed once, lineage cut.

    The folder is on the shared scratch area, so the result survives the loss
    of any executor; later jobs read only the columns they use.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Lines that one task groups while modelling.
LINES_PER_TASK = ROWS_PER_TASK


def model_lines_once(lines: DataFrame, by=(), folder: str | None = None) -> WarehouseTables:
    """Model clean lines into the four tables, reading and cleaning the extract only once.

    The clean lines are written first, so that each table reads only its own
    columns of them; the tables are written too, to ``folder`` or else to a new
    one in the shared scratch area, which cuts the lineage for the many jobs that
    read them afterwards. Nothing is cached, so the extract may be far larger
    than the cluster's memory.
    """
    spark = lines.sparkSession
    folder = folder or scratch_dir(spark, "modelled")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        # Given its schema, the result can be read even if it has no row.
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    lines = written("lines", lines)
    heads = written("heads", sale_heads(lines, by))
    tables = model_by_parts(lines, heads, parts_for(lines, per_task=LINES_PER_TASK), by).by_name()
    modelled = WarehouseTables(*[written(name, df) for name, df in tables.items()])
    for name in ("lines", "heads"):
        files.delete_own(spark, f"{folder}/{name}")
    return modelled


def plan_writer(folder: str):
    def write(name: str, df: DataFrame) -> DataFrame:
        return write_and_read(df, f"{folder}/plan/{name}")

    return write


GROUP = "commit_group"
PLAN_SUFFIX = ".plan"


def commit_group(batch_id: str) -> str:
    """Batches published together: the calendar month of a ``yyyyMMdd`` day, otherwise the batch itself."""
    return batch_id[:6] if len(batch_id) == 8 and batch_id.isdigit() else batch_id


def _group_column():
    b = F.col(BATCH)
    return F.when((F.length(b) == 8) & b.rlike("^[0-9]+$"), F.substring(b, 1, 6)).otherwise(b)


def _by_group(df: DataFrame, many_batches: bool, rows: int, *key: str) -> DataFrame:
    """Spread ``rows`` rows for a write partitioned by commit group.

    With many batches, range partitioning on (batch, key) keeps each group in
    few files while a large group still spreads over many tasks. The write sorts
    the rows of a task, so their number is bounded.
    """
    df = df.repartitionByRange(parts_for_rows(rows), BATCH, *key) if many_batches else df
    return df.withColumn(GROUP, _group_column())


def _stage(plan: loading.LoadPlan, stage_dir: str, many_batches: bool, counts: dict[tuple[str, str], list[int]]) -> None:
    """Write inserted rows per table and set-aside rows, partitioned by commit group."""
    for name, df in plan.by_name().items():
        rows = df.where(F.col("inserted")).select(BATCH, *SPECS_BY_NAME[name].columns)
        inserted = sum(n for (_, table), (n, _) in counts.items() if table == name)
        rows = _by_group(rows, many_batches, inserted, *SPECS_BY_NAME[name].key)
        rows.write.mode("overwrite").partitionBy(GROUP).parquet(f"{stage_dir}/{name}")
    q = _by_group(loading.quarantine_rows(plan), many_batches, sum(aside for _, aside in counts.values()), "table_name", "row_key")
    q.write.mode("overwrite").partitionBy(GROUP).parquet(f"{stage_dir}/{QUARANTINE}")


def _plan_counts(plan: loading.LoadPlan) -> dict[tuple[str, str], list[int]]:
    """Per (batch, table): [inserted, set aside]; at most four rows per batch reach the driver."""
    counts: dict[tuple[str, str], list[int]] = {}
    for r in loading.batch_counts(plan).collect():
        counts[(r[BATCH], r["table_name"])] = [r["inserted_rows"], r["quarantined_rows"]]
    return counts


def _marker(progress_dir: str, group: str, first_batch: str) -> str:
    """One marker per publish; a resumed group gets a second marker rather than replacing the first."""
    return f"{progress_dir}/group={group}-from={first_batch}.json"


def read_progress(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Counts recorded by finished batches, ``(batch, table_name, inserted_rows, quarantined_rows)``."""
    if not any(n.endswith(".json") for n in files.list_names(spark, progress_dir)):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).json(f"{progress_dir}/*.json")


def finished_batches(spark: SparkSession, progress_dir: str) -> set[str]:
    """Batches recorded as finished (one small row per batch and table)."""
    return {r[0] for r in read_progress(spark, progress_dir).select(BATCH).distinct().collect()}


def publish(
    spark: SparkSession,
    store,
    stage_dir: str,
    counts: dict[tuple[str, str], list[int]],
    batches: list[str],
    progress_dir: str,
    load_tag: str,
    tables: tuple[str, ...] = TABLE_NAMES,
) -> None:
    """Publish staged rows group by group in batch order, parents first, recording finished batches.

    ``store`` is a ParquetWarehouse or a JdbcWarehouse: both publish a staged
    folder. ``tables`` limits which tables are published, which is how an
    interrupted load is reproduced; batches are only recorded as finished
    when all four tables of their group were published.
    """
    quarantine = f"{store.root}/{QUARANTINE}"
    groups: dict[str, list[str]] = {}
    for b in batches:
        groups.setdefault(commit_group(b), []).append(b)
    for group, members in groups.items():
        # Same id when a crashed publish is retried (already published tables
        # are skipped); a group resumed from a later batch gets a new one.
        segment = f"{load_tag}-{group}-from-{members[0]}"
        for name in tables:
            part = f"{stage_dir}/{name}/{GROUP}={group}"
            if files.exists(spark, part):
                store.publish(name, part, segment)
        if tables != TABLE_NAMES:
            continue
        qpart = f"{stage_dir}/{QUARANTINE}/{GROUP}={group}"
        if files.exists(spark, qpart) and not files.exists(spark, f"{quarantine}/seg={segment}"):
            files.rename(spark, qpart, f"{quarantine}/seg={segment}")
        lines = [
            json.dumps(
                {
                    BATCH: b,
                    "table_name": name,
                    "inserted_rows": counts.get((b, name), [0, 0])[0],
                    "quarantined_rows": counts.get((b, name), [0, 0])[1],
                }
            )
            for b in members
            for name in TABLE_NAMES
        ]
        files.write_text(spark, _marker(progress_dir, group, members[0]), "\n".join(lines) + "\n")


def _plan_record(stage_dir: str, load_tag: str, batches: list[str], counts: dict[tuple[str, str], list[int]]) -> str:
    listed = [[*key, *value] for key, value in counts.items()]
    return json.dumps({"stage_dir": stage_dir, "load_tag": load_tag, "batches": batches, "counts": listed})


def finish_recorded_plans(spark: SparkSession, store, progress_dir: str) -> None:
    """Publish what an earlier load planned and staged but did not finish.

    Planning those batches again would see the tables it had already published,
    which hold rows of later days, and so keep rows that belong set aside.
    """
    for name in files.list_names(spark, progress_dir):
        if name.endswith(PLAN_SUFFIX):
            plan = json.loads(files.read_text(spark, f"{progress_dir}/{name}"))
            done = finished_batches(spark, progress_dir)
            left = [b for b in plan["batches"] if b not in done]
            counts = {(b, table): [inserted, aside] for b, table, inserted, aside in plan["counts"]}
            publish(spark, store, plan["stage_dir"], counts, left, progress_dir, plan["load_tag"])


def load_batches(
    spark: SparkSession,
    store: ParquetWarehouse,
    batch: WarehouseTables,
    batches: list[str],
    work_dir: str,
    progress_dir: str,
    load_tag: str,
    tables: tuple[str, ...] = TABLE_NAMES,
    past_watermark: bool = False,
) -> DataFrame:
    """Quarantining insert-only load of many batches, in order, into ``store``.

    With ``past_watermark`` orders are taken whatever their date.

    The finished plan is recorded before anything is published. A load that
    stopped in between is completed from that record first. Returns the recorded
    counts of every finished batch.
    """
    store.ensure_tables()
    finish_recorded_plans(spark, store, progress_dir)
    done = finished_batches(spark, progress_dir)
    todo = [b for b in batches if b not in done]
    if todo:
        first = todo[0]
        pending = WarehouseTables(*[df.where(F.col(BATCH) >= F.lit(first)) for df in batch])
        stage_dir = f"{work_dir}/stage-{uuid.uuid4().hex[:8]}"
        plan = loading.plan_load(spark, pending, store.tables(), todo, cascade=True, materialize=plan_writer(stage_dir), past_watermark=past_watermark)
        counts = _plan_counts(plan)
        _stage(plan, stage_dir, len(todo) > 1, counts)
        plan.release()
        files.write_text(spark, f"{progress_dir}/{load_tag}-{first}{PLAN_SUFFIX}", _plan_record(stage_dir, load_tag, todo, counts))
        publish(spark, store, stage_dir, counts, todo, progress_dir, load_tag, tables)
        if tables == TABLE_NAMES:
            files.delete_own(spark, stage_dir)
    return read_progress(spark, progress_dir)


def quarantine_load(
    spark: SparkSession,
    store: ParquetWarehouse,
    batch: WarehouseTables,
    work_dir: str,
    tables: tuple[str, ...] = TABLE_NAMES,
    past_watermark: bool = False,
) -> DataFrame:
    """Load one modelled batch: append the valid new rows, set aside the rest.

    Returns ``(table_name, inserted_rows, quarantined_rows)``.
    """
    tag = uuid.uuid4().hex[:8]
    report = load_batches(
        spark, store, with_batch(batch), [SINGLE_BATCH], work_dir, f"{work_dir}/progress-{tag}", tag, tables, past_watermark
    )
    return _per_table(spark, report)


def _per_table(spark: SparkSession, report: DataFrame) -> DataFrame:
    rows = {r["table_name"]: r for r in report.collect()}
    data = [
        (n, int(rows[n]["inserted_rows"]) if n in rows else 0, int(rows[n]["quarantined_rows"]) if n in rows else 0)
        for n in TABLE_NAMES
    ]
    return spark.createDataFrame(data, "table_name string, inserted_rows bigint, quarantined_rows bigint")


def load_staged_tables(spark: SparkSession, staging_dir: str, store, work_dir: str) -> DataFrame:
    """Load what the transform job staged, without the raw lines; fails if the staging is incomplete."""
    return quarantine_load(spark, store, read_staged_tables(spark, staging_dir), work_dir)


def backfill_late_orders(spark: SparkSession, store, batch: WarehouseTables, stored_orders: DataFrame, work_dir: str) -> DataFrame:
    """Load orders that an earlier load skipped because of the watermark, with their lines.

    ``stored_orders`` are the order headers as that load found them, which say
    what it skipped; ``store`` is the warehouse that it left. Rows that break a
    key, reference or length rule are set aside. The backfilled orders are no
    later than the watermark, so it stays where it is. A second run finds them
    stored and adds nothing. Returns the counts of orders and order lines.
    """
    skipped = loading.late_orders_skipped(batch, stored_orders).drop("items_left")
    missing = loading.without_stored_keys(skipped, store.read("orders"), "invoice_no")
    items = batch.order_items.join(skipped.select("invoice_no"), "invoice_no", "left_semi")
    late = WarehouseTables(batch.customers.limit(0), batch.products.limit(0), missing, items)
    counts = quarantine_load(spark, store, late, work_dir, past_watermark=True)
    return counts.where(F.col("table_name").isin("orders", "order_items"))


def read_quarantine(spark: SparkSession, store) -> DataFrame:
    """All rows that loads into ``store`` set aside, with the rules they break."""
    return spark.read.schema(loading.QUARANTINE_DDL).option("recursiveFileLookup", "true").parquet(f"{store.root}/{QUARANTINE}")


def quarantine_summary(spark: SparkSession, store) -> DataFrame:
    """``(batch_day, table_name, rule, quarantined_rows)``; a row counts under every rule it breaks."""
    broken = read_quarantine(spark, store).select(BATCH, "table_name", F.explode("rules").alias("rule"))
    return broken.groupBy(F.to_date(BATCH, "yyyyMMdd").alias("batch_day"), "table_name", "rule").agg(F.count("*").alias("quarantined_rows"))


def validated_load(spark: SparkSession, store, batch: WarehouseTables, work_dir: str) -> DataFrame:
    """All-or-nothing load of one batch: validate every new row, write only if none breaks a rule.

    Violating rows are written to ``<work_dir>/violations`` by table and rule.
    Returns ``(table_name, inserted_rows, violations)``.
    """
    store.ensure_tables()
    stage_dir = f"{work_dir}/stage-{uuid.uuid4().hex[:8]}"
    plan = loading.plan_load(
        spark, with_batch(batch), store.tables(), [SINGLE_BATCH], cascade=False, materialize=plan_writer(stage_dir)
    )
    violations = loading.plan_violations(plan)
    violations.drop(BATCH).write.mode("overwrite").parquet(f"{work_dir}/violations")
    counts = _plan_counts(plan)
    by_table = {
        r["table_name"]: r["count"]
        for r in spark.read.parquet(f"{work_dir}/violations").groupBy("table_name").count().collect()
    }
    total = sum(by_table.values())
    if total == 0:
        _stage(plan, stage_dir, False, counts)
        tag = uuid.uuid4().hex[:8]
        publish(spark, store, stage_dir, counts, [SINGLE_BATCH], f"{work_dir}/progress-{tag}", tag)
    else:
        log.warning("load refused: %d violations %s", total, by_table)
    plan.release()
    files.delete_own(spark, stage_dir)
    data = [
        (n, 0 if total else counts.get((SINGLE_BATCH, n), [0, 0])[0], int(by_table.get(n, 0))) for n in TABLE_NAMES
    ]
    return spark.createDataFrame(data, "table_name string, inserted_rows bigint, violations bigint")


# --- arrival days --------------------------------------------------------------


def lines_by_arrival_day(raw: DataFrame) -> DataFrame:
    """Clean lines tagged with the arrival day (``yyyyMMdd``) of their extract file."""
    return clean_invoice_lines(raw).withColumn(BATCH, file_day_text("src_file"))


def arrival_days(raw: DataFrame) -> list[str]:
    """Arrival days named by the extract files, ascending (one entry per day)."""
    day = file_day_text("src_file")
    # Filters or distinct days in the same query would make Spark parse the name of every line instead of every file.
    return sorted({r[0] for r in raw.select("src_file").distinct().select(day).collect()} - {None})


def load_extracts_in_order(
    spark: SparkSession,
    store: ParquetWarehouse,
    raw: DataFrame,
    work_dir: str,
    progress_dir: str,
    load_tag: str = "daily",
) -> DataFrame:
    """Replay the daily loads: each arrival day's lines alone, modelled and loaded in turn.

    Returns ``(batch_day, table_name, inserted_rows, quarantined_rows)`` for
    every arrival day, zeros for days without surviving rows.
    """
    days = arrival_days(raw)
    lines = lines_by_arrival_day(raw).where(F.col(BATCH).isNotNull())
    report = load_batches(spark, store, model_lines_once(lines, by=[BATCH]), days, work_dir, progress_dir, load_tag)
    return report.select(
        F.to_date(BATCH, "yyyyMMdd").alias("batch_day"), "table_name", "inserted_rows", "quarantined_rows"
    )


def load_by_till_group(spark: SparkSession, stored: WarehouseTables, raw: DataFrame, work_dir: str) -> DataFrame:
    """Replay the daily loads of each till group on its own, all groups in one job.

    Each group's days are loaded in order into a warehouse that starts as ``stored``
    and that no other group touches. The rows added to it are in
    ``<work_dir>/added/<table>``, those set aside in ``<work_dir>/quarantine``, both with
    their till group. The watermarks, one per extract file, pass through Spark's driver.

    Returns one row per till group in ``raw``: its clean lines, those sold before
    their file arrived, inserted and set-aside rows, and both rates (null for no rows).
    """
    group = till_group("src_file").alias("till_group")
    lines = write_and_read(lines_by_arrival_day(raw).select("*", group), f"{work_dir}/lines")
    late = F.to_date("invoice_date") < F.to_date(BATCH, "yyyyMMdd")
    arrived = lines.groupBy("till_group").agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines"))

    dated = lines.where(F.col(BATCH).isNotNull()).withColumn(BATCH, loading.scoped_batch("till_group", BATCH))
    batches = sorted(r[0] for r in dated.select(BATCH).distinct().collect())
    modelled = model_lines_once(dated, by=["till_group", BATCH], folder=f"{work_dir}/modelled")
    plan = loading.plan_load(spark, modelled, stored, batches, materialize=plan_writer(work_dir), scope="till_group")
    of_batch = F.substring_index(BATCH, loading.SCOPE_END, -1)
    for name, df in plan.by_name().items():
        added = df.where("inserted").select("till_group", of_batch.alias("batch_day"), *SPECS_BY_NAME[name].columns)
        added.write.partitionBy("till_group").parquet(f"{work_dir}/added/{name}")
    till = F.substring(BATCH, F.lit(1), F.length(BATCH) - F.length(of_batch) - 1).alias("till_group")
    aside = loading.quarantine_rows(plan).select(till, F.to_date(of_batch, "yyyyMMdd").alias("batch_day"), "table_name", "rule", "rules", "row_key", "row")
    aside.write.parquet(f"{work_dir}/{QUARANTINE}")
    sums = [F.sum(c).alias(c) for c in ("inserted_rows", "quarantined_rows")]
    loaded = loading.batch_counts(plan).groupBy(till).agg(*sums)
    plan.release()

    out = raw.select(group).distinct().join(arrived, "till_group", "left").join(loaded, "till_group", "left").na.fill(0)
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), whole.cast("double"))
    judged = F.col("inserted_rows") + F.col("quarantined_rows")
    return out.select(
        "till_group", "lines", "late_lines", rate("late_lines", F.col("lines")).alias("late_rate"),
        "inserted_rows", "quarantined_rows", rate("quarantined_rows", judged).alias("quarantine_rate"),
    )


def read_with_load_month(store: ParquetWarehouse, name: str) -> DataFrame:
    """The table's rows with the ``load_month`` (``yyyyMM``) whose daily loads added them; empty for older rows."""
    month = F.coalesce(F.substring(BATCH, 1, 6), F.lit("")).alias("load_month")
    folders, columns = store.data_folders(name), SPECS_BY_NAME[name].columns
    parts = [store.read_folders(name, folders, with_batch=True).select(*columns, month)] if folders else []
    if store.base is not None:
        parts.append(store.base.by_name()[name].withColumn("load_month", F.lit("")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for loading one modelled batch into the
# landed warehouse tables; the tests compare the load jobs with it.
# ---------------------------------------------------------------------------

VALID_NEW_ROWS_SQL = f"""
{loading.LOAD_BATCH_CTES_SQL},
vc AS (SELECT * FROM nc WHERE country IS NULL OR length(country) <= 100),
vp AS (SELECT * FROM np WHERE length(stock_code) <= 50 AND (description IS NULL OR length(description) <= 255)),
vo AS (SELECT * FROM no
  WHERE NOT EXISTS (SELECT 1 FROM wh_orders w WHERE w.invoice_no = no.invoice_no)
    AND (customer_id IS NULL
         OR EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = no.customer_id)
         OR EXISTS (SELECT 1 FROM vc WHERE vc.customer_id = no.customer_id))
    AND length(invoice_no) <= 50),
vi AS (SELECT * FROM ni
  WHERE (EXISTS (SELECT 1 FROM wh_orders w WHERE w.invoice_no = ni.invoice_no)
         OR EXISTS (SELECT 1 FROM vo WHERE vo.invoice_no = ni.invoice_no))
    AND (EXISTS (SELECT 1 FROM wh_products w WHERE w.stock_code = ni.stock_code)
         OR EXISTS (SELECT 1 FROM vp WHERE vp.stock_code = ni.stock_code))
    AND length(invoice_no) <= 50 AND length(stock_code) <= 50)
"""

WAREHOUSE_LOAD_QUARANTINE_SQL = f"""
{VALID_NEW_ROWS_SQL}
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM vc) AS inserted_rows,
       (SELECT COUNT(*) FROM nc) - (SELECT COUNT(*) FROM vc) AS quarantined_rows
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM vp), (SELECT COUNT(*) FROM np) - (SELECT COUNT(*) FROM vp)
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM vo), (SELECT COUNT(*) FROM no) - (SELECT COUNT(*) FROM vo)
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM vi), (SELECT COUNT(*) FROM ni) - (SELECT COUNT(*) FROM vi)
"""

WAREHOUSE_LOAD_SQL = f"""
WITH v AS ({loading.LOAD_VIOLATIONS_SQL}),
new_rows AS ({loading.LOAD_BATCH_CTES_SQL}
  SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM nc) AS n
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM np)
  UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM no)
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM ni))
SELECT table_name,
       CASE WHEN (SELECT COUNT(*) FROM v) > 0 THEN 0 ELSE n END AS inserted_rows,
       (SELECT COUNT(*) FROM v WHERE v.table_name = new_rows.table_name) AS violations
FROM new_rows
"""

REPLAY_LOAD_IS_NOOP_SQL = f"""
SELECT table_name, inserted_rows AS first_inserted, 0 AS second_inserted FROM ({WAREHOUSE_LOAD_QUARANTINE_SQL})
"""

RESUME_INTERRUPTED_LOAD_SQL = f"""
WITH q AS ({WAREHOUSE_LOAD_QUARANTINE_SQL}),
stored AS (
  SELECT 'customers' AS table_name, COUNT(*) AS n FROM wh_customers
  UNION ALL SELECT 'products', COUNT(*) FROM wh_products
  UNION ALL SELECT 'orders', COUNT(*) FROM wh_orders
  UNION ALL SELECT 'order_items', COUNT(*) FROM wh_order_items
)
SELECT s.table_name, s.n + q.inserted_rows AS row_count FROM stored s JOIN q USING (table_name)
"""

REVENUE_BY_COUNTRY_AFTER_LOAD_SQL = f"""
{VALID_NEW_ROWS_SQL},
ac AS (SELECT customer_id, country FROM wh_customers UNION ALL SELECT customer_id, country FROM vc),
ap AS (SELECT stock_code, unit_price FROM wh_products UNION ALL SELECT stock_code, unit_price FROM vp),
ao AS (SELECT invoice_no, customer_id FROM wh_orders UNION ALL SELECT invoice_no, customer_id FROM vo),
ai AS (SELECT invoice_no, stock_code, quantity FROM wh_order_items
       UNION ALL SELECT invoice_no, stock_code, quantity FROM vi)
SELECT c.country, CAST(SUM(oi.quantity * p.unit_price) AS DECIMAL(18,2)) AS revenue
FROM ao o JOIN ac c ON c.customer_id = o.customer_id
JOIN ai oi ON oi.invoice_no = o.invoice_no
JOIN ap p ON p.stock_code = oi.stock_code
GROUP BY c.country
ORDER BY revenue DESC NULLS LAST, c.country ASC NULLS FIRST
LIMIT 20
"""
