"""The transform job: raw extract lines to four checked, staged warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiling, quality
from tillroll.operators.profiling import PROFILE_MODELLED_TABLES_SQL
from tillroll.operators.cleaning import clean_invoice_lines
from tillroll.plans.load_job import model_lines_once
from tillroll.plans.upkeep_job import changed_rows
from tillroll.session import scratch_dir
from tillroll.sources import files
from tillroll.sources.raw_csv import read_raw_csv
from tillroll.sources.staged_csv import read_staged_tables, write_staged_tables
from tillroll.specs import SPECS_BY_NAME, TABLE_NAMES, WarehouseTables

log = logging.getLogger(__name__)


def _log_shapes(tables: WarehouseTables) -> None:
    for r in profiling.profile_modelled_tables(tables).collect():
        log.info("%s shape: (%d, %d)", r["table_name"], r["row_count"], r["column_count"])
    for name, df in tables.by_name().items():
        for row in df.orderBy(*SPECS_BY_NAME[name].key).take(3):
            log.info("%s row: %s", name, row.asDict())


def stage_warehouse_tables(spark: SparkSession, raw: DataFrame, staging_dir: str) -> DataFrame:
    """Clean, model, gate and stage; returns ``(table_name, row_count)`` of the staged tables.

    Fails on an absent required raw column before reading any data, and the
    quality gate runs before anything is written: a failing gate stages
    nothing and leaves any earlier staged copy in place.
    """
    lines, scratch = clean_invoice_lines(raw), scratch_dir(spark, "modelled")
    try:
        tables = model_lines_once(lines, folder=scratch)
        _log_shapes(tables)
        quality.run_quality_gate(spark, tables)
        write_staged_tables(tables, staging_dir)
    finally:
        files.delete_own(spark, scratch)
    staged = read_staged_tables(spark, staging_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in zip(TABLE_NAMES, staged)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_csv_extracts(spark: SparkSession, extracts_dir: str, staging_dir: str) -> DataFrame:
    """The transform job on a folder of raw CSV extract files."""
    return stage_warehouse_tables(spark, read_raw_csv(spark, extracts_dir), staging_dir)


def staged_round_trip(spark: SparkSession, tables: WarehouseTables, staging_dir: str) -> DataFrame:
    """Write tables as staged CSV, read them back typed, and count rows that differ.

    ``mismatched_rows`` counts rows present in one version but not the other
    (as multisets, nulls equal to nulls). Only the two counts per table reach
    the driver.
    """
    write_staged_tables(tables, staging_dir)
    back = read_staged_tables(spark, staging_dir)
    rows = []
    for name, before, after in zip(TABLE_NAMES, tables, back):
        written = after.count()
        rows.append((name, written, changed_rows(before, after)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, mismatched_rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): staging writes every modelled row, and the
# round trip loses none.
# ---------------------------------------------------------------------------

STAGE_WAREHOUSE_TABLES_SQL = f"SELECT table_name, row_count FROM ({PROFILE_MODELLED_TABLES_SQL})"
STAGED_CSV_ROUND_TRIP_SQL = f"SELECT table_name, row_count, 0 AS mismatched_rows FROM ({PROFILE_MODELLED_TABLES_SQL})"
