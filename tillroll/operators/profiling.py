"""Profiles: shape and missing values of the raw extract, shape and first rows of the model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.modeling import MODELLED_TABLES_SQL
from tillroll.specs import MISSING_TOKENS, SPECS_BY_NAME, TABLE_NAMES, WarehouseTables


def _is_missing(df: DataFrame, column: str):
    c = F.col(column)
    if dict(df.dtypes)[column] == "string":
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()


def raw_extract_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: missing values, total rows, and rank by missing values (most first).

    One aggregation pass over the extract; ranking sorts the per-column
    figures inside a single row, so no window or second pass is needed.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(raw, c)).alias(f"_n{i}") for i, c in enumerate(raw.columns)],
    )
    entries = F.array(
        *[
            F.struct((-F.col(f"_n{i}")).alias("neg"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(raw.columns)
        ]
    )
    ranked = counts.select("_rows", F.posexplode(F.array_sort(entries)).alias("pos", "e"))
    return ranked.select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("row_count"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def profile_modelled_tables(tables: WarehouseTables) -> DataFrame:
    """Rows and columns of each modelled table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in zip(TABLE_NAMES, tables)
    ]
    return reduce(DataFrame.unionByName, parts)


def _key_text(name: str):
    key = SPECS_BY_NAME[name].key
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key])


def preview_modelled_rows(tables: WarehouseTables, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest keys of each table, as key text with a position."""
    parts = []
    for name, df in zip(TABLE_NAMES, tables):
        key = SPECS_BY_NAME[name].key
        first = df.select(*key, _key_text(name).alias("row_key")).orderBy(*key).limit(n)
        packed = first.agg(F.array_sort(F.collect_list(F.struct(*key, "row_key"))).alias("rows"))
        parts.append(
            packed.select(F.posexplode("rows").alias("pos", "r")).select(
                F.lit(name).alias("table_name"), (F.col("pos") + 1).cast("int").alias("position"), "r.row_key"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the profiles.
# ---------------------------------------------------------------------------

_TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "src_file")
_MISSING_LIST = ", ".join(f"'{t}'" for t in MISSING_TOKENS)

RAW_EXTRACT_PROFILE_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" IN ({_MISSING_LIST})) AS null_count FROM invoice_lines"
        for c in _TEXT_COLUMNS
    )
    + " UNION ALL SELECT 'src_line', COUNT(*) FILTER (WHERE src_line IS NULL) FROM invoice_lines)"
    + " SELECT column_name, null_count, (SELECT COUNT(*) FROM invoice_lines) AS row_count,"
    + " CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank FROM counts"
)

PROFILE_MODELLED_TABLES_SQL = f"""
{MODELLED_TABLES_SQL}
SELECT 'customers' AS table_name, COUNT(*) AS row_count, 2 AS column_count FROM customers
UNION ALL SELECT 'products', COUNT(*), 3 FROM products
UNION ALL SELECT 'orders', COUNT(*), 3 FROM orders
UNION ALL SELECT 'order_items', COUNT(*), 3 FROM order_items
"""

PREVIEW_MODELLED_ROWS_SQL = f"""
{MODELLED_TABLES_SQL}
SELECT * FROM (
  SELECT 'customers' AS table_name, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position,
         CAST(customer_id AS VARCHAR) AS row_key FROM customers
  UNION ALL
  SELECT 'products', CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER), stock_code FROM products
  UNION ALL
  SELECT 'orders', CAST(row_number() OVER (ORDER BY invoice_no) AS INTEGER), invoice_no FROM orders
  UNION ALL
  SELECT 'order_items', CAST(row_number() OVER (ORDER BY invoice_no, stock_code) AS INTEGER),
         invoice_no || '|' || stock_code FROM order_items
) WHERE position <= 3
"""
