"""Cleaning: raw extract lines to typed sale lines, and the lines it rejects.

Each rule looks at one line alone, so cleaning is a single narrow stage that
fuses with the scan; no shuffle is involved. Clean and rejected lines come
from the same annotated frame, so their row counts always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    UNICODE_WHITESPACE,
    missing_to_null,
    parse_customer_id,
    parse_day_first_timestamp,
    parse_price,
    parse_whole_number,
    strip_whitespace,
)
from tillroll.specs import LINEAGE_COLUMNS, MISSING_TOKENS, RAW_COLUMNS, REQUIRED_RAW_COLUMNS

# Rejection reasons, in the order the rules are applied.
MISSING_CUSTOMER = "missing_customer"
BAD_DATE = "bad_date"
CANCELLED_OR_NO_INVOICE = "cancelled_or_no_invoice"
BAD_QUANTITY_OR_PRICE = "bad_quantity_or_price"
REJECTION_REASONS = (MISSING_CUSTOMER, BAD_DATE, CANCELLED_OR_NO_INVOICE, BAD_QUANTITY_OR_PRICE)

CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "src_file",
    "src_line",
)


# Prefix of the columns that hold raw text with its missing-value spellings.
AS_WRITTEN = "_raw_"


class MissingColumnsError(ValueError):
    """The raw extract lacks columns the transform needs."""


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Strip spaces around header names, keeping their case."""
    return raw.toDF(*[c.strip() for c in raw.columns])


def require_columns(raw: DataFrame, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Fail, naming them, if any required column is absent (case-sensitive)."""
    missing = sorted(set(required) - set(raw.columns))
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    return raw


def prepare_raw(raw: DataFrame) -> DataFrame:
    """Standardize and check the header, then turn missing-value spellings into null.

    A file without a ``Description`` column gets an all-null one. The text as
    written stays beside it, and lineage columns are kept when present.
    """
    df = require_columns(standardize_columns(raw))
    if "Description" not in df.columns:
        df = df.withColumn("Description", F.lit(None).cast("string"))
    cols = [missing_to_null(F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS]
    cols += [F.col(c).cast("string").alias(AS_WRITTEN + c) for c in RAW_COLUMNS]
    cols += [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]
    return df.select(*cols)


def annotate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values and the first rule each one fails (null if none)."""
    df = prepare_raw(raw)
    customer_id = parse_customer_id("CustomerID")
    invoice_date = parse_day_first_timestamp("InvoiceDate")
    quantity = parse_whole_number("Quantity")
    unit_price = parse_price("UnitPrice")
    # The partition id is nondeterministic; because the reason refers to it,
    # Catalyst cannot push a filter on the reason beneath this projection, so
    # every value is parsed once here instead of again for each part of a filter.
    typed = df.select(
        "*",
        customer_id.alias("_customer_id"),
        invoice_date.alias("_invoice_date"),
        quantity.alias("_quantity"),
        unit_price.alias("_unit_price"),
        F.spark_partition_id().alias("_partition"),
    )
    reason: Column = (
        F.when(F.col("_customer_id").isNull(), F.lit(MISSING_CUSTOMER))
        .when(F.col("_invoice_date").isNull(), F.lit(BAD_DATE))
        .when(
            F.col("InvoiceNo").isNull() | F.col("InvoiceNo").startswith("C"),
            F.lit(CANCELLED_OR_NO_INVOICE),
        )
        .when(
            ~F.coalesce((F.col("_quantity") > 0) & (F.col("_unit_price") > 0), F.lit(False)),
            F.lit(BAD_QUANTITY_OR_PRICE),
        )
    )
    return typed.withColumn("reason", F.when(F.col("_partition") >= 0, reason))


def _kept(annotated: DataFrame, rejected: bool) -> DataFrame:
    return annotated.where(F.col("reason").isNotNull() if rejected else F.col("reason").isNull())


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """Typed sale lines that survive every cleaning rule; repeated lines stay.

    Drops lines without a usable customer, with a date that is not day-first
    ``d/M/yyyy H:mm[:ss]``, cancellations (invoice starting with ``C``) and
    lines whose quantity or price, rounded to cents, is not above zero.
    """
    return clean_invoice_lines_from(annotate_lines(raw))


def clean_invoice_lines_from(annotated: DataFrame) -> DataFrame:
    """The clean lines of already annotated raw lines."""
    df = _kept(annotated, rejected=False)
    return df.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        strip_whitespace("Description").alias("description"),
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_date").alias("invoice_date"),
        F.col("_unit_price").alias("unit_price"),
        F.col("_customer_id").alias("customer_id"),
        F.col("Country").alias("country"),
        *[F.col(c) for c in LINEAGE_COLUMNS if c in df.columns],
    )


def rejected_lines_full(raw: DataFrame) -> DataFrame:
    """Every line cleaning drops, with all raw columns as written and its reason."""
    return rejected_lines_from(annotate_lines(raw))


def rejected_lines_from(annotated: DataFrame) -> DataFrame:
    """The rejected lines, with raw columns and reason, of already annotated raw lines."""
    df = _kept(annotated, rejected=True)
    written = [F.col(AS_WRITTEN + c).alias(c) for c in RAW_COLUMNS]
    return df.select(*written, *[c for c in LINEAGE_COLUMNS if c in df.columns], "reason")


def rejected_invoice_lines(raw: DataFrame) -> DataFrame:
    """Identity of each dropped line, ``(src_file, src_line, reason)``."""
    return rejected_lines_full(raw).select("src_file", "src_line", "reason")


def write_rejected_lines(raw: DataFrame, path: str) -> None:
    """Write every rejected line, all raw columns plus its reason, to a quarantine folder."""
    rejected_lines_full(raw).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the landed ``invoice_lines`` table)
# stating what cleaning returns; the tests compare the Spark plans with it.
# ---------------------------------------------------------------------------

_MISSING_SQL = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _nullified(column: str, alias: str) -> str:
    return f'CASE WHEN "{column}" IN ({_MISSING_SQL}) THEN NULL ELSE "{column}" END AS {alias}'


_DAY_FIRST_SQL = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?"

ANNOTATED_LINES_SQL = f"""
WITH raw AS (
  SELECT {_nullified("InvoiceNo", "inv")}, {_nullified("StockCode", "code")},
         {_nullified("Description", "descr")}, {_nullified("Quantity", "qty")},
         {_nullified("InvoiceDate", "dt")}, {_nullified("UnitPrice", "price")},
         {_nullified("CustomerID", "cust")}, {_nullified("Country", "ctry")}, src_file, src_line
  FROM invoice_lines
), typed AS (
  SELECT *,
    TRY_CAST(trunc(TRY_CAST(cust AS DECIMAL(38,18))) AS BIGINT) AS customer_id,
    CASE WHEN regexp_full_match(dt, '{_DAY_FIRST_SQL}')
         THEN try_strptime(dt, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS invoice_date,
    CASE WHEN TRY_CAST(qty AS DECIMAL(38,18)) = trunc(TRY_CAST(qty AS DECIMAL(38,18)))
          AND abs(TRY_CAST(qty AS DECIMAL(38,18))) <= 2147483647
         THEN CAST(TRY_CAST(qty AS DECIMAL(38,18)) AS INTEGER) END AS quantity,
    CASE WHEN isfinite(TRY_CAST(price AS DOUBLE))
         THEN TRY_CAST(round_even(TRY_CAST(price AS DOUBLE) * 100, 0) / 100 AS DECIMAL(10,2)) END AS unit_price
  FROM raw
)
SELECT *,
  CASE WHEN customer_id IS NULL THEN 'missing_customer'
       WHEN invoice_date IS NULL THEN 'bad_date'
       WHEN inv IS NULL OR starts_with(inv, 'C') THEN 'cancelled_or_no_invoice'
       WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 'bad_quantity_or_price'
  END AS reason
FROM typed
"""

CLEAN_INVOICE_LINES_SQL = f"""
SELECT inv AS invoice_no, code AS stock_code, trim(descr, '{UNICODE_WHITESPACE}') AS description,
       quantity, invoice_date, unit_price, customer_id, ctry AS country, src_file, src_line
FROM ({ANNOTATED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_INVOICE_LINES_SQL = f"SELECT src_file, src_line, reason FROM ({ANNOTATED_LINES_SQL}) WHERE reason IS NOT NULL"
