"""Fixed shapes of the raw extract and of the warehouse.

One declarative spec per warehouse table drives table creation, the quality
gate, the audits and load validation, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

# Columns of a till extract file, as written in its header.
RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
# Every raw column is required except the free-text description.
REQUIRED_RAW_COLUMNS = tuple(c for c in RAW_COLUMNS if c != "Description")
# Lineage columns carried by landed extract lines: file name and line number.
LINEAGE_COLUMNS = ("src_file", "src_line")

LANDED_LINE_DDL = ", ".join([*(f"{c} STRING" for c in RAW_COLUMNS), "src_file STRING, src_line BIGINT"])

# Raw text values that mean "missing" (the spellings a pandas CSV reader treats as NA).
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Order of "latest" / "first" among sale lines: sale time, then file, then line.
LINE_ORDER = ("invoice_date", "src_file", "src_line")

CLEAN_LINE_DDL = (
    "invoice_no STRING, stock_code STRING, description STRING, quantity INT, "
    "invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(10,2), customer_id BIGINT, "
    "country STRING, src_file STRING, src_line BIGINT"
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    parents: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS = TableSpec(
    "customers",
    "customer_id BIGINT, country STRING",
    ("customer_id",),
    {"country": 100},
)
PRODUCTS = TableSpec(
    "products",
    "stock_code STRING, description STRING, unit_price DECIMAL(10,2)",
    ("stock_code",),
    {"stock_code": 50, "description": 255},
)
ORDERS = TableSpec(
    "orders",
    "invoice_no STRING, customer_id BIGINT, invoice_date TIMESTAMP_NTZ",
    ("invoice_no",),
    {"invoice_no": 50},
    (ForeignKey("customer_id", "customers", "customer_id"),),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "invoice_no STRING, stock_code STRING, quantity INT",
    ("invoice_no", "stock_code"),
    {"invoice_no": 50, "stock_code": 50},
    (
        ForeignKey("invoice_no", "orders", "invoice_no"),
        ForeignKey("stock_code", "products", "stock_code"),
    ),
)

# Parents before children: the order in which tables are created and appended.
WAREHOUSE_SPECS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
SPECS_BY_NAME = {s.name: s for s in WAREHOUSE_SPECS}
TABLE_NAMES = tuple(s.name for s in WAREHOUSE_SPECS)


class WarehouseTables(NamedTuple):
    """The four warehouse tables, as DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_NAMES, self))
