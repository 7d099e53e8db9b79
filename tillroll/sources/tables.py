"""Reading landed tables: a folder holding one Parquet table per name (``<name>.parquet``).

Only the columns a job selects are read; Parquet column pruning and filter
pushdown apply to every reader here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.specs import WAREHOUSE_SPECS, WarehouseTables

INVOICE_LINES = "invoice_lines"
# Landed copies of the warehouse tables carry this prefix.
WAREHOUSE_PREFIX = "wh_"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; a missing table fails with Spark's path-not-found error."""
    return spark.read.parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract lines (all text, plus ``src_file`` and ``src_line``)."""
    return read_table(spark, folder, INVOICE_LINES)


def read_landed_warehouse(spark: SparkSession, folder: str, prefix: str = WAREHOUSE_PREFIX) -> WarehouseTables:
    """The four warehouse tables as landed, cast to the warehouse schema."""
    frames = []
    for spec in WAREHOUSE_SPECS:
        df = read_table(spark, folder, prefix + spec.name)
        frames.append(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields]))
    return WarehouseTables(*frames)


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of arriving files.

    The table may be one file or a folder of part files; new ones are picked up
    as they land. ``files_per_batch`` caps how many go into one micro-batch.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # A stream takes a single file only as a match of a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_folder_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``folder``, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
