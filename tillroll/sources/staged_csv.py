"""Staged tables as CSV folders: the hand-over between the transform and the load.

UTF-8 with a header row and no index column. Fields holding the separator,
a quote or a line break are quoted and quotes are doubled; leading and
trailing spaces are kept (Spark's CSV writer trims them unless told not to);
timestamps are written as ``yyyy-MM-dd HH:mm:ss``. Reading applies the fixed
warehouse schema, so nothing is inferred. An empty string is written as
``""`` but read back as null, like a missing value; modelled tables hold no
empty strings (cleaning and modelling turn them into null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.specs import SPECS_BY_NAME, WarehouseTables

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Beside the staged tables: whether all of them were written.
STATE_FILE, COMPLETE = "staging-state.txt", "complete"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Write one table as a CSV folder, replacing an earlier one."""
    (
        df.write.mode("overwrite")
        .options(**_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_staged_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a staged CSV folder with the table's warehouse schema; malformed rows fail the read."""
    return (
        spark.read.schema(SPECS_BY_NAME[table].schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


class IncompleteStagingError(FileNotFoundError):
    """A staging folder lacks a table, or its last writer did not finish."""


def write_staged_tables(tables: WarehouseTables, folder: str) -> None:
    """Write the four staged tables; the state beside them says "complete" only once all are there."""
    spark, state = tables.customers.sparkSession, f"{folder.rstrip('/')}/{STATE_FILE}"
    files.write_text(spark, state, "writing")
    for name, df in tables.by_name().items():
        write_staged_csv(df, f"{folder.rstrip('/')}/{name}")
    files.write_text(spark, state, COMPLETE)


def read_staged_tables(spark: SparkSession, folder: str) -> WarehouseTables:
    """The four staged tables; fails if one is missing or the writer stopped half-way."""
    found = files.list_names(spark, folder)
    missing = [n for n in (STATE_FILE, *SPECS_BY_NAME) if n not in found]
    if missing:
        raise IncompleteStagingError(f"{folder} lacks {', '.join(missing)}")
    if files.read_text(spark, f"{folder.rstrip('/')}/{STATE_FILE}") != COMPLETE:
        raise IncompleteStagingError(f"{folder} was not written to the end")
    return WarehouseTables(*[read_staged_csv(spark, f"{folder.rstrip('/')}/{n}", n) for n in SPECS_BY_NAME])
