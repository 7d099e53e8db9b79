"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, ship_package

# Regular expression of a word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Measured size up to which a table is sent to every task.
SMALL_BYTES = 16 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it measures at most ``SMALL_BYTES``, otherwise as it is.

    Keeps the large side of a join where it lies, which Spark only does for a table whose
    size it knows. Measuring reads ``df`` once, so it should be a stored one.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= SMALL_BYTES else df


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df`` passed through a function over its Arrow batches, with this package on every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def utf8_crc(*cols: str) -> Column:
    """A reproducible 32-bit hash of the columns, for seeding choices per row."""
    return F.crc32(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))
