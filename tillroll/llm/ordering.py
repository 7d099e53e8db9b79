"""Rows dealt to partitions by ranges of a key, with the ranges known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, key: str, parts: int) -> list:
    """Up to ``parts - 1`` increasing key values that cut the rows into about equal ranges; reads only the key."""
    shares = [k / parts for k in range(1, parts)]
    found = df.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0] if shares else None
    return sorted(set(found or []))


def range_number(key: str, bounds: list) -> Column:
    """Number of the range that holds a key, from 0; null keys are in the first."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col(key)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
