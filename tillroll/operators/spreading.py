"""How many tasks a shuffle needs so that each handles a bounded number of rows.

Spark sizes shuffle tasks by compressed bytes, and a few bytes may hold a row of
a sorted table. Tasks that sort or group many such rows are dealt by number instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def parts_for_rows(rows: int, per_task: int | None = None) -> int:
    """Number of tasks for so many rows."""
    return math.ceil(rows / (per_task or ROWS_PER_TASK)) or 1


def parts_for(*tables: DataFrame, per_task: int | None = None) -> int:
    """Number of tasks for all rows of the tables, which are counted: give it stored tables."""
    return parts_for_rows(sum(t.count() for t in tables), per_task)
