"""Calendar helpers for reports and for arrival days of extract files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract files are named by arrival day: ``<till group>_<yyyyMMdd>.csv``.
FILE_SUFFIX = ".csv"


def month_start(c: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "month")


def file_day(src_file: Column | str) -> Column:
    """Arrival day of an extract file from the ``yyyyMMdd`` before ``.csv``; null if absent."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    year, month, day = F.substring(c, -12, 4), F.substring(c, -8, 2), F.substring(c, -6, 2)
    # The cast takes year 0 and text after a one-digit day too, which no file name may have.
    named = c.endswith(FILE_SUFFIX) & (year > "0000") & F.substring(c, -5, 1).between("0", "9")
    return F.when(named, F.concat_ws("-", year, month, day).try_cast("date"))


def file_day_text(src_file: Column | str) -> Column:
    """The same day as it stands in the file's name, ``yyyyMMdd``."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.when(file_day(c).isNotNull(), F.substring(c, -12, 8))


def till_group(src_file: Column | str) -> Column:
    """Till group of an extract file: its name before the last underscore."""
    return F.regexp_replace(src_file, r"_[^_]*$", "")
