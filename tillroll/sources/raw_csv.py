"""Reading raw till extract files: Latin-1 CSV with a header row, every field as text.

Files are split into records, not lines: a line break within quotes belongs to
its field. So a file is read by one task; extracts come as one file per till
group and day, and the many files spread over the cluster.

Nothing is inferred; cleaning types every column explicitly. ``src_file`` is the
file name and ``src_line`` grows with the record's position in its file; it
orders the records of a file but isn't a dense line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import standardize_columns

# The part of a generated row id that counts the rows of a task.
_ROW_OF_TASK = (1 << 33) - 1


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan the extract files at ``path``.

    A missing path fails with Spark's path-not-found error, and a file whose
    header differs from the others' fails the read instead of shifting columns.
    """
    df = (
        spark.read.option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    df = standardize_columns(df)
    # A file lies in one task as a whole, so the task's row numbers follow its records.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_OF_TASK))
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_metadata.file_name").alias("src_file"),
        position.alias("src_line"),
    )
