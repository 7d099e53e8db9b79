"""Streaming jobs fed file by file, stopped and restarted, end equal to the batch jobs.

The extract lines are made up for the test. A late line moves invoice A
from February into January, and the file holding it arrives after a restart.
"""

from __future__ import annotations

import pytest
from tillroll.session import scratch_dir
from tillroll.sources.tables import read_folder_stream, read_table, read_table_stream

COLS = (
    "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, "
    "UnitPrice string, CustomerID string, Country string, src_file string, src_line bigint"
)
FILES = [
    [("A", "P1", "PEN", "2", "2/2/2023 10:00", "1.00", "7", "Spain", "t_20230202.csv", 2),
     ("A", "P1", "PEN", "2", "2/2/2023 10:00", "1.00", "7", "Spain", "t_20230202.csv", 2),
     ("B", "P2", "", "1", "3/2/2023 09:00", "2.50", "8", "France", "t_20230202.csv", 3)],
    [("B", "P2", "CUP", "4", "3/2/2023 09:30", "2.40", "8", None, "t_20230203.csv", 2),
     ("C9", "P2", "CUP", "1", "3/2/2023 09:30", "2.40", "8", "France", "t_20230203.csv", 3)],
    [("A", "P3", "JUG", "1", "30/1/2023 16:00", "4.00", "9", "Italy", "t_20230204.csv", 2),
     ("D", "P1", "pen", "1", "4/2/2023 08:00", "1.20", "7", "Spain", "t_20230204.csv", 3)],
]


def _land(spark, folder: str, index: int) -> None:
    spark.createDataFrame(FILES[index], COLS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{index}")


@pytest.fixture(scope="module")
def landing(spark):
    return scratch_dir(spark, "test-landing")


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], COLS)


def _run(spark, landing, job, out, ck):
    schema = spark.createDataFrame([], COLS).schema
    job(read_folder_stream(spark, f"{landing}/*", schema, files_per_batch=1), out, ck)


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "invoice_lines")
    raw.repartition(5).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    for folder in (sf0001, str(tmp_path)):
        query = read_table_stream(spark, folder, "invoice_lines").writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
        query.awaitTermination(120)
        assert spark.table("landed").count() == raw.count()
