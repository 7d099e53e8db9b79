"""The warehouse on files: four Parquet tables made of immutable segments.

Layout: ``<root>/<table>/seg=<id>/part-*.parquet``. Every append is written
to a hidden staging folder first and published by renaming that folder to a
new segment, so readers never see half an append. Segments are never changed,
so stored rows never change either.

Compaction and corrections write the rows of some folders anew, into one folder.
Readers go by the newest record in ``<table>/_compactions``: it names the new
folders and those that they replace, so readers see either the old files or
the new ones. Until the record is there, a rewrite has no effect.

Rows that a batch load added keep its id in a column beside the table's own,
which only readers that ask for it see.

A warehouse may also stand on given tables, which come before its segments and
are only read: a load into it copies nothing.
"""

from __future__ import annotations

import json
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.loading import BATCH
from tillroll.sources import files
from tillroll.specs import SPECS_BY_NAME, WAREHOUSE_SPECS, WarehouseTables

log = logging.getLogger(__name__)

# The fixed warehouse schema; ``ensure_tables`` warns and creates nothing without it.
WAREHOUSE_DDL = {spec.name: spec.ddl for spec in WAREHOUSE_SPECS}


# Size that compaction aims at for a data file.
TARGET_FILE_BYTES = 256 << 20
_RECORDS = "_compactions"


class ParquetWarehouse:
    def __init__(self, spark: SparkSession, root: str, base: WarehouseTables | None = None):
        """``base`` holds rows that the warehouse starts with, read where they lie."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._made: set[str] = set()

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.base is not None or files.exists(self.spark, self.table_dir(name))

    def ensure_tables(self, ddl: dict[str, str] | None = WAREHOUSE_DDL) -> dict[str, bool]:
        """Create each missing table as an empty file with its schema; leave existing ones untouched.

        Returns whether each table was created by this call. Without a schema
        definition it only warns.
        """
        if not ddl:
            log.warning("warehouse schema definition is unavailable; no table created")
            return {spec.name: False for spec in WAREHOUSE_SPECS}
        created = {name: not self.exists(name) for name in ddl}
        for name in ddl:
            if created[name]:
                self.append(name, self.spark.createDataFrame([], ddl[name]), "0-schema")
        return created

    # --- reading ---------------------------------------------------------------

    def _compaction(self, name: str) -> dict:
        """The newest record: the rewritten folders in use and all folders replaced so far."""
        records = files.list_names(self.spark, f"{self.table_dir(name)}/{_RECORDS}")
        if not records:
            return {"number": 0, "packed": [], "replaced": []}
        return json.loads(files.read_text(self.spark, f"{self.table_dir(name)}/{_RECORDS}/{records[-1]}"))

    def data_folders(self, name: str) -> list[str]:
        """The folders that hold the table's rows now, without those of ``base``."""
        record = self._compaction(name)
        segments = [n for n in files.list_names(self.spark, self.table_dir(name)) if n.startswith("seg=")]
        current = record["packed"] + [n for n in segments if n not in record["replaced"]]
        return [f"{self.table_dir(name)}/{n}" for n in current]

    def read_folders(self, name: str, folders: list[str], with_batch: bool = False) -> DataFrame:
        """Their rows; ``with_batch`` adds the id of the batch that each came with, if any."""
        schema = SPECS_BY_NAME[name].schema
        return self.spark.read.schema(schema.add(BATCH, "string") if with_batch else schema).parquet(*folders)

    def read(self, name: str) -> DataFrame:
        folders = self.data_folders(name)
        if self.base is None:
            return self.read_folders(name, folders)
        base = self.base.by_name()[name]
        return base.unionAll(self.read_folders(name, folders)) if folders else base

    def tables(self) -> WarehouseTables:
        return WarehouseTables(*[self.read(spec.name) for spec in WAREHOUSE_SPECS])

    # --- appending -------------------------------------------------------------

    def segment_dir(self, name: str, segment: str) -> str:
        return f"{self.table_dir(name)}/seg={segment}"

    def has_segment(self, name: str, segment: str) -> bool:
        """Whether the segment was published, be it replaced by now or not."""
        return files.exists(self.spark, self.segment_dir(name, segment)) or f"seg={segment}" in self._compaction(name)["replaced"]

    def append(self, name: str, df: DataFrame, segment: str | None = None) -> bool:
        """Write ``df`` as a new segment; an existing segment of that id is kept (no repeat).

        Returns whether a segment was published.
        """
        segment = segment or uuid.uuid4().hex
        if self.has_segment(name, segment):
            return False
        spec = SPECS_BY_NAME[name]
        staging = f"{self.table_dir(name)}/_staging/{segment}-{uuid.uuid4().hex[:8]}"
        df.select(*spec.columns).write.mode("overwrite").parquet(staging)
        return self.publish(name, staging, segment)

    def publish(self, name: str, staged_dir: str, segment: str) -> bool:
        """Make a fully written folder visible as a segment, in one rename."""
        if self.has_segment(name, segment):
            return False
        files.rename(self.spark, staged_dir, self.segment_dir(name, segment))
        self._made.add(self.segment_dir(name, segment))
        return True

    def copy_from(self, tables: WarehouseTables, segment: str = "0-initial") -> None:
        """Fill an empty warehouse with the given tables' rows, parents first."""
        for name, df in tables.by_name().items():
            self.append(name, df, segment)

    # --- rewriting -------------------------------------------------------------

    def compact(self, name: str, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Rewrite the table's folders as one with files of about ``target_bytes``.

        Returns the replaced folders, which no reader opens any more. Segments
        appended meanwhile stay as they are.
        """
        folders = self.data_folders(name)
        if len(folders) < 2:
            return []
        n_files = math.ceil(sum(files.size(self.spark, f) for f in folders) / target_bytes)
        self.replace(name, folders, self.read_folders(name, folders, with_batch=True).coalesce(max(1, n_files)))
        return folders

    def replace(self, name: str, folders: list[str], rows: DataFrame) -> None:
        """Let ``rows`` take the place of those in ``folders``, in one step.

        Fails, and changes nothing, if one of the folders was replaced meanwhile.
        """
        packed = f"packed={uuid.uuid4().hex}"
        rows.write.parquet(f"{self.table_dir(name)}/{packed}")
        self._made.add(f"{self.table_dir(name)}/{packed}")
        record, current = self._compaction(name), self.data_folders(name)
        if not set(folders) <= set(current):
            raise RuntimeError(f"{name} was rewritten by another job")
        number, gone = record["number"] + 1, {f.rsplit("/", 1)[-1] for f in folders}
        in_use = [n for n in record["packed"] if n not in gone] + [packed]
        written = f"{self.table_dir(name)}/_staging/{packed}.json"
        files.write_text(self.spark, written, json.dumps({"number": number, "packed": in_use, "replaced": sorted({*record["replaced"], *gone})}))
        # The rename is the moment at which readers change over; it fails if another rewrite came first.
        files.rename(self.spark, written, f"{self.table_dir(name)}/{_RECORDS}/{number:08d}.json")

    def remove_replaced(self, folders: list[str]) -> None:
        """Delete replaced folders that this object wrote; older ones are left for the storage's own clean-up."""
        for folder in folders:
            if folder in self._made:
                files.delete_own(self.spark, folder)
