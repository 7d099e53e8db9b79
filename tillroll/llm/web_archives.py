"""Web captures in WARC files: written by Spark tasks, read back and joined into transactions.

A capture is three records: the request, the response and metadata, the last two
of which name the response in WARC-Concurrent-To. A page whose body another page
has too is stored once; the others are revisit records that refer to it. Every
record is a gzip member of its own, as archive tools expect.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, stored
from tillroll.session import scratch_dir

MIN_SHARED_BYTES = 1000
RECORD_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "urn:tillroll:capture")
CAPTURED_AT = "1970-01-01T00:00:00Z"
# Content handed back to Spark at a time.
READ_BYTES = 8 << 20
RECORD = pa.schema([("capture", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("digest", pa.string()), ("refers_to", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("content", pa.binary())])


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(RECORD_NAMES, repr(parts)).urn}>"


def record_bytes(kind: str, record_id: str, content: bytes, **fields: str | None) -> bytes:
    """One compressed record; fields without a value are left out, and line breaks in values are escaped."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": CAPTURED_AT} | {f"WARC-{k.replace('_', '-')}": v for k, v in fields.items()}
    lines = [f"{k}: {v.replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in named.items() if v]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}", "", ""])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + content + b"\r\n\r\n") + packer.flush()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of an archive, one at a time."""
    with gzip.open(file) as records:
        while line := records.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError("not a WARC record")
            head = {}
            while (line := records.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                head[name] = value
            content = records.read(int(head["Content-Length"]))
            if records.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record is cut short")
            yield head, content


def _capture(page_id: int | None, url: str | None, html: bytes, original: int | None, original_url: str | None) -> Iterator[bytes]:
    """The records of one page; ``original`` is the page that holds the same body, at ``original_url``."""
    digest = hashlib.sha1(html).hexdigest()
    own = _record_id(page_id, url, digest)
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    yield record_bytes("request", _record_id(own, "request"), b"GET / HTTP/1.1\r\n\r\n", Concurrent_To=own, Target_URI=url)
    if original is None or original == page_id:
        yield record_bytes("response", own, answer + html, Target_URI=url, Payload_Digest=f"sha1:{digest}")
    else:
        yield record_bytes("revisit", own, answer, Target_URI=url, Payload_Digest=f"sha1:{digest}", Refers_To=_record_id(original, original_url, digest), Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    about = f"payload-length: {len(html)}\r\n" + (f"page-id: {page_id}\r\n" if page_id is not None else "")
    yield record_bytes("metadata", _record_id(own, "metadata"), about.encode(), Concurrent_To=own, Target_URI=url)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the captures of all pages below ``folder`` and list the files (path).

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Of equal
    bodies of at least ``MIN_SHARED_BYTES`` that of the largest ``page_id`` is
    stored, and the other pages revisit it. Null html is an empty body and a null
    url is left out. Equal rows are one capture; rows without an id never revisit
    others. No rows give no files. A repeated task writes a file of its own, and
    only the listed ones count.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.select("page_id", "url", body.alias("html")).withColumn("digest", F.sha1("html"))
    large = whole.where((F.length("html") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
    shared = large.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz", None
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "original", "original_url")), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                for record in _capture(*(value.as_py() for value in row)):
                    out.write(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    placed = whole.join(shared, "digest", "left").select("page_id", "url", "html", *(F.when(F.col("page_id").isNotNull(), F.col(f"original.{c}")).alias(name) for c, name in (("page_id", "original"), ("url", "original_url"))))
    return stored(map_batches(placed, write, "path string"))


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the listed archives, each archive read by one task.

    ``capture`` is the record that a record is concurrent to, or itself. The
    digest of a response is checked against its content.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for head, content in read_records(file):
                    row = {"capture": head.get("WARC-Concurrent-To", head["WARC-Record-ID"]), "type": head["WARC-Type"], "uri": head.get("WARC-Target-URI"), "refers_to": head.get("WARC-Refers-To")}
                    if "WARC-Payload-Digest" in head:
                        row["digest"] = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if row["type"] == "metadata":
                        about = dict(line.split(": ") for line in content.decode().splitlines())
                        row |= {"page_id": int(about["page-id"]) if "page-id" in about else None, "payload_bytes": int(about["payload-length"])}
                    elif row["type"] == "response":
                        content = content.partition(b"\r\n\r\n")[2]
                        if hashlib.sha1(content).hexdigest() != row["digest"]:
                            raise ValueError(f"the body of {row['capture']} does not match its digest")
                    rows.append(row | {"content": content})
                    held += len(content)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    schema = "capture string, type string, uri string, digest string, refers_to string, page_id long, payload_bytes long, content binary"
    return map_batches(files.repartition(max(1, files.count()), "path"), read, schema)


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture with its request, answer and metadata records, and the page that a revisit refers to.

    The records of a capture meet in one aggregation over the id that they are
    concurrent to; one that is missing is null. Without a ``content`` column, which
    is by far the widest, captures are joined by their headers alone.
    """

    def record(*kinds: str, fields: tuple[str, ...]):
        return F.max(F.when(F.col("type").isin(*kinds), F.struct(*[f for f in fields if f in records.columns])))

    captures = records.groupBy("capture").agg(
        record("request", fields=("uri", "content")).alias("request"),
        record("response", "revisit", fields=("type", "uri", "digest", "refers_to", "content")).alias("answer"),
        record("metadata", fields=("page_id", "payload_bytes")).alias("metadata"),
    )
    # Pages are looked up among the few ids that revisits refer to, one row each.
    referred = records.where("type = 'revisit'").select(F.col("refers_to").alias("capture")).distinct()
    pages = records.where("type = 'metadata'").join(referred, "capture", "left_semi").groupBy(F.col("capture").alias("original")).agg(F.max("page_id").alias("refers_to"))
    return captures.join(pages, F.col("answer.refers_to") == F.col("original"), "left").drop("original")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report what the archives hold for each page."""
    files = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), scratch_dir(spark, "archives"))
    # Reading has checked every body against its digest, so the report needs only the headers.
    found = transactions(read_archives(files).drop("content"))
    return found.select("metadata.page_id", "metadata.payload_bytes", F.col("answer.digest").alias("payload_digest"), F.col("answer.type").alias("record_type"), "refers_to")
