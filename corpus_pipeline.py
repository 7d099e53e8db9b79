"""Turns raw documents into packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import redact_personal_data
from tillroll.llm.quality_rules import keep_good_documents
from tillroll.llm.tokens import vocabulary_path
from tillroll.session import scratch_dir
from tillroll.sources.files import delete_own


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew if the table holds that count."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its target share."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and deal their ids to sequences of one length."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", remove_near_duplicates),
    ("personal data", redact),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table.

    Each result is written to the shared scratch folder and read again by the next
    stage, after which it is removed; the last one stays.
    """
    folder, docs = scratch_dir(spark, "corpus"), read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            delete_own(spark, f"{folder}/{number - 1}")
    return docs
