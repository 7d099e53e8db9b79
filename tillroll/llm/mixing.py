"""Mixing of document sources to target shares of words, by repeating and sampling documents.

Words are summed per source, and each source's target over its size gives a
repetition rate: every document is taken floor(rate) times, and once more with
a probability of the remaining fraction. That draw hashes the document's id with
a seed, so reruns agree. A few very long documents could pull a source far from
its target, so each source uses the seed, out of ``SEEDS``, that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, read_documents, small_side, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 48


def _draw(seed: Column) -> Column:
    """A number in [0, 1) fixed by a document's id and a seed."""
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 30)) / F.lit(float(1 << 30))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, given (source, source_size).

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and share
    ``TOTAL_SHARE`` of all words. No target exceeds ``MAX_REPEATS`` times its
    source; the excess is shared again by weight. Sources fill up in the order of
    limit over weight, so one pass over that order finds the level at which the
    rest share. Works on one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.lit(list(WEIGHTS)), F.pmod(rank, F.lit(len(WEIGHTS))).cast("int")).cast("double")
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full, open_ = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = TOTAL_SHARE * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(full), F.lit(0.0))) / F.sum("weight").over(open_)
    levels = limits.withColumn("level", level)
    shared = F.min(F.when(F.col("limit") / F.col("weight") > F.col("level"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * shared, "limit")).alias("target"))


def mixing_plan(sized: DataFrame) -> DataFrame:
    """Per source: size, target, whole repeats, fraction and seed, given (doc_id, source, size) rows."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(targets.withColumn("repeats", F.floor(rate)).withColumn("fraction", rate - F.floor(rate)))
    drawn = sized.alias("d").join(small_side(rates).alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))).select("d.*", "fraction")
    misses = drawn.groupBy("source").agg(*[F.sum(F.when(_draw(F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0) - F.col("fraction") * F.col("size")).alias(f"miss{k}") for k in range(SEEDS)])
    best = F.array_min(F.array(*[F.struct(F.abs(f"miss{k}"), F.lit(k).alias("seed")) for k in range(SEEDS)]))["seed"]
    seeds = misses.select(F.col("source").alias("of"), best.alias("seed"))
    return stored(rates.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def _copies() -> Column:
    return (F.col("repeats") + F.when(_draw(F.col("seed")) < F.col("fraction"), 1).otherwise(0)).cast("int")


def _sized(documents: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(documents.select("doc_id", "source", size.alias("size")))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as the mix repeats it.

    Needs ``doc_id``, ``source`` and ``text``. A null source is a source of its
    own. Null and empty texts count no words but are repeated like the rest of
    their source; a source without any words is left out. Rows with equal ids,
    or without one, share their draw. No rows give no rows.
    """
    plan = mixing_plan(_sized(documents)).select(F.col("source").alias("of"), F.struct("repeats", "fraction", "seed").alias("plan"))
    named = documents.select("doc_id", "source", F.struct("*").alias("row"))
    placed = named.join(small_side(plan), F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "row", "plan.*")
    return placed.select("row", F.explode(F.array_repeat(F.lit(1), _copies()))).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the whole ``documents`` table the mix takes."""
    sized = _sized(read_documents(spark, tables_dir))
    plan = mixing_plan(sized).withColumnRenamed("source", "of")
    placed = sized.join(small_side(plan), F.col("source").eqNullSafe(F.col("of")))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), "source")
