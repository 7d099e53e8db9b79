"""Audit of how far the vocabulary of each source lies from other sources and from its language as a whole.

One ``bytes.translate`` lowers A-Z and turns everything between terms into blanks, and
``bytes.split`` and a ``Counter`` per document give its terms. Each task adds up the
documents of a source before anything is shuffled, so a frequent term makes one row
per task and source, however many documents hold it.

Shares are whole billionths, smoothed so that every term has one in every source, and
all arithmetic is exact. Sources are compared in blocks of terms: a task fills a matrix
of terms by sources, most of it the share of an absent term, and yields one sum per pair
of sources. So the rows shuffled grow with the sources, not with the terms they share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents, small_side, stored

MIN_DOCUMENTS = 10
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 10
# Counted terms that a task holds before it passes them on.
HELD_TERMS = 500_000
# Shares of terms in sources that one task compares, and cells of its matrix at a time.
BLOCK_SHARES, MATRIX_CELLS = 50_000, 2_000_000

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def document_terms(text: bytes) -> Counter[bytes]:
    """How often each term, a run of letters A-Z or non-ASCII characters, occurs in a UTF-8 text."""
    return Counter(text.translate(_TERM_BYTES).split())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (places, documents) in groups.items():
            n = len(places)
            terms = pa.array(places.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), n), terms, pa.repeat(pa.scalar(source), n), pa.array(places.values(), pa.int64()), pa.array([documents[t] for t in places], pa.int64())],
                ["lang", "term", "source", "n", "docs"],
            )
        groups.clear()

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            places, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            terms, before = document_terms(text.as_py()), len(places)
            places.update(terms)
            documents.update(terms.keys())
            held += len(places) - before
            if held > HELD_TERMS:
                yield from passed_on()
                held = 0
    yield from passed_on()


def _share(count: str | int, total: str) -> Column:
    """1 + floor(SHARE_UNIT * (count + 2) / total), exact for any long."""
    return F.expr(f"1 + CAST({SHARE_UNIT} AS DECIMAL(10, 0)) * ({count} + 2) div greatest({total}, 1)")


def _compare_sources(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of divergence over one block's terms, for every two sources of a language.

    ``shares`` holds the terms that occur, ``sources`` every source with the share
    of a term that does not occur there.
    """
    absent, n = sources["share"].to_numpy(), sources.num_rows
    terms = shares["term"].combine_chunks().dictionary_encode()
    column = pc.index_in(shares["source"], value_set=sources["source"].combine_chunks()).to_numpy()
    row, share = terms.indices.to_numpy(), shares["share"].to_numpy()
    by_row = np.argsort(row, kind="stable")
    row, column, share = row[by_row], column[by_row], share[by_row]
    sums, step = np.zeros((n, n), np.int64), max(1, MATRIX_CELLS // n)
    for first in range(0, len(terms.dictionary), step):
        here = slice(*np.searchsorted(row, [first, first + step]))
        matrix = np.tile(absent, (min(step, len(terms.dictionary) - first), 1))
        matrix[row[here] - first, column[here]] = share[here]
        for k in range(n):
            one = matrix[:, k : k + 1]
            sums[k] += ((matrix - one) ** 2 // (matrix + one)).sum(axis=0)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    names = sources["source"].combine_chunks()
    return pa.table([pa.repeat(sources["lang"][0], len(a)), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[a, b])], names=["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame) -> DataFrame:
    """Divergence of each source from the other sources of its language, and the terms that set it apart.

    Needs ``text``, ``lang`` and ``source``; other columns are ignored. With p and q the
    shares of a term, its divergence is floor((p - q)^2 / (p + q)). Rows of part
    ``pair`` rank all other sources of the language by the sum over its kept terms,
    those in at least ``MIN_DOCUMENTS`` documents. Rows of part ``term`` rank the
    ``TOP_TERMS`` terms that are more frequent in the source than in its language.

    Null texts, languages and sources count as empty strings. A source without terms is
    compared like any other; a language with one source has no pairs. Repeated rows are
    documents of their own. No rows give no rows.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = map_batches(texts, _count_batches, "lang string, term string, source string, n long, docs long")
    # One shuffle by term serves both the sums per source and those over all sources.
    summed = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    summed = summed.select("lang", "term", "source", "n", F.sum("n").over(everywhere).alias("lang_n"), F.sum("docs").over(everywhere).alias("docs"))
    kept = stored(summed.where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"))

    of_lang = kept.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"), F.sum("n").alias("lang_total"), F.count("*").alias("n_shares"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = texts.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    blocks = F.expr(f"1 + n_shares div {BLOCK_SHARES}").alias("blocks")
    sizes = stored(sizes.select("lang", "source", (F.col("total") + 2 * F.col("n_terms")).alias("total"), (F.col("lang_total") + 2 * F.col("n_terms")).alias("lang_total"), blocks))

    shares = kept.join(small_side(sizes), ["lang", "source"])
    shares = shares.select("lang", "term", "source", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"), F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    absent = sizes.select("lang", "source", _share(0, "total").alias("share"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    compared = shares.drop("lang_share").groupBy("lang", "block").cogroup(absent.groupBy("lang", "block")).applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    apart = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), apart.alias("value"))
    ranked = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    parts = ranked(pairs).withColumn("part", F.lit("pair")).unionByName(ranked(terms).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term")))
    return parts.select("lang", "source", "part", "item", "value", "rank")


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of the whole ``documents`` table."""
    return source_divergence(read_documents(spark, tables_dir))
