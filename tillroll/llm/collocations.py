"""Phrase collocations by dynamic itemset counting.

The corpus lies in ``SHARDS`` parts that are scanned in turn, round and round. Words are
counted from the start. A longer phrase is counted as soon as the two phrases that it holds,
one without its last and one without its first word, have reached the threshold; so several
lengths are counted in one scan. Each phrase completes exactly one cycle over all shards
from where it began, which makes its count exact. The scans end when none is left to complete.

Since when a phrase counts as frequent is kept in a table of ``SLOTS`` bytes, found by hash,
which every task receives. Its size is fixed, and only slots travel over the driver, never
phrases. Phrases that share a slot may be counted for nothing but never wrongly, because a
slot once filled doesn't change. With far more frequent phrases than slots, scans get
slower; raise ``SLOTS`` then.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents, small_side, stored
from tillroll.llm.shingles import mix
from tillroll.session import scratch_dir
from tillroll.sources.files import delete_own

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
SHARDS = 3
SLOTS = 1 << 24
# Text split into words at a time; a longer document is split alone.
CHUNK_BYTES = 4 << 20

# A-Z lowered, tabs as blanks, and full stops for all marks that part a text into pieces.
_PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_PLACE = np.random.default_rng(11).integers(1, 2**63, MAX_WORDS, dtype=np.uint64) | np.uint64(1)
# ``last`` is the scan that completes a phrase's count. The row of no words counts all words of its language.
_COUNTS = "lang string, phrase string, n_words int, slot int, last int, n long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language, some megabytes at a time."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
            if size[lang] >= CHUNK_BYTES:
                yield lang, waiting.pop(lang)
                size[lang] = 0
    yield from waiting.items()


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(n_slots)).astype(np.int32)


def _counted(places: np.ndarray, codes: np.ndarray, n_words: int, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases that begin at ``places``: one place of each distinct phrase, and how often it occurs."""
    phrase = codes[places].astype(np.int64)
    for k in range(1, n_words):
        # A phrase is the number of its beginning and the code of its last word.
        phrase = phrase * n_codes + codes[places + k]
        if k < n_words - 1:
            phrase = np.unique(phrase, return_inverse=True)[1]
    _, first, counts = np.unique(phrase, return_index=True, return_counts=True)
    return places[first], counts


def _count_batches(batches: Iterator[pa.RecordBatch], scan: int, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases that are due in this scan. ``frequent`` has, per slot, the first scan after its phrase got there, or 0."""
    since_slot = frequent.value
    for lang, texts in _chunks(batches):
        tokens = pa.array(b".".join(texts).translate(_PIECES).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
        codes, words = tokens.indices.to_numpy(), tokens.dictionary
        seed = xxhash.xxh3_64_intdigest(lang)
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)
        is_word = pc.not_equal(words, b".").to_numpy(zero_copy_only=False)
        slots = _slots(hashes * _PLACE[0], len(since_slot))

        def rows(phrases: pa.Array, n_words: int, slots: np.ndarray, last: np.ndarray | int, counts: np.ndarray, lang: str = lang) -> pa.RecordBatch:
            n = len(phrases)
            columns = [pa.repeat(lang, n), phrases.cast(pa.string()), np.full(n, n_words, np.int32), slots, np.full(n, last, np.int32), counts.astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "phrase", "n_words", "slot", "last", "n"])

        if scan < SHARDS:
            counts = np.bincount(codes, minlength=len(words))
            yield rows(words.filter(pa.array(is_word)), 1, slots[is_word], SHARDS - 1, counts[is_word])
            yield rows(pa.array([b""]), 0, np.zeros(1, np.int32), 2**31 - 1, counts[is_word].sum(keepdims=True))

        since = np.where(is_word, since_slot[slots], 0)[codes]
        for n_words in range(2, MAX_WORDS + 1):
            places = np.flatnonzero((since[:-1] > 0) & (since[1:] > 0))
            if not len(places):
                break
            begun = np.maximum(since[places], since[places + 1])
            slots = _slots(sum(hashes[codes[places + k]] * _PLACE[k] for k in range(n_words)), len(since_slot))
            due = scan < begun.astype(np.int32) + SHARDS
            first, counts = _counted(places[due], codes, n_words, len(words))
            at = np.searchsorted(places, first)
            phrases = pc.binary_join_element_wise(*[words.take(pa.array(codes[first + k])) for k in range(n_words)], b" ")
            yield rows(phrases, n_words, slots[at], begun[at].astype(np.int32) + SHARDS - 1, counts)
            since = np.zeros(len(since) - 1, np.uint8)
            since[places] = np.where(since_slot[slots] > 0, np.maximum(since_slot[slots], begun), 0)


def phrase_counts(documents: DataFrame, folder: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n_words, n) of all phrases of up to ``MAX_WORDS`` words that occur ``min_count`` times.

    A row of no words holds the number of all words of its language. Needs ``lang`` and
    ``text``, both filled. Works in ``folder``, where the result lies too.
    """
    spark = documents.sparkSession
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int").alias("shard")
    documents.select("lang", "text", shard).write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/shards")
    shards = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    since, totals = np.zeros(SLOTS, np.uint8), None
    scan, last = 0, SHARDS - 1
    while scan <= last:
        frequent = spark.sparkContext.broadcast(since)
        counted = map_batches(shards.where(F.col("shard") == scan % SHARDS).select("lang", "text"), partial(_count_batches, scan=scan, frequent=frequent), _COUNTS)
        summed = (counted.unionByName(totals) if totals else counted).groupBy("lang", "phrase")
        summed = summed.agg(*[F.max(c).alias(c) for c in ("n_words", "slot", "last")], F.sum("n").alias("n"))
        summed.where((F.col("n") >= min_count) | (F.col("last") > scan)).write.parquet(f"{folder}/{scan}")
        totals = spark.read.parquet(f"{folder}/{scan}")
        extendable = totals.where((F.col("n") >= min_count) & F.col("n_words").between(1, MAX_WORDS - 1))
        slots = extendable.select("slot").distinct().toArrow()["slot"].to_numpy()
        new = slots[since[slots] == 0]
        frequent.destroy()
        scan += 1
        if len(new):
            since[new], last = scan, scan + SHARDS - 1
    return totals.select("lang", "phrase", "n_words", "n")


def _joined(words: str, first: str, n: str) -> str:
    return f"array_join(slice({words}, {first}, {n}), ' ')"


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The phrases of each language whose words belong together most, by rank.

    Needs ``lang`` and ``text``; other columns are ignored. Texts are cut at ``. , ; : ! ?``
    and line breaks; phrases have 2 to ``MAX_WORDS`` words and don't span a cut. With ``a``
    places of a phrase, ``l`` and ``r`` places of its two parts and ``n`` words in the
    language, its score is floor(1000 * a * n / (l * r)) at the cut that scores lowest. A
    phrase that only occurs within a longer one is left to that one.

    Null languages count as ``und``, null texts as empty. Repeated rows count again. A
    language without frequent phrases has no rows, nor has an empty table.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "phrases")
    counts = phrase_counts(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), folder, min_count)
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words", F.split("phrase", " ").alias("words"))

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr(_joined("words", "1", "cut")), "right": F.expr(_joined("words", "cut + 1", "n_words"))})
    part = lambda name, count: counts.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    sizes = counts.where("n_words = 0").select("lang", "n")
    parts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(small_side(sizes), "lang")
    score = F.expr("CAST(a AS DECIMAL(38, 0)) * n * 1000 div (CAST(l AS DECIMAL(38, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = parts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")

    inner = f"flatten(transform(sequence(2, n_words - 1), k -> transform(sequence(1, n_words - k + 1), i -> {_joined('words', 'i', 'k')})))"
    within = phrases.where("n_words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    ranked = own.withColumn("rank", rank).where(F.col("rank") <= top)
    result = stored(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
    delete_own(spark, folder)
    return result


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of each language of the whole ``documents`` table."""
    return collocations(read_documents(spark, tables_dir))
