"""Near-duplicate documents by b-bit MinHash.

Each distinct shingle set gets ``HASHES`` minima. Runs of ``BAND_ROWS`` minima
form bands, whose buckets yield candidate pairs; of every minimum, scrambled,
only the lowest ``KEPT_BITS`` bits are kept, packed into longs, and a bit count
estimates a candidate's similarity, corrected for bits that agree by chance. Candidates
that the estimate cannot rule out are confirmed on their full shingle sets.

A bucket never yields all its pairs. First its members are compared with its
smallest id only, which links almost every group of copies. Documents that share
a bucket with another component are compared with all of that component
afterwards, so no link between components is lost. Large groups are split into blocks
for this, so that no task compares more than a block with a block, and one link per
document and component leaves the join. A pair at the similarity threshold misses
every band with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, read_documents, small_side, stored
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mix, shingle_sets

MIN_SIMILARITY_PCT = 75
HASHES = 256
BANDS, BAND_ROWS = 32, 4
KEPT_BITS = 2
# Estimates have a standard error of 0.033 at the threshold; this is five of them below it, which one pair in two million misses.
MIN_ESTIMATE = 0.58
# Documents of one group that are compared in one block; larger groups are split.
BLOCK_ROWS = 256

_SLOTS = 64 // KEPT_BITS
_LOW_BITS = sum(1 << (KEPT_BITS * k) for k in range(_SLOTS))
_rng = np.random.default_rng(7)
_FACTOR = (_rng.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)[:, None]
_BAND_PLACE = _rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    keys, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for k in range(0, len(keys), 1024):
        np.minimum(least, (keys[k : k + 1024] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return least


def kept_bits(least: np.ndarray) -> np.ndarray:
    """Of each minimum ``KEPT_BITS`` bits, as small numbers.

    The low bits of a minimum depend on those of its shingle alone, alike for all
    hash functions; scrambled, different minima agree independently.
    """
    return mix(least.astype(np.uint64)) & np.uint64(2**KEPT_BITS - 1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(rows.ravel().view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        least, sizes, digests = np.zeros((n, HASHES), np.uint32), np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        for i, shingles in enumerate(shingle_sets(batch["text"])):
            if len(shingles):
                least[i], sizes[i] = minima(shingles), len(shingles)
                digests[i] = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
        bands = mix((least[:, : BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS) * _BAND_PLACE).sum(axis=2, dtype=np.uint64))
        low = kept_bits(least).reshape(n, -1, _SLOTS)
        bits = (low << (np.arange(_SLOTS, dtype=np.uint64) * np.uint64(KEPT_BITS))).sum(axis=2, dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), _lists(digests), _lists(bands), _lists(bits)], ["doc_id", "n_shingles", "digest", "bands", "bits"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [pa.array(s.view(np.int64)) for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures: agreeing slots, less those that agree by chance."""

    def differing(k: int) -> Column:
        x = a[k].bitwiseXOR(b[k])
        folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(x, s) for s in range(1, KEPT_BITS)], x)
        return F.bit_count(folded.bitwiseAND(F.lit(_LOW_BITS)))

    agree = 1 - sum(differing(k) for k in range(HASHES // _SLOTS)) / F.lit(float(HASHES))
    chance = 2.0**-KEPT_BITS
    return (agree - chance) / (1 - chance)


def _likely(a: str, b: str) -> Column:
    """Whether sizes and signatures of two rows allow them to be similar enough."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (100 * small >= MIN_SIMILARITY_PCT * large) & (estimated_similarity(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= MIN_ESTIMATE)


def _similar(a: str, b: str) -> Column:
    """Whether two columns of full shingle sets are similar enough."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= MIN_SIMILARITY_PCT * (F.size(a) + F.size(b) - both)


def _blocks(rows: str) -> Column:
    """Number of blocks for a count of rows."""
    return F.ceil(F.col(rows) / F.lit(BLOCK_ROWS))


def _block(blocks: Column | str) -> Column:
    """The block that a row belongs to, by its ``id``."""
    return F.pmod(F.xxhash64("id"), blocks)


def _each_block(blocks: Column | str) -> Column:
    """One row for every block."""
    last = (F.col(blocks) if isinstance(blocks, str) else blocks) - 1
    return F.explode(F.sequence(F.lit(0).cast("long"), last))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Reads ``pairs`` twice, so it should be a stored table. ``a`` may be in very many
    pairs: these are dealt in blocks, and its set is sent to each.
    """
    frequent = pairs.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    frequent = small_side(stored(frequent.select("a", _blocks("n").alias("blocks"))))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = pairs.withColumnRenamed("b", "id").join(frequent, "a", "left").select("a", "id", _block(blocks).alias("block"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")).join(frequent, "a", "left").select("a", "sa", _each_block(blocks).alias("block"))
    both = dealt.join(left, ["a", "block"]).join(sets, "id")
    return both.where(_similar("sa", "shingles")).select("a", F.col("id").alias("b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest id it is linked with.

    Needs ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked when they share at least ``MIN_SIMILARITY_PCT`` percent of their
    shingles; ``component_id`` is the smallest ``doc_id`` reachable over links
    and ``kept`` marks the one document of each group that stays.

    Null or wordless texts have no shingles and stay alone. Repeated rows are
    returned as often as they occur, and rows that share an id count as one
    document of the link graph. A row without an id stays alone, with a null
    ``component_id``, and is kept. No rows give no rows.
    """
    sketches = stored(map_batches(documents.select("doc_id", "text"), _sketch_batches, "doc_id long, n_shingles long, digest array<long>, bands array<long>, bits array<long>"))
    # Equal sets share everything but the id, so one row stands for all copies.
    with_set = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest = [F.col("digest")[0].alias("d0"), F.col("digest")[1].alias("d1")]
    first_of = with_set.groupBy(*digest).agg(F.min("doc_id").alias("id"))
    distinct = with_set.select("*", *digest).join(first_of, ["d0", "d1"]).where("doc_id = id").select("id", "n_shingles", "bands", "bits").dropDuplicates(["id"])

    buckets = distinct.select("id", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared.drop("n"), ["band", "key"]))
    busy = stored(distinct.join(members.select("id").distinct(), "id", "left_semi"))
    busy_texts = documents.select("doc_id", "text").join(busy.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(map_batches(busy_texts, _set_batches, "id long, shingles array<long>"))

    to_leader = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = to_leader.join(busy.alias("x"), F.col("a") == F.col("x.id")).join(busy.alias("y"), F.col("b") == F.col("y.id")).where(_likely("x", "y"))
    links = stored(_confirmed(stored(likely.select("a", "b")), sets))
    component = stored(connected_components(links))
    links = links.union(_links_between_components(members, busy, sets, component))
    component = connected_components(links)

    group = first_of.join(component, "id", "left").select("d0", "d1", F.coalesce("component", "id").alias("component"))
    out = sketches.select("doc_id", "n_shingles", *digest).join(group, ["d0", "d1"], "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component_id = F.when(F.col("doc_id").isNotNull(), component_id)
    return out.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _links_between_components(members: DataFrame, busy: DataFrame, sets: DataFrame, component: DataFrame) -> DataFrame:
    """Links (a, b) that join different components whose members share a bucket.

    Each bucket's most frequent component is its home. Members from elsewhere
    visit the home and are compared with everyone in it, each visitor once per
    home however many buckets they share. Hosts and visitors of a home meet in
    blocks, and one link per visitor and home is enough. Pairs of visitors to one
    bucket are few; the first band that they share compares them.
    """
    placed = busy.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = members.join(placed.select("id", "component"), "id").select("band", "key", "id", "component")
    counts = rows.groupBy("band", "key", "component").count()
    home = counts.groupBy("band", "key").agg(F.max_by("component", F.struct("count", "component")).alias("home"), F.count("*").alias("n")).where("n > 1").drop("n")
    visitors = stored(rows.join(home, ["band", "key"]).where("component <> home"))

    guests = visitors.select("id", "home").distinct()
    sizes = guests.groupBy("home").agg(F.count("*").alias("guests")).join(placed.groupBy(F.col("component").alias("home")).agg(F.count("*").alias("hosts")), "home")
    grid = small_side(stored(sizes.select("home", _blocks("guests").alias("guest_blocks"), _blocks("hosts").alias("host_blocks"))))
    everyone = stored(placed.drop("bands").join(sets, "id"))
    x = guests.join(grid, "home").select("id", "home", _block("guest_blocks").alias("guest_block"), _each_block("host_blocks").alias("host_block"))
    x = x.join(everyone.drop("component"), "id").alias("x")
    y = everyone.withColumnRenamed("component", "home").join(grid, "home")
    y = y.select("id", "n_shingles", "bits", "shingles", "home", _block("host_blocks").alias("host_block"), _each_block("guest_blocks").alias("guest_block")).alias("y")
    same_block = reduce(Column.__and__, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("home", "guest_block", "host_block")])
    met = x.join(y, same_block & _likely("x", "y") & _similar("x.shingles", "y.shingles"))
    to_home = met.groupBy(F.col("x.id").alias("a"), F.col("x.home").alias("home")).agg(F.min("y.id").alias("b")).select("a", "b")

    x, y = (visitors.join(busy, "id").alias(name) for name in ("x", "y"))
    earlier = F.arrays_overlap(F.slice("x.bands", 1, F.col("x.band")), F.slice("y.bands", 1, F.col("x.band")))
    same_bucket = (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key"))
    likely = x.join(y, same_bucket & (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & _likely("x", "y") & ~earlier)
    ends = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
    return to_home.union(_confirmed(stored(likely.select(*ends)), sets))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Needs ``doc_id`` and ``text``. Of rows delivered several times with one id, one
    per text stays. Rows without an id all stay, as do null and empty texts, which
    resemble nothing. No rows give no rows.
    """
    dropped = stored(near_duplicate_groups(documents).where("NOT kept").select("doc_id"))
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    # Few ids repeat, so only their rows are shuffled to find equal ones.
    repeated = stored(documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_anti").select(documents.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_documents(spark, tables_dir))
