"""Document quality by weak supervision: rules vote, and their reliabilities are learned without labels.

Each rule compares one statistic of a text with two limits and votes "poor",
"good" or abstains in between. Each kind of poor text shows in more than one statistic,
so the rules can be held against each other. Expectation-maximisation over the counts of vote
patterns estimates how often each rule votes "poor" on good and on poor
documents, and gives every pattern a posterior probability of good quality.
Everything per document is built from SQL functions; only the pattern counts, at
most 3 to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, read_documents, stored

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
MIN_POSTERIOR = 0.5
BLANKS = " \t\n\x0b\x0c\r"

# statistic: (limit for "good", limit for "poor"); between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "stray_marks_per_word": (0.03, 0.15),
    "marks_per_word": (0.5, 0.9),
    "repeated_line_share": (0.15, 0.35),
    "repeated_word_share": (0.15, 0.4),
    "capital_share": (0.1, 0.3),
    "vocabulary_poverty": (0.6, 0.9),
}
GOOD, POOR, ABSTAIN = 1, -1, 0
EM_STEPS = 100
# Marks in a row, or one that stands alone, as in tables of links and texts decorated with symbols.
STRAY_MARKS = r"[!-/:-@\[-`{-~]{2,}|(?<!\S)[!-/:-@\[-`{-~](?!\S)"
# Pseudo-counts (poor votes, other votes) on good and on poor documents, and (good, poor) documents.
PRIOR_ON_GOOD, PRIOR_ON_POOR, PRIOR_CLASSES = (1.0, 99.0), (3.0, 7.0), (9.0, 1.0)


def _repeated_words(windows: str, ordered: str) -> Column:
    """Words that lie in a window found elsewhere in the text too, from its windows sorted with their places."""
    places = F.array_sort(F.transform(F.filter(F.col(ordered), lambda w, i: (w["hash"] == F.get(F.col(ordered), i - 1)["hash"]) | (w["hash"] == F.get(F.col(ordered), i + 1)["hash"])), lambda w: w["at"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last"))
    step = lambda acc, at: F.struct((acc["covered"] + F.least(F.lit(3), at - acc["last"])).alias("covered"), at.alias("last"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.aggregate(places, start, step, lambda acc: acc["covered"]))


def text_statistics(documents: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The ``carried`` column and word, symbol, line and repetition counts of every whole text (null: no words)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    split = documents.select(carried, text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    windowed = split.select("*", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window).alias("windows"))
    ordered = windowed.select("*", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))).alias("ordered"))
    letters = F.array_join("words", "")
    return ordered.select(
        carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(letters).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("windows", "ordered").cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[.,;:!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(STRAY_MARKS)).alias("n_stray_marks"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
    )


def _votes(statistics: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "stray_marks_per_word": F.col("n_stray_marks") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeated_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "vocabulary_poverty": 1 - F.col("n_distinct_words") / words,
    }
    votes = [F.when(values[rule] <= good, GOOD).when(values[rule] >= poor, POOR).otherwise(ABSTAIN) for rule, (good, poor) in RULES.items()]
    return statistics.withColumn("votes", F.concat_ws(",", *[v.cast("string") for v in votes]))


def posteriors(patterns: dict[str, int]) -> dict[str, float]:
    """Posterior probability of good quality per vote pattern, from how many documents show each pattern.

    Starts from "poor if two rules say so"; a single voice is left open. How often
    each rule is right on good and on poor documents then follows from how far the
    others agree with it, so a rule that cries wolf loses its say. The pseudo-counts
    keep the two classes from trading places, and decide alone when there are few
    documents.
    """
    votes = {pattern: [int(v) for v in pattern.split(",")] for pattern in patterns}
    good = {pattern: (0.95, 0.5, 0.05)[min(2, v.count(POOR))] for pattern, v in votes.items()}
    for _ in range(EM_STEPS):
        weights = {p: (n * good[p], n * (1 - good[p])) for p, n in patterns.items()}
        totals = [sum(w[k] for w in weights.values()) + PRIOR_CLASSES[k] for k in (0, 1)]
        odds = {p: log(totals[0] / totals[1]) for p in patterns}
        for rule in range(len(RULES)):
            rates = []
            for k, (poor, other) in enumerate((PRIOR_ON_GOOD, PRIOR_ON_POOR)):
                said_poor = sum(w[k] for p, w in weights.items() if votes[p][rule] == POOR)
                said = sum(w[k] for p, w in weights.items() if votes[p][rule] != ABSTAIN)
                rates.append((said_poor + poor) / (said + poor + other))
            for p, v in votes.items():
                if v[rule] != ABSTAIN:
                    on_good, on_poor = rates if v[rule] == POOR else (1 - rates[0], 1 - rates[1])
                    odds[p] += log(on_good / on_poor)
        good = {p: 1 / (1 + exp(-max(-500.0, min(500.0, x)))) for p, x in odds.items()}
    return good


def _rated(voted: DataFrame, patterns: dict[str, int]) -> DataFrame:
    found = F.lit(None).cast("double")
    if patterns:
        found = F.create_map(*[F.lit(x) for item in posteriors(patterns).items() for x in item])[F.col("votes")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    out = voted.withColumn("base_failed", failed).withColumn("quality", found)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_POSTERIOR))


def _pattern_counts(voted: DataFrame) -> dict[str, int]:
    return {row["votes"]: row["count"] for row in voted.groupBy("votes").count().collect()}


def rate_quality(documents: DataFrame) -> DataFrame:
    """Per document: its text statistics, ``base_failed``, the ``quality`` posterior and the verdict ``kept``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A document fails
    outright with fewer than ``MIN_WORDS`` words (so null and empty texts do) or
    with over ``MAX_REPEATED_PCT`` percent of its words in repeated three-word
    windows. Repeated rows and rows without an id are rated one by one; no rows
    give no rows.
    """
    voted = stored(_votes(text_statistics(documents)))
    return _rated(voted, _pattern_counts(voted))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, that ``rate_quality`` keeps.

    Statistics are computed once to learn from and once to filter by, so the
    texts are never shuffled to meet their verdicts.
    """
    patterns = _pattern_counts(_votes(text_statistics(documents)))
    voted = _votes(text_statistics(documents.select("text", F.struct("*").alias("row")), "row"))
    # A filter on the partition number, which Catalyst does not push down, keeps
    # the statistics from being copied into the filter and computed over and over.
    rated = _rated(voted, patterns).select("row", "kept", F.spark_partition_id().alias("part"))
    return rated.where("kept AND part >= 0").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table."""
    return rate_quality(read_documents(spark, tables_dir)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
