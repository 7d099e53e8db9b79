"""Basket analysis: products bought together on the same invoice.

A basket is the set of distinct non-null codes of one non-null invoice.
Frequent sets and rules use Spark MLlib's parallel FP-growth, which
partitions the work by item rather than by basket. The most frequent pairs
are found with support pruning: a pair is never on more baskets than either
of its codes, so only codes that can reach the current cut-off are paired.
"""

from __future__ import annotations

import logging

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.1


def basket_items(order_items: DataFrame) -> DataFrame:
    """Distinct (invoice, code) pairs with both parts present."""
    return (
        order_items.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
        .select("invoice_no", "stock_code")
        .distinct()
    )


def baskets(order_items: DataFrame) -> DataFrame:
    """One row per basket: its codes as an array."""
    return basket_items(order_items).groupBy("invoice_no").agg(F.collect_list("stock_code").alias("items"))


def _fp_growth(order_items: DataFrame, min_support: float, min_confidence: float):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets(order_items))


def frequent_itemsets(order_items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every set of codes on at least ``min_support`` of all baskets, with its basket count."""
    model = _fp_growth(order_items, min_support, MIN_CONFIDENCE)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(
    order_items: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules ``antecedent -> consequent`` from the frequent sets, with support, confidence and lift."""
    model = _fp_growth(order_items, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )


def _codes_needed(n: int) -> int:
    """Fewest codes whose pairs number at least ``n``: smallest k with k(k-1)/2 >= n."""
    k = 2
    while k * (k - 1) // 2 < n:
        k += 1
    return k


def product_pair_counts(order_items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` pairs of different codes on most baskets, ties by code_a then code_b.

    Exact. A pair is on at most as many baskets as its rarer code, so at a
    cut-off ``t`` only codes on at least ``t`` baskets are paired within their
    baskets. ``n`` pairs can reach ``t`` only if enough codes do, which gives
    the first cut-off: the support of the k-th most frequent code. Once at
    least ``n`` pairs reach ``t``, every pair that can rank in the top ``n``
    (ties included) has been counted; otherwise ``t`` is halved.
    """
    spark = order_items.sparkSession
    items = basket_items(order_items).persist()
    support = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).persist()
    try:
        top = support.orderBy(F.desc("baskets")).limit(_codes_needed(n)).collect()
        if len(top) < 2:
            return spark.createDataFrame([], "code_a string, code_b string, invoices bigint")
        t = max(1, top[-1]["baskets"])
        while True:
            frequent = support.where(F.col("baskets") >= t).select("stock_code")
            kept = items.join(frequent, "stock_code")
            a = kept.select("invoice_no", F.col("stock_code").alias("code_a"))
            b = kept.select("invoice_no", F.col("stock_code").alias("code_b"))
            pairs = (
                a.join(b, "invoice_no")
                .where(F.col("code_a") < F.col("code_b"))
                .groupBy("code_a", "code_b")
                .agg(F.count(F.lit(1)).alias("invoices"))
                .where(F.col("invoices") >= t)
                .persist()
            )
            if t == 1 or pairs.count() >= n:
                log.info("pair cut-off settled at %d baskets", t)
                best = pairs.orderBy(F.desc("invoices"), "code_a", "code_b").limit(n).collect()
                pairs.unpersist()
                return spark.createDataFrame(best, "code_a string, code_b string, invoices bigint")
            pairs.unpersist()
            t = max(1, t // 2)
    finally:
        support.unpersist()
        items.unpersist()


# Reference SQL (DuckDB dialect) for the exact top pairs.
PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (
  SELECT DISTINCT invoice_no, stock_code FROM wh_order_items
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, COUNT(*) AS invoices
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
GROUP BY 1, 2
ORDER BY invoices DESC, code_a, code_b
LIMIT 100
"""
