"""Customer and product models built on the warehouse: segments, forecasts, recommendations.

Everything is a grouped aggregation or a Spark MLlib estimator; cut-offs
that need the whole population (quantiles, the latest date) come from one
sketch or aggregate pass and are used as scalar subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.reports import invoice_values, product_monthly_units
from tillroll.specs import WarehouseTables

RFM_QUANTILES = [0.2, 0.4, 0.6, 0.8]
REPEAT_WINDOW_DAYS = 90


def _customer_orders(wh: WarehouseTables) -> DataFrame:
    """Distinct dated invoices of known customers with their value (0 when nothing is priced)."""
    hdr = (
        wh.orders.where(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_date").alias("invoice_date"))
    )
    values = invoice_values(wh.order_items, wh.products)
    return hdr.join(values, "invoice_no", "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("double"))


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1..5 by how many of the four quintile cut-offs the value exceeds."""
    above = sum(F.coalesce((value > F.get(cuts, i)).cast("int"), F.lit(0)) for i in range(len(RFM_QUANTILES)))
    return (above + 1) if higher_is_better else (5 - above)


def customer_rfm_segments(wh: WarehouseTables) -> DataFrame:
    """Recency, frequency and spend per customer, scored 1-5 by quintile, and a named segment."""
    orders = _customer_orders(wh)
    as_of = orders.agg(F.max("invoice_date")).scalar()
    facts = orders.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("invoice_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").cast("decimal(18,2)").alias("monetary"),
    )
    cuts = facts.agg(
        F.percentile_approx("recency_days", RFM_QUANTILES, 10000).alias("r"),
        F.percentile_approx("frequency", RFM_QUANTILES, 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), RFM_QUANTILES, 10000).alias("m"),
    )
    scored = facts.select(
        "*",
        _score(F.col("recency_days"), cuts.select("r").scalar(), higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), cuts.select("f").scalar()).alias("f_score"),
        _score(F.col("monetary").cast("double"), cuts.select("m").scalar()).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((f >= 4) & (r >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "lost")
        .otherwise("needs_attention")
    )
    return scored.withColumn("segment", segment)


def product_demand_forecast(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Next month's units per product from a least-squares trend over the whole history.

    The history runs from the first month with any sale to the last; a product's
    months without sales in it count as zero. The fit needs only five sums per
    product, so it is one grouped aggregation; the forecast is never below 0.
    """
    series = product_monthly_units(orders, order_items).where(F.col("stock_code").isNotNull() & F.col("month_start").isNotNull())
    first, last = series.agg(F.min("month_start"), F.max("month_start")).first()
    months = 1 if first is None else 12 * (last.year - first.year) + last.month - first.month + 1
    t = (months - 1) - F.months_between(F.lit(last).cast("date"), F.col("month_start")).cast("int")
    window = series.withColumn("t", t)
    y = F.coalesce(F.col("units"), F.lit(0)).cast("double")
    n = float(months)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    fit = window.groupBy("stock_code").agg(
        F.sum(y).alias("sum_y"),
        F.sum(y * F.col("t")).alias("sum_ty"),
        F.sum(F.when(F.col("t") == months - 1, y)).alias("last_month_units"),
    )
    slope = (F.lit(n) * F.col("sum_ty") - F.lit(sum_t) * F.col("sum_y")) / F.lit(n * sum_tt - sum_t * sum_t or 1.0)
    intercept = (F.col("sum_y") - slope * F.lit(sum_t)) / F.lit(n)
    return fit.select(
        "stock_code",
        F.add_months(F.lit(last).cast("date"), 1).alias("forecast_month"),
        F.greatest(intercept + slope * F.lit(n), F.lit(0.0)).alias("forecast_units"),
        (F.col("sum_y") / F.lit(n)).alias("avg_monthly_units"),
        F.coalesce("last_month_units", F.lit(0.0)).alias("last_month_units"),
        slope.alias("trend_per_month"),
    )



def _dense_ids(keys: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number distinct keys 0, 1, 2, ... without moving them to one task or the driver.

    ``zipWithIndex`` numbers rows partition by partition; sorting first keeps
    the numbering the same when a lost partition is recomputed.
    """
    indexed = keys.orderBy(column).rdd.map(lambda r: r[0]).zipWithIndex()
    ddl = f"{column} {dict(keys.dtypes)[column]}, {id_column} bigint"
    return keys.sparkSession.createDataFrame(indexed, ddl).select(column, F.col(id_column).cast("int").alias(id_column))


def product_recommendations(orders: DataFrame, order_items: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS on units bought."""
    bought = (
        orders.where(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull())
        .select("invoice_no", "customer_id")
        .distinct()
        .join(order_items.where(F.col("stock_code").isNotNull() & (F.col("quantity") > 0)), "invoice_no")
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    users = _dense_ids(bought.select("customer_id").distinct(), "customer_id", "user")
    items = _dense_ids(bought.select("stock_code").distinct(), "stock_code", "item")
    ratings = bought.join(users, "customer_id").join(items, "stock_code").select("user", "item", "units")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="units", implicitPrefs=True, rank=10, maxIter=10,
        regParam=0.1, alpha=1.0, coldStartStrategy="drop", seed=seed,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k).select("user", F.posexplode("recommendations").alias("pos", "r"))
    ranked = recs.select(
        "user", (F.col("pos") + 1).alias("rank"), F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score")
    )
    return ranked.join(items, "item").join(users, "user").select("customer_id", "rank", "stock_code", "score")


def _days_between(later: Column, earlier: Column) -> Column:
    """Days between two zone-less timestamps, with no time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 86_400_000_000.0


def _micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), c)


def _repeat_features(wh: WarehouseTables) -> DataFrame:
    """Per customer order: value, prior orders, days since the previous order, and the label.

    Previous and next orders are found within (customer, day) buckets and
    then across days from a per-(customer, day) summary, so even a customer
    holding a large share of all orders is split over many tasks.
    """
    orders = _customer_orders(wh).withColumn("day", F.to_date("invoice_date"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("invoice_date", "invoice_no")
    local = orders.select(
        "*",
        F.lag("invoice_date").over(in_day).alias("prev_in_day"),
        F.lead("invoice_date").over(in_day).alias("next_in_day"),
        (F.row_number().over(in_day) - 1).alias("rank_in_day"),
    )
    days = orders.groupBy("customer_id", "day").agg(
        F.min("invoice_date").alias("first_time"), F.max("invoice_date").alias("last_time"), F.count(F.lit(1)).alias("n")
    )
    # One row per customer and active day: bounded by the calendar, not by order volume.
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.select(
        "customer_id",
        "day",
        F.lag("last_time").over(by_day).alias("prev_day_last"),
        F.lead("first_time").over(by_day).alias("next_day_first"),
        (F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("orders_before_day"),
    )
    f = local.join(days, ["customer_id", "day"])
    prev = F.coalesce("prev_in_day", "prev_day_last")
    nxt = F.coalesce("next_in_day", "next_day_first")
    return f.select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        F.log1p(F.greatest(F.col("value"), F.lit(0.0))).alias("log_value"),
        (F.coalesce("orders_before_day", F.lit(0)) + F.col("rank_in_day")).cast("double").alias("prior_orders"),
        F.coalesce(_days_between(F.col("invoice_date"), prev), F.lit(365.0)).alias("days_since_prior"),
        F.month("invoice_date").cast("double").alias("month"),
        F.when(nxt.isNotNull() & (_days_between(nxt, F.col("invoice_date")) <= REPEAT_WINDOW_DAYS), 1.0)
        .otherwise(0.0)
        .alias("label"),
    )


def repeat_purchase_model(spark: SparkSession, wh: WarehouseTables, seed: int = 42) -> DataFrame:
    """Logistic model of 'orders again within 90 days', trained on earlier orders, scored on later ones.

    Only orders at least 90 days before the latest order have an observable
    label. The earliest 80% of them (by time) train the model; the rest are
    held out. Returns the held-out metrics as ``(metric, value)`` rows.
    """
    feats = _repeat_features(wh)
    latest = feats.agg(F.max("invoice_date")).scalar()
    labelled = feats.where(F.col("invoice_date") <= F.timestamp_add("DAY", F.lit(-REPEAT_WINDOW_DAYS), latest))
    split = labelled.agg(F.percentile_approx(_micros(F.col("invoice_date")), 0.8, 10000)).scalar()
    stamp = _micros(F.col("invoice_date"))
    train, test = labelled.where(stamp <= split), labelled.where(stamp > split)
    assembler = VectorAssembler(inputCols=["log_value", "prior_orders", "days_since_prior", "month"], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(labelCol="label", maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("label").alias("positive_rate"),
    ).first()
    rows = [
        ("auc", float(auc)),
        ("accuracy", float(stats["accuracy"] or 0.0)),
        ("positive_rate", float(stats["positive_rate"] or 0.0)),
        ("test_rows", float(stats["test_rows"])),
        ("train_rows", float(train.count())),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
