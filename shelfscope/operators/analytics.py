"""Advanced analytics over the retail tables.

* ``abc_analysis`` - Pareto classes of products by cumulative revenue share.
* ``approx_unique_customers`` / ``approx_basket_percentiles`` - sketch-based
  dashboard measures (HyperLogLog sketches and Greenwald-Khanna quantiles).
* ``demand_forecast`` - weekly unit forecasts per store and product.
* ``churn_propensity`` - probability of no purchase in the next 90 days.
* ``sales_anomalies`` - store-days far from the store's usual revenue.
* ``customer_journey`` - each customer's basket sequence across stores,
  channels and categories.
* ``erase_customers`` - erasure requests applied to customers and sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.exprs import ladder, month_start, money, ratio, week_start
from shelfscope.functions.sequences import running_totals, sequence_within_groups
from shelfscope.sources.tables import Tables


def abc_analysis(t: Tables, days: int = 90, a_cut: float = 0.80, b_cut: float = 0.95) -> DataFrame:
    """Classify products A, B or C by their cumulative share of revenue (80/15/5 by default).

    The running share is computed with range-partitioned running totals,
    so the product list is never pulled into a single task.
    """
    rev = t.sales_last(days).groupBy("product_id").agg(money(F.sum("total_amount")).alias("revenue"))
    total = rev.agg(F.sum("revenue")).scalar()
    order = [F.col("revenue").desc(), F.col("product_id")]
    out = running_totals(rev, order, {"_cum": F.col("revenue"), "revenue_rank": F.lit(1).cast("bigint")})
    share = F.col("_cum").cast("double") / total.cast("double")
    out = out.withColumn("cumulative_share", share)
    s, r = F.col("cumulative_share"), F.col("revenue_rank")
    return out.withColumn(
        "abc_class", ladder([(r == 1, "A"), (s <= a_cut, "A"), (s <= b_cut, "B")], "C")
    ).select("product_id", "revenue", "revenue_rank", "cumulative_share", "abc_class")


def approx_unique_customers(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per store and month over the whole history, with exact line counts.

    Uses a mergeable HyperLogLog sketch (Apache DataSketches). Small sets
    stay in the sketch's exact list mode; large ones carry a relative error
    of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% by default). Sketches
    combine map-side, so no group's customers are ever gathered together.
    """
    return (
        t.sales_between()
        .filter(F.col("customer_id").isNotNull())
        .groupBy("store_id", month_start("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("approx_customers"),
        )
    )


def approx_basket_percentiles(t: Tables, days: int = 90, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store, with exact basket counts.

    Baskets are first reduced to one value per (store, transaction); the
    quantile sketch then merges map-side, so no store's baskets are
    gathered in one place.
    """
    baskets = (
        t.sales_last(days)
        .groupBy("store_id", "transaction_id")
        .agg(F.sum("total_amount").cast("double").alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return baskets.groupBy("store_id").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q")).select(
        "store_id", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ------------------------------------------------------------------ forecast
SMOOTHING_GRID = (0.1, 0.2, 0.3, 0.5, 0.8)


def _weekly_grid(sales: DataFrame, last_week: dt.date, weeks: int, min_weeks: int) -> DataFrame:
    """Weekly units per qualifying store-product over ``weeks`` weeks ending ``last_week``, zeros filled.

    A pair qualifies with lines in at least ``min_weeks`` of those weeks.
    The grid is at most ``weeks`` rows per pair.
    """
    first = last_week - dt.timedelta(weeks=weeks - 1)
    wk = (
        sales.filter(F.col("sale_date") >= F.lit(first))
        .groupBy("store_id", "product_id", week_start("sale_date").alias("week"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    pairs = wk.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_weeks)
    idx = F.sequence(F.lit(0), F.lit(weeks - 1))
    grid = pairs.select("store_id", "product_id", F.explode(idx).alias("i")).withColumn(
        "week", F.date_add(F.lit(first), F.col("i") * 7)
    )
    return grid.join(wk, ["store_id", "product_id", "week"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0.0))
    )


def elapsed_week(d: dt.date) -> float:
    """The part of the Monday week of ``d`` that is over at the end of that day."""
    return (d.weekday() + 1) / 7


def smoothed_level(alpha: F.Column, weeks: int, elapsed: float = 1.0) -> F.Column:
    """Exponentially smoothed units a week at the end of a pair's grid, as an aggregate.

    Simple exponential smoothing started at the first week has the closed
    form of a weighted mean with weights ``(1 - alpha) ** age``. Of the last
    week only the part ``elapsed`` is over, so it counts as that part of a week.
    """
    w = F.pow(F.lit(1.0) - alpha, F.lit(weeks - 1) - F.col("i"))
    length = F.when(F.col("i") == weeks - 1, elapsed).otherwise(1.0)
    return F.sum(F.col("units") * w) / F.sum(length * w)


def _levels(grid: DataFrame, weeks: int, alphas: tuple[float, ...]) -> DataFrame:
    """The smoothed level of each pair, one column per smoothing weight, all in one aggregation pass."""
    cols = [smoothed_level(F.lit(a), weeks).alias(f"_level{i}") for i, a in enumerate(alphas)]
    return grid.groupBy("store_id", "product_id").agg(*cols)


def _fit_alpha(sales: DataFrame, cutoff: dt.date, weeks: int, min_weeks: int, horizon: int) -> F.Column:
    """The smoothing weight with the least absolute error on a back-test ending at ``cutoff``.

    Returned as a scalar subquery, so the choice is made inside the plan.
    """
    last = week_start_of(cutoff)
    train_last = last - dt.timedelta(weeks=horizon)
    hist = sales.filter(F.col("sale_date") < F.lit(train_last + dt.timedelta(days=7)))
    grid = _weekly_grid(hist, train_last, weeks, min_weeks)
    actual = (
        sales.filter((F.col("sale_date") >= F.lit(train_last + dt.timedelta(days=7))) & (F.col("sale_date") <= F.lit(cutoff)))
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").cast("double").alias("_actual"))
    )
    joined = _levels(grid, weeks, SMOOTHING_GRID).join(actual, ["store_id", "product_id"], "left")
    truth = F.coalesce(F.col("_actual"), F.lit(0.0))
    span = horizon - 1 + elapsed_week(cutoff)
    errors = joined.agg(*[F.sum(F.abs(F.col(f"_level{i}") * span - truth)).alias(f"e{i}") for i in range(len(SMOOTHING_GRID))])
    pairs = F.array(*[F.struct(F.col(f"e{i}").alias("err"), F.lit(a).alias("alpha")) for i, a in enumerate(SMOOTHING_GRID)])
    return errors.select(F.array_min(pairs)["alpha"]).scalar()


def week_start_of(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def demand_forecast(
    t: Tables, horizon: int = 4, weeks: int = 12, min_weeks: int = 4, fit: bool = True
) -> DataFrame:
    """Weekly unit forecast per store and product for the ``horizon`` weeks after ``as_of``.

    Simple exponential smoothing over each pair's zero-filled weekly
    series. The smoothing weight is learned: every candidate is
    back-tested on the weeks before ``as_of`` and the one with the least
    absolute error is used (a scalar chosen inside the plan, no driver
    round trip). Intermittent series are common, so counting weeks without
    sales as zeros is what lets this beat repeating the last selling week.
    The running week counts only for the days that are over.
    """
    sales = t.sales_between()
    last = week_start_of(t.as_of)
    alpha = _fit_alpha(sales, t.as_of, weeks, min_weeks, horizon) if fit else F.lit(0.3)
    grid = _weekly_grid(sales, last, weeks, min_weeks)
    level = grid.groupBy("store_id", "product_id").agg(smoothed_level(alpha, weeks, elapsed_week(t.as_of)).alias("level"))
    ahead = F.sequence(F.lit(1), F.lit(horizon))
    return level.select(
        "store_id", "product_id", F.explode(ahead).alias("h"), F.greatest(F.col("level"), F.lit(0.0)).alias("forecast_units")
    ).select(
        "store_id", "product_id", F.date_add(F.lit(last), F.col("h") * 7).alias("week_start"), "forecast_units"
    )


def naive_forecast(t: Tables, horizon: int = 4, weeks: int = 12, min_weeks: int = 4) -> DataFrame:
    """Baseline: repeat each qualifying pair's last week with lines for every forecast week."""
    last = week_start_of(t.as_of)
    first = last - dt.timedelta(weeks=weeks - 1)
    wk = (
        t.sales_between(first)
        .groupBy("store_id", "product_id", week_start("sale_date").alias("week"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    pairs = wk.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("units", "week").alias("forecast_units")
    ).filter(F.col("_n") >= min_weeks)
    return pairs.select(
        "store_id", "product_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "forecast_units"
    ).select("store_id", "product_id", F.date_add(F.lit(last), F.col("h") * 7).alias("week_start"), "forecast_units")


# --------------------------------------------------------------------- churn
def _churn_features(sales: DataFrame, at: dt.date, days: int = 365) -> DataFrame:
    """Recency, frequency, spend, tenure and breadth per customer from lines up to ``at``."""
    start = at - dt.timedelta(days=days)
    lines = sales.filter(F.col("customer_id").isNotNull() & (F.col("sale_date") <= F.lit(at)))
    recent = lines.filter(F.col("sale_date") >= F.lit(start))
    f = recent.groupBy("customer_id").agg(
        F.datediff(F.lit(at), F.max("sale_date")).cast("double").alias("recency"),
        F.count_distinct("transaction_id").cast("double").alias("frequency"),
        F.sum("total_amount").cast("double").alias("spend"),
        F.count_distinct("sale_date").cast("double").alias("active_days"),
        F.count_distinct("store_id").cast("double").alias("stores"),
        F.count(F.when(F.col("sale_date") >= F.lit(at - dt.timedelta(days=90)), 1)).cast("double").alias("lines_90d"),
    )
    tenure = lines.groupBy("customer_id").agg(F.datediff(F.lit(at), F.min("sale_date")).cast("double").alias("tenure"))
    return f.join(tenure, "customer_id")


FEATURES = ("recency", "frequency", "spend", "active_days", "stores", "lines_90d", "tenure")


def churn_training_set(t: Tables, horizon: int = 90) -> DataFrame:
    """Examples shifted back by ``horizon`` days: features at ``as_of - horizon``, label = no line after."""
    sales = t.sales_between()
    cut = t.as_of - dt.timedelta(days=horizon)
    feats = _churn_features(sales, cut)
    later = (
        sales.filter((F.col("sale_date") > F.lit(cut)) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_seen", F.lit(1))
    )
    return feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("_seen").isNull(), 1.0).otherwise(0.0)
    ).drop("_seen")


def fit_churn_model(examples: DataFrame):
    """Fit a logistic regression on log-scaled behaviour features (Spark MLlib, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    logged = _log_features(examples)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"l_{c}" for c in FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipe.fit(logged)


def _log_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f"l_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FEATURES})


def churn_propensity(t: Tables, horizon: int = 90, model=None) -> DataFrame:
    """Probability that a customer active in the last year makes no purchase in the next ``horizon`` days.

    The model is trained on the same data shifted back by ``horizon``
    days and applied to features as of ``as_of``. Scores only customers
    present in the customers table.
    """
    model = model or fit_churn_model(churn_training_set(t, horizon))
    feats = _churn_features(t.sales_between(), t.as_of).join(t.customers.select("customer_id"), "customer_id")
    scored = model.transform(_log_features(feats))
    from pyspark.ml.functions import vector_to_array

    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


# ----------------------------------------------------------------- anomalies
def sales_anomalies(t: Tables, lookback_days: int = 28, min_days: int = 14, z_cut: float = 3.0) -> DataFrame:
    """Flag store-days whose revenue departs sharply from that store's recent normal.

    The baseline for each store-day is the mean and standard deviation of
    that store's daily revenue over the previous ``lookback_days`` days. A day
    without sales counts as one with no revenue, from the store's first sale
    on, so a store that suddenly stands still is noticed. A day is flagged when its z-score passes ``z_cut`` in either
    direction and the baseline holds at least ``min_days`` days. Works on
    store-day totals, one row per store and day.
    """
    daily = (
        t.sales_between()
        .groupBy("store_id", "sale_date")
        .agg(F.sum("total_amount").cast("double").alias("revenue"))
    )
    since = daily.groupBy("store_id").agg(F.min("sale_date").alias("_first"))
    every_day = since.select("store_id", F.explode(F.sequence("_first", F.lit(t.as_of))).alias("sale_date"))
    daily = every_day.join(daily, ["store_id", "sale_date"], "left").fillna(0.0, ["revenue"])
    daily = daily.withColumn("_day", F.unix_date("sale_date"))
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-lookback_days, -1)
    out = daily.withColumns(
        {
            "baseline_mean": F.avg("revenue").over(w),
            "baseline_std": F.stddev_samp("revenue").over(w),
            "baseline_days": F.count(F.lit(1)).over(w),
        }
    ).withColumn("z_score", ratio(F.col("revenue") - F.col("baseline_mean"), "baseline_std"))
    z = F.col("z_score")
    flagged = out.filter((F.col("baseline_days") >= min_days) & (F.abs(z) >= z_cut))
    stores = t.stores.select("store_id", "store_name", "region")
    return flagged.join(stores, "store_id", "left").select(
        "store_id", "store_name", "region", "sale_date", "revenue", "baseline_mean", "baseline_std", "baseline_days",
        "z_score", F.when(z > 0, "SPIKE").otherwise("DROP").alias("direction"),
    )


# ------------------------------------------------------------------ journeys
def customer_journey(t: Tables) -> DataFrame:
    """Each customer's sequence of baskets across stores, channels and categories over time.

    Lines are reduced to one row per basket first (store, channel, time,
    value, categories bought), so the per-customer ordering works on
    baskets, not lines. Anonymous lines are dropped before the shuffle. The
    ordering itself is distributed (``sequence_within_groups``), so one
    customer with a huge share of all baskets still spreads over many tasks.
    """
    prods = t.products.select("product_id", "category_id")
    cats = t.categories.select("category_id", "category_name")
    lines = (
        t.sales_between()
        .filter(F.col("customer_id").isNotNull())
        .join(prods, "product_id", "left")
        .join(cats, "category_id", "left")
    )
    baskets = lines.groupBy("customer_id", "transaction_id").agg(
        F.min("sale_timestamp").alias("basket_time"),
        F.min("sale_date").alias("sale_date"),
        F.min("store_id").alias("store_id"),
        F.min("channel").alias("channel"),
        money(F.sum("total_amount")).alias("basket_value"),
        F.array_sort(F.collect_set("category_name")).alias("categories"),
    )
    seq = sequence_within_groups(
        baskets, "customer_id", [F.col("basket_time"), F.col("transaction_id")], ["store_id", "channel", "sale_date"]
    )
    prev_store, prev_channel = F.col("_prev_store_id"), F.col("_prev_channel")
    return seq.withColumns(
        {
            "step": F.col("_seq").cast("int"),
            "days_since_previous": F.datediff("sale_date", "_prev_sale_date"),
            "store_switch": F.coalesce(prev_store.isNotNull() & (prev_store != F.col("store_id")), F.lit(False)),
            "channel_switch": F.coalesce(prev_channel.isNotNull() & (prev_channel != F.col("channel")), F.lit(False)),
        }
    ).select(
        "customer_id", "step", "transaction_id", "basket_time", "sale_date", "store_id", "channel", "basket_value",
        "categories", "days_since_previous", "store_switch", "channel_switch",
    )


# ------------------------------------------------------------------- erasure
PERSONAL_COLUMNS = (
    "first_name", "last_name", "email", "phone", "date_of_birth", "gender", "address", "city", "state", "postal_code",
)


def pseudonym(c: F.Column, salt: str) -> F.Column:
    """A stable pseudonym: the SHA-256 of salt and value, so joins still line up after erasure."""
    return F.concat(F.lit("X"), F.substring(F.sha2(F.concat(F.lit(salt), c), 256), 1, 24))


def erase_customers(
    customers: DataFrame, sales: DataFrame, requests: DataFrame, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Apply erasure requests (a frame of ``customer_id``) to customers and their sales history.

    Requested customers keep their row but lose every personal column and
    get a pseudonymous id; their sales lines carry the same pseudonym, so
    revenue and basket analysis still add up. Requests are matched by an
    ordinary join on the id, so any number of requests is handled; a short
    request list is broadcast by Spark's size check, a long one is joined by
    sort-merge. Anonymous lines (null customer) can never match a request,
    so they bypass the join instead of all hashing to one shuffle partition.
    """
    req = requests.select("customer_id").distinct().withColumn("_erase", F.lit(True))
    c = customers.join(req, "customer_id", "left")
    erase = F.coalesce(F.col("_erase"), F.lit(False))
    cust = c.select(
        *[
            F.when(erase, pseudonym(F.col(x), salt)).otherwise(F.col(x)).alias(x) if x == "customer_id"
            else F.when(erase, F.lit(None)).otherwise(F.col(x)).alias(x) if x in PERSONAL_COLUMNS
            else F.col(x)
            for x in customers.columns
        ],
        erase.alias("erased"),
    )
    s = sales.filter(F.col("customer_id").isNotNull()).join(req, "customer_id", "left")
    known = s.select(
        *[
            F.when(F.coalesce(F.col("_erase"), F.lit(False)), pseudonym(F.col(x), salt)).otherwise(F.col(x)).alias(x)
            if x == "customer_id" else F.col(x)
            for x in sales.columns
        ]
    )
    return cust, known.unionByName(sales.filter(F.col("customer_id").isNull()))
