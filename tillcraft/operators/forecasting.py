"""Trends, short-term forecasts and customer segments from the sales lines.

All three reduce the lines to small per-key aggregates first (per product
and month, per product and weekday, per customer) and then compute with
closed-form expressions, so no per-key series is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.session import checkpoint_root


def revenue_trend(lines: DataFrame, start_year: int = 2017, years: int = 3) -> DataFrame:
    """Least-squares line through each product's monthly revenue.

    Months ``start_year-01`` .. are indexed t = 0 .. 12*years-1, with zero
    revenue for months without lines. With n months, the sums of t and t^2
    are constants, so slope and intercept need only sum(y) and sum(t*y) over
    the months with lines.
    """
    n = 12 * years
    st, stt = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    t = (F.year("order_date") - start_year) * 12 + F.month("order_date") - 1
    monthly = (lines.where((F.col("order_date") >= F.lit(f"{start_year}-01-01").cast("timestamp_ntz"))
                           & (F.col("order_date")
                              < F.lit(f"{start_year + years}-01-01").cast("timestamp_ntz")))
               .groupBy("product_id", t.alias("t")).agg(F.sum("sale").cast("double").alias("y")))
    sums = monthly.groupBy("product_id").agg(
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.count(F.lit(1)).cast("int").alias("months_with_sales"))
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    return sums.select("product_id", slope.alias("slope"),
                       ((F.col("sy") - slope * F.lit(st)) / F.lit(n)).alias("intercept"),
                       "months_with_sales")


def _weekday_count(start: Column, end: Column, weekday: Column) -> Column:
    """Number of days in [start, end] whose ``weekday()`` (Monday = 0) is ``weekday``."""
    offset = F.pmod(weekday - F.weekday(start), F.lit(7))
    span = F.datediff(end, start)
    return F.when(offset <= span, F.floor((span - offset) / 7) + 1).otherwise(F.lit(0))


def daily_forecast(lines: DataFrame, horizon_days: int = 28, level_days: int = 28) -> DataFrame:
    """Forecast each product's daily sales for ``horizon_days`` after the last
    sale date of the data.

    forecast(d) = level x weekday_index(weekday of d), where level is the
    product's mean daily sales over the last ``level_days`` days (days
    without sales count as zero) and weekday_index is the product's mean
    sales on that weekday divided by its mean daily sales, both over its
    whole history from its first sale. A seasonal-naive method: it keeps the
    weekly pattern, adapts to the recent level and needs no per-product loop.
    """
    checkpoint_root(lines.sparkSession)
    # One row per product and day is read three times below; the lines only once.
    daily = lines.groupBy("product_id", F.to_date("order_date").alias("d")).agg(
        F.sum("sale").cast("double").alias("y")).checkpoint()
    last_day = daily.agg(F.max("d")).first()[0]
    if last_day is None:
        return lines.sparkSession.createDataFrame(
            [], "product_id bigint, forecast_date date, forecast_sales double")
    with_last = daily.withColumn("last_day", F.lit(last_day))
    recent_from = F.date_sub("last_day", level_days - 1)
    per_product = with_last.groupBy("product_id", "last_day").agg(
        F.min("d").alias("first_day"), F.sum("y").alias("total"),
        F.sum(F.when(F.col("d") >= recent_from, F.col("y")).otherwise(0.0)).alias("recent"))
    per_product = per_product.withColumn("days", F.datediff("last_day", "first_day") + 1)
    per_weekday = daily.groupBy("product_id", F.weekday("d").alias("wd")).agg(
        F.sum("y").alias("wd_total"))
    horizon = per_product.select(
        "product_id", "first_day", "last_day", "total", "recent", "days",
        F.explode(F.sequence(F.date_add("last_day", 1),
                             F.date_add("last_day", horizon_days))).alias("forecast_date"))
    horizon = horizon.withColumn("wd", F.weekday("forecast_date"))
    joined = horizon.join(per_weekday, ["product_id", "wd"], "left")
    wd_days = _weekday_count(F.col("first_day"), F.col("last_day"), F.col("wd"))
    mean_daily = F.col("total") / F.col("days")
    wd_mean = F.coalesce(F.col("wd_total"), F.lit(0.0)) / wd_days
    index = F.when((mean_daily > 0) & (wd_days > 0), wd_mean / mean_daily).otherwise(F.lit(1.0))
    level = F.col("recent") / F.least(F.col("days"), F.lit(level_days))
    return joined.select("product_id", "forecast_date",
                         (level * index).alias("forecast_sales"))


_SEGMENTS = [
    # (segment, rule on recency, frequency and monetary scores 1..5)
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal", lambda r, f, m: (r >= 3) & (f >= 4)),
    ("Big spenders", lambda r, f, m: (r >= 3) & (m >= 4)),
    ("New", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At risk", lambda r, f, m: (r <= 2) & ((f >= 3) | (m >= 3))),
    ("Hibernating", lambda r, f, m: r <= 2),
]


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1..5 by the quintile cut points ``cuts`` (an array of four values)."""
    bucket = (F.when(value <= cuts[0], 1).when(value <= cuts[1], 2)
              .when(value <= cuts[2], 3).when(value <= cuts[3], 4).otherwise(5))
    return bucket if higher_is_better else F.lit(6) - bucket


def rfm_segments(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores per buying customer, and a segment.

    Recency is days from the customer's last purchase to the day after the
    data's last sale; frequency counts distinct orders; monetary sums sale.
    Scores are quintiles from mergeable quantile sketches (four cut points
    per measure). Segments: Champions, Loyal, Big spenders, New, At risk,
    Hibernating, else Needs attention.
    """
    per = lines.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.max(F.to_date("order_date")).alias("last_day"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sale").alias("revenue"))
    checkpoint_root(lines.sparkSession)
    # Read three times below (reference day, cut points, scores): materialise once.
    per = per.checkpoint()
    last_day = per.agg(F.max("last_day")).first()[0]
    per = per.withColumn("recency_days",
                         F.datediff(F.date_add(F.lit(last_day), 1), "last_day"))
    qs = [0.2, 0.4, 0.6, 0.8]
    # Four cut points per measure: a bounded result of mergeable sketches.
    cuts = per.agg(F.percentile_approx("recency_days", qs, accuracy).alias("rc"),
                   F.percentile_approx("orders", qs, accuracy).alias("fc"),
                   F.percentile_approx(F.col("revenue").cast("double"), qs, accuracy)
                   .alias("mc")).first()

    def arr(values):
        return F.array(*[F.lit(v) for v in (values or [0, 0, 0, 0])])

    scored = (per.withColumn("r_score", _score(F.col("recency_days"), arr(cuts["rc"]), False))
              .withColumn("f_score", _score(F.col("orders"), arr(cuts["fc"])))
              .withColumn("m_score", _score(F.col("revenue").cast("double"), arr(cuts["mc"]))))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = F.lit("Needs attention")
    for name, rule in reversed(_SEGMENTS):
        segment = F.when(rule(r, f, m), F.lit(name)).otherwise(segment)
    return scored.select("customer_id", "customer_name", "recency_days", "orders", "revenue",
                         r.cast("int").alias("r_score"), f.cast("int").alias("f_score"),
                         m.cast("int").alias("m_score"), segment.alias("segment"))

