"""Basket mining, trend, forecast and segmentation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators import baskets as mb
from tillcraft.operators import forecasting as fc
from tillcraft.operators import retention as rt
from tillcraft.plans.warehouse import SALES_LINES_CTES, warehouse
from tillcraft.session import scratch_path
from tillcraft.sources.tables import publish


def frequent_product_sets(spark: SparkSession, folder: str,
                          min_support: float = 0.01) -> DataFrame:
    sets, _ = mb.frequent_itemsets(mb.baskets(warehouse(spark, folder).sales_lines), min_support)
    return sets


def product_association_rules(spark: SparkSession, folder: str, min_support: float = 0.01,
                              min_confidence: float = 0.1) -> DataFrame:
    sets, n = mb.frequent_itemsets(mb.baskets(warehouse(spark, folder).sales_lines),
                                   min_support)
    return mb.association_rules(sets, n, min_confidence)


def product_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return fc.revenue_trend(warehouse(spark, folder).sales_lines)


def daily_sales_forecast(spark: SparkSession, folder: str, horizon_days: int = 28) -> DataFrame:
    return fc.daily_forecast(warehouse(spark, folder).sales_lines, horizon_days)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return fc.rfm_segments(warehouse(spark, folder).sales_lines)


def predict_customer_return(spark: SparkSession, folder: str, horizon_days: int = 90,
                            target: str | None = None) -> DataFrame:
    """How likely each customer was to buy in the last ``horizon_days``, next to whether they did.

    This shows how far the scores can be trusted. The scores to act on, for the
    days after the last sale and learned from all sales, are written to ``target``.
    """
    path = target or scratch_path(spark, "customer-return")
    days = publish(rt.purchase_days(warehouse(spark, folder).sales_lines), f"{path}/purchase_days")
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "customer_id bigint, score double, bought boolean")
    publish(rt.return_scores(days, last + dt.timedelta(days=1), horizon_days).select("customer_id", "score"), f"{path}/scores")
    return rt.return_scores(days, last - dt.timedelta(days=horizon_days - 1), horizon_days)


# DuckDB statement of the trend: fitted with regr_slope over a dense
# 36-month grid in which months without lines have zero revenue.
PRODUCT_REVENUE_TREND_SQL = f"""WITH {SALES_LINES_CTES},
m AS (SELECT product_id, (year(order_date) - 2017) * 12 + month(order_date) - 1 AS t,
             CAST(sum(sale) AS DOUBLE) AS y
      FROM sales_lines WHERE order_date >= TIMESTAMP '2017-01-01'
        AND order_date < TIMESTAMP '2020-01-01' GROUP BY ALL),
grid AS (SELECT p.product_id, g.t FROM (SELECT DISTINCT product_id FROM m) p,
         range(0, 36) g(t))
SELECT grid.product_id, regr_slope(coalesce(m.y, 0), grid.t) AS slope,
       regr_intercept(coalesce(m.y, 0), grid.t) AS intercept,
       CAST(count(m.y) AS INTEGER) AS months_with_sales
FROM grid LEFT JOIN m USING (product_id, t) GROUP BY grid.product_id"""
