"""Which customers will buy again soon, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stretches of days before a cutoff whose orders are counted.
RECENT_DAYS = (30, 90, 180, 365)
#: Earlier periods that the model learns from.
PAST_PERIODS = 4


def purchase_days(lines: DataFrame) -> DataFrame:
    """``customer_id, day, orders``: what the prediction needs of the sales lines, far smaller than they are."""
    return (lines.select("customer_id", F.to_date("order_date").alias("day"), "order_id").distinct()
            .groupBy("customer_id", "day").agg(F.count("*").alias("orders")))


def histories(days: DataFrame, cutoffs: list[dt.date], horizon: int) -> DataFrame:
    """One row per cutoff and customer with an earlier purchase: the history before the cutoff,
    and ``bought``, whether a purchase followed within ``horizon`` days from it on."""
    at = days.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs)))).withColumn("age", F.datediff("cutoff", "day"))
    before = F.col("age") > 0
    counts = {f"orders_{n}": F.sum(F.when(before & (F.col("age") <= n), F.col("orders")).otherwise(0)) for n in RECENT_DAYS}
    counts["orders_all"] = F.sum(F.when(before, F.col("orders")).otherwise(0))
    counts["last"] = F.min(F.when(before, F.col("age")))
    counts["first"] = F.max(F.when(before, F.col("age")))
    logs = [F.log1p(name).alias(name) for name in counts]
    rate = F.log1p(F.col("orders_all") * horizon / (F.col("first") + horizon)).alias("rate")
    return (at.where(F.col("age") > -horizon).groupBy("cutoff", "customer_id")
            .agg(*(total.alias(name) for name, total in counts.items()), F.max(~before).alias("bought"))
            .where(F.col("first").isNotNull()).select("cutoff", "customer_id", "bought", *logs, rate))


def return_scores(days: DataFrame, cutoff: dt.date, horizon: int = 90) -> DataFrame:
    """``customer_id, score, bought`` of everyone who bought before ``cutoff``.

    ``score`` is the estimated probability of a purchase in the ``horizon`` days
    from ``cutoff`` on. A logistic regression learns it from the periods of the
    same length before, so purchases from ``cutoff`` on never change a score. Where
    no customer is old enough to learn from, every score is 0.5.
    """
    past = [cutoff - dt.timedelta(days=horizon * n) for n in range(1, PAST_PERIODS + 1)]
    known = histories(days.where(F.col("day") < F.lit(cutoff)), past, horizon)
    now = histories(days, [cutoff], horizon)
    if known.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("score"), "bought")
    inputs = [name for name in now.columns if name not in ("cutoff", "customer_id", "bought")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(labelCol="label", family="binomial", regParam=1e-3)]).fit(
            known.withColumn("label", F.col("bought").cast("double")))
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("score"), "bought")
