"""Enrichment with a hot product when the dimensions are too large to
broadcast: adaptive execution splits the skewed join partition and the
result is unchanged."""

from pyspark.sql import functions as F

from tillcraft.operators.enrich import enrich_lines

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_product_join_is_split(spark):
    n = 400_000
    staged = spark.range(n).select(
        F.col("id").alias("order_id"), F.lit(1).alias("line_no"),
        F.lit("2018-05-05 10:00:00").cast("timestamp_ntz").alias("order_date"),
        # Product 101 is on 40% of the lines.
        F.when(F.col("id") % 5 < 2, F.lit(101)).otherwise(F.col("id") % 1000).alias("product_id"),
        (F.col("id") % 997).alias("customer_id"), F.lit(2).cast("bigint").alias("quantity_ordered"))
    customers = spark.range(997).select(F.col("id").alias("customer_id"),
                                        F.lit("c").alias("customer_name"),
                                        F.lit("Female").alias("gender"))
    master = spark.range(1000).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"),
        F.lit(1.5).cast("decimal(12,2)").alias("product_price"), F.lit(1).alias("supplier_id"),
        F.lit("s").alias("supplier_name"), F.lit(1).alias("store_id"),
        F.lit("t").alias("store_name"))
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        lines = enrich_lines(staged, customers, master).select("product_id", "sale")
        rows = lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == n and sum(float(r.sale) for r in rows) == n * 3.0
    assert "isFinalPlan=true" in plan
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin(skew=true)" in plan
