"""Market-basket mining: frequent product sets and association rules.

Frequent sets are found level by level (Apriori). A basket's frequent
k-sets are extended by each larger frequent item of the same basket, so
every candidate is generated once per basket that contains it, only from
sets already known to be frequent, and counted with one distributed
aggregation per level. The number of frequent k-sets is at most
sum over baskets of C(|b|, k) / (min_support * N); adaptive execution
broadcasts the sets of a level where it has measured them to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.session import checkpoint_root


def baskets(lines: DataFrame) -> DataFrame:
    """One row per (order, distinct product) of the sales lines."""
    return lines.select("order_id", "product_id").distinct()


def frequent_itemsets(basket_items: DataFrame, min_support: float = 0.01) -> tuple[DataFrame, int]:
    """All product sets in at least ``min_support`` of the baskets.

    Returns ``(sets, n)`` with ``sets`` = ``items`` (ascending ids), ``orders``
    and ``support``, and ``n`` the number of baskets.
    """
    spark = basket_items.sparkSession
    checkpoint_root(spark)
    # Every level reads the baskets again: materialise them once.
    basket_items = basket_items.checkpoint()
    n = basket_items.select("order_id").distinct().count()
    if n == 0:
        return spark.createDataFrame([], "items array<bigint>, orders bigint, support double"), 0
    need = F.lit(min_support * n)
    singles = (basket_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
               .where(F.col("orders") >= need)
               .select(F.array("product_id").alias("items"), "orders").checkpoint())
    found = [singles]
    frequent_items = singles.select(F.col("items")[0].alias("product_id"))
    occ_items = basket_items.join(frequent_items, "product_id", "left_semi").checkpoint()
    occ = occ_items.select("order_id", F.array("product_id").alias("items"))
    level = singles
    while level.limit(1).count() > 0:
        grown = (occ.join(occ_items, "order_id")
                 .where(F.col("product_id") > F.element_at("items", -1))
                 .select("order_id", F.concat("items", F.array("product_id")).alias("items")))
        level = (grown.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= need).checkpoint())
        found.append(level)
        occ = grown.join(level.select("items"), "items", "left_semi").checkpoint()
    sets = found[0]
    for f in found[1:]:
        sets = sets.unionByName(f)
    return sets.withColumn("support", F.col("orders") / F.lit(n)), n


def association_rules(sets: DataFrame, n: int, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from frequent sets (one consequent item).

    Every subset of a frequent set is frequent, so the antecedent's and the
    consequent's counts are found among the sets themselves.
    """
    multi = sets.where(F.size("items") >= 2).select("items", F.col("orders").alias("both"))
    split = (multi.select("items", "both", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("a_orders"))
    cons = (sets.where(F.size("items") == 1)
            .select(F.col("items")[0].alias("consequent"), F.col("orders").alias("c_orders")))
    return (split.join(ante, "antecedent").join(cons, "consequent")
            .select("antecedent", "consequent",
                    (F.col("both") / F.lit(n)).alias("support"),
                    (F.col("both") / F.col("a_orders")).alias("confidence"),
                    ((F.col("both") / F.col("a_orders")) / (F.col("c_orders") / F.lit(n)))
                    .alias("lift"))
            .where(F.col("confidence") >= F.lit(min_confidence)))
