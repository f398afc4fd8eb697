"""Suppliers that are one company, recognised by shared names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.components import connected_components
from tillcraft.operators.dimensions import load_suppliers


def plain_name(name: str) -> Column:
    """A name without differences of letter case and spacing; null if nothing is left."""
    spelled = F.lower(F.trim(F.regexp_replace(name, " +", " ")))
    return F.when(F.trim(F.regexp_replace(name, r"\s", " ")) != "", spelled)


def supplier_companies(product_feed: DataFrame) -> DataFrame:
    """``supplier_id, company_id, company_name, company_suppliers`` for every supplier in the feed.

    Two suppliers with an equal name, or linked by a chain of such suppliers, are
    one company. It goes by its lowest supplier id and that supplier's name. Each
    name links its suppliers to the lowest of them, so a name on very many rows
    never gathers in one task.
    """
    named = (product_feed.select("supplier_id", plain_name("supplier_name").alias("name"))
             .where("supplier_id is not null").distinct())
    lowest = named.where("name is not null").groupBy("name").agg(F.min("supplier_id").alias("other"))
    links = named.join(lowest, "name", "left").select("supplier_id", F.coalesce("other", "supplier_id").alias("other"))
    members = connected_components(links, "supplier_id", "other")
    companies = (members.groupBy("component").agg(F.count("*").alias("company_suppliers"))
                 .join(load_suppliers(product_feed).select(F.col("supplier_id").alias("component"),
                                                           F.col("supplier_name").alias("company_name")), "component"))
    return (members.join(companies, "component")
            .select(F.col("node").alias("supplier_id"), F.col("component").alias("company_id"), "company_name", "company_suppliers"))
