"""Remove lines that many sites share, such as licence notes, menus and disclaimers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^12 registers are off by less than 2% in two cases of three.
SKETCH_BITS = 12
SKETCH_ERROR = 0.02


def _lines(docs: DataFrame, text_col: str, *kept: str) -> DataFrame:
    """One row for each line that is not blank; a line is told by two hashes of its whole text."""
    return (docs.select(*kept, F.posexplode(F.split(F.col(text_col), "\n")).alias("line_at", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select(*kept, "line_at", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")))


def boilerplate_lines(docs: DataFrame, min_sites: int = 5, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """``line_hash, line_check, n_sites`` of lines on ``min_sites`` or more different sites.

    A HyperLogLog sketch of the sites of each line comes out of one aggregation.
    Lines whose estimate is within four standard errors of the limit are counted
    exactly. Rows without a site do not count towards the spread.
    """
    lines = _lines(docs.filter(F.col(site_col).isNotNull()), text_col, site_col)
    sketched = (lines.groupBy("line_hash", "line_check")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(site_col).cast("string"), SKETCH_BITS)).alias("n_sites")))
    margin = max(1.0, 4 * SKETCH_ERROR * min_sites)
    near = F.abs(F.col("n_sites") - min_sites) <= margin
    exact = (lines.join(sketched.filter(near).select("line_hash", "line_check"), ["line_hash", "line_check"], "left_semi")
             .select("line_hash", "line_check", site_col).distinct()
             .groupBy("line_hash", "line_check").agg(F.count("*").alias("n_sites")))
    return sketched.filter(~near).union(exact).filter(F.col("n_sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` without boilerplate lines, and with ``n_lines`` and ``n_removed``.

    The first copy of a line goes as well as the others. Every row stays, also one
    whose text becomes empty; null texts stay null and have no lines. Lines of white
    space only, such as the blank ones of texts with CRLF line ends, are never
    boilerplate. Texts may have any number of lines. Further columns may have any
    name; earlier ``n_lines`` and ``n_removed`` give way to the new ones.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    key = ["text_hash", "text_check"]
    hashes = [F.xxhash64("text").alias("text_hash"), F.hash("text").alias("text_check")]
    cut = (_lines(texts.select("text", *hashes), "text", *key)
           .join(boilerplate_lines(texts, min_sites, "site", "text"), ["line_hash", "line_check"], "left_semi")
           .groupBy(*key).agg(F.collect_set("line_at").alias("cut")))
    # The lines that stay are found by a set difference and then by their place, so a text costs time in proportion to its lines.
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut"), lambda at: F.get("lines", at))
    names = [name for name in docs.columns if name not in ("n_lines", "n_removed")]
    others = F.struct(*(F.col(f"`{name}`") for name in names if name != text_col))
    return (docs.select(others.alias("doc"), F.col(text_col).alias("text"))
            .select("doc", "text", *hashes).join(cut, key, "left")
            .withColumn("lines", F.split("text", "\n"))
            .select("doc", F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                    F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("n_removed"))
            .select(*(F.col("text").alias(name) if name == text_col else F.col("doc")[name].alias(name) for name in names),
                    "n_lines", "n_removed"))
