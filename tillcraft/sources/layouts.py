"""Headered CSV files whose columns are spelled, ordered or missing differently, read as one table."""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Stands for ``""`` while reading, as Spark would else take it for a missing value.
_EMPTY = "\ue000"


def plain_header(name: str) -> str:
    """``Order ID``, ``order_id`` and ``OrderID`` name the same column."""
    return re.sub(r"[\s_﻿]", "", name).lower()


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``header, files``: every distinct first line below ``path`` and the files that begin with it."""
    first = (spark.read.option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     "value", F.monotonically_increasing_id().alias("place"))
             .where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header")))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))


def _files_as_table(spark: SparkSession, files: list[str], width: int) -> DataFrame:
    """Files with one header as text columns ``c0``, ``c1`` and so on."""
    return (spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("emptyValue", _EMPTY).csv(files).replace(_EMPTY, ""))


def read_mixed_layouts(spark: SparkSession, path: str, required: dict[str, str],
                       optional: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of all files below ``path`` with the wanted columns, and the refused files.

    Columns are matched by name, whatever their spelling or place, and cast to the
    given types; unreadable values become null. A missing ``optional`` column is
    null. A file without a ``required`` column, or with two of that name, is
    refused whole and listed as ``file, missing_column``; the others still load.
    Files with the same header are read together, so the plan grows with the number of layouts, not of files.
    """
    wanted = {**required, **(optional or {})}
    kinds = ", ".join(f"{name} {kind}" for name, kind in wanted.items())
    rows, refused = spark.createDataFrame([], kinds), []
    for layout in file_headers(spark, path).collect():  # the file list is on the driver for any read
        names = [plain_header(name) for name in next(csv.reader([layout.header]), [])]
        places = {name: names.index(plain_header(name)) for name in wanted if names.count(plain_header(name)) == 1}
        missing = [name for name in required if name not in places]
        if missing:
            refused += [(file, name) for file in layout.files for name in missing]
            continue

        def value(name: str, places: dict[str, int] = places) -> Column:
            return F.col(f"c{places[name]}") if name in places else F.lit(None)

        rows = rows.unionByName(_files_as_table(spark, layout.files, len(names)).select(
            *(value(name).try_cast(kind).alias(name) for name, kind in wanted.items())))
    return rows, spark.createDataFrame(refused, "file string, missing_column string")
