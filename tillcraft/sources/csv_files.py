"""Headered CSV files: lenient string scans and replacing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read headered CSV as strings (quoted commas, doubled quotes, CRLF and
    embedded line breaks allowed), then cast the named columns.

    Columns are bound by header name, never by position; surrounding
    spaces inside fields are kept.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("escape", '"').option("quote", '"')
          .csv(path))
    for name, dtype in (types or {}).items():
        df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def csv_sink(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a headered CSV export to the folder ``path``.

    With ``replace`` the export replaces what the folder held (the caller
    asks for it); otherwise an existing folder is an error. A field holding
    a comma, quote or line break is quoted with inner quotes doubled; NULL
    is written as an empty field, and an empty string as ``""`` so the two
    stay apart.
    """
    (df.write.mode("overwrite" if replace else "errorifexists")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("quoteAll", False).option("emptyValue", '""').option("nullValue", "")
     .csv(path))
