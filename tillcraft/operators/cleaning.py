"""Column conformance for landed files whose layout drifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, turning inner spaces into ``_``
    (``Order Date`` and ``Order_Date`` both become ``order_date``)."""
    return df.toDF(*["_".join(c.strip().lower().split()) for c in df.columns])


def conform_columns(df: DataFrame, required: dict[str, str],
                    optional: dict[str, str] | None = None) -> DataFrame:
    """Cast the ``required`` columns (name -> type) and add missing ``optional``
    ones as typed NULL columns.

    A missing required column raises ``ValueError``: the load for that file
    stops rather than guessing. Missing optional columns drop no rows.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    out = df
    for name, dtype in required.items():
        out = out.withColumn(name, F.col(name).cast(dtype))
    for name, dtype in (optional or {}).items():
        out = out.withColumn(name, F.col(name).cast(dtype) if name in df.columns
                             else F.lit(None).cast(dtype))
    return out
