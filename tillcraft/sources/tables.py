"""Writing warehouse tables as Parquet folders and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillcraft.operators.numbering import sized_shuffles


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, in tasks whose number follows the size of the input."""
    with sized_shuffles(df):
        df.write.mode(mode).partitionBy(*partition_by or []).parquet(path)


def publish(df: DataFrame, path: str, mode: str = "errorifexists",
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    By default an existing table at ``path`` is an error: jobs write to new
    locations and never remove data they did not create.
    """
    write_table(df, path, mode, partition_by)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no rows were written yet.
    A table that exists but cannot be read still raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None

