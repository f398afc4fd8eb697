"""Products on at least a given share of streamed lines, in bounded memory.

A Misra-Gries summary of ``k`` counters is kept as a table of at most ``k``
rows, one new version per chunk (a replayed chunk writes a new attempt). A line
counts once, also where a copy of it arrives in a later chunk. Each micro-batch
is counted exactly with a distributed aggregation, added to the summary, and pruned back to ``k`` counters by subtracting the
(k+1)-th largest count (summaries of this kind are mergeable). A count
underestimates the truth by at most (N - sum of counters) / (k + 1), so the
state never grows with the number of distinct products.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.session import checkpoint_root
from tillcraft.sources.tables import read_if_written

_STATE = "product_id BIGINT, c BIGINT"


class HeavyHitters:
    def __init__(self, spark: SparkSession, root: str, k: int = 2000):
        checkpoint_root(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.k = k

    def _versions(self) -> dict[int, tuple[str, int]]:
        """Committed summaries: batch id -> (attempt, lines so far)."""
        meta = read_if_written(self.spark, f"{self.root}/meta")
        if meta is None:
            return {}
        out: dict[int, tuple[str, int]] = {}
        for r in meta.orderBy("batch_id", "attempt").collect():  # one row per chunk
            out.setdefault(r.batch_id, (r.attempt, r.n))
        return out

    def _state(self, before: int | None = None) -> tuple[DataFrame, int]:
        versions = {v: a for v, a in self._versions().items() if before is None or v < before}
        if not versions:
            return self.spark.createDataFrame([], _STATE), 0
        v = max(versions)
        attempt, n = versions[v]
        return self.spark.read.parquet(
            f"{self.root}/counters/batch_id={v}/attempt={attempt}"), n

    def _counted_before(self, files: DataFrame, versions: dict[int, tuple[str, int]]) -> DataFrame | None:
        """Lines of earlier chunks that took in any of the landing ``files``.

        Copies share their landing file, so mostly no chunk matches and only
        the short file lists are read.
        """
        listed = read_if_written(self.spark, f"{self.root}/files")
        if listed is None:
            return None
        chunks = listed.join(files, "src_file", "left_semi").select("batch_id", "attempt").distinct()
        paths = [f"{self.root}/lines/batch_id={r.batch_id}/attempt={r.attempt}"
                 for r in chunks.collect()  # at most one row per attempt at a chunk
                 if versions.get(r.batch_id, (None,))[0] == r.attempt]
        return self.spark.read.parquet(*paths) if paths else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count one chunk of delivered lines; safe to call again for the same id."""
        versions = self._versions()
        if batch_id in versions:
            return
        attempt = f"a{uuid.uuid4().hex}"
        prev, n_prev = self._state(before=batch_id)
        part = f"batch_id={batch_id}/attempt={attempt}"
        lines = (batch.select("src_file", "src_line", "product_id").distinct()
                 .where(F.col("product_id").isNotNull()))
        counted = self._counted_before(batch.select("src_file").distinct(), versions)
        if counted is not None:
            lines = lines.join(counted, ["src_file", "src_line"], "left_anti")
        lines.write.parquet(f"{self.root}/lines/{part}")
        lines = self.spark.read.parquet(f"{self.root}/lines/{part}")
        lines.select("src_file").distinct().write.parquet(f"{self.root}/files/{part}")
        counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).checkpoint()
        n = n_prev + (counts.agg(F.sum("c")).first()[0] or 0)
        combined = (prev.unionByName(counts).groupBy("product_id")
                    .agg(F.sum("c").cast("bigint").alias("c")).checkpoint())
        top = [r.c for r in combined.orderBy(F.col("c").desc()).limit(self.k + 1).collect()]
        cut = top[-1] if len(top) > self.k else 0
        pruned = (combined.withColumn("c", F.col("c") - F.lit(cut)).where(F.col("c") > 0))
        pruned.coalesce(1).write.parquet(f"{self.root}/counters/{part}")
        # Written last: the summary of this chunk is committed.
        self.spark.createDataFrame([(n,)], "n bigint").coalesce(1).write.parquet(
            f"{self.root}/meta/{part}")

    def report(self, share: float = 0.01) -> DataFrame:
        """Every product possibly on ``share`` of the lines, with its count.

        A product is listed when its counter plus the largest possible
        undercount reaches ``share * N``.
        """
        state, n = self._state()
        total = state.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
        slack = (n - total) / (self.k + 1)
        return (state.where(F.col("c") + F.lit(slack) >= F.lit(share * n))
                .select("product_id", F.col("c").cast("double").alias("lines_estimate")))
