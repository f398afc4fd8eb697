"""Prepare a text corpus for language-model training, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, works on
every document that the stage before kept, and returns the documents it keeps, with
the columns of ``documents``; the last one adds token ids. ``folder`` holds the
``labels`` and ``benchmark`` tables. Extra columns of ``documents`` pass through.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm import byte_bpe, decontaminate, exact_dedup, near_dedup, toxicity
from tillcraft.llm.blocks import column
from tillcraft.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from ``labels`` finds toxic go; without labels none do."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest identifier stays."""
    return exact_dedup.drop_exact_copies(docs, keep="smallest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles, one stays."""
    return near_dedup.drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Benchmark passages are cut out of the texts; the rest of each document stays."""
    cut = decontaminate.remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``token_ids``; ``text`` is what these ids decode to, which equals the text that went in."""
    def columns(block: pa.Table, ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> pa.RecordBatch:
        texts = pa.array([text.decode("utf-8", "replace") for text in decoded], pa.string())
        tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return pa.RecordBatch.from_arrays([*(column(block, name) for name in others), texts, tokens],
                                          [*others, "text", "token_ids"])

    others = [name for name in docs.columns if name != "text"]
    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.map_encoded(docs, path, columns, ", ".join([*kinds, "text string", "token_ids array<int>"]), others)
    return encoded.select(*docs.columns, "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
