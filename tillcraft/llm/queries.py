"""Corpus reports over a folder of tables: each applies one operator to all of ``documents``.

Every function takes ``(spark, folder)`` and reads ``<folder>/documents.parquet``.
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm import (boilerplate, byte_bpe, decontaminate, embedding_dedup, exact_dedup, language, near_dedup,
                           repeats, resampling, token_counts, token_files, toxicity)
from tillcraft.llm.blocks import column

#: Documents of more tokens do not fit the context of a small model.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, with the group's size and digest."""
    return exact_dedup.mark_exact_copies(_table(spark, folder, "documents"), keep="largest")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items they come from."""
    found = decontaminate.find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    def digests(block: pa.Table, ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> pa.RecordBatch:
        written = [",".join(map(str, ids[a:b].tolist())).encode() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.RecordBatch.from_arrays(
            [column(block, "doc_id"), pa.array(np.diff(offsets)), pa.array([hashlib.sha256(w).hexdigest() for w in written]),
             pa.array([hashlib.sha256(d).hexdigest() for d in decoded])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return byte_bpe.map_encoded(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), digests,
                                "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", ["doc_id"])


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the written token files, with a checksum read back from them."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.map_token_files(
        files, lambda ids, start: {"start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4"))},
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a small model's context."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _remainder(parts: int) -> Column:
    """The part of the corpus that a document belongs to, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document; a third of the corpus is held out of training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(_remainder(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the corpus is held out of training."""
    docs = _table(spark, folder, "documents")
    model = language.fit_language(docs.filter(_remainder(4) != 2))
    return language.predict_language(docs, model).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from each document because five or more sources share them, and a digest of what is left."""
    cleaned = boilerplate.remove_boilerplate(_table(spark, folder, "documents"), min_sites=5)
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because a smaller document has the same 50 bytes, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that looks most like the benchmark texts, with the weights of all documents."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of nine tenths, whatever their labels."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.9)
