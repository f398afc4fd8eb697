"""Token ids in Arrow files of equal-length sequences, for training jobs that map them into memory.

A file in Arrow's random-access format holds one row for each sequence:

- ``tokens``: fixed-size list of ids, the narrowest unsigned type that holds the vocabulary;
- ``mask``: fixed-size list of booleans, false on the padding behind the last document of a file;
- ``doc_ids`` and ``doc_at``: the documents that begin in this sequence, and where.

Documents follow each other without gaps, in ascending order of their identifier,
within a file and from file to file, and may reach over several sequences.
Lists are stored uncompressed, so a reader sees the ids in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column
from tillcraft.llm.pieces import PieceEncoder, library_encoder
from tillcraft.session import scratch_path

_LOADED: dict[int, PieceEncoder] = {}


def _encoder(content: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    key = hash(content)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceEncoder(library_encoder(Tokenizer.from_str(content), ""), fold=True)
    return _LOADED[key]


class _Writer:
    """Cuts a stream of documents into sequences and appends them to one file."""

    def __init__(self, path: str, length: int, kind: np.dtype) -> None:
        self.length, self.kind = length, kind
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64())), ("doc_at", pa.list_(pa.int32()))])
        system, inner = pafs.FileSystem.from_uri(path)
        self._sink = system.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._rest, self._ids, self._at = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, tokens: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, last: bool = False) -> None:
        tokens = np.concatenate([self._rest, tokens.astype(self.kind)])
        doc_ids = np.concatenate([self._ids, doc_ids])
        starts = np.concatenate([self._at, starts + len(self._rest)])
        rows = -(-len(tokens) // self.length) if last else len(tokens) // self.length
        whole = rows * self.length
        padding = max(0, whole - len(tokens))
        if rows:
            mask = np.arange(whole) < len(tokens)
            values = np.concatenate([tokens[:whole], np.zeros(padding, self.kind)])
            inside = starts < whole
            lists = np.concatenate([[0], np.cumsum(np.bincount(starts[inside] // self.length, minlength=rows))])
            self._file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                pa.ListArray.from_arrays(lists.astype(np.int32), doc_ids[inside]),
                pa.ListArray.from_arrays(lists.astype(np.int32), (starts[inside] % self.length).astype(np.int32)),
            ], schema=self.schema))
            doc_ids, starts = doc_ids[~inside], starts[~inside]
        self._rest, self._ids, self._at = tokens[whole:], doc_ids, starts - whole

    def close(self) -> None:
        self.add(np.zeros(0, self.kind), np.zeros(0, np.int64), np.zeros(0, np.int64), last=True)
        self._file.close()
        self._sink.close()


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """``folder`` as an address in full; one that names no store lies in the cluster's default store."""
    if "://" in folder or folder.startswith("file:"):
        return folder
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return store.rstrip("/") + folder if store and not store.startswith("file:") else f"file://{folder}"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them as token files; returns the list of files.

    The result has a row for each file: ``path, start, n_tokens, n_docs``, with
    ``start`` the number of ids in the files before it. ``folder`` is a new folder
    in a store that every executor can reach; without it, one below the session's
    checkpoint folder. ``end_id`` follows every document; null texts are empty
    documents. Rows without an identifier are not written. A task that runs again
    writes a file of its own, and only files of tasks that succeeded are listed.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    kind = np.dtype(np.uint16 if max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)
    shared = spark.sparkContext.broadcast(content)
    folder = _with_scheme(spark, folder or scratch_path(spark, "tokens"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, first, n_tokens, n_docs = None, f"{folder}/{uuid.uuid4().hex}.arrow", None, 0, 0
        for block in blocks(batches):
            if writer is None:
                writer, first = _Writer(path, length, kind), column(block, "doc_id")[0].as_py()
            ids, offsets = _encoder(shared.value)(column(block, "text"))
            ended = np.insert(ids, offsets[1:], end_id)
            writer.add(ended, column(block, "doc_id").to_numpy(), offsets[:-1] + np.arange(block.num_rows))
            n_tokens, n_docs = n_tokens + len(ended), n_docs + block.num_rows
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "n_tokens": n_tokens, "n_docs": n_docs}])

    system, inner = pafs.FileSystem.from_uri(folder)
    system.create_dir(inner, recursive=True)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).dropna(subset=["doc_id"])
    listed = scratch_path(spark, "token-files")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "path string, first bigint, n_tokens bigint, n_docs bigint").write.parquet(listed))
    # One row for each file, so few that the driver can put them in order.
    files = spark.read.parquet(listed).orderBy("first").collect()
    before, out = 0, []
    for row in files:
        out.append((row.path, before, row.n_tokens, row.n_docs))
        before += row.n_tokens
    return spark.createDataFrame(out, "path string, start bigint, n_tokens bigint, n_docs bigint")


def read_sequences(path: str) -> pa.Table:
    """The sequences of one file; on a local disk they are mapped, not read."""
    system, inner = pafs.FileSystem.from_uri(path)
    source = pa.memory_map(inner) if isinstance(system, pafs.LocalFileSystem) else system.open_input_file(inner)
    return pa.ipc.open_file(source).read_all()


def map_token_files(files: DataFrame, finish: Callable[[np.ndarray, int], dict], schema: str) -> DataFrame:
    """Read token files back, document by document.

    ``finish(ids, start)`` gets a document's ids and their number before it, and
    returns further columns. ``schema`` lists ``doc_id`` and those columns.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                table = read_sequences(file["path"])
                length = table.schema.field("tokens").type.list_size
                rest, open_id, at = [], None, file["start"]
                out = []

                def done(parts: list[np.ndarray], doc_id: int | None) -> int:
                    ids = np.concatenate(parts)
                    out.append({"doc_id": doc_id, **finish(ids, at)})
                    return len(ids)

                left = file["n_tokens"]
                for chunk in table.to_batches():
                    tokens = chunk.column("tokens").flatten().to_numpy()[:left]
                    left -= len(tokens)
                    lists = chunk.column("doc_ids")
                    row = np.repeat(np.arange(chunk.num_rows), lists.value_lengths().to_numpy())
                    starts = row * length + chunk.column("doc_at").flatten().to_numpy()
                    for doc_id, begin, before in zip(lists.flatten().to_pylist(), starts.tolist(), [0, *starts.tolist()]):
                        if open_id is not None:
                            at += done([*rest, tokens[before:begin]], open_id)
                        rest, open_id = [], doc_id
                    rest.append(tokens[starts[-1] if len(starts) else 0:])
                    if len(out) >= 10_000:
                        yield pa.RecordBatch.from_pylist(out)
                        out.clear()
                if open_id is not None:
                    done(rest, open_id)
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    return files.repartition(max(1, files.count()), "path").mapInArrow(read, schema)
