"""Byte-level BPE encoding and decoding with rank files, through the tokenizers library."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillcraft.llm.blocks import blocks, column, ragged_index, unused_name
from tillcraft.llm.pieces import PieceEncoder, library_encoder

#: Text that a task encodes at once, and distinct pieces that it remembers: both take many times their size in memory.
BLOCK_BYTES = 2 << 20
REMEMBERED = 150_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class ByteBPE:
    """A byte-level vocabulary given as ranks: the pair with the lowest joint rank merges first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        from tokenizers import Tokenizer

        character = byte_characters()
        written = {token: "".join(character[b] for b in token) for token in ranks}
        # Every way to put a token together from two others, as any of them may come up.
        merges = [(written[token[:k]], written[token[k:]])
                  for token in sorted(ranks, key=ranks.__getitem__)
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self._tokenizer = Tokenizer.from_str(json.dumps({
            "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
            "post_processor": None, "decoder": None,
            "model": {"type": "BPE", "vocab": {written[t]: rank for t, rank in ranks.items()},
                      "merges": merges, "ignore_merges": True},
        }))
        self.encode = PieceEncoder(library_encoder(self._tokenizer, "\u0120"), remembered=REMEMBERED)
        # Decoding reverses the byte table: each id gives back its bytes.
        byte_of = {c: b for b, c in enumerate(character)}
        table = [b""] * (max(ranks.values(), default=-1) + 1)
        for text, rank in self._tokenizer.get_vocab().items():
            table[rank] = bytes(byte_of[c] for c in text)
        self._sizes = np.array([len(t) for t in table], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(table), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text.

        Bytes are joined before anyone reads them as UTF-8, so a character that
        is split over several tokens comes back whole.
        """
        sizes = self._sizes[ids]
        data = self._bytes[ragged_index(self._starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def character_offsets(self, ids: np.ndarray) -> np.ndarray:
        """First and last-plus-one character of each token of one text.

        Tokens that share a split character all name it.
        """
        sizes = self._sizes[ids]
        data = self._bytes[ragged_index(self._starts[ids], sizes)]
        nth = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before each byte
        ends = np.cumsum(sizes)
        begun = (data[np.minimum(ends - sizes, max(len(data) - 1, 0))] & 0xC0) != 0x80
        return np.stack([nth[ends - sizes] - ~begun, nth[ends]], axis=1)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank in each line)."""
    with open(path, "rb") as file:
        return file.read()


_LOADED: dict[int, ByteBPE] = {}


def _loaded(ranks: Broadcast) -> ByteBPE:
    """One vocabulary for each Python worker; it also keeps the pieces seen so far."""
    key = hash(ranks.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBPE({base64.b64decode(token): int(rank)
                                for token, rank in map(bytes.split, ranks.value.splitlines())})
    return _LOADED[key]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, token_ids array<int>`` for every row; null and empty texts have no ids.

    Ids equal those of a rank-based byte-pair encoder without special tokens.
    """
    ranks = _share(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            ids, offsets = _loaded(ranks).encode(column(block, "text"))
            yield pa.RecordBatch.from_arrays(
                [column(block, "id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def map_encoded(docs: DataFrame, ranks_path: str, finish, schema: str, columns: list[str],
                text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and let ``finish`` make result columns in the same task.

    ``finish(block, ids, offsets, decoded)`` gets the Arrow block with ``columns``,
    all ids with each text's offsets, and the decoded bytes of each text.
    """
    ranks = _share(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            bpe = _loaded(ranks)
            ids, offsets = bpe.encode(column(block, text))
            yield finish(block, ids, offsets, bpe.decode(ids, offsets))

    text = unused_name("text", columns)
    return docs.select(*columns, docs[text_col].alias(text)).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     tokens_col: str = "token_ids") -> DataFrame:
    """``id, text`` from lists of ids. Bytes that are no UTF-8 become U+FFFD; a null list gives an empty text."""
    ranks = _share(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            lists = column(block, "token_ids").fill_null([])
            ids, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
            texts = [t.decode("utf-8", "replace") for t in _loaded(ranks).decode(ids, offsets)]
            yield pa.RecordBatch.from_arrays([column(block, "id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(encoded[id_col].alias("id"), encoded[tokens_col].alias("token_ids"))
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def _share(spark: SparkSession, ranks_path: str) -> Broadcast:
    """Read on the driver and broadcast: a vocabulary file of about a megabyte, whatever the corpus."""
    return spark.sparkContext.broadcast(read_ranks(ranks_path))
