"""Token counts of whole texts, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column
from tillcraft.llm.pieces import PieceEncoder, library_encoder

#: Documents of more characters are encoded in chunks of this size.
CHUNK_CHARS = 1 << 15
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 256


def _stable(text: str, at: int) -> bool:
    """Whether the split pattern always ends a match before ``text[at]``.

    It does so at white space behind any other character, and, for scripts without
    spaces, where a letter is followed by punctuation of that script.
    """
    if text[at] in " \t\n\r\v\f":
        return not text[at - 1].isspace()
    return text[at] > "\x7f" and text[at - 1].isalpha() and unicodedata.category(text[at])[0] == "P"


def chunked_count(text: str, encode: Callable[[str], list[tuple[int, int]]], chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, from encodings of overlapping chunks.

    ``encode`` returns the character offsets of each token. Two neighbours are
    spliced at the first position in their overlap where both begin a token and
    where no match of the split pattern can reach across; from there on, the
    right one equals the encoding of the whole text. If the overlap has none, the
    left chunk grows until there is one or the text ends.
    """
    total, begin = 0, 0  # ``begin`` is a proven boundary
    while True:
        reach = overlap
        while True:
            end = min(len(text), begin + chunk + reach)
            left = np.array(encode(text[begin:end]), np.int64).reshape(-1, 2)[:, 0] + begin
            if end == len(text):
                return total + len(left)
            # The last token may be cut short, so the right neighbour has to agree.
            right_begin = end - reach
            right = np.array(encode(text[right_begin:end]), np.int64).reshape(-1, 2)[:, 0] + right_begin
            common = np.intersect1d(left, right)
            splice = next((int(at) for at in common if at > right_begin and _stable(text, int(at))), None)
            if splice is not None:
                break
            reach *= 4
        total += int(np.searchsorted(left, splice))
        begin = splice


_LOADED: dict[int, tuple] = {}


def _tools(content: str) -> tuple:
    from tokenizers import Tokenizer

    key = hash(content)
    if key not in _LOADED:
        _LOADED.clear()
        tokenizer = Tokenizer.from_str(content)
        _LOADED[key] = (PieceEncoder(library_encoder(tokenizer, "\u0120")),
                        lambda text: tokenizer.encode(text, add_special_tokens=False).offsets)
    return _LOADED[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row, as a byte-level vocabulary in tokenizers format encodes it.

    Special strings inside a text count as the library treats them by default.
    Null texts count as empty. Documents of more than ``chunk`` characters go
    through :func:`chunked_count`, so memory follows the chunk and not the document.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            pieces, offsets = _tools(shared.value)
            texts = column(block, "text").fill_null("")
            huge = pc.greater(pc.utf8_length(texts), chunk)
            n_tokens = pieces.count(pc.if_else(huge, "", texts))
            for at in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                n_tokens[at] = chunked_count(texts[int(at)].as_py(), offsets, chunk)
            yield pa.RecordBatch.from_arrays(
                [column(block, "id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col))
