"""Runs of words as CRC-32 buckets, for a block of texts at once."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from tillcraft.llm.blocks import utf8
from tillcraft.llm.words import Words


def _after(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit checksums, given by its value for each byte at each place."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_bytes(powers: int = 40) -> list[np.ndarray]:
    """How 2^k zero bytes behind a text change its checksum, for each k."""
    byte = np.arange(256, dtype=np.uint32)
    rest = byte.copy()
    for _ in range(8):
        rest = np.where(rest & 1, rest >> 1 ^ np.uint32(0xEDB88320), rest >> 1)
    tables = [np.stack([rest, byte, byte << 8, byte << 16]).astype(np.uint32)]
    for _ in range(powers - 1):
        tables.append(_after(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_bytes()


def joined(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each left text followed by its right text, from both checksums and the right one's bytes."""
    left = left.copy()
    for power in range(int(right_sizes.max(initial=0)).bit_length()):
        at = np.flatnonzero(right_sizes >> power & 1)
        left[at] = _after(_ZEROS[power], left[at])
    return left ^ right


class RunBuckets:
    """For each text: the buckets of all its runs of one to ``longest`` words, joined by a space."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int) -> None:
        words = Words(texts)
        coded = words.values.dictionary_encode()
        which = coded.indices.to_numpy(zero_copy_only=False)
        data, offsets = utf8(coded.dictionary)
        raw = data.tobytes()
        spelled = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        alone = np.array([zlib.crc32(word) for word in spelled], np.uint32)[which]
        spaced = np.array([zlib.crc32(b" " + word) for word in spelled], np.uint32)[which]
        sizes = (np.diff(offsets) + 1)[which]
        self.n_words = np.diff(words.of_text)
        text = np.repeat(np.arange(len(self.n_words)), self.n_words)
        runs, self.parts = alone, [(text, alone % buckets)]
        for more in range(1, longest):
            runs = joined(runs[:-1], spaced[more:], sizes[more:])
            inside = text[more:] == text[:-more]  # a run ends with its text
            self.parts.append((text[more:][inside], runs[inside] % buckets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of ``values[bucket]`` over its runs; exact for integers below 2^53."""
        return sum(np.bincount(text, values[bucket], len(self.n_words)) for text, bucket in self.parts).astype(np.int64)

    def counts(self, buckets: int) -> np.ndarray:
        return sum(np.bincount(bucket, minlength=buckets) for _, bucket in self.parts)
