"""Binary codes for unit vectors by iterative quantisation, and the keys under which near vectors meet."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits that are compared between two vectors with a common key.
CODE_BITS = 128
#: Vectors that share a key, on average.
BUCKET_ROWS = 512
#: Share of pairs just at the threshold that must have a common key, and pass the comparison of codes.
KEY_RECALL, CODE_RECALL = 0.97, 0.995
_STEPS = 25
_MOST_BITS = 1024


def _learned_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The rotation, from a random start, that brings ``vectors`` closest to the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(_STEPS):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


@dataclass(frozen=True)
class BinaryIndex:
    """Several learned rotations in a row; each key is a stretch of ``key_bits`` bits."""

    mean: np.ndarray
    rotation: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, cosine: float, seed: int = 7) -> BinaryIndex:
        """Learn from unit vectors; ``rows`` is the number of vectors to index.

        Rotations are added until pairs made to lie just at ``cosine`` share a key often
        enough. Where the data defeat that, shorter keys make it certain.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = cosine * sample + np.sqrt(1 - cosine * cosine) * aside
        key_bits = max(1, int(np.ceil(np.log2(max(rows, 1) / BUCKET_ROWS))))
        rotation = np.zeros((sample.shape[1], 0))
        while True:
            rotation = np.hstack([rotation, _learned_rotation(sample - mean, rng)])
            differ = ((sample - mean) @ rotation >= 0) != ((partners - mean) @ rotation >= 0)
            if rotation.shape[1] < CODE_BITS:
                continue
            while True:
                tables = rotation.shape[1] // key_bits
                apart = differ[:, :tables * key_bits].reshape(len(sample), tables, key_bits).any(axis=2)
                recall = 1 - np.cumprod(apart, axis=1).mean(axis=0)
                if recall[-1] >= KEY_RECALL or key_bits == 1:
                    radius = int(np.quantile(differ[:, :CODE_BITS].sum(axis=1), CODE_RECALL))
                    return cls(mean, rotation, key_bits, min(tables, int((recall < KEY_RECALL).sum()) + 1), radius)
                if rotation.shape[1] < _MOST_BITS:
                    break
                key_bits -= 1

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector: its code as 64-bit words, and one key for each table (distinct between tables)."""
        bits = (vectors - self.mean) @ self.rotation >= 0
        codes = np.packbits(bits[:, :CODE_BITS], axis=1).view(np.uint64)
        stretches = bits[:, :self.tables * self.key_bits].reshape(len(bits), self.tables, self.key_bits)
        keys = stretches @ (1 << np.arange(self.key_bits, dtype=np.int64))
        return codes, keys + (np.arange(self.tables, dtype=np.int64) << self.key_bits)
