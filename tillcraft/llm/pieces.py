"""Tokenise texts through their distinct pieces.

Byte-pair vocabularies treat every match of their split pattern separately, and
no match reaches from a visible character into the white space behind it. Text
can therefore be cut there, each distinct piece encoded once, and the ids put
back in place. Common words make up most of a corpus, so this is several times
cheaper than encoding the running text, with the same ids.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcraft.llm.blocks import ragged_index, segment_sums, strings, utf8

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions of ASCII white space right behind a visible character.

    A character that may be white space beyond ASCII (two bytes from C2, three
    from E1, E2 or E3) is no safe neighbour, so no cut is made behind one.
    """
    space = _SPACE[data]
    cut = space[1:] & ~space[:-1]
    cut[1:] &= data[:-2] != 0xC2
    cut[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return np.flatnonzero(cut) + 1


class PieceEncoder:
    """Encodes blocks of texts, and remembers up to ``remembered`` pieces across blocks.

    ``encode`` takes an array of strings and returns all their ids in a row and
    the number of ids of each. ``fold`` lower-cases A-Z and makes white space
    plain, for vocabularies that ignore both. Pieces with ``<|`` stay as they are:
    they may hold special strings, which are matched before a text is normalised.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], fold: bool = False,
                 remembered: int = 600_000) -> None:
        self._encode, self._fold, self._remembered = encode, fold, remembered
        self._known = pa.array([], pa.large_string())
        self._ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in a row, and the start and number of ids of each distinct piece."""
        found = pc.index_in(distinct, value_set=self._known)
        new = distinct.filter(found.is_null())
        at = found.fill_null(-1).to_numpy(zero_copy_only=False)
        ids, counts = self._encode(new) if len(new) else (np.zeros(0, np.int32), np.zeros(0, np.int32))
        at = np.where(at < 0, len(self._known) + np.cumsum(at < 0) - 1, at)
        all_ids, all_counts = np.concatenate([self._ids, ids]), np.concatenate([self._counts, counts])
        starts = np.cumsum(all_counts, dtype=np.int64) - all_counts
        if len(self._known) + len(new) <= self._remembered:
            self._known = pa.concat_arrays([self._known, new])
            self._ids, self._counts = all_ids, all_counts
        return all_ids, starts[at], all_counts[at]

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = utf8(texts)
        bounds = np.concatenate([offsets, cut_points(data)]) if len(data) > 3 else offsets.copy()
        bounds.sort(kind="stable")  # two sorted runs, merged
        bounds = bounds[np.concatenate([[True], bounds[1:] != bounds[:-1]])]
        if self._fold:
            special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
            piece = np.unique(np.searchsorted(bounds, special, side="right") - 1)
            as_given = ragged_index(bounds[piece], bounds[piece + 1] - bounds[piece])
            folded = _LOWER[data]
            folded[as_given] = data[as_given]
            data = folded
        return strings(data, bounds).dictionary_encode(), np.searchsorted(bounds, offsets)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets of each text's ids."""
        pieces, of_text = self._pieces(texts)
        ids, starts, counts = self._look_up(pieces.dictionary)
        order = pieces.indices.to_numpy(zero_copy_only=False)
        counts = counts[order].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids[ragged_index(starts[order], counts)], total[of_text]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        pieces, of_text = self._pieces(texts)
        counts = self._look_up(pieces.dictionary)[2]
        return segment_sums(counts[pieces.indices.to_numpy(zero_copy_only=False)], of_text)


def library_encoder(tokenizer: Tokenizer, space: str,
                    at_once: int = 1_000) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode distinct pieces with the tokenizers library, many in each call.

    Pieces of plain letters, by far the most, need no normalising or splitting and
    go straight to the vocabulary's model; ``space`` is what it has for a space
    before a word.
    """
    from tokenizers import Tokenizer

    bare = Tokenizer(tokenizer.model)

    def run(with_: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for at in range(0, len(pieces), 20 * at_once):
            groups = [pieces[k:k + at_once] for k in range(at, min(at + 20 * at_once, len(pieces)), at_once)]
            for group, found in zip(groups, with_.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
                ids.append(np.array(found.ids, np.int32))
                counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group)).astype(np.int32))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(pieces, "^ ?[A-Za-z]+$")
        ids, counts = run(bare, pc.replace_substring(pieces.filter(plain), " ", space).to_pylist())
        other_ids, other_counts = run(tokenizer, pieces.filter(pc.invert(plain)).to_pylist())
        first = plain.to_numpy(zero_copy_only=False)
        order = np.empty(len(pieces), np.int64)  # where each piece stands among the plain ones and then the others
        order[first], order[~first] = np.arange(len(counts)), len(counts) + np.arange(len(other_counts))
        ids, counts = np.concatenate([ids, other_ids]), np.concatenate([counts, other_counts])
        starts = np.cumsum(counts, dtype=np.int64) - counts
        return ids[ragged_index(starts[order], counts[order])], counts[order]
    return encode
