"""Words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillcraft.llm.blocks import strings, utf8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


class Words:
    """The words of a block of texts: lower-cased runs of digits, letters and all characters beyond ASCII."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = utf8(texts)
        data = _LOWER[data]
        inside = np.concatenate([[False], _WORD[data], [False]])
        edge = inside[1:] != inside[:-1]
        # A text's first byte begins a word of its own even if the text before ends in one.
        joins = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        joins = joins[inside[joins] & inside[joins + 1]]
        at = np.flatnonzero(edge)
        self.begins = np.insert(at[0::2], np.searchsorted(at[0::2], joins), joins)
        self.ends = np.insert(at[1::2], np.searchsorted(at[1::2], joins), joins)
        self.text_offsets = offsets
        self.of_text = np.searchsorted(self.begins, offsets)
        sizes = np.concatenate([[0], np.cumsum(self.ends - self.begins)])
        self.values = strings(data[inside[1:-1]], sizes)
