"""Vectorized splitting of text batches by character class."""

import numpy as np
import pyarrow as pa
import regex

from crawlsieve.llm.common.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_python_list,
)

_ASCII = 128


class CodePoints:
    """The concatenated code ``points`` of a batch, with each text's offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        encoded = to_python_list(texts.cast(pa.binary()))
        self._data = b"".join(encoded)
        self.points = np.frombuffer(self._data.decode().encode("utf-32-le"), np.uint32)
        # A character starts at every byte that is not a UTF-8 continuation byte (10xxxxxx).
        self._offsets = np.flatnonzero(
            np.frombuffer(self._data + b" ", np.uint8) & 0xC0 != 0x80
        )
        self.bounds = np.searchsorted(
            self._offsets, lengths_to_offsets(list(map(len, encoded)))
        )

    def classes(self, *patterns: str) -> np.ndarray:
        """Return the 1-based index of the last pattern each character matches, or 0 if none."""
        code_points = [
            *range(_ASCII),
            *np.unique(self.points[self.points >= _ASCII]).tolist(),
        ]
        alphabet = "".join(map(chr, code_points))
        lookup = np.zeros(code_points[-1] + 1, np.uint8)
        for class_id, pattern in enumerate(patterns, 1):
            lookup[list(map(ord, regex.findall(pattern, alphabet)))] = class_id
        return lookup.take(self.points)

    def run_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask marking each text start, each class change and the end of the batch."""
        starts = np.zeros(len(classes) + 1, bool)
        starts[1:-1] = classes[1:] != classes[:-1]
        starts[self.bounds] = True
        return starts

    def pieces(self, char_offsets: np.ndarray) -> pa.BinaryArray:
        """Return the UTF-8 byte slices between consecutive character offsets."""
        return to_binary_array(self._data, self._offsets[char_offsets])
