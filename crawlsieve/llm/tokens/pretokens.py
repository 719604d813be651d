"""Split text into pre-tokens. BPE never merges across pre-token boundaries."""

import numpy as np
import pyarrow as pa
import regex

from crawlsieve.llm.common.arrays import lengths_to_offsets
from crawlsieve.llm.common.characters import CodePoints

# The split pattern of the common 50,000-token byte-level vocabularies, and its contractions.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pretokens(texts: pa.Array, pattern: str) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all pattern matches as UTF-8 bytes, and each text's offsets in it."""
    if pattern == STANDARD_PATTERN:
        return _split_by_classes(CodePoints(texts))
    matches = [
        [m[0].encode() for m in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.binary())).flatten(), lengths_to_offsets(
        list(map(len, matches))
    )


def _split_by_classes(characters: CodePoints) -> tuple[pa.BinaryArray, np.ndarray]:
    """Find the matches of the standard pattern with vectorized array operations.

    Matches are runs of whitespace, letters, digits or other characters, with two special cases.
    """
    points = characters.points
    classes = characters.classes(r"\s", r"\p{L}", r"\p{N}")
    is_start = characters.run_starts(classes)
    in_same_text = np.ones_like(is_start)
    in_same_text[characters.bounds] = False

    # Split off the last character of a whitespace run that precedes non-whitespace. If it is a
    # space, it becomes the prefix of the next pre-token.
    is_whitespace = classes == 1
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & in_same_text[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = points[last_whitespace] != ord(" ")

    # A leading apostrophe and a contraction suffix form one pre-token, which ends after the suffix.
    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[in_same_text[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    split_offsets = np.flatnonzero(is_start)
    return characters.pieces(split_offsets), np.searchsorted(
        split_offsets, characters.bounds
    )
