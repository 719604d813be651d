"""Word shingling for text similarity comparison."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import struct

from crawlsieve.llm.common import arrays


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    word_hashes = arrays.hash_bytes(arrays.to_python_list(encoded.dictionary))[
        encoded.indices.to_numpy()[is_word]
    ]
    offsets = arrays.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    ngrams = _ngram_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            sets.append(_ngram_hashes(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(ngrams[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def _ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for step in range(1, width):
        hashes = arrays.mix64(hashes[:-1]) + word_hashes[step:]
    return hashes


def shingles(text: Column | str, width: int) -> Column:
    """Return the hashes of a text's distinct shingles."""
    return arrays.map_column(
        arrays.sanitize_utf8(text), partial(_shingle_lists, width), "array<long>"
    )


def _shingle_lists(width: int, texts: pa.Array) -> pa.ListArray:
    sets = shingle_sets(texts, width)
    return arrays.to_list_array(
        np.concatenate(sets).view(np.int64),
        arrays.lengths_to_offsets(list(map(len, sets))),
    )


def count_shared_shingles(
    left_text: Column | str, right_text: Column | str, width: int
) -> Column:
    """Return the exact intersection size of two texts' shingle sets."""

    def count_shared(pairs: pa.StructArray) -> pa.Array:
        sides = (shingle_sets(texts, width) for texts in pairs.flatten())
        return pa.array(
            [len(np.intersect1d(*sets, assume_unique=True)) for sets in zip(*sides)]
        )

    pair = struct(
        arrays.sanitize_utf8(left_text).alias("one"),
        arrays.sanitize_utf8(right_text).alias("other"),
    )
    return arrays.map_column(pair, count_shared, "long")
