"""Encode text to token ids and decode it again, using a given BPE rank table.

Each distinct pre-token in a batch goes through a two-tier lookup. A minimal perfect hash resolves
those that are a single token. The others are merged from their bytes, lowest rank first, with a
heap over a linked list, which takes O(n log n) even for multi-megabyte pre-tokens.
"""

import base64
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from crawlsieve.llm.common import arrays
from crawlsieve.llm.tokens.perfect_hash import PerfectHash
from crawlsieve.llm.tokens.pretokens import STANDARD_PATTERN, split_pretokens

# Per-worker merge cache limits: max entries and max pre-token length. About 50 MB when full.
_REMEMBERED, _REMEMBERED_BYTES = 300_000, 32


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE column functions for a vocabulary without special tokens. A token's rank is its id.

    The functions are row-wise and need no shuffle, so duplicate rows, other columns and empty
    tables do not affect them. Null and empty texts encode to an empty array, and long texts are
    not truncated. Among pairs of equal rank, the leftmost merges first.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: dict[bytes, int],
        pattern: str = STANDARD_PATTERN,
    ):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self._ranks, self._pattern = ranks, pattern
        keys = arrays.hash_bytes(list(ranks))
        self._hash = PerfectHash.of(keys)
        self._id_in_slot = np.zeros(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(keys)] = list(ranks.values())
        # Broadcasting a dict gives each worker process its own cache, which persists across tasks.
        self._merged = spark.sparkContext.broadcast({})

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return arrays.map_column(arrays.sanitize_utf8(text), self._encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the array is null or has an unknown id."""
        return arrays.map_column(ids, self._decode, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's ``ids`` and the bytes ``decoded`` from them, to validate stored data."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            return arrays.to_struct_array(ids=ids, decoded=self._decode(ids))

        return arrays.map_column(
            arrays.sanitize_utf8(text),
            encode_and_decode,
            "ids array<int>, decoded binary",
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Id-to-token lookup table, with a trailing null sentinel for unknown ids."""
        tokens = [None] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens, offsets = split_pretokens(texts, self._pattern)
        dict_encoded = pretokens.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _look_up(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        candidate_ids = self._id_in_slot[
            self._hash.slots(arrays.hash_bytes(arrays.to_python_list(pretokens)))
        ]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pretokens).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._merged.value.get
        merged = [
            get_cached(p) or self._merge(p)
            for p in arrays.to_python_list(pretokens.filter(is_miss))
        ]

        lengths = np.ones(len(pretokens), np.int64)
        lengths[is_miss] = (
            np.fromiter(map(len, merged), np.int64) // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, lengths)
        ids[np.repeat(is_miss, lengths)] = np.frombuffer(b"".join(merged), np.int32)
        return arrays.to_list_array(ids, arrays.lengths_to_offsets(lengths))

    def _merge(self, pretoken: bytes) -> bytes:
        ids = array("i", merge_bytes(pretoken, self._ranks)).tobytes()
        if len(pretoken) <= _REMEMBERED_BYTES:
            cache = self._merged.value
            if len(cache) >= _REMEMBERED:
                # Frequent pre-tokens are cached early, so evict the most recently added half.
                for _ in range(_REMEMBERED // 2):
                    cache.popitem()
            cache[pretoken] = ids
        return ids

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(arrays.to_list_array(tokens, offsets), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge adjacent parts of a pre-token until no pair forms a token, and return the token ids.

    Each part is identified by its start offset. The heap holds the rank, start and end of each
    pair; an entry is stale once those offsets no longer span exactly two parts.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = list(range(1, size + 3))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size + 1, start
        left_start = prev_start[start]
        right_end = next_start[end]
        if start and (rank := get_rank(pretoken[left_start:end])) is not None:
            heappush(heap, (rank, left_start, end))
        if end < size and (rank := get_rank(pretoken[start:right_end])) is not None:
            heappush(heap, (rank, start, right_end))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids
