"""HyperMinHash (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

The top bits of a shingle's hash select one of 256 buckets. Each bucket's minimum hash is stored
like a floating-point number: six bits count its leading zeros, and ten hold the mantissa.
A sketch thus takes 512 bytes, a quarter of the size of a MinHash with the same accuracy.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import struct

from crawlsieve.llm.common import arrays
from crawlsieve.llm.dedup.shingles import shingle_sets

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
BUCKETS = 2**_BUCKET_BITS
# Number of hash bits used after the bucket index: as many as a double represents exactly.
_RANK_BITS = 53


class Banding(NamedTuple):
    """LSH banding: sketches are candidates if all ``width`` registers of any band match."""

    bands: int
    width: int

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the widest bands with a false-negative rate <= ``miss_rate`` at ``similarity``."""
        for width in range(BUCKETS, 0, -1):
            for bands in range(1, BUCKETS // width + 1):
                if (1 - similarity**width) ** bands <= miss_rate:
                    return cls(bands, width)
        raise ValueError(f"no banding finds a similarity of {similarity} so reliably")


def sketch(text: Column | str, width: int) -> Column:
    """Compute the ``size``, ``registers`` and 128-bit ``fingerprint`` of a text's shingle set.

    The fingerprint is null for an empty set.
    """
    schema = "size long, registers binary, fingerprint binary"
    return arrays.map_column(
        arrays.sanitize_utf8(text), partial(_sketch_texts, width), schema
    )


def _sketch_texts(width: int, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if hashes.size else None for hashes in sets
    ]
    return arrays.to_struct_array(
        size=pa.array(map(len, sets), pa.int64()),
        registers=pa.array(map(bytes, compute_registers(sets)), pa.binary()),
        fingerprint=pa.array(fingerprints, pa.binary()),
    )


def compute_registers(sets: list[np.ndarray]) -> np.ndarray:
    """Return a row of 16-bit registers for each set of sorted hashes. Empty buckets are 0."""
    hashes = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    register_idx = rows * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    rank_bits = (hashes[min_idx] << _BUCKET_BITS) >> (64 - _RANK_BITS) | 1
    fraction, exponent = np.frexp(rank_bits.astype(np.float64))
    mantissa = np.ldexp(2 * fraction - 1, _MANTISSA_BITS).astype(np.int64)
    registers = np.zeros((len(sets), BUCKETS), "<u2")
    registers.flat[register_idx[min_idx]] = (
        _RANK_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: Column | str, banding: Banding) -> Column:
    """Hash each band of a sketch's registers into an LSH bucket key."""
    return arrays.map_column(registers, partial(_band_keys, banding), "array<long>")


def _band_keys(banding: Banding, sketches: pa.Array) -> pa.ListArray:
    registers = _densify(_unpack_registers(sketches))[
        :, : banding.bands * banding.width
    ]
    keys = arrays.mix64(np.arange(banding.bands, dtype=np.uint64))
    for columns in np.split(registers, banding.width, axis=1):
        keys = arrays.mix64(keys + columns)
    return arrays.to_list_array(
        keys.ravel().view(np.int64), np.arange(len(keys) + 1) * banding.bands
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own random probe sequence.

    Short texts would otherwise all collide on empty bands (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", 2017).
    """
    probe_hashes = arrays.mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in np.argsort(probe_hashes).T:
        if not rows.size:
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def estimate_similarity(
    left_registers: str, left_size: str, right_registers: str, right_size: str
) -> Column:
    """Estimate the Jaccard ``similarity`` of two non-empty sets and count the ``buckets`` used."""
    pair = struct(left_registers, left_size, right_registers, right_size)
    return arrays.map_column(pair, _estimate, "similarity double, buckets long")


def _estimate(pairs: pa.StructArray) -> pa.StructArray:
    left, left_size, right, right_size = pairs.flatten()
    left = _unpack_registers(left)
    right = _unpack_registers(right)
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    n_occupied = np.count_nonzero(left | right, axis=1)
    collisions = expected_collisions(left_size.to_numpy(), right_size.to_numpy())
    return arrays.to_struct_array(
        similarity=(n_matches - collisions) / n_occupied, buckets=n_occupied
    )


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall into the same quantization bin, and the bin width halves with each lower power of two.
    """
    left_rate = left_size[:, None] / BUCKETS
    right_rate = right_size[:, None] / BUCKETS
    scales = 0.5 ** np.arange(1, _RANK_BITS)
    total_rate = left_rate + right_rate
    overlap = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * scales) - np.exp(-2 * total_rate * scales))
    )
    return BUCKETS * (overlap * scales / 2**_MANTISSA_BITS).sum(axis=1)


def _unpack_registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(arrays.to_python_list(sketches)), "<u2").reshape(
        -1, BUCKETS
    )
