"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are many times larger than their input, so slice Spark's batches to this size.
_SLICE_BYTES = 512 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column in an Arrow UDF, splitting each batch with ``iter_slices``.

    The JVM and the Python worker each hold several off-heap copies of a batch, so this sets a
    small Arrow batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return arrow_udf(apply, return_type)(column)


def iter_slices(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield non-empty slices in order. Only a single-row slice can exceed ``_SLICE_BYTES``."""
    if len(values) > 1 and values.nbytes > _SLICE_BYTES:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from the given fields, preserving their order."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def hash_bytes(values: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    parent = np.arange(num_nodes)
    while (roots_differ := parent[src] != parent[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(parent, parent[src], parent[dst])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
