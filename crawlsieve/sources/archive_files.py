"""Read and write archive files on executors.

Spark's binary file source can only load whole files, so this module uses ``pyarrow.fs``, which
supports streaming and seeking on local disks, HDFS and object stores.
"""

import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlsieve.schemas import STRING, struct
from crawlsieve.sources import storage
from crawlsieve.sources.text_files import list_folder

_BATCH_ROWS = 4_096
_BATCH_BYTES = 16 * 1024**2
_READ_BUFFER_BYTES = 8 * 1024**2
_MAX_FILENAME_BYTES = 255


class ArchiveFolder:
    """Executor-side access to a folder of archive files. ``root`` must include its URI scheme."""

    def __init__(self, root: str):
        uri = quote(root.replace("s3a://", "s3://", 1), safe="/:@")
        self._system, self._root = FileSystem.from_uri(uri)

    def open(self, filename: str) -> pa.NativeFile | None:
        """Open a file for random-access reads, or return None if it does not exist."""
        path = self._path(filename)
        if not self._system.get_file_info(path).is_file:
            return None
        return self._system.open_input_file(path)

    @contextmanager
    def create(self, filename: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on completion, so task retries are safe."""
        path = self._path(filename)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
        self._system.create_dir(parent)
        with self._system.open_output_stream(temp_path, compression=None) as output:
            yield output
        self._system.move(temp_path, path)

    def _path(self, filename: str) -> str:
        # Filenames come from input data. Replace any that would allow path traversal, or that a
        # file system would reject, with a hashed name inside the folder.
        if not all(map(_is_valid_filename, filename.split("/"))):
            filename = "%" + hashlib.sha256(filename.encode()).hexdigest()
        return f"{self._root.rstrip('/')}/{filename}"


def _is_valid_filename(name: str) -> bool:
    return (
        name not in ("", ".", "..")
        and "\0" not in name
        and len(name.encode()) <= _MAX_FILENAME_BYTES
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition's rows and emit the output in size-limited Arrow batches.

    Keys missing from an output row become nulls, and keys not in ``schema`` are dropped.
    """
    arrow_schema = to_arrow_schema(schema)
    varlen_columns = [
        field.name for field in arrow_schema if field.type in (pa.binary(), pa.string())
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(len(row.get(name) or "") for name in varlen_columns)
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``filename`` and ``root`` of each file at or under ``path``, for ``scan_archives``."""
    storage.require_exists(spark, path, "folder")
    root = path = storage.qualify_path(spark, path)
    if storage.is_file(spark, path):
        root = path.rpartition("/")[0]
    filename = substr("object_key", lit(len(root) + 2))
    return list_folder(spark, path).select(
        filename.alias("filename"), lit(root).alias("root")
    )


def open_archive(file_row: dict) -> pa.NativeFile:
    """Open the file referenced by a ``list_archives`` row. Runs on executors."""
    stream = ArchiveFolder(file_row["root"]).open(file_row["filename"])
    if stream is None:
        raise FileNotFoundError(
            f"{file_row['filename']} is no longer under {file_row['root']}"
        )
    return stream


def scan_archives(
    files: DataFrame,
    parse_records: Callable[[io.BufferedReader], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Parse each file with ``parse_records`` and add the source ``filename`` to every record.

    Each input row has either inline ``content`` or a ``root`` path. Files under a ``root`` are
    streamed with only one record in memory at a time.
    """

    def scan_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file_row in rows:
            with _open_stream(file_row) as stream:
                for record in parse_records(stream):
                    yield record | {"filename": file_row["filename"]}

    return map_partitions(files, scan_partition, schema)


def _open_stream(file_row: dict) -> io.BufferedReader:
    if "content" in file_row:
        return io.BufferedReader(io.BytesIO(file_row["content"]))
    return io.BufferedReader(open_archive(file_row), _READ_BUFFER_BYTES)


def write_archives(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``filename`` in a new folder and return the file count."""
    storage.require_not_exists(files.sparkSession, folder)
    root = storage.qualify_path(files.sparkSession, folder)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        target = ArchiveFolder(root)
        for file_row in rows:
            with target.create(file_row["filename"]) as output:
                output.write(file_row["content"])
            yield {"filename": file_row["filename"]}

    return map_partitions(files, write_partition, struct(filename=STRING)).count()


def write_gzip_members(
    rows: Iterable[dict], root: str, extension: str, max_file_bytes: int
) -> Iterator[dict]:
    """Append each row's gzip ``member`` to rolling files named by partition ID. Runs on executors.

    Replaces ``member`` with ``new_filename`` and ``new_offset``; rows without one pass through.
    A file exceeds ``max_file_bytes`` only if a single member is larger than the limit.
    """
    target = ArchiveFolder(root)
    partition_id = TaskContext.get().partitionId()
    file_index, size, name, output = 0, 0, None, None
    with ExitStack() as stack:
        for row in rows:
            member = row.pop("member", None)
            if member is None:
                yield row
                continue
            if output is None or size + len(member) > max_file_bytes:
                stack.close()
                name, file_index, size = (
                    f"part-{partition_id:05d}-{file_index:05d}.{extension}.gz",
                    file_index + 1,
                    0,
                )
                output = stack.enter_context(target.create(name))
            output.write(member)
            yield row | {"new_filename": name, "new_offset": size}
            size += len(member)
