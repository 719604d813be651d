"""Utilities for folders and JSON metadata files on any Hadoop-compatible file system.

This module never deletes data. Overwritten output is moved to a sibling ``_replaced`` folder,
which Spark's readers ignore and the storage owner can expire.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from crawlsieve.errors import JobError, MissingInputError, OutputExistsError


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getFileStatus(fs_path).isFile()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist. ``what`` describes the input."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found: {path}")


def require_not_exists(spark: SparkSession, folder: str) -> None:
    """Raise ``OutputExistsError`` if ``folder`` exists."""
    if exists(spark, folder):
        raise OutputExistsError(f"output folder already exists: {folder}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves the same way on every node."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden direct children, or ``[]`` if the folder is missing."""
    return sorted(_iter_visible_names(spark, folder))


def has_children(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any non-hidden entries."""
    return any(_iter_visible_names(spark, folder))


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, fs_path = hadoop_path(spark, folder)
    if fs.exists(fs_path):
        names = (status.getPath().getName() for status in fs.listStatus(fs_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, datetime]]:
    """Recursively yield each file's path, size and modification time, including empty and hidden files."""
    fs, fs_path = hadoop_path(spark, folder)
    if fs.exists(fs_path):
        statuses = fs.listFiles(fs_path, True)
        while statuses.hasNext():
            status = statuses.next()
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield status.getPath().toString(), status.getLen(), modified_at


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    require_not_exists(spark, target)
    fs, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(hadoop_path(spark, source)[1], target_path):
        raise JobError(f"could not move {source} to {target}")


@contextmanager
def output_folder(
    spark: SparkSession, folder: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield the write path for ``folder``, using a staging path when replacing existing output.

    Raises if the folder exists, unless ``overwrite`` is set. Existing output stays in place until
    the new output is complete, so a failed write causes no data loss.
    """
    if not overwrite:
        require_not_exists(spark, folder)
    if not exists(spark, folder):
        yield folder
        return
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    version = f"{name}.{generate_unique_name()}"
    staging_path = join(parent, "_incoming", version)
    yield staging_path
    move(spark, folder, join(parent, "_replaced", version))
    move(spark, staging_path, folder)


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically write a small JSON metadata file. ``path`` must not already exist."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{generate_unique_name()}")
    fs, fs_path = hadoop_path(spark, temp_path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a metadata file written by ``write_note``, or return None if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def run_once(spark: SparkSession, path: str, action: Callable[[], dict]) -> dict:
    """Return the result cached at ``path``. If there is none, run ``action`` and cache its result."""
    result = read_metadata(spark, path)
    if result is None:
        result = action()
        write_note(spark, path, result)
    return result


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> str:
    """Persist the settings used to build ``folder``, and raise if a later run uses different ones.

    Returns a job ID for this folder that is stable across restarts.
    """
    requested = json.loads(json.dumps(settings))
    path = join(folder, "settings.json")
    metadata = run_once(
        spark, path, lambda: {"id": str(uuid.uuid4()), "settings": requested}
    )
    if metadata["settings"] != requested:
        raise JobError(
            f"{folder} was begun with {metadata['settings']} and cannot go on with {requested}"
        )
    return metadata["id"]
