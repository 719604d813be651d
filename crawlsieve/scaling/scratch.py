"""Materialize intermediate tables to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from crawlsieve.errors import JobError
from crawlsieve.sources import storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# The scratch folder of each materialized table, and the folders created in the innermost scope.
# Only folders from ``create_scratch_folder`` are tracked, and only those are ever deleted.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[set[str]] = ContextVar("scratch_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise JobError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlsieve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on scope exit, or on application exit if unscoped."""
    folder = storage.join(
        get_checkpoint_folder(spark), f"crawlsieve-{storage.generate_unique_name()}"
    )
    fs, path = storage.hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scope.get(set()).add(folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = storage.hadoop_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside a ``with`` block when it exits.

    Yields a function that promotes a table materialized in the block to the enclosing scope.
    """
    outer_folders = _scope.get(set())
    scope_folders = set()

    def promote(materialized_df: DataFrame) -> DataFrame:
        scope_folders.discard(_materialized_folders[materialized_df])
        outer_folders.add(_materialized_folders[materialized_df])
        return materialized_df

    token = _scope.set(scope_folders)
    try:
        yield promote
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            _delete_folder(spark, folder)


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``. It must not be read afterwards."""
    _delete_folder(
        materialized_df.sparkSession, _materialized_folders.pop(materialized_df)
    )


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path named ``name`` in a new scratch folder."""
    return storage.join(create_scratch_folder(spark), name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Writes Parquet instead of calling ``checkpoint()`` because it is compressed, supports column
    pruning, and gives the optimizer accurate size statistics.
    """
    return materialize_with_metrics(rows)[0]


def write_measured(
    rows: DataFrame, write: Callable[[DataFrame], None], /, **totals: Column
) -> dict:
    """Call ``write`` and return the counts or sums observed during it (0 for empty input)."""
    if not totals:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items()))
    )
    metrics = observation.get
    return {name: metrics.get(name) or 0 for name in totals}


def materialize_with_metrics(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute the ``totals`` aggregates in the same pass."""
    folder = create_scratch_folder(rows.sparkSession)
    path = storage.join(folder, "rows")
    metrics = write_measured(rows, lambda df: df.write.parquet(path), **totals)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df, metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=count("*"))
    return materialized_df, metrics["rows"]


def run_iteration(
    current_df: DataFrame, step: Callable[[DataFrame], DataFrame], /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Apply ``step`` to a materialized table, and return the materialized result and its metrics.

    The input table and the step's other scratch data are deleted, so storage does not grow
    across iterations.
    """
    with scratch_scope(current_df.sparkSession) as promote:
        next_df, metrics = materialize_with_metrics(step(current_df), **totals)
        promote(next_df)
    release(current_df)
    return next_df, metrics
