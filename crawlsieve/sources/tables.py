"""Read named Parquet input tables and write output tables, optionally quarantining invalid rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crawlsieve import schemas
from crawlsieve.sources import storage

INPUT_SCHEMAS = {
    "captures": schemas.CAPTURES,
    "crawls": schemas.CRAWLS,
    "domain_list": schemas.DOMAIN_LIST,
    "domain_files": schemas.DOMAIN_FILES,
    "warc_files": schemas.WARC_FILES,
    "wet_files": schemas.WET_FILES,
    "wat_records": schemas.WAT_RECORDS,
    "export_runs": schemas.EXPORT_RUNS,
    "store_objects": schemas.STORE_OBJECTS,
    "export_lines": schemas.EXPORT_LINES,
    "classic_lines": schemas.CLASSIC_LINES,
    "url_lookups": schemas.URL_LOOKUPS,
}

SECTION = "section"


class LoadResult(NamedTuple):
    """The accepted and quarantined rows from a load."""

    accepted: DataFrame
    quarantine: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` (file or folder) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return storage.join(data_dir, f"{name}.parquet")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_partitioned(df: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write ``df`` to a new Parquet folder, partitioned by the given columns."""
    df.write.partitionBy(*partition_columns).parquet(folder)


def with_section(df: DataFrame, is_rejected: Column) -> DataFrame:
    """Add the partition column that separates accepted and quarantined rows."""
    return df.withColumn(SECTION, when(is_rejected, "quarantine").otherwise("accepted"))


def split_sections(df: DataFrame) -> LoadResult:
    """Split rows tagged by ``with_section`` into accepted and quarantined DataFrames."""
    section_dfs = (
        df.filter(col(SECTION) == name).drop(SECTION) for name in LoadResult._fields
    )
    return LoadResult(*section_dfs)


def write_screened(df: DataFrame, is_rejected: Column, folder: str) -> LoadResult:
    """Write the ``section=accepted`` and ``section=quarantine`` partitions in one pass."""
    tagged_df = with_section(df, is_rejected)
    write_partitioned(tagged_df, folder, SECTION)
    return split_sections(df.sparkSession.read.schema(tagged_df.schema).parquet(folder))
