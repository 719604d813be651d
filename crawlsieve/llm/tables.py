"""Input tables and tokenizer vocabulary for the corpus queries."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.errors import MissingInputError
from crawlsieve.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its full stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def rank_file_path(
    folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"
) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name
