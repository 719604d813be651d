"""Filesystem tests for export jobs: validation checks, records and resume behavior."""

import gzip
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from crawlsieve.jobs.report import list_files, report_folder
from crawlsieve.schemas import CAPTURES, CRAWLS, DOMAIN_LIST
from tests.support.build import time_at
from tests.support.compare import assert_same_rows
from tests.support.files import read_exported_lines

SITES = [f"site{number}.test" for number in range(9)]
EXPORTED_DIGESTS = {"ODD", "SHARED", *SITES}


def read_exported_digests(folder: str) -> set[str]:
    return {json.loads(line)["digest"] for line in read_exported_lines(folder)}


def test_list_files_includes_empty_and_temporary_files(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for name, content in {
        "a": "line\n",
        "empty": "",
        "_temporary/left": "over",
    }.items():
        (tmp_path / name).write_text(content)
    files_df = list_files(spark, str(tmp_path)).select("name", "size_bytes")
    assert_same_rows(files_df, [("a", 5), ("empty", 0), ("left", 4)])
    assert report_folder(spark, str(tmp_path), data_only=True).first().total_files == 1
