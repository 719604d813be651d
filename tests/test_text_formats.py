"""Tests for the files written by the loaders and converters. Malformed lines are synthetic."""

import gzip

import pytest
from crawlsieve.jobs.adhoc import run_sql
from crawlsieve.operators.selection import to_records
from crawlsieve.schemas import CAPTURES, CLASSIC_LINES, DOMAIN_LIST, WAT_RECORDS
from crawlsieve.session import temporary_settings
from crawlsieve.sources.classic_cdx import (
    load_classic_cdx,
    read_classic_lines,
    write_classic_cdx,
)
from crawlsieve.sources.tables import read_table
from tests.support.build import time_at, make_capture, make_df
from tests.support.compare import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_classic_cdx_lines_are_sorted_within_and_across_files(
    spark, awkward_dir, tmp_path
):
    records_df = to_records(read_table(spark, awkward_dir, "captures")).repartition(3)
    with temporary_settings(spark, NO_COALESCE_CONF):
        write_classic_cdx(records_df, str(tmp_path / "cdx"))
    partition_dirs = list(tmp_path.glob("cdx/crawl=*"))
    assert len(list(tmp_path.glob("cdx/*/part-*"))) > len(partition_dirs) > 1
    for partition_dir in partition_dirs:
        lines = b"".join(
            file.read_bytes() for file in sorted(partition_dir.glob("part-*"))
        ).splitlines()
        assert lines == sorted(lines)
        assert {line.count(b" ") for line in lines} == {8}


def test_empty_index_produces_no_classic_cdx_lines(spark, tmp_path):
    write_classic_cdx(to_records(make_df(spark, [], CAPTURES)), str(tmp_path / "cdx"))
    assert read_classic_lines(spark, str(tmp_path / "cdx")).isEmpty()


def test_malformed_classic_cdx_lines_are_quarantined_with_source_location(
    spark, tmp_path
):
    rows = [
        ("f", 1, " CDX N b"),
        ("f", 2, "too few"),
        ("f", 3, " ".join("-" * 9)),
        ("f", 4, None),
    ]
    records_df, quarantine_df = load_classic_cdx(
        make_df(spark, rows, CLASSIC_LINES), str(tmp_path / "out")
    )
    assert_same_rows(records_df, [("f", 3, *[None] * 9)])
    assert_same_rows(quarantine_df, [("f", 2, "too few")])


def test_run_sql_writes_full_result_and_returns_ordered_preview(spark, tmp_path):
    captures_df = make_df(
        spark,
        [make_capture(warc_record_offset=offset) for offset in range(50)],
        CAPTURES,
    )
    statement = """
        SELECT warc_record_offset FROM ccindex JOIN domains_norm ON url_host_name = domain_norm
        WHERE url_protocol = :protocol
          AND EXISTS (SELECT * FROM domains_csv WHERE domain = 'A.test')
        ORDER BY 1 DESC"""
    domains_df = make_df(spark, [("A.test",)], DOMAIN_LIST)
    output_dir = str(tmp_path / "out")
    with temporary_settings(spark, NO_COALESCE_CONF):
        preview_df = run_sql(
            captures_df,
            domains_df,
            statement,
            output_dir,
            {"protocol": "https"},
            preview_rows=20,
        )
    assert [row[0] for row in preview_df.collect()] == list(range(49, 29, -1))
    assert spark.read.parquet(output_dir).count() == 50
