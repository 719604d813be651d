"""Tests for tables updated incrementally by crawl or by domain list."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from crawlsieve.errors import JobError
from crawlsieve.jobs.incremental import IncrementalExport, LatestCaptures
from crawlsieve.operators.selection import select_latest_records
from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.schemas import CAPTURES
from crawlsieve.sources import storage
from crawlsieve.sources.upsert_table import UpsertTable
from tests.support.build import time_at, make_capture, make_df, make_domain_set
from tests.support.compare import assert_same_rows
from tests.support.files import snapshot_mtimes
from tests.support.spark import get_physical_plan


def stop(*_):
    raise InterruptedError


def test_crawl_merge_is_order_independent_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_capture("KEPT", crawl="1", fetch_time=time_at(1)),
        make_capture("KEPT", crawl="2", fetch_time=time_at(2)),
        make_capture("LATE", crawl="1", fetch_time=time_at(9)),
        make_capture("LATE", crawl="2", fetch_time=time_at(2)),
    ]
    captures_df = make_df(spark, rows, CAPTURES)
    domains = make_domain_set(spark, "a.test")
    latest = LatestCaptures(spark, str(tmp_path))

    def read_latest():
        return latest.read().select("digest", "crawl", "first_crawl")

    assert latest.merge(captures_df, domains, "2")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "write_note", stop)
        latest.merge(captures_df, domains, "1")
    assert latest.merged_crawls() == ["2"]
    assert_same_rows(read_latest(), [("KEPT", "2", "2"), ("LATE", "2", "2")])

    assert latest.merge(captures_df, domains, "1")
    assert_same_rows(read_latest(), [("KEPT", "2", "1"), ("LATE", "1", "1")])
    mtimes_after_merge = snapshot_mtimes(tmp_path)
    assert not latest.merge(captures_df, domains, "1")
    assert snapshot_mtimes(tmp_path) == mtimes_after_merge


def test_incremental_export_matches_full_export(spark, tmp_path):
    rows = [
        make_capture("REPLACED"),
        make_capture("REPLACED", "b.test", fetch_time=time_at(1)),
        make_capture("DEFENDED", fetch_time=time_at(1)),
        make_capture("DEFENDED", "b.test"),
        make_capture("NEW", "b.test"),
    ]
    captures_df = make_df(spark, rows, CAPTURES)
    all_domains = make_domain_set(spark, "a.test", "www.b.test")
    export = IncrementalExport(spark, str(tmp_path), CURRENT_CRAWL)
    export.extend(captures_df, make_domain_set(spark, "a.test"))

    changes_df = export.extend(captures_df, all_domains).select(
        "digest", "change", "previous_url"
    )
    assert_same_rows(
        changes_df, [("REPLACED", "update", "https://a.test/"), ("NEW", "insert", None)]
    )
    assert export.extend(captures_df, all_domains).isEmpty()
    assert_same_rows(export.read(), select_latest_records(captures_df, all_domains))
    with pytest.raises(JobError, match="cannot go on"):
        IncrementalExport(spark, str(tmp_path), "ANOTHER-CRAWL")


def test_small_upserts_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DataFrame.distinct, parts_per_tier=2)
    table.upsert(spark.range(-1_000, 1))
    (large_part,) = (tmp_path / "parts").iterdir()
    for max_id, num_unused in [(1, 0), (2, 2), (3, 4), (4, 4)]:
        table.upsert(spark.range(max_id - 1, max_id + 1))
        assert_same_rows(table.read(), spark.range(-1_000, max_id + 1))
        assert (
            len(table.unused_parts()) == num_unused
            and str(large_part) not in table.unused_parts()
        )


def test_writer_expires_only_its_own_superseded_parts_after_grace_period(
    spark, tmp_path
):
    UpsertTable(spark, str(tmp_path), DataFrame.distinct).upsert(spark.range(1))
    (other_writer_part,) = (tmp_path / "parts").iterdir()
    table = UpsertTable(spark, str(tmp_path), DataFrame.distinct, parts_per_tier=2)
    table.upsert(spark.range(1, 2))
    table.expire()
    assert len(table.unused_parts()) == 2
    table.expire(timedelta(0))
    assert table.unused_parts() == [str(other_writer_part)]
    assert_same_rows(table.read(), spark.range(2))


def test_compaction_preserves_rows_and_avoids_shuffle_on_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DataFrame.distinct)
    table.compact()
    assert not table.exists()

    for start in range(3):
        table.upsert(spark.range(start, start + 2), label=str(start))
    table.compact()
    assert_same_rows(table.read(), zip(range(4)))
    assert table.labels() == ["0", "1", "2"]
    assert "Exchange" not in get_physical_plan(table.read())
