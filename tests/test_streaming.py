"""Tests for streaming jobs on real file sources, including recovery from mid-batch failures."""

import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.scaling import limits
from crawlsieve.schemas import CAPTURES, WAT_RECORDS
from crawlsieve.session import temporary_settings
from crawlsieve.sources.upsert_table import UpsertTable
from crawlsieve.streaming.captures import DomainCoverage, HourlyFetches, LatestPerDigest
from crawlsieve.streaming.download_queue import DownloadQueue
from crawlsieve.streaming.inbox import read_text_stream, read_parquet_stream
from crawlsieve.streaming.metadata_pairs import MetadataPairs
from crawlsieve.streaming.replay import StoredFiles, replay
from tests.support.build import (
    make_arrow_table,
    time_at,
    make_capture,
    make_cdx_line,
    make_domain_set,
    make_wat_record,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import list_scratch_folders


def write_inbox_file(inbox: Path, rows: list, schema=CAPTURES) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("make_job", "columns", "expected"),
    [
        (LatestPerDigest, ["fetch_time"], (time_at(60),)),
        (
            DomainCoverage,
            ["crawls_seen", "first_fetch", "last_fetch"],
            (1, time_at(0), time_at(60)),
        ),
        (
            lambda stream_df, _, folder: HourlyFetches(stream_df, folder),
            ["window_start", "captures"],
            (time_at(-1800), 2),
        ),
    ],
    ids=["winners", "domains", "hours"],
)
def test_restart_is_idempotent_after_failure_between_upsert_and_commit(
    spark, tmp_path, monkeypatch, make_job, columns, expected
):
    inbox = tmp_path / "inbox"
    original_upsert = UpsertTable.upsert

    def create_streaming_job():
        stream_df = read_parquet_stream(spark, str(inbox), CAPTURES)
        return make_job(
            stream_df, make_domain_set(spark, "a.test"), str(tmp_path / "job")
        )

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError

    write_inbox_file(inbox, [make_capture(fetch_time=time_at(60))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        create_streaming_job().catch_up(state_partitions=2)

    write_inbox_file(inbox, [make_capture(fetch_time=time_at(0))])
    create_streaming_job().catch_up()
    assert_same_rows(create_streaming_job().read().select(*columns), [expected])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_download_queue_deduplicates_locations_across_restarts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "export").mkdir(parents=True)
    # The truncated line is synthetic.
    batches = [
        [make_cdx_line(make_capture()), "{cut"],
        [
            make_cdx_line(make_capture("E"), offset="00"),
            make_cdx_line(make_capture(), offset=7),
        ],
    ]
    for i, lines in enumerate(batches):
        (inbox / "export" / f"{i}.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        queue = DownloadQueue(
            read_text_stream(spark, str(inbox)), str(tmp_path / "job")
        )
        queue.catch_up(state_partitions=2)
    assert_same_rows(queue.read(), [("one.warc.gz", 0, 600), ("one.warc.gz", 7, 600)])
    assert_same_rows(queue.quarantine(), [(f"file:{inbox}/export/0.gz", "{cut")])


def test_metadata_join_matches_regardless_of_arrival_order(spark, tmp_path):
    captures_dir = tmp_path / "captures"
    metadata_dir = tmp_path / "metadata"
    for capture_paths, wat_paths in [
        (["/a"], ["/b"]),
        (["/a", "/b", "/c"], ["/a", "/b"]),
    ]:
        write_inbox_file(
            captures_dir,
            [
                make_capture(path, path=path, fetch_time=time_at(0.5))
                for path in capture_paths
            ],
        )
        write_inbox_file(
            metadata_dir,
            [make_wat_record(f"https://a.test{path}") for path in wat_paths],
            WAT_RECORDS,
        )
        streams = [
            read_parquet_stream(spark, str(captures_dir), CAPTURES),
            read_parquet_stream(spark, str(metadata_dir), WAT_RECORDS),
        ]
        job = MetadataPairs(*streams, CURRENT_CRAWL, str(tmp_path / "job"))
        job.catch_up(state_partitions=2)
    assert_same_rows(
        job.read().select("digest", "fetch_time"),
        [("/a", time_at(0)), ("/b", time_at(0))],
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for i, modified_at in enumerate([time_at(0), time_at(-(10**8))]):
        write_inbox_file(inbox, [make_capture()])
        os.utime(
            inbox / f"{i}.parquet", (modified_at.timestamp(), modified_at.timestamp())
        )
        job = HourlyFetches(
            read_parquet_stream(spark, str(inbox), CAPTURES), str(tmp_path / "job")
        )
        job.catch_up(state_partitions=2)
    assert_same_rows(job.read().select("captures"), [(2,)])


def test_hot_location_is_deduplicated_before_state_store(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "flood").write_text(
        f"{make_cdx_line(make_capture())}\n" * 30_000
    )
    queue = DownloadQueue(
        read_text_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
    )
    query = queue.start(state_partitions=2)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(queue.read(), [("one.warc.gz", 0, 600)])


def test_files_with_glob_characters_in_their_names_are_replayed_once(spark, tmp_path):
    for i in range(4):
        pq.write_table(
            make_arrow_table([make_capture()], CAPTURES),
            tmp_path / f"part [{i}].parquet",
        )
    hourly_df = replay(HourlyFetches, StoredFiles(spark, str(tmp_path), CAPTURES))
    assert_same_rows(hourly_df.select("captures"), [(4,)])


def test_glob_character_in_filename_does_not_duplicate_batch_rows(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("a[1]", "b", "c"):
        pq.write_table(
            make_arrow_table([make_capture()] * 2, CAPTURES),
            tmp_path / f"inbox/{name}.parquet",
        )
    job = HourlyFetches(
        read_parquet_stream(spark, f"{tmp_path}/inbox", CAPTURES), f"{tmp_path}/job"
    )
    job.catch_up()
    assert_same_rows(job.read().select("captures", "record_bytes"), [(6, 3_600)])


def test_large_domain_list_is_materialized_once_and_batch_scratch_is_deleted(
    spark, tmp_path
):
    for i in range(3):
        write_inbox_file(tmp_path / "inbox", [make_capture(str(i), f"site{i}.test")])
    initial_folders = list_scratch_folders(spark)
    with temporary_settings(spark, {limits.BROADCAST_BYTES_CONF: "1000"}):
        domains = make_domain_set(spark, *(f"site{i}.test" for i in range(50)))
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", CAPTURES, files_per_batch=1
        )
        job = LatestPerDigest(stream_df, domains, f"{tmp_path}/job")
        job.catch_up()
    assert_same_rows(job.read().select("digest"), zip("012"))
    # Only the domain list and its Bloom filter remain.
    assert len(list_scratch_folders(spark) - initial_folders) == 2
