"""Tests for reading, downloading and repacking archive files. Corrupt files are synthetic."""

import gzip
import hashlib
import io
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from crawlsieve.jobs.download import PageDownload, get_latest_valid_records
from crawlsieve.jobs.repack import get_archive_folder, with_member_checksums, repack
from crawlsieve.operators.selection import to_records
from crawlsieve.plans import archives
from crawlsieve.schemas import CAPTURES
from crawlsieve.sources import ranges
from crawlsieve.sources.archive_files import write_archives
from crawlsieve.sources.cdx_json import read_cdx_json
from crawlsieve.sources.tables import write_screened
from tests.support import brute_force
from tests.support.build import (
    time_at,
    make_capture,
    compute_digest,
    make_df,
    make_response_member,
)
from tests.support.compare import assert_same_rows, collect_dicts

BODIES = [f"<p>page {number}</p>".encode() for number in range(40)]


def make_indexed_archive(
    filename: str, bodies: list[bytes]
) -> tuple[bytes, list[dict]]:
    content, rows = b"", []
    for body in bodies:
        member = make_response_member(body)
        location = {
            "warc_record_offset": len(content),
            "warc_record_length": len(member),
        }
        rows.append(
            make_capture(compute_digest(body), warc_filename=filename, **location)
        )
        content += member
    return content, rows


def test_reads_only_requested_bytes_and_merges_adjacent_ranges(monkeypatch):
    content, rows = make_indexed_archive("f", BODIES[:5])
    offsets = [row["warc_record_offset"] for row in rows]
    reads = []

    class SpyFile(io.BytesIO):
        def size(self):
            return len(content)

        def read_at(self, length, offset):
            reads.append((offset, offset + length))
            return content[offset : offset + length]

    monkeypatch.setattr(ranges.ArchiveFolder, "open", lambda *_: SpyFile())
    requests = [
        {
            "filename": "f",
            "record_offset": offsets[n],
            "record_length": offsets[n + 1] - offsets[n],
        }
        for n in (0, 1, 3)
    ]
    assert all("record" in row for row in ranges.read_members("file:/", requests))
    assert reads == [(0, offsets[2]), (offsets[3], offsets[4])]


def test_write_archives_prevents_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark,
        [("../outside", b"x"), (f"{tmp_path}/absolute", b"x")],
        "filename string, content binary",
    )
    assert write_archives(files_df, str(tmp_path / "archives")) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["archives"]


def test_invalid_filenames_and_lengths_are_reported_without_raising(spark, tmp_path):
    (tmp_path / "real.gz").write_bytes(make_response_member(b""))
    bad_names = [(name, 0, 1) for name in ("x" * 300, "real.gz/below", "nul\0", "")]
    bad_lengths = [("real.gz", offset, 10**18 - 1) for offset in range(20)]
    schema = "filename string, record_offset long, record_length long"
    result_df = ranges.fetch_records(
        make_df(spark, bad_names + bad_lengths, schema), str(tmp_path)
    )
    assert_same_rows(
        result_df.groupBy("error").count(), [("no_file", 4), ("bad_range", 20)]
    )


def test_restarted_download_fetches_only_missing_pages(spark, tmp_path):
    first, first_rows = make_indexed_archive("first.gz", BODIES[:2])
    second, second_rows = make_indexed_archive("second.gz", BODIES[2:3])
    records_df = to_records(make_df(spark, first_rows + second_rows, CAPTURES))
    for name, content in [("first", first), ("second", second)]:
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.gz").write_bytes(content)
    download = PageDownload(spark, str(tmp_path / "pages"))

    download.fetch(records_df, str(tmp_path / "first"))
    assert_same_rows(
        download.failures().select("filename", "outcome"), [("second.gz", "no_file")]
    )

    # The second folder lacks the first file, so fetching its pages again would fail.
    download.fetch(records_df, str(tmp_path / "second"))
    assert download.failures().isEmpty()
    assert_same_rows(download.pages().select("body"), [(body,) for body in BODIES[:3]])


def test_interrupted_download_keeps_completed_batches(spark, tmp_path, monkeypatch):
    rows = []
    for number, body in enumerate(BODIES[:12]):
        content, index_rows = make_indexed_archive(f"{number}.gz", [body])
        (tmp_path / f"{number}.gz").write_bytes(content)
        rows += index_rows
    records_df = to_records(make_df(spark, [*rows, make_capture("LOST")], CAPTURES))
    download = PageDownload(spark, str(tmp_path / "pages"))

    def write_and_interrupt(*args):
        write_screened(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("crawlsieve.jobs.download.write_screened", write_and_interrupt)
        download.fetch(records_df, str(tmp_path), installments=3)
    assert 0 < download.pages().count() < 12

    download.fetch(records_df, str(tmp_path), installments=3)
    assert_same_rows(download.pages().select("body"), zip(BODIES[:12]))
    assert_same_rows(
        download.failures().select("digest", "outcome"), [("LOST", "no_file")]
    )


def test_finds_latest_valid_record_despite_many_newer_invalid_ones(spark, tmp_path):
    content, (page, other_page) = make_indexed_archive("one.warc.gz", BODIES[:2])
    (tmp_path / "one.warc.gz").write_bytes(content)
    newer_invalid = [
        other_page | {"content_digest": digest, "fetch_time": time_at(second)}
        for digest in (page["content_digest"], "NOWHERE")
        for second in range(1, 100)
    ]
    older_valid = page | {"fetch_time": time_at(-1), "url": "https://a.test/older"}
    records_df = to_records(
        make_df(spark, [*newer_invalid, older_valid, page], CAPTURES)
    )
    result_df = get_latest_valid_records(records_df, str(tmp_path))
    assert_same_rows(
        result_df.select("digest", "url"), [(page["content_digest"], page["url"])]
    )


def test_page_recovered_from_copy_keeps_original_url(spark, tmp_path):
    content, (page,) = make_indexed_archive("copy.gz", BODIES[:1])
    (tmp_path / "copy.gz").write_bytes(content)
    missing_df, copy_df = (
        to_records(make_df(spark, [page | overrides], CAPTURES))
        for overrides in ({"warc_filename": "lost.gz"}, {"url": "https://mirror.test/"})
    )
    download = PageDownload(spark, str(tmp_path / "pages"))
    download.fetch(missing_df, str(tmp_path))
    download.retry_from_copies(copy_df, str(tmp_path))
    assert_same_rows(
        download.outcomes().select(
            "url", "source_url", "from_copy", "filename", "body"
        ),
        [(page["url"], "https://mirror.test/", True, "copy.gz", BODIES[0])],
    )


def test_repack_indexes_page_with_null_url_key_and_fetch_time(spark, tmp_path):
    content, (page,) = make_indexed_archive("source.gz", BODIES[:1])
    (tmp_path / "source.gz").write_bytes(content)
    records_df = to_records(
        make_df(spark, [page | {"url_surtkey": None, "fetch_time": None}], CAPTURES)
    )
    repack(records_df, str(tmp_path), f"{tmp_path}/repacked")
    index_df = read_cdx_json(spark, f"{tmp_path}/repacked/cdx").select(
        "url", "urlkey", "fetch_time"
    )
    assert_same_rows(index_df, [(page["url"], "", None)])


def test_repacked_pages_can_be_downloaded_using_new_index(spark, tmp_path):
    content, rows = make_indexed_archive("source.gz", BODIES)
    (tmp_path / "source.gz").write_bytes(content)
    records_df = to_records(
        make_df(
            spark, [*rows, make_capture("LOST", warc_filename="absent.gz")], CAPTURES
        )
    )
    folder = str(tmp_path / "repacked")

    _, failed_df = repack(records_df, str(tmp_path), folder, max_file_bytes=500)
    assert_same_rows(failed_df.select("digest", "error"), [("LOST", "no_file")])
    sizes = [file.stat().st_size for file in tmp_path.glob("repacked/archives/*")]
    assert max(sizes) <= 500 and sum(sizes) == len(content) and len(sizes) < len(BODIES)

    download = PageDownload(spark, str(tmp_path / "pages"))
    download.fetch(read_cdx_json(spark, f"{folder}/cdx"), get_archive_folder(folder))
    assert_same_rows(download.pages().select("body"), [(body,) for body in BODIES])


@pytest.mark.parametrize("query", [archives.warc_repack])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_repack_writes_all_valid_latest_captures_contiguously(
    query, tables, table_dirs, result
):
    files = brute_force.archives(table_dirs[tables])
    expected = []
    for row in brute_force.get_latest_captures(table_dirs[tables]):
        content = files.get(row["filename"])
        offset = row["record_offset"]
        length = row["record_length"]
        request = content, offset, length
        if None not in request and not brute_force.fetch(*request)[1]:
            member_sha1 = hashlib.sha1(content[offset : offset + length]).hexdigest()
            expected.append((row["digest"], row["url"], length, member_sha1))
    assert expected
    assert_same_rows(result.select(range(4)), expected)

    end_offsets = defaultdict(int)
    for row in sorted(collect_dicts(result), key=lambda row: row["new_offset"]):
        assert row["new_offset"] == end_offsets[row["new_filename"]]
        end_offsets[row["new_filename"]] += row["record_length"]


def test_repack_writes_same_archives_after_task_retries(spark, tmp_path, monkeypatch):
    content, rows = make_indexed_archive("source.gz", BODIES)
    (tmp_path / "source.gz").write_bytes(content)
    read_members = ranges.read_members

    def fail_on_first_attempt(root, requests):
        for number, fetched in enumerate(read_members(root, requests)):
            if number == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this task is lost")
            yield fetched

    monkeypatch.setattr("crawlsieve.jobs.repack.read_members", fail_on_first_attempt)
    monkeypatch.setattr("crawlsieve.scaling.limits.tasks_for", lambda *_: 2)
    folder = str(tmp_path / "packed")
    copied_df, _ = repack(
        to_records(make_df(spark, rows, CAPTURES)), str(tmp_path), folder, 500
    )

    archive_dir = Path(get_archive_folder(folder))
    assert list(archive_dir.glob("_draft-*"))
    assert (
        b"".join(file.read_bytes() for file in sorted(archive_dir.glob("part-*")))
        == content
    )
    assert with_member_checksums(copied_df, folder).filter(
        "member_sha1 IS NOT NULL"
    ).count() == len(BODIES)


def test_requests_for_hot_file_are_spread_across_partitions(spark):
    requests_df = spark.range(8_000).selectExpr(
        "'f' filename", "id * 10 record_offset", "10L record_length"
    )
    partition_ids_df = ranges.partition_requests(requests_df, task_bytes=4_000).select(
        spark_partition_id()
    )
    assert partition_ids_df.distinct().count() >= 20
