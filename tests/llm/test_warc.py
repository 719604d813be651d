"""Test that the WARC source reads only the required data. Valid and corrupt records are synthetic."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from crawlsieve.llm.pages.warc_records import (
    CorruptArchiveError,
    pack_record,
    scan_records,
)
from crawlsieve.llm.pages.warc_source import WarcReader, read_warc
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan

HTTP_RECORD_HEADERS = {"WARC-Type": "response", "Content-Type": "application/http"}
RANDOM_BYTES = random.Random(0).randbytes(50_000)
MEMBERS = [
    pack_record({"WARC-Type": "warcinfo"}, b"software: test", 6),
    pack_record(
        HTTP_RECORD_HEADERS | {"WARC-Target-URI": "http://a/", "Hops": 1},
        b"HTTP/1.1 200\r\n\r\nA",
        6,
    ),
    pack_record(
        {"warc-type": "resource", "WARC-Target-URI": "ftp://b/", "Hops": "x"},
        RANDOM_BYTES,
        6,
    ),
    pack_record(
        HTTP_RECORD_HEADERS | {"WARC-Target-URI": "http://c/", "Hops": 12},
        b"HTTP/1.1 204\r\n\r\n",
        6,
    ),
]
UNCOMPRESSED = b"".join(map(gzip.decompress, MEMBERS))
LAYOUTS = {
    "stated lengths": b"".join(MEMBERS),
    "plain members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "one member": gzip.compress(UNCOMPRESSED),
    "uncompressed": UNCOMPRESSED,
}
RECORD_SCHEMA = "record_type string, target_uri string, hops int, payload binary"
ROWS = [
    ("warcinfo", None, None, b"software: test"),
    ("response", "http://a/", 1, b"A"),
    ("resource", "ftp://b/", None, RANDOM_BYTES),
    ("response", "http://c/", 12, b""),
]
PAGE_SCHEMA = "page_id long, url string, html string"


def scan(data: bytes, predicate=lambda headers: True, with_blocks: bool = True) -> list:
    return list(
        scan_records(io.BufferedReader(io.BytesIO(data)), predicate, with_blocks)
    )


@pytest.fixture
def folder(tmp_path) -> str:
    for name, data in (LAYOUTS | {"empty": b"", "_hidden": b"junk"}).items():
        (tmp_path / f"{name} 100%.warc").write_bytes(data)
    return str(tmp_path)


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response' AND hops > 2",
        "record_type IN ('warcinfo', 'resource') AND NOT hops <=> 1",
        "target_uri NOT LIKE 'http%' AND hops IS NULL",
        "hops < 5 OR length(payload) > 100",
    ],
)
def test_predicate_pushdown_matches_sql_semantics(spark, folder, condition):
    expected_df = make_df(spark, ROWS * len(LAYOUTS), RECORD_SCHEMA).filter(condition)
    assert_same_rows(read_warc(spark, folder, RECORD_SCHEMA, condition), expected_df)


def test_header_predicates_are_pushed_down(spark, folder):
    plan = get_physical_plan(read_warc(spark, folder, where="record_type = 'revisit'"))
    assert "EqualTo(record_type,revisit)" in plan and "= revisit" not in plan


def test_dataframe_can_be_reused_with_different_filters(spark, folder):
    records_df = read_warc(spark, f"{folder}/uncompressed 100%.warc", RECORD_SCHEMA)
    union_df = records_df.filter("hops = 1").union(
        records_df.filter("record_type = 'warcinfo'")
    )
    assert_same_rows(union_df, ROWS[:2])
    assert_same_rows(records_df, ROWS)


def test_all_standard_columns_are_populated(spark, folder):
    path = f"{folder}/stated lengths 100%.warc"
    (record,) = read_warc(spark, path, where="content_length = 17").collect()
    assert (record.record_offset, record.http_head) == (len(MEMBERS[0]), "HTTP/1.1 200")
    assert record.headers["hops"] == "1" and record.filename.endswith("100%.warc")


def test_skipped_payload_is_not_decompressed():
    corrupt_data = LAYOUTS["stated lengths"].replace(RANDOM_BYTES[-100:-50], bytes(50))
    assert (
        len(scan(corrupt_data, lambda headers: headers["warc-type"] == "response")) == 2
    )
    assert len(scan(corrupt_data, with_blocks=False)) == 4
    with pytest.raises(CorruptArchiveError):
        scan(corrupt_data)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_detects_truncated_file(layout, with_blocks):
    with pytest.raises(CorruptArchiveError):
        scan(LAYOUTS[layout][:20_000], with_blocks=with_blocks)


def test_corrupt_file_raises_with_filename_unless_ignored(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(LAYOUTS["stated lengths"][:20_000])
    assert_same_rows(
        read_warc(spark, str(tmp_path), RECORD_SCHEMA, ignore_damage=True), ROWS[:2]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).count()


def test_small_files_share_partitions_and_large_files_do_not(tmp_path):
    for name, size in {"a": 500, "b": 60, "c": 50, "d": 40}.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        StructType(), {"path": f"file:{tmp_path}", "partitionBytes": "100"}
    )
    partition_files = [
        [Path(path).name for path in partition.paths]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a"], ["b"], ["c", "d"]]
