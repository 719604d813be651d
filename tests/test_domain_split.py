"""Tests for splitting exports by listed domain."""

import gzip
import json
from itertools import pairwise

import pytest

from crawlsieve.errors import OutputExistsError
from crawlsieve.jobs.domain_split import DomainSplit
from crawlsieve.plans import stored_exports, stored_exports_sql
from crawlsieve.schemas import EXPORT_LINES
from tests.support.build import make_df, make_domain_set
from tests.support.compare import assert_same_rows, collect_dicts, run_sql


def line_of(url: str) -> str:
    return json.dumps({"url": url}, ensure_ascii=False)


def split_lines(spark, folder, lines, *domains, **size_limits) -> DomainSplit:
    split = DomainSplit(spark, str(folder))
    rows = [
        ("export.gz", line_number, line) for line_number, line in enumerate(lines, 1)
    ]
    split.write(
        make_df(spark, rows, EXPORT_LINES),
        make_domain_set(spark, *domains),
        **size_limits,
    )
    return split


@pytest.mark.parametrize("query", [stored_exports.export_split_by_domain])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_split_records_match_reference_sql(query, tables, table_dirs, result):
    expected = run_sql(stored_exports_sql.RECORDS_BY_LISTED_DOMAIN, table_dirs[tables])
    assert expected.num_rows
    assert_same_rows(result.select(expected.column_names), expected)


def test_assigns_records_to_longest_matching_domain_suffix(spark, tmp_path):
    domain_by_url = {
        "https://a.test": "a.test",
        "https://x.shop.A.test:8080/": "shop.a.test",
        "https://someone@é.a.test?to=http://b.test": "a.test",
        "https://data.test/": "",
        "https://a.test.b.test/": "",
        "a.test/no-scheme": "",
        "": "",
    }
    # Synthetic malformed lines.
    invalid_lines = [None, "", '{"url":"https://a.test/', '{"url":null}', "[]"]
    lines = [*invalid_lines, *map(line_of, domain_by_url), line_of("https://a.test")]
    split = split_lines(
        spark, tmp_path / "split", lines, "www.A.test", "shop.a.test", "a.test"
    )
    expected = [(domain, line_of(url)) for url, domain in domain_by_url.items()]
    assert_same_rows(split.read().select("domain", "cdx_record"), expected)
    assert_same_rows(split.quarantine().drop("object_key"), enumerate(invalid_lines, 1))
    with pytest.raises(OutputExistsError):
        split_lines(spark, tmp_path / "split", lines, "a.test")


def test_large_domain_spans_multiple_ranges_and_files(spark, tmp_path, either_plan):
    large_domain_lines = sorted(
        line_of(f"https://large.test/{number}") for number in range(300)
    )
    lines = [*large_domain_lines, line_of("https://z.test/")]
    domains = ("large.test", "z.test")
    folder = tmp_path / "split"
    split = split_lines(
        spark, folder, lines[::-1], *domains, range_bytes=200, max_file_bytes=600
    )
    result_df = split.read(make_domain_set(spark, "large.test"))
    assert_same_rows(
        result_df.select("position", "cdx_record"), enumerate(large_domain_lines, 1)
    )

    files = sorted((folder / "records").iterdir())
    assert len(files) > 1 and all(file.stat().st_size <= 600 for file in files)
    assert (
        gzip.decompress(b"".join(f.read_bytes() for f in files)).decode().splitlines()
        == lines
    )
    ranges = collect_dicts(split.directory().orderBy("filename", "range_offset"))
    for first, second in pairwise(ranges):
        end = first["range_offset"] + first["range_length"]
        assert second["range_offset"] == (
            end if first["filename"] == second["filename"] else 0
        )


def test_corrupt_range_fails_reads_only_for_affected_domain(spark, tmp_path):
    lines = [line_of("https://a.test/"), line_of("https://b.test/")]
    split = split_lines(spark, tmp_path / "split", lines, "a.test", "b.test")
    (shared_file,) = (tmp_path / "split" / "records").iterdir()
    shared_file.write_bytes(b"??" + shared_file.read_bytes()[2:])
    assert_same_rows(
        split.read(make_domain_set(spark, "b.test")).select("cdx_record"), [(lines[1],)]
    )
    with pytest.raises(Exception, match=f"bad_gzip at byte 0 of {shared_file.name}"):
        split.read(make_domain_set(spark, "a.test")).count()
