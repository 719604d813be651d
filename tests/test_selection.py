"""Tests for filtering captures and deduplicating them by digest."""

import re

import pytest
from pyspark.sql.functions import min_by, struct
from crawlsieve.operators.selection import (
    HTML_PAGES,
    CaptureFilter,
    newest_per_digest,
    build_dedup_sort_key,
    select_latest_records,
    to_records,
)
from crawlsieve.schemas import CAPTURES
from crawlsieve.sources.tables import read_table
from tests.support.build import time_at, make_capture, make_df, make_domain_set
from tests.support.compare import assert_same_rows


def test_selects_latest_eligible_record_per_digest(spark, either_plan):
    later_fetch = {"fetch_time": time_at(60)}
    rows = [
        make_capture("newer wins", path="/old"),
        make_capture("newer wins", path="/won", **later_fetch),
        make_capture("across domains"),
        make_capture("across domains", "b.test", "/won", **later_fetch),
        make_capture("least url on a tie", path="/x"),
        make_capture("least url on a tie", path="/won"),
        make_capture("any time beats none", fetch_time=None),
        make_capture("any time beats none", path="/won"),
        make_capture("filtered rows displace nothing", path="/won"),
        make_capture("filtered rows displace nothing", "unlisted.test", **later_fetch),
        make_capture("filtered rows displace nothing", fetch_status=206, **later_fetch),
        make_capture("filtered rows displace nothing", subset="robots", **later_fetch),
        make_capture("filtered rows displace nothing", url=None, **later_fetch),
        make_capture(
            "detected type decides", path="/won", content_mime_type="text/plain"
        ),
        make_capture(
            "detected type decides",
            content_mime_detected="application/xhtml+xml",
            **later_fetch
        ),
        make_capture("", path="/won"),
        make_capture(None),
        make_capture(
            "a listed host brings nothing", "c.test", url_host_name="shop.c.test"
        ),
    ]
    domains = make_domain_set(
        spark, "a.test", "www.a.test", " B.test", "shop.c.test", None
    )
    latest_df = select_latest_records(make_df(spark, rows, CAPTURES), domains)
    expected = [
        (row["content_digest"], row["url"]) for row in rows if row["url_path"] == "/won"
    ]
    assert_same_rows(latest_df.select("digest", "url"), expected)


@pytest.mark.parametrize(
    ("wanted", "digests"),
    [
        (CaptureFilter(statuses=(), mime_types=()), ["html", "gone", "pdf", "german"]),
        (CaptureFilter(mime_types=(), min_length=601, max_length=700), ["pdf"]),
        (CaptureFilter(where="content_languages LIKE 'de%'"), ["german"]),
    ],
)
def test_applies_custom_capture_filters(spark, wanted, digests):
    rows = [
        make_capture("html"),
        make_capture("gone", fetch_status=404),
        make_capture(
            "pdf", content_mime_detected="application/pdf", warc_record_length=700
        ),
        make_capture("german", content_languages="de,en"),
    ]
    latest_df = select_latest_records(
        make_df(spark, rows, CAPTURES), make_domain_set(spark, "a.test"), wanted
    )
    assert_same_rows(latest_df.select("digest"), [(digest,) for digest in digests])
    assert wanted.export_type != HTML_PAGES.export_type


def test_min_by_dedup_sort_key_matches_newest_per_digest(spark, awkward_dir):
    records_df = to_records(
        read_table(spark, awkward_dir, "captures").filter(HTML_PAGES.condition())
    )
    min_by_df = records_df.groupBy("digest", "domain").agg(
        min_by(struct("*"), build_dedup_sort_key()).alias("row")
    )
    assert_same_rows(
        min_by_df.select("row.*"),
        newest_per_digest(records_df.repartition(7), ["domain"]),
    )
