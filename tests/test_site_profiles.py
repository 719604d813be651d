"""Tests for building site profiles for the listed domains."""

from crawlsieve.operators.sites import build_site_profiles
from crawlsieve.schemas import CAPTURES, WAT_RECORDS
from tests.support.build import (
    time_at,
    make_capture,
    make_df,
    make_domain_set,
    format_warc_date,
    make_wat_record,
)
from tests.support.compare import assert_same_rows


def test_site_profile_uses_latest_successful_home_page_fetch(spark, either_plan):
    home_url = "https://www.a.test/"
    captures = [
        make_capture(None, url=home_url, url_host_name="www.a.test", url_query=""),
        make_capture(url="https://a.a.test/", url_host_name="a.a.test"),
        make_capture(url="https://a.test/?q", url_query="q"),
        make_capture(domain="b.test", path="/inner"),
        make_capture(domain="c.test"),
        make_capture(domain="unlisted.test"),
    ]
    meta_tags = [{"name": "description"}, {"name": "Description", "content": " Kept "}]
    server_headers = {"Server": "zeta", "SERVER": "alpha", "server": None}
    wat_records = [
        make_wat_record(
            home_url, headers=server_headers, html={"Title": "A", "Meta": meta_tags}
        ),
        make_wat_record(
            home_url, headers=server_headers, html={"Title": "B, which ties"}
        ),
        make_wat_record(home_url, date="impossible", html={"Title": "Undated"}),
        make_wat_record(
            home_url,
            status=503,
            date=format_warc_date(time_at(60)),
            html={"Title": "Down"},
        ),
    ]
    profiles_df = build_site_profiles(
        make_df(spark, captures * 2, CAPTURES),
        make_domain_set(spark, "a.test", "b.test", "c.test", "uncrawled.test"),
        make_df(spark, wat_records * 2, WAT_RECORDS),
    )
    expected = [
        ("a.test", 3, 3, home_url, "A", " Kept ", "alpha"),
        ("b.test", 1, 1, None, None, None, None),
        ("c.test", 1, 1, "https://c.test/", None, None, None),
    ]
    assert_same_rows(profiles_df, expected)
