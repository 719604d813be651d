"""Tests that the robots.txt history includes crawls in which a host was not captured."""

from crawlsieve.operators.coverage import find_coverage_gaps, build_robots_history
from crawlsieve.schemas import CAPTURES, CRAWLS
from tests.support.build import BASE_TIME, make_capture, make_df, make_domain_set
from tests.support.compare import assert_same_rows


def test_forward_fills_robots_status_for_gaps_after_first_capture(spark):
    rows = [
        make_capture(crawl="2"),
        make_capture(crawl="2", path="/robots.txt", subset="robots", fetch_status=503),
        make_capture(crawl="4"),
    ]
    crawls_df = make_df(
        spark, [(name, BASE_TIME, BASE_TIME, BASE_TIME) for name in "12345"], CRAWLS
    )
    inputs = make_df(spark, rows, CAPTURES), make_domain_set(spark, "a.test"), crawls_df
    gaps_df = find_coverage_gaps(*inputs).join(
        build_robots_history(*inputs), ["domain", "crawl"]
    )
    assert_same_rows(
        gaps_df.select("crawl", "host", "pages", "robots_status", "last_robots_status"),
        [(crawl, "a.test", 0, None, 503) for crawl in "35"],
    )
