"""Edge case tests for column expressions. Malformed values are synthetic."""

import itertools
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, isnotnull

from crawlsieve.functions import digests, http, sizes, text, times, urls
from crawlsieve.functions.strict_json import with_json_object
from crawlsieve.schemas import STRING, struct
from tests.support import brute_force
from tests.support.build import compute_digest, make_df
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan

DST_GAP_TIME = datetime(2025, 3, 9, 2, 15, 5, tzinfo=UTC)

CASES = {
    urls.normalize_domain: (
        "string",
        {
            "\tWWW.A.Test \r\n": "a.test",
            "www.www.a.test": "www.a.test",
            "wwwx.test": "wwwx.test",
            "www.": "",
            "\xa0CAFÉ.test.": "\xa0café.test.",
        },
    ),
    urls.is_domain_name: (
        "string",
        {
            "a.test": True,
            "test": False,
            "a..test": False,
            "a.test\n": False,
            "a." * 9000 + "b": True,
        },
    ),
    urls.url_host: (
        "string",
        {
            "HTTPS://me:pw@A.Test:8080/x y": "a.test",
            "//a.test?b@c": "a.test",
            "http://[::1]:80/": "[::1]",
            "https:///path": None,
            "mailto:me@a.test": None,
        },
    ),
    urls.is_home_page: (
        "string",
        {
            "http://a.test/": True,
            "http://a.test": False,
            "http://a.test/?": False,
            "http://a/b/": False,
        },
    ),
    text.whole_number: (
        "string",
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            "-1": None,
            "1\n": None,
            "１": None,
            "": None,
        },
    ),
    text.terms: (
        "string",
        {"It's 2x ГОМА_かな": ["it", "s", "x", "гома", "かな"], "": [], None: None},
    ),
    text.bare_media_type: ("string", {" Text/HTML ; q=1": "text/html", ";x": None}),
    sizes.readable_size: (
        "long",
        {
            0: "0.00 B",
            1023: "1023.00 B",
            1024: "1.00 KB",
            1152: "1.12 KB",
            1408: "1.38 KB",
            1024**2 - 1: "1024.00 KB",
            1024**5: "1.00 PB",
            1024**6: "1024.00 PB",
            None: None,
        },
    ),
    times.cdx_timestamp: (
        "timestamp",
        {
            DST_GAP_TIME.replace(microsecond=999_999): "20250309021505",
            datetime(2024, 2, 29, tzinfo=UTC): "20240229000000",
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): "19691231235959",
            datetime(999, 1, 2, 3, 4, 5, tzinfo=UTC): "09990102030405",
            None: None,
        },
    ),
    times.parse_cdx_timestamp: (
        "string",
        {"20250309021505": DST_GAP_TIME}
        | dict.fromkeys(
            ["20250130134567", "20250230000000", "20250101240000", "0" * 14, "2025"]
        ),
    ),
    times.parse_warc_date: (
        "string",
        {
            "2025-03-09T02:15:05Z": DST_GAP_TIME,
            "2025-03-09T02:15:05+01": None,
            "2025-03-09": None,
        },
    ),
    digests.content_digest: (
        "binary",
        {
            body: compute_digest(body)
            for body in map(random.Random(0).randbytes, range(100))
        },
    ),
    http.merged_headers: (
        "string",
        {
            "HTTP/1.1 200 OK: fine\r\nB:  1:2 \r\na: x\r\nno colon\r\nb:": [
                ("a", "x"),
                ("b", "1:2, "),
            ],
            "HTTP/1.1 200 OK": [],
        },
    ),
}


@pytest.mark.parametrize("function", CASES)
def test_function_handles_edge_cases(spark, function):
    input_type, expected = CASES[function]
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert_same_rows(
        input_df.select("value", function(col("value")).alias("found")),
        expected.items(),
    )


def resolve_link_pairs(spark, pairs):
    links_df = make_df(spark, pairs, "page string, link string")
    return links_df.withColumn("target", urls.resolve_link(col("page"), col("link")))


def test_resolve_link_matches_rfc_3986_examples(spark):
    base_url = "http://a/b/c/d;p?q"
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": base_url,
        "": base_url,
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    result_df = resolve_link_pairs(spark, [(base_url, link) for link in examples])
    assert_same_rows(result_df.drop("page"), examples.items())


def test_resolve_link_matches_reference_for_all_short_links(spark):
    base_urls = [
        "http://h",
        "http://h?a/b",
        "http://h/a/../b/c?d/e#f",
        "http://h/a//",
        "urn:a/b",
        "urn:a",
    ]
    tokens = ["", "/", ".", "..", "x", "?", "#", "s:"]
    links = {"".join(parts) for parts in itertools.product(tokens, repeat=4)}
    pairs = list(itertools.product(base_urls, links))
    assert_same_rows(
        resolve_link_pairs(spark, pairs),
        [(*pair, brute_force.resolve_url(*pair)) for pair in pairs],
    )


def test_json_parsing_requires_exactly_one_well_formed_object(spark):
    valid = {
        ' {"a":"1","b":[{}]}\r': "1",
        "{}": None,
        '{"corrupt":"x","a":"\\u00e9"}': "é",
    }
    invalid = [
        *(
            None,
            "",
            "null",
            '[{"a":"1"}]',
            "{'a':'1'}",
            '{"a":"1",}',
            '{"a":"1"',
            '{"a":"x\ty"}',
        ),
        *(
            '{"a":"1"} x',
            '{"a":"1"}}',
            '{"a":"1"},{}',
            '{"a":"1"}]}',
            '{"a":"1","b":NaN}',
        ),
        *('{"b":"\\q","a":"1"}', '{"a":"1"}],"x":[1', '{"a":"1"}],"closed":true}'),
    ]
    lines_df = make_df(spark, [(line,) for line in [*valid, *invalid]], "line string")
    parsed_df = with_json_object(lines_df, "object", col("line"), struct(a=STRING))
    assert_same_rows(
        parsed_df.filter(isnotnull("object")).select("line", "object.a"), valid.items()
    )


def test_filters_on_parsed_json_do_not_reparse(spark):
    lines_df = spark.range(1).select(col("id").cast("string").alias("line"))
    parsed_df = with_json_object(
        lines_df, "object", col("line"), struct(a=STRING, b=STRING)
    )
    assert (
        get_physical_plan(parsed_df.filter("object.a = 'x' AND object.b = 'y'")).count(
            "from_json("
        )
        == 1
    )
