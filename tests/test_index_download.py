"""Tests for downloading pages using index files written by external tools."""

import json

import pytest

from crawlsieve.jobs.index_download import download_index
from tests.support.build import compute_digest, make_response_member
from tests.support.compare import assert_same_rows

BODY = b"a made-up page"
MEMBER = make_response_member(BODY)
DIGEST = compute_digest(BODY)
VALID_FIELDS = {
    "status": 200,
    "digest": DIGEST,
    "length": len(MEMBER),
    "offset": 0,
    "filename": "one.gz",
}


def make_index_line(index_format: str, **overrides) -> str:
    fields = {key: str(value) for key, value in (VALID_FIELDS | overrides).items()}
    if index_format == "cdx-json":
        return json.dumps(fields)
    return " ".join(
        ["test,a)/", "-", "-", "-", *(value or "-" for value in fields.values())]
    )


@pytest.mark.parametrize("index_format", ["cdx-json", "classic-cdx"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_line_is_fetched_skipped_or_quarantined(
    spark, tmp_path, index_format, line_end
):
    cases = [
        {},
        {"digest": f"sha1:{DIGEST}"},
        {"digest": ""},
        {"digest": f"sha1:sha1:{DIGEST}"},
        {"filename": "gone.gz"},
        {"offset": 1},
        {"length": 9},
        {"status": 404, "digest": "UNWANTED"},
        {"filename": ""},
        {"offset": -1},
        {"length": 0},
    ]
    lines = [
        *(make_index_line(index_format, **overrides) for overrides in cases),
        "",
        "made-up junk",
    ]
    (tmp_path / "index").write_bytes(line_end.join(lines).encode())
    (tmp_path / "one.gz").write_bytes(MEMBER)
    pages_df, failures_df, quarantine_df = download_index(
        spark, f"{tmp_path}/index", index_format, str(tmp_path), f"{tmp_path}/download"
    )
    assert_same_rows(pages_df.select("digest", "body"), [(DIGEST, BODY), ("", BODY)])
    outcomes = ("digest_mismatch", "no_file", "bad_range", "bad_record")
    assert_same_rows(
        failures_df.select("outcome", "body"), [(name, None) for name in outcomes]
    )
    assert_same_rows(
        quarantine_df.groupBy("problem").count(), [("no_location", 3), ("malformed", 1)]
    )
