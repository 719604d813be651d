"""URL filtering with allow/block rules, falling back to a classifier over the words in the URL.

Host names are segmented into words, so that ``bestcasinobonus`` is flagged and ``essex`` is not.
A Naive Bayes model is then trained on all URLs' host and path words to predict unwanted sites.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from crawlsieve.llm.filters.naive_bayes import NaiveBayes
from crawlsieve.llm.filters.segmentation import segment_names
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)

# Host name words that indicate gambling, adult, pharmacy, advertising and fraud sites.
FLAGGED_WORDS = (
    *(
        "bets",
        "betting",
        "casino",
        "casinos",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "slots",
    ),
    *("adult", "erotic", "escort", "escorts", "nude", "porn", "sex", "xxx"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "banners", "clickbait", "popunder", "popups"),
    *("keygen", "malware", "payday", "phishing", "scam", "spam", "warez"),
)

# Matches runs of letters, split at the maximum length of a DNS label.
_NAME_PATTERN = r"\p{L}{1,63}"
_HOST, _PATH = "://([^/?#]*+)", "://[^/?#]*+([^?#]*+)"
_TITLE_PATTERN = r"(?i)<title(?:\s[^<>]*+)?>([^<]*+)"


class Rule(NamedTuple):
    """An allow or block ``verdict`` for a host and its subdomains, scoped to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    flagged_words: Sequence[str] = FLAGGED_WORDS,
    unwanted: Column | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``host_words`` for
    each input row.

    The longest matching rule applies; ties prefer the longer host, then a block. URLs that match no
    rule are blocked if their score, the probability of being unwanted, exceeds 0.5. Training labels
    come from the boolean ``unwanted`` where set; otherwise a URL is a positive example if its host
    has a flagged word. Word frequencies come from the titles in ``html`` and from the URLs.

    A ``url`` that is null or has no ``://`` gets an empty host and path, and a URL without words is
    allowed. Null ``html`` has no title, and long URLs are not truncated. Duplicate rows get the same
    result, ids are passed through, extra columns are ignored, and empty input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    spark = pages.sparkSession
    flagged = lit(list(flagged_words)).cast("array<string>")
    host = translate(
        _extract_or_empty("url", _HOST), string.ascii_uppercase, string.ascii_lowercase
    )
    with scratch_scope(spark) as retain:
        urls, num_urls = materialize_with_count(
            pages.select(
                "page_id",
                host.alias("host"),
                unhex(sha1(host)).alias("site"),
                _extract_or_empty("url", _PATH).alias("path"),
                _extract_or_empty("html", _TITLE_PATTERN).alias("title"),
                lit(unwanted).cast("boolean").alias("label"),
            )
        )
        sites = _host_words(urls, _word_counts(urls, flagged))
        host_words = coalesce("host_words", array())
        path_words = transform(
            _extract_names("path"), lambda name: concat(lit("/"), name)
        )
        examples = retain(
            materialize(
                salted_join(urls, sites, ["site"], "left", at_most=num_urls).select(
                    *("page_id", "host", "path"),
                    host_words.alias("host_words"),
                    concat(host_words, path_words).alias("tokens"),
                    coalesce("label", arrays_overlap(host_words, flagged)).alias(
                        "label"
                    ),
                )
            )
        )
    prediction = when((col("score") > 0.5) & (size("tokens") > 0), "block").otherwise(
        "allow"
    )
    return examples.withColumns(
        {
            "score": NaiveBayes.fit(examples).probability("tokens"),
            "fit": _match_longest_rule(rules),
        }
    ).select(
        *("page_id", "host", "path", "fit.rule"),
        coalesce("fit.verdict", prediction).alias("verdict"),
        *("score", "host_words"),
    )


def _extract_or_empty(column: str, pattern: str) -> Column:
    return coalesce(regexp_extract(column, pattern, 1), lit(""))


def _extract_names(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_NAME_PATTERN), 0)


def _word_counts(urls: DataFrame, flagged: Column) -> DataFrame:
    """Count distinct hosts per standalone word, so no site can inflate its own name's frequency."""
    hyphenated = F.filter(split("host", r"\."), lambda label: label.contains("-"))
    text = concat_ws(" ", "title", "path", hyphenated, substring_index("host", ".", -1))
    site_words = urls.select(
        "site", explode(_extract_names(text)).alias("word")
    ).distinct()
    seed_words = urls.sparkSession.range(1, numPartitions=1).select(explode(flagged))
    return site_words.select("word").union(seed_words).groupBy("word").count()


def _host_words(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each ``site``'s host name into an ordered array of words."""
    hosts = urls.select("site", "host").distinct()
    names, num_names = materialize_with_count(
        hosts.select(
            "site", posexplode(_extract_names("host")).alias("position", "name")
        )
    )
    segmented = salted_join(
        names, segment_names(names, word_counts), ["name"], at_most=num_names
    )
    ordered = sort_array(collect_list(struct("position", "words")))
    return materialize(
        segmented.groupBy("site").agg(flatten(ordered["words"]).alias("host_words"))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the highest-precedence matching rule, or null if none."""

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    dotted_host = concat(lit("."), "host")
    cases = []
    for verdict, host, path in sorted(rules, key=precedence, reverse=True):
        result = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(path)
        cases.append(when(is_match, result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
