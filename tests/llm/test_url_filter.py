"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import duckdb

from revisit.llm import queries
from revisit.llm.url_filter import judge_urls, build_rule_index
from tests.compare import assert_same_rows
from tests.llm.corpora import row_counts, make_df

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"

EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "http://example.org",
    "http://example.org?next=/es/",
    "HTTP://WWW.Example.ORG/es/x#part",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org/en/1",
    "http://example.org/en/123?q=1",
    "http://example.org:80/es/",
    "http://user@example.org/es/",
    "http://example.org.test/es/",
    "http://a.test/example.org/es/",
    "http://a.test/?u=http://example.org/es/",
    "://ÄB\n.com/de/\n",
    "http://com/fr/" + "x" * 100_000,
    "http://a.test/(a+b)/c",
)


def brute_force_filter(pages: list[tuple], rules: list[tuple]) -> Counter:
    verdicts = Counter()
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matches = [
            (len(domain + prefix), verdict == "block", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if fnmatchcase(f".{host}", f"*.{domain}")
            and fnmatchcase(path, f"{prefix}*")
        ]
        verdicts[
            page_id, host, path, *max(matches, default=(0, 0, None, "allow"))[2:]
        ] += 1
    return verdicts


def test_verdicts_match_brute_force(spark, any_limits):
    rng = random.Random(0)
    labels = ["ads", "ad", "shop", "a-b", "x1"]
    segments = ["en", "de", "casino", "casinos", "7", "71"]
    urls = [
        f"https://{'.'.join(rng.sample(labels, 2))}.test/{'/'.join(rng.sample(segments, 2))}"
        for _ in range(300)
    ]
    rules = [*queries.URL_RULES, *(("block", "test", f"/{n}") for n in range(8, 600))]
    rules += [
        ("block", "*", "/*/casino"),
        ("block", "ad*.test", "/"),
        ("allow", "ads.test", "/en"),
    ]
    rules += [
        ("allow", "x1.test", ""),
        ("block", "x1.test", ""),
        ("block", "a.test", "/(a+b)/"),
    ]
    pages = [
        *enumerate([*EDGE_CASE_URLS, *urls]),
        (5, EDGE_CASE_URLS[5]),
        (None, EDGE_CASE_URLS[5]),
    ]
    ignored_rules = [
        (None, "test", "/"),
        ("maybe", "test", "/"),
        ("block", None, "/"),
        rules[0],
    ]
    actual_df = judge_urls(
        make_df(spark, pages, PAGES), make_df(spark, rules + ignored_rules, RULES)
    )
    assert row_counts(actual_df) == brute_force_filter(pages, rules)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "example.org", "/es/"),
        ("block", "example.org", "/es"),
        ("block", "*x", ""),
    ]
    tokens_df = make_df(
        spark, zip([""] * 9 + ["org"] * 3 + ["example"] * 7 + ["es"]), "token string"
    )
    index_df = build_rule_index(make_df(spark, rules, RULES), tokens_df).select(
        "rule", "token"
    )
    assert dict(index_df.collect()) == {
        "example.org/es/": "es",
        "example.org/es": "org",
        "*x": "",
    }


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    actual_df = judge_urls(
        make_df(spark, [(1, "a://b/c")], PAGES), make_df(spark, [], RULES), "block"
    )
    assert actual_df.collect() == [(1, "b", "/c", None, "block")]
    assert judge_urls(
        make_df(spark, [], PAGES), make_df(spark, queries.URL_RULES, RULES)
    ).isEmpty()


def test_query_matches_reference_sql(spark, folders):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folders['larger']}/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(queries.url_verdicts(spark, folders["larger"]), expected)
