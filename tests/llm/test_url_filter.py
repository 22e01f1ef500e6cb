"""All URLs in these tests are synthetic."""

import re

from kinwatch.llm import queries
from kinwatch.llm.queries import URL_RULES
from kinwatch.llm.url_filter import UrlVocabulary, classify_urls
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, read_columns

SPAM_HOSTS = {
    "adult-x",
    "cheap-pills",
    "free-bets",
    "casino-win",
    "ads-track",
    "spam-farm",
}


def run_url_filter(spark, urls, *columns, **options):
    pages_df = make_documents(spark, list(enumerate(urls)), "page_id", "url")
    rows = (
        classify_urls(pages_df, URL_RULES, **options)
        .orderBy("page_id")
        .select(*columns)
        .collect()
    )
    return dict(zip(urls, map(tuple, rows), strict=True))


def test_parses_hosts_and_paths_and_matches_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://EXAMPLE.com/en/A?b/c#d": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/xxx": ("myexample.com", "/en/xxx", "com/", "allow"),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
    }
    assert (
        run_url_filter(spark, list(cases), "host", "path", "rule", "verdict") == cases
    )


def test_scores_strict_and_soft_vocabulary_matches(spark):
    cases = {
        "http://a.org/XXX": (1, 0, 0.0, "block"),
        "warez": (1, 0, 0.0, "block"),
        "http://a.org/%77arez2": (1, 0, 0.0, "block"),
        "http://essex.org/alphabet/maxxx/éxxx": (0, 0, 0.0, "allow"),
        "http://casino.org/casino/casino": (0, 1, 1.5, "allow"),
        "http://a.org/free-cheap-tickets": (0, 2, 1.0, "allow"),
        "http://casino.org/?free_spins": (0, 2, 2.0, "block"),
        "http://a.org/" + "long/" * 100_000 + "poker-bet": (0, 2, 2.0, "block"),
        "": (0, 0, 0.0, "allow"),
    }
    assert (
        run_url_filter(
            spark, list(cases), "n_strict", "n_soft", "soft_weight", "verdict"
        )
        == cases
    )


def test_blocks_spam_hosts_but_allows_benign_keyword_use(spark):
    paths = [
        "shirt-adult-x-large",
        "adult-education?ref=x",
        "ads/track-shoes",
        "free-prizes",
    ]
    cases = {f"http://www.{host}.example.org/1": ("block",) for host in SPAM_HOSTS}
    cases |= {f"http://example.org/{path}": ("allow",) for path in paths}
    assert run_url_filter(spark, list(cases), "verdict") == cases


def test_empty_vocabulary_blocks_nothing(spark):
    empty_vocabulary = UrlVocabulary((), {})
    assert run_url_filter(spark, ["xxx"], "verdict", vocabulary=empty_vocabulary) == {
        "xxx": ("allow",)
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    pages_df = make_documents(
        spark, [(None, "xxx"), (1, "a"), (1, "a")], "page_id", "url"
    )
    verdicts = classify_urls(pages_df).select("page_id", "verdict").collect()
    assert_same_rows(verdicts, [(None, "block"), (1, "allow"), (1, "allow")])
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    expected = []
    for page_id, url in read_columns(medium_dir, "pages", "page_id", "url"):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        keyword_verdict = (
            "block" if SPAM_HOSTS.intersection(host.split(".")) else "allow"
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, None, keyword_verdict))[1:],
            )
        )
    result_df = queries.url_verdicts(spark, medium_dir)
    assert_same_rows([row[:5] for row in result_df.collect()], expected)
