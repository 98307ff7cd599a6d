"""Test URL rule matching against a brute-force reference, and block propagation through redirects.

All pages are synthetic.
"""

import re

import pytest

from tallymill.llm import queries
from tallymill.llm.url_filter import classify_urls, create_rule_table
from tallymill.sources.tables import load_table, table_path
from tests.comparison import assert_same_rows
from tests.llm.brute_force import lower_ascii

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_rule_match(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link_html(target):
    return f'<head><link href="{target}" REL="Canonical"></head>'


@pytest.mark.usefixtures("as_if_large")
def test_blocks_propagate_to_aliases_but_stop_at_allowlisted_urls(spark, table):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "GOOD.test", "/"),
    ]
    meta_refresh = (
        "<meta http-equiv=refresh content='0; URL=../x/./one?b=1&amp;utm_source=z'>"
    )
    cases = [
        (
            "http://a.test/x/one?b=1",
            make_canonical_link_html("https://BAD.test/page#top"),
            "bad.test/page",
        ),
        ("http://a.test/y/two", meta_refresh, "bad.test/page"),
        ("https://a.test/y/two?utm_medium=feed#end", None, "bad.test/page"),
        ("http://a.test/y/three", make_canonical_link_html("two"), "bad.test/page"),
        (
            "http://b.test",
            make_canonical_link_html("//a.test/y/three"),
            "bad.test/page",
        ),
        ("http://b.test/deep/er", make_canonical_link_html("/"), "bad.test/page"),
        ("http://short.test/s", "", "bad.test/other"),
        ("http://good.test/", make_canonical_link_html("http://bad.test/page"), None),
        ("http://mirror.test/", make_canonical_link_html("http://good.test/"), None),
        (
            "http://c.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/page')} -->",
            None,
        ),
        (
            "http://d.test/",
            f"<script>{make_canonical_link_html('http://bad.test/page')}</script>",
            None,
        ),
        (
            "http://e.test/",
            '<link rel="stylesheet" href="http://bad.test/canonical">',
            None,
        ),
        ("http://f.test/", make_canonical_link_html("#self") + "<link " * 50_000, None),
        ("http://a.test/x/one?b=2", "", None),
        (None, make_canonical_link_html("http://bad.test/page"), None),
    ]
    pages_df = table(
        [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    redirect_rows = [
        ("http://short.test/s", "http://uncrawled.test/"),
        ("http://uncrawled.test/", "http://bad.test/other"),
        ("http://c.test/", None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, location string")
    verdicts_df = classify_urls(pages_df, create_rule_table(spark, rules), redirects_df)
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "alias_of"),
        [
            (n, "block" if alias else "allow", alias)
            for n, (*_, alias) in enumerate(cases)
        ],
    )


def test_empty_pages_and_rules_return_no_rows(spark, table):
    assert (
        classify_urls(table([], PAGES_SCHEMA), create_rule_table(spark, [])).collect()
        == []
    )


def test_url_query_matches_brute_force_on_sample_and_edge_case_pages(
    spark, table, typical_dir, tmp_path
):
    edge_case_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com/",
        "http://example.com",
        "http://example.com?/en/",
        "HTTP://WWW.Example.COM/en/a://b",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://Ä.net/es/\n#x",
        "http://" + "a." * 5000 + "net/fr/",
    ]
    rows = load_table(spark, typical_dir, "pages").collect()
    rows += [
        *((n, url, None) for n, url in enumerate(edge_case_urls, 1000)),
        rows[0],
        (None, edge_case_urls[4], ""),
    ]
    table(rows, PAGES_SCHEMA).write.parquet(table_path(str(tmp_path), "pages"))
    assert_same_rows(
        queries.url_verdicts(spark, str(tmp_path)).drop("alias_of"),
        [(page_id, *expected_rule_match(url)) for page_id, url, _ in rows],
    )
