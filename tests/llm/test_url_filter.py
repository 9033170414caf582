"""Tests for URL rules, aliases and their precedence, using synthetic pages."""

from random import Random

import pytest

from changewright.llm.queries import URL_RULES
from changewright.llm.url_filter import classify_urls, build_rule_table
from tests.llm import corpora
from tests.support import to_multiset, make_df, physical_plan

SCHEMA = "page_id bigint, url string, html string"


def canonical_link_html(target):
    return f'<head><LINK\nhref="{target}" rel=canonical></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, either_plan):
    cases = {
        "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block"),
        "https://www.Example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "ftp://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/x": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x?to=http://net/://b": ("net", "/://b", "net/", "block"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "http:///x": ("", "/x", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = corpora.with_conflicting_columns(
        make_df(spark, [(1, url, None) for url in cases] * 2, SCHEMA)
    )
    classified_df = classify_urls(pages_df, build_rule_table(spark, URL_RULES * 2))
    assert to_multiset(classified_df.drop("page_id", "blocked_by")) == to_multiset(
        [*cases.values()] * 2
    )
    assert "Python" not in physical_plan(classified_df)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, either_plan):
    meta_refresh = """<meta content="0; URL='//b.com/2'" http-equiv='Refresh'>"""
    rows = [
        (1, "http://a.com/1", canonical_link_html("https://bad.net/x#top")),
        (2, "https://b.com/2", canonical_link_html("http://A.com/1")),
        (3, "http://c.com/3", meta_refresh),
        (4, "http://good.org/fr/4", canonical_link_html("http://a.com/1")),
        (5, "http://good.org/it/deep/5", canonical_link_html("../.././fr/4")),
        (6, "http://a.com/1?other", canonical_link_html("/clean")),
        (
            7,
            "http://d.com/7",
            f"<!-- {canonical_link_html('http://bad.net/')} --><script>{meta_refresh}</script>",
        ),
        (8, "http://hop.com/0", '<link rel="stylesheet" href="http://bad.net/">'),
        (9, None, canonical_link_html("http://bad.net/")),
        (10, "http://example.com/de/10", canonical_link_html("http://good.org/fr/11")),
    ]
    redirects = [(f"http://hop.com/{n}", f"/{n + 1}") for n in range(12)]
    redirects += [
        ("http://hop.com/12", "http://z.net/"),
        ("http://hop.com/3", None),
        (None, "/x"),
    ]
    redirects_df = make_df(spark, redirects, "url string, target string")
    classified_df = classify_urls(
        make_df(spark, rows, SCHEMA), build_rule_table(spark, URL_RULES), redirects_df
    )
    assert to_multiset(
        classified_df.select("page_id", "verdict", "blocked_by")
    ) == to_multiset(
        [(n, "block", "://bad.net/x") for n in (1, 2, 3, 5)]
        + [(n, "allow", None) for n in (4, 6, 7, 9)]
        + [(8, "block", "://z.net/"), (10, "block", None)]
    )


def reference_verdicts(urls, links, actions):
    """Yield each URL's verdict and blocking alias, given the actions of URLs that match a rule."""
    parents = {}

    def find(url):
        while parents.setdefault(url, url) != url:
            parents[url] = url = parents[parents[url]]
        return url

    for url, target in links:
        parents[find(url)] = find(target)
    blocker_by_root = {
        find(url): url
        for url in sorted(actions, reverse=True)
        if actions[url] == "block"
    }
    for url in urls:
        blocker = None if url in actions else blocker_by_root.get(find(url))
        yield actions.get(url, "block" if blocker else "allow"), blocker and blocker[
            len("http") :
        ]


def test_random_graphs_match_union_find_reference(spark, either_plan):
    rng = Random(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    action_by_site = {"a.com/x": None, "b.net/x": "block", "c.org/fr": "allow"}
    url_sites = rng.choices(list(action_by_site), [90, 4, 6], k=900)
    url_sites[500:700] = (
        ["a.com/x"] * 100 + ["c.org/fr"] + ["a.com/x"] * 98 + ["b.net/x"]
    )
    urls = [f"http://{site}/{rng.random()}" for site in url_sites]
    sparse_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    cycle_edges = [(n, n - n % 5 + (n + 1) % 5) for n in range(400, 500)]
    chain_edges = [(n, n + 1)[:: rng.choice([1, -1])] for n in range(500, 699)]
    hub_edges = [(n, 700) for n in range(700, 880)]
    links = [
        (urls[a], urls[b])
        for a, b in sparse_edges
        + cycle_edges
        + chain_edges
        + hub_edges
        + sparse_edges[:20]
    ]

    # Every tenth URL has no page row. One link per page is canonical; all others are redirects.
    page_ids = {url: n for n, url in enumerate(urls) if n % 10}
    canonical_targets = {url: target for url, target in links if url in page_ids}
    redirects = [link for link in links if canonical_targets.get(link[0]) != link[1]]
    rows = [
        (n, url, canonical_link_html(canonical_targets.get(url, "")))
        for url, n in page_ids.items()
    ]
    classified_df = classify_urls(
        make_df(spark, rows, SCHEMA),
        build_rule_table(spark, URL_RULES),
        make_df(spark, redirects, "url string, target string"),
    )
    actions = {
        url: action_by_site[site]
        for url, site in zip(urls, url_sites)
        if action_by_site[site]
    }
    expected = list(reference_verdicts(page_ids, links, actions))
    assert 200 < sum(blocker is not None for _, blocker in expected) < 600
    assert to_multiset(
        classified_df.select("page_id", "verdict", "blocked_by")
    ) == to_multiset((n, *verdict) for n, verdict in zip(page_ids.values(), expected))


def test_finds_canonical_link_at_end_of_long_page(spark):
    filler_html = (
        "<p>text</p><!-- note --><meta name=x><link " * 40_000
        + "<link "
        + "a " * 100_000
    )
    pages_df = make_df(
        spark,
        [(1, "http://a.com/", f"{filler_html}>{canonical_link_html('//b.net/')}")],
        SCHEMA,
    )
    assert (
        classify_urls(pages_df, build_rule_table(spark, URL_RULES)).first().blocked_by
        == "://b.net/"
    )


def test_allow_rule_wins_ties_and_html_column_is_optional(spark):
    rules_df = build_rule_table(
        spark, [("block", "a.com/x"), ("allow", "A.com/x"), ("block", "a.com")]
    )
    pages_df = make_df(
        spark, [(1, "http://a.com/x"), (2, "http://b.a.com")], "page_id int, url string"
    )
    assert to_multiset(
        classify_urls(pages_df, rules_df).select("page_id", "verdict")
    ) == to_multiset([(1, "allow"), (2, "block")])


def test_accepts_empty_input_and_rejects_unknown_actions(spark):
    assert (
        classify_urls(make_df(spark, [], SCHEMA), build_rule_table(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="must allow or block"):
        build_rule_table(spark, [("deny", "net/")])
