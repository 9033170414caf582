"""Test boilerplate removal against a pure-Python reference implementation."""

from collections import Counter
from random import Random

from changewright.llm.boilerplate import find_boilerplate_lines, drop_boilerplate
from changewright.llm.url_filter import extract_host
from tests.llm import corpora
from tests.support import to_multiset, make_df, physical_plan

SCHEMA = "doc_id bigint, source string, text string"


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def normalize(line):
        return line.strip(" \t\r")

    distinct_pages = {
        (site, frozenset(map(normalize, (text or "").split("\n"))) - {""})
        for _, site, text in rows
    }
    pages_per_site = Counter(site for site, _ in distinct_pages)
    pages_per_line = Counter(
        (site, line) for site, lines in distinct_pages for line in lines
    )
    boilerplate = {
        (site, line)
        for (site, line), count in pages_per_line.items()
        if line and count >= min_pages and count / pages_per_site[site] > max_ratio
    }
    for doc_id, site, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if (site, normalize(line)) not in boilerplate
        ]
        yield doc_id, site, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_matches_reference_on_random_sites(spark, either_plan):
    rng = Random(0)
    lines = [
        "menu",
        " menu\r",
        "Menu",
        "",
        " ",
        "© us",
        *(f"line {n}" for n in range(60)),
    ]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    sites = ["hot"] * 5 + ["a", "b", "", "=", None]
    rows = [
        (
            n,
            rng.choice(sites),
            "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))),
        )
        for n in range(300)
    ]
    rows += [(doc_id, "hot", text) for doc_id, text in corpora.edge_case_rows()] + rows[
        :5
    ]
    rows += [
        (None, "tiny", "\n".join(f"row {n}" for n in range(30_000 + m)))
        for m in (0, 0, 1, 2)
    ]
    cleaned_df = drop_boilerplate(
        make_df(spark, rows, SCHEMA), "source", 0.1, 3, dropped_column="gone"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        reference_remove_boilerplate(rows, 0.1, 3)
    )
    assert "Python" not in physical_plan(cleaned_df)


def test_line_frequency_is_computed_per_host(spark):
    rows = [
        (f"http://BIG.org/{n}", "quote" if n < 5 else f"own {n}") for n in range(10)
    ]
    rows += [(f"https://small.org/{n}?x", f"quote\nquote\nown {n}") for n in range(3)]
    pages_df = make_df(
        spark, [*rows, ("http://one.org", "quote")], "url string, text string"
    )
    boilerplate_df = find_boilerplate_lines(
        pages_df, extract_host("url"), max_ratio=0.5
    )
    assert to_multiset(boilerplate_df.drop("line_hash")) == to_multiset(
        [("small.org", 3, 1.0)]
    )


def test_keeps_duplicate_articles_but_removes_shared_line_on_small_site(spark):
    articles = [f"own {n}" for n in range(97)] + ["title\nbody"] * 3
    rows = [(n, "big", f"{article}\nfooter") for n, article in enumerate(articles)]
    rows += [(100, "small", "menu\none"), (101, "small", "menu\ntwo")]
    cleaned_df = drop_boilerplate(make_df(spark, rows, SCHEMA)).select("text")
    assert to_multiset(cleaned_df) == to_multiset(
        (text,) for text in [*articles, "one", "two"]
    )


def test_other_columns_pass_through(spark, split_hot_keys):
    rows = [(n, "s", f"footer\nown {n}") for n in range(5)]
    source_df = corpora.with_conflicting_columns(make_df(spark, rows, SCHEMA))
    cleaned_df = drop_boilerplate(source_df)
    corpora.assert_columns_preserved(cleaned_df, source_df)
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        (f"own {n}",) for n in range(5)
    )


def test_empty_input(spark):
    assert drop_boilerplate(make_df(spark, [], SCHEMA)).collect() == []
