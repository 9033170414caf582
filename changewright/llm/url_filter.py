"""Allowlist and blocklist filtering of pages by URL and URL aliases.

Redirects and canonical links identify URLs that refer to the same page. Each connected component
of this link graph is a set of aliases, and blocking one alias propagates to the others, except for
URLs explicitly allowed by their own rule. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from changewright.functions.columns import ColumnOrName, column
from changewright.plans.components import connected_components
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_TAG_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*+>"
_CANONICAL_LINK_PATTERN = (
    r"""(?i)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s>]+)"""
)
_META_REFRESH_PATTERN = r"""(?i)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s>]+)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """`action`, `host` and `path` for pairs such as ('block', 'example.com/de/')."""
    rows = []
    for action, pattern in rules:
        if action not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {action}")
        host, slash, path = pattern.partition("/")
        rows.append({"action": action, "host": host, "path": slash + path})
    schema = pa.schema([(name, pa.string()) for name in ("action", "host", "path")])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty if absent."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_by` for each row of `pages`.

    A rule matches its `host` and all subdomains when the URL's path starts with its `path`. The
    longest match wins, with ties going to allow. A URL with no matching rule is allowed unless a
    rule blocks one of its aliases; `blocked_by` is then the lexicographically smallest such alias.

    Aliases come from canonical links and meta refresh tags in the optional `html` column, and from
    `redirects`, which has `url` and `target` columns. They need not appear in `pages`. URLs are
    compared without their scheme and fragment. A null URL, or one without `://`, has an empty host
    and path and no aliases. Rules with no host or an unknown action are ignored, and duplicate
    pages, rules and links do not affect other rows.
    """
    has_html = "html" in map(str.lower, pages.columns)
    alias_urls = (
        _extract_alias_urls("html") if has_html else array().cast("array<string>")
    )
    parsed_df = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _normalize_url(col("url")).alias("address"),
        alias_urls.alias("references"),
    )
    parsed_df = materialize(parsed_df, "urls")

    links_df = parsed_df.select("address", explode("references").alias("reference"))
    if redirects is not None:
        links_df = links_df.union(
            redirects.select(_normalize_url(col("url")), "target")
        )
    aliases_df = materialize(_find_alias_components(links_df), "aliases")
    addresses_df = (
        parsed_df.select("address")
        .union(aliases_df.select("address"))
        .dropna()
        .distinct()
    )
    rule_matches_df = materialize(_match_best_rules(addresses_df, rules), "ruled")

    blocked_components_df = (
        aliases_df.join(rule_matches_df.filter(col("action") == BLOCK), "address")
        .groupBy("root")
        .agg(F.min("address").alias("blocked_by"))
    )
    inherited_blocks_df = skew_aware_join(
        aliases_df, blocked_components_df, ["root"], "inner"
    ).drop("root")
    decisions_df = materialize(
        rule_matches_df.join(inherited_blocks_df, "address", "full"), "decisions"
    )
    joined_df = skew_aware_join(
        parsed_df.drop("references").fillna({"address": ""}), decisions_df, ["address"]
    )
    blocked_by = when(col("rule").isNull(), col("blocked_by"))
    verdict = coalesce("action", when(blocked_by.isNotNull(), BLOCK).otherwise(ALLOW))
    return joined_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(column(url), _URL_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_url(url: Column) -> Column:
    """Reduce a URL to `://`, host, path and query, which identify a page. Null if it has no host."""
    host = extract_host(url)
    return when(
        host != "",
        concat(lit("://"), host, extract_path(url), _extract_url_part(url, 3)),
    )


def _extract_alias_urls(html: ColumnOrName) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        tag = regexp_replace(tag, r"\s+", " ")
        url = concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return replace(url, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(
        regexp_replace(column(html), _COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(_LINK_OR_META_TAG_PATTERN),
        0,
    )
    return array_remove(transform(tags, extract_target), "")


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative `reference` against the `base` URL."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        appended = when(segment == ".", segments).otherwise(
            array_append(segments, segment)
        )
        return when(segment == "..", parent).otherwise(appended)

    base_dir = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    raw_segments = split(concat(base_dir, lit("/"), reference), "/")
    resolved_path = array_join(
        aggregate(raw_segments, array().cast("array<string>"), apply_segment), "/"
    )
    origin = concat(lit("://"), extract_host(base))
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .when(
            (reference != "") & ~reference.startswith("#"),
            concat(origin, resolved_path),
        )
    )


def _find_alias_components(links_df: DataFrame) -> DataFrame:
    """Map each linked `address` to `root`, the smallest address in its connected component."""
    resolved_df = links_df.select(
        "address", _resolve_url(col("address"), col("reference")).alias("url")
    )
    normalized_df = resolved_df.select(
        "address", _normalize_url(col("url")).alias("target")
    )
    edges_df = normalized_df.filter(col("address") != col("target")).select(
        greatest("address", "target").alias("node"),
        least("address", "target").alias("smaller"),
    )
    components_df = connected_components(edges_df).toDF("address", "root")
    return components_df.union(
        components_df.select("root").distinct().select("root", "root")
    )


def _match_best_rules(addresses_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` per matched `address`, for any number of rules."""
    rules = (
        rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        .select(
            "action",
            _ascii_lower(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .distinct()
    )
    rules = materialize(rules, "rules")
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parsed_df = addresses_df.select(
        "address",
        extract_host("address").alias("host"),
        extract_path("address").alias("path"),
    )
    domain_suffixes = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates_df = parsed_df.select(
        "address", "path", explode(array_distinct(domain_suffixes)).alias("domain")
    )
    matches_df = skew_aware_join(candidates_df, rules, ["domain"], "inner").filter(
        col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule).alias("length"),
        (col("action") == ALLOW).alias("allows"),
        rule.alias("rule"),
        "action",
    )
    best_matches_df = matches_df.groupBy("address").agg(F.max(precedence).alias("best"))
    return best_matches_df.select("address", "best.rule", "best.action")
