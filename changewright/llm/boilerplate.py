"""Dropping the lines that a site repeats on many of its pages, such as menus and footers.

Frequency is relative to the site, so a footer of a small site goes while a sentence that many
sites quote once stays. Everything is done with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    isnull,
    lit,
    map_from_entries,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from changewright.functions.columns import ColumnOrName, column
from changewright.llm.documents import sanitize_text
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

MAX_RATIO = 0.02
MIN_PAGES = 2
# A site's line hashes are filed in so many lists, and a line is sought in only one of them.
NUM_BUCKETS = 64


def find_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """`site`, `line_hash`, `n_pages` and `ratio` of each line that is boilerplate on its site.

    That is a line on more than `max_ratio` of the site's pages and on at least `min_pages`, as a
    line that is not repeated is no boilerplate. A page counts once for a line however often it
    repeats it. Pages of a site that have the same lines count as one, in its total too, so an
    article does not become boilerplate by being copied.
    """
    if not 0 < max_ratio < 1:
        raise ValueError("max_ratio must lie between 0 and 1")
    hashes = array_compact(transform(F.split(sanitize_text(), "\n"), _line_hash))
    distinct_pages = pages.select(
        _site_key(site).alias("site_key"),
        sort_array(array_distinct(hashes)).alias("hashes"),
    ).distinct()
    # Every page also counts for a null line, which gives the site's total in the same pass.
    with_total = array_append("hashes", lit(None).cast("bigint"))
    counts = (
        distinct_pages.select("site_key", explode(with_total).alias("line_hash"))
        .groupBy("site_key", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    counts = materialize(counts, "frequent-lines")
    is_total = isnull("line_hash")
    totals = counts.filter(is_total).select(
        "site_key", col("n_pages").alias("site_pages")
    )
    compared = skew_aware_join(
        counts.filter(~is_total), materialize(totals, "sites"), ["site_key"], "inner"
    )
    return compared.select(
        when(col("site_key") != "", substr("site_key", lit(2))).alias("site"),
        "line_hash",
        "n_pages",
        (col("n_pages") / col("site_pages")).alias("ratio"),
    ).filter(col("ratio") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    site: ColumnOrName = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    dropped_column: str | None = None,
) -> DataFrame:
    """All rows and columns of `pages`, with the `boilerplate_lines` taken out of `text`.

    Lines end at line feeds and are compared by a 64-bit hash, without the spaces, tabs and
    carriage returns around them. Blank lines stay. A null text stays null, and a page of nothing
    but boilerplate becomes empty. Pages without a site form one site, repeated rows are all
    kept, and a ratio of exactly `max_ratio` is no boilerplate. `dropped_column` names a column
    to add or replace, for the number of lines that went.

    A site's boilerplate has fewer lines than 1 / `max_ratio` of its average pages, however many
    pages it has. So it fits in one row, which is joined to the pages; a huge site is salted.
    """
    shelves = (
        find_boilerplate_lines(pages, site, max_ratio, min_pages)
        .groupBy(
            _site_key("site").alias("site_key"),
            pmod("line_hash", NUM_BUCKETS).alias("shelf"),
        )
        .agg(collect_list("line_hash").alias("hashes"))
        .groupBy("site_key")
        .agg(map_from_entries(collect_list(struct("shelf", "hashes"))).alias("shelves"))
    )
    # Numbered names keep the caller's columns apart from those that are added here.
    numbered = {f"column_{place}": name for place, name in enumerate(pages.columns)}
    (text,) = (alias for alias, name in numbered.items() if name.lower() == "text")
    keyed = pages.select("*", _site_key(site)).toDF(*numbered, "site_key")
    joined = skew_aware_join(keyed, materialize(shelves, "boilerplate"), ["site_key"])

    def is_listed(line_hash: Column) -> Column:
        shelf = try_element_at("shelves", pmod(line_hash, NUM_BUCKETS))
        return coalesce(array_contains(shelf, line_hash), lit(False))

    def is_content(line: Column) -> Column:
        return ~exists(array(_line_hash(line)), is_listed)

    split = joined.withColumn("lines", F.split(sanitize_text(text), "\n"))
    filtered = split.withColumn("kept", F.filter("lines", is_content))
    dropped = size("lines") - size("kept")
    cleaned = when(dropped > 0, array_join("kept", "\n")).otherwise(col(text))
    columns = {
        name: cleaned if alias == text else col(alias)
        for alias, name in numbered.items()
    }
    if dropped_column:
        columns = {
            name: old
            for name, old in columns.items()
            if name.lower() != dropped_column.lower()
        }
        columns[dropped_column] = dropped.cast("bigint")
    return filtered.select(*(value.alias(name) for name, value in columns.items()))


def _site_key(site: ColumnOrName) -> Column:
    """Never null, so that pages without a site find each other in a join."""
    return coalesce(concat(lit("="), column(site).cast("string")), lit(""))


def _line_hash(line: Column) -> Column:
    """Null for a blank line."""
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))
