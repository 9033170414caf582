"""Data quality checks to run on incoming pipe-delimited files before relying on a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)

from changewright.functions.cleansing import (
    TRIM_CHARACTERS,
    cleanse,
    empty_to_null,
    strip,
)
from changewright.functions.columns import column
from changewright.functions.delimited import (
    cleanse_all_to_null,
    field_count,
    is_blank,
    split_fields,
)
from changewright.layout import UPDATE, RecordLayout
from changewright.operators.wide import fill_missing_positions, parse_records_with_op
from changewright.plans.grouping import with_group_totals
from changewright.plans.ordered import count_before, with_ordered_windows
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sources.records import drop_blank_lines

# Per-line SHA-256 hashes are XORed per file in four parts of 15 hex digits, so each fits a bigint.
DIGEST_PARTS = 4
DIGEST_PART_DIGITS = 15


def audit_line_widths(lines: DataFrame, width: int) -> DataFrame:
    """Count the lines per file that a read at `width` would skip, pad, keep as is or truncate."""
    actual_width = col("width")
    widths = lines.select(
        "path", when(~is_blank("line"), field_count("line")).alias("width")
    )
    return widths.groupBy("path").agg(
        count_if(actual_width.isNull()).alias("blank_lines"),
        count_if(actual_width < width).alias("short_lines"),
        count_if(actual_width == width).alias("full_lines"),
        count_if(actual_width > width).alias("long_lines"),
        F.min(actual_width).alias("min_width"),
        F.max(actual_width).alias("max_width"),
    )


def count_filled_fields(records: DataFrame, metadata_width: int) -> DataFrame:
    """Return each field's `position`, `name` and non-null count (`filled`).

    `kept` indicates whether the midpoint slice retains the field.
    """
    kept_positions = set(
        RecordLayout(len(records.columns), metadata_width=metadata_width).kept_positions
    )
    field_stats = (
        struct(
            lit(position).alias("position"),
            lit(name).alias("name"),
            lit(position in kept_positions).alias("kept"),
            count(column(name)).alias("filled"),
        )
        for position, name in enumerate(records.columns)
    )
    return records.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def measure_cleansing_impact(lines: DataFrame, width: int) -> DataFrame:
    """Count the values that cleansing alters, blanks or edits internally, per field position.

    Also reports the null count and the total number of characters removed.
    """
    padded = concat(split_fields("line"), array_repeat(lit(""), width))
    field_values = (
        drop_blank_lines(lines)
        .select(posexplode(F.slice(padded, 1, width)).alias("position", "field"))
        .select("position", empty_to_null("field").alias("raw"))
        .withColumn("clean", cleanse("raw"))
    )
    raw, clean = col("raw"), col("clean")
    impact = field_values.groupBy("position").agg(
        count_if(raw.isNull()).alias("nulls"),
        count_if(clean != raw).alias("altered"),
        count_if(clean == "").alias("blanked"),
        count_if(clean != strip(raw, '"' + TRIM_CHARACTERS)).alias("inner_edits"),
        F.sum(length(raw) - length(clean)).alias("chars_removed"),
    )
    return fill_missing_positions(impact, width).fillna(0)


def find_image_width(lines: DataFrame, width: int) -> DataFrame:
    """Score each candidate image width by how well the before and after images of updates match.

    An update leaves most columns unchanged, so the trailing fields match the block just before
    them only at the correct width.
    """
    max_image_width = (width - 2) // 2
    image_width = col("position") + 1
    offset = col("back")
    pairs = (
        parse_records_with_op(lines, width, UPDATE)
        .select(cleanse_all_to_null("fields").alias("fields"))
        .withColumn("position", explode(sequence(lit(0), lit(max_image_width - 1))))
        .withColumn("back", explode(sequence(lit(1), image_width)))
    )
    new = get("fields", width - offset)
    old = get("fields", width - offset - image_width)
    pair_counts = pairs.groupBy("position").agg(
        count(coalesce(old, new)).alias("pairs"),
        count_if(old == new).alias("equal_pairs"),
    )
    scored = (
        fill_missing_positions(pair_counts, max_image_width)
        .fillna(0)
        .select(image_width.alias("image_width"), "pairs", "equal_pairs")
        .withColumn("agreement", try_divide("equal_pairs", "pairs"))
    )
    # The unpartitioned window is safe: there is only one row per candidate width.
    rank = row_number().over(Window.orderBy(desc("agreement"), desc("image_width")))
    return scored.withColumn("best", (rank == 1) & col("agreement").isNotNull())


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files with identical lines, along with the `first_path` of each duplicate group.

    A cheap order-independent checksum rules out most files without shuffling any lines. Only the
    remaining candidates have their lines ranked, to hash each line and its position with SHA-256.
    """
    checksums = lines.groupBy("path").agg(
        count("*").alias("line_count"), F.sum(F.hash("line")).alias("line_sum")
    )
    match_counts = with_group_totals(
        materialize(checksums, "file-sums"),
        ["line_count", "line_sum"],
        files=count("*"),
    )
    candidates = materialize(
        match_counts.filter(col("files") > 1).select("path"), "suspect-files"
    )

    hashed = skew_aware_join(lines, candidates, ["path"], "left_semi").select(
        "path", "line_no", unhex(sha2("line", 256)).alias("line_digest")
    )
    ranked = with_ordered_windows(
        hashed, ["path"], ["line_no"], {"rank": count_before()}
    )
    positional_hash = sha2(
        concat("line_digest", col("rank").cast("string").cast("binary")), 256
    )
    parts = [
        conv(
            substring("placed", part * DIGEST_PART_DIGITS + 1, DIGEST_PART_DIGITS),
            16,
            10,
        )
        for part in range(DIGEST_PARTS)
    ]
    file_digests = (
        ranked.select("path", positional_hash.alias("placed"))
        .groupBy("path")
        .agg(
            count("*").alias("line_count"),
            array(*(bit_xor(part.cast("bigint")) for part in parts)).alias("digest"),
        )
    )
    grouped = with_group_totals(
        materialize(file_digests, "file-digests"),
        ["line_count", "digest"],
        first_path=F.min("path"),
        copies=count("*"),
    )
    return grouped.filter(col("copies") > 1).select(
        "path", "first_path", "copies", "line_count"
    )
