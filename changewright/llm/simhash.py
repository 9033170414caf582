"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are even closer in at least one of their segments
(Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed in a hash table, every
fingerprint probes a small Hamming ball around its segment value, and the candidate matches are
verified on all 64 bits.

Exact duplicates share a fingerprint and are searched once. A hot bucket, one with more fingerprints
than there are possible completions of its segment value, is not scanned; the completions are
enumerated and looked up instead. This bounds the work per fingerprint regardless of group size
without missing any pair.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from changewright.llm.documents import (
    doc_id,
    restore,
    row_hash,
    nest_original_columns,
    sanitize_text,
)
from changewright.llm.workers import make_text_udf, to_python_list
from changewright.plans.components import connected_components
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_SHINGLES_PER_COUNT = 2**16 - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest `doc_id` in the connected component, or null if all its ids are null. Null texts
    and texts without words have fingerprint zero and are matched like any other.
    """
    fingerprinted = _with_fingerprints(documents, shingle_words)
    members = materialize(_members(fingerprinted, max_distance), "members")
    representatives = _select_representatives(members).select(
        "root", col("first.doc_id").alias("component_id")
    )
    components = skew_aware_join(
        members.drop("first"),
        materialize(representatives, "leaders"),
        ["root"],
        "inner",
    )
    grouped = skew_aware_join(
        fingerprinted.drop("row"), components, ["fingerprint"], "inner"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by a hash of the
    text, and any remaining ties arbitrarily.

    The texts are joined only to the keys of the duplicate rows, so they are not shuffled as long as
    those keys are small enough to broadcast.
    """
    join_keys = ["row", "id"]
    id_col = zeroifnull(col("doc_id").cast("bigint"))
    fingerprinted = _with_fingerprints(documents, shingle_words)
    representatives = _select_representatives(
        _members(fingerprinted, max_distance)
    ).select("first.*")
    retained_keys = representatives.select(
        "row", id_col.alias("id"), lit(True).alias("stays")
    )
    all_keys = fingerprinted.select("row", id_col.alias("id"))
    flagged_keys = (
        all_keys.groupBy(*join_keys).count().join(retained_keys, join_keys, "left")
    )
    duplicate_keys = materialize(
        flagged_keys.filter(isnull("stays") | (col("count") > 1)), "surplus"
    )

    keyed_documents = nest_original_columns(documents, row=row_hash(), id=id_col)
    deduplicated = skew_aware_join(
        keyed_documents,
        duplicate_keys.select(*join_keys),
        join_keys,
        "left_anti",
        measured_on=all_keys,
    )
    repeated_retained_keys = duplicate_keys.filter("stays").select(*join_keys)
    if not repeated_retained_keys.isEmpty():
        exact_duplicates = skew_aware_join(
            keyed_documents,
            repeated_retained_keys,
            join_keys,
            "left_semi",
            measured_on=all_keys,
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(join_keys)
        )
    return restore(deduplicated)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class FingerprintSegment:
    """A bit range of a fingerprint and the Hamming radius used to probe it."""

    bits: range
    radius: int

    @property
    def mask(self) -> int:
        return _to_signed_int64(sum(1 << bit for bit in self.bits))

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(BITS) if bit not in self.bits]


def build_segments(max_distance: int, count: int) -> list[FingerprintSegment]:
    """Split the fingerprint into segments and assign each a search radius.

    The sum of `radius + 1` over all segments exceeds `max_distance`, so by the pigeonhole principle
    every near pair matches in at least one segment.
    """
    radius, remainder = divmod(max_distance, count)
    boundaries = [BITS * index // count for index in range(count + 1)]
    segments = [
        FingerprintSegment(
            range(start, end), radius if index <= remainder else radius - 1
        )
        for index, (start, end) in enumerate(pairwise(boundaries))
    ]
    return [segment for segment in segments if segment.radius >= 0]


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_count: int | None = None,
    crowd_size: int | None = None,
) -> DataFrame:
    """Return (`node`, `smaller`) pairs of distinct fingerprints within `max_distance` bits.

    A pair may appear more than once. `segment_count` defaults to the fewest segments that keep the
    search radius at most one, which gives long segments and sparse hash tables. `crowd_size` is the
    maximum size of a bucket that is scanned. Neither affects which pairs are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    segments = build_segments(max_distance, segment_count or max_distance // 2 + 1)
    if crowd_size is None:
        max_other_bits = max(len(segment.other_bits) for segment in segments)
        crowd_size = min(
            sum(math.comb(max_other_bits, n) for n in range(max_distance + 1)), 2**62
        )

    fingerprint_col = col("fingerprint")
    bucket_key = ["segment", "value"]
    segment_masks = _long_array_literal([segment.mask for segment in segments])
    indexed = fingerprints.select(
        fingerprint_col, posexplode(segment_masks).alias("segment", "mask")
    ).withColumn("value", fingerprint_col.bitwiseAND(col("mask")))
    probe_masks = array(
        *(_hamming_ball_masks(segment.bits, segment.radius) for segment in segments)
    )
    probes = (
        indexed.withColumn("flip", explode(probe_masks[col("segment")]))
        # Matching is symmetric, so only the smaller of two segment values probes for the other.
        .filter(col("value").bitwiseXOR(col("flip")) >= col("value")).select(
            "fingerprint",
            "segment",
            col("value").bitwiseXOR(col("flip")).alias("value"),
        )
    )
    hash_table = indexed.select(*bucket_key, fingerprint_col.alias("other"))
    hot_buckets = (
        hash_table.groupBy(*bucket_key)
        .count()
        .filter(col("count") > crowd_size)
        .select(*bucket_key)
    )
    hot_buckets = materialize(hot_buckets, "crowds")

    is_near = bit_count(fingerprint_col.bitwiseXOR(col("other"))).between(
        1, max_distance
    )
    candidates = skew_aware_join(
        probes,
        skew_aware_join(hash_table, hot_buckets, bucket_key, "left_anti"),
        bucket_key,
        "inner",
    )
    pairs = candidates.filter(is_near).select("fingerprint", "other")
    if not hot_buckets.isEmpty():
        completion_masks = array(
            *(
                _hamming_ball_masks(segment.other_bits, max_distance)
                for segment in segments
            )
        )
        non_segment_bits = fingerprint_col.bitwiseAND(
            bitwise_not(segment_masks[col("segment")])
        )
        completions = (
            skew_aware_join(probes, hot_buckets, bucket_key, "left_semi")
            .withColumn("rest", explode(completion_masks[col("segment")]))
            .select(
                fingerprint_col,
                non_segment_bits.bitwiseXOR(col("rest"))
                .bitwiseOR(col("value"))
                .alias("other"),
            )
            .filter(is_near)
        )
        existing_fingerprints = fingerprints.select(fingerprint_col.alias("other"))
        pairs = pairs.unionByName(
            completions.join(existing_fingerprints, "other", "left_semi")
        )
    return pairs.select(
        greatest(fingerprint_col, "other").alias("node"),
        least(fingerprint_col, "other").alias("smaller"),
    )


def _with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    fingerprint_udf = make_text_udf(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprinted = documents.select(
        row_hash().alias("row"),
        doc_id(),
        fingerprint_udf(sanitize_text()).alias("fingerprint"),
    )
    return materialize(fingerprinted, "fingerprints")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[int]:
    return [
        fingerprint(text, shingle_words)
        for text in to_python_list(texts.cast(pa.large_binary()))
    ]


def _members(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row and its component's `root`."""
    first_row = F.min(struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_row.alias("first")), "classes"
    )
    edges = find_near_pairs(distinct_fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("first"))


def _hamming_ball_masks(bits: range | list[int], radius: int) -> Column:
    """Return an array of all bitmasks that set at most `radius` of the given `bits`."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return _long_array_literal(
        [_to_signed_int64(sum(1 << bit for bit in subset)) for subset in subsets]
    )


def _long_array_literal(values: list[int]) -> Column:
    """Build an array from one JSON literal, since `F.lit` would make a JVM call per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _to_signed_int64(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)
