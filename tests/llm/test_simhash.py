"""Test SimHash fingerprints, near-duplicate pairs and groups against an all-pairs reference."""

import re
from functools import cache
from itertools import combinations
from random import Random

import pytest
import xxhash

from changewright.llm import simhash
from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support import to_multiset, make_df, physical_plan

MASK_64_BITS = 2**64 - 1


@cache
def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(s.encode(), 42):064b}" for s in shingles
    )
    return int(
        "".join(
            "01"[2 * hash_bits[i::64].count("1") > len(shingles)] for i in range(64)
        ),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) & MASK_64_BITS).bit_count()


def reference_groups(rows):
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            hamming_distance(
                plain_fingerprint(rows[a][1]), plain_fingerprint(rows[b][1])
            )
            <= 2
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    return [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]


def make_near_duplicates():
    """Return near-duplicate chains built from successive one-word edits, plus exact duplicates."""
    rng = Random(0)
    words = random_text(0, 400).split()
    rows = []
    for doc_id in rng.sample(range(100, 1000), 60):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows + [(1000 + n, random_text(n % 4, 30).upper()) for n in range(40)]


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"), [(0, None), (2, None), (2, 3), (5, None)]
)
def test_finds_all_near_pairs_even_in_oversized_buckets(
    spark, max_distance, crowd_size
):
    rng = Random(max_distance)
    values = {0, -1, 1, -(2**63), 2**63 - 1}
    for center in (0, -1, rng.getrandbits(63)):
        for _ in range(120):
            flipped_bits = rng.sample(
                [*range(5), *range(29, 36), *range(59, 64)], rng.randint(0, 5)
            )
            values.add((center + 2**63 ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    expected = {
        (b, a)
        for a, b in combinations(sorted(values), 2)
        if hamming_distance(a, b) <= max_distance
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    assert (
        set(
            to_multiset(
                simhash.find_near_pairs(
                    fingerprints_df, max_distance, crowd_size=crowd_size
                )
            )
        )
        == expected
    )


def test_groups_match_connected_components(spark, either_plan):
    rows = make_near_duplicates() + corpora.edge_case_rows()
    components = reference_groups(rows)
    assert 20 < len(set(components)) < 70
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    actual = [
        (a, b & MASK_64_BITS, c)
        for a, b, c in simhash.find_near_duplicate_groups(source_df).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (a, plain_fingerprint(b), c) for (a, b), c in zip(rows, components)
    )


def test_keeps_one_row_per_group(spark, either_plan):
    first, second, third = (random_text(n, 30) for n in range(3))
    rows = [
        (5, first),
        (3, first.replace(" ", "\t ")),
        (None, first),
        (7, second),
        (7, second),
    ]
    rows += [(7, third), (None, "alone"), (9, None), (8, ""), (10, " \n")]
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(source_df)
    corpora.assert_columns_preserved(deduplicated_df, source_df)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(3,), (7,), (7,), (None,), (8,)]
    )


def test_drops_near_duplicates_without_shuffling_text(spark):
    rows = make_near_duplicates()
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        row for row, min_id in zip(rows, reference_groups(rows)) if row[0] == min_id
    )
    assert "hashpartitioning" not in physical_plan(deduplicated_df)


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
