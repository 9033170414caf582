"""Compare the key lineage operators with pure-Python reference implementations."""

import random

import pytest

from changewright.layout import SourceTable
from changewright.operators.lineage import (
    find_identity_groups,
    build_key_lineage,
    trace_orphan_references,
)
from tests.support import to_multiset, make_df

SCHEMA = "seq bigint, op string, pre_no string, post_no string"


def random_key_changes(seed):
    """Generate shuffled changes: a long chain, a cycle, a hub, random edges and non-key changes."""
    rng = random.Random(seed)
    chain = [f"c{number}" for number in rng.sample(range(1000), 70)]
    edges = [
        *zip(chain, chain[1:]),
        *[("x", "y"), ("y", "z"), ("z", "x"), ("x", "y")],
        *((f"s{number}", "hub") for number in range(60)),
        *[("hub", "\U0001f600"), ("～", "\U0001f600"), ("a", "A")],
        *((f"r{rng.randrange(50)}", f"r{rng.randrange(50)}") for _ in range(45)),
        *[("same", "same"), (None, "from nothing"), ("to nothing", None)],
    ]
    rows = [(3 * i - 20, "U", old, new) for i, (old, new) in enumerate(edges)]
    rows += [(900, "I", "x", "hub"), (901, "u", "p", "q"), (902, None, None, None)]
    return rng.sample(rows * 2, 2 * len(rows))


def extract_key_changes(rows):
    return sorted(
        {
            (seq, old, new)
            for seq, op, old, new in rows
            if op == "U" and old and new and old != new
        }
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_lineage_resolves_each_chain_to_final_key(spark, either_plan, seed):
    rows = random_key_changes(seed)
    key_changes = extract_key_changes(rows)
    expected = []
    for change in key_changes:
        last, hops = change, 1
        while successors := [
            c for c in key_changes if c[1] == last[2] and c[0] > last[0]
        ]:
            last, hops = successors[0], hops + 1
        expected.append((*change, last[2], last[0], hops))
    assert max(row[-1] for row in expected) == 69
    assert to_multiset(
        build_key_lineage(make_df(spark, rows, SCHEMA), "no")
    ) == to_multiset(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_identity_groups_are_connected_components(spark, either_plan, seed):
    rows = random_key_changes(seed)
    groups = {key: {key} for row in rows for key in row[2:] if key}
    for _, old, new in extract_key_changes(rows):
        merged = groups[old] | groups[new]
        groups.update(dict.fromkeys(merged, merged))
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert to_multiset(
        find_identity_groups(make_df(spark, rows, SCHEMA), "no")
    ) == to_multiset(expected)


def run_trace_references(spark, references, rows):
    references_df = make_df(spark, references, "no string, last_seq bigint")
    return to_multiset(
        trace_orphan_references(
            references_df, make_df(spark, rows, SCHEMA), SourceTable(("no",), ())
        )
    )


def test_reused_key_is_resolved_as_of_reference_seq(spark):
    rows = [
        (10, "U", "A", "B"),
        (20, "I", None, "A"),
        (30, "U", "A", "C"),
        (40, "D", "X", None),
    ]
    rows += [
        (50, "U", "P", "Q"),
        (60, "D", "Q", None),
        (70, "I", None, "Q"),
        (80, "U", "Q", "R"),
    ]
    expected = [
        ("A", None, "B", "renumbered"),
        ("A", 5, "B", "renumbered"),
        ("A", 25, "C", "renumbered"),
        ("A", 35, "C", "renumbered"),
        ("X", 5, None, "deleted"),
        ("P", 5, None, "deleted"),
        ("never seen", 5, None, "unknown"),
    ]
    assert run_trace_references(
        spark, [row[:2] for row in expected], rows
    ) == to_multiset(expected)


def test_orphan_tracing_matches_sequential_log_replay(spark, either_plan):
    rng = random.Random(0)
    keys = ["hot"] * 9 + [f"n{number}" for number in range(25)]
    rows = [
        (seq, rng.choice("UUUUUDI"), rng.choice(keys), rng.choice([*keys, None]))
        for seq in range(0, 300, 2)
    ]
    references = [
        (rng.choice(keys), rng.choice([None, *range(1, 320, 8)])) for _ in range(200)
    ]
    key_removals = [
        (seq, old, new if op == "U" else None)
        for seq, op, old, new in rows
        if op == "D" or (op == "U" and old != new)
    ]
    expected = []
    for key, reference_seq in references:
        removal_seqs = [seq for seq, old, _ in key_removals if old == key]
        start_seq = next(
            (
                seq
                for seq in removal_seqs
                if reference_seq is None or seq > reference_seq
            ),
            removal_seqs[-1] if removal_seqs else None,
        )
        current_key = key if removal_seqs else None
        for seq, old, new in key_removals:
            current_key = (
                new if old == current_key and seq >= start_seq else current_key
            )
        status = (
            "renumbered" if current_key else "deleted" if removal_seqs else "unknown"
        )
        expected.append((key, reference_seq, current_key, status))
    assert run_trace_references(spark, references, rows * 2) == to_multiset(expected)
