"""Test the sharded trie against an in-memory dict of all prefixes. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length

from changewright.llm.parentheses import BalancedParentheses
from changewright.llm.prefix_trie import SHARD_TURNS, build_trie
from tests.llm import corpora
from tests.llm.corpora import make_turns_df
from tests.support import to_multiset, configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_trie_nodes(conversations):
    """Yield the expected trie nodes for a dict of (role, text) lists keyed by conversation ID."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    subtree_stats = {}
    for node in sorted(members, key=len, reverse=True):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        n_leaves = sum(subtree_stats[child][0] for child in children[node]) or 1
        saved_tokens = sum(
            subtree_stats[child][1] for child in children[node]
        ) + n_words * (len(members[node]) - 1)
        subtree_stats[node] = (n_leaves, saved_tokens)
        terminal_ids = [
            str(member)
            for member in members[node]
            if len(conversations[member]) == len(node)
        ]
        parent = members[node[:-1]][0] if node else None
        counts = (len(members[node]), len(children[node]), n_leaves, saved_tokens)
        yield members[node][0], len(node), parent, *counts, sha256(
            ",".join(terminal_ids)
        )
        children[node[:-1]].append(node)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build_test_trie(spark, conversations, **kwargs):
    rows = [
        (conv_id, 3 * position - 4, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = make_turns_df(
        spark, [(conv_id, None, None, None) for conv_id in conversations]
    )
    return build_trie(make_turns_df(spark, rows), conv_ids_df, **kwargs)


@pytest.mark.parametrize(
    ("size", "opening"), [(1, 0), (32, 1), (64, 0), (3000, 0.5), (3000, 0.9)]
)
def test_balanced_parentheses_match_stack_reference(size, opening):
    rng = Random(size)
    bits = [True]
    stack = [0]
    close_positions = {}
    depths = {0: 0}
    while stack:
        is_open = len(depths) < size and (len(stack) == 1 or rng.random() < opening)
        if is_open:
            depths[len(bits)] = len(stack)
            stack.append(len(bits))
        else:
            close_positions[stack.pop()] = len(bits)
        bits.append(is_open)
    tree = BalancedParentheses(np.array(bits))
    nodes = np.array(list(depths))
    text = "".join(")("[bit] for bit in bits)
    positions = np.arange(len(bits) + 1)
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in depths]
    assert tree.depth(nodes).tolist() == list(depths.values())
    assert tree.rank(positions).tolist() == [text.count("(", 0, i) for i in positions]
    assert tree.leaf_rank(positions).tolist() == [
        text.count("()", 0, i + 1) for i in positions
    ]


@pytest.mark.parametrize("shard_turns", [1, 23, SHARD_TURNS])
def test_trie_is_independent_of_shard_size(spark, either_plan, shard_turns):
    rng = Random(shard_turns)
    turns = [
        ("user", "Hi there"),
        ("assistant", "Hi there"),
        ("user", " \t"),
        ("user", "a\vb c"),
    ]
    ids = rng.sample(range(-500, 500), 450)
    conversations = {
        n: rng.choices(turns, [5, 2, 1, 1], k=rng.randint(0, 7)) for n in ids[:300]
    }
    conversations |= {n: turns[:3] for n in ids[300:]} | {
        900: turns * 100,
        901: turns * 90,
    }
    with configured(spark, NO_COALESCE_CONF):
        nodes_df = build_test_trie(
            spark, conversations, shard_turns=shard_turns
        ).with_ending_digests()
        assert to_multiset(nodes_df) == to_multiset(reference_trie_nodes(conversations))


@pytest.mark.parametrize(
    ("segment_turns", "shard_turns"), [(1, 23), (4, 7), (5, SHARD_TURNS)]
)
def test_segmenting_long_conversations_preserves_trie(
    spark, segment_turns, shard_turns
):
    rng = Random(segment_turns)
    turns = [("user", "Go on"), ("assistant", "As you wish"), ("user", "")]
    turn_lists = [[]]
    for _ in range(150):
        base = rng.choice(turn_lists)
        prefix = rng.choice([base, base[: rng.randint(0, len(base))]])
        turn_lists.append(prefix + rng.choices(turns, [5, 1, 1], k=rng.randint(0, 6)))
    conversations = dict(
        zip(rng.sample(range(-500, 500), 153), [*turn_lists, turns * 40, turns * 60])
    )
    with configured(spark, NO_COALESCE_CONF):
        trie = build_test_trie(
            spark, conversations, shard_turns=shard_turns, segment_turns=segment_turns
        )
        assert to_multiset(trie.with_ending_digests()) == to_multiset(
            reference_trie_nodes(conversations)
        )


def test_duplicate_conversations_are_spread_across_shards(spark):
    conversations = {
        n: [("user", "Hello"), ("assistant", "Hello you")] for n in range(1000)
    }
    trie = build_test_trie(spark, conversations, shard_turns=100)
    member_lists = [ending.members for ending in trie.endings.collect()]
    assert max(map(len, member_lists)) == 50 and sum(sorted(member_lists), []) == list(
        range(1000)
    )
    assert to_multiset(trie.with_ending_digests()) == to_multiset(
        reference_trie_nodes(conversations)
    )


def test_edge_case_rows(spark):
    long_turn = ("user", corpora.LONG_TEXT)
    rows = [(1, 5, "ab", "c"), (1, None, None, None), (2, 0, "", ""), (2, 1, "a", "bc")]
    rows += [
        (3, 0, *long_turn),
        (3, 0, *long_turn),
        (4, 7, *long_turn),
        (None, 0, "user", "of no conversation"),
    ]
    expected = {
        1: [("", ""), ("ab", "c")],
        2: [("", ""), ("a", "bc")],
        3: [long_turn] * 2,
        4: [long_turn],
    }
    trie = build_trie(corpora.with_conflicting_columns(make_turns_df(spark, rows)))
    assert to_multiset(trie.with_ending_digests()) == to_multiset(
        reference_trie_nodes(expected)
    )


def test_orders_tied_turns_deterministically_and_uses_custom_token_count(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "yz"),
        (2, 4, "user", "yz"),
        (2, 4, "user", "x"),
    ]
    nodes_df = build_trie(make_turns_df(spark, rows), tokens=length("text")).nodes
    assert to_multiset(nodes_df.select("depth", "n_convs")) == to_multiset(
        [(0, 2), (1, 2), (2, 2)]
    )
    assert nodes_df.filter("depth = 0").first().saved_tokens == 3


def test_empty_conversations_and_empty_input(spark):
    root_only_df = build_test_trie(spark, {7: [], 5: []}).with_ending_digests()
    assert to_multiset(root_only_df) == to_multiset(
        [(5, 0, None, 2, 0, 1, 0, sha256("5,7"))]
    )
    assert build_test_trie(spark, {}).with_ending_digests().collect() == []
