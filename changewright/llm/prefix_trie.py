"""Build a prefix trie of all conversations to find shared prefixes and the tokens saved by deduplicating them.

Turns are reduced to their SHA-256 digest and token count before any shuffle. Conversations are
sorted by these digests and split into shards of bounded size, regardless of how many are
duplicates. Each shard encodes its local trie as balanced parentheses. A subtree is then a
contiguous range, so its metrics are differences of ranks and prefix sums.

Only nodes on the paths of a shard's first and last conversation (its spines) can appear in another
shard. Only these nodes are merged across shards; all others are finalized locally.

Long conversations are split into segments. Each segment after the first is prefixed with an anchor,
a synthetic turn whose digest covers all preceding turns, and is encoded as a separate conversation.
An anchor's subtree metrics are attributed to its member with the lowest `conv_id`, which propagates
them to every ancestor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    sha2,
    size,
    spark_partition_id,
    transform,
    when,
    zeroifnull,
)

from changewright.llm.conversations import (
    SEGMENT_TURNS,
    WHITESPACE,
    in_order,
    segment_index,
    split_by_length,
    turn_digest,
    build_turn_rows,
)
from changewright.llm.documents import sanitize_text
from changewright.llm.parentheses import BalancedParentheses
from changewright.llm.sequential import sha256_concat_by_key, scan_sorted_groups
from changewright.llm.workers import flatten_to_bytes, prepare_workers, slice_batches
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

SHARD_TURNS = 2**16

_DIGEST_BYTES = 32
_ANCHOR_DEPTH = 1
_SEGMENT_KEY = ["conv_id", "segment"]
_NODE_COLUMNS = (*_SEGMENT_KEY, "depth", "parent_conv_id")
_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# `node` and `parent` are indices local to a `shard`. `key` is set only for spine nodes, and
# `parent_conv_id` only for children of non-spine nodes.
_SHARD_SCHEMA = (
    ", ".join(
        f"{name} long"
        for name in (
            "shard",
            "node",
            "parent",
            "tokens",
            *_NODE_COLUMNS,
            *_METRIC_COLUMNS,
        )
    )
    + ", key binary, members array<long>"
)

Batches = Iterator[pa.RecordBatch]
# The (nodes, endings) of a set of segments, with depths relative to the segment.
EncodedTrie = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node represents the first `depth` turns of its member conversations.

    A node's `conv_id` is the lowest ID among its members. `nodes` also has `parent_conv_id`,
    `n_convs` (member count), `n_children`, and the subtree metrics `n_leaves` and `saved_tokens`
    (tokens saved by storing each turn once instead of once per member).
    `endings` lists the `members` that end at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the SHA-256 of the comma-joined IDs ending at each node.

        SHA-256 must be computed sequentially, so a node's chunks are streamed through it in order.
        """
        node_key = ["conv_id", "depth"]
        first_member = array_min("members")
        members_csv = concat_ws(",", col("members").cast("array<string>"))
        digests = sha256_concat_by_key(
            self.endings, node_key, first_member, members_csv, ",", "ends_sha256"
        )
        joined = self.nodes.join(digests, node_key, "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in `turns`.

    Two turns are equal if their role and text match. Every row counts as a turn, including
    duplicates, and ties on `turn` are broken by digest. See the `conversations` module for how
    malformed rows are handled.

    The root has depth 0, no text and no parent. IDs that appear only in `conv_ids` are empty
    conversations that end at the root. If there are no conversations, there is no root either.

    `tokens` computes a turn's token count from its role and text, and defaults to the word count.
    `shard_turns` and `segment_turns` affect only speed and memory usage.
    """
    prepare_workers(turns.sparkSession)
    if tokens is None:
        tokens = regexp_count(sanitize_text(), lit(f"[^{WHITESPACE}]+"))
    turn_rows = build_turn_rows(
        turns, conv_ids, tokens=zeroifnull(tokens.cast("bigint"))
    )
    hashed_turns = turn_rows.select(
        "conv_id", "turn", turn_digest().alias("digest"), "tokens"
    )
    sort_columns = ("turn", "digest", "tokens")
    short_convs, long_convs = split_by_length(
        materialize(hashed_turns, "turn-digests"), sort_columns, segment_turns
    )
    short_paths = _build_segment_paths(
        short_convs.withColumn("segment", lit(0).cast("bigint"))
    )
    if long_convs is None:
        nodes, endings = _encode_trie(short_paths, shard_turns)
        return PrefixTrie(nodes.drop("segment"), endings.drop("segment"))

    paths = materialize(
        _build_segment_paths(
            long_convs.withColumn("segment", segment_index(segment_turns))
        ),
        "segments",
    )
    is_first = col("segment") == 0
    anchored_paths = _prepend_anchors(paths, segment_turns)
    anchors = _encode_trie(anchored_paths, shard_turns)[0].filter(
        col("depth") == _ANCHOR_DEPTH
    )
    anchors = materialize(anchors, "anchors")
    paths_with_counts = _add_anchor_counts(
        paths.filter(is_first).unionByName(anchored_paths), anchors
    )
    head_trie = _encode_trie(
        short_paths.unionByName(paths_with_counts.filter(is_first)), shard_turns
    )
    return _merge_segment_tries(
        head_trie,
        _encode_trie(paths_with_counts.filter(~is_first), shard_turns),
        anchors,
        segment_turns,
    )


def build_shard_nodes(conversations: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """Build the trie for one shard of sorted conversations and return its nodes in preorder."""
    lengths = conversations["path"].value_lengths().to_numpy().astype(np.int64)
    digests = flatten_to_bytes(conversations["path"].flatten())[0].reshape(
        -1, _DIGEST_BYTES
    )
    conv_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = (
        np.arange(len(conv_indices)) - (np.cumsum(lengths) - lengths)[conv_indices]
    )
    prefix_lengths = _common_prefix_lengths(digests, conv_indices, positions, lengths)

    # Each conversation closes the previous one's nodes past their common prefix, then opens its own.
    n_closed = np.append(0, lengths[:-1]) - prefix_lengths
    n_opened = lengths - prefix_lengths
    run_lengths = np.concatenate(
        [[1], np.column_stack([n_closed, n_opened]).ravel(), [lengths[-1] + 1]]
    )
    bits = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    nodes = np.arange(len(opens))
    subtree_ends = tree.rank(closes)
    depths = tree.depth(opens)

    terminal_nodes = np.cumsum(n_opened)
    member_offsets = np.searchsorted(terminal_nodes, np.arange(len(nodes) + 1))
    n_convs = member_offsets[subtree_ends] - member_offsets[nodes]
    tokens = np.append(
        0,
        conversations["tokens"]
        .flatten()
        .to_numpy()[positions >= prefix_lengths[conv_indices]],
    )
    cumulative_saved = np.append(0, np.cumsum((n_convs - 1) * tokens))
    conv_ids = conversations["conv_id"].to_numpy()
    member_bounds = np.column_stack(
        [member_offsets[nodes], member_offsets[subtree_ends]]
    ).ravel()
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), member_bounds)[::2]

    def sum_over_members(column: str) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(conversations[column].to_numpy()))
        return (
            prefix_sums[member_offsets[subtree_ends]]
            - prefix_sums[member_offsets[nodes]]
        )

    parents = _parent_indices(depths)
    keys = np.full(len(nodes), None)
    for conv_index in (0, len(conv_ids) - 1):
        terminal = terminal_nodes[conv_index]
        keys[(nodes <= terminal) & (terminal < subtree_ends)] = _prefix_digests(
            digests[conv_indices == conv_index]
        )
    keys = pa.array(keys, pa.binary())
    on_spine = keys.is_valid().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard),
            "node": nodes,
            "parent": pa.array(parents, mask=nodes == 0),
            "tokens": tokens,
            "conv_id": min_conv_ids,
            "segment": conversations["segment"].take(member_offsets[nodes]),
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=on_spine[parents]),
            "n_convs": n_convs,
            "n_children": np.bincount(parents[1:], minlength=len(nodes)),
            "n_leaves": tree.leaf_rank(closes)
            - tree.leaf_rank(opens)
            + sum_over_members("leaves_below"),
            "saved_tokens": cumulative_saved[subtree_ends]
            - cumulative_saved[nodes]
            + sum_over_members("saved_below"),
            "key": keys,
            "members": pa.ListArray.from_arrays(member_offsets, conv_ids),
        }
    )


def _build_segment_paths(turns: DataFrame) -> DataFrame:
    """Collect each segment's digests and token counts, with descendant counts initialized to zero."""
    segments = turns.groupBy(*_SEGMENT_KEY).agg(
        in_order("digest", "tokens").alias("turns")
    )
    zero_counts = (
        lit(0).cast("bigint").alias(name) for name in ("leaves_below", "saved_below")
    )
    return segments.select(
        *_SEGMENT_KEY, col("turns.digest").alias("path"), "turns.tokens", *zero_counts
    )


def _prepend_anchors(paths: DataFrame, segment_turns: int) -> DataFrame:
    """Return the segment following each full segment, even if empty, with its anchor prepended."""
    path_hex = array_join(transform("path", lambda digest: F.hex(digest)), "")
    full_segments = paths.filter(size("path") == segment_turns)
    sort_key = col("segment")
    schema = "segment long, anchor binary"
    anchors = scan_sorted_groups(
        full_segments,
        ["conv_id"],
        sort_key,
        sha2(path_hex, 256),
        _chain_digests,
        schema,
    )
    anchor = array("anchor")
    anchor_tokens = array(lit(0).cast("bigint"))
    prefixed_columns = {
        "path": coalesce(concat(anchor, "path"), anchor),
        "tokens": coalesce(concat(anchor_tokens, "tokens"), anchor_tokens),
    }
    anchored_paths = anchors.join(paths, _SEGMENT_KEY, "left").withColumns(
        prefixed_columns
    )
    return materialize(anchored_paths.drop("anchor").fillna(0), "anchored-segments")


def _chain_digests(digests: Iterator[str]) -> Iterator[tuple[int, bytes]]:
    hasher = hashlib.sha256()
    for next_segment, digest in enumerate(digests, start=1):
        hasher.update(digest.encode())
        yield next_segment, hasher.digest()


def _add_anchor_counts(paths: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add to each segment the metrics of later anchors whose lowest-ID member is its conversation.

    One leaf is subtracted per anchor because the node it represents is already counted as a leaf.
    """
    later_segments = Window.partitionBy("conv_id").orderBy(desc("segment"))
    later_segments = later_segments.rowsBetween(Window.unboundedPreceding, -1)
    descendant_counts = (
        paths.select(*_SEGMENT_KEY)
        .join(anchors, _SEGMENT_KEY, "left")
        .select(
            *_SEGMENT_KEY,
            zeroifnull(F.sum(col("n_leaves") - 1).over(later_segments)).alias(
                "leaves_below"
            ),
            zeroifnull(F.sum("saved_tokens").over(later_segments)).alias("saved_below"),
        )
    )
    return paths.drop("leaves_below", "saved_below").join(
        materialize(descendant_counts, "credits"), _SEGMENT_KEY
    )


def _merge_segment_tries(
    head_trie: EncodedTrie,
    tail_trie: EncodedTrie,
    anchors: DataFrame,
    segment_turns: int,
) -> PrefixTrie:
    """Merge the trie of first segments with the trie of later segments.

    The last node of a full segment takes its children and endings from the next segment's anchor.
    """
    (head_nodes, head_endings), (tail_nodes, tail_endings), depth = (
        head_trie,
        tail_trie,
        col("depth"),
    )
    absolute_depth = {"depth": col("segment") * segment_turns + depth - _ANCHOR_DEPTH}
    anchor_child_counts = anchors.withColumns(absolute_depth).select(
        "conv_id", "depth", col("n_children").alias("below")
    )
    nodes = (
        head_nodes.union(
            tail_nodes.filter(depth > _ANCHOR_DEPTH).withColumns(absolute_depth)
        )
        .join(anchor_child_counts, ["conv_id", "depth"], "left")
        .withColumn("n_children", coalesce("below", "n_children"))
    )
    endings = head_endings.filter(depth < segment_turns).union(
        tail_endings.filter(depth - _ANCHOR_DEPTH < segment_turns).withColumns(
            absolute_depth
        )
    )
    return PrefixTrie(nodes.drop("segment", "below"), endings.drop("segment"))


def _encode_trie(paths: DataFrame, shard_turns: int) -> EncodedTrie:
    sorted_paths = paths.orderBy("path", "conv_id").withColumn(
        "worker", spark_partition_id()
    )
    shards = sorted_paths.mapInArrow(
        partial(_encode_shards, shard_turns), _SHARD_SCHEMA
    )
    return _merge_spines(materialize(shards, "trie-shards"))


def _encode_shards(shard_turns: int, batches: Batches) -> Batches:
    for shard_index, conversations in enumerate(
        slice_batches(batches, "path", shard_turns)
    ):
        yield build_shard_nodes(
            conversations, (conversations["worker"][0].as_py() << 32) + shard_index
        )


def _common_prefix_lengths(
    digests: np.ndarray,
    conv_indices: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the number of leading turns each conversation shares with the previous one."""
    prev_lengths = np.append(0, lengths[:-1])
    prefix_lengths = np.minimum(lengths, prev_lengths)
    candidates = np.flatnonzero(positions < prefix_lengths[conv_indices])
    mismatches = candidates[
        (
            digests[candidates]
            != digests[candidates - prev_lengths[conv_indices[candidates]]]
        ).any(axis=1)
    ]
    np.minimum.at(prefix_lengths, conv_indices[mismatches], positions[mismatches])
    return prefix_lengths


def _parent_indices(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent: the closest preceding node one level up in preorder, or itself for the root."""
    level_order = np.argsort(depths, kind="stable")
    sort_keys = depths * len(depths) + np.arange(len(depths))
    return level_order[
        np.maximum(
            np.searchsorted(sort_keys[level_order], sort_keys - len(depths)) - 1, 0
        )
    ]


def _prefix_digests(digests: np.ndarray) -> np.ndarray:
    """Return a digest for every prefix of a path, starting with the empty prefix."""
    hasher = hashlib.sha256()
    keys = [hasher.digest()]
    for digest in digests:
        hasher.update(digest)
        keys.append(hasher.digest())
    return np.array(keys, object)


def _merge_spines(shards: DataFrame) -> EncodedTrie:
    spines = shards.filter(isnotnull("key"))
    inner_nodes = shards.filter(isnull("key"))
    shard_ranges = spines.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
    )
    spines = materialize(
        skew_aware_join(spines.drop("conv_id"), shard_ranges, ["key"], "inner"),
        "spines",
    )
    parents = spines.select("shard", "node", "conv_id").toDF(
        "shard", "parent", "parent_conv_id"
    )

    def resolve_parents(children: DataFrame) -> DataFrame:
        return children.drop("parent_conv_id").join(
            parents, ["shard", "parent"], "left"
        )

    metric_sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    merged_spines = (
        resolve_parents(_adjust_spine_metrics(spines))
        .groupBy(*_NODE_COLUMNS)
        .agg(*metric_sums)
    )
    has_parent_id = isnotnull("parent_conv_id")
    resolved_inner_nodes = inner_nodes.filter(has_parent_id).unionByName(
        resolve_parents(inner_nodes.filter(~has_parent_id))
    )
    ending_columns = (*_SEGMENT_KEY, "depth", "members")
    endings = (
        inner_nodes.select(*ending_columns)
        .union(spines.select(*ending_columns))
        .filter(size("members") > 0)
    )
    return (
        merged_spines.union(
            resolved_inner_nodes.select(*_NODE_COLUMNS, *_METRIC_COLUMNS)
        ),
        endings,
    )


def _adjust_spine_metrics(spines: DataFrame) -> DataFrame:
    """Adjust each shard's spine node metrics so that they sum correctly across shards.

    Nodes shared with an earlier shard form one path from the root. That shard has already counted
    them as children and stored their turns. Nodes shared with a later shard form another path, and
    that shard determines whether the path ends in a leaf.
    """
    in_earlier_shard = col("shard") > col("first_shard")
    in_later_shard = col("shard") < col("last_shard")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def cumsum_along_path(on_path: Column, value: Column) -> Column:
        return when(
            on_path, F.sum(when(on_path, value)).over(bottom_up_window)
        ).otherwise(0)

    has_child_in_earlier_shard = cumsum_along_path(in_earlier_shard, lit(1)) > 1
    is_leaf = col("n_children") == 0
    return spines.withColumns(
        {
            "n_children": col("n_children") - has_child_in_earlier_shard.cast("bigint"),
            "n_leaves": col("n_leaves")
            - cumsum_along_path(in_later_shard, is_leaf.cast("bigint")),
            "saved_tokens": col("saved_tokens")
            + cumsum_along_path(in_earlier_shard, col("tokens")),
        }
    )
