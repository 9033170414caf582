"""Detect benchmark test items inside much longer documents.

Jaccard similarity is unsuitable because it decreases with document length. This module uses
containment instead: the fraction of an item's word shingles that appear in the document.

Items are partitioned by shingle count, and each has a MinHash sketch of its smallest shingle
hashes. A partition's sketches are longer than the number of shingles its largest item is allowed
to miss, so any document that reaches the threshold matches at least one sketch entry. A document
probes only the partitions whose items it is long enough to contain, and only with hashes small
enough to be in their sketches. Candidates are then verified against the actual words. Items with
fewer words than a shingle get separate partitions, with a shingle width equal to their word count.

The corpus is searched in place, and the benchmark is broadcast in size-bounded blocks.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    octet_length,
    sha2,
    unhex,
)

from changewright.llm.blocks import iter_bounded_blocks
from changewright.llm.documents import (
    doc_id,
    restore,
    nest_original_columns,
    sanitize_text,
)
from changewright.llm.workers import make_text_udf, to_python_list
from changewright.plans.scratch import AppendOnlyStore, materialize
from changewright.plans.skew import skew_aware_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 16 * 1024**2
# Extra sketch entries, so that a single common phrase does not make a document a candidate.
EXTRA_SKETCH_HASHES = 2

_LEAKS_SCHEMA = "array<struct<item_id: bigint, containment: double>>"
_SKETCH_SCHEMA = (
    "struct<words: binary, width: int, n_shingles: bigint, sketch: array<bigint>>"
)
_NON_ASCII_SEPARATORS = re.compile(r"[^\w\x00-\x7f]")
# Scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+"
)
_ASCII_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, the `item_id` and `containment` of its leaked items.

    `benchmark` has an integer `item_id` and a `text`. An item has leaked if its containment is at
    least `threshold`. Words are case-insensitive runs of letters and digits; in scripts without
    spaces each character is a word. An item shorter than a shingle matches wherever its words
    appear consecutively, so remove items such as 'yes' from the benchmark if they should not count.
    Null or wordless text matches nothing. Duplicate items count once, and `leaks` is sorted.
    """
    texts_df = documents.select(doc_id(), sanitize_text().alias("text"))
    leaks_df = _with_leaks(texts_df, benchmark, threshold, shingle_words, block_bytes)
    return leaks_df.select("doc_id", array_sort("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, with all their original columns."""
    nested_df = nest_original_columns(documents, text=sanitize_text())
    leaks_df = _with_leaks(nested_df, benchmark, threshold, shingle_words, block_bytes)
    return restore(leaks_df.filter(F.size("leaks") == 0))


def normalize_words(text: str) -> bytes:
    """Return the text's words as case-folded UTF-8, separated by one or more spaces."""
    if not text.isascii():
        text = _NON_ASCII_SEPARATORS.sub(" ", unicodedata.normalize("NFKC", text))
        text = _UNSPACED_SCRIPTS.sub(lambda match: f" {' '.join(match[0])} ", text)
    return text.casefold().encode().translate(_ASCII_SEPARATORS)


def shingle_set(spaced: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = spaced.split()
    return set(zip(*(words[shift:] for shift in range(width))))


class HashedWords:
    """Hashes each word of `normalize_words` output by its length and first and last eight bytes."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" " + b" ".join(texts) + b" " * 8, np.uint8)
        in_word = data != 32
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]

        windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        used_bytes = np.minimum(ends - starts, 8)
        unused_bits = (64 - 8 * used_bytes).astype(np.uint64)
        prefix_hashes = _mix_hash(
            (windows[starts] << unused_bits) + (ends - starts).astype(np.uint64)
        )
        self._words = prefix_hashes ^ (windows[ends - used_bytes] << unused_bits)

        text_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)]) + 1
        )
        self.counts = np.diff(text_offsets)
        self._owners = np.repeat(np.arange(len(texts)), self.counts)
        self._words_left = text_offsets[1:][self._owners] - np.arange(len(starts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and source text index of every shingle of `width` words."""
        hashes = np.zeros(len(self._words), np.uint64)
        for shift in range(width):
            hashes = _mix_hash(hashes ^ np.roll(self._words, -shift))
        is_complete = self._words_left >= width
        return _mix_hash(hashes[is_complete]).view(np.int64), self._owners[is_complete]


@dataclass(frozen=True)
class SizePartition:
    """Sketches of similarly sized items: sorted `hashes` and the item index of each hash."""

    fewest_shared: int
    hashes: np.ndarray
    items: np.ndarray

    def hits(
        self, hashes: np.ndarray, text_indices: np.ndarray, n_items: int
    ) -> np.ndarray:
        """Return `text_index * n_items + item_index` once per sketch entry found in a text."""
        in_range = hashes <= self.hashes[-1]
        hashes = hashes[in_range]
        text_indices = text_indices[in_range]
        starts = np.searchsorted(self.hashes, hashes)
        is_match = self.hashes[starts] == hashes
        distinct_keys = np.unique(
            text_indices[is_match] * len(self.hashes) + starts[is_match]
        )
        text_indices, starts = np.divmod(distinct_keys, len(self.hashes))
        counts = np.searchsorted(self.hashes, self.hashes[starts], "right") - starts
        entries = np.arange(counts.sum()) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )
        return np.repeat(text_indices, counts) * n_items + self.items[entries]


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, threshold: float):
        self._widths = items["width"].to_numpy()
        self._ids = items["item_id"].to_pylist()
        self._words = items["words"].to_pylist()
        self._sizes = items["n_shingles"].to_numpy()
        self._needed = np.array([_needed(size, threshold) for size in self._sizes])
        sketches = items["sketch"].combine_chunks()
        lengths = sketches.value_lengths().to_numpy()
        self._needed_hits = np.maximum(lengths - (self._sizes - self._needed), 1)

        hashes = sketches.flatten().to_numpy()
        order = np.argsort(hashes)
        hashes = hashes[order]
        item_indices = np.repeat(np.arange(len(items)), lengths)[order]
        upper_bounds = np.array(
            [_size_upper_bound(size) for size in self._sizes.tolist()]
        )
        self._partitions: dict[int, list[SizePartition]] = {}
        for width, upper_bound in set(
            zip(self._widths.tolist(), upper_bounds.tolist())
        ):
            item_mask = (self._widths == width) & (upper_bounds == upper_bound)
            hash_mask = item_mask[item_indices]
            partition = SizePartition(
                self._needed[item_mask].min(),
                hashes[hash_mask],
                item_indices[hash_mask],
            )
            self._partitions.setdefault(width, []).append(partition)

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        leaks: list[list[dict]] = [[] for _ in texts]
        cached_index = None
        for text_index, item_index in zip(*self._candidates(texts)):
            if text_index != cached_index:
                cached_index = text_index
                get_shingles = cache(partial(shingle_set, texts[text_index]))
            width = self._widths[item_index]
            n_shared = len(
                shingle_set(self._words[item_index], width) & get_shingles(width)
            )
            if n_shared >= self._needed[item_index]:
                containment = n_shared / int(self._sizes[item_index])
                leaks[text_index].append(
                    {"item_id": self._ids[item_index], "containment": containment}
                )
        return leaks

    def _candidates(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, hits = HashedWords(texts), []
        for width, partitions in self._partitions.items():
            hashes, text_indices = words.shingles(width)
            for partition in partitions:
                is_eligible = (words.counts - width + 1 >= partition.fewest_shared)[
                    text_indices
                ]
                hits.append(
                    partition.hits(
                        hashes[is_eligible], text_indices[is_eligible], len(self._ids)
                    )
                )
        pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
        is_candidate = counts >= self._needed_hits[pairs % len(self._ids)]
        return np.divmod(pairs[is_candidate], len(self._ids))


def _with_leaks(
    df: DataFrame, benchmark: DataFrame, threshold: float, width: int, block_bytes: int
) -> DataFrame:
    """Add a `leaks` column, scanning `df` once per benchmark block.

    Every pass but the last stores only its hits, keyed by the text's digest. A single-block
    benchmark therefore needs no join, and a larger one needs only one.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    spark = df.sparkSession
    sketch_udf = make_text_udf(
        spark, partial(_sketch_items, threshold, width), _SKETCH_SCHEMA
    )
    items_df = (
        benchmark.select(
            col("item_id").cast("bigint"), sketch_udf(sanitize_text()).alias("sketched")
        )
        .select("item_id", "sketched.*")
        .filter(col("n_shingles") > 0)
        .distinct()
    )
    items_df = materialize(items_df, "items")
    item_bytes = octet_length("words") + 8 * F.size("sketch") + 16
    digest = unhex(sha2("text", 256)).alias("digest")
    empty_leaks = array().cast(_LEAKS_SCHEMA)
    hit_store = AppendOnlyStore(spark, "hits", f"digest binary, leaks {_LEAKS_SCHEMA}")
    index = None
    leaks = empty_leaks
    for block in iter_bounded_blocks(
        items_df, ["item_id", "words"], item_bytes, block_bytes
    ):
        if index is not None:
            hit_store.add(
                df.select(digest, leaks.alias("leaks")).filter(F.size("leaks") > 0)
            )
            index.destroy()
        index = spark.sparkContext.broadcast(ItemIndex(block, threshold))
        leaks = make_text_udf(spark, partial(_search_index, index), _LEAKS_SCHEMA)(
            col("text")
        )
    leaks_df = df.withColumn("leaks", leaks)
    if not hit_store:
        return leaks_df

    merged_leaks = flatten(collect_list("leaks")).alias("earlier")
    prior_leaks_df = materialize(
        hit_store.read().distinct().groupBy("digest").agg(merged_leaks), "leaks"
    )
    keyed_df = leaks_df.withColumn("digest", digest).drop("text")
    joined_df = skew_aware_join(
        keyed_df, prior_leaks_df, ["digest"], measured_on=df.select(digest)
    )
    return joined_df.withColumn(
        "leaks", concat("leaks", coalesce("earlier", empty_leaks))
    )


def _sketch_items(threshold: float, widest: int, texts: pa.Array) -> list[tuple]:
    normalized_texts = [normalize_words(text) for text in to_python_list(texts)]
    hashed_words = HashedWords(normalized_texts)
    items = []
    get_shingles = cache(hashed_words.shingles)
    for i, words in enumerate(normalized_texts):
        width = min(int(hashed_words.counts[i]), widest)
        hashes, text_indices = get_shingles(width)
        n_shingles = len(shingle_set(words, width))
        upper_bound = _size_upper_bound(n_shingles)
        sketch_size = (
            upper_bound - _needed(upper_bound, threshold) + 1 + EXTRA_SKETCH_HASHES
        )
        sketch = np.unique(hashes[slice(*np.searchsorted(text_indices, [i, i + 1]))])[
            :sketch_size
        ]
        items.append((b" ".join(words.split()), width, n_shingles, sketch.tolist()))
    return items


def _search_index(index: Broadcast, texts: pa.Array) -> list[list[dict]]:
    return index.value.search([normalize_words(text) for text in to_python_list(texts)])


def _size_upper_bound(n_shingles: int) -> int:
    """Return the upper bound of an item's partition: its size rounded up to a power of two."""
    return 1 << max(n_shingles - 1, 0).bit_length()


def _needed(n_shingles: int, threshold: float) -> int:
    """Return the minimum number of shared shingles. Rounding removes floating-point error."""
    return max(math.ceil(round(threshold * n_shingles, 9)), 1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))
