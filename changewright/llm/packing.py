"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) of the capacity and no longer than 1/k is in size class k, and a
sequence of that class holds exactly k pieces. This needs no search for a bin and no coordination
between workers. Each worker packs the documents it reads and buffers less than one sequence per
class, so there is no shuffle.

Harmonic packing alone can leave up to half of a sequence empty. A piece that underfills its slot
is therefore split at the slot size of the next class, which it then fills exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from changewright.llm.documents import doc_id, sanitize_text
from changewright.llm.word_encoder import encoder_for
from changewright.llm.workers import (
    unflatten_bytes,
    flatten_to_bytes,
    prepare_workers,
    slice_batches,
)

CAPACITY = 1024
MAX_WASTE = 32
# Low bits of a sequence id that hold a per-partition counter; the high bits hold the partition id.
LOCAL_ID_BITS = 33

_PIECE_SCHEMA = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_ID_TYPE = np.dtype("<u4")

Batches = Iterator[pa.RecordBatch]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_waste: int = MAX_WASTE,
    *,
    packed: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences that contain every token exactly once.

    Returns `sequence_id`, `n_tokens`, `ids` and `pieces`. Each document is encoded as its token ids
    followed by `end_id`, so null or empty text produces only `end_id`. Rows with a null or
    duplicate `doc_id` are packed like any other. `pieces` records the source of the ids: `doc_id`,
    `start` and `length` within the document's `doc_tokens`, and the `offset` in the sequence. `ids`
    is padded to `capacity` with `end_id` unless `n_tokens` is a power of two. With `packed`, it is
    a binary column of little-endian unsigned 32-bit integers instead of an array.

    A long document is split into full sequences and a remainder. A piece is split again only if it
    would leave more than `max_waste` tokens of its slot empty; set it to `capacity` to avoid
    splitting any document that fits. Sequence ids are unique but not consecutive. The ids and the
    grouping of pieces depend on each partition's rows but not their order, so task retries are
    deterministic.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id")
    if capacity < 1 or max_waste < 0:
        raise ValueError("a sequence must hold a token, and waste cannot be negative")
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = (
        documents.select(doc_id(), sanitize_text().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("worker", spark_partition_id())
    )
    pack_fn = partial(
        _pack_partition, definition, HarmonicPacker(capacity, max_waste), end_id, packed
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"sequence_id long, n_tokens long, ids {ids_type}, pieces array<{_PIECE_SCHEMA}>"
    return texts_df.mapInArrow(pack_fn, schema)


@dataclass(frozen=True)
class Bins:
    """Piece indices grouped by bin, and the offsets that delimit each bin."""

    pieces: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Harmonic bin packing over arrays of lengths."""

    capacity: int = CAPACITY
    max_waste: int = MAX_WASTE

    def cut(self, doc_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split documents and return each piece's document index and length, in text order."""
        remaining_docs = np.arange(len(doc_lengths))
        n_full, remainder = np.divmod(doc_lengths, self.capacity)
        doc_indices = [np.repeat(remaining_docs, n_full)]
        lengths = [np.full(n_full.sum(), self.capacity)]
        while remainder.any():
            remaining_docs = remaining_docs[remainder > 0]
            remainder = remainder[remainder > 0]
            classes = self.capacity // remainder
            needs_split = self.capacity // classes - remainder > self.max_waste
            doc_indices.append(remaining_docs)
            lengths.append(
                np.where(needs_split, self.capacity // (classes + 1), remainder)
            )
            remainder = remainder - lengths[-1]
        order = np.argsort(np.concatenate(doc_indices), kind="stable")
        return np.concatenate(doc_indices)[order], np.concatenate(lengths)[order]

    def fill(self, lengths: np.ndarray) -> tuple[Bins, np.ndarray]:
        """Return the full bins and the indices of the leftover pieces."""
        order = np.argsort(self.capacity // lengths, kind="stable")
        classes = self.capacity // lengths[order]
        class_starts = np.searchsorted(classes, classes)
        class_ends = np.searchsorted(classes, classes, "right")
        ranks = np.arange(len(order)) - class_starts
        is_assigned = ranks < (class_ends - class_starts) // classes * classes
        bin_starts = np.flatnonzero((ranks % classes == 0)[is_assigned])
        return (
            Bins(order[is_assigned], np.append(bin_starts, is_assigned.sum())),
            order[~is_assigned],
        )

    def close(self, lengths: np.ndarray) -> Bins:
        """Merge the partial bins left at the end of a partition using first-fit decreasing."""
        classes = self.capacity // lengths
        partial_bins = [
            np.flatnonzero(classes == size_class) for size_class in np.unique(classes)
        ]
        sequences: list[np.ndarray] = []
        for pieces in sorted(partial_bins, key=lambda pieces: -lengths[pieces].sum()):
            for i, sequence in enumerate(sequences):
                if lengths[sequence].sum() + lengths[pieces].sum() <= self.capacity:
                    sequences[i] = np.append(sequence, pieces)
                    break
            else:
                sequences.append(pieces)
        return Bins(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]))


def _pack_partition(
    definition: Broadcast,
    rule: HarmonicPacker,
    end_id: int,
    packed: bool,
    batches: Batches,
) -> Batches:
    pending, next_id = None, 0
    for batch in slice_batches(batches, "text"):
        pieces = _split_into_pieces(batch, definition.value, rule, end_id)
        if pending is None:
            next_id = batch["worker"][0].as_py() << LOCAL_ID_BITS
        else:
            pieces = pa.concat_batches([pending, pieces])
        bins, leftover_indices = rule.fill(pieces["length"].to_numpy())
        if len(bins.pieces):
            yield _build_sequences(pieces, bins, next_id, rule.capacity, end_id, packed)
        pending = pieces.take(leftover_indices)
        next_id = next_id + len(bins.bounds) - 1
    if pending is not None and len(pending):
        bins = rule.close(pending["length"].to_numpy())
        yield _build_sequences(pending, bins, next_id, rule.capacity, end_id, packed)


def _split_into_pieces(
    batch: pa.RecordBatch, definition: str, rule: HarmonicPacker, end_id: int
) -> pa.RecordBatch:
    ids, bounds = encoder_for(definition).encode(batch["text"])
    ids = np.insert(ids.astype(_ID_TYPE), bounds[1:], end_id)
    bounds = bounds + np.arange(len(bounds))
    doc_indices, lengths = rule.cut(np.diff(bounds))
    piece_bounds = np.append(0, np.cumsum(lengths))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(bounds)[doc_indices],
            "ids": unflatten_bytes(ids, piece_bounds * _ID_TYPE.itemsize),
        }
    )


def _build_sequences(
    pieces: pa.RecordBatch,
    bins: Bins,
    first_id: int,
    capacity: int,
    pad_id: int,
    packed: bool,
) -> pa.RecordBatch:
    pieces = pieces.take(bins.pieces)
    piece_bounds = np.append(0, np.cumsum(pieces["length"].to_numpy()))
    n_tokens = np.diff(piece_bounds[bins.bounds])
    offsets = piece_bounds[:-1] - np.repeat(
        piece_bounds[bins.bounds[:-1]], np.diff(bins.bounds)
    )
    piece_metadata = pieces.drop_columns("ids").append_column(
        "offset", pa.array(offsets)
    )

    padded_sizes = np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    bounds = np.append(0, np.cumsum(padded_sizes))
    run_lengths = np.column_stack([n_tokens, padded_sizes - n_tokens]).ravel()
    is_token = np.repeat(np.tile([True, False], len(padded_sizes)), run_lengths)
    ids = np.full(bounds[-1], pad_id, _ID_TYPE)
    ids[is_token] = flatten_to_bytes(pieces["ids"])[0].view(_ID_TYPE)
    if packed:
        ids_column = unflatten_bytes(ids, bounds * _ID_TYPE.itemsize).cast(pa.binary())
    else:
        ids_column = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(padded_sizes)),
            "n_tokens": n_tokens,
            "ids": ids_column,
            "pieces": pa.ListArray.from_arrays(
                bins.bounds, piece_metadata.to_struct_array()
            ),
        }
    )
