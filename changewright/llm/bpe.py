"""Byte-level BPE tokenization that encodes duplicate passages only once.

1. Split each text using content-defined chunking with a rolling hash. Boundaries depend only on
   content, so a passage produces the same chunks regardless of its position.
2. Encode each chunk that repeats in the corpus once, from its first occurrence.
3. Assemble each text from the ids of its shared chunks and of the spans between them. A chunk
   boundary may split a word, so re-encode growing windows around it until the ids converge.

Texts are compressed and shuffled once. Shared chunks are joined rather than broadcast, so their
number is unbounded, and chunks that occur in many documents are salted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)

from changewright.llm.documents import doc_id, row_hash, sanitize_text
from changewright.llm.word_encoder import WordEncoder, encoder_for, find_word_boundaries
from changewright.llm.workers import (
    unflatten_bytes,
    flatten_to_bytes,
    prepare_workers,
    slice_batches,
    to_python_list,
)
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

HASH_WINDOW = 16
_HASH_BASE = 0x9E3779B1

Batches = Iterator[pa.RecordBatch]


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids`, matching the `tokenizers` library exactly.

    No tokens are added, and there is no truncation or padding. Special token strings in the text
    are encoded as those tokens. Null or empty text yields no ids. `chunk_bytes` is the mean chunk
    size and affects only performance. If `decode` is set, a `decoded` column holds the text decoded
    from the ids.
    """
    if chunk_bytes < 2 * HASH_WINDOW:
        raise ValueError(f"chunks must average at least {2 * HASH_WINDOW} bytes")
    definition = _broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    # The partition id distinguishes duplicate rows. If it changes between passes, only reuse is lost.
    row_key = xxhash64(row_hash(), spark_partition_id())
    texts = documents.select(
        row_key.alias("row"), doc_id(), sanitize_text().alias("text")
    )
    chunk_rows = texts.drop("doc_id").mapInArrow(
        partial(_list_chunks, chunk_bytes), "row long, start int, end int, digest long"
    )
    chunks = materialize(chunk_rows, "chunks")

    # Both joins read all columns of `compressed` and need no null filter, so they share a shuffle.
    compressed = texts.mapInArrow(
        _compress_texts, "row long not null, doc_id long, text binary"
    )
    compressed = compressed.repartition("row")
    shared_chunks = compressed.join(find_first_occurrences(chunks), "row").mapInArrow(
        partial(_encode_shared_chunks, definition), "digest long, ids binary"
    )
    reused_chunks = (
        skew_aware_join(chunks, shared_chunks, ["digest"], "inner")
        .groupBy("row")
        .agg(collect_set(struct("start", "end", "ids")).alias("reused"))
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    assemble = partial(_assemble, definition, decode)
    return compressed.join(reused_chunks, "row", "left").mapInArrow(assemble, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `text`.

    A null `ids` array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    definition = _broadcast_tokenizer(encoded.sparkSession, tokenizer_file)
    ids = coalesce(col("ids").cast("array<bigint>"), array().cast("array<bigint>"))

    def decode_batches(batches: Batches) -> Batches:
        vocabulary = _get_vocabulary(definition.value)
        for batch in batches:
            flat_ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            offsets = batch["ids"].offsets.to_numpy()
            texts = vocabulary.decode(flat_ids, offsets - offsets[0])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return encoded.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return the first occurrence of each repeated chunk, grouped by `row`."""
    chunk_counts = chunks.groupBy("digest").agg(
        count("*").alias("uses"), F.min(struct("row", "start", "end")).alias("first")
    )
    return (
        chunk_counts.filter(col("uses") > 1)
        .groupBy(col("first.row").alias("row"))
        .agg(collect_list(struct("first.start", "first.end", "digest")).alias("owned"))
    )


def find_chunk_bounds(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk boundaries in the UTF-8 `data`: text `offsets` plus rolling-hash cut points."""
    rolling_hash = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(_HASH_BASE)
    width = 1
    while width < HASH_WINDOW:
        rolling_hash[width:] += rolling_hash[:-width] * np.uint32(
            pow(_HASH_BASE, width, 2**32)
        )
        width *= 2
    cuts = np.flatnonzero(rolling_hash[:-1] < 2**32 // chunk_bytes) + 1
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    # Drop cut points whose hash window overlaps the previous text, as they depend on its content.
    cuts = cuts[
        cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1] >= HASH_WINDOW
    ]
    return np.union1d(offsets, cuts[np.diff(cuts, prepend=0) >= HASH_WINDOW])


class ByteVocabulary:
    """Lookup table from token id to bytes for a byte-level tokenizer."""

    def __init__(self, encoder: WordEncoder):
        # Printable Latin-1 bytes map to themselves; the rest map to U+0100 onward, in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = (byte for byte in range(256) if byte not in printable)
        to_latin1 = dict(enumerate(non_printable, start=0x100))
        added_tokens = encoder.tokenizer.get_added_tokens_decoder()
        tokens = map(
            encoder.tokenizer.id_to_token, range(encoder.tokenizer.get_vocab_size())
        )
        token_bytes = [
            (
                token.encode()
                if token_id in added_tokens
                else (token or "").translate(to_latin1).encode("l1")
            )
            for token_id, token in enumerate(tokens)
        ]
        self._unknown = len(token_bytes)
        self._bytes = pa.array([*token_bytes, b""], pa.large_binary())

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of `ids` and the byte offsets of each token."""
        return flatten_to_bytes(self._bytes.take(ids))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_known = (ids >= 0) & (ids < self._unknown)
        data, token_offsets = self.spell(
            np.where(is_known, ids.astype(np.int64), self._unknown)
        )
        texts = to_python_list(unflatten_bytes(data, token_offsets[offsets]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def repair_chunk_boundaries(
    ids: np.ndarray,
    boundaries: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    encoder: WordEncoder,
    vocabulary: ByteVocabulary,
) -> np.ndarray:
    """Correct `ids`, which decode to `data` but were encoded in chunks split at `boundaries`.

    Each window starts and ends at a word boundary, where tokenization restarts, so ids outside it
    are unaffected. Windows whose ids change are widened and re-encoded until none change.
    """
    word_bounds = find_word_boundaries(data, offsets)
    radius = 1
    while len(boundaries):
        text_indices = np.searchsorted(offsets, boundaries, "right")
        left = np.maximum(np.searchsorted(word_bounds, boundaries, "left") - radius, 0)
        right = (
            np.minimum(
                np.searchsorted(word_bounds, boundaries, "right") + radius,
                len(word_bounds),
            )
            - 1
        )
        starts = np.maximum(word_bounds[left], offsets[text_indices - 1])
        ends = np.minimum(word_bounds[right], offsets[text_indices])
        is_window_start = np.append(True, starts[1:] >= ends[:-1])
        starts, ends = (
            starts[is_window_start],
            ends[np.append(is_window_start[1:], True)],
        )

        _, token_offsets = vocabulary.spell(ids)
        token_starts = np.searchsorted(token_offsets, starts)
        token_ends = np.searchsorted(token_offsets, ends)
        reencoded = encoder.encode_each(
            [data[start:end].tobytes() for start, end in zip(starts, ends)]
        )
        parts, changed, cursor = [], [], 0
        for token_start, token_end, window_ids in zip(
            token_starts, token_ends, reencoded
        ):
            changed.append(window_ids.tobytes() != ids[token_start:token_end].tobytes())
            parts += [ids[cursor:token_start], window_ids]
            cursor = token_end
        ids = np.concatenate([*parts, ids[cursor:]])
        boundaries = boundaries[np.array(changed)[np.cumsum(is_window_start) - 1]]
        radius *= 2
    return ids


def assemble_token_ids(
    texts: list[bytes], reused_chunks: list[list[dict] | None], definition: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of `texts` and per-text offsets, reusing pre-encoded chunks."""
    encoder = encoder_for(definition)
    vocabulary = _get_vocabulary(definition)
    text_array = pa.array(texts, pa.large_binary())
    data, offsets = flatten_to_bytes(text_array)
    cached_ids: dict[int, np.ndarray] = {}
    split_points = set(offsets.tolist())
    for (text_start, text_end), chunks in zip(
        pairwise(offsets.tolist()), reused_chunks
    ):
        for chunk in chunks or ():
            if text_start + chunk["end"] <= text_end:
                cached_ids[text_start + chunk["start"]] = np.frombuffer(
                    chunk["ids"], encoder.id_type
                )
                split_points.update(
                    (text_start + chunk["start"], text_start + chunk["end"])
                )
    if not cached_ids:
        return encoder.encode(text_array)

    spans = list(pairwise(sorted(split_points)))
    uncached = [
        data[start:end].tobytes() for start, end in spans if start not in cached_ids
    ]
    encoded = iter(encoder.encode_each(uncached))
    ids = np.concatenate(
        [
            cached_ids[start] if start in cached_ids else next(encoded)
            for start, _ in spans
        ]
    )
    if not np.array_equal(vocabulary.spell(ids)[0], data):
        # Hash collision between chunks or rows: fall back to encoding the full texts.
        return encoder.encode(text_array)
    boundaries = np.setdiff1d(list(split_points), offsets)
    ids = repair_chunk_boundaries(ids, boundaries, data, offsets, encoder, vocabulary)
    return ids, np.searchsorted(vocabulary.spell(ids)[1], offsets)


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_lossless = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
    if not is_lossless or not pre_tokenizer.get("use_regex", True):
        raise ValueError(
            f"{tokenizer_file} is no byte-level BPE that keeps every byte of a text"
        )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_vocabulary(definition: str) -> ByteVocabulary:
    return ByteVocabulary(encoder_for(definition))


def _list_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        data, offsets = flatten_to_bytes(batch["text"])
        chunk_bounds = find_chunk_bounds(data, offsets, chunk_bytes)
        row_indices = np.searchsorted(offsets, chunk_bounds[:-1], "right") - 1
        digests = map(
            xxhash.xxh3_64_intdigest,
            to_python_list(unflatten_bytes(data, chunk_bounds)),
        )
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                "start": (chunk_bounds[:-1] - offsets[row_indices]).astype(np.int32),
                "end": (chunk_bounds[1:] - offsets[row_indices]).astype(np.int32),
                "digest": np.fromiter(digests, np.uint64).view(np.int64),
            }
        )


def _compress_texts(batches: Batches) -> Batches:
    """Compress texts with zstd. Spark's shuffle codec is fast but saves only about a third on prose."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slice_batches(batches, "text"):
        texts = map(
            compressor.compress, to_python_list(batch["text"].cast(pa.binary()))
        )
        yield batch.drop_columns("text").append_column(
            "text", pa.array(texts, pa.binary())
        )


def _decompress_texts(batch: pa.RecordBatch) -> list[bytes]:
    return list(
        map(zstandard.ZstdDecompressor().decompress, to_python_list(batch["text"]))
    )


def _encode_shared_chunks(definition: Broadcast, batches: Batches) -> Batches:
    encoder = encoder_for(definition.value)
    seen_row_keys: set[int] = set()
    for batch in slice_batches(batches, "text"):
        digests, chunks = [], []
        rows = zip(
            to_python_list(batch["row"]),
            _decompress_texts(batch),
            batch["owned"].to_pylist(),
        )
        for row_key, text, owned_chunks in rows:
            if row_key not in seen_row_keys:
                seen_row_keys.add(row_key)
                digests += [chunk["digest"] for chunk in owned_chunks]
                chunks += [
                    text[chunk["start"] : chunk["end"]] for chunk in owned_chunks
                ]
        encoded = [ids.tobytes() for ids in encoder.encode_each(chunks)]
        yield pa.record_batch(
            {
                "digest": pa.array(digests, pa.int64()),
                "ids": pa.array(encoded, pa.binary()),
            }
        )


def _assemble(definition: Broadcast, decode: bool, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        ids, offsets = assemble_token_ids(
            _decompress_texts(batch), batch["reused"].to_pylist(), definition.value
        )
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32)
        )
        columns = {"doc_id": batch["doc_id"], "ids": id_lists}
        if decode:
            columns["decoded"] = _get_vocabulary(definition.value).decode(ids, offsets)
        yield pa.record_batch(columns)
