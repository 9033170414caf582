"""Store token ids as length-delimited binary records, with an index for random access.

Dataset directory layout:

    records/shard-<number>-<attempt>.tokens    the records, in ascending `doc_id` order
    index/                                     Parquet: doc_id, start, n_tokens, file, offset, size

Record layout (little-endian):

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, bool doc_id is non-null, uint8 bytes per token id, token ids
    uint32  masked CRC-32 of the payload

Each task attempt writes its own file, and Spark commits the index last. Only files referenced by
the index belong to the dataset, so a lost executor can leave an orphan file but cannot corrupt the
dataset. Tasks access the directory through `pyarrow.fs`.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64, zeroifnull

from changewright.filesystem import RemotePath, require_path_absent
from changewright.llm.documents import doc_id, sanitize_text
from changewright.llm.word_encoder import encoder_for
from changewright.llm.workers import prepare_workers, slice_batches
from changewright.plans.scratch import materialize

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, size long"
)
# Records are read in batches of about this many bytes.
READ_BYTES = 4 * 1024**2

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
# Standard CRC masking constant. Masking avoids degenerate CRCs over data that embeds its own CRC.
_MASK_DELTA = 0xA282EAD8

Batches = Iterator[pa.RecordBatch]


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_token_records(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize every row, append `end_id`, write the dataset and return its index.

    `start` is the total token count of all preceding records. A null or empty text produces a
    record containing only `end_id`. Rows with a null `doc_id` sort first. Rows with the same
    `doc_id` are ordered by the XXH64 of their text, so a skewed id can still span multiple files.
    An existing directory is never overwritten.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id")
    spark = documents.sparkSession
    require_path_absent(spark, folder)
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sorted_documents = (
        documents.select(doc_id(), sanitize_text().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .orderBy("doc_id", "text_hash", "origin")
    )
    write_shard = partial(
        _write_shard, RemotePath(spark, folder).uri(), definition, end_id
    )
    entries = materialize(
        sorted_documents.mapInArrow(write_shard, f"{INDEX_SCHEMA}, shard int"),
        "entries",
    )

    # The unpartitioned window is cheap because the running total sees only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_starts = shard_totals.select(
        "shard", zeroifnull(F.sum("total").over(preceding_shards)).alias("before")
    )
    index = entries.join(shard_starts, "shard").select(
        "doc_id",
        (col("before") + col("start")).alias("start"),
        "n_tokens",
        "file",
        "offset",
        "size",
    )
    index.sortWithinPartitions("start").write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a random order determined only by `seed`. The records are not moved."""
    return index.orderBy(xxhash64("start", lit(seed)), "start")


def read_token_records(
    index: DataFrame, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read the `doc_id`, `start` and `ids` of the records listed in `index`, in index order.

    `index` may be any subset of the dataset's index. If `packed` is true, `ids` is a binary column
    of little-endian unsigned 32-bit integers instead of an array. A corrupt record fails the job.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    read_partition = partial(_read_records, RemotePath(spark, folder).uri(), packed)
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return index.select("start", "file", "offset", "size").mapInArrow(
        read_partition, schema
    )


def frame(identifier: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record, storing the token ids at the width of their dtype."""
    header = _HEADER.pack(identifier or 0, identifier is not None, ids.itemsize)
    payload = header + ids.astype(f"<u{ids.itemsize}", copy=False).tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize a record produced by `frame`."""
    payload_start = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    payload = record[payload_start : -_CHECKSUM.size]
    if record[_LENGTH.size : payload_start] != _masked_checksum(length):
        raise CorruptRecordError("the length does not match its checksum")
    if _LENGTH.unpack(length)[0] != len(payload):
        raise CorruptRecordError("the record is not as long as it says")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise CorruptRecordError("the payload does not match its checksum")
    identifier, has_identifier, width = _HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
    return identifier if has_identifier else None, ids


def _masked_checksum(content: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(content)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for `uri`, mapping Hadoop's `s3a://` to `s3://`."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    uri: str, definition: Broadcast, end_id: int, batches: Batches
) -> Batches:
    task = TaskContext.get()
    shard_path = f"records/shard-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
    filesystem, root = _resolve_filesystem(uri)
    stream, byte_offset, token_offset = None, 0, 0
    with ExitStack() as stack:
        for batch in slice_batches(batches, "text"):
            if stream is None:
                filesystem.create_dir(f"{root}/records")
                stream = stack.enter_context(
                    filesystem.open_output_stream(f"{root}/{shard_path}")
                )
            ids, bounds = encoder_for(definition.value).encode(batch["text"])
            ids = ids.astype(
                np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
            )
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            records = list(
                map(frame, batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))
            )
            sizes = np.array([len(record) for record in records])
            stream.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "file": pa.repeat(shard_path, len(batch)),
                    "offset": byte_offset + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "shard": pa.repeat(
                        pa.scalar(task.partitionId(), pa.int32()), len(batch)
                    ),
                }
            )
            byte_offset, token_offset = byte_offset + int(
                sizes.sum()
            ), token_offset + len(ids)


def _read_records(uri: str, packed: bool, batches: Batches) -> Batches:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        sizes = batch["size"].to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // READ_BYTES, prepend=-1)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            entries = batch.slice(start, end - start)
            doc_ids, sequences = zip(
                *map(unframe, _fetch_record_bytes(filesystem, root, entries))
            )
            if packed:
                ids = pa.array(
                    [ids.astype("<u4").tobytes() for ids in sequences], pa.binary()
                )
            else:
                ids = pa.array(
                    [ids.astype(np.int32) for ids in sequences], pa.list_(pa.int32())
                )
            doc_ids = pa.array(doc_ids, pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": entries["start"], "ids": ids}
            )


def _fetch_record_bytes(
    files: FileSystem, root: str, entries: pa.RecordBatch
) -> list[memoryview]:
    """Return each entry's record bytes, opening each file once and coalescing adjacent reads."""
    order = pc.sort_indices(
        entries, [("file", "ascending"), ("offset", "ascending")]
    ).to_numpy()
    paths = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["size"].to_numpy()
    records = [None] * len(entries)
    for file_entries in np.split(
        order, np.flatnonzero(paths[order[1:]] != paths[order[:-1]]) + 1
    ):
        gaps = np.flatnonzero(offsets[file_entries[1:]] != ends[file_entries[:-1]]) + 1
        with files.open_input_file(f"{root}/{paths[file_entries[0]]}") as source:
            for run in np.split(file_entries, gaps):
                run_offset = offsets[run[0]]
                content = memoryview(
                    source.read_at(ends[run[-1]] - run_offset, run_offset)
                )
                for entry in run:
                    records[entry] = content[
                        offsets[entry] - run_offset : ends[entry] - run_offset
                    ]
    return records
