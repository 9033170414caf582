"""Pack many small files into a few large ones, from which each can be restored byte for byte.

    packs/pack_no=<n>/    one Parquet file with the `content` of each `path`, in numbered chunks
    index/                each file's `pack_no`, `line_count`, `byte_count` and `content_md5`

The index is written last, and only if every file passes read-back verification. A directory without
an index is not a valid archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, least, lit, octet_length, xxhash64

from changewright.filesystem import RemotePath, require_path_absent
from changewright.plans.ordered import with_exclusive_prefix_sum
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sources.landing import Inputs, open_landing

PACK_BYTES = 256 * 1024**2

_PIECES = "path string, piece_no bigint, content binary, pack_no bigint"
_INDEX = "path string, pack_no bigint, line_count bigint, byte_count bigint, content_md5 string"

Batches = Iterator[pa.RecordBatch]


def pack_files_job(
    spark: SparkSession, inputs: Inputs, output: str, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Pack the input files into an archive, verify it, and return its index.

    Files are assigned to packs in path order, and a pack ends with the file that brings it to about
    `pack_bytes`. A file is never split across packs, and the source files are not modified.
    """
    if pack_bytes < 1:
        raise ValueError("a pack must hold at least one byte")
    require_path_absent(spark, output)
    pieces = open_landing(spark, inputs).contents()
    # Cap each file's size at one pack so that pack numbers have no gaps.
    capped_size = least("size", lit(pack_bytes))
    files = with_exclusive_prefix_sum(
        _compute_fingerprints(pieces), ["path"], capped_size, "start"
    )
    files = materialize(
        files.withColumn("pack_no", expr(f"start div {pack_bytes:d}")), "files"
    )

    assigned_pieces = skew_aware_join(
        pieces, files.select("path", "pack_no"), ["path"], "inner"
    )
    writer = (
        _partition_by_pack(assigned_pieces)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("pack_no")
    )
    writer.parquet(f"{output}/packs", compression="zstd")

    written_pieces = _read_packs(spark, output)
    _require_files_match(_compute_fingerprints(written_pieces), files)
    _stream_files(written_pieces).write.parquet(f"{output}/index")
    return read_index(spark, output)


def restore_files_job(
    spark: SparkSession, archive: str, paths: Sequence[str], output: str
) -> DataFrame:
    """Restore the given files to their original paths under a new directory, and verify them.

    Only the packs containing them are read. Tasks write through `pyarrow.fs`. Returns the files'
    index rows.
    """
    require_path_absent(spark, output)
    is_requested = col("path").isin(list(paths))
    index_df = read_index(spark, archive).filter(is_requested)
    pack_by_path = dict(index_df.select("path", "pack_no").collect())
    if missing_paths := sorted(set(paths) - set(pack_by_path)):
        raise FileNotFoundError(f"{archive} holds no {missing_paths[0]}")
    if unsafe_paths := [path for path in pack_by_path if ".." in path.split("/")]:
        raise ValueError(f"{unsafe_paths[0]} would lie outside {output}")
    pieces = _read_packs(spark, archive).filter(
        col("pack_no").isin(set(pack_by_path.values()))
    )
    restored_df = _stream_files(
        pieces.filter(is_requested), RemotePath(spark, output).uri()
    )
    _require_files_match(materialize(restored_df, "restored"), index_df)
    return index_df


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    if not RemotePath(spark, f"{archive}/index/_SUCCESS").exists():
        raise FileNotFoundError(f"{archive} is no complete archive")
    return spark.read.schema(_INDEX).parquet(f"{archive}/index")


def _read_packs(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(_PIECES).parquet(f"{archive}/packs")


def _partition_by_pack(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("pack_no").sortWithinPartitions(
        "pack_no", "path", "piece_no"
    )


def _compute_fingerprints(pieces: DataFrame) -> DataFrame:
    """Compute each file's size and fingerprint, which, unlike a digest, aggregate map-side."""
    return pieces.groupBy("path").agg(
        F.sum(octet_length("content")).alias("size"),
        bit_xor(xxhash64("piece_no", "content")).alias("fingerprint"),
    )


def _require_files_match(actual_df: DataFrame, expected_df: DataFrame) -> None:
    combined_df = actual_df.unionByName(expected_df.select(*actual_df.columns))
    if (
        mismatch := combined_df.groupBy(*actual_df.columns)
        .count()
        .filter(col("count") != 2)
        .first()
    ):
        raise ValueError(f"{mismatch.path} does not read back as it was")


def _stream_files(pieces: DataFrame, target_uri: str | None = None) -> DataFrame:
    """Compute each file's index row in bounded memory, and write the file to `target_uri` if set.

    The helpers are nested so that they are pickled by value and executors don't need this library.
    """

    def iter_file_chunks(batches: Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
        for batch in filter(len, batches):
            path_codes = batch["path"].dictionary_encode().indices.to_numpy()
            start_offsets = np.flatnonzero(np.diff(path_codes, prepend=-1)).tolist()
            contents = batch["content"].to_numpy(zero_copy_only=False)
            for start, end in pairwise([*start_offsets, len(batch)]):
                file_key = (
                    batch["path"][start].as_py(),
                    batch["pack_no"][start].as_py(),
                )
                yield file_key, b"".join(contents[start:end])

    def open_destination(path: str) -> pa.NativeFile:
        if target_uri is None:
            return pa.MockOutputStream()
        filesystem, root = FileSystem.from_uri(target_uri.replace("s3a://", "s3://", 1))
        target_path = f"{root}/{path.split(':/', 1)[-1].lstrip('/')}"
        filesystem.create_dir(target_path.rpartition("/")[0])
        return filesystem.open_output_stream(target_path, compression=None)

    def write_and_index_files(batches: Batches) -> Batches:
        for pack_no, pack_chunks in groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0][1]
        ):
            index_rows = []
            for (path, _), file_chunks in groupby(
                pack_chunks, key=lambda chunk: chunk[0]
            ):
                digest, line_count = hashlib.md5(), 0
                with open_destination(path) as stream:
                    for _, content in file_chunks:
                        digest.update(content)
                        stream.write(content)
                        line_count += content.count(b"\n")
                    index_rows.append(
                        (path, pack_no, line_count, stream.tell(), digest.hexdigest())
                    )
            yield pa.record_batch(list(zip(*index_rows)), names=_INDEX.split()[::2])

    return _partition_by_pack(pieces).mapInArrow(write_and_index_files, _INDEX)
