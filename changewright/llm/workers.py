"""Helpers for running Python on executors: shipping this library and bounding batch sizes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from changewright.filesystem import RemotePath
from changewright.plans.scratch import new_scratch_path

# Vectorized code needs several times its input size in memory, so batches are sliced to this size.
SLICE_BYTES = 1024**2
# A batch is held both off-heap in the JVM and in Python, and both retain that memory afterwards.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_application_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_application_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
    zip_path = RemotePath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    zip_path.publish(zip_buffer.getvalue())
    zip_path.remove_at_exit()
    sc.addPyFile(zip_path.uri())
    _shipped_application_ids.add(sc.applicationId)


def slices(
    rows: pa.Array | pa.RecordBatch, values: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator:
    """Yield slices of `rows` that each span about `target_size` bytes or list elements of `values`.

    Individual values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).to_numpy(zero_copy_only=False).astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column_name: str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, batch[column_name], target_size)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Zero-copy inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], list], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `batch_fn`, which maps a slice of texts to one result per text.

    Only the texts and the results are transferred between the JVM and Python.
    """
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            result
            for text_slice in slices(texts, texts)
            for result in batch_fn(text_slice)
        ]
        return pa.array(results, arrow_type)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()
