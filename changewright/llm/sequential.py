"""Order-dependent group operations, such as digests, that stream rows instead of buffering them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewright.llm.workers import prepare_workers

_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def scan_sorted_groups(
    df: DataFrame,
    key: Sequence[str],
    order: Column,
    value: Column,
    scan: Callable[[Iterator], Iterator[tuple]],
    result_schema: str,
) -> DataFrame:
    """Apply `scan` to each group's values, sorted by `order`, and prefix its output with `key`.

    Spark sorts the values, spilling to disk if needed, and `scan` consumes them one at a time.
    """
    prepare_workers(df.sparkSession)
    schema = StructType([*df.select(*key).schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (*group_key, *result)
            for group_key, group_rows in groupby(rows, key=lambda row: row[:-1])
            for result in scan(row[-1] for row in group_rows)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        df.select(*key, order.alias("_order"), value.alias("_value"))
        .repartition(*key)
        .sortWithinPartitions(*key, "_order")
        .drop("_order")
        .mapInArrow(scan_partition, schema)
    )


def sha256_concat_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column,
    text: Column,
    separator: str,
    output_col: str,
) -> DataFrame:
    """Return the SHA-256 of each `key`'s texts, sorted by `order` and joined with `separator`."""
    digest = partial(_digest, separator.encode())
    return scan_sorted_groups(
        df, key, order, text.cast("binary"), digest, f"{output_col} string"
    )


def _digest(separator: bytes, parts: Iterator[bytes]) -> Iterator[tuple[str]]:
    hasher = hashlib.sha256(next(parts))
    for part in parts:
        hasher.update(separator + part)
    yield (hasher.hexdigest(),)
