"""Exact top-k search by inner product.

Candidates are materialized once and scanned in place by `branch_and_bound`, one broadcast block of
queries at a time. Only each task's top matches are shuffled. To keep the shuffle from growing with
the number of tasks, candidates are processed in waves: disjoint random samples, each 16 times the
size of the previous one. The k-th best score from earlier waves is the pruning threshold for the
next wave, in which about 16 * k candidates exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    floor,
    forall,
    format_string,
    isnotnull,
    length,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from changewright.functions.columns import ColumnOrName, column
from changewright.llm.blocks import iter_bounded_blocks
from changewright.llm.branch_and_bound import TopKSearch
from changewright.llm.workers import prepare_workers, slice_batches
from changewright.plans.scratch import IterationCheckpoint, AppendOnlyStore, materialize

# Vector components per query block. Each of a query's k matches counts as `MATCH_CELLS` more.
BLOCK_CELLS = 2**22
MATCH_CELLS = 3
WAVE_GROWTH = 16

_WINNERS = "query_id long, vec_id long, score long"
_RANKED = "query_id long, rank int, vec_id long, score long"

Batches = Iterator[pa.RecordBatch]


def quantize(vector: ColumnOrName, scale: int = 1) -> Column:
    """Return `floor(scale * x)` for each component as a double, which is exact at any magnitude."""
    scaled = transform(column(vector), lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` highest inner products.

    Both inputs need a `vec_id` and a `vector` of integers of any magnitude; fractional values are
    rounded down. Self-matches by id are excluded, ties go to the smaller `vec_id`, and a query gets
    fewer than `k` rows if there are not enough candidates. Vectors of different lengths are treated
    as zero-padded, but a long vector does not increase the cost of the others. Rows with a null id
    or vector, or a null or non-finite component, are ignored. Duplicate ids are deduplicated to the
    greatest vector. The search fails only if a score in the final result overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    prepare_workers(spark)
    waves = _in_waves(_select_valid_vectors(candidates), block_cells // WAVE_GROWTH)
    queries = materialize(_select_valid_vectors(queries), "queries")
    results = AppendOnlyStore(spark, "matches", _RANKED)
    overflow_error = raise_error(
        format_string("a score of query %d fits no long", "query_id")
    )
    checkpoint = IterationCheckpoint("leaders")
    for block in iter_bounded_blocks(
        queries, ["vec_id"], col("cells") + MATCH_CELLS * k, block_cells
    ):
        broadcasts = [spark.sparkContext.broadcast(block)]
        top_matches = _ranked(
            waves[0].mapInArrow(
                partial(_search_partition, k, *broadcasts, None), _WINNERS
            ),
            k,
        )
        for wave in waves[1:]:
            top_matches = checkpoint.save(top_matches)
            thresholds = top_matches.filter(
                (col("rank") == k) & isnotnull("score")
            ).toArrow()
            broadcasts.append(
                spark.sparkContext.broadcast(
                    thresholds.sort_by("query_id").combine_chunks()
                )
            )
            wave_matches = wave.mapInArrow(
                partial(_search_partition, k, broadcasts[0], broadcasts[-1]), _WINNERS
            )
            top_matches = _ranked(wave_matches.unionByName(top_matches.drop("rank")), k)
        results.add(top_matches.withColumn("score", coalesce("score", overflow_error)))
        for broadcast in broadcasts:
            broadcast.destroy()
    return results.read()


def _search_partition(
    k: int, queries: Broadcast, floors: Broadcast | None, batches: Batches
) -> Batches:
    search = TopKSearch(queries.value, floors and floors.value, k)
    for batch in slice_batches(batches, "vector"):
        search.scan(batch)
    yield search.winners()


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc_nulls_last("score"), "vec_id")
    ranked = matches.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and its length (`cells`) for valid rows, deduplicated by id."""
    rows = rows.select(col("vec_id").cast("bigint"), "vector").dropna()
    is_integral = isinstance(rows.schema[1].dataType.elementType, IntegralType)
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        rows.filter(is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("vector", col("vector") if is_integral else quantize("vector"))
        .withColumn("cells", size("vector").cast("bigint"))
    )


def _in_waves(candidates: DataFrame, first_cells: int) -> list[DataFrame]:
    """Partition candidates into waves by the number of hex digits in the hash of their id.

    The smallest waves are merged into the first. It has no pruning thresholds yet, so it is
    coalesced to a few tasks to limit the number of matches shuffled.
    """
    with_wave = candidates.withColumn("wave", length(F.hex(xxhash64("vec_id"))))
    materialized = materialize(with_wave, "candidates", partition_by=["wave"])
    wave_sizes = dict(
        sorted(materialized.groupBy("wave").agg(F.sum("cells")).collect())
    )
    cumulative_sizes = zip(wave_sizes, accumulate(wave_sizes.values()))
    later_waves = [
        wave
        for wave, total in cumulative_sizes
        if total > first_cells and wave != min(wave_sizes)
    ]
    first_wave = materialized.filter(~col("wave").isin(later_waves)).coalesce(
        WAVE_GROWTH
    )
    return [
        first_wave,
        *(materialized.filter(col("wave") == wave) for wave in later_waves),
    ]
