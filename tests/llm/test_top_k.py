"""Test branch-and-bound top-k search against brute-force scoring of all pairs."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from changewright.llm import branch_and_bound, top_k
from changewright.llm.branch_and_bound import TopKSearch
from tests.llm import corpora
from tests.support import to_multiset, make_df, physical_plan

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = (
            (-sum(int(a) * int(b) for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


def block(rows):
    return pa.table(dict(zip(("vec_id", "vector"), zip(*rows))))


def run_search(queries, candidates, k, batch_rows=400):
    search = TopKSearch(block(queries), None, k)
    for batch in block(candidates).to_batches(batch_rows):
        search.scan(batch)
    return to_multiset(row.values() for row in search.winners().to_pylist())


def drop_ranks(matches):
    return to_multiset(
        (query_id, vec_id, score) for query_id, _, vec_id, score in matches
    )


def spy_on_calls(monkeypatch, module, name, measure):
    """Patch `module.name` and return a list that records `measure(first_arg)` for each call."""
    recorded, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: recorded.append(measure(args[0])) or original(*args)
    )
    return recorded


@pytest.mark.parametrize("largest", [1, 1000, 2**28])
def test_search_handles_ties_and_large_scores(largest):
    rng = Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) >> dim // 4 for dim in range(19)])
        for n in range(1500)
    ]
    rows += [(n, rows[0][1]) for n in range(2000, 2300)] + [(-1, [0] * 19)]
    assert run_search(rows[::12], rows, 5) == drop_ranks(
        brute_force_top_k(rows[::12], rows, 5)
    )


@pytest.mark.parametrize("huge", [2**62 + 1, 2.0**100, 2.0**1000])
def test_no_precision_loss_when_large_components_cancel(huge):
    rng, numeric_type = Random(0), type(huge)
    queries = [(-n, [huge, numeric_type(n), huge]) for n in range(1, 4)]
    candidates = [
        (n, [huge, numeric_type(rng.randint(-99, 99)), -huge]) for n in range(500)
    ]
    assert run_search(queries, candidates, 3) == drop_ranks(
        brute_force_top_k(queries, candidates, 3)
    )


def test_score_thresholds_persist_across_batches_and_prune_most_work(monkeypatch):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate((rng.normal(size=(20_000, 64)) * 1000 / np.arange(1, 65)).round())
    )
    bound_check_counts = spy_on_calls(
        monkeypatch, branch_and_bound, "_may_reach", np.size
    )
    run_search(rows[:20], rows, 10, batch_rows=100)
    assert (
        sum(bound_check_counts) < 0.3 * 20 * 20_000 * branch_and_bound.DIMENSION_BLOCKS
    )


def test_long_vector_does_not_pad_other_vectors(monkeypatch):
    rows = [(n, [n % 7, n % 5, -n % 3]) for n in range(1, 3000)] + [(0, [1] * 100_000)]
    array_sizes = spy_on_calls(
        monkeypatch, branch_and_bound, "Columns", lambda vectors: vectors.values.size
    )
    assert run_search(rows[-30:], rows, 2, 3000) == drop_ranks(
        brute_force_top_k(rows[-30:], rows, 2)
    )
    assert max(array_sizes) == 100_000


@pytest.mark.parametrize(
    ("block_cells", "least_blocks"), [(top_k.BLOCK_CELLS, 1), (220, 8)]
)
def test_results_are_independent_of_block_size(
    spark, monkeypatch, block_cells, least_blocks
):
    rng = Random(1)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.choice([0, 5, 8, 8]))])
        for n in range(160)
    ]
    rows[1] = (1, [2**40])
    invalid_rows = [(None, [1]), (200, None), (204, [1, None]), (4, None), (8, [])]
    vectors_df = corpora.with_conflicting_columns(
        make_df(spark, rows + rows[:9] + invalid_rows, SCHEMA)
    )
    plans = spy_on_calls(monkeypatch, top_k, "_ranked", physical_plan)
    result_df = top_k.top_k(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, block_cells
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::2], rows, 4))
    assert sum("Union" not in plan for plan in plans) >= least_blocks
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Exchange", "Join", "Generate")
    )


def test_shuffled_row_count_does_not_grow_with_task_count(spark, monkeypatch):
    components = array(*(F.hash("id", lit(dim)) % 100 for dim in range(6)))
    vector_col = when(col("id") % 3 == 0, lit([99] * 6)).otherwise(components)
    vectors_df = spark.range(3000).select(
        col("id").alias("vec_id"), vector_col.alias("vector")
    )
    original_in_waves = top_k._in_waves

    def repartition_last_wave(*args):
        *earlier_waves, last_wave = original_in_waves(*args)
        return [*earlier_waves, last_wave.repartition(48)]

    monkeypatch.setattr(top_k, "_in_waves", repartition_last_wave)
    shuffled_counts = spy_on_calls(monkeypatch, top_k, "_ranked", lambda df: df.count())
    result_df = top_k.top_k(vectors_df.filter("vec_id < 50"), vectors_df, 3, 32_000)
    rows = vectors_df.collect()
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[:50], rows, 3))
    assert (
        len(shuffled_counts) == 2
        and shuffled_counts[-1] < 50 * 3 * 1.5 * top_k.WAVE_GROWTH
    )


def test_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = make_df(spark, [(1, [2]), (2, [-3])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert to_multiset(top_k.top_k(two_row_df, two_row_df)) == to_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_k.top_k(two_row_df, empty_df).collect()
        == top_k.top_k(empty_df, two_row_df).collect()
        == []
    )


def test_quantize_keeps_all_finite_vectors_and_rounds_down(spark):
    finite_vectors = [[1, 0], [3e6, 0], [1.6e6, 1.6e6], [0.5, 3e38], [-0.0001], [-3e38]]
    vectors = [*finite_vectors, None, [None], [float("nan")], [float("inf")]]
    embeddings_df = make_df(
        spark, list(enumerate(vectors)), "vec_id int, embedding array<float>"
    )
    vectors_df = embeddings_df.withColumn("vector", top_k.quantize("embedding", 1024))
    scores = [3_000_000 << 20, 1_600_000 << 20, 1 << 19, -1024]
    assert to_multiset(
        top_k.top_k(vectors_df.filter("vec_id = 0"), vectors_df, 4)
    ) == to_multiset((0, n, n, score) for n, score in enumerate(scores, start=1))
    with pytest.raises(Exception, match="a score of query 0 fits no long"):
        top_k.top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)


def test_scores_support_full_int64_range_and_raise_on_overflow():
    candidates = [(1, [2**63 - 1, 0]), (2, [-(2**63), -1]), (3, [-(2**63), 0])]
    assert run_search([(0, [1, 1])], candidates, 2) == to_multiset(
        [(0, 1, 2**63 - 1), (0, 3, -(2**63))]
    )
    with pytest.raises(OverflowError, match="a score of query 0 fits no long"):
        run_search([(0, [2, 0])], candidates, 1)
