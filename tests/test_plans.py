"""Tests that skew-aware plans match the plain plans and spread hot keys across partitions."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from changewright.plans.grouping import latest_per_key, with_group_totals
from changewright.plans.ordered import (
    count_before,
    following,
    max_before,
    previous,
    with_ordered_windows,
)
from changewright.plans.ranges import compute_covering_ranges, in_ranges
from changewright.plans.scratch import (
    SHARED_FOLDER_SETTING,
    IterationCheckpoint,
    materialize,
    get_checkpoint_dir,
)
from changewright.plans.skew import MAX_SLICES, skew_aware_join, measure_skew
from tests.support import to_multiset, configured, make_df, physical_plan

NUM_ROWS = 300_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """A DataFrame where key 0 has a third of the rows, all within one narrow range of `at`."""
    is_hot = col("id") % 3 == 0
    return spark.range(NUM_ROWS, numPartitions=8).select(
        when(is_hot, 0).otherwise(col("id") % 5000 + 1).alias("key"),
        when(is_hot, col("id")).otherwise(col("id") * 10**9).alias("at"),
    )


def max_partition_share(df) -> float:
    """Return the largest partition's row count as a fraction of NUM_ROWS.

    Hashing all columns stops the optimizer from pruning any step of the plan.
    """
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(row[1] for row in sizes_df.collect()) / NUM_ROWS


def test_only_large_and_frequent_keys_are_hot(skewed):
    skew = measure_skew(skewed, ["key"], "at")
    assert to_multiset(
        skewed.filter(skew.is_hot(["key"])).select("key").distinct()
    ) == to_multiset([(0,)])
    assert len(skew.cuts) == skew.slices - 1
    assert measure_skew(skewed.limit(9000), ["key"]).hot_hashes == ()
    assert measure_skew(skewed.limit(0), ["key"], "at").hot_hashes == ()


def test_small_sample_of_large_input_detects_hot_key(skewed, monkeypatch):
    monkeypatch.setattr("changewright.plans.skew.LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr("changewright.plans.skew.MAX_SAMPLED_ROWS", 200)
    with configured(skewed.sparkSession, {"spark.sql.shuffle.partitions": 100_000}):
        skew = measure_skew(skewed, ["key"], "at")
    assert skew.slices == MAX_SLICES
    assert len(skew.hot_hashes) == 1
    assert 100 < len(skew.cuts) < 300


def test_sizing_sample_from_proxy_table_avoids_counting_input(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("changewright.plans.skew.LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr("changewright.plans.skew.ROWS_PER_TASK", 1000)
    monkeypatch.setattr(skewed, "count", lambda: pytest.fail("the rows were counted"))
    skew = measure_skew(skewed, ["key"], "at", sized_like=spark.range(200_000))
    assert skew.slices == 200
    assert len(skew.hot_hashes) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_ordered_windows_match_python_reference(spark, either_plan, seed):
    rng = random.Random(seed)
    positions = rng.sample(range(-(2**61), 2**61), 300) + list(
        range(2**60, 2**60 + 300)
    )
    rows = [
        (rng.choice("aaaabbbcdefgh"), at, rng.choice([None] * 30 + [1, 2, 3, at]))
        for at in positions
    ]
    rows += [(key, None, 7) for key in "ac"]

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda r: (r[1] is not None, r[1]),
        )
        for index, row in enumerate(key_rows):
            prior_values = [
                value for _, _, value in key_rows[:index] if value is not None
            ]
            next_at = key_rows[index + 1][1] if index + 1 < len(key_rows) else None
            previous_value = prior_values[-1] if prior_values else None
            expected.append(
                (
                    *row,
                    previous_value,
                    next_at,
                    max(prior_values, default=None),
                    len(prior_values),
                )
            )

    window_functions = {
        "previous": previous("value"),
        "following": following("at"),
        "greatest": max_before("value"),
        "filled": count_before(col("value").isNotNull()),
    }
    df = make_df(spark, rows, "key string, at bigint, value bigint")
    assert to_multiset(
        with_ordered_windows(df, ["key"], ["at"], window_functions)
    ) == to_multiset(expected)


def test_ordered_windows_spread_hot_key_across_partitions(spark, skewed):
    with configured(spark, NO_COALESCE_CONF):
        ranked_df = with_ordered_windows(
            skewed, ["key"], ["at"], {"rank": count_before()}
        )
        assert max_partition_share(ranked_df) < 0.25
    assert ranked_df.filter(
        (col("key") == 0) & (col("rank") * 3 != col("at"))
    ).isEmpty()


def test_ordered_windows_use_single_shuffle_without_hot_keys(spark):
    df = spark.range(100).select((col("id") % 10).alias("key"), "id")
    plan = physical_plan(
        with_ordered_windows(df, ["key"], ["id"], {"rank": count_before()})
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, split_hot_keys, how):
    keys = [1] * 40 + [2] * 40 + [None] * 40 + list(range(3, 30))
    df = make_df(
        spark, [(key, at % 50) for at, key in enumerate(keys)] * 2, "key bigint, at int"
    )
    lookup_df = make_df(
        spark, [(key, f"#{key}") for key in (1, 4, 5, 99, None)], "key int, name string"
    )
    joined_df = skew_aware_join(df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_skew_aware_join_salts_hot_key_unless_lookup_is_broadcast(spark, skewed):
    lookup_df = spark.range(5001).select(
        col("id").alias("key"), col("id").alias("name")
    )
    assert "BroadcastHashJoin" in physical_plan(
        skew_aware_join(skewed, lookup_df, ["key"])
    )
    with configured(
        spark, {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": 100}
    ):
        assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
        assert max_partition_share(skew_aware_join(skewed, lookup_df, ["key"])) < 0.25
    with pytest.raises(ValueError, match="cannot be a full join"):
        skew_aware_join(skewed, lookup_df, ["key"], "full")


def test_skew_aware_join_preserves_and_spreads_duplicate_rows(spark, split_hot_keys):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=8).select(
        lit(1).alias("key"), create_map(lit("a"), lit("b")).alias("tags")
    )
    lookup_df = make_df(spark, [(1, "one")], "key int, name string")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(
            materialize(duplicates_df, "copies"), lookup_df, ["key"]
        )
        assert joined_df.count() == NUM_ROWS
        assert max_partition_share(joined_df.drop("tags")) < 0.6


def test_per_key_aggregates(spark, either_plan):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), ("b", None, "z")]
    df = make_df(spark, rows, "k string, at int, v string")
    latest_df = latest_per_key(df, ["k"], ["at"], size=count("*"))
    assert to_multiset(latest_df) == to_multiset(
        [("a", 2, None, 3), ("b", None, "z", 1)]
    )
    totals_df = with_group_totals(df, ["k"], size=count("*"))
    assert to_multiset(totals_df.select("k", "size")) == to_multiset(
        [("a", 3)] * 3 + [("b", 1)]
    )


def test_slices_scale_with_input_size_and_salts_with_key_frequency(skewed, monkeypatch):
    monkeypatch.setattr("changewright.plans.skew.LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr("changewright.plans.skew.ROWS_PER_TASK", 50)
    skew = measure_skew(skewed, ["key"])
    assert skew.slices == NUM_ROWS // 50 > MAX_SLICES
    assert to_multiset(skewed.select(skew.salts(["key"])).distinct()) <= to_multiset(
        [(1,), (4096,), (8192,)]
    )


def test_iteration_checkpoint_retains_only_latest_save(spark):
    checkpoint = IterationCheckpoint("test")
    first_df = checkpoint.save(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df = checkpoint.save(first_df.select((col("id") + 1).alias("id")))
    assert to_multiset(second_df) == to_multiset([(1,), (2,), (3,)])
    assert not first_file.parent.exists()
    assert urlparse(get_checkpoint_dir(spark)).path in second_df.inputFiles()[0]


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_fake_session({SHARED_FOLDER_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_dir(make_fake_session({}))


@pytest.mark.parametrize("max_ranges", [1, 4, 256])
def test_ranges_cover_all_values_and_exclude_widest_gaps(spark, max_ranges):
    extremes_df = make_df(spark, [(-(2**63),), (2**63 - 1,), (None,)], "id bigint")
    values_df = spark.range(3000).select(xxhash64("id").alias("id")).union(extremes_df)
    ranges = compute_covering_ranges(values_df, col("id"), max_ranges)
    assert (
        len(ranges) == max_ranges
        and values_df.filter(in_ranges("id", ranges)).count() == 3002
    )

    clustered_df = spark.range(9000).filter("id in (3, 4, 800) or id >= 5000")
    ranges = compute_covering_ranges(clustered_df, col("id"), 3)
    assert ranges == [(3, 4), (800, 800), (5000, 8999)]
    assert to_multiset(
        spark.range(-5, 9999).filter(in_ranges("id", ranges))
    ) == to_multiset(clustered_df)
    assert compute_covering_ranges(clustered_df.limit(0), col("id")) == []
