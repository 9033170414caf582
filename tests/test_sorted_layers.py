"""Tests for point lookups of many scattered keys in a sorted table."""

from pyspark.sql.functions import xxhash64

from changewright.sinks import arrangements
from changewright.sinks.arrangements import PAGE_ROWS, Sorted
from changewright.sinks.versioned import ROWS, VersionedTable
from tests.support import scanned_rows


def test_large_table_lookup_prunes_pages_when_keys_exceed_filter_limit(
    spark, tmp_path, monkeypatch
):
    n_rows, n_keys = 6_000_000, 1500
    table = VersionedTable(spark, str(tmp_path), Sorted(xxhash64("id")))
    table.commit(append={ROWS: spark.range(n_rows)})
    keys_df = spark.range(0, n_rows, n_rows // n_keys)
    single_scan_row_count = scanned_rows(table.read_near(keys_df))

    monkeypatch.setattr(arrangements, "BYTES_PER_SCAN", 1024**2)
    pruned_df = table.read_near(keys_df)
    assert (
        scanned_rows(pruned_df) < 1.2 * n_keys * PAGE_ROWS < single_scan_row_count / 3
    )
    assert pruned_df.join(keys_df, "id", "left_semi").count() == n_keys
    assert table.read_near(keys_df.limit(0)).collect() == []
