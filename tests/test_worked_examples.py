"""Tests for audits, totals and reconciliation on small synthetic inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from changewright.functions.values import to_amount
from changewright.layout import Mode, RecordLayout, SourceTable
from changewright.operators import (
    change_log,
    file_audits,
    history,
    key_audits,
    monitoring,
    totals,
    unloads,
    wide,
)
from changewright.operators.directories import detect_schema_drift
from changewright.sources.records import read_records
from changewright.sources.sidecars import parse_declared_fields
from tests.logs import ITEMS, NULL_IMAGE, Change, make_changes_df
from tests.support import to_multiset, make_df, md5, numbered_lines

MONDAY = datetime(2024, 3, 4, 23, 59)
TUESDAY = datetime(2024, 3, 5)
INSERT_CHANGE = Change(1, MONDAY, "I", NULL_IMAGE, ("a", "1", "new", "10.50"), 1)
LOG = [
    INSERT_CHANGE,
    INSERT_CHANGE,
    Change(2, MONDAY, "I", NULL_IMAGE, ("b", "1", None, "n/a"), 2),
    Change(3, TUESDAY, "U", ("a", "1", "new", "10.50"), ("a", "1", "paid", None), 2),
    Change(4, TUESDAY, "D", ("b", "1", None, "n/a"), NULL_IMAGE, 3),
    Change(5, TUESDAY, "u", ("a", "1", "paid", None), ("a", "1", "lost", "1"), 3),
]
ROW_SCHEMA = "order_no string, line_no string, status string, amount string"
IMAGES = RecordLayout(10, mode=Mode.IMAGES, key_count=2)


def lines_of(spark, *lines):
    return numbered_lines(spark, {"in/a.csv": list(lines)})


def test_measure_cleansing_impact(spark):
    lines_df = lines_of(spark, '"a"|" "|x|cut', ' b"c |', " ")
    assert to_multiset(
        file_audits.measure_cleansing_impact(lines_df, 3)
    ) == to_multiset([(0, 0, 2, 0, 1, 5), (1, 1, 1, 1, 0, 3), (2, 1, 0, 0, 0, 0)])


def test_key_count_check(spark):
    df = make_df(
        spark,
        [("a", "1"), ("a", "1"), ("a", "2"), (None, "1"), ("null", "2")],
        "x string, y string",
    )
    assert to_multiset(key_audits.key_count_check(df, ["x", "y"])) == to_multiset(
        [(1, 2, 2, 3, 3), (2, 4, 1, 1, 2)]
    )


def test_find_hash_collisions(spark):
    lines_df = lines_of(
        spark, "t|1|I|u||||a~b|c|", "t|2|D|u|a|b~c", "t|3|D|u|a|b~c", "t|4|D|u|x~y|z"
    )
    collisions_df = key_audits.find_hash_collisions(
        read_records(lines_df, 10), IMAGES, ["first", "second"]
    )
    assert to_multiset(collisions_df) == to_multiset(
        [(md5("a~b~c"), "a~b", "c", 1, 2), (md5("a~b~c"), "a", "b~c", 2, 2)]
    )


def test_build_hash_migration_map(spark):
    lines_df = lines_of(
        spark, *(f"t|1|D|u|{pair}" for pair in ("a|x", "a|x", "a|y", "b|y"))
    )
    old_layout = RecordLayout(12, key_count=1)
    new_layout = RecordLayout(12, mode=Mode.IMAGES, key_count=1)
    assert to_multiset(
        key_audits.build_hash_migration_map(
            read_records(lines_df, 12), old_layout, new_layout
        )
    ) == to_multiset(
        [
            (md5("x"), md5("a"), 2, 1, 2),
            (md5("y"), md5("a"), 1, 2, 2),
            (md5("y"), md5("b"), 1, 2, 1),
        ]
    )


def test_bucket_checksums_and_unload_key_hash(spark):
    df = make_df(spark, [("a", None, "new", "1"), ("a", None, "", None)], ROW_SCHEMA)
    expected_checksum = int(md5("a~null~new~1")[:8], 16) + int(
        md5("a~null~~null")[:8], 16
    )
    assert to_multiset(unloads.compute_bucket_checksums(df, ITEMS)) == to_multiset(
        [(md5("a~null")[:2], 2, expected_checksum)]
    )
    keyed_df = unloads.with_unload_key_hash(df, ITEMS).select("key_text", "pk_hash")
    assert to_multiset(keyed_df) == to_multiset([("a~null", md5("a~null"))] * 2)


def test_find_changed_cells(spark):
    lines_df = lines_of(
        spark, 't|1|U|u|k|" x"|y|k|x|', "t|2|I|u|k|x|y|k|z|z", "t|3|U|u|k|x|y|K|x|y"
    )
    assert to_multiset(
        wide.find_changed_cells(lines_df, IMAGES, ["no"])
    ) == to_multiset(
        [("in/a.csv", 1, 2, "k", "y", None), ("in/a.csv", 3, 0, "k", "k", "K")]
    )


def test_profile_columns(spark):
    images = ['-7|1|2024-02-29|2023-02-29|" "', '"12"|0.5||2024-01-01|']
    lines_df = lines_of(
        spark, *(f"t|1|I|u||||||{image}" for image in images), "t|2|D|u||||||x|x|x|x|x"
    )
    assert to_multiset(
        wide.profile_columns(lines_df, RecordLayout(14, mode=Mode.IMAGES))
    ) == to_multiset(
        [
            (0, 2, 0, 2, "integer"),
            (1, 2, 0, 3, "decimal"),
            (2, 1, 1, 10, "date"),
            (3, 2, 0, 10, "string"),
            (4, 0, 2, None, "empty"),
        ]
    )


def test_daily_deltas(spark):
    monday = MONDAY.date()
    tuesday = TUESDAY.date()
    amount = Decimal("10.50")
    assert to_multiset(
        totals.daily_deltas(make_changes_df(spark, LOG), "status", "amount")
    ) == to_multiset(
        [
            (monday, "new", 1, amount, 1, amount),
            (monday, "(none)", 1, 0, 1, 0),
            (tuesday, "new", -1, -amount, 0, 0),
            (tuesday, "paid", 1, 0, 1, 0),
            (tuesday, "(none)", -1, 0, 0, 0),
        ]
    )


def test_column_changes(spark):
    column_changes_df = change_log.column_changes(
        make_changes_df(spark, LOG * 2), ITEMS
    )
    assert to_multiset(column_changes_df.drop("changed_at", "db_user")) == to_multiset(
        [(3, "status", "a", "1", "new", "paid"), (3, "amount", "a", "1", "10.50", None)]
    )


def test_typed_after_images(spark):
    typed_df = change_log.typed_after_images(
        make_changes_df(spark, LOG), ITEMS, {"amount": to_amount}
    )
    assert to_multiset(typed_df.select("seq", "amount", "bad_fields")) == to_multiset(
        [(1, Decimal("10.50"), []), (2, None, ["amount"]), (3, None, [])]
    )


def test_latest_change_per_hash_and_hot_keys(spark):
    changes_df = make_changes_df(spark, LOG)
    latest_df = change_log.latest_change_per_hash(changes_df, ITEMS)
    assert to_multiset(
        latest_df.select("pk_hash", "seq", "op", "status", "records")
    ) == to_multiset([(md5("a~1"), 5, "u", "lost", 3), (md5("b~1"), 4, "D", None, 2)])
    assert to_multiset(monitoring.find_hot_keys(changes_df, ITEMS, 1)) == to_multiset(
        [(1, md5("a~1"), 3, 0.6, MONDAY, TUESDAY)]
    )


def test_daily_operation_counts(spark):
    counts_df = monitoring.daily_operation_counts(
        {"items": make_changes_df(spark, LOG)}
    )
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    assert to_multiset(counts_df.drop("feed")) == to_multiset(
        [
            (monday, "I", 3, 2, 2, 1, 2),
            (monday, "all", 3, 2, 2, 1, 2),
            (tuesday, "U", 1, 1, 1, 3, 3),
            (tuesday, "D", 1, 1, 1, 4, 4),
            (tuesday, "other", 1, 1, 1, 5, 5),
            (tuesday, "all", 3, 3, 2, 3, 5),
        ]
    )


def test_reconcile_manifest(spark):
    changes_df = make_changes_df(
        spark, [*LOG, *(INSERT_CHANGE._replace(seq=n, file_id=n) for n in (6, 7))]
    )
    manifest_rows = [(1, "a", 1), (2, "b", 2), (3, "c", 1), (4, "d", 1), (6, "e", None)]
    manifest_df = make_df(
        spark, manifest_rows, "file_id bigint, path string, declared_rows bigint"
    )
    verdict_by_file_id = dict(
        monitoring.reconcile_manifest(changes_df, manifest_df)
        .select("file_id", "verdict")
        .collect()
    )
    assert verdict_by_file_id == {
        1: "repeated",
        2: "ok",
        3: "over",
        4: "short",
        6: "undeclared",
        7: "unlisted",
    }


def test_parse_declared_fields(spark):
    sidecars = {
        "x/meta.dat": [" ", " a ,,A", "b"],
        "y/meta.csv": ["name|type", "", " a|text", "|text"],
    }
    assert to_multiset(
        parse_declared_fields(numbered_lines(spark, sidecars))
    ) == to_multiset(
        [
            ("x/meta.dat", 0, "a", None),
            ("x/meta.dat", 1, None, "empty"),
            ("x/meta.dat", 2, "A", "repeated"),
            ("y/meta.csv", 0, " a", None),
            ("y/meta.csv", 1, None, "empty"),
        ]
    )


def test_detect_schema_drift(spark):
    lines_df = numbered_lines(
        spark, {"in1/a": ["x", " ", "y"], "in2/a": ["x"], "bare/a": ["x"]}
    )
    directory_schemas = [("in1", ["a", "c", "z"]), ("in2", ["a", "b", "c", "d"])]
    schemas_df = make_df(
        spark, directory_schemas, "directory string, names array<string>"
    )
    assert to_multiset(
        detect_schema_drift(lines_df, schemas_df, list("abcd"))
    ) == to_multiset(
        [
            ("in1", 1, "b", "c", "moved", 2),
            ("in1", 2, "c", "z", "new", 2),
            ("in1", 3, "d", None, "missing", 2),
        ]
    )


def test_reconcile(spark):
    replica_df = make_df(
        spark,
        [("a", "1", "new", None), ("b", "1", "new", "1"), ("c", "1", None, None)],
        ROW_SCHEMA,
    )
    source_df = make_df(
        spark,
        [("a", "1", "New", "1"), ("c", "1", None, None), ("d", "1", None, None)],
        ROW_SCHEMA,
    )
    assert to_multiset(unloads.reconcile(replica_df, source_df, ITEMS)) == to_multiset(
        [
            ("a", "1", "different", ["amount", "status"]),
            ("b", "1", "extra", []),
            ("d", "1", "missing", []),
        ]
    )


def test_join_current(spark):
    child_images = [
        (order_no, "1", status, None)
        for order_no, status in zip("abc", ["new", "gone", None])
    ]
    inserts = [
        Change(seq, MONDAY, "I", NULL_IMAGE, image, 1)
        for seq, image in enumerate(child_images)
    ]
    parent_changes_df = make_df(
        spark,
        [
            (1, "I", None, "new", "open"),
            (2, "I", None, "gone", "old"),
            (3, "D", "gone", None, None),
        ],
        "seq bigint, op string, pre_status string, post_status string, post_label string",
    )
    status_table = SourceTable(("status",), ("label",))
    joined_df = history.join_current(
        make_changes_df(spark, inserts), ITEMS, parent_changes_df, status_table
    )
    assert to_multiset(
        joined_df.select("order_no", "label", "orphan", "last_seq")
    ) == to_multiset(
        [("a", "open", False, 0), ("b", None, True, 1), ("c", None, False, 2)]
    )
