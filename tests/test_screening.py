"""Tests for validation, repair and file audits, using deliberately corrupted synthetic lines."""

import pytest

from changewright.jobs.screening import (
    QUARANTINE,
    drop_resent_job,
    files_to_table_job,
    repair_job,
    validated_change_key_job,
)
from changewright.layout import SourceTable
from changewright.operators.file_audits import (
    find_duplicate_files,
    find_image_width,
    audit_line_widths,
)
from tests.support import to_multiset, md5, numbered_lines, write_files

CHANGED_AT = "2024-01-01 10:00:00"
TABLE = SourceTable(("no",), ("name",))


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    invalid_lines = {
        f"{CHANGED_AT}|1|I|etl|||7": "width",
        f"{CHANGED_AT}|x|i|etl|||7|Ida": "op",
        f"{CHANGED_AT}|1||etl|||7|Ida": "op",
        "never|x|I|etl|||7|Ida": "seq",
        "2024-02-30 10:00:00|1|I|etl||||Ida": "time",
        f'{CHANGED_AT}|1|U|etl|" "|Ida|7|Ida': "key",
    }
    write_files(
        tmp_path,
        {"in/a.csv": [f'"{CHANGED_AT}"|1|I|etl|||"7 "|Ida', "", *invalid_lines]},
    )
    output = tmp_path / "out"
    validated_change_key_job(spark, [tmp_path / "in"], str(output), 1, 8)

    accepted_df = spark.read.parquet(f"{output}/outcome=accepted")
    assert to_multiset(accepted_df) == to_multiset(
        [(CHANGED_AT, "1", "I", "etl", "7", "Ida", "a.csv", md5("7"), None, None)]
    )
    quarantined_df = spark.read.parquet(f"{output}/outcome=quarantined")
    assert to_multiset(
        quarantined_df.select("line", "reason", "fileName", "pk_hash")
    ) == to_multiset(
        (line, reason, "a.csv", None) for line, reason in invalid_lines.items()
    )


@pytest.mark.parametrize("name", ["line", "reason", "outcome", "pk_hash"])
def test_rejects_reserved_validation_column_names(spark, tmp_path, name):
    write_files(tmp_path, {"in/meta.csv": ["column", *"abcde", name]})
    with pytest.raises(ValueError, match=f"must not be called {name}"):
        validated_change_key_job(
            spark,
            [tmp_path / "in"],
            f"{tmp_path}/out",
            1,
            sidecar=f"{tmp_path}/in/meta.csv",
        )


def test_repair_reassembles_multiline_records_per_file(spark, tmp_path, either_plan):
    write_files(
        tmp_path,
        {
            "in/a.csv": ['"2024-01"|"one', "", "two", 'three"|"x|y"', '2024-02|"cut'],
            "in/b.csv": ["", 'off"|z', "more", ' "2024-03"||'],
        },
    )
    records_df = repair_job(spark, [tmp_path / "in"], str(tmp_path / "out"), 3)
    assert to_multiset(records_df.drop("path")) == to_multiset(
        [
            (1, 3, ["2024-01", "one two three", "x|y"], True, "accepted"),
            (5, 1, ["2024-02", "cut"], False, "quarantined"),
            (2, 2, ["off|z more"], False, "quarantined"),
            (4, 1, ["2024-03", None, None], True, "accepted"),
        ]
    )


def test_deduplication_keeps_first_occurrence(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/b.csv": ["t|1|I|x", "t|2|I|x", "t|1|I|x"],
            "in/a.csv": ["t|02|I|x", 't|1|I|" x"', "t|3"],
        },
    )
    deduplicated_df = drop_resent_job(
        spark, [tmp_path / "in"], str(tmp_path / "out"), 4
    )
    assert to_multiset(deduplicated_df.drop("path")) == to_multiset(
        [(1, 2, 't|1|I|" x"', 3, 2, False), (2, 1, "t|02|I|x", 2, 2, True)]
    )


def test_files_to_table_job_is_idempotent(spark, tmp_path):
    lines = [
        "t|10|U|etl|1|Ida|2|Ida",
        "t|9|I|etl|||1|Ida",
        "t|11|I|etl|||3|Cy",
        "t|11|I|etl|||3|Bo",
        "t|12|X|etl|||4|Di",
        "t|13|I|etl|||4",
    ]
    write_files(tmp_path, {"in/a.csv": [*lines, ""], "in/again.csv": lines[:2]})
    for _ in range(2):
        table = files_to_table_job(
            spark, [tmp_path / "in"], str(tmp_path / "out"), TABLE
        )
        assert to_multiset(table.read()) == to_multiset(
            [("2", "Ida", 10, md5("2")), ("3", "Cy", 11, md5("3"))]
        )
        assert to_multiset(
            table.read(QUARANTINE).select("line", "reason")
        ) == to_multiset([(lines[4], "op"), (lines[5], "width")])


def test_repair_option_recovers_multiline_changes(spark, tmp_path):
    lines = [
        f"{CHANGED_AT}|1|I|etl|||1|Ida",
        f'{CHANGED_AT}|2|U|etl|1|Ida|1|"Ida',
        'a|b"',
        f"{CHANGED_AT}|3|D|etl|1",
    ]
    write_files(tmp_path, {"in/a.csv": lines})
    table = files_to_table_job(
        spark, [tmp_path / "in"], str(tmp_path / "out"), TABLE, repair=True
    )
    assert to_multiset(table.read()) == to_multiset([("1", "Ida a|b", 2, md5("1"))])
    assert to_multiset(
        table.read(QUARANTINE).select("line_no", "reason")
    ) == to_multiset([(4, "width")])


def test_wide_table_stores_unnamed_fields_in_array(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": ['t|1|I|etl|||||1|" a"|""|c']})
    table = files_to_table_job(
        spark, [tmp_path / "in"], str(tmp_path / "out"), TABLE, width=12
    )
    assert to_multiset(table.read()) == to_multiset(
        [("1", ["a", None, "c"], 1, md5("1"))]
    )


def test_duplicate_files_must_match_in_line_order_and_count(spark, either_plan):
    long_file_lines = [str(number) for number in range(200)]
    files = {
        "b": ["x", "y", ""],
        "a": ["x", "y", ""],
        "swapped": ["y", "x", ""],
        "shorter": ["x", "y"],
        "xx": ["x", "x"],
        "yy": ["y", "y"],
        "long": long_file_lines,
        "long again": long_file_lines,
        "long rotated": long_file_lines[1:] + long_file_lines[:1],
    }
    assert to_multiset(
        find_duplicate_files(numbered_lines(spark, files))
    ) == to_multiset(
        [
            ("a", "a", 2, 3),
            ("b", "a", 2, 3),
            ("long", "long", 2, 200),
            ("long again", "long", 2, 200),
        ]
    )


def test_ragged_lines_are_counted_per_file(spark):
    lines_df = numbered_lines(spark, {"a": ["1|2", "1", '"|"|3', " "], "blank": [""]})
    assert to_multiset(audit_line_widths(lines_df, 2)) == to_multiset(
        [("a", 1, 1, 1, 1, 1, 3), ("blank", 1, 0, 0, 0, None, None)]
    )


def test_infers_image_width_from_updates(spark):
    updates = [f"t|{n}|U|etl|k{n}|a|b{n}|k{n}|a|c" for n in range(5)]
    scores_df = find_image_width(numbered_lines(spark, {"a": updates}), 10)
    assert to_multiset(scores_df.filter("best").drop("best")) == to_multiset(
        [(3, 15, 10, 2 / 3)]
    )
