"""Tests for comma-delimited files: escaping, field limits, sidecars and schema evolution."""

import re

import pytest

from changewright.functions.delimited import MAX_CSV_FIELDS
from changewright.jobs.evolving import merge_layouts_job
from changewright.jobs.flatten import flatten_job
from changewright.jobs.screening import QUARANTINE
from changewright.operators.directories import flatten_directories, union_by_names
from changewright.sources.landing import DirectoryLanding
from changewright.sources.readers import read_comma_files
from changewright.sources.sidecars import find_layouts
from tests.support import (
    generate_all_strings,
    to_multiset,
    configured,
    physical_plan,
    write_files,
)


def test_backslash_escaped_values_round_trip(spark, tmp_path):
    values = generate_all_strings('"\\, a', 4)
    escaped = (re.sub(r'["\\]', r"\\\g<0>", value) for value in values)
    write_files(
        tmp_path, {"a.csv": [f'"{text}",,plain\\,"{text}"' for text in escaped]}
    )
    records_df = read_comma_files(spark, [tmp_path], list("abcde"), escape="\\").drop(
        "fileName"
    )
    assert to_multiset(records_df) == to_multiset(
        (v or None, None, "plain\\", v or None, None) for v in values
    )


def test_line_with_too_many_fields_is_truncated(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ['"a,""b",,c' + ",x" * MAX_CSV_FIELDS, "1,2,3,4"]})
    records_df = read_comma_files(spark, [tmp_path], list("abc")).drop("fileName")
    assert to_multiset(records_df) == to_multiset(
        [('a,"b', None, "c"), ("1", "2", "3")]
    )


def test_data_file_can_share_name_with_sidecar_in_another_directory(spark, tmp_path):
    write_files(
        tmp_path,
        {"schemas/roster.csv": ["a,b,c,d,e,f"], "in/roster.csv": ["1,I,,,x,y"]},
    )
    inputs = [tmp_path / "in", tmp_path / "schemas"]
    flattened_df = flatten_job(spark, inputs, f"{tmp_path}/schemas/roster.csv")
    assert to_multiset(flattened_df) == to_multiset([("1|I|x|y|roster.csv",)])


@pytest.mark.parametrize("read", [flatten_directories, union_by_names])
def test_sidecar_join_does_not_shuffle_data_above_broadcast_threshold(
    spark, tmp_path, read
):
    files = {"meta.dat": ["a,b,c,d,e,f"], "a.csv": ["1,I,,,x,y"] * 20_000}
    write_files(
        tmp_path,
        {f"in{n}/{name}": lines for n in (1, 2) for name, lines in files.items()},
    )
    landing = DirectoryLanding(spark, [tmp_path / "in1", tmp_path / "in2"])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        result_df = read(landing.lines(), find_layouts(landing))
        plan = physical_plan(result_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert result_df.count() == 40_000


def test_merge_preserves_columns_missing_from_update_schema(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "old/meta.dat": ["seq,op,pre_no,pre_town,post_no,post_town"],
            "old/a.csv": [
                "5,U,1,x,1,Oslo",
                "6,U,2,x,9,Bonn",
                "7,I,,,3,Pisa",
                "8,U,7,x,7,",
                "x,I,,,5,y",
            ],
            "new/meta.dat": ["seq,op,pre_no,post_badge,post_no,post_city"],
            "new/a.csv": [
                *(f'{n},I,,"b,{n}",{n},Rome' for n in (1, 2, 3, 4)),
                "9,D,4,,,",
                "1,I",
                " ",
            ],
            "bare/a.csv": ["1,I,,,6,y"],
        },
    )
    inputs = [tmp_path / name for name in ("old", "new", "bare")]
    for _ in range(2):
        table = merge_layouts_job(
            spark, inputs, f"{tmp_path}/out", ["no"], {"city": "town"}
        )
        assert table.read().columns == ["no", "badge", "town", "last_seq"]
        assert to_multiset(table.read()) == to_multiset(
            [
                ("1", "b,1", "Oslo", 5),
                ("9", None, "Bonn", 6),
                ("3", None, "Pisa", 7),
                ("7", None, None, 8),
            ]
        )
    assert to_multiset(table.read(QUARANTINE).select("line", "reason")) == to_multiset(
        [("x,I,,,5,y", "seq"), ("1,I", "width"), ("1,I,,,6,y", "layout")]
    )
