"""Tests for the flatten job on files. All personal data is synthetic."""

import io

import pytest

from changewright.jobs.flatten import (
    flatten_directories_job,
    flatten_job,
    read_drifted_directories,
)
from changewright.layout import Mode
from tests.support import (
    to_multiset,
    list_data_files,
    physical_plan,
    write_files,
    read_output_lines,
)

HEADER = "seq,op,pre_no,pre_name,pre_town,pre_road, no, name, town, road"
RECORDS = ['1,I,,,,,7,"Vole, Ida", Elm,', "2,U,7,Ida, Elm, Oak way,7,Ida, Ash, Oak way"]


@pytest.fixture
def inputs(tmp_path):
    write_files(
        tmp_path,
        {
            "names.txt": [HEADER],
            "in1/meta.dat": [HEADER],
            "in1/a.csv": [HEADER, "", *RECORDS],
            "in2/meta.dat": [HEADER.replace(" ", "")],
            "in2/b.csv": [RECORDS[1], "3,D"],
        },
    )
    return [str(tmp_path / "in1"), str(tmp_path / "in2")]


EXPECTED = [
    "1|I|7|Vole, Ida| Elm|a.csv",
    "2|U| Elm| Oak way|7|Ida| Ash| Oak way|a.csv",
    "2|U| Elm| Oak way|7|Ida| Ash| Oak way|b.csv",
    "3|D|b.csv",
    "seq|op|pre_town|pre_road| no| name| town| road|a.csv",
]


def lines_of(flattened_df):
    return sorted(row.monolith for row in flattened_df.collect())


def test_flattens_records_without_shuffle(spark, tmp_path, inputs):
    report = io.StringIO()
    flattened_df = flatten_job(
        spark, " ".join(inputs), f"{tmp_path}/names.txt", report=report
    )
    assert lines_of(flattened_df) == EXPECTED
    assert "monolith: string (nullable = false)" in report.getvalue()
    assert all(line in report.getvalue() for line in EXPECTED)
    assert "Exchange" not in physical_plan(flattened_df)


def test_default_sidecars_must_exist_and_match(spark, tmp_path, inputs):
    assert lines_of(flatten_job(spark, inputs[::-1])) == EXPECTED
    write_files(tmp_path, {"in2/meta.dat": ["a,b,c,d,e,f"], "in3/c.csv": RECORDS})
    with pytest.raises(ValueError, match="disagree"):
        flatten_job(spark, inputs)
    with pytest.raises(FileNotFoundError, match="meta.dat"):
        flatten_job(spark, [inputs[0], str(tmp_path / "in3")])


def test_null_marker_preserves_after_image_positions(spark, inputs):
    flattened_df = flatten_job(
        spark, inputs, mode=Mode.IMAGES, delimiter="^", null_marker="?"
    )
    assert {len(line.split("^")) for line in lines_of(flattened_df)} == {7}
    assert {"1^I^7^Vole, Ida^ Elm^?^a.csv", "3^D^?^?^?^?^b.csv"} <= set(
        lines_of(flattened_df)
    )


def test_writes_single_text_file(spark, tmp_path, inputs):
    result_df = flatten_job(
        spark, inputs, output=str(tmp_path / "out"), single_file=True
    )
    assert len(list_data_files(tmp_path / "out")) == 1
    assert read_output_lines(tmp_path / "out") == lines_of(result_df) == EXPECTED
    with pytest.raises(FileExistsError):
        flatten_job(spark, inputs, output=str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("names", "mode", "error"),
    [
        (None, Mode.MIDPOINT, FileNotFoundError),
        ("a,b,c,d,e", Mode.MIDPOINT, ValueError),
        ("a,b,c,d,e,f,g", Mode.IMAGES, ValueError),
    ],
)
def test_missing_or_invalid_sidecar_fails_job(
    spark, tmp_path, inputs, names, mode, error
):
    write_files(tmp_path, {"other": [names]} if names else {})
    with pytest.raises(error):
        flatten_job(spark, inputs, f"{tmp_path}/other", mode=mode)


@pytest.fixture
def drifted(tmp_path):
    write_files(
        tmp_path,
        {
            "old/fields": ["seq,op,a,b,c,d"],
            "old/x.csv": ["1,I,a1,b1,c1,d1,cut"],
            "new/fields": ["seq,op,d,c,B,a,e,f"],
            "new/y.csv": ["2,U,d2,c2,B2,a2,,f2"],
            "bare/z.csv": ["3,D"],
        },
    )
    return [str(tmp_path / name) for name in ("old", "new", "bare")]


def test_each_directory_uses_its_own_sidecar(
    spark, tmp_path, drifted, either_plan, caplog
):
    output = tmp_path / "out"
    flattened_df = flatten_directories_job(
        spark, drifted, str(output), sidecar_name="fields", single_file=True
    )
    line_by_directory = {
        row.directory.rsplit("/", 1)[1]: row.monolith for row in flattened_df.collect()
    }
    assert line_by_directory == {
        "old": "1|I|a1|b1|c1|d1|x.csv",
        "new": "2|U|c2|B2|a2|f2|y.csv",
    }
    assert "/bare: it has no fields" in caplog.text
    assert [path.suffix for path in list_data_files(output)] == [".parquet"]


def test_directory_with_too_few_columns_fails_job(spark, tmp_path, drifted):
    write_files(tmp_path, {"bare/fields": ["a,b,c"]})
    with pytest.raises(ValueError, match="bare: width 3 is below 6"):
        flatten_directories_job(
            spark, drifted, str(tmp_path / "out"), sidecar_name="fields"
        )
    assert not (tmp_path / "out").exists()


def test_drifted_schemas_are_matched_by_exact_column_name(spark, tmp_path, drifted):
    columns = ["seq", "a", "b", "f", "g"]
    selected_df = read_drifted_directories(
        spark, drifted, columns, sidecar_name="fields"
    )
    assert to_multiset(selected_df) == to_multiset(
        [("1", "a1", "b1", None, None, "x.csv"), ("2", "a2", None, "f2", None, "y.csv")]
    )
    all_columns_df = read_drifted_directories(spark, drifted[:1], sidecar_name="fields")
    assert all_columns_df.columns == ["seq", "op", "a", "b", "c", "d", "fileName"]

    write_files(tmp_path, {"bare/fields": ["seq,op,SEQ"]})
    with pytest.raises(ValueError, match="repeats the name"):
        read_drifted_directories(spark, drifted, sidecar_name="fields")
