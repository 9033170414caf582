"""Tests for reading files from disk, using synthetic data."""

import gzip

import pytest

from changewright.functions.delimited import COMMA
from changewright.jobs.archive import archive_files_job
from changewright.jobs.change_key import change_key_job
from changewright.jobs.flatten import flatten_job
from changewright.sources.landing import DirectoryLanding
from changewright.sources.readers import read_comma_files, read_pipe_files
from changewright.sources.records import infer_width, read_records
from changewright.sources.sidecars import (
    find_layouts,
    read_line_sidecar,
    read_row_sidecar,
)
from tests.support import (
    to_multiset,
    configured,
    numbered_lines,
    physical_plan,
    write_files,
)


def collect_file_names_and_lines(lines_df):
    return to_multiset(read_records(lines_df, 1))


def test_reads_directories_in_single_scan_and_keeps_duplicates(spark, tmp_path):
    write_files(
        tmp_path, {"in1/a.csv": ["x", "x"], "in2/a.csv": ["x"], "in2/b.csv": ["y"]}
    )
    from_list_df = DirectoryLanding(spark, [tmp_path / "in1", tmp_path / "in2"]).lines()
    from_string_df = DirectoryLanding(
        spark, f" {tmp_path}/in2\n\t{tmp_path}/in1 "
    ).lines()
    expected = to_multiset([("x", "a.csv")] * 3 + [("y", "b.csv")])
    assert (
        collect_file_names_and_lines(from_list_df)
        == collect_file_names_and_lines(from_string_df)
        == expected
    )
    assert physical_plan(from_list_df).count("FileScan") == 1
    assert DirectoryLanding(spark, [tmp_path / "in1"] * 2).lines().count() == 4


def test_sidecars_are_excluded_from_data_files(spark, tmp_path):
    write_files(
        tmp_path,
        {name: ["x"] for name in ("a.csv", "meta.dat", "meta.csv", "my names")},
    )
    landing = DirectoryLanding(spark, [tmp_path], ["my names"])
    assert collect_file_names_and_lines(landing.lines()) == to_multiset(
        [("x", "a.csv")]
    )
    assert [row.path.rsplit("/", 1)[1] for row in landing.files().collect()] == [
        "a.csv"
    ]


@pytest.mark.parametrize(
    ("escaped", "expected"), [(False, "a b+[c]%.csv"), (True, "a%20b+%5Bc%5D%25.csv")]
)
def test_file_names_with_special_characters(spark, tmp_path, escaped, expected):
    write_files(tmp_path, {"a b+[c]%.csv": ["x"]})
    landing = DirectoryLanding(spark, [tmp_path], escaped_names=escaped)
    assert collect_file_names_and_lines(landing.lines()) == to_multiset(
        [("x", expected)]
    )
    assert to_multiset(landing.lines_of(landing.files())) == to_multiset(
        landing.lines()
    )


def test_reads_subdirectories_only_when_recursive(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ["x"], "old/b.csv": ["y"]})
    assert DirectoryLanding(spark, [tmp_path]).lines().count() == 1
    assert DirectoryLanding(spark, [tmp_path], recursive=True).lines().count() == 2


def test_handles_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfx\r\ny")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"z\n"))
    lines_df = DirectoryLanding(spark, [tmp_path]).lines()
    assert collect_file_names_and_lines(lines_df) == to_multiset(
        [("x", "a.csv"), ("y", "a.csv"), ("z", "b.csv.gz")]
    )


def test_listing_files_and_reading_sidecars_does_not_open_data_files(spark, tmp_path):
    write_files(
        tmp_path, {"meta.dat": ["a,b"], "unreadable.csv.gz": ["not compressed"]}
    )
    landing = DirectoryLanding(spark, [tmp_path])
    assert landing.files().count() == 1
    assert list(find_layouts(landing).variants.values()) == [["a", "b"]]


def test_requires_at_least_one_input_directory(spark):
    with pytest.raises(ValueError, match="no input directory"):
        DirectoryLanding(spark, " ")


def test_archived_lines_are_numbered_across_splits(spark, tmp_path, either_plan):
    files = {
        "in/big.csv": [f"{n % 7}" * (n % 3) for n in range(3000)],
        "in/small.csv": ["b", "a"],
    }
    write_files(tmp_path, files)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        archive = archive_files_job(spark, [tmp_path / "in"], str(tmp_path / "archive"))
    archived_rows = archive.numbered_lines().collect()
    actual = [("in/" + path.rsplit("/", 1)[1], *rest) for path, *rest in archived_rows]
    assert to_multiset(actual) == to_multiset(numbered_lines(spark, files))


def test_pipe_records_keep_quotes_and_split_on_quoted_delimiters(spark):
    lines_df = numbered_lines(
        spark, {"d/f": ['"a|b"| c ', "", " \t", '""|', "1|2|3|4", "\x00x|\x00"]}
    )
    assert to_multiset(read_records(lines_df, 3, keep=())) == to_multiset(
        [
            ('"a', 'b"', " c "),
            ('""', None, None),
            ("1", "2", "3"),
            ("\x00x", "\x00", None),
        ]
    )


def test_comma_records_strip_quotes_and_keep_whitespace(spark):
    lines_df = numbered_lines(spark, {"d/f": ['"a,b", c ,""', "k,v.1", " ", "1,2,3,4"]})
    records_df = read_records(lines_df, ["k", "v.1", "`w`"], COMMA)
    assert records_df.columns == ["k", "v.1", "`w`", "fileName"]
    assert to_multiset(records_df) == to_multiset(
        [("a,b", " c ", None, "f"), ("k", "v.1", None, "f"), ("1", "2", "3", "f")]
    )


def test_readers_use_explicit_sidecar_or_positional_column_names(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "pipe/a.csv": ['"1"|x', "2|"],
            "pipe/fields": ["column", "no", "name"],
            "comma/a.csv": ['"1",x'],
            "comma/meta.dat": ["no, name"],
        },
    )
    pipe_dir, sidecar, comma_dir = (
        str(tmp_path / name) for name in ("pipe", "pipe/fields", "comma")
    )
    named_df = read_pipe_files(spark, pipe_dir, sidecar=sidecar)
    assert (
        named_df.columns
        == read_comma_files(spark, comma_dir).columns
        == ["no", "name", "fileName"]
    )
    assert to_multiset(named_df) == to_multiset(
        [('"1"', "x", "a.csv"), ("2", None, "a.csv")]
    )
    assert to_multiset(read_comma_files(spark, comma_dir, ["only"])) == to_multiset(
        [("1", "a.csv")]
    )
    assert read_pipe_files(spark, pipe_dir, 3).columns == [
        "_c0",
        "_c1",
        "_c2",
        "fileName",
    ]
    with pytest.raises(ValueError, match="names 2 fields, not 3"):
        read_pipe_files(spark, pipe_dir, 3, sidecar)


def test_rejects_field_that_shadows_file_name_column(spark):
    with pytest.raises(ValueError, match="must not be called fileName"):
        read_records(numbered_lines(spark, {}), ["a", "FILENAME"])


def test_infer_width_returns_most_frequent_field_count(spark):
    assert (
        infer_width(
            numbered_lines(spark, {"f": ["a", "a|b|c", "||", "", "", "", "|||||"]})
        )
        == 3
    )
    with pytest.raises(ValueError, match="must be stated"):
        infer_width(numbered_lines(spark, {"f": [" "]}))


def test_reads_line_and_row_sidecars(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "meta.dat": ["\ufeff ", "id, net.amount ,\tnote\r", "a comment"],
            "meta.csv": ["", "column|type", "id|int", " ", " note|text|x", "state"],
        },
    )
    landing = DirectoryLanding(spark, [tmp_path])
    assert read_line_sidecar(landing, f"{tmp_path}/meta.dat") == [
        "id",
        "net.amount",
        "note",
    ]
    assert read_row_sidecar(landing, f"{tmp_path}/meta.csv") == ["id", " note", "state"]


@pytest.mark.parametrize(
    ("read", "lines", "error", "complaint"),
    [
        (read_line_sidecar, ["a, ,b"], ValueError, "empty name at position 1"),
        (read_line_sidecar, ["id,b,ID"], ValueError, "repeats the name 'ID'"),
        (read_line_sidecar, [" "], FileNotFoundError, "names no field"),
        (read_line_sidecar, None, FileNotFoundError, "missing"),
        (
            read_row_sidecar,
            ["column", "a", "|8"],
            ValueError,
            "empty name at position 1",
        ),
        (read_row_sidecar, ["column", "a|1", "a|2"], ValueError, "repeats"),
        (read_row_sidecar, ["column"], FileNotFoundError, "names no field"),
    ],
)
def test_invalid_sidecars_are_rejected(spark, tmp_path, read, lines, error, complaint):
    write_files(tmp_path, {"names": lines} if lines else {})
    with pytest.raises(error, match=complaint):
        read(DirectoryLanding(spark, [tmp_path]), f"{tmp_path}/names")


def test_quoted_column_names_may_contain_delimiter(spark, tmp_path):
    names = [
        "at",
        "seq",
        "op",
        "user",
        '"old|no"',
        '" 5"" "|8',
        '"new|no"|"a|b"',
        'size"',
    ]
    files = {
        "commas/meta.dat": ['seq,"op"," old, no ",a,"b,""c""", d,e,f'],
        "commas/1.csv": ["0,1,2,3,4,5,6,7"],
        "pipes/meta.csv": ["name|length", *names],
        "pipes/1.csv": ["t|1|I|etl|||7|x"],
    }
    write_files(tmp_path, files)
    comma_dirs = [tmp_path / "commas"]
    pipe_dirs = [tmp_path / "pipes"]
    assert read_comma_files(spark, comma_dirs).columns[1:6] == [
        "op",
        "old, no",
        "a",
        'b,"c"',
        "d",
    ]
    assert to_multiset(flatten_job(spark, comma_dirs)) == to_multiset(
        [("0|1|3|4|5|6|7|1.csv",)]
    )
    sidecar = f"{tmp_path}/pipes/meta.csv"
    assert read_pipe_files(spark, pipe_dirs, sidecar=sidecar).columns[4:6] == [
        "old|no",
        ' 5" ',
    ]
    keyed_df = change_key_job(
        spark, pipe_dirs, f"{tmp_path}/keyed", 1, sidecar=sidecar, mode="images"
    )
    assert to_multiset(keyed_df.select("new|no", 'size"')) == to_multiset([("7", "x")])
