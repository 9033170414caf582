"""Tests for the change-key jobs on files. Records are synthetic, some deliberately malformed."""

import io

import pytest

from changewright.jobs import incremental
from changewright.jobs.change_key import (
    FeedSettings,
    change_key_job,
    multi_feed_job,
    open_feed,
    wide_change_key_job,
)
from changewright.layout import Mode
from changewright.operators.records import select_by_position
from changewright.operators.wide import WIDE_TABLE_THRESHOLD
from changewright.sinks.versioned import MAX_LAYERS, VersionedTable
from changewright.sources.landing import DirectoryLanding
from tests.support import (
    to_multiset,
    md5,
    physical_plan,
    write_files,
    read_output_lines,
)

INSERT = '"2024-01-01"|"1"|" I "|"etl"|||||"3"|" Ida "|""|"a,b"'
UPDATE = '"2024-01-02"|"2"|"U"|"etl"|"3 "|"Ida"|"QA"|"XB"|"3"|"Ida"|"QB"|"XB"'
DELETE = '"2024-01-03"|"3"|"D"|"etl"|"4"|"Bo"|"QB"|"XB"||||'
NAMES = [
    "at",
    "seq",
    "op",
    "user",
    *(f"{side}.{n}" for side in ("pre", "post") for n in "abcd"),
]


@pytest.fixture
def inputs(tmp_path):
    write_files(
        tmp_path,
        {
            "in1/a.csv": [INSERT, " ", UPDATE],
            "in2/b.csv": [DELETE],
            "meta.csv": ["column", *NAMES],
        },
    )
    return [str(tmp_path / "in1"), str(tmp_path / "in2")]


def test_midpoint_mode_writes_expected_columns(spark, tmp_path, inputs):
    report = io.StringIO()
    result_df = change_key_job(
        spark, inputs, str(tmp_path / "out"), key_count=1, report=report
    )
    assert read_output_lines(tmp_path / "out") == [
        f'2024-01-01,1,I,etl,,,,3,Ida,"","a,b",a.csv,{md5("null")}',
        f"2024-01-02,2,U,etl,Ida,QA,XB,3,Ida,QB,XB,a.csv,{md5('Ida')}",
        f"2024-01-03,3,D,etl,Bo,QB,XB,,,,,b.csv,{md5('Bo')}",
    ]
    selected_columns = [f"_c{position}" for position in (0, 1, 2, 3, *range(5, 12))]
    assert result_df.columns == [*selected_columns, "fileName", "pk_hash"]
    assert "pk_hash: string" in report.getvalue()


def test_images_mode_gives_changes_to_same_row_same_key_hash(spark, tmp_path, inputs):
    result_df = change_key_job(
        spark,
        inputs,
        str(tmp_path / "out"),
        1,
        mode=Mode.IMAGES,
        sidecar=f"{tmp_path}/meta.csv",
    )
    assert result_df.columns == [*NAMES[:4], *NAMES[8:], "fileName", "pk_hash"]
    assert to_multiset(result_df.select("op", "`post.c`", "pk_hash")) == to_multiset(
        [("I", "", md5("3")), ("U", "QB", md5("3")), ("D", None, md5("4"))]
    )


def test_job_runs_in_single_codegen_stage(spark, inputs):
    feed = open_feed(spark, inputs, 2, 12)
    plan = physical_plan(feed.keyed(feed.landing.lines()))
    assert "Exchange" not in plan and "Python" not in plan
    assert "*(1) Project" in plan and "*(2)" not in plan


@pytest.mark.parametrize(
    "settings",
    [
        {"key_count": 0},
        {"key_count": 7},
        {"key_count": 1, "width": 8},
        {"key_count": 1, "width": 13, "mode": Mode.IMAGES},
        {"key_count": 5, "mode": Mode.IMAGES},
    ],
)
def test_invalid_settings_fail_before_writing(spark, tmp_path, inputs, settings):
    with pytest.raises(ValueError):
        change_key_job(spark, inputs, str(tmp_path / "out"), **settings)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [change_key_job, wide_change_key_job])
def test_existing_output_is_not_overwritten(spark, tmp_path, inputs, job):
    with pytest.raises(FileExistsError):
        job(spark, inputs[:1], inputs[1], 1, 12)
    assert (tmp_path / "in2/b.csv").exists()


@pytest.mark.parametrize("mode", list(Mode))
@pytest.mark.parametrize("width", [12, WIDE_TABLE_THRESHOLD + 2])
def test_wide_job_output_matches_standard_job(spark, tmp_path, inputs, width, mode):
    long_lines = ["|".join([UPDATE, INSERT] * 6), "|".join([INSERT] * 3)]
    write_files(tmp_path, {"in2/long.csv": long_lines})
    standard_df = change_key_job(
        spark, inputs, str(tmp_path / "columns"), 2, width, mode=mode
    )
    wide_df = wide_change_key_job(
        spark, inputs, str(tmp_path / "arrays"), 2, width, mode=mode
    )
    assert read_output_lines(tmp_path / "arrays") == read_output_lines(
        tmp_path / "columns"
    )
    assert to_multiset(
        (*row[:4], *row.kept, *row[5:]) for row in wide_df.collect()
    ) == to_multiset(standard_df)


def test_select_by_position_rejects_out_of_range_positions(spark):
    records_df = spark.range(1).selectExpr("1 AS a", "2 AS `b.c`")
    assert to_multiset(select_by_position(records_df, [1, 0])) == to_multiset([(2, 1)])
    for position in (2, -1):
        with pytest.raises(ValueError, match="outside"):
            select_by_position(records_df, [0, position])


def test_multi_feed_job_validates_all_feeds_before_writing(spark, tmp_path, inputs):
    write_files(
        tmp_path,
        {"tiny/t.csv": ["t|1|I|etl||9"], "tiny/meta.csv": ["column", *"abcdef"]},
    )
    people_feed = FeedSettings("people", inputs, f"{tmp_path}/meta.csv", 1)
    output = tmp_path / "out"

    def make_tiny_feed(key_count):
        return FeedSettings(
            "tiny", f"{tmp_path}/tiny", f"{tmp_path}/tiny/meta.csv", key_count
        )

    for feeds in ([people_feed, make_tiny_feed(2)], [people_feed, people_feed]):
        with pytest.raises(ValueError):
            multi_feed_job(spark, feeds, str(output))
    assert not output.exists()

    multi_feed_job(spark, [people_feed, make_tiny_feed(1)], str(output))
    assert spark.read.csv(f"{output}/people", header=True).count() == 3
    assert spark.read.csv(f"{output}/tiny", header=True).first().asDict() == {
        **dict(zip("abcdf", ["t", "1", "I", "etl", "9"])),
        "fileName": "t.csv",
        "pk_hash": md5("9"),
    }


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_wide_feed_is_written_with_sidecar_column_names(spark, tmp_path, file_format):
    names = [f"f{position}" for position in range(WIDE_TABLE_THRESHOLD + 2)]
    write_files(
        tmp_path, {"in/meta.csv": ["column", *names], "in/a.csv": ["|".join(names)]}
    )
    feed = FeedSettings("wide", [tmp_path / "in"], f"{tmp_path}/in/meta.csv", 1)
    result_df = multi_feed_job(spark, [feed], f"{tmp_path}/out", file_format)["wide"]

    after_image = names[(len(names) + 4) // 2 :]
    assert to_multiset(result_df) == to_multiset(
        [(names[:4], after_image, "a.csv", md5("f4"))]
    )
    stored_df = spark.read.load(f"{tmp_path}/out/wide", file_format, header=True)
    assert stored_df.columns == [*names[:4], *after_image, "fileName", "pk_hash"]
    assert to_multiset(stored_df) == to_multiset(
        [(*names[:4], *after_image, "a.csv", md5("f4"))]
    )


def test_incremental_job_processes_each_file_exactly_once(
    spark, tmp_path, inputs, monkeypatch
):
    output = tmp_path / "out"

    def run_job():
        result_df = incremental.incremental_change_key_job(
            spark, inputs, str(output), 1, 12
        )
        return to_multiset(result_df.select("run_no", "_c2", "fileName"))

    first_run_rows = to_multiset(
        [(1, "I", "a.csv"), (1, "U", "a.csv"), (1, "D", "b.csv")]
    )
    assert run_job() == first_run_rows
    files_before = sorted(output.rglob("*"))
    assert run_job() == first_run_rows
    assert sorted(output.rglob("*")) == files_before

    # A processed file is not read again, even if modified. A file with the same name in another
    # directory counts as new.
    write_files(
        tmp_path,
        {"in1/a.csv": [DELETE], "in2/a.csv": [UPDATE, UPDATE], "in2/c.csv": [""]},
    )
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_job()
    assert VersionedTable(spark, str(output)).read().count() == 3

    assert (
        run_job() == run_job() == first_run_rows + to_multiset([(2, "U", "a.csv")] * 2)
    )
    assert (
        VersionedTable(spark, str(output)).read(incremental.PROCESSED_FILES).count()
        == 4
    )


@pytest.mark.parametrize(
    "changed", [{"key_count": 2}, {"mode": Mode.MIDPOINT}, {"width": 14}]
)
def test_incremental_job_rejects_changed_hash_settings(
    spark, tmp_path, inputs, changed
):
    settings = {"output": str(tmp_path / "out"), "key_count": 1, "width": 12}
    incremental.incremental_change_key_job(spark, inputs, **settings)
    with pytest.raises(ValueError, match=f"written with {next(iter(changed))}"):
        incremental.incremental_change_key_job(spark, inputs, **settings | changed)


def test_backlog_respects_batch_size_and_layer_limit(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {f"in/{i}.csv": [INSERT] for i in range(39)})
    batches = []
    original_read = DirectoryLanding._read
    monkeypatch.setattr(
        DirectoryLanding,
        "_read",
        lambda *args, **kwargs: batches.append(args[1])
        or original_read(*args, **kwargs),
    )
    result_df = incremental.incremental_change_key_job(
        spark, [tmp_path / "in"], f"{tmp_path}/out", 1, 12, files_per_commit=2
    )
    assert to_multiset(result_df.select("run_no", "fileName")) == to_multiset(
        (1, f"{i}.csv") for i in range(39)
    )
    assert len(batches) == 20 and max(map(len, batches)) == 2
    assert (
        max(map(len, VersionedTable(spark, f"{tmp_path}/out").latest.layers.values()))
        <= MAX_LAYERS
    )


def test_legacy_output_format(spark, tmp_path):
    record = r't|1|I|||||| a\b |""|"x,\y"|#'
    write_files(tmp_path, {"in/é 100%[1].csv": [record]})
    result_df = change_key_job(
        spark,
        [tmp_path / "in"],
        f"{tmp_path}/out",
        1,
        12,
        mode=Mode.IMAGES,
        legacy_form=True,
    )
    key_hash = md5(r"a\b")
    expected_line = rf't,1,I,,a\b,,"x,\\y",#,é%20100%25%5B1%5D.csv,{key_hash}'
    assert (
        read_output_lines(tmp_path / "out")
        == [expected_line]
        == [row.line for row in result_df.collect()]
    )


def test_sidecar_is_excluded_from_data_by_full_path(spark, tmp_path):
    sidecar_lines = ["column", *NAMES]
    write_files(
        tmp_path,
        {"a b/own.csv": sidecar_lines, "a b/x.csv": [DELETE], "in/own.csv": [INSERT]},
    )
    inputs = [tmp_path / "a b", tmp_path / "in"]
    result_df = change_key_job(
        spark, inputs, f"{tmp_path}/out", 1, sidecar=f"{tmp_path}/in/../a b/own.csv"
    )
    assert to_multiset(result_df.select("op", "fileName")) == to_multiset(
        [("D", "x.csv"), ("I", "own.csv")]
    )
