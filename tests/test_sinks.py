import pytest
from pyspark.sql.functions import array, assert_true, col, concat, date_add, lit

from changewright.sinks.files import (
    write_array_csv,
    write_by_day,
    write_table,
    write_with_quarantine,
)
from changewright.sinks.versioned import MAX_LAYERS, ROWS, VersionedTable
from tests.support import (
    generate_all_strings,
    to_multiset,
    list_data_files,
    make_df,
    read_output_lines,
)

# Null, plus every short string of characters that a file format might treat specially.
EDGE_CASE_VALUES = [None, *generate_all_strings('",\\ \x00#é', 3)]


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(assert_true(col("id") < 0, "made to fail").isNull())


@pytest.mark.parametrize("file_format", ["csv", "parquet", "orc"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    rows = [(value, "x", value) for value in EDGE_CASE_VALUES]
    written_df = write_table(
        make_df(spark, rows, "a string, b string, c string"),
        str(tmp_path / "out"),
        file_format,
    )
    assert to_multiset(written_df) == to_multiset(rows)


def test_csv_omits_header_and_distinguishes_null_from_empty(spark, tmp_path):
    schema = ", ".join(f"{name} string" for name in "abcdef")
    df = make_df(spark, [("a", None, "", "x,y", " p ", 'q"r')], schema)
    write_table(df, str(tmp_path / "o"), "csv")
    assert read_output_lines(tmp_path / "o") == ['a,,"","x,y", p ,"q""r"']


@pytest.mark.parametrize("file_format", ["csv", "text"])
@pytest.mark.parametrize("value", ["a\nb", "a\r"])
def test_line_based_formats_reject_line_breaks(spark, tmp_path, file_format, value):
    with pytest.raises(Exception, match="holds a line break"):
        write_table(
            make_df(spark, [("fine",), (value,)], "a string"),
            f"{tmp_path}/o",
            file_format,
        )


def test_format_options_are_forwarded(spark, tmp_path):
    df = make_df(spark, [("a,b", "", None)], "a string, b string, c string")
    options = {"sep": ";", "emptyValue": ""}
    written_df = write_table(df, str(tmp_path / "o"), "csv", options=options)
    assert read_output_lines(tmp_path / "o") == ["a,b;;"]
    assert to_multiset(written_df) == to_multiset([("a,b", None, None)])


@pytest.mark.parametrize("header", [None, [" a", "b.1", 'c,"d"']])
def test_array_csv_equals_column_csv(spark, tmp_path, header):
    df = make_df(
        spark,
        [("x", value, value) for value in EDGE_CASE_VALUES],
        "a string, b string, c string",
    )
    array_df = df.select(array("*").alias("fields"))
    assert to_multiset(
        write_array_csv(array_df, str(tmp_path / "arrays"), header)
    ) == to_multiset(array_df)
    named_df, options = (df.toDF(*header), {"header": "true"}) if header else (df, {})
    write_table(named_df, str(tmp_path / "columns"), "csv", options=options)
    assert read_output_lines(tmp_path / "arrays") == read_output_lines(
        tmp_path / "columns"
    )


@pytest.mark.parametrize("file_format", ["csv", "text", "parquet", "orc"])
def test_write_table_supports_single_file_and_never_overwrites(
    spark, tmp_path, file_format
):
    df = spark.range(40, numPartitions=4).select(concat(lit(" é"), "id").alias("line"))
    write_table(df, str(tmp_path / "many"), file_format)
    written_df = write_table(df, str(tmp_path / "one"), file_format, single_file=True)
    assert (
        len(list_data_files(tmp_path / "many")),
        len(list_data_files(tmp_path / "one")),
    ) == (4, 1)
    with pytest.raises(FileExistsError):
        write_table(df.limit(1), str(tmp_path / "one"), file_format)
    assert to_multiset(written_df) == to_multiset(df)


def test_unknown_formats_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_table(spark.range(1), str(tmp_path / "out"), "xls")


def test_partitions_output_by_day_and_by_outcome(spark, tmp_path):
    day = date_add(lit("2024-01-01").cast("date"), (col("id") % 2).cast("int"))
    df = spark.range(40, numPartitions=4).select(day.alias("day"), "id")
    assert to_multiset(write_by_day(df, str(tmp_path / "days"), "day")) == to_multiset(
        df
    )
    assert len(list_data_files(tmp_path / "days/day=2024-01-02")) == 1

    write_with_quarantine(df, str(tmp_path / "split"), col("id") < 3)
    assert spark.read.parquet(f"{tmp_path}/split/outcome=quarantined").count() == 3
    assert spark.read.parquet(f"{tmp_path}/split/outcome=accepted").count() == 37


def test_reopened_table_supports_time_travel(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.commit(
        append={ROWS: spark.range(2)}, replace={"total": spark.range(1)}, batch=1
    )
    table.commit(
        append={ROWS: spark.range(2, 5)}, replace={"total": spark.range(7, 8)}, batch=2
    )

    reopened = VersionedTable(spark, str(tmp_path))
    assert to_multiset(reopened.read()) == to_multiset(spark.range(5))
    assert to_multiset(reopened.read("total")) == to_multiset([(7,)])
    assert to_multiset(reopened.read(ROWS, reopened.version_after(1))) == to_multiset(
        spark.range(2)
    )
    assert reopened.has_applied(2) and not reopened.has_applied(3)
    assert len(reopened.unused_layers()) == 1


def test_failed_commit_leaves_all_datasets_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(
        append={ROWS: spark.range(2)}, replace={"total": spark.range(1)}, batch=1
    )
    with pytest.raises(Exception, match="made to fail"):
        table.commit(
            append={ROWS: spark.range(9)},
            replace={"total": make_failing_df(spark.range(3))},
            batch=2,
        )
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.commit(append={ROWS: spark.range(1).toDF("other")})

    for instance in (table, VersionedTable(spark, str(tmp_path))):
        assert (
            instance.read().count(),
            instance.read("total").count(),
            instance.latest.batch,
        ) == (2, 1, 1)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.commit(append={ROWS: spark.range(2)})
    with pytest.raises(FileExistsError):
        second_writer.commit(append={ROWS: spark.range(9)})
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_compaction_merges_small_layers_and_skips_large_layer(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    large_layer = table.commit(append={ROWS: spark.range(100_000)}).layers[ROWS][0]
    for batch_id in range(1, MAX_LAYERS + 1):
        table.commit(
            append={ROWS: spark.range(-batch_id, 1 - batch_id, numPartitions=1)},
            batch=batch_id,
        )
        table.compact()
    assert (
        len(table.latest.layers[ROWS]) == 2
        and table.latest.layers[ROWS][0] == large_layer
    )
    assert table.latest.batch == MAX_LAYERS
    assert table.read().exceptAll(spark.range(-MAX_LAYERS, 100_000)).isEmpty()
    assert table.read().count() == 100_000 + MAX_LAYERS
