"""Test helpers for building input data and inspecting results."""

import hashlib
import itertools
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewright.plans.skew import MIN_HOT_ROWS_SETTING
from changewright.sources.landing import LINE_SCHEMA

SPLIT_HOT_KEYS_CONF = {
    MIN_HOT_ROWS_SETTING: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def configured(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def numbered_lines(spark, files: dict[str, list[str]]):
    rows = [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def write_files(directory: Path, files: dict[str, list[str]]) -> None:
    for path, lines in files.items():
        target = directory / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def read_output_lines(directory: Path) -> list[str]:
    contents = (path.read_text(encoding="utf-8") for path in list_data_files(directory))
    return sorted(line for text in contents for line in text.split("\n")[:-1])


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset that ignores order but counts duplicates."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def scanned_rows(rows) -> int:
    """Execute a plan of filtered scans and return the number of rows decoded from Parquet."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    return arrow_to_rows(run_sql(data_dir, sql))


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df, data_dir, sql: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB result."""
    expected = run_sql(data_dir, sql)
    actual = result_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert to_multiset(arrow_to_rows(actual)) == to_multiset(arrow_to_rows(expected))


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
