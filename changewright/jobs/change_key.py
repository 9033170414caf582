"""The change-key job, which cleanses pipe-delimited change files and adds a primary key hash.

It scans, projects and writes in a single stage. Deletes, header rows and duplicates are kept. The
changes are not applied to a target table; see `jobs.replica` for that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, element_at, get

from changewright.filesystem import require_path_absent
from changewright.functions.paths import escaped
from changewright.jobs.report import report_schema_and_preview
from changewright.layout import Mode, RecordLayout
from changewright.operators.records import (
    PK_HASH,
    cleanse_table,
    post_image,
    with_pk_hash,
)
from changewright.operators.wide import (
    WIDE_TABLE_THRESHOLD,
    parse_keyed_arrays,
    pack,
    unpack,
)
from changewright.sinks.files import (
    check_format,
    write_array_csv,
    write_legacy_csv,
    write_table,
)
from changewright.sources.landing import Inputs, Landing, open_landing
from changewright.sources.readers import pipe_field_names
from changewright.sources.records import (
    FILE_NAME_COLUMN,
    read_records,
    check_reserved_names,
)


@dataclass(frozen=True)
class PipeFeed:
    """A pipe-delimited feed with validated field names and layout."""

    landing: Landing
    names: list[str]
    layout: RecordLayout

    def keyed(self, lines_df: DataFrame) -> DataFrame:
        """Return each record's retained fields, cleansed, followed by `fileName` and `pk_hash`."""
        if self.layout.width > WIDE_TABLE_THRESHOLD:
            return unpack(
                parse_keyed_arrays(lines_df, self.layout), self.layout, self.names
            )
        return (
            read_records(lines_df, self.names)
            .transform(cleanse_table)
            .transform(with_pk_hash, self.layout)
            .transform(post_image, self.layout)
        )

    def write_csv_from_arrays(self, output: str, *, header: bool = False) -> DataFrame:
        """Write the same records as `keyed` to CSV, without creating a column per field.

        Returns the written rows, with the fields in the `metadata` and `kept` array columns.
        """
        layout = self.layout
        names = [
            *(self.names[position] for position in layout.kept_positions),
            FILE_NAME_COLUMN,
            PK_HASH,
        ]
        fields = concat("metadata", "kept", array(FILE_NAME_COLUMN, PK_HASH)).alias(
            "fields"
        )
        records_df = parse_keyed_arrays(self.landing.lines(), layout).select(fields)
        return write_array_csv(records_df, output, names if header else None).select(
            F.slice("fields", 1, layout.metadata_width).alias("metadata"),
            F.slice("fields", layout.metadata_width + 1, layout.slice_width).alias(
                "kept"
            ),
            element_at("fields", -2).alias(FILE_NAME_COLUMN),
            element_at("fields", -1).alias(PK_HASH),
        )


def open_feed(
    spark: SparkSession,
    inputs: Inputs,
    key_count: int,
    width: int | None = None,
    mode: Mode = Mode.MIDPOINT,
    sidecar: str | None = None,
) -> PipeFeed:
    """Open a feed with field names from `sidecar`, or `width` (else inferred) positional names."""
    landing = open_landing(spark, inputs, sidecar)
    field_names = pipe_field_names(landing, width, sidecar)
    check_reserved_names(field_names, [FILE_NAME_COLUMN, PK_HASH])
    return PipeFeed(
        landing,
        field_names,
        RecordLayout(len(field_names), mode=mode, key_count=key_count),
    )


def change_key_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key_count: int,
    width: int | None = None,
    *,
    mode: Mode = Mode.MIDPOINT,
    sidecar: str | None = None,
    file_format: str = "csv",
    single_file: bool = False,
    options: Mapping[str, str] | None = None,
    legacy_form: bool = False,
    report: TextIO | None = None,
) -> DataFrame:
    """Slice and cleanse the records in `inputs`, add a primary key hash and write them.

    Returns the output as read back. `inputs` is a list or whitespace-separated string of
    directories. CSV output is comma-separated with no header, so the schema is written to `report`.
    `output` must not exist; see `write_table` for `single_file` and `options`.

    `legacy_form` matches Spark 2.2 CSV output: file names are percent-encoded, and null and '' are
    written identically. They cannot be distinguished on read, so each raw `line` is returned.
    """
    if legacy_form and (file_format != "csv" or options):
        raise ValueError("the legacy form is CSV and takes no options")
    require_path_absent(spark, output)
    feed = open_feed(spark, inputs, key_count, width, mode, sidecar)
    keyed_df = feed.keyed(feed.landing.lines())
    report_schema_and_preview(keyed_df, report)
    if legacy_form:
        legacy_df = keyed_df.withColumn(FILE_NAME_COLUMN, escaped(FILE_NAME_COLUMN))
        return write_legacy_csv(legacy_df, output, single_file=single_file)
    return write_table(
        keyed_df,
        output,
        file_format,
        single_file=single_file,
        options=options,
        from_lines=True,
    )


def wide_change_key_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key_count: int,
    width: int | None = None,
    *,
    mode: Mode = Mode.MIDPOINT,
) -> DataFrame:
    """Write the same CSV as `change_key_job`, several times faster for thousands of fields.

    The result has one column per metadata field and the rest of the slice in the `kept` array.
    """
    require_path_absent(spark, output)
    feed = open_feed(spark, inputs, key_count, width, mode)
    metadata_columns = feed.names[: feed.layout.metadata_width]
    return feed.write_csv_from_arrays(output).select(
        *(
            get("metadata", index).alias(name)
            for index, name in enumerate(metadata_columns)
        ),
        "kept",
        FILE_NAME_COLUMN,
        PK_HASH,
    )


@dataclass(frozen=True)
class FeedSettings:
    """Settings for one source table in `multi_feed_job`."""

    name: str
    inputs: Inputs
    sidecar: str
    key_count: int
    mode: Mode = Mode.IMAGES


def multi_feed_job(
    spark: SparkSession,
    feeds: Sequence[FeedSettings],
    output: str,
    file_format: str = "csv",
) -> dict[str, DataFrame]:
    """Run the change-key job for each feed into `output`/name, using its sidecar's column names.

    Each CSV file gets a header row. All feeds are validated before any is written, so invalid
    settings fail fast. Returns each feed's output as read back, with the fields in the `metadata`
    and `kept` array columns so that feeds of different widths can be unioned.
    """
    check_format(file_format)
    feeds_by_name: dict[str, PipeFeed] = {}
    for settings in feeds:
        if settings.name in feeds_by_name:
            raise ValueError(f"two feeds are called {settings.name}")
        require_path_absent(spark, f"{output}/{settings.name}")
        feeds_by_name[settings.name] = open_feed(
            spark,
            settings.inputs,
            settings.key_count,
            mode=settings.mode,
            sidecar=settings.sidecar,
        )
    return {
        name: _write_with_column_names(feed, f"{output}/{name}", file_format)
        for name, feed in feeds_by_name.items()
    }


def _write_with_column_names(
    feed: PipeFeed, output: str, file_format: str
) -> DataFrame:
    if file_format == "csv" and feed.layout.width > WIDE_TABLE_THRESHOLD:
        return feed.write_csv_from_arrays(output, header=True)
    options = {"header": "true"} if file_format == "csv" else {}
    keyed_df = feed.keyed(feed.landing.lines())
    written_df = write_table(
        keyed_df, output, file_format, options=options, from_lines=True
    )
    return pack(written_df, feed.layout.metadata_width)
