"""Streaming flatten and change-key jobs for incoming files. Both are stateless and shuffle-free."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changewright.functions.delimited import COMMA
from changewright.jobs.change_key import open_feed
from changewright.jobs.flatten import flatten_lines
from changewright.layout import Mode
from changewright.operators.records import DEFAULT_DELIMITER
from changewright.sources.landing import Inputs, open_landing
from changewright.sources.readers import comma_field_names
from changewright.streaming.runner import append_to_folder


def stream_change_key_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key_count: int,
    width: int | None = None,
    *,
    mode: Mode = Mode.IMAGES,
    sidecar: str | None = None,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Cleanse and key the records of each new pipe-delimited file, and append them to `output`."""
    if width is None and sidecar is None:
        raise ValueError("state the width or a sidecar; a stream cannot infer it")
    feed = open_feed(spark, inputs, key_count, width, mode, sidecar)
    return append_to_folder(
        feed.keyed(feed.landing.stream()), output, file_format, interval
    )


def stream_flatten_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    sidecar: str | None = None,
    *,
    mode: Mode = Mode.MIDPOINT,
    delimiter: str = DEFAULT_DELIMITER,
    null_marker: str | None = None,
    escape: str = COMMA.escape,
    interval: str | None = None,
) -> StreamingQuery:
    """Flatten each new CSV file in `inputs` to text. The sidecar is read once, at startup."""
    landing = open_landing(spark, inputs, sidecar)
    field_names = comma_field_names(landing, sidecar)
    flattened_df = flatten_lines(
        landing.stream(), field_names, mode, delimiter, null_marker, escape
    )
    return append_to_folder(flattened_df, output, "text", interval)
