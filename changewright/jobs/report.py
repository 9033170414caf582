"""Human-readable output for jobs."""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame


def report_schema_and_preview(
    df: DataFrame, report: TextIO | None, preview_rows: int = 0
) -> None:
    """Print the schema and up to `preview_rows` untruncated rows. No-op if `report` is None."""
    if report is None:
        return
    print(df.schema.treeString(), file=report)
    if preview_rows:
        for row in [df.columns, *df.take(preview_rows)]:
            print(*row, sep="\t", file=report)
