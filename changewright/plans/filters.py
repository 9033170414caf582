"""Filter on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like `where`, but prevent predicate pushdown.

    Spark pushes a filter towards the scan by inlining the expression of every column it references,
    so a condition on split and cleansed fields would split the line once per reference. Exploding
    an array that is null for non-matching rows gives the same result and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")
