"""Erasure of data subjects from stored change logs and snapshots, across all their linked IDs."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from changewright.functions.cleansing import cleanse_to_null
from changewright.functions.columns import column
from changewright.layout import after, before
from changewright.operators.lineage import find_identity_groups
from changewright.operators.records import cleanse_table
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Counts of `dropped` and `altered` rows per dataset. Contains no erased values.

    `left_behind` lists superseded directories written by earlier runs. They may still contain
    erased values, so the erasure is not complete until the store's owner deletes them.
    """

    dropped: dict[str, int]
    altered: dict[str, int]
    left_behind: list[str]


def erase_job(
    store: VersionedTable,
    ids_df: DataFrame,
    subject_dataset: str,
    key: str,
    cleared: Sequence[str] = (),
) -> ErasureResult:
    """Erase the data subjects whose `key` is in `ids_df` from all raw tables in `store`.

    `subject_dataset` names the subjects' own change log. Its key changes identify their linked IDs,
    and every record with one of these IDs in its before or after image is deleted. In the other
    datasets, a matching image or row only has its `key` and `cleared` columns set to null.

    All datasets are updated in one atomic commit, so a failed run leaves them readable and the ID
    links intact for a retry. Datasets with nothing to erase are not rewritten. Superseded layers
    written through this `store` instance are then deleted.
    """
    erased_ids_df = materialize(
        find_linked_ids(store.read(subject_dataset), ids_df, key), "erased-numbers"
    )
    dropped, altered, replacements = {}, {}, {}
    for dataset in store.latest.layers:
        df = store.read(dataset)
        column_groups = [
            to_names([key, *cleared]) for to_names in (before, after, list)
        ]
        column_groups = [names for names in column_groups if names[0] in df.columns]
        flagged_df, erase_flags = _flag_erased_keys(
            df, [names[0] for names in column_groups], erased_ids_df
        )
        has_erased_id = reduce(operator.or_, erase_flags, lit(False))
        count = flagged_df.filter(has_erased_id).count()
        if dataset == subject_dataset:
            dropped[dataset], altered[dataset], result_df = (
                count,
                0,
                flagged_df.filter(~has_erased_id),
            )
        else:
            redacted_columns = {
                name: when(~is_erased, column(name))
                for names, is_erased in zip(column_groups, erase_flags)
                for name in names
                if name in df.columns
            }
            dropped[dataset], altered[dataset], result_df = (
                0,
                count,
                flagged_df.withColumns(redacted_columns),
            )
        if count:
            replacements[dataset] = result_df.select(*map(column, df.columns))
    if replacements:
        store.commit(replace=replacements)
    store.discard_own_unused_layers()
    if stale_layers := store.unused_layers():
        log.warning("erased values may remain in %s", ", ".join(stale_layers))
    return ErasureResult(dropped, altered, stale_layers)


def find_linked_ids(changes_df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the cleansed IDs and all IDs transitively linked by key changes in the raw log."""
    requested_df = ids_df.select(cleanse_to_null(key).alias(key)).dropna().distinct()
    groups_df = find_identity_groups(cleanse_table(changes_df, empty_as_null=True), key)
    groups_df = materialize(groups_df.filter(col("group_size") > 1), "identities")
    matched_df = (
        groups_df.join(requested_df, key, "left_semi").select("group_no").distinct()
    )
    return (
        skew_aware_join(groups_df, matched_df, ["group_no"], "left_semi")
        .select(key)
        .union(requested_df)
        .distinct()
    )


def _flag_erased_keys(
    df: DataFrame, key_columns: Sequence[str], erased_ids_df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return `df` with helper columns, and a flag per key column that is true for erased IDs."""
    flagged_df = df
    for index, key in enumerate(key_columns):
        join_key = {"_number": cleanse_to_null(key)}
        lookup_df = erased_ids_df.toDF("_number").withColumn(
            f"_erased_{index}", lit(True)
        )
        keyed_df = flagged_df.withColumns(join_key)
        flagged_df = skew_aware_join(
            keyed_df, lookup_df, list(join_key), measured_on=df.withColumns(join_key)
        )
    return flagged_df, [
        isnotnull(f"_erased_{index}") for index in range(len(key_columns))
    ]
