"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changewright.filesystem import RemotePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/changewright/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files are deleted when the application exits.

    Unlike `checkpoint()`, Parquet allows downstream column pruning and gives the planner accurate
    size statistics.
    """
    return _write_scratch(rows, label, partition_by)[0]


class IterationCheckpoint:
    """A checkpoint rewritten on each iteration or micro-batch. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._written: RemotePath | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete this instance's previous checkpoint."""
        saved_df, folder = _write_scratch(rows, self._label)
        if self._written is not None:
            self._written.remove_folder()
        self._written = folder
        return saved_df


class AppendOnlyStore:
    """Accumulates results across iterations, writing each when added and reading all in one scan."""

    def __init__(self, spark: SparkSession, label: str, schema: str):
        self._spark = spark
        self._label = label
        self._schema = schema
        self._folders: list[str] = []

    def __len__(self) -> int:
        return len(self._folders)

    def add(self, rows: DataFrame) -> None:
        self._folders.append(str(_write_scratch(rows, self._label)[1]))

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folders)


def _write_scratch(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, RemotePath]:
    """Write `rows` to a new scratch path and return the reloaded DataFrame and its directory.

    The write fails if the path already exists, so cleanup only deletes directories created here.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    folder = RemotePath(spark, path)
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path), folder
