"""Landing zones for delivered files: directories, or a Parquet archive of their lines.

Both expose a feed as a single DataFrame of lines, so every job runs unchanged on new and archived
deliveries.
"""

from __future__ import annotations

import copy
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    split,
)

from changewright.filesystem import RemotePath
from changewright.functions.paths import file_name, decode_uri
from changewright.plans.ordered import count_before, with_ordered_windows
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sources.tables import DEFAULT_BATCH_BYTES, stream_parquet

# Default sidecar file names. Comma feeds list all fields on one line, pipe feeds one per line.
LINE_SIDECAR = "meta.dat"
ROW_SIDECAR = "meta.csv"

LINE_SCHEMA = "path string, line_no bigint, line string"


class Landing(ABC):
    """The data files of one feed and the sidecars that describe them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return `path` and `line` for every line of every data file."""

    @abstractmethod
    def numbered_lines(self) -> DataFrame:
        """Return `path`, `line_no` and `line`, for jobs that depend on line order within a file."""

    @abstractmethod
    def stream(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Return a streaming DataFrame of `path` and `line` that picks up new data files."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return `path`, `piece_no` and binary `content` for each chunk of each data file.

        Concatenating a file's chunks in `piece_no` order reproduces its exact bytes.
        """

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the distinct `path` of every data file."""

    @abstractmethod
    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return `path` and `line` for a subset of `files()`."""

    @abstractmethod
    def sidecar(self, path: str) -> DataFrame:
        """Return the numbered lines of one sidecar, or an empty DataFrame if it is missing."""

    @abstractmethod
    def sidecars_named(self, name: str) -> DataFrame:
        """Return the numbered lines of all sidecars with the given file name."""


class DirectoryLanding(Landing):
    """Text files in one or more directories, read in a single scan.

    Files named in `sidecar_names` are excluded from the data. Spark reports percent-encoded paths,
    which are decoded (`a%20b.csv` becomes `a b.csv`) unless `escaped_names` is set. Like every
    Spark reader, this one skips files whose names begin with an underscore or a dot.
    """

    def __init__(
        self,
        spark: SparkSession,
        directories: str | Sequence[str],
        sidecar_names: Iterable[str] = (),
        *,
        recursive: bool = False,
        escaped_names: bool = False,
    ):
        super().__init__(spark)
        input_dirs = (
            directories.split() if isinstance(directories, str) else directories
        )
        self.directories = [str(directory) for directory in input_dirs]
        if not self.directories:
            raise ValueError("no input directory was given")
        self._sidecar_names = sorted({LINE_SIDECAR, ROW_SIDECAR, *sidecar_names})
        self._sidecar_paths: list[str] = []
        self._options = {"recursiveFileLookup": recursive}
        self._escaped_names = escaped_names

    def without(
        self, sidecar_path: str | None, sidecar_name: str | None
    ) -> DirectoryLanding:
        """Return a copy whose data excludes `sidecar_path` and all files named `sidecar_name`."""
        landing = copy.copy(self)
        if sidecar_path is not None:
            scheme, host, path, _, _ = urlsplit(
                RemotePath(self.spark, sidecar_path).uri()
            )
            # A URI with no host may appear as either `scheme:///path` or `scheme:/path`.
            prefixes = [f"{scheme}://{host}", *([] if host else [f"{scheme}:"])]
            uri_variants = [prefix + unquote(path) for prefix in prefixes]
            landing._sidecar_paths = [*self._sidecar_paths, *uri_variants]
        if sidecar_name is not None:
            landing._sidecar_names = [*self._sidecar_names, sidecar_name]
        return landing

    def lines(self) -> DataFrame:
        return self._data_lines(self._read(self.directories))

    def numbered_lines(self) -> DataFrame:
        """Number each file's lines and materialize the result, since numbering needs a shuffle.

        The generated IDs only order lines within a split, so they are safe under task retries.
        """
        lines_df = self._data_lines(
            self._read(self._distinct_directories()),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place_in_split"),
        )
        indexed_df = with_ordered_windows(
            lines_df,
            ["path"],
            ["split_start", "place_in_split"],
            {"earlier": count_before()},
        )
        numbered_df = indexed_df.select(
            "path", (col("earlier") + 1).alias("line_no"), "line"
        )
        return materialize(numbered_df, "numbered-lines")

    def stream(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, **self._options
        )
        streams = [
            self._data_lines(reader.text(directory)) for directory in self.directories
        ]
        return reduce(DataFrame.unionByName, streams)

    def contents(self) -> DataFrame:
        """Read each file as one chunk. Spark fails on files over 2 GB and skips empty ones."""
        piece_no = lit(1).cast("bigint").alias("piece_no")
        return self._binary_files().select(
            self._path().alias("path"), piece_no, "content"
        )

    def files(self) -> DataFrame:
        """List the data files without opening them."""
        return self._binary_files().select(self._path().alias("path"))

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the given files. Spark plans the scan from a path list, which must fit on the driver."""
        path = decode_uri("path") if self._escaped_names else col("path")
        paths = [
            _escape_glob(row[0]) for row in files_df.select(path).toLocalIterator()
        ]
        return self._data_lines(self._read(paths)) if paths else self.lines().limit(0)

    def sidecar(self, path: str) -> DataFrame:
        if not RemotePath(self.spark, path).exists():
            return self.spark.createDataFrame([], LINE_SCHEMA)
        return self._sidecar_lines(self._read([_escape_glob(path)], wholetext=True))

    def sidecars_named(self, name: str) -> DataFrame:
        text_df = self._read(self._distinct_directories(), wholetext=True)
        return self._sidecar_lines(
            text_df.filter(decode_uri(col("_metadata.file_name")) == name)
        )

    def _distinct_directories(self) -> list[str]:
        return list(dict.fromkeys(self.directories))

    def _binary_files(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").options(**self._options)
        return reader.load(self._distinct_directories()).filter(self._is_data())

    def _read(self, paths: list[str], wholetext: bool = False) -> DataFrame:
        return self.spark.read.options(**self._options).text(paths, wholetext=wholetext)

    def _path(self) -> Column:
        path = col("_metadata.file_path")
        return path if self._escaped_names else decode_uri(path)

    def _is_data(self) -> Column:
        is_data = ~decode_uri(col("_metadata.file_name")).isin(self._sidecar_names)
        if self._sidecar_paths:
            is_data &= ~decode_uri(col("_metadata.file_path")).isin(self._sidecar_paths)
        return is_data

    def _data_lines(self, text_df: DataFrame, *extra_cols: Column) -> DataFrame:
        return text_df.filter(self._is_data()).select(
            self._path().alias("path"), col("value").alias("line"), *extra_cols
        )

    def _sidecar_lines(self, text_df: DataFrame) -> DataFrame:
        lines = split(ltrim("value", lit("\N{BYTE ORDER MARK}")), "\r\n|\r|\n")
        return text_df.select(
            self._path().alias("path"), posexplode(lines).alias("index", "line")
        ).select("path", (col("index") + 1).cast("bigint").alias("line_no"), "line")


class LineArchive(Landing):
    """Files archived as a Parquet table of `path`, `line_no` and `line`; sidecars in another."""

    def __init__(
        self, spark: SparkSession, path: str, sidecars_path: str | None = None
    ):
        super().__init__(spark)
        self.path = path
        self.sidecars_path = sidecars_path

    def lines(self) -> DataFrame:
        return self.numbered_lines().select("path", "line")

    def numbered_lines(self) -> DataFrame:
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path)

    def stream(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        lines_df = stream_parquet(self.spark, self.path, LINE_SCHEMA, batch_bytes)
        return lines_df.select("path", "line")

    def contents(self) -> DataFrame:
        content = concat("line", lit("\n")).cast("binary").alias("content")
        return self.numbered_lines().select(
            "path", col("line_no").alias("piece_no"), content
        )

    def files(self) -> DataFrame:
        return self.numbered_lines().select("path").distinct()

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the given files, filtering on their min/max path to enable Parquet data skipping."""
        min_path, max_path = files_df.agg(F.min("path"), F.max("path")).first()
        in_range_df = self.numbered_lines().filter(
            col("path").between(min_path, max_path)
        )
        return skew_aware_join(
            in_range_df, files_df.select("path"), ["path"], "left_semi"
        ).select("path", "line")

    def sidecar(self, path: str) -> DataFrame:
        return self._sidecars().filter(col("path") == path)

    def sidecars_named(self, name: str) -> DataFrame:
        return self._sidecars().filter(file_name("path") == name)

    def _sidecars(self) -> DataFrame:
        if self.sidecars_path is None:
            raise FileNotFoundError(
                f"the archive {self.path} was opened without sidecars"
            )
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.sidecars_path)


Inputs = Landing | str | Sequence[str]


def open_landing(
    spark: SparkSession,
    inputs: Inputs,
    sidecar_path: str | None = None,
    sidecar_name: str | None = None,
) -> Landing:
    """Return a `Landing` from a directory list, a whitespace-separated string or a `Landing`.

    The file at `sidecar_path` and all files named `sidecar_name` are excluded from the data.
    """
    landing = inputs if isinstance(inputs, Landing) else DirectoryLanding(spark, inputs)
    return (
        landing.without(sidecar_path, sidecar_name)
        if isinstance(landing, DirectoryLanding)
        else landing
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
