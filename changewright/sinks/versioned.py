"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory under `data/`, called a layer. It becomes visible once a
numbered manifest under `versions/` lists it. A run that fails before then leaves the previous
version intact. Files are never overwritten, and data from earlier runs is never deleted.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewright.filesystem import RemotePath
from changewright.sinks.arrangements import Bucketed, Sorted

ROWS = "rows"
MAX_LAYERS = 8

_ARRANGEMENT, _BUCKETS = "arrangement", "buckets"

# Merges the rows of several layers into the equivalent of a single layer.
Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A manifest listing each dataset's layers and schema, and the batches applied so far.

    `batch` is the most recently applied batch. `applied` lists all of them as inclusive
    [first, last] ranges.
    """

    number: int = 0
    batch: int | None = None
    layers: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    applied: list[list[int]] = field(default_factory=list)
    settings: dict[str, str | int] = field(default_factory=dict)


@dataclass(frozen=True)
class Layer:
    """Staged rows that have been written but not yet committed."""

    folder: str
    rows: DataFrame


class VersionedTable:
    """One or more named datasets, such as rows and their totals, that are committed together.

    The `rows` dataset uses the storage layout (`arrangement`) the table was created with, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        arrangement: Bucketed | Sorted | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._arrangement = arrangement
        self._arrangement_name = type(arrangement).__name__ if arrangement else "None"
        self._own_layers: set[str] = set()
        self._root = RemotePath(spark, self.path)
        self.latest = next(self.history(), Version())
        self._settings = dict(self.latest.settings)
        if self.holds(ROWS):
            self._settings.setdefault(_ARRANGEMENT, "None")

    def exists(self) -> bool:
        return self.latest.number > 0

    def holds(self, dataset: str) -> bool:
        return dataset in self.latest.layers

    def is_arranged(self) -> bool:
        """Return whether the stored rows, if any, use this instance's storage layout."""
        return (
            self._settings.get(_ARRANGEMENT, self._arrangement_name)
            == self._arrangement_name
        )

    def has_applied(self, batch: int) -> bool:
        return any(first <= batch <= last for first, last in self.latest.applied)

    def highest_batch(self) -> int | None:
        return self.latest.applied[-1][1] if self.latest.applied else None

    def require(self, **settings: str | int) -> None:
        """Raise if `settings` conflict with the table's. The next commit persists any new ones."""
        for name, value in settings.items():
            if (stored_value := self._settings.setdefault(name, value)) != value:
                raise ValueError(
                    f"{self.path} was written with {name} {stored_value}, not {value}"
                )

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        versions_dir = self._root / "versions"
        for name in sorted(versions_dir.names(), reverse=True):
            if name.endswith(".json"):
                manifest = json.loads((versions_dir / name).read_text())
                if "applied" not in manifest and manifest["batch"] is not None:
                    # Legacy manifests recorded only the last batch, as batches arrived in order.
                    manifest["applied"] = [[0, manifest["batch"]]]
                yield Version(**manifest)

    def version_after(self, batch: int) -> Version:
        """Return the newest version whose last applied batch is `batch`."""
        for version in self.history():
            if version.batch == batch:
                return version
        raise LookupError(f"batch {batch} was not applied to {self.path}")

    def read(
        self,
        dataset: str = ROWS,
        version: Version | None = None,
        reduce: Reducer | None = None,
    ) -> DataFrame:
        """Read all layers of a dataset, merging them with `reduce` if there is more than one."""
        version = version or self.latest
        if dataset not in version.layers:
            raise FileNotFoundError(f"{self.path} holds no committed {dataset}")
        layers = version.layers[dataset]
        df = self._read_dataset(dataset, layers, version)
        return reduce(df) if reduce and len(layers) > 1 else df

    def read_added(self, since: Version, until: Version) -> DataFrame:
        """Read the `rows` layers that are in `until` but not in `since`, without merging them."""
        new_layers = [
            layer for layer in until.layers[ROWS] if layer not in since.layers[ROWS]
        ]
        return (
            self._read_dataset(ROWS, new_layers, until)
            if new_layers
            else self.read(ROWS, until).limit(0)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the stored rows at the positions in `rows`. Needs a `Sorted`."""
        layers = self.latest.layers[ROWS]
        schema = StructType.fromJson(self.latest.schemas[ROWS])
        paths = [f"{self.path}/{layer}" for layer in layers]
        table_bytes = sum((self._root / layer).size() for layer in layers)
        return self._arrangement.read_near(rows, paths, schema, table_bytes)

    def stage(self, rows: DataFrame | Layer, dataset: str = ROWS) -> Layer:
        """Write a layer without committing it, so other datasets in the same commit can use it."""
        if isinstance(rows, Layer):
            return rows
        layer_dir = f"data/{uuid.uuid4().hex}"
        layout = None
        if dataset == ROWS:
            layout = self._arrangement
            self.require(arrangement=self._arrangement_name)
        target_path = (self._root / layer_dir).absolute()
        self._own_layers.add(layer_dir)
        if isinstance(layout, Bucketed):
            num_buckets = self._settings.setdefault(
                _BUCKETS, layout.initial_buckets(self.spark)
            )
            layout.write(rows, target_path, num_buckets)
        elif isinstance(layout, Sorted):
            layout.write(rows, target_path)
        else:
            rows.write.parquet(target_path)
        return Layer(layer_dir, self._read_layers([layer_dir], rows.schema.jsonValue()))

    def commit(
        self,
        *,
        append: Mapping[str, DataFrame | Layer] | None = None,
        replace: Mapping[str, DataFrame | Layer] | None = None,
        batch: int | None = None,
    ) -> Version:
        """Atomically append a layer to some datasets, replace others and record `batch`."""
        layers = dict(self.latest.layers)
        schemas = dict(self.latest.schemas)
        for dataset, rows in (append or {}).items():
            layer = self.stage(rows, dataset)
            self._check_columns(dataset, layer.rows)
            layers[dataset] = [*layers.get(dataset, []), layer.folder]
            schemas[dataset] = layer.rows.schema.jsonValue()
        for dataset, rows in (replace or {}).items():
            layer = self.stage(rows, dataset)
            layers[dataset] = [layer.folder]
            schemas[dataset] = layer.rows.schema.jsonValue()
        return self._publish(layers, schemas, batch)

    def compact(self, dataset: str = ROWS, reduce: Reducer | None = None) -> None:
        """Merge a dataset's newest layers into one with `reduce` once it exceeds `MAX_LAYERS`.

        An older layer is included only when the newer ones total at least half its size, so small
        batches do not trigger a rewrite of a large table. All layers are rewritten when the table
        needs rebucketing, which happens after each fourfold increase in size.
        """
        layers = self.latest.layers[dataset]
        settings = self._settings
        is_bucketed = dataset == ROWS and isinstance(self._arrangement, Bucketed)
        if len(layers) <= MAX_LAYERS and not is_bucketed:
            return
        sizes = [(self._root / layer).size() for layer in layers]
        if is_bucketed:
            target_buckets = Bucketed.grown_buckets(
                self.spark, settings[_BUCKETS], sum(sizes)
            )
            if target_buckets > settings[_BUCKETS]:
                self._fold(dataset, 0, reduce, {**settings, _BUCKETS: target_buckets})
                return
        if len(layers) > MAX_LAYERS:
            start = len(layers) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._fold(dataset, start, reduce, settings)

    def rearrange(self, datasets: Mapping[str, DataFrame]) -> None:
        """Atomically replace `datasets`, writing `rows` in this instance's storage layout.

        Other datasets, applied batches and earlier versions are unchanged.
        """
        if ROWS not in datasets:
            raise ValueError(f"a new arrangement needs the dataset {ROWS}")
        layout_keys = (_ARRANGEMENT, _BUCKETS)
        new_settings = {
            name: value
            for name, value in self._settings.items()
            if name not in layout_keys
        }
        with self._adopting(new_settings):
            self.commit(replace=datasets)

    def unused_layers(self) -> list[str]:
        """List layer paths the latest version does not reference, for retention cleanup."""
        used_layers = {
            layer for layers in self.latest.layers.values() for layer in layers
        }
        all_layers = (f"data/{name}" for name in (self._root / "data").names())
        return sorted(
            f"{self.path}/{layer}" for layer in all_layers if layer not in used_layers
        )

    def discard_own_unused_layers(self) -> None:
        """Delete unused layers written by this instance. Older versions may become unreadable."""
        unused_layers = self._own_layers.difference(*self.latest.layers.values())
        for layer in unused_layers:
            (self._root / layer).remove_folder()
        self._own_layers -= unused_layers

    def _check_columns(self, dataset: str, rows: DataFrame) -> None:
        if dataset not in self.latest.schemas:
            return
        stored_schema = StructType.fromJson(self.latest.schemas[dataset]).simpleString()
        if rows.schema.simpleString() != stored_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {rows.schema.simpleString()}"
            )

    def _fold(
        self, dataset: str, start: int, reduce: Reducer | None, settings: dict
    ) -> None:
        """Compact the layers from index `start` onward into one layer written with `settings`."""
        layers = self.latest.layers[dataset]
        recent_df = self._read_dataset(dataset, layers[start:], self.latest)
        with self._adopting(settings):
            compacted_layer = self.stage(
                reduce(recent_df) if reduce else recent_df, dataset
            )
            updated_layers = {
                **self.latest.layers,
                dataset: [*layers[:start], compacted_layer.folder],
            }
            self._publish(updated_layers, self.latest.schemas, None)

    @contextmanager
    def _adopting(self, settings: dict) -> Iterator[None]:
        """Apply `settings`, rolling back to the previous ones if the block raises."""
        previous_settings, self._settings = self._settings, settings
        try:
            yield
        except BaseException:
            self._settings = previous_settings
            raise

    def _read_dataset(
        self, dataset: str, layers: list[str], version: Version
    ) -> DataFrame:
        is_bucketed = (
            dataset == ROWS and version.settings.get(_ARRANGEMENT) == Bucketed.__name__
        )
        if not is_bucketed or not isinstance(self._arrangement, Bucketed):
            return self._read_layers(layers, version.schemas[dataset])
        root = self._root.absolute()
        schema = StructType.fromJson(version.schemas[ROWS])
        paths = [f"{root}/{layer}" for layer in layers]
        return self._arrangement.read(
            self.spark, paths, schema, version.settings[_BUCKETS]
        )

    def _read_layers(self, layers: list[str], schema: dict) -> DataFrame:
        paths = [f"{self.path}/{layer}" for layer in layers]
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _publish(self, layers: dict, schemas: dict, batch: int | None) -> Version:
        last_batch = self.latest.batch
        applied_ranges = self.latest.applied
        if batch is not None:
            last_batch = batch
            applied_ranges = _add_applied_batch(applied_ranges, batch)
        version = Version(
            self.latest.number + 1,
            last_batch,
            layers,
            schemas,
            applied_ranges,
            {**self._settings},
        )
        manifest_path = self._root / f"versions/{version.number:012d}.json"
        manifest_path.publish_text(json.dumps(asdict(version)))
        self.latest = version
        return version


def _add_applied_batch(applied_ranges: list[list[int]], batch: int) -> list[list[int]]:
    merged_ranges: list[list[int]] = []
    for first, last in sorted([*applied_ranges, [batch, batch]]):
        if merged_ranges and first <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
        else:
            merged_ranges.append([first, last])
    return merged_ranges
