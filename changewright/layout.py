"""Field positions and column names of change records.

A record contains metadata, the row before the change and the row after it. Both images start
with the primary key::

    | 0 ... M-1 | M ... M+K-1  | M+K ... N-1 |
    | metadata  | before image | after image |
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum

# A pipe-delimited record starts with the commit time, log position, operation code and user.
PIPE_METADATA = ("changed_at", "seq", "op", "db_user")
PIPE_METADATA_WIDTH = len(PIPE_METADATA)
TIME_POSITION, SEQ_POSITION, OP_POSITION = 0, 1, 2

# A comma-delimited record starts with only the log position and operation code.
COMMA_METADATA_WIDTH = 2

# Columns that change records and unloads have in addition to the source table's columns.
METADATA_COLUMNS = (*PIPE_METADATA, "file_id", "row_id")

INSERT, UPDATE, DELETE = "I", "U", "D"
OPERATIONS = (INSERT, UPDATE, DELETE)


class Mode(str, Enum):
    """How a record is sliced and its key is derived.

    IMAGES keeps the actual after image and hashes the actual primary key, so all changes to one row
    share a hash. Use it for new pipelines.

    MIDPOINT keeps all fields from (N-2)//2 onward, which includes the end of the before image.
    Its key positions are relative to that slice and so generally miss the primary key. It exists
    for backward compatibility with files and hashes that consumers have already stored.
    """

    MIDPOINT = "midpoint"
    IMAGES = "images"


@dataclass(frozen=True)
class RecordLayout:
    """Validated field positions for one feed. Omit `key_count` if no key is needed."""

    width: int
    metadata_width: int = PIPE_METADATA_WIDTH
    mode: Mode = Mode.MIDPOINT
    key_count: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", Mode(self.mode))
        self._check_slice()
        if self.key_count is not None:
            self._check_key()

    @property
    def image_width(self) -> int:
        return (self.width - self.metadata_width) // 2

    @property
    def slice_start(self) -> int:
        """Position of the first field retained after the metadata."""
        if self.mode is Mode.IMAGES:
            return self.metadata_width + self.image_width
        return (self.width - 2) // 2

    @property
    def slice_width(self) -> int:
        return self.width - self.slice_start

    @property
    def kept_positions(self) -> list[int]:
        return [*range(self.metadata_width), *range(self.slice_start, self.width)]

    @property
    def insert_key_positions(self) -> range:
        """Positions of the key fields for inserts."""
        if self.mode is Mode.IMAGES:
            return self._key_from(self.slice_start)
        return self._key_from(2 * self.slice_start - self.metadata_width)

    @property
    def other_key_positions(self) -> range:
        """The fields that identify the row under every operation code but that of an insert."""
        if self.mode is Mode.IMAGES:
            return self._key_from(self.metadata_width)
        return self._key_from(self.slice_start)

    def _key_from(self, start: int) -> range:
        if self.key_count is None:
            raise ValueError("this layout has no key; give it a key count")
        return range(start, start + self.key_count)

    def _check_slice(self) -> None:
        if self.mode is Mode.IMAGES:
            if self.image_width < 1 or (self.width - self.metadata_width) % 2:
                raise ValueError(
                    f"width {self.width} does not leave two equal images after "
                    f"{self.metadata_width} metadata fields"
                )
        elif self.slice_start < self.metadata_width:
            raise ValueError(
                f"width {self.width} is below {2 * self.metadata_width + 2}: "
                "the slice would overlap the metadata"
            )

    def _check_key(self) -> None:
        if self.metadata_width <= OP_POSITION:
            raise ValueError(
                f"a keyed record needs its operation code in field {OP_POSITION}"
            )
        if self.key_count < 1:
            raise ValueError(f"the key count must be at least 1, not {self.key_count}")
        if self.insert_key_positions.stop > self.width:
            raise ValueError(
                f"a key of {self.key_count} fields runs past the last of {self.width} fields"
            )


@dataclass(frozen=True)
class SourceTable:
    """The columns of a replicated table. Change records store each as `pre_X` and `post_X`."""

    key: tuple[str, ...]
    values: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a replicated table needs a key")
        conflicting_columns = sorted(
            {name.lower() for name in self.columns} & set(METADATA_COLUMNS)
        )
        if conflicting_columns:
            raise ValueError(
                f"rename {conflicting_columns}: records and unloads have such columns themselves"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values

    def only(self, *values: str) -> SourceTable:
        """Return a copy with only these value columns, so that no others are read or shuffled."""
        unknown_columns = sorted(set(values) - set(self.values))
        if unknown_columns:
            raise ValueError(f"not value columns of this table: {unknown_columns}")
        return replace(self, values=values)


def before(names: Iterable[str]) -> list[str]:
    """Return the before-image column names (`pre_X`) for the given columns."""
    return [f"pre_{name}" for name in names]


def after(names: Iterable[str]) -> list[str]:
    """Return the after-image column names (`post_X`) for the given columns."""
    return [f"post_{name}" for name in names]
