"""Table schemas for the claims warehouse and record layouts for its five feeds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changewright.layout import Mode, RecordLayout, SourceTable, after, before
from changewright.operators.records import cleanse_table
from changewright.plans.scratch import new_scratch_path
from changewright.sources.landing import LineArchive
from changewright.sources.tables import stream_parquet

CLAIMS = SourceTable(
    key=("claim_no", "item_no"),
    values=("member_no", "provider_no", "status", "amount", "service_date", "note"),
)
MEMBERS = SourceTable(
    key=("member_no",),
    values=("full_name", "state", "plan_code", "birth_date", "address"),
)
PROVIDERS = SourceTable(
    key=("provider_no", "site_no"),
    values=("name", "specialty", "state", "phone", "remark"),
)
ROSTER = SourceTable(
    key=("person_no",),
    values=(
        "full_name",
        "state",
        "country",
        "degree",
        "school",
        "badge",
        "road",
        "house_no",
    ),
)
POLICIES = SourceTable(key=("policy_no", "term_no"), values=("attributes",))

KEY_COUNT = 2
PROVIDER_WIDTH = 18
POLICY_WIDTH = 2364
PROVIDER_MIDPOINT = RecordLayout(
    PROVIDER_WIDTH, mode=Mode.MIDPOINT, key_count=KEY_COUNT
)
PROVIDER_IMAGES = RecordLayout(PROVIDER_WIDTH, mode=Mode.IMAGES, key_count=KEY_COUNT)
POLICY_IMAGES = RecordLayout(POLICY_WIDTH, mode=Mode.IMAGES, key_count=KEY_COUNT)

ROSTER_SIDECAR = "roster/meta.dat"
PROVIDER_SIDECAR = "provider/meta.csv"
POLICY_SIDECAR = "policy/meta.csv"

# Snapshot date of the `claim_audit` unload.
AUDIT_TAKEN_AT = "2024-02-01"


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _change_schema(table: SourceTable) -> str:
    fields = _string_columns_ddl(
        ["op", "db_user", *before(table.columns), *after(table.columns)]
    )
    return f"seq bigint, changed_at timestamp_ntz, {fields}, file_id bigint"


SCHEMAS = {
    "claim_changes": _change_schema(CLAIMS),
    "member_changes": _change_schema(MEMBERS),
    "claim_base": f"row_id bigint, {_string_columns_ddl(CLAIMS.columns)}",
    "claim_audit": f"row_id bigint, {_string_columns_ddl(CLAIMS.columns)}",
    "landed_files": (
        "file_id bigint, path string, feed string, landed_at timestamp_ntz, declared_rows bigint"
    ),
    "change_reviews": "seq bigint, rejected int",
}


@dataclass(frozen=True)
class Warehouse:
    """A directory with one Parquet table per `SCHEMAS` entry, plus the feeds' line archives."""

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def cleansed(self, name: str) -> DataFrame:
        """Return the cleansed table with blanks as '', which key hashes distinguish from null."""
        return cleanse_table(self.raw(name))

    def normalized(self, name: str) -> DataFrame:
        """Return the cleansed table with blanks as null, as required for change replay."""
        return cleanse_table(self.raw(name), empty_as_null=True)

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self._path(name), SCHEMAS[name])

    def files(self, feed: str) -> LineArchive:
        """Return the line archive for 'provider', 'policy', 'roster' or 'sidecar' (all sidecars)."""
        return LineArchive(
            self.spark, self._path(f"{feed}_lines"), self._path("sidecar_lines")
        )

    def landing_log(self, feed: str) -> DataFrame:
        return self.raw("landed_files").filter(col("feed") == feed)

    def output(self, label: str) -> str:
        """Return a new, unused output path."""
        return new_scratch_path(self.spark, label)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
