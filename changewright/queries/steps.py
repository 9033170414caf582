"""Individual steps of the two jobs, each run on a full table, to inspect a load stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewright.functions.cleansing import ASCII_WHITESPACE
from changewright.layout import RecordLayout
from changewright.operators import records
from changewright.queries.warehouse import (
    CLAIMS,
    PROVIDER_IMAGES,
    PROVIDER_MIDPOINT,
    PROVIDER_WIDTH,
    Warehouse,
)
from changewright.sinks.files import write_table
from changewright.sources import records as reading
from changewright.sources.readers import read_pipe_files

# Provider record fields: after-image key, operation, log position and new phone number.
PHONE_EXTRACT_POSITIONS = (11, 12, 2, 1, 16)


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five raw fields from each provider record, in `PHONE_EXTRACT_POSITIONS` order."""
    providers = _read_providers(spark, data_dir).drop(reading.FILE_NAME_COLUMN)
    return records.select_by_position(providers, PHONE_EXTRACT_POSITIONS)


def post_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw metadata and midpoint slice of each provider record."""
    return records.post_image(_read_providers(spark, data_dir), PROVIDER_MIDPOINT)


def post_image_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw metadata and actual after image of each provider record."""
    return records.post_image(_read_providers(spark, data_dir), PROVIDER_IMAGES)


def with_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file name to each roster line."""
    return reading.with_file_name(
        Warehouse(spark, data_dir).files("roster").numbered_lines()
    )


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each row of the initial snapshot into one pipe-delimited line."""
    return records.flatten_record(Warehouse(spark, data_dir).raw("claim_base"))


def key_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields that the midpoint layout treats as each provider record's key."""
    return _extract_keys(_read_providers(spark, data_dir), PROVIDER_MIDPOINT)


def key_by_operation_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the actual primary key of each provider record."""
    return _extract_keys(_read_providers(spark, data_dir), PROVIDER_IMAGES)


def cleanse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the member changes' string columns, trimming whitespace and control characters."""
    return records.cleanse_table(Warehouse(spark, data_dir).raw("member_changes"))


def cleanse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the initial snapshot, trimming whitespace but not other control characters."""
    return records.cleanse_table(
        Warehouse(spark, data_dir).raw("claim_base"), ASCII_WHITESPACE
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the concatenated composite key for each row of the audit snapshot."""
    keys = (
        Warehouse(spark, data_dir).cleansed("claim_audit").select("row_id", *CLAIMS.key)
    )
    return records.with_key_text(keys, CLAIMS.key)


def md5_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each note in the audit snapshot with MD5, to compare notes without displaying them."""
    notes = Warehouse(spark, data_dir).cleansed("claim_audit").select("row_id", "note")
    return records.with_fingerprint(notes, "note", "note_hash").drop("note")


def with_pk_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse full provider records and add a hash of the midpoint layout's key fields."""
    cleansed = records.cleanse_table(_read_providers(spark, data_dir))
    return records.with_pk_hash(cleansed, PROVIDER_MIDPOINT)


def with_pk_hash_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse full provider records and add a hash of their actual primary key."""
    cleansed = records.cleanse_table(_read_providers(spark, data_dir))
    return records.with_pk_hash(cleansed, PROVIDER_IMAGES)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw provider records as CSV, preserving quotes and padding, and read them back."""
    return _round_trip_providers(spark, data_dir, "csv")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw provider records as Parquet and read them back."""
    return _round_trip_providers(spark, data_dir, "parquet")


def sink_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw provider records as ORC and read them back."""
    return _round_trip_providers(spark, data_dir, "orc")


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pipe_files(
        spark, Warehouse(spark, data_dir).files("provider"), PROVIDER_WIDTH
    )


def _round_trip_providers(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    output = Warehouse(spark, data_dir).output("providers")
    return write_table(_read_providers(spark, data_dir), output, file_format)


def _extract_keys(providers: DataFrame, layout: RecordLayout) -> DataFrame:
    return records.with_key(records.cleanse_table(providers), layout).select(
        "_c1", "_c2", "key"
    )
