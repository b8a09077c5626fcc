"""Jobs on ``json_lines``: device documents whose nested payload varies by source and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from reshapekit.functions.json_types import JSON_KEY
from reshapekit.operators import json_keys
from reshapekit.operators.history import merge_patches
from reshapekit.operators.json_parsing import with_parsed_object
from reshapekit.operators.json_tree import extract_json_leaves
from reshapekit.schemas.json_schema import parse_sample
from reshapekit.sinks.files import sink_parquet
from reshapekit.sources.archive import read_schema_text, read_table
from reshapekit.sources.json_files import scan_json_sample
from reshapekit.sources.restore import restore_lines, restore_schema
from reshapekit.storage import working_folder
from reshapekit.streaming.backfill import backfill
from reshapekit.streaming.sources import stream_feed
from reshapekit.streaming.streams import AggregatingStream, Stream

# Name of the feed's sample document, key identifying a line's source, and path to the payload.
SAMPLE = "device_feed"
SOURCE_KEY = "key2"
PAYLOAD = ("key3",)

# Schema for parsing a line into a device ID and its reported settings.
DEVICE_REPORT = (
    StructType()
    .add("device", StringType(), metadata={JSON_KEY: "key1"})
    .add("state", MapType(StringType(), StringType()), metadata={JSON_KEY: "key3"})
)


def load_json_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the feed's files and load the fields in its sample document as strings.

    This avoids a schema inference pass and keeps the schema stable across runs. See
    :func:`sample_schema_drift` for the keys it drops.
    """
    input_path = restore_lines(_lines(spark, data_dir))
    return scan_json_sample(
        spark, input_path, restore_schema(spark, data_dir, "sample", SAMPLE)
    )


def sample_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, the keys dropped or left NULL when loading with the sample schema.

    A high ``extra`` count for a key indicates that the sample needs updating.
    """
    sample = parse_sample(read_schema_text(spark, data_dir, "sample", SAMPLE))
    return json_keys.detect_drift_from_sample(
        _lines(spark, data_dir), "raw_line", sample, SOURCE_KEY
    )


def discover_nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload key with the number of lines that contain it.

    This scans all lines, so it finds rare keys that a sample document may omit.
    """
    return json_keys.discover_json_keys(_lines(spark, data_dir), "raw_line", PAYLOAD)


def sampled_key_discovery(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the payload keys and their counts by parsing a random sample of the lines.

    Parsing dominates the cost of :func:`discover_nested_keys`. Rare keys may be missed.
    """
    lines = read_table(spark, data_dir, "json_lines")
    return json_keys.sample_json_keys(lines, "raw_line", PAYLOAD, fraction, seed)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct string counts per payload key to separate identifiers from categories."""
    return json_keys.json_key_cardinality(_lines(spark, data_dir), "raw_line", PAYLOAD)


def load_json_all_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a wide table with one column per payload key and return its non-null values.

    The columns depend on the data, so the written table is returned unpivoted, with one row per
    line and key.
    """
    wide_df = json_keys.widen_json(
        _lines(spark, data_dir), "raw_line", PAYLOAD, keep=["line_id"]
    )
    written_df = sink_parquet(wide_df, output or working_folder(spark, "wide-devices"))
    return json_keys.unpivot_wide_table(written_df, keep=["line_id"])


def draft_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a flat payload schema for each source and return it as DDL.

    Parse the DDL with ``StructType.fromDDL`` to use it in a typed reader. For keys that differ
    only in case, pass the DDL and ``json_keys`` to ``json_keys.record_type_to_schema`` instead.
    """
    return json_keys.infer_record_types(
        _lines(spark, data_dir), "raw_line", PAYLOAD, SOURCE_KEY
    )


def merge_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's payloads into its current state; a null value deletes the key.

    Devices send partial updates, so no single line contains the full state.
    """
    lines = with_parsed_object(
        _lines(spark, data_dir), "raw_line", "report", DEVICE_REPORT
    )
    reports = lines.select("report.*", "received_at", "line_id").dropna(subset="device")
    merged_df = merge_patches(
        reports, ["device"], "state", order=["received_at", "line_id"]
    )
    entries = F.map_entries("state").cast(
        "array<struct<field:string, field_value:string>>"
    )
    return merged_df.withColumn("state", entries)


def flatten_json_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document to one row per leaf, at any depth, identified by its JSON Pointer.

    No keys collide and no values are dropped, so this suits documents with an unknown schema.
    """
    return extract_json_leaves(_lines(spark, data_dir), "raw_line", keep=["line_id"])


def stream_key_registry(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill the registry of each source's payload keys by streaming the archived lines."""
    lines = _lines(spark, data_dir)
    return backfill(
        follow_key_registry, lines, "received_at", state_partitions=state_partitions
    )


def follow_key_registry(spark: SparkSession, landing: str, output: str) -> Stream:
    """Maintain a registry of each source's payload keys with first- and last-seen timestamps."""
    lines = stream_feed(spark, landing, "json_lines")
    registry = json_keys.json_key_registry(
        lines, "raw_line", PAYLOAD, SOURCE_KEY, "received_at"
    )
    return AggregatingStream(registry, output, keys=["source", "field"])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_lines")
