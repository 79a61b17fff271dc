"""Schemas and readers for raw tables, each stored in a data directory as a ``<name>.parquet`` file or directory.

An ingested store can also be used as a data directory for the category tables it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BOOK_LEVELS,
    CATEGORIES,
    ECONOMIC_DATA,
    INDICATORS,
    TICKS,
    EventCategory,
)
from tapehouse.runtime import REPLAY_BYTES_PER_CORE, get_default_parallelism
from tapehouse.sources.files import HadoopFileSystem
from tapehouse.sources.table import Table

# By default, the file source skips files over a week older than the newest file, such as restored files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def _build_stored_schema(category: EventCategory, *extra_fields: str) -> str:
    fields = [
        f"{field.name} {field.dataType.simpleString()}" for field in category.schema
    ]
    return ", ".join(["arrival_id bigint", *fields, *extra_fields])


_FRAME_SCHEMA = """frame_id bigint, source_system_name string, component_instance_name string,
    received_at timestamp, frame string"""
_VERSION_METADATA_SCHEMA = "arrival_id bigint, source_system_name string, component_instance_name string, ingestion_time timestamp"

# The first column of every table is an ID that increases in arrival order.
SCHEMAS = {
    "raw_frames": _FRAME_SCHEMA,
    "depth_frames": _FRAME_SCHEMA,
    "contract_listings": "listing_id bigint, fetched_at timestamp, body string",
    "socket_events": """event_id bigint, source_system_name string, received_at timestamp, symbol_code string,
        req_id bigint, leg string, kind string, feed_state string, feed_status string, price double, size string,
        operation int, side int, book_position int, market_maker string, is_smart_depth boolean, tick_type int,
        trade_time bigint, attrib struct<past_limit: boolean, unreported: boolean>, exchange_code string,
        special_conditions string""",
    "buffer_records": """record_id bigint, topic string, partition_no int, appended_at timestamp,
        record_key binary, record_value binary""",
    "ticks": _build_stored_schema(TICKS, "ingestion_time_realtime_store timestamp"),
    "book_levels": _build_stored_schema(
        BOOK_LEVELS, "ingestion_time_realtime_store timestamp"
    ),
    "indicators": _build_stored_schema(INDICATORS),
    "economic_data": _build_stored_schema(ECONOMIC_DATA),
    "macro_files": "file_id bigint, source_system_name string, file_path string, fetched_at timestamp, content string",
    "derivative_symbols": f"""{_VERSION_METADATA_SCHEMA}, symbol_code string, symbol_type string, tick_size double, underlying string,
        price_unit string, contract_unit string, expiry_date date, future_symbol string, strike double,
        option_right string""",
    "economic_releases": f"""{_VERSION_METADATA_SCHEMA}, publisher_code string, release_code string, release_frequency string,
        release_time timestamp, release_content string, underlyings array<string>""",
    "data_dictionary": """entry_id bigint, kind string, category_field string, term string, unit string,
        source_system_name string, source_field string""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str | Sequence[str], name: str) -> DataFrame:
    """Read a raw table with its declared schema and any partition columns.

    Given several directories, use the first that contains the table. For ingested tables,
    ``record_id`` is renamed to ``arrival_id``.
    """
    topic = next(
        (category.topic for category in CATEGORIES if category.table == name), None
    )
    for directory in data_dir if isinstance(data_dir, (list, tuple)) else [data_dir]:
        path = table_path(directory, name)
        if HadoopFileSystem(spark, path).exists(path):
            break
        if (
            topic
            and (ingested_df := Table(spark, f"{directory}/{topic}").read_before())
            is not None
        ):
            return ingested_df.withColumnRenamed("record_id", "arrival_id")
    return spark.read.schema(SCHEMAS[name]).parquet(path).drop("load")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream. Row order is not guaranteed."""
    return stream_files(spark, table_path(data_dir, name), name)


def stream_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a Parquet file, directory or glob pattern using the schema of the raw table ``name``.

    Any backlog is processed in micro-batches of bounded size. The directory may be a topic written to storage.
    """
    options = NO_FILE_AGE_LIMIT_OPTIONS | {
        "maxBytesPerTrigger": REPLAY_BYTES_PER_CORE.get(spark)
        * get_default_parallelism(spark)
    }
    if Table(spark, path).exists() or not HadoopFileSystem(spark, path).glob(path):
        options["recursiveFileLookup"] = True
    # The file source only accepts directories and glob patterns, so express a single file as a glob.
    parent, _, basename = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{parent or '.'}/{{{basename}}}")
    )
