"""Builders for small raw test tables. All values are synthetic."""

import json
import os
from datetime import UTC, date, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.categories import TICKS
from tapehouse.sources.inputs import SCHEMAS, table_path
from tests import models

SESSION_OPEN = datetime(2025, 3, 3, 15, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds):
    return SESSION_OPEN + timedelta(seconds=seconds)


def _ingestion_metadata(arrival_id, seconds):
    return {
        "arrival_id": arrival_id,
        "source_system_name": "web",
        "component_instance_name": "connector_0",
        "ingestion_time": at(seconds),
        "event_ref": f"ref-{arrival_id}",
    }


def tick(arrival_id, seconds=0, price=10.0, size=1.0, **overrides):
    instrument_fields = {
        "exchange_code": "CME",
        "symbol_code": "AAH25",
        "symbol_type": "futures",
    }
    quote_fields = {
        "price": price,
        "price_unit": "1_USdollar",
        "size": size,
        "size_unit": "1_contract",
    }
    return (
        _ingestion_metadata(arrival_id, seconds)
        | instrument_fields
        | quote_fields
        | {"tick_time": at(seconds)}
        | overrides
    )


def book_level(arrival_id, seconds, side, level, price, size=1.0, **overrides):
    level_fields = {
        "side": side,
        "level": level,
        "max_level": 12,
        "l2_time": at(seconds),
    }
    return tick(arrival_id, seconds, price, size) | level_fields | overrides


def indicator(arrival_id, base_event, value=1.0, **overrides):
    reference_fields = {
        "category_schema_ref": base_event["event_ref"],
        "market_event_time": base_event["tick_time"],
        "indicator_scope": "tick",
    }
    value_fields = {
        "indicator_name": "stress",
        "indicator_value": value,
        "indicator_value_unit": "1_point",
    }
    return (
        base_event
        | {"arrival_id": arrival_id}
        | reference_fields
        | value_fields
        | overrides
    )


def figure(arrival_id, seconds, value, **overrides):
    release_fields = {
        "publisher_code": "OFFICE",
        "release_code": "WEEKLY",
        "release_time": at(seconds),
    }
    value_fields = {
        "release_field": "stocks",
        "release_field_value": value,
        "release_field_value_unit": "1000_barrels",
    }
    return (
        _ingestion_metadata(arrival_id, seconds)
        | release_fields
        | value_fields
        | overrides
    )


def terms(arrival_id, symbol_code="AAH25", seconds=-SECONDS_PER_DAY, **overrides):
    contract = {
        "symbol_code": symbol_code,
        "symbol_type": "futures",
        "tick_size": 0.01,
        "underlying": "crude",
    }
    units = {
        "price_unit": "1_USdollar",
        "contract_unit": "1000_barrels",
        "expiry_date": date(2025, 6, 20),
    }
    return _ingestion_metadata(arrival_id, seconds) | contract | units | overrides


def release(arrival_id, underlyings, **overrides):
    description = {
        "release_frequency": "weekly",
        "release_content": "inventories",
        "underlyings": underlyings,
    }
    return figure(arrival_id, -SECONDS_PER_DAY, 0.0) | description | overrides


def frame(frame_id, body, seconds=0, **overrides):
    text = json.dumps(body) if isinstance(body, dict) else body
    return (
        _ingestion_metadata(frame_id, seconds)
        | {"frame_id": frame_id, "received_at": at(seconds), "frame": text}
        | overrides
    )


def listing(listing_id, body):
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"listing_id": listing_id, "fetched_at": SESSION_OPEN, "body": text}


def callback(event_id, **overrides):
    feed_fields = {
        "source_system_name": "socket",
        "symbol_code": "AAH25",
        "req_id": 7,
        "leg": "depth",
        "kind": "data",
    }
    return {"event_id": event_id, "received_at": at(event_id)} | feed_fields | overrides


def control(event_id, state="VALID", status="ON", **overrides):
    return callback(
        event_id, kind="control", feed_state=state, feed_status=status, **overrides
    )


def operation(
    event_id, operation_code, side, position, price=None, size="1", **overrides
):
    return callback(
        event_id,
        operation=operation_code,
        side=side,
        book_position=position,
        price=price,
        size=size,
        **overrides,
    )


def record(record_id, value, topic=TICKS.topic, seconds=0):
    metadata = {"topic": topic, "partition_no": 0, "appended_at": at(seconds)}
    return {"record_id": record_id, "record_value": value} | metadata


def tick_record(record_id, seconds=0, **overrides):
    return record(
        record_id,
        models.to_wire(tick(record_id, seconds, **overrides), TICKS),
        seconds=seconds,
    )


def macro_file(file_id, content, source="office"):
    metadata = {"source_system_name": source, "file_path": f"{file_id}.csv"}
    return {
        "file_id": file_id,
        "fetched_at": at(file_id),
        "content": content,
    } | metadata


def domain(entry_id, field, term):
    return {
        "entry_id": entry_id,
        "kind": "domain",
        "category_field": field,
        "term": term,
    }


def mapping(entry_id, header, field, term=None, unit=None, source="office"):
    source_fields = {
        "kind": "mapping",
        "unit": unit,
        "source_system_name": source,
        "source_field": header,
    }
    return domain(entry_id, field, term) | source_fields


@cache
def _arrow_schema(name):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, _arrow_schema(name)))


def append_input_files(folder, **tables):
    """Append one Parquet file to each named table under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        path = table_path(folder, name)
        os.makedirs(path, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(name)), f"{path}/.draft"
        )
        os.rename(f"{path}/.draft", f"{path}/{len(os.listdir(path))}.parquet")
    return str(folder)
