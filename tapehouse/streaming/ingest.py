"""Jobs that ingest the buffer into the realtime store, and archive connector and store data to the lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.categories import SOURCE_COLUMN, EventCategory, get_category
from tapehouse.functions.clock import utc_date
from tapehouse.functions.codes import safe_folder_name
from tapehouse.functions.sqltext import is_in
from tapehouse.operators.frames import classify_frames
from tapehouse.operators.rows import deduplicate_by_id, derive, project
from tapehouse.runtime import cached, concurrently
from tapehouse.sources import avro
from tapehouse.sources.table import MicroBatch, Layout, date_layout, store_layout
from tapehouse.sources.topics import follow_buffer
from tapehouse.streaming.job import StreamJob

logger = logging.getLogger(__name__)

REJECTED_RECORDS_LAYOUT = date_layout("append_date", "appended_at", ["record_id"])

_WIRE_FORMAT_COLUMNS = {
    "schema_id": "try_cast(conv(hex(substring(record_value, 2, 4)), 16, 10) AS int)",
    "value_bytes": "length(record_value)",
}


class TopicIngest(StreamJob):
    """Decode each category topic into its own table, deduplicated by record id.

    If ``mirror`` names a catalog namespace, new rows are also appended to the table named after the
    topic there, which is how an external database is fed. A retried batch adds only the missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        categories: Sequence[EventCategory],
        mirror: str | None = None,
    ):
        super().__init__(spark, root)
        self._categories = categories
        self._mirror = mirror
        layouts = {category.topic: store_layout(category) for category in categories}
        self.tables = {
            name: self.table_by_id(name, layout, "record_id")
            for name, layout in layouts.items()
        }
        self.refused = {
            name: self.table_by_id(
                f"{name}_unqualified", REJECTED_RECORDS_LAYOUT, "record_id"
            )
            for name in layouts
        }

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.filter(is_in("topic", self.tables))

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        with cached(df) if len(self._categories) > 1 else nullcontext():
            concurrently(
                self.spark,
                *[
                    partial(self._ingest, df, category, batch)
                    for category in self._categories
                ],
            )

    def _ingest(
        self, records: DataFrame, category: EventCategory, batch: MicroBatch
    ) -> None:
        table = self.tables[category.topic]
        rejected_table = self.refused[category.topic]
        wire_columns = _WIRE_FORMAT_COLUMNS if category.given_writers else {}
        deduplicated_df = deduplicate_by_id(
            avro.of_topic(records, category.topic), "record_id"
        )
        is_retry = self._mirror and table.holds(batch)
        with cached(
            avro.decode(derive(deduplicated_df, **wire_columns), category)
        ) as decoded:
            events = project(
                decoded.filter("reason IS NULL"),
                "record_id",
                *wire_columns,
                *category.columns,
            )
            timestamped_events = derive(
                events, ingestion_time_realtime_store="current_timestamp()"
            )
            self.append(
                batch,
                (table, timestamped_events),
                (rejected_table, avro.undecodable(decoded)),
            )
        if self._mirror and table.holds(batch):
            self._copy_to_mirror(
                project(table.read_batch(batch), *category.columns), category, is_retry
            )

    def _copy_to_mirror(
        self, df: DataFrame, category: EventCategory, is_retry: bool
    ) -> None:
        table_name = f"{self._mirror}.{category.topic}"
        if is_retry and self.spark.catalog.tableExists(table_name):
            df = df.exceptAll(project(self.spark.table(table_name), *category.columns))
        df.write.saveAsTable(table_name, mode="append")

    def check_not_empty(self, topic: str, strict: bool = False) -> None:
        """Raise if all of the topic's records were rejected. If none were received, raise if ``strict``, else warn."""
        if self.tables[topic].partitions():
            return
        if self.refused[topic].partitions():
            raise RuntimeError(
                f"no record of {topic} could be decoded; see {self.refused[topic].path}"
            )
        message = f"{self.tables[topic].path} is empty: its topic has had no records"
        if strict:
            raise RuntimeError(message)
        logger.warning(message)


def ingest_topics(
    spark: SparkSession,
    buffer: str,
    topics: Sequence[str],
    target: str,
    start: str | int = "earliest",
    interval: str | None = "1 second",
    mirror: str | None = None,
    schemas: Mapping[str, Mapping[int, dict]] | None = None,
    **kafka_options: str,
) -> tuple[TopicIngest, StreamingQuery]:
    """Start ingesting ``topics`` from the buffer at ``buffer`` into tables under ``target``.

    ``schemas`` optionally maps a topic to its Avro writer schemas by id. That topic's table includes
    any fields those schemas add, plus each record's ``schema_id`` and ``value_bytes``.
    """
    category_overrides = {
        topic: avro.with_writer_schemas(get_category(topic), writer_schemas)
        for topic, writer_schemas in (schemas or {}).items()
    }
    job = TopicIngest(
        spark,
        target,
        [category_overrides.get(topic) or get_category(topic) for topic in topics],
        mirror,
    )
    records = follow_buffer(
        spark, buffer, topics, job.checkpoint, start, **kafka_options
    )
    return job, job.start(records, interval=interval)


class FrameArchive(StreamJob):
    """Archive raw frames verbatim, deduplicated by id and partitioned by source, kind and date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitions = {
            "source": safe_folder_name(SOURCE_COLUMN),
            "kind": "kind",
            "archive_date": utc_date("received_at"),
        }
        self.frames = self.table_by_id(
            "raw_frames", Layout(partitions, ["frame_id"]), "frame_id"
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.frames.append(classify_frames(deduplicate_by_id(df, "frame_id")), batch)


class Backup(StreamJob):
    """Copy a table's new files to the lake without deduplicating, partitioned by ``folder`` and the date of ``time``."""

    def __init__(self, spark: SparkSession, root: str, folder: str, time: str):
        super().__init__(spark, root)
        self.copy = self.table(
            "rows",
            Layout(
                {"folder": safe_folder_name(folder), "archive_date": utc_date(time)}
            ),
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.copy.append(df, batch)
