"""Base classes for streaming jobs: query startup, exactly-once batches and table maintenance."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.categories import TICKS, EventCategory
from tapehouse.operators.rows import make_latest_revision_combiner, project
from tapehouse.runtime import (
    cached,
    concurrently,
    get_default_parallelism,
    is_local,
    preferring,
)
from tapehouse.sources.table import MicroBatch, Combine, Layout, Table, date_layout
from tapehouse.streaming.repeats import (
    DeduplicatingTable,
    get_first_deliveries,
    with_delivery_counts,
    build_pruning_predicate,
)

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that keeps the tables under ``root`` up to date."""

    output_mode = "append"
    batches_between_compactions = 600

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self._tables: list[Table] = []

    def parse(self, df: DataFrame) -> DataFrame:
        """Apply expensive per-row transforms. A replay runs them once, however often ``prepare`` reads its stream."""
        return df

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, whose micro-batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch. If interrupted, it is retried with the same ``batch`` on restart.

        If ``prepare`` is stateful, ``df`` must be evaluated only once: use a single write or cache it.
        """

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = "1 second",
        parsed: bool = False,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``. If it is None, process all available data and stop."""
        streams = streams if parsed else map(self.parse, streams)
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Each state partition costs a commit per batch, and local mode gains nothing from more partitions than cores.
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(get_default_parallelism(self.spark))}
            if is_local(self.spark)
            else {}
        )
        with preferring(self.spark, _STATE_SETTINGS | shuffle_settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available data and wait for the query to finish."""
        self.start(*streams, interval=None).awaitTermination()

    def table(
        self, name: str, layout: Layout | None = None, combine: Combine | None = None
    ) -> Table:
        """Register a table managed by this job."""
        self._tables.append(Table(self.spark, f"{self.root}/{name}", layout, combine))
        return self._tables[-1]

    def table_by_id(self, name: str, layout: Layout, id_column: str) -> Table:
        """Register a table that deduplicates redelivered rows by ``id_column``."""
        self._tables.append(
            DeduplicatingTable(self.spark, f"{self.root}/{name}", layout, id_column)
        )
        return self._tables[-1]

    def revised_table(
        self, name: str, layout: Layout, key_columns: Sequence[str]
    ) -> Table:
        """Register a table that resolves each key to the row with the highest ``revision``."""
        return self.table(name, layout, make_latest_revision_combiner(key_columns))

    def append(self, batch: MicroBatch, *writes: tuple[Table, DataFrame]) -> None:
        """Append to several tables concurrently, each at most once per ``batch``."""
        concurrently(
            self.spark, *[partial(table.append, df, batch) for table, df in writes]
        )

    def compact(self) -> None:
        """Compact small files. Superseded files are kept until the next compaction, as a retry may need them."""
        self.vacuum()
        concurrently(self.spark, *[table.compact for table in self._tables])

    def vacuum(self) -> None:
        """Remove the superseded files that this run wrote."""
        for table in self._tables:
            table.vacuum()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if self.output_mode == "append":
            self.process(df, batch)
        else:
            self._on_stateful_batch(df, batch)
        if (batch_id + 1) % self.batches_between_compactions == 0:
            self.compact()

    def _on_stateful_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        # Spark disables adaptive query execution (AQE) for stateful plans, but the downstream work
        # here is plain batch processing, which needs AQE to split skewed partitions.
        batch_conf = df.sparkSession.conf
        batch_conf.set(
            "spark.sql.adaptive.enabled",
            self.spark.conf.get("spark.sql.adaptive.enabled"),
        )
        try:
            if all(table.holds(batch) for table in self._tables):
                # This retry has nothing left to write, but the batch must be evaluated to commit its state.
                df.count()
            else:
                self.process(df, batch)
        finally:
            batch_conf.set("spark.sql.adaptive.enabled", "false")


class DeduplicatingStreamJob(StreamJob):
    """A job that processes each ``event_ref`` once, however late the event or its duplicates arrive.

    By default, state is kept for every event. ``copy_horizon``, such as ``"1 hour"``, sets a watermark
    delay after which state is evicted, and the few rows that arrive behind the watermark are looked up
    in a table by event time. This bounds the state and remains exact as long as duplicates share
    the original's event time, which holds unless a producer assigns incorrect identities.
    """

    output_mode = "update"
    category: EventCategory = TICKS
    id_column = "arrival_id"
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, root: str, copy_horizon: str | None = None):
        super().__init__(spark, root)
        time_column = self.category.time
        self._forget_after = (time_column, copy_horizon) if copy_horizon else None
        self._seen = (
            self.table(
                "seen_events",
                date_layout(self.category.date, time_column, [time_column]),
            )
            if copy_horizon
            else None
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return with_delivery_counts(project(events, *self.columns), self._forget_after)

    @contextmanager
    def new_events(self, df: DataFrame, batch: MicroBatch) -> Iterator[DataFrame]:
        """Yield a DataFrame with the first row of each event not seen in an earlier batch."""
        first_deliveries = get_first_deliveries(df, self.id_column)
        if self._seen is None:
            yield first_deliveries.drop("forgotten")
            return
        with cached(first_deliveries) as events:
            seen_events = self._seen.read_before(batch)
            if seen_events is not None:
                predicate = build_pruning_predicate(
                    events.filter("forgotten"), self._seen, self.category.time
                )
                events = events.join(
                    seen_events.filter(predicate), "event_ref", "left_anti"
                )
            self._seen.append(project(events, "event_ref", self.category.time), batch)
            yield events.drop("forgotten")
