"""Stateful connector jobs: forward-filling quotes, maintaining order books, and publishing both.

Each job runs its batch operator on every micro-batch and persists per-key state (latest field
values or order book) in a keyed table. A per-key state function would send all of a hot key's rows
through one task, whereas the batch operators distribute them. Each key's rows must arrive in id order,
as they do from a keyed topic. Out-of-order rows are written to the job's ``overtaken`` table.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.categories import BOOK_DEPTH, TICKS
from tapehouse.operators import book_replay, feed_gate, frames, legacy
from tapehouse.operators.rows import deduplicate_by_id, derive, project, union_by_name
from tapehouse.runtime import cached
from tapehouse.sources import avro
from tapehouse.sources.table import MicroBatch, Table, date_layout, store_layout
from tapehouse.sources.topics import as_records, buffer_folder, conid_key
from tapehouse.streaming.job import StreamJob
from tapehouse.streaming.repeats import FALSE_PREDICATE, build_pruning_predicate


class _OrderedJob(StreamJob):
    """A job that cannot apply a row once its key's state has advanced past that row's id.

    Such rows are usually redeliveries, detected by checking the ids already processed. The rest are written
    in full to ``overtaken``, along with their key's last processed id. That table is created with its first row.
    """

    id_column = "event_id"
    behind = staticmethod(feed_gate.events_behind)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._by_arrival = date_layout("received_date", "received_at", [self.id_column])
        self.overtaken = self.table("overtaken", self._by_arrival)
        self._taken = self.table("taken_ids", self._by_arrival)

    def _accounts(
        self, df: DataFrame, states: DataFrame | None, batch: MicroBatch
    ) -> Iterator[tuple[Table, DataFrame]]:
        """Yield the writes that record the batch's ids and any rows that are out of order relative to ``states``."""
        yield self._taken, project(df, self.id_column, "received_at")
        processed_ids = self._taken.read_before(batch)
        if states is None or processed_ids is None:
            return
        max_processed_id = states.selectExpr(f"max({self.id_column})").first()[0]
        late_df = self.behind(
            df.filter(F.col(self.id_column) <= max_processed_id), states
        )
        if (
            predicate := build_pruning_predicate(late_df, self._taken, self.id_column)
        ) != FALSE_PREDICATE:
            deduplicated_df = deduplicate_by_id(late_df, self.id_column)
            yield self.overtaken, deduplicated_df.join(
                processed_ids.filter(predicate), self.id_column, "left_anti"
            )


class _QuoteJob(_OrderedJob):
    """Forward-fill a stream of raw frames into ticks, looking up symbol codes in ``symbols`` by conid."""

    id_column = "frame_id"
    behind = staticmethod(frames.quotes_behind)

    def __init__(self, spark: SparkSession, root: str, symbols: DataFrame):
        super().__init__(spark, root)
        self._symbols = symbols
        self.refused = self.table_by_id(
            "ticks_unqualified", self._by_arrival, "frame_id"
        )
        self._known = self.table("last_quotes", combine=frames.last_quotes)

    @abstractmethod
    def output(self, validated_quotes: DataFrame) -> tuple[Table, DataFrame]:
        """Return the target table and the batch's ticks in that table's format."""

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        previous_quotes = self._known.read_before(batch)
        with cached(
            frames.validate_quotes(
                frames.forward_fill_quotes_incremental(df, previous_quotes),
                self._symbols,
            )
        ) as validated_quotes:
            self.append(
                batch,
                self.output(validated_quotes),
                (self.refused, frames.get_rejected_frames(validated_quotes)),
                (self._known, frames.last_quotes(validated_quotes)),
                *self._accounts(df, previous_quotes, batch),
            )


class TickNormalizer(_QuoteJob):
    """Normalize raw frames into ticks and write them to a table."""

    def __init__(self, spark: SparkSession, root: str, symbols: DataFrame):
        super().__init__(spark, root, symbols)
        self.ticks = self.table("ticks", store_layout(TICKS))

    def output(self, validated_quotes: DataFrame) -> tuple[Table, DataFrame]:
        return self.ticks, frames.quotes_to_ticks(validated_quotes)


class TickPublisher(_QuoteJob):
    """Publish ticks from raw frames to the tick topic, keyed by conid, using the frame id as the record id."""

    def __init__(self, spark: SparkSession, root: str, symbols: DataFrame):
        super().__init__(spark, root, symbols)
        self.buffer = buffer_folder(spark, self.root)

    def output(self, validated_quotes: DataFrame) -> tuple[Table, DataFrame]:
        encoded = frames.quotes_to_ticks(validated_quotes, "conid").withColumn(
            "record_value", avro.encode(TICKS)
        )
        messages = derive(
            encoded,
            record_id="frame_id",
            appended_at="ingestion_time",
            record_key=conid_key("conid"),
        )
        return self.buffer, as_records(messages, TICKS.topic)


class OrderBookUpdater(_OrderedJob):
    """Maintain order books from a stream of socket events, and append every changed level."""

    def __init__(self, spark: SparkSession, root: str, depth: int = BOOK_DEPTH):
        super().__init__(spark, root)
        self._depth = depth
        self.changes = self.table(
            "book_changes", date_layout("received_date", "received_at")
        )
        self.refused = self.table("book_changes_unqualified", self.changes.layout)
        self._books = self.table("books", combine=book_replay.closing_books)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        book_states = self._books.read_before(batch)
        with cached(
            book_replay.replay(df, depth=self._depth, opening=book_states)
        ) as replayed:
            self.append(
                batch,
                (self.changes, book_replay.get_changed_levels(replayed, "received_at")),
                (self.refused, book_replay.get_rejected_operations(replayed)),
                (self._books, book_replay.closing_books(replayed)),
                *self._accounts(df, book_states, batch),
            )


class SocketPublisher(_OrderedJob):
    """Publish trades and changed book levels from a stream of socket events to their respective topics."""

    def __init__(self, spark: SparkSession, root: str, depth: int = BOOK_DEPTH):
        super().__init__(spark, root)
        self._depth = depth
        self.buffer = buffer_folder(spark, self.root)
        self.refused = self.table(
            "book_changes_unqualified", date_layout("received_date", "received_at")
        )
        self._books = self.table("books", combine=book_replay.closing_books)
        self._feeds = self.table("trade_feeds", combine=feed_gate.closing_states)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        book_states = self._books.read_before(batch)
        feed_states = self._feeds.read_before(batch)
        with (
            cached(
                book_replay.replay(
                    df,
                    *legacy.DEPTH_MESSAGE_COLUMNS,
                    depth=self._depth,
                    opening=book_states,
                )
            ) as depth_updates,
            cached(legacy.apply_trade_gate(df, feed_states)) as trades,
        ):
            records = [
                as_records(
                    legacy.build_trade_messages(trades),
                    legacy.TRADE_TOPIC,
                    headers=legacy.LINEAGE_COLUMNS,
                ),
                as_records(
                    legacy.build_depth_messages(depth_updates, self._depth),
                    legacy.DEPTH_TOPIC,
                    headers=legacy.LINEAGE_COLUMNS,
                ),
            ]
            self.append(
                batch,
                (self.buffer, union_by_name(records)),
                (self.refused, book_replay.get_rejected_operations(depth_updates)),
                (self._books, book_replay.closing_books(depth_updates)),
                (self._feeds, feed_gate.closing_states(trades)),
                *self._accounts(
                    df,
                    (
                        None
                        if book_states is None
                        else union_by_name([book_states, feed_states])
                    ),
                    batch,
                ),
            )
