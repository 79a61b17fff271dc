"""Streaming jobs that read stored raw tables until all available data is processed.

If ``poll_seconds`` is set, a job keeps running and polls for new files at that interval. ``copy_horizon``
(e.g. ``"1 hour"``) bounds a job's deduplication state; see ``DeduplicatingStreamJob``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BOOK_DEPTH,
    BOOK_LEVEL_KEY,
    CATEGORIES,
    INDICATORS,
    INSTRUMENT_KEY,
    SOURCE_COLUMN,
    TICKS,
)
from tapehouse.functions.clock import HOUR
from tapehouse.functions.sqltext import literal
from tapehouse.operators.bars import (
    BAR_TIME_COLUMNS,
    OHLCV_COLUMNS,
    OPEN_INTEREST_COLUMNS,
)
from tapehouse.operators.legacy import LINEAGE_COLUMNS
from tapehouse.operators.listings import symbols_by_conid
from tapehouse.operators.rows import aggregate, derive, project, union_by_name
from tapehouse.operators.trades import STORED_TICK_COLUMNS
from tapehouse.runtime import concurrently, resolve_job_folder
from tapehouse.sources.inputs import stream_table, read, table_path
from tapehouse.sources.topics import IN_HEX
from tapehouse.streaming import views
from tapehouse.streaming.alerts import FeedTimeoutMonitor
from tapehouse.streaming.connectors import (
    OrderBookUpdater,
    SocketPublisher,
    TickNormalizer,
    TickPublisher,
)
from tapehouse.streaming.features import FeatureRefresh
from tapehouse.streaming.ingest import Backup, FrameArchive, ingest_topics
from tapehouse.streaming.replay import replay


def ingest_tick_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str | int = "earliest",
    strict: bool = False,
) -> DataFrame:
    """Decode the buffer's tick topic into the store's tick table, writing each record exactly once.

    If ``strict`` is set, an empty output table raises an error even if the topic had no records.
    """
    buffer_path = table_path(data_dir, "buffer_records")
    target_dir = resolve_job_folder(spark, out_dir, "tick_ingest")
    job, query = ingest_topics(
        spark, buffer_path, [TICKS.topic], target_dir, start, interval=None
    )
    query.awaitTermination()
    job.check_not_empty(TICKS.topic, strict)
    return project(job.tables[TICKS.topic].read(), "record_id", *TICKS.columns)


def ingest_category_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each category topic into its own table, and return the main columns of all ingested records."""
    buffer_path = table_path(data_dir, "buffer_records")
    target_dir = resolve_job_folder(spark, out_dir, "category_ingest")
    job, query = ingest_topics(
        spark,
        buffer_path,
        [category.topic for category in CATEGORIES],
        target_dir,
        interval=None,
    )
    query.awaitTermination()
    return union_by_name(
        project(
            job.tables[category.topic].read(),
            "record_id",
            f"{literal(category.topic)} AS topic",
            SOURCE_COLUMN,
            "ingestion_time",
            identifier=category.identifier,
            event_time=category.time,
            main_value=category.value,
            event_ref=category.ref,
        )
        for category in CATEGORIES
    )


def archive_raw_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive raw frames verbatim, routed by topic, so that they can be normalised again later."""
    job = FrameArchive(spark, resolve_job_folder(spark, out_dir, "frame_archive"))
    job.drain(stream_table(spark, data_dir, "raw_frames"))
    columns = [
        "frame_id",
        SOURCE_COLUMN,
        "component_instance_name",
        "received_at",
        "kind",
        "archive_date",
        "frame",
    ]
    return project(job.frames.read(), *columns)


def archive_buffer_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up the buffer and the store's ticks to the data lake unchanged, and return archived row counts."""
    lake_dir = resolve_job_folder(spark, out_dir, "lake")

    def back_up_table(
        table_name: str,
        partition_column: str,
        time_column: str,
        id_column: str,
        size_expr: str,
    ) -> DataFrame:
        job = Backup(spark, f"{lake_dir}/{table_name}", partition_column, time_column)
        job.drain(stream_table(spark, data_dir, table_name))
        return aggregate(
            derive(
                job.copy.read(), origin=literal(table_name), folder=partition_column
            ),
            ["origin", "folder", "archive_date"],
            row_count="count(*)",
            id_count=f"count(DISTINCT {id_column})",
            first_id=f"min({id_column})",
            last_id=f"max({id_column})",
            value_bytes=f"sum(bigint({size_expr}))",
        )

    buffer_args = (
        "buffer_records",
        "topic",
        "appended_at",
        "record_id",
        "coalesce(octet_length(record_value), 0)",
    )
    store_args = ("ticks", SOURCE_COLUMN, "ingestion_time", "arrival_id", "NULL")
    return union_by_name(
        concurrently(
            spark,
            partial(back_up_table, *buffer_args),
            partial(back_up_table, *store_args),
        )
    )


def stream_normalize_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Normalise incoming quote frames into ticks, forward-filling each contract's fields across batches."""
    symbols = symbols_by_conid(read(spark, data_dir, "contract_listings"))
    job = TickNormalizer(
        spark, resolve_job_folder(spark, out_dir, "tick_normalizer"), symbols
    )
    return (
        replay(job, data_dir, "raw_frames", poll_seconds=poll_seconds)
        .ticks.read()
        .drop(TICKS.date)
    )


def stream_publish_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Run the web connector: normalise quote frames into ticks, publish them, and return hex-encoded records.

    The job's output directory can then be used as a ``data_dir`` to ingest its ``buffer_records``.
    """
    symbols = symbols_by_conid(read(spark, data_dir, "contract_listings"))
    job = TickPublisher(
        spark, resolve_job_folder(spark, out_dir, "tick_publisher"), symbols
    )
    replay(job, data_dir, "raw_frames", poll_seconds=poll_seconds)
    return project(
        job.buffer.read(), "record_id AS frame_id", "topic", "partition_no", **IN_HEX
    )


def stream_replay_order_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = BOOK_DEPTH,
    poll_seconds: float = 0,
) -> DataFrame:
    """Update order books from a stream of operations, and emit every changed level."""
    job = OrderBookUpdater(
        spark, resolve_job_folder(spark, out_dir, "book_keeper"), depth
    )
    replay(job, data_dir, "socket_events", poll_seconds=poll_seconds)
    return job.changes.read().drop("received_at", "received_date")


def stream_publish_socket_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = BOOK_DEPTH,
    poll_seconds: float = 0,
) -> DataFrame:
    """Run the socket connector: filter callbacks, update order books, and publish trades and changed levels as JSON.

    The job's output directory can then be used as a ``data_dir`` whose ``buffer_records`` contain both topics.
    """
    job = SocketPublisher(
        spark, resolve_job_folder(spark, out_dir, "socket_publisher"), depth
    )
    records = replay(
        job, data_dir, "socket_events", poll_seconds=poll_seconds
    ).buffer.read()
    return project(
        records,
        *LINEAGE_COLUMNS,
        "topic",
        record_key="string(record_key)",
        message="string(record_value)",
    )


def stream_dedup_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Store each tick event once, dropping duplicates from redeliveries and replicas."""
    job = views.DistinctTicks(
        spark, resolve_job_folder(spark, out_dir, "distinct_ticks"), copy_horizon
    )
    return project(
        replay(job, data_dir, "ticks", poll_seconds=poll_seconds).ticks.read(),
        *STORED_TICK_COLUMNS,
    )


def stream_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Update second, minute and hour bars as ticks arrive, regardless of lateness."""
    job = views.LiveBars(
        spark,
        resolve_job_folder(spark, out_dir, "live_bars"),
        copy_horizon=copy_horizon,
    )
    replay(job, data_dir, "ticks", poll_seconds=poll_seconds)
    return project(
        job.bars.read(),
        *INSTRUMENT_KEY,
        "duration_seconds",
        *BAR_TIME_COLUMNS,
        *OHLCV_COLUMNS,
        *OPEN_INTEREST_COLUMNS,
    )


def stream_buffer_to_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Run the streaming pipeline end to end: decode the buffer's ticks, deduplicate them and update minute bars."""
    job = views.BufferToBars(
        spark,
        resolve_job_folder(spark, out_dir, "buffer_to_bars"),
        copy_horizon=copy_horizon,
    )
    replay(job, data_dir, "buffer_records", poll_seconds=poll_seconds)
    return project(
        job.bars.read(),
        *INSTRUMENT_KEY,
        *BAR_TIME_COLUMNS,
        *OHLCV_COLUMNS,
        "tick_count",
    )


def stream_bollinger_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = 30,
    width: float = 2,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Compute Bollinger indicators from the buffer's incoming ticks, and correct rows affected by late ticks."""
    job = views.BufferToBollingerBands(
        spark,
        resolve_job_folder(spark, out_dir, "buffer_to_bands"),
        length,
        width,
        copy_horizon,
    )
    replay(job, data_dir, "buffer_records", poll_seconds=poll_seconds)
    value_columns = ["indicator_scope", "indicator_value", "indicator_value_unit"]
    return project(
        job.indicators.read(),
        INDICATORS.ref,
        "indicator_name",
        *INSTRUMENT_KEY,
        INDICATORS.time,
        *value_columns,
    )


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Maintain the latest trade (side ``trade``, level 0) and latest order book levels for each symbol."""
    job_dir = resolve_job_folder(spark, out_dir, "latest_quotes")
    run_replay = partial(replay, poll_seconds=poll_seconds)
    trade_job, level_job = concurrently(
        spark,
        partial(
            run_replay,
            views.LatestTrades(spark, f"{job_dir}/trades", copy_horizon),
            data_dir,
            "ticks",
        ),
        partial(
            run_replay,
            views.LatestLevels(spark, f"{job_dir}/levels", copy_horizon),
            data_dir,
            "book_levels",
        ),
    )
    trades = derive(
        trade_job.latest.read(), side="'trade'", level="0", event_time="tick_time"
    )
    levels = derive(level_job.latest.read(), event_time="l2_time")
    return project(
        union_by_name([trades, levels]),
        *BOOK_LEVEL_KEY,
        "event_time",
        "price",
        "size",
        "event_ref",
    )


def stream_tick_indicator_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_seconds: int = HOUR,
    copy_horizon: str | None = None,
    poll_seconds: float = 0,
) -> DataFrame:
    """Run a stream-stream join of ticks and their indicators, regardless of which side arrives first."""
    job_dir = resolve_job_folder(spark, out_dir, "tick_indicator_join")
    job = views.TickIndicatorJoin(spark, job_dir, within_seconds, copy_horizon)
    return (
        replay(job, data_dir, "ticks", "indicators", poll_seconds=poll_seconds)
        .pairs.read()
        .drop(TICKS.date)
    )


def stream_feed_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Raise an alert whenever a connector's heartbeats time out, and resolve it when they resume."""
    job = FeedTimeoutMonitor(
        spark, resolve_job_folder(spark, out_dir, "feed_timeouts"), tolerance_seconds
    )
    job.drain(stream_table(spark, data_dir, "raw_frames"))
    return job.alerts()


def hybrid_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_end: str = "2025-02-28 15:32",
    trust_identities: bool = False,
) -> DataFrame:
    """Backfill five-minute bar features from historical ticks, then update them from the stream."""
    job = FeatureRefresh(
        spark,
        resolve_job_folder(spark, out_dir, "feature_refresh"),
        history_end,
        trust_identities,
    )
    job.load_history(read(spark, data_dir, "ticks")).drain(
        stream_table(spark, data_dir, "ticks")
    )
    return job.features()
