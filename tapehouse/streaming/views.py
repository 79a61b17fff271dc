"""Tables derived from the event streams: deduplicated events, bars, bands, latest values and tick-indicator joins."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BOOK_LEVEL_KEY,
    BOOK_LEVELS,
    INDICATORS,
    INSTRUMENT_KEY,
    TICKS,
)
from tapehouse.functions.clock import HOUR, MINUTE, micros_between
from tapehouse.functions.numbers import all_finite
from tapehouse.functions.sqltext import literal
from tapehouse.operators.bars import (
    OPEN_INTEREST_COLUMNS,
    combine_partial_bars,
    build_partial_bars,
)
from tapehouse.operators.books import LEVEL_ORDER, IS_VALID_LEVEL, latest_levels
from tapehouse.operators.indicators import (
    INDICATOR_VALUE_COLUMNS,
    TICK_JOIN_KEY,
    tick_indicators,
)
from tapehouse.operators.rows import (
    deduplicate_by_id,
    derive,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.operators.trades import (
    TRADE_ORDER,
    latest_trades,
    group_trades_by_instrument,
)
from tapehouse.quant.rolling import compute_bands_from_trades
from tapehouse.runtime import cached, concurrently, reused
from tapehouse.sources import avro
from tapehouse.sources.table import MicroBatch, date_layout, store_layout
from tapehouse.streaming.ingest import REJECTED_RECORDS_LAYOUT
from tapehouse.streaming.job import DeduplicatingStreamJob
from tapehouse.streaming.repeats import build_pruning_predicate
from tapehouse.streaming.timeline import HourlyCountIndex

_TRADE_COLUMNS = ("event_ref", *INSTRUMENT_KEY, *TRADE_ORDER, "price", "size")
_BAR_LAYOUT = date_layout(
    "bar_date",
    "bar_start_time",
    ["duration_seconds", *INSTRUMENT_KEY, "bar_start_time"],
)


class DistinctTicks(DeduplicatingStreamJob):
    """Deduplicate tick events and append them to the ticks table."""

    def __init__(self, spark: SparkSession, root: str, copy_horizon: str | None = None):
        super().__init__(spark, root, copy_horizon)
        self.ticks = self.table("ticks", store_layout(TICKS))

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        with self.new_events(df, batch) as ticks:
            self.ticks.append(ticks, batch)


class LiveBars(DeduplicatingStreamJob):
    """Incrementally maintain bars of several durations. Late ticks update the bars they belong to."""

    columns = (*_TRADE_COLUMNS, *OPEN_INTEREST_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        durations: Sequence[int] = (1, MINUTE, HOUR),
        copy_horizon: str | None = None,
    ):
        super().__init__(spark, root, copy_horizon)
        self._durations = durations
        self.bars = self.table("bars", _BAR_LAYOUT, combine_partial_bars)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        with self.new_events(df, batch) as ticks:
            self.bars.append(
                build_partial_bars(
                    ticks.filter(all_finite("price", "size")), self._durations
                ),
                batch,
            )


class _BufferIngestJob(DeduplicatingStreamJob):
    """Decode, deduplicate and store ticks from the buffer, and quarantine records that fail to decode."""

    id_column = "record_id"

    def __init__(self, spark: SparkSession, root: str, copy_horizon: str | None = None):
        super().__init__(spark, root, copy_horizon)
        self.ticks = self.table("ticks", store_layout(TICKS))
        self.refused = self.table_by_id(
            "ticks_unqualified", REJECTED_RECORDS_LAYOUT, "record_id"
        )

    @abstractmethod
    def on_trades(self, trades: DataFrame, batch: MicroBatch) -> None:
        """Process the batch's new ticks that have a finite price and size."""

    def parse(self, records: DataFrame) -> DataFrame:
        return avro.decode(
            avro.of_topic(project(records, *avro.RECORD_COLUMNS), TICKS.topic), TICKS
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        malformed_df = deduplicate_by_id(avro.undecodable(df), "record_id")
        decoded_df = project(
            df.filter("event_ref IS NOT NULL"),
            "record_id",
            *TICKS.columns,
            "deliveries",
        )
        with cached(df), self.new_events(decoded_df, batch) as ticks:
            concurrently(
                self.spark,
                partial(
                    self.append,
                    batch,
                    (self.ticks, ticks),
                    (self.refused, malformed_df),
                ),
                partial(
                    self.on_trades, ticks.filter(all_finite("price", "size")), batch
                ),
            )


class BufferToBars(_BufferIngestJob):
    """End-to-end streaming pipeline from buffer records to incrementally updated bars."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seconds: int = MINUTE,
        copy_horizon: str | None = None,
    ):
        super().__init__(spark, root, copy_horizon)
        self._seconds = seconds
        self.bars = self.table("bars", _BAR_LAYOUT, combine_partial_bars)

    def on_trades(self, trades: DataFrame, batch: MicroBatch) -> None:
        self.bars.append(
            build_partial_bars(trades, [self._seconds], self.id_column), batch
        )


class BufferToBollingerBands(_BufferIngestJob):
    """Maintain Bollinger Band indicators for buffer ticks. A late tick revises only the windows that contain it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: int = 30,
        width: float = 2,
        copy_horizon: str | None = None,
    ):
        super().__init__(spark, root, copy_horizon)
        self._length, self._width = length, width
        self.indicators = self.revised_table(
            "indicators", store_layout(INDICATORS), [INDICATORS.ref, "indicator_name"]
        )
        self._timeline = HourlyCountIndex(self, self.ticks, INSTRUMENT_KEY, TICKS.time)

    def on_trades(self, trades: DataFrame, batch: MicroBatch) -> None:
        combined_df = union_by_name(
            [
                derive(trades, is_new="true"),
                self._timeline.stretch(trades, self._length - 1, batch),
            ]
        )
        projected_df = project(
            derive(combined_df, arrival_id="record_id"),
            *_TRADE_COLUMNS,
            "price_unit",
            "is_new",
        )
        with reused(projected_df.filter(all_finite("price", "size"))) as series:
            bands = compute_bands_from_trades(
                series,
                group_trades_by_instrument(series),
                self._length,
                self._width,
                affected_by="is_new",
            )
            revised_bands = derive(bands, revision=f"{batch.number}L")
            self.append(
                batch,
                (self.indicators, revised_bands),
                self._timeline.recount(series, batch.number),
            )


class LatestTrades(DeduplicatingStreamJob):
    """Maintain the latest trade per instrument. A late tick never overwrites a newer one."""

    columns = _TRADE_COLUMNS

    def __init__(self, spark: SparkSession, root: str, copy_horizon: str | None = None):
        super().__init__(spark, root, copy_horizon)
        self.latest = self.table("market_trades_latest", combine=latest_trades)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        with self.new_events(df, batch) as ticks:
            self.latest.append(
                latest_trades(ticks.filter(all_finite("price", "size"))), batch
            )


class LatestLevels(DeduplicatingStreamJob):
    """Maintain the latest row per order book level. A late row never overwrites a newer one."""

    category = BOOK_LEVELS
    columns = ("event_ref", *BOOK_LEVEL_KEY, "max_level", *LEVEL_ORDER, "price", "size")

    def __init__(self, spark: SparkSession, root: str, copy_horizon: str | None = None):
        super().__init__(spark, root, copy_horizon)
        self.latest = self.table("book_latest", combine=latest_levels)

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        with self.new_events(df, batch) as levels:
            self.latest.append(latest_levels(levels.filter(IS_VALID_LEVEL)), batch)


class TickIndicatorJoin(DeduplicatingStreamJob):
    """Join ticks to indicators ingested within ``within_seconds`` of them.

    Both sides are buffered in tables partitioned by tick date instead of watermarked state, so no
    match is lost however far one stream lags. Each batch prunes its reads to its own tick times.
    """

    columns = (*_TRADE_COLUMNS, "ingestion_time")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within_seconds: int = HOUR,
        copy_horizon: str | None = None,
    ):
        super().__init__(spark, root, copy_horizon)
        self._within_seconds = within_seconds
        self.pairs = self.table("tick_indicators", store_layout(TICKS))
        tick_date_layout = date_layout(TICKS.date, TICKS.time, [TICKS.time])
        self._ticks = self.table("seen_ticks", tick_date_layout)
        self._scores = self.table_by_id(
            "seen_indicators", tick_date_layout, "indicator_arrival_id"
        )

    def prepare(self, ticks: DataFrame, indicators: DataFrame) -> DataFrame:
        return union_by_name([super().prepare(ticks), tick_indicators(indicators)])

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        # Tag stored rows with their batch so a retry can still identify the matches that belong to it.
        batch_tag = literal(f"{batch.stream}/{batch.number}")
        with cached(df):
            self._remember(derive(df, batch=batch_tag), batch)
            pruning_predicate = build_pruning_predicate(df, self._ticks, TICKS.time)
        ticks = derive(
            self._ticks.read().filter(pruning_predicate),
            new_tick=f"batch = {batch_tag}",
        )
        indicators = derive(
            self._scores.read().filter(pruning_predicate),
            new_score=f"batch = {batch_tag}",
        )
        ingestion_gap_micros = (
            f"abs({micros_between('ingestion_time', 'indicator_ingestion_time')})"
        )
        is_new_match = f"(new_tick OR new_score) AND {ingestion_gap_micros} <= {self._within_seconds} * 1000000L"
        joined_df = lookup_join(indicators, ticks, TICK_JOIN_KEY).filter(is_new_match)
        self.pairs.append(
            project(
                joined_df,
                "indicator_arrival_id",
                *TICK_JOIN_KEY,
                "price",
                "size",
                *INDICATOR_VALUE_COLUMNS,
            ),
            batch,
        )

    def _remember(self, df: DataFrame, batch: MicroBatch) -> None:
        indicator_id_column = "indicator_arrival_id"
        ticks = project(
            df.filter(f"{indicator_id_column} IS NULL"),
            *self.columns,
            "batch",
            "deliveries",
        )
        indicators = df.filter(f"{indicator_id_column} IS NOT NULL")
        indicators = project(
            indicators,
            indicator_id_column,
            *TICK_JOIN_KEY,
            *INDICATOR_VALUE_COLUMNS,
            "indicator_ingestion_time",
            "batch",
        )
        with self.new_events(ticks, batch) as new_ticks:
            self.append(
                batch,
                (self._ticks, new_ticks),
                (self._scores, deduplicate_by_id(indicators, indicator_id_column)),
            )
