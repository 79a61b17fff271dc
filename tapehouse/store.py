"""The realtime store: ingested category tables, derived tables, and SQL views over both."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse import maintenance
from tapehouse.categories import (
    BOOK_LEVELS,
    CATEGORIES,
    INDICATORS,
    INSTRUMENT_KEY,
    TICKS,
    EventCategory,
)
from tapehouse.functions.clock import HOUR, MINUTE, parse_iso_datetime
from tapehouse.functions.sqltext import literal
from tapehouse.operators import books, trades
from tapehouse.operators.bars import OPEN_INTEREST_COLUMNS, bars, roll_up
from tapehouse.operators.indicators import join_latest_indicators
from tapehouse.operators.rows import (
    aggregate,
    derive,
    deduplicate_events,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.runtime import concurrently
from tapehouse.sources.table import (
    BAR_LAYOUT,
    MicroBatch,
    Table,
    replace_all,
    store_layout,
)
from tapehouse.streaming.ingest import TopicIngest
from tapehouse.streaming.repeats import (
    build_period_pruning_predicate,
    build_pruning_predicate,
)

TICK_INDICATOR_TABLE = "tick_indicator_twin"

# Maps each derived table to its event-time column.
DERIVED_TIME_COLUMNS = {
    "market_trades_latest": TICKS.time,
    "book_latest": BOOK_LEVELS.time,
    "bars_1s": "bar_end_time",
    "bars_1m": "bar_end_time",
    "bars_1h": "bar_end_time",
    TICK_INDICATOR_TABLE: TICKS.time,
}

_BAR_KEY = ("bar_start_time", *INSTRUMENT_KEY, "bar_date")
_ROLL_UPS = (("bars_1s", "bars_1m", MINUTE), ("bars_1m", "bars_1h", HOUR))


class RealtimeStore(TopicIngest):
    """The store at ``root``, up to date after every batch provided buffer records arrive in id order.

    Each batch's new events are read back from the ingested tables. Only the affected second,
    minute and hour windows are recomputed, and the results are appended as revisions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CATEGORIES)
        self.derived = {
            "market_trades_latest": self.table(
                "market_trades_latest", combine=trades.latest_trades
            ),
            "book_latest": self.table("book_latest", combine=books.latest_levels),
            **{
                name: self.revised_table(name, BAR_LAYOUT, _BAR_KEY)
                for name in ("bars_1s", "bars_1m", "bars_1h")
            },
            TICK_INDICATOR_TABLE: self.revised_table(
                TICK_INDICATOR_TABLE,
                store_layout(TICKS),
                ["event_ref", "indicator_name", TICKS.date],
            ),
        }
        self._tick_events = self.table("tick_events", store_layout(TICKS))

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        super().process(df, batch)
        ticks = self._tick_events.append(
            self._new_events(TICKS, batch), batch
        ).read_batch(batch)
        levels = self._new_events(BOOK_LEVELS, batch)
        concurrently(
            self.spark,
            partial(self.append, batch, *self._latest(ticks, levels)),
            partial(self._revise_bars, ticks, batch),
            partial(self._revise_twin, ticks, batch),
        )

    def rebuild(
        self, ticks: DataFrame, levels: DataFrame, indicators: DataFrame
    ) -> RealtimeStore:
        """Recompute and overwrite every derived table from the full category tables."""

        def rebuild_bars() -> None:
            second_bars = bars(
                trades.get_finite_trades(ticks, *OPEN_INTEREST_COLUMNS), 1
            )
            self.derived["bars_1s"].replace(derive(second_bars, revision="-1L"))
            for source, target, duration in _ROLL_UPS:
                self.derived[target].replace(
                    derive(
                        roll_up(self.derived[source].read(), duration), revision="-1L"
                    )
                )

        tick_indicator_write = self.derived[TICK_INDICATOR_TABLE], derive(
            join_latest_indicators(ticks, indicators), revision="-1L"
        )
        concurrently(
            self.spark,
            rebuild_bars,
            partial(replace_all, tick_indicator_write, *self._latest(ticks, levels)),
        )
        return self

    def create_views(self) -> RealtimeStore:
        """Register a snapshot of each table as a temp view: ingested tables by topic, derived tables by name."""
        for name, table in (self.tables | self.derived).items():
            if table.exists():
                table.read().drop("revision").createOrReplaceTempView(name)
        return self

    def expire(self, cutoff: str | datetime) -> None:
        """Delete events older than ``cutoff`` from the ingested tables. The stream must not be running."""
        for category in CATEGORIES:
            maintenance.expire(
                self.tables[category.topic], category.date, category.time, cutoff
            )
        maintenance.expire(self._tick_events, TICKS.date, TICKS.time, cutoff)

    def overview(self, start: str | datetime, end: str | datetime) -> DataFrame:
        """Summarize each table per instrument. ``range_rows`` counts the ticks from ``start`` to ``end``."""
        start = parse_iso_datetime(start)
        end = parse_iso_datetime(end)
        range_predicate = f"""tick_date BETWEEN {literal(start.date())} AND {literal(end.date())}
            AND tick_time BETWEEN {literal(start)} AND {literal(end)}"""
        aggs_by_source = {
            TICKS.topic: {"tick_rows": "count(*)"},
            f"{TICKS.topic} WHERE {range_predicate}": {"range_rows": "count(*)"},
            BOOK_LEVELS.topic: {"book_rows": "count(*)"},
            "market_trades_latest": {
                "last_price": "max(price)",
                "last_time": "max(tick_time)",
            },
            "book_latest WHERE level = 1": {
                f"best_{side}": f"max(price) FILTER (WHERE side = '{side}')"
                for side in books.SIDES
            },
            "bars_1s": {"second_bars": "count(*)"},
            "bars_1m": {"minute_bars": "count(*)"},
            "bars_1h": {
                "hour_bars": "count(*)",
                "high": "max(high)",
                "low": "min(low)",
                "volume": "try_sum(volume)",
            },
            TICK_INDICATOR_TABLE: {"twin_rows": "count(*)"},
        }
        sql = self.create_views().spark.sql
        table_stats = union_by_name(
            aggregate(sql(f"SELECT * FROM {source}"), INSTRUMENT_KEY, **aggs)
            for source, aggs in aggs_by_source.items()
        )
        summary = aggregate(
            table_stats,
            INSTRUMENT_KEY,
            **{
                name: f"max({name})"
                for aggs in aggs_by_source.values()
                for name in aggs
            },
        )
        return summary.fillna(
            0, [name for name, dtype in summary.dtypes if dtype == "bigint"]
        )

    def orphans(self, ticks: DataFrame) -> DataFrame:
        """Count the rows with no match in ``ticks``, per derived table and instrument. Read-only."""
        return orphan_rows(
            {name: table.read() for name, table in self.derived.items()}, ticks
        )

    def _new_events(self, category: EventCategory, batch: MicroBatch) -> DataFrame:
        table = self.tables[category.topic]
        events = deduplicate_events(
            table.read_batch(batch).withColumnRenamed("record_id", "arrival_id")
        )
        existing_events = table.read_before(batch)
        return (
            events
            if existing_events is None
            else events.join(
                project(existing_events, "event_ref").distinct(), "event_ref", "anti"
            )
        )

    def _latest(
        self, ticks: DataFrame, levels: DataFrame
    ) -> list[tuple[Table, DataFrame]]:
        return [
            (
                self.derived["market_trades_latest"],
                trades.build_latest_trades_view(ticks),
            ),
            (self.derived["book_latest"], books.get_latest_levels(levels)),
        ]

    def _revise(self, name: str, df: DataFrame, batch: MicroBatch) -> None:
        self.derived[name].append(derive(df, revision=f"{batch.number}L"), batch)

    def _revise_bars(self, ticks: DataFrame, batch: MicroBatch) -> None:
        ticks_in_range = self._tick_events.read(
            build_period_pruning_predicate(ticks, self._tick_events, TICKS.time, 1)
        )
        self._revise(
            "bars_1s",
            bars(trades.get_finite_trades(ticks_in_range, *OPEN_INTEREST_COLUMNS), 1),
            batch,
        )
        affected_times = project(ticks, bar_start_time=TICKS.time)
        for source, target, duration in _ROLL_UPS:
            predicate = build_period_pruning_predicate(
                affected_times, self.derived[source], "bar_start_time", duration
            )
            self._revise(
                target, roll_up(self.derived[source].read(predicate), duration), batch
            )

    def _revise_twin(self, ticks: DataFrame, batch: MicroBatch) -> None:
        indicator_table = self.tables[INDICATORS.topic]
        affected_times = project(ticks, TICKS.time).union(
            project(indicator_table.read_batch(batch), INDICATORS.time)
        )
        ticks_in_range = self._tick_events.read(
            build_pruning_predicate(affected_times, self._tick_events, TICKS.time)
        )
        indicators_in_range = indicator_table.read(
            build_pruning_predicate(
                affected_times.toDF(INDICATORS.time), indicator_table, INDICATORS.time
            )
        )
        self._revise(
            TICK_INDICATOR_TABLE,
            join_latest_indicators(
                ticks_in_range,
                indicators_in_range.withColumnRenamed("record_id", "arrival_id"),
            ),
            batch,
        )


def orphan_rows(derived_tables: Mapping[str, DataFrame], ticks: DataFrame) -> DataFrame:
    """Count derived rows with no parent tick, matching on instrument (and on time for tick-indicator rows)."""

    def count_orphans(name: str, df: DataFrame) -> DataFrame:
        join_key = (
            [*INSTRUMENT_KEY, TICKS.time]
            if name == TICK_INDICATOR_TABLE
            else INSTRUMENT_KEY
        )
        time_column = DERIVED_TIME_COLUMNS[name]
        parent_keys = derive(project(ticks, *join_key).distinct(), is_backed="true")
        return aggregate(
            lookup_join(
                project(df, *INSTRUMENT_KEY, time_column), parent_keys, join_key, "left"
            ),
            [f"{literal(name)} AS child_table", *INSTRUMENT_KEY],
            child_rows="count(*)",
            orphan_rows="count_if(is_backed IS NULL)",
            first_time=f"min({time_column}) FILTER (WHERE is_backed IS NULL)",
            last_time=f"max({time_column}) FILTER (WHERE is_backed IS NULL)",
        )

    return union_by_name(
        count_orphans(name, df) for name, df in derived_tables.items()
    ).filter("orphan_rows > 0")
