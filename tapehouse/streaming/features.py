"""Features per five-minute bar, backfilled once from history and then updated incrementally."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import INSTRUMENT_KEY, TICKS
from tapehouse.functions.clock import parse_iso_datetime
from tapehouse.functions.numbers import all_positive
from tapehouse.functions.sqltext import listed, literal, over
from tapehouse.operators.rows import (
    aggregate,
    derive,
    deduplicate_events,
    last_by,
    lookup_join,
    make_latest_revision_combiner,
    project,
    union_by_name,
)
from tapehouse.operators.trades import TRADE_ORDER
from tapehouse.quant.returns import BAR_END, LAST_PRICE
from tapehouse.runtime import cached
from tapehouse.sources.table import MicroBatch, date_layout, replace_all, store_layout
from tapehouse.streaming.job import StreamJob
from tapehouse.streaming.repeats import (
    IDENTITY_INDEX_LAYOUT,
    build_identity_index_entries,
    lookup_indexed_times,
    build_pruning_predicate,
)
from tapehouse.streaming.timeline import HourlyCountIndex

BAR_KEY = (*INSTRUMENT_KEY, "bar_end_time")
FEATURES = ("close", "volume", "running_vwap", "mean_close_30")
MEAN_CLOSE_BARS = 30

_EVENT_COLUMNS = (
    "event_ref",
    *INSTRUMENT_KEY,
    *TRADE_ORDER,
    "price",
    "size",
    "bar_end_time",
)
_TOTALS = ("turnover", "volume")
_HAS_CLOSE = "close IS NOT NULL"


class FeatureRefresh(StreamJob):
    """Maintain bar features. ``load_history`` backfills ticks ingested before ``history_end``; any it did not load are streamed.

    Each batch recomputes the affected bars from their events, then each instrument's features from
    its first affected bar onward, using a 29-bar lookback. The table therefore always matches a
    full recomputation over all ticks. A duplicate with a lower arrival id than the stored event
    replaces that event.

    To find duplicates, a batch looks up their event times in an identity index and reads only the
    stored events at those times. With ``trust_identities``, the lookup is skipped and duplicates are
    assumed to share the original's event time, which holds when producers hash correctly.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_end: str | datetime,
        trust_identities: bool = False,
    ):
        super().__init__(spark, root)
        self._is_history = (
            f"ingestion_time < {literal(parse_iso_datetime(history_end))}"
        )
        self._trust_identities = trust_identities
        self._events = self.table("events", store_layout(TICKS))
        self._features = self.revised_table(
            "features", date_layout("bar_date", "bar_end_time", BAR_KEY), BAR_KEY
        )
        self._timeline = HourlyCountIndex(
            self, self._features, INSTRUMENT_KEY, "bar_end_time"
        )
        self._identities = self.table("identities", IDENTITY_INDEX_LAYOUT)
        self._history_files = self.table("history_files")

    def load_history(self, ticks: DataFrame) -> FeatureRefresh:
        """Backfill features from historical ticks only, unless a previous run already did."""
        if not self._history_files.exists():
            history = ticks.filter(self._is_history)
            events = self._events.replace(
                derive(
                    deduplicate_events(_select_event_columns(history)),
                    displaced="false",
                )
            ).read()
            features = self._features.replace(
                _recompute_features(_aggregate_bars(events), None, revision=0)
            ).read()
            index_write = self._identities, build_identity_index_entries(
                events, TICKS.time
            )
            replace_all(index_write, self._timeline.recount(features, 0, _HAS_CLOSE))
            self._history_files.replace(
                project(history, file="input_file_name()")
                .distinct()
                .filter("file != ''")
            )
        return self

    def features(self) -> DataFrame:
        return project(self._features.read().filter(_HAS_CLOSE), *BAR_KEY, *FEATURES)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        loaded_files = project(self._history_files.read(), "file", loaded="true")
        flagged_ticks = derive(ticks, file="input_file_name()").join(
            loaded_files, "file", "left"
        )
        return _select_event_columns(
            flagged_ticks.filter(f"loaded IS NULL OR NOT {self._is_history}")
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        existing_events = self._events.read_before(batch)
        revision = batch.number + 1
        with cached(self._changes(df, existing_events, batch)) as changes:
            events_in_range = existing_events.filter(
                build_pruning_predicate(changes, self._events, "bar_end_time")
            ).drop(TICKS.date)
            affected_bar_events = lookup_join(
                events_in_range,
                project(changes, *BAR_KEY).distinct(),
                BAR_KEY,
                "left_semi",
            )
            events = last_by(
                union_by_name([affected_bar_events, changes]).drop("event_ref"),
                ["arrival_id"],
                ["displaced"],
            )
            existing_features = self._timeline.stretch(
                changes, MEAN_CLOSE_BARS - 1, batch
            )
            with cached(
                _recompute_features(
                    _aggregate_bars(events), existing_features, revision
                )
            ) as features:
                self.append(
                    batch,
                    (self._events, changes),
                    (
                        self._identities,
                        build_identity_index_entries(
                            changes.filter("NOT displaced"), TICKS.time
                        ),
                    ),
                    (self._features, features.filter(f"revision = {revision}")),
                    self._timeline.recount(features, revision, _HAS_CLOSE),
                )

    def _changes(
        self, incoming_events: DataFrame, existing_events: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Return the incoming rows with their event's lowest arrival id, plus the stored rows they supersede."""
        event_times = (
            incoming_events
            if self._trust_identities
            else lookup_indexed_times(self._identities, incoming_events, batch)
        )
        existing_events = existing_events.filter(
            build_pruning_predicate(event_times, self._events, TICKS.time)
        )
        matched_events = existing_events.join(
            project(incoming_events, "event_ref").distinct(), "event_ref", "left_semi"
        )
        candidates = aggregate(
            union_by_name(
                [
                    project(incoming_events, *_EVENT_COLUMNS, is_new="true"),
                    project(matched_events, *_EVENT_COLUMNS, is_new="false"),
                ]
            ),
            ["event_ref"],
            newcomer=f"min_by(struct({listed(_EVENT_COLUMNS)}, false AS displaced), IF(is_new, arrival_id, NULL))",
            holder=f"min_by(struct({listed(_EVENT_COLUMNS)}, true AS displaced), IF(is_new, NULL, arrival_id))",
        )
        upserts = candidates.filter(
            "holder IS NULL OR newcomer.arrival_id < holder.arrival_id"
        )
        return project(
            upserts, "inline(nvl2(holder, array(newcomer, holder), array(newcomer)))"
        )


def _select_event_columns(ticks: DataFrame) -> DataFrame:
    return project(ticks, *_EVENT_COLUMNS[:-1], BAR_END)


def _aggregate_bars(events: DataFrame) -> DataFrame:
    """Aggregate events into bars. ``close`` is null if all of a bar's events are superseded or invalid."""
    valid_filter = f"FILTER (WHERE NOT displaced AND {all_positive('price', 'size')})"
    measures = {
        "close": LAST_PRICE,
        "volume": "sum(size)",
        "turnover": "sum(price * size)",
    }
    return aggregate(
        events,
        BAR_KEY[::-1],
        **{name: f"{measure} {valid_filter}" for name, measure in measures.items()},
    )


def _recompute_features(
    bars: DataFrame, existing_features: DataFrame | None, revision: int
) -> DataFrame:
    """Upsert ``bars`` into ``existing_features``, updating the features and ``revision`` of those and all later rows.

    Running totals continue from the last unchanged row.
    """
    series = derive(
        bars,
        revision=f"{revision}L",
        **{f"{name}_to_date": "double(NULL)" for name in _TOTALS},
    )
    if existing_features is not None:
        series = make_latest_revision_combiner(BAR_KEY)(
            union_by_name(
                [series, project(existing_features, *series.columns)]
            ).repartition(*INSTRUMENT_KEY)
        )
    cumulative_window = over(INSTRUMENT_KEY, ["bar_end_time"])
    rolling_window = over(
        [*INSTRUMENT_KEY, "close IS NULL"],
        ["bar_end_time"],
        f"ROWS {MEAN_CLOSE_BARS - 1} PRECEDING",
    )
    running_totals = {
        f"{name}_to_date": f"""coalesce(last(IF(revision < {revision}, {name}_to_date, NULL), true) {cumulative_window}, 0D)
            + coalesce(sum(IF(revision < {revision}, NULL, {name})) {cumulative_window}, 0D)"""
        for name in _TOTALS
    }
    return derive(
        derive(
            derive(series, revision=f"max(revision) {cumulative_window}"),
            **running_totals,
        ),
        running_vwap="try_divide(turnover_to_date, volume_to_date)",
        mean_close_30=f"avg(close) {rolling_window}",
    )
