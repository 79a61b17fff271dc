"""Joins between macroeconomic releases and trades, linked by the underlying commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY, RELEASE_KEY, SOURCE_COLUMN
from tapehouse.functions.clock import micros_between
from tapehouse.functions.numbers import all_finite
from tapehouse.operators.ordered import OrderedGroups, asof_join, with_row_number
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    derive,
    lookup_join,
    project,
)
from tapehouse.operators.trades import get_finite_trades
from tapehouse.runtime import materialize


def with_underlying(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add each instrument's current ``underlying``, and drop the unlisted instruments."""
    return lookup_join(
        rows, get_latest_versions(symbols, INSTRUMENT_KEY, "underlying"), INSTRUMENT_KEY
    )


def _explode_by_underlying(figures: DataFrame, releases: DataFrame) -> DataFrame:
    """Repeat each row for every underlying in the latest version of its release."""
    latest_releases = get_latest_versions(releases, RELEASE_KEY, "underlyings")
    release_underlyings = project(
        latest_releases,
        *RELEASE_KEY,
        underlying="explode(array_distinct(array_compact(underlyings)))",
    )
    return lookup_join(figures, release_underlyings, RELEASE_KEY)


def _build_figure_snapshots(figures: DataFrame, releases: DataFrame) -> DataFrame:
    """Return one row per underlying and ``known_at``, numbered by ``edition``, with its new figures in ``news``."""
    underlying_figures = _explode_by_underlying(
        figures.filter(all_finite("release_field_value")), releases
    )
    updates = aggregate(
        underlying_figures,
        [
            "underlying",
            "greatest(release_time, ingestion_time) AS known_at",
            "release_field",
        ],
        figure="max(struct(release_time, arrival_id, release_code, release_field_value))",
    )
    snapshots = aggregate(
        updates,
        ["underlying", "known_at"],
        news="collect_list(struct(release_field, figure))",
    )
    return materialize(
        with_row_number(snapshots, ["known_at"], "edition", keys=["underlying"])
    )


def _get_snapshot_figures(snapshots: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the latest figure for each field as of each ``requested`` snapshot.

    Only the requested snapshots are expanded, using their index among them (``place``).
    """
    flagged = snapshots.join(
        derive(requested, is_wanted="1L"), requested.columns, "left"
    ).fillna({"is_wanted": 0})
    snapshot_groups = OrderedGroups.fit(snapshots, ["underlying"], ["edition"])
    running_counts = snapshot_groups.running(
        derive(flagged, up_to="is_wanted"), total=["up_to"]
    )
    indexed = materialize(derive(running_counts, place="up_to - is_wanted"))

    updates = project(
        indexed,
        "underlying",
        "edition",
        "place",
        "-edition AS newest_first",
        "inline(news)",
    )
    field_key = ["underlying", "release_field"]
    latest_figures = OrderedGroups.fit(updates, field_key, ["edition"]).running(
        updates, greatest=["figure"]
    )
    descending_groups = OrderedGroups.fit(updates, field_key, ["newest_first"])
    validity_ranges = descending_groups.trailing(
        latest_figures, 1, until=f"lag(place) {descending_groups.window()}"
    )
    validity_ranges = lookup_join(
        validity_ranges,
        aggregate(requested, ["underlying"], places="count(*)"),
        ["underlying"],
    )
    validity_ranges = derive(validity_ranges, until="coalesce(until, places)").filter(
        "place < until"
    )
    forward_filled = project(
        validity_ranges,
        *field_key,
        "figure",
        place="explode(sequence(place, until - 1))",
    )
    snapshot_lookup = project(
        indexed.filter("is_wanted = 1"), "underlying", "place", "edition"
    )
    return lookup_join(forward_filled, snapshot_lookup, ["underlying", "place"])


def join_figures_to_trades(
    ticks: DataFrame, symbols: DataFrame, figures: DataFrame, releases: DataFrame
) -> DataFrame:
    """Join each trade to the latest figure per field that was known for its underlying at trade time.

    A figure is known once it is both released and ingested, which avoids look-ahead bias. Each
    trade is as-of joined to its underlying's snapshots once, and only then fans out to the fields.
    """
    snapshots = _build_figure_snapshots(figures, releases)
    snapshot_times = derive(snapshots.drop("news"), arrival_id="edition")
    trades = with_underlying(get_finite_trades(ticks), symbols)
    sampling_inputs = (with_underlying(ticks, symbols), snapshot_times)
    trades_with_snapshot = materialize(
        asof_join(
            trades,
            snapshot_times,
            ["underlying"],
            "tick_time",
            "known_at",
            ["edition"],
            sampling_inputs,
        )
    )
    snapshot_figures = _get_snapshot_figures(
        snapshots, project(trades_with_snapshot, "underlying", "edition").distinct()
    )
    return project(
        lookup_join(trades_with_snapshot, snapshot_figures, ["underlying", "edition"]),
        "event_ref",
        "release_field",
        *INSTRUMENT_KEY,
        "tick_time",
        "price",
        "figure.release_code",
        "figure.release_time",
        "figure.release_field_value",
    )


def compute_release_reactions(
    ticks: DataFrame,
    symbols: DataFrame,
    figures: DataFrame,
    releases: DataFrame,
    seconds: int,
) -> DataFrame:
    """Aggregate trades in each linked instrument within ``seconds`` before and after each release."""
    release_events = _explode_by_underlying(
        project(figures, *RELEASE_KEY, "release_time").distinct(), releases
    )
    release_events = release_events.withColumnRenamed(SOURCE_COLUMN, "release_source")

    # A window overlaps at most two buckets of its own length, which turns the range join into
    # an equi-join. Releases with the same underlying and time share one window.
    def bucket_expr(time_column: str, offset_seconds: int = 0) -> str:
        return (
            f"floor((unix_seconds({time_column}) + {offset_seconds}) / {2 * seconds})"
        )

    windows = derive(
        project(release_events, "underlying", "release_time").distinct(),
        bucket=f"explode(sequence({bucket_expr('release_time', -seconds)}, {bucket_expr('release_time', seconds)}))",
    )
    trades = derive(
        with_underlying(get_finite_trades(ticks), symbols),
        bucket=bucket_expr("tick_time"),
    )
    window_trades = lookup_join(trades, windows, ["underlying", "bucket"])
    window_trades = window_trades.filter(
        f"abs({micros_between('release_time', 'tick_time')}) <= {seconds} * 1000000L"
    )

    measures = {}
    for period, condition in {
        "before": "tick_time < release_time",
        "after": "tick_time >= release_time",
    }.items():
        measures[f"ticks_{period}"] = f"count_if({condition})"
        measures[f"volume_{period}"] = f"sum(IF({condition}, size, 0D))"
        measures[f"price_{period}"] = (
            f"max_by(price, struct(tick_time, arrival_id)) FILTER (WHERE {condition})"
        )
    trade_stats = aggregate(
        window_trades, ["release_time", "underlying", *INSTRUMENT_KEY], **measures
    )
    return derive(
        lookup_join(trade_stats, release_events, ["underlying", "release_time"]),
        price_change="price_after - price_before",
    )
