"""Atomic, idempotent maintenance operations on stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tapehouse.categories import TICKS
from tapehouse.functions.clock import parse_iso_datetime, utc_date
from tapehouse.functions.sqltext import literal, is_in
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    deduplicate_by_id,
    derive,
    last_by,
    project,
    union_by_name,
)
from tapehouse.sources.table import StagedLoad, Table


def _list_date_partitions(table: Table) -> dict[date, str]:
    """Return the partitions of a date-partitioned table, keyed by date."""
    return {
        date.fromisoformat(partition.partition("=")[2]): partition
        for partition in table.partitions()
    }


def insert_missing(table: Table, events: DataFrame) -> None:
    """Append events whose ``event_ref`` is not in the table. Existing rows are never rewritten."""
    new_events = events.join(
        project(table.read(), "event_ref"), "event_ref", "left_anti"
    )
    table.append(project(new_events, *events.columns))


def find_missing_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return the rows to append so that each id (the first column) occurs in ``table`` as often as in ``rows``."""
    existing = table.read_before()
    id_column = rows.columns[0]
    if existing is None:
        return rows
    count_deltas = union_by_name(
        [project(rows, id_column, owed="1"), project(existing, id_column, owed="-1")]
    )
    missing_counts = aggregate(count_deltas, [id_column], owed="sum(owed)").filter(
        "owed > 0"
    )
    copies = derive(
        deduplicate_by_id(rows, id_column).join(missing_counts, id_column),
        copy="explode(sequence(1, owed))",
    )
    return project(copies, *rows.columns)


def upsert_versions(table: Table, versions: DataFrame, keys: Sequence[str]) -> None:
    """Upsert records by ``keys``, keeping the stored version if it is newer."""
    table.replace(
        get_latest_versions(union_by_name([versions, table.read_before()]), keys)
    )


def merge_by_key(
    table: Table, rows: DataFrame, key: Sequence[str], newest: str
) -> None:
    """Upsert ``rows``, keeping the row with the highest ``newest`` per key. The key must determine the partition."""
    existing = (
        table.read_partitions(table.partitions_of(rows)).drop(*table.layout.partitions)
        if table.exists()
        else None
    )
    table.replace_partitions(last_by(union_by_name([rows, existing]), key, [newest]))


def expire(
    table: Table, date_column: str, time_column: str, cutoff: str | datetime
) -> None:
    """Delete rows whose ``time_column`` is before ``cutoff`` from a date-partitioned table.

    Earlier partitions are dropped without being read and later ones are untouched. Only the
    partition containing ``cutoff`` may need a rewrite. Expired files written by this run are deleted;
    those from earlier runs become unreferenced and are listed by ``Table.unused_folders``.
    """
    cutoff, partitions, rows = (
        parse_iso_datetime(cutoff),
        _list_date_partitions(table),
        table.read(),
    )
    partitions_to_drop = {
        partition for day, partition in partitions.items() if day < cutoff.date()
    }
    retained_load = StagedLoad(rows.schema, [])
    boundary_rows = rows.filter(f"{date_column} = {literal(cutoff.date())}")
    if not boundary_rows.filter(f"{time_column} < {literal(cutoff)}").isEmpty():
        partitions_to_drop.add(partitions[cutoff.date()])
        retained_load = table.stage(
            boundary_rows.filter(f"{time_column} >= {literal(cutoff)}")
        )
    if partitions_to_drop:
        table.publish(retained_load, partitions_to_drop).vacuum()


def backfill_bars(
    bars: Table,
    late_ticks: Table,
    trades: DataFrame,
    build_bars: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild bars from all ``trades``, overwriting only the date partitions present in ``late_ticks``."""
    dates = _list_date_partitions(late_ticks)
    if dates:
        trade_date = (
            TICKS.date if TICKS.date in trades.columns else utc_date(TICKS.time)
        )
        bars.replace_partitions(build_bars(trades.filter(is_in(trade_date, dates))))
