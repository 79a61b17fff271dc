"""Star schema dimension builders and surrogate key lookups for fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import INSTRUMENT_KEY, RELEASE_KEY, SOURCE_COLUMN
from tapehouse.functions.clock import DAY, HOUR, MINUTE, date_key, utc_date
from tapehouse.functions.sqltext import listed, literal
from tapehouse.operators.ordered import with_row_number
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    derive,
    lookup_join,
    project,
    union_by_name,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key column and natural key columns."""

    table: str
    key: str
    natural_key: tuple[str, ...]


DIM_DATE = Dimension("dim_date", "date_key", ("date",))
DIM_SOURCE_SYSTEM = Dimension(
    "dim_source_system", "source_system_key", (SOURCE_COLUMN,)
)
DIM_INSTRUMENT = Dimension("dim_instrument", "instrument_key", INSTRUMENT_KEY)
DIM_RELEASE = Dimension("dim_release", "release_key", RELEASE_KEY)
DIM_INTERVAL = Dimension("dim_interval", "interval_key", ("duration_seconds",))
DIMENSIONS = (DIM_DATE, DIM_SOURCE_SYSTEM, DIM_INSTRUMENT, DIM_RELEASE, DIM_INTERVAL)

UNIT_SECONDS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}
CANDLE_INTERVALS = (
    (1, "second"),
    (1, "minute"),
    (5, "minute"),
    (10, "minute"),
    (1, "hour"),
)


def build_date_members(timestamps: DataFrame) -> DataFrame:
    """Return one row per date from the earliest ``time`` through the day after the latest.

    The extra day is included because a candle can end on it.
    """
    date_range = aggregate(
        timestamps,
        [],
        first_day=utc_date("min(time)"),
        last_day=f"date_add({utc_date('max(time)')}, 1)",
    )
    days = project(
        date_range,
        number="explode(sequence(unix_date(first_day), unix_date(last_day)))",
    )
    return project(
        project(days, date="date_from_unix_date(number)"),
        date_key=date_key("date"),
        date="date",
        year="year(date)",
        month="month(date)",
        day="day(date)",
        day_of_week="weekday(date) + 1",
    )


def build_source_members(*tables: DataFrame) -> DataFrame:
    return union_by_name(project(table, SOURCE_COLUMN) for table in tables).distinct()


def build_instrument_members(symbols: DataFrame) -> DataFrame:
    attributes = [
        "symbol_type",
        "underlying",
        "tick_size",
        "price_unit",
        "contract_unit",
    ]
    return get_latest_versions(symbols, INSTRUMENT_KEY, *attributes)


def build_release_members(releases: DataFrame) -> DataFrame:
    return get_latest_versions(
        releases, RELEASE_KEY, "release_frequency", "release_content"
    )


def build_interval_members(
    spark: SparkSession, intervals: Sequence[tuple[int, str]]
) -> DataFrame:
    """Return one row per distinct duration in ``intervals``, given as ``(value, unit)`` pairs."""
    by_duration = {
        value * UNIT_SECONDS[unit]: (value, unit) for value, unit in intervals
    }
    values_sql = listed(
        f"({listed(map(literal, (duration, *interval)))})"
        for duration, interval in by_duration.items()
    )
    return spark.sql(
        f"VALUES {values_sql} AS intervals(duration_seconds, interval_value, interval_unit)"
    )


def with_surrogate_keys(
    members: DataFrame, dimension: Dimension, existing_members: DataFrame | None
) -> DataFrame:
    """Assign consecutive integer surrogate keys in natural key order.

    Members found in ``existing_members`` keep their keys and new members are numbered after them,
    so fact partitions that a load does not rewrite remain valid.
    """
    key = dimension.key
    natural_key = dimension.natural_key
    if key in members.columns:
        return members
    matched_members = None
    new_members = members
    max_key = 0
    if existing_members is not None:
        keys = project(existing_members, key, *natural_key).distinct()
        max_key = aggregate(keys, [], highest=f"max({key})").first().highest or 0
        matched_members = lookup_join(members, keys, natural_key)
        new_members = lookup_join(members, keys, natural_key, "left_anti")
    inserts = project(
        with_row_number(new_members, natural_key, "place"),
        f"int(place + {max_key + 1}) AS {key}",
        *members.columns,
    )
    return union_by_name([inserts, matched_members])


def with_dimension_keys(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up each dimension's surrogate key by natural key. An unmatched fact row fails the job."""
    for dimension, members in dimensions.items():
        natural_key = dimension.natural_key
        facts = lookup_join(
            facts, project(members, dimension.key, *natural_key), natural_key, "left"
        )
    key_checks = {
        dimension.key: f"""coalesce({dimension.key}, raise_error(
            '{dimension.table} has no member ' || string(struct({listed(dimension.natural_key)}))))"""
        for dimension in dimensions
    }
    return derive(facts, **key_checks)


def census(df: DataFrame, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return a one-row referential integrity summary with ``row_count`` and ``orphan_rows``.

    An orphan row has a foreign key that is missing from its dimension.
    """
    orphan_conditions = ["false"]
    for dimension, members in dimensions.items():
        if dimension.key in df.columns:
            dimension_keys = project(
                members, dimension.key, **{f"in_{dimension.table}": "true"}
            )
            df = df.join(dimension_keys, dimension.key, "left")
            orphan_conditions.append(f"in_{dimension.table} IS NULL")
    return aggregate(
        df,
        [],
        row_count="count(*)",
        orphan_rows=f"count_if({' OR '.join(orphan_conditions)})",
    )
