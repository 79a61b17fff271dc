"""Build and join indicators: derived values that reference their base event by its ``event_ref``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tapehouse.categories import (
    BASE_CATEGORIES,
    INDICATORS,
    INSTRUMENT_KEY,
    SOURCE_COLUMN,
    TICKS,
    EventCategory,
)
from tapehouse.functions.sqltext import first_matching_reason, listed, literal, is_in
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import (
    conform,
    deduplicate_by_id,
    derive,
    evaluate_once,
    deduplicate_events,
    first_by,
    last_by,
    lookup_join,
    project,
    union_by_name,
    unpivot,
)
from tapehouse.operators.trades import STORED_TICK_COLUMNS

TICK_JOIN_KEY = ("event_ref", *INSTRUMENT_KEY, "tick_time")
INDICATOR_VALUE_COLUMNS = ("indicator_name", "indicator_value", "indicator_value_unit")


def tick_indicators(indicators: DataFrame) -> DataFrame:
    """Select tick-scoped indicators and rename their join keys to match the tick schema."""
    return project(
        indicators.filter(is_in("indicator_scope", TICKS.scopes)),
        *INSTRUMENT_KEY,
        *INDICATOR_VALUE_COLUMNS,
        event_ref="category_schema_ref",
        tick_time="market_event_time",
        indicator_arrival_id="arrival_id",
        indicator_ingestion_time="ingestion_time",
    )


def _has_skewed_event_ref(indicators: DataFrame) -> bool:
    return bool(OrderedGroups.fit(indicators, [INDICATORS.ref], ["arrival_id"]).cuts)


def join_latest_indicators(ticks: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per tick and indicator name, with the latest indicator value.

    Each side is shuffled once, by ``event_ref``, unless a skewed key has too many indicators for one task.
    """
    scores = tick_indicators(indicators).drop("indicator_ingestion_time")
    is_skewed = _has_skewed_event_ref(indicators)
    scores = scores if is_skewed else scores.repartition("event_ref")
    latest_scores = last_by(
        scores, [*TICK_JOIN_KEY, "indicator_name"], ["indicator_arrival_id"]
    )
    keyed_scores = project(
        latest_scores,
        "event_ref",
        *INDICATOR_VALUE_COLUMNS,
        claimed=f"struct({listed(TICK_JOIN_KEY)})",
    )
    events = deduplicate_events(project(ticks, *STORED_TICK_COLUMNS))
    joined = (
        lookup_join(keyed_scores, events, ["event_ref"])
        if is_skewed
        else keyed_scores.join(events, "event_ref")
    )
    # Compare the remaining keys after the join, since joining on them would require another shuffle.
    matches = evaluate_once(
        joined, agrees=f"claimed = struct({listed(TICK_JOIN_KEY)})"
    ).filter("agrees")
    return project(
        matches,
        *TICKS.columns,
        f"{literal(TICKS.topic)} AS indicator_scope",
        *INDICATOR_VALUE_COLUMNS,
    )


def join_base_events(
    indicators: DataFrame, base_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join deduplicated indicators to their base events in ``base_tables``, keyed by table name.

    ``agrees`` indicates whether the source, identifier and event time match on both sides.
    """

    def select_base_events(category: EventCategory) -> DataFrame:
        return project(
            base_tables[category.table],
            "event_ref",
            base_arrival_id="arrival_id",
            base_source=SOURCE_COLUMN,
            base_identifier=category.identifier,
            base_time=category.time,
            base_value=category.value,
            base_table=literal(category.table),
        )

    keyed_indicators = project(
        indicators,
        "arrival_id",
        *INSTRUMENT_KEY,
        "market_event_time",
        "indicator_name",
        "indicator_value",
        event_ref="category_schema_ref",
        base_table=first_matching_reason(
            **{
                base.table: is_in("indicator_scope", base.scopes)
                for base in BASE_CATEGORIES
            }
        ),
    )
    join_keys = ["event_ref", "base_table"]
    base_events = first_by(
        union_by_name(map(select_base_events, BASE_CATEGORIES)),
        join_keys,
        ["base_arrival_id"],
    )
    if _has_skewed_event_ref(indicators):
        joined = lookup_join(
            deduplicate_by_id(keyed_indicators), base_events, join_keys, "left"
        )
    else:
        joined = first_by(
            keyed_indicators.repartition(*join_keys),
            ["arrival_id", *join_keys],
            ["arrival_id"],
        ).join(base_events, join_keys, "left")
    match_condition = f"base_source = {SOURCE_COLUMN} AND base_identifier = symbol_code AND base_time = market_event_time"
    return derive(joined, category_schema_ref="event_ref", agrees=match_condition)


def build_indicator_rows(
    events: DataFrame,
    category: EventCategory,
    value_exprs: Mapping[str, str],
    unit: str,
    component: str,
) -> DataFrame:
    """Compute indicator values and unpivot them into category rows that reference their base events.

    ``value_exprs`` maps indicator names to SQL expressions. ``unit`` is also a SQL expression.
    """
    cast_exprs = {name: [f"double({expr})"] for name, expr in value_exprs.items()}
    indicators = derive(
        unpivot(events, ["*"], ["indicator_name", "indicator_value"], cast_exprs),
        component_instance_name=literal(component),
        category_schema_ref="event_ref",
        ingestion_time="current_timestamp()",
        market_event_time=category.time,
        symbol_code=category.identifier,
        indicator_scope=literal(category.topic),
        indicator_value_unit=unit,
    )
    return conform(indicators, INDICATORS)
