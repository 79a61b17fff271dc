"""Feed gating for the socket connector: accept data only while its feed is valid and enabled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.functions.sqltext import first_matching_reason
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import (
    deduplicate_by_id,
    derive,
    last_by,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.runtime import materialize

FEED_KEY = ("symbol_code", "leg")
GATE_COLUMNS = ("event_id", *FEED_KEY, "kind", "feed_state", "feed_status")


def group_events_by_feed(events: DataFrame) -> OrderedGroups:
    """Group events by feed, in arrival order."""
    return OrderedGroups.fit(events, FEED_KEY, ["event_id"])


def apply_feed_gate(events: DataFrame, feed_groups: OrderedGroups) -> DataFrame:
    """Deduplicate events, forward-fill the feed state and add an ``outcome`` to each data event.

    The outcome is ``passed`` on a valid, enabled feed. Depth data on a valid but dropped feed
    triggers an order book ``reset``. All other data is ``dropped``, including data that arrives
    before the first control event.
    """
    with_control = derive(
        deduplicate_by_id(events, "event_id"),
        control="IF(kind = 'control', struct(feed_state, feed_status), NULL)",
    )
    with_state = derive(
        feed_groups.running(with_control, last=["control"]),
        feed_state="nvl2(control, control.feed_state, 'INVALID')",
        feed_status="nvl2(control, control.feed_status, 'DROPPED')",
    )
    outcome = first_matching_reason(
        passed="feed_state = 'VALID' AND feed_status = 'ON'",
        reset="feed_state = 'VALID' AND feed_status = 'DROPPED' AND leg = 'depth'",
        dropped="true",
    )
    return derive(with_state, outcome=f"IF(kind = 'data', {outcome}, NULL)").drop(
        "control"
    )


def _with_last_seen_event_id(events: DataFrame, states: DataFrame) -> DataFrame:
    return lookup_join(
        events, project(states, *FEED_KEY, seen_until="event_id"), FEED_KEY, "left"
    )


def resume_from_states(events: DataFrame, states: DataFrame | None) -> DataFrame:
    """Union the saved ``states`` with the events after each feed's last seen event ID."""
    if states is None:
        return events
    new_events = _with_last_seen_event_id(events, states).filter(
        "seen_until IS NULL OR event_id > seen_until"
    )
    return union_by_name([new_events.drop("seen_until"), states])


def events_behind(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return the late or redelivered events that ``resume_from_states`` filters out."""
    return project(
        _with_last_seen_event_id(events, states).filter("event_id <= seen_until"),
        *events.columns,
        "seen_until",
    )


def closing_states(gated: DataFrame, *keep: str) -> DataFrame:
    """Return each feed's final state as a control event, including the ``keep`` columns."""
    return last_by(
        project(derive(gated, kind="'control'"), *GATE_COLUMNS, *keep),
        FEED_KEY,
        ["event_id"],
    )


def with_reset_epochs(events: DataFrame) -> DataFrame:
    """Return data events with their outcome and ``epoch``, the running count of resets per feed."""
    feed_groups = group_events_by_feed(events)
    data_events = materialize(
        apply_feed_gate(project(events, *GATE_COLUMNS), feed_groups)
        .filter("kind = 'data'")
        .drop("kind")
    )
    return feed_groups.running(
        derive(data_events, epoch="IF(outcome = 'reset', 1L, 0L)"), total=["epoch"]
    )
