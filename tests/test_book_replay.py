import json
import math
import random

import pytest

from tapehouse import runtime
from tapehouse.functions.codes import ASK, BID
from tapehouse.operators import book_replay
from tapehouse.operators.book_steps import DELETE, INSERT, UPDATE
from tapehouse.plans import streams
from tapehouse.sources.table import Table
from tests import models
from tests.builders import at, control, append_input_files, operation, table
from tests.support import assert_same_rows, settings, values


def run_replay(spark, events, depth=3):
    """Replay events and return the changed levels (event_id, level, price) and rejections (event_id, reason)."""
    result = book_replay.replay(table(spark, "socket_events", events), depth=depth)
    changes = values(
        book_replay.get_changed_levels(result), "event_id", "level", "price"
    )
    return changes, values(
        book_replay.get_rejected_operations(result), "event_id", "reason"
    )


def generate_random_events(count, seed):
    rng, events = random.Random(seed), []
    for event_id in range(count):
        symbol = rng.choice(["HOT", "HOT", "HOT", "", "B"])
        if rng.random() < 0.06:
            state = rng.choice(
                [("VALID", "ON")] * 8
                + [("VALID", "DROPPED"), ("INVALID", "ON"), (None, "ON")]
            )
            events.append(control(event_id, *state, symbol_code=symbol))
        else:
            action = rng.choice([0, 1, 2] * 6 + [3, None])
            side = rng.choice([0, 1] * 9 + [2, None])
            position = rng.choice([0, 0, 1, 2, 3] * 4 + [-1, 12, None])
            price = rng.choice(
                [5.0] * 20 + [4.0, 6.0, 0.0, -1.0, math.nan, math.inf, None]
            )
            size = rng.choice([str(event_id)] * 15 + ["", None, "n/a", "-2", "1e2"])
            events.append(
                operation(
                    event_id, action, side, position, price, size, symbol_code=symbol
                )
            )
    return events


def test_inserts_and_deletes_shift_book_levels(spark):
    events = [
        control(0),
        *[operation(n, INSERT, BID, 0, float(n)) for n in (1, 2, 3, 4)],
        operation(5, DELETE, BID, 1),
        operation(6, UPDATE, ASK, 2, 9.0),
    ]
    changes, rejected = run_replay(spark, events)
    assert changes[9:] == [
        (4, 0, 4.0),
        (4, 1, 3.0),
        (4, 2, 2.0),
        (5, 1, 2.0),
        (5, 2, 0.0),
        (6, 2, 9.0),
    ]
    assert rejected == []


def test_shifted_levels_preserve_update_timestamps(spark):
    events = [
        control(0),
        operation(1, INSERT, ASK, 0, 2.0),
        operation(2, INSERT, ASK, 0, 1.0, None),
    ]
    changes = book_replay.get_changed_levels(
        book_replay.replay(table(spark, "socket_events", events), depth=3)
    )
    expected = [
        (0, 0.0, models.millis(at(2))),
        (1, 1.0, models.millis(at(1))),
        (2, 0.0, 0),
    ]
    assert (
        values(changes.filter("event_id = 2"), "level", "size", "updated_ms")
        == expected
    )


def test_change_violating_price_order_is_applied_but_not_emitted(spark):
    events = [
        control(0),
        operation(1, UPDATE, ASK, 0, 5.0),
        operation(2, INSERT, ASK, 1, 4.0),
        operation(3, DELETE, ASK, 0),
        operation(4, INSERT, BID, 1, 3.0),
    ]
    changes, rejected = run_replay(spark, events)
    assert changes == [(1, 0, 5.0), (3, 0, 4.0), (3, 1, 0.0), (3, 2, 0.0)]
    assert rejected == [(2, "breaks_order"), (4, "breaks_order")]


def test_book_resets_only_when_data_arrives_on_valid_dropped_feed(spark):
    events = [
        operation(0, UPDATE, BID, 0, 9.0),
        *[control(1), operation(2, UPDATE, BID, 0, 1.0)],
        *[control(3, status="DROPPED"), control(4), operation(5, INSERT, BID, 0, 2.0)],
        *[
            control(6, status="DROPPED"),
            operation(7, None, None, None),
            control(8),
            operation(9, INSERT, BID, 0, 3.0),
        ],
        operation(10, INSERT, BID, 2, 3.0),
    ]
    changes, rejected = run_replay(spark, events, depth=2)
    assert changes == [(2, 0, 1.0), (5, 0, 2.0), (5, 1, 1.0), (9, 0, 3.0), (9, 1, 0.0)]
    assert rejected == [(0, "feed_dropped"), (7, "feed_reset"), (10, "bad_position")]


def test_random_operations_with_redeliveries(spark, slicing):
    events = generate_random_events(900, seed=1)
    expected = models.replay_books(events, depth=4)
    assert len(expected) > 300
    result = book_replay.replay(
        table(spark, "socket_events", events[::-1] + events[::7]), depth=4
    )
    assert_same_rows(book_replay.get_changed_levels(result), expected)


def test_book_and_feed_state_persist_across_restarts(spark, tmp_path, slicing):
    events = generate_random_events(300, seed=2)
    for batch in (events[:101], events[90:102], events[:5] + events[102:]):
        result = streams.stream_replay_order_book(
            spark, append_input_files(tmp_path, socket_events=batch), tmp_path, depth=4
        )
    assert_same_rows(result, models.replay_books(events, depth=4))


def test_first_slice_of_hot_symbol_resumes_from_opening_book(spark):
    events = [
        control(0),
        *[operation(n, INSERT, BID, 0, float(n)) for n in range(1, 200)],
    ]
    opening_books = book_replay.closing_books(
        book_replay.replay(table(spark, "socket_events", events[:5]))
    )
    with settings(
        spark, {runtime.SMALL_INPUT_BYTES.name: 0, runtime.MAX_SLICE_ROWS.name: 30}
    ):
        result = book_replay.replay(
            table(spark, "socket_events", events[5:]), opening=opening_books
        )
    expected = [row for row in models.replay_books(events) if row["event_id"] >= 5]
    assert_same_rows(book_replay.get_changed_levels(result), expected)


def test_book_state_persists_across_arrow_batches(spark):
    events = [
        event | {"symbol_code": "HOT"}
        for event in generate_random_events(52_000, seed=3)
    ]
    result = book_replay.replay(table(spark, "socket_events", events), depth=4)
    expected = [
        row for row in models.replay_books(events, depth=4) if row["event_id"] > 49_000
    ]
    assert_same_rows(
        book_replay.get_changed_levels(result).filter("event_id > 49000"), expected
    )
