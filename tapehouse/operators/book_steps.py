"""Executor-side order book replay for one slice of a single symbol's steps.

A step has an ``event_id``, an ``action`` at a ``side`` and ``book_position``, and the ``price``,
``quantity`` and ``millis`` to write. A leading step may contain the opening ``book``:
asks followed by bids, best price first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.functions.codes import ASK, BID

# The broker's operation codes, followed by two internal replay actions.
INSERT, UPDATE, DELETE = 0, 1, 2
CLEAR, SKIP = -1, -2

LEVELS_SCHEMA = "array<struct<price: double, size: double, updated_ms: bigint>>"

_ACTION_COLUMNS = ("action", "side", "book_position")
_LEVEL_FIELD_TO_COLUMN = {"price": "price", "size": "quantity", "updated_ms": "millis"}
_STEPS_PER_BATCH = 50_000

STEP_COLUMNS = ("event_id", *_ACTION_COLUMNS, *_LEVEL_FIELD_TO_COLUMN.values(), "book")


class _Book:
    """An order book whose slots index into a pool: the opening levels, the empty level, then one level per step."""

    def __init__(self, steps: pa.Table, depth: int):
        opening = pc.list_flatten(steps["book"])[-2 * depth :].combine_chunks()
        self.is_given = len(opening) > 0
        self.pool = {}
        for field, column in _LEVEL_FIELD_TO_COLUMN.items():
            step_values = steps[column].fill_null(0).to_numpy()
            initial_values = np.zeros(2 * depth + 1, step_values.dtype)
            initial_values[: len(opening)] = opening.field(field)
            self.pool[field] = np.concatenate([initial_values, step_values])
        self._depth = depth
        self._empty = self._entry = 2 * depth
        self._sides = np.arange(2 * depth).reshape(2, depth)

    @property
    def slots(self) -> np.ndarray:
        return self._sides.ravel()

    def apply(self, steps: pa.RecordBatch) -> np.ndarray:
        """Apply the next batch and return a snapshot of the affected side's slots after each non-skipped step."""
        action, side, position = _get_action_arrays(steps)
        snapshots = np.full((len(steps), self._depth), self._empty)
        for book_side in (ASK, BID):
            step_idx = np.flatnonzero(
                (action == CLEAR) | (action != SKIP) & (side == book_side)
            )
            if len(step_idx):
                sources = _compute_slot_sources(
                    action[step_idx], position[step_idx], self._depth
                )
                snapshots[step_idx] = _propagate_slots(
                    self._sides[book_side],
                    sources,
                    step_idx + self._entry + 1,
                    self._empty,
                )
                self._sides[book_side] = snapshots[step_idx[-1]]
        self._entry += len(steps)
        return snapshots

    def levels(self, pool_idx: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return _build_level_lists(
            [values[pool_idx] for values in self.pool.values()], lengths
        )


def _compute_slot_sources(
    action: np.ndarray, position: np.ndarray, depth: int
) -> np.ndarray:
    """Return each slot's source per step: a slot index, ``depth`` for the step's level, or ``depth + 1`` for empty."""
    action = action[:, None]
    position = position[:, None]
    slot = np.arange(depth)
    shifted = slot + (slot >= position) * ((action == DELETE) * 1 - (action == INSERT))
    is_empty = (action == CLEAR) | (shifted == depth)
    return np.where(
        is_empty,
        depth + 1,
        np.where((slot == position) & (action != DELETE), depth, shifted),
    )


def _propagate_slots(
    opening: np.ndarray, sources: np.ndarray, pool_idx: np.ndarray, empty_idx: int
) -> np.ndarray:
    """Return one side's slots after each step.

    The steps are split into chunks that advance in lockstep. Each chunk's unknown opening slots
    are represented by negative placeholders, which are then resolved chunk by chunk.
    """
    (num_steps, depth), chunk_size = sources.shape, math.isqrt(len(sources))
    state = np.tile(
        [*range(-depth, 0), 0, empty_idx], (math.ceil(num_steps / chunk_size), 1)
    )
    snapshots = np.empty_like(sources)
    chunk_idx = np.arange(len(state))[:, None]
    for step in range(chunk_size):
        num_active = len(pool_idx[step::chunk_size])
        state[:num_active, depth] = pool_idx[step::chunk_size]
        snapshots[step::chunk_size] = state[:num_active, :depth] = state[
            chunk_idx[:num_active], sources[step::chunk_size]
        ]
    for start in range(0, num_steps, chunk_size):
        chunk = snapshots[start : start + chunk_size]
        chunk[chunk < 0] = opening[chunk[chunk < 0]]
        opening = chunk[-1]
    return snapshots


def _get_action_arrays(steps: pa.RecordBatch) -> list[np.ndarray]:
    return [steps[name].fill_null(0).to_numpy() for name in _ACTION_COLUMNS]


def _build_level_lists(fields: list[np.ndarray], lengths: np.ndarray) -> pa.Array:
    """Group levels into lists of the given lengths. A length of 0 produces null."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    levels = pa.StructArray.from_arrays(fields, list(_LEVEL_FIELD_TO_COLUMN))
    return pa.ListArray.from_arrays(offsets, levels, mask=pa.array(lengths == 0))


def _sort_by_event_id(steps: pa.Table) -> pa.Table:
    return steps.sort_by("event_id", null_placement="at_start")


def _violates_price_order(prices: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Flag rows where a filled level follows an empty one or has a better price than the preceding level."""
    shallower, deeper = prices[:, :-1], prices[:, 1:]
    is_inverted = np.where(
        (sides == ASK)[:, None], deeper < shallower, deeper > shallower
    )
    return ((deeper > 0) & ((shallower == 0) | is_inverted)).any(axis=1)


def apply_steps(
    steps: pa.Table, passthrough_columns: Sequence[str], depth: int
) -> Iterator[pa.RecordBatch]:
    """Replay steps, adding the emitted ``levels`` and ``breaks_order`` to each and the closing ``book`` to the last."""
    steps = _sort_by_event_id(steps)
    book = _Book(steps, depth)
    remaining = len(steps)
    levels = np.arange(depth)
    for batch in steps.to_batches(_STEPS_PER_BATCH):
        snapshots = book.apply(batch)
        action, side, position = _get_action_arrays(batch)
        shifts_levels = (action == INSERT) | (action == DELETE)
        breaks_order = shifts_levels & _violates_price_order(
            book.pool["price"][snapshots], side
        )
        emit_counts = np.where(
            shifts_levels & ~breaks_order, depth - position, action == UPDATE
        )
        emit_mask = (levels >= position[:, None]) & (
            levels < (position + emit_counts)[:, None]
        )
        remaining -= len(batch)
        book_lengths = np.zeros(len(batch), int)
        book_lengths[-1] = 0 if remaining else 2 * depth
        new_columns = {
            "levels": book.levels(snapshots[emit_mask], emit_counts),
            "breaks_order": pa.array(breaks_order),
            "book": book.levels(book.slots[: book_lengths[-1]], book_lengths),
        }
        yield pa.RecordBatch.from_pydict(
            {name: batch[name] for name in passthrough_columns} | new_columns
        )


def compute_slice_effect(
    steps: pa.Table, passthrough_columns: Sequence[str], depth: int
) -> pa.Table:
    """Return one row with the closing ``book`` and ``origins``: the opening slot each slot inherits from, or -1."""
    steps = _sort_by_event_id(steps)
    book = _Book(steps, depth)
    for batch in steps.to_batches(_STEPS_PER_BATCH):
        book.apply(batch)
    is_inherited = (book.slots < 2 * depth) & (not book.is_given)
    effect = steps.select(passthrough_columns)[:1].append_column(
        "book", book.levels(book.slots, np.array([2 * depth]))
    )
    return effect.append_column(
        "origins", pa.array([np.where(is_inherited, book.slots, -1)])
    )


def compute_opening_books(effects: pa.Table) -> pa.Table:
    """Compose the effects of a symbol's consecutive slices into each slice's opening ``book``."""
    origins = pc.list_flatten(effects["origins"]).to_numpy().reshape(len(effects), -1)
    closing_levels = pc.list_flatten(effects["book"]).combine_chunks()
    # Index 0 is the empty level; the slices' closing levels follow it.
    closing_idx = np.arange(origins.size).reshape(origins.shape) + 1
    opening_idx = np.zeros_like(closing_idx)
    for i in range(len(effects) - 1):
        opening_idx[i + 1] = np.where(
            origins[i] >= 0, opening_idx[i, origins[i]], closing_idx[i]
        )
    fields = [
        np.insert(closing_levels.field(field).to_numpy(), 0, 0)[opening_idx.ravel()]
        for field in _LEVEL_FIELD_TO_COLUMN
    ]
    books = _build_level_lists(fields, np.full(*origins.shape))
    return effects.drop_columns(["book", "origins"]).append_column("book", books)
