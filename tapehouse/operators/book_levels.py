"""Executor-side metrics for stored order books, computed on one time-ordered slice of a single book.

Levels are never pivoted into columns, so the computation does not depend on book depth or level numbering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _previous_slot_value(
    slots: np.ndarray, target_slots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each row, return the latest preceding value in its target slot, or 0 if there is none."""
    row_idx = np.arange(len(slots))
    order = np.argsort(slots, kind="stable")
    prev_idx = order[
        np.searchsorted(
            (slots * len(slots) + row_idx)[order], target_slots * len(slots) + row_idx
        )
        - 1
    ]
    return np.where(
        (slots[prev_idx] == target_slots) & (prev_idx < row_idx), values[prev_idx], 0
    )


def _sum_latest_slot_values(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of every slot's latest value after each row.

    Uses pairwise summation. Unlike a running sum of deltas, this leaves no floating-point residue
    from replaced values, so an emptied side sums to exactly 0.
    """
    nodes = np.unique(slots, return_inverse=True)[1]
    while nodes.any():
        values = values + _previous_slot_value(nodes, nodes ^ 1, values)
        nodes = nodes >> 1
    return values


def _to_numpy_columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
    is_ask = pc.equal(rows["side"], "ask").to_numpy()
    return (
        is_ask,
        rows["level"].to_numpy().astype(np.int64),
        rows["price"].to_numpy(),
        rows["size"].to_numpy(),
    )


def quotes_and_depths(rows: pa.Table) -> dict[str, np.ndarray]:
    """Return each side's best price (0 if there is none) and depth after each row."""
    is_ask, level, price, size = _to_numpy_columns(rows)
    is_active, metrics = (price > 0) & (size > 0), {}
    for side, side_mask in (("bid", ~is_ask), ("ask", is_ask)):
        is_top = side_mask & (level == 1)
        depths = _sum_latest_slot_values(
            level[side_mask], np.where(is_active, size / level, 0)[side_mask]
        )
        metrics[f"best_{side}"] = np.append(0.0, np.where(is_active, price, 0)[is_top])[
            np.cumsum(is_top)
        ]
        metrics[f"{side}_depth"] = np.append(0.0, depths)[np.cumsum(side_mask)]
    return metrics


def faults(rows: pa.Table) -> dict[str, np.ndarray]:
    """Flag price inversions and gaps among the filled levels of one side after each row."""
    is_ask, level, price, _ = _to_numpy_columns(rows)
    shallower_price, old_price, deeper_price = (
        _previous_slot_value(level, level + offset, price) for offset in (-1, 0, 1)
    )

    def count_inversions(level_price: np.ndarray) -> np.ndarray:
        pairs = ((shallower_price, level_price), (level_price, deeper_price))
        return sum(
            (
                (shallow > 0)
                & (deep > 0)
                & np.where(is_ask, deep < shallow, deep > shallow)
            )
            * 1
            for shallow, deep in pairs
        )

    filled_delta = (price > 0) * 1 - (old_price > 0)
    filled_count = np.cumsum(filled_delta)
    return {
        "out_of_order": np.cumsum(count_inversions(price) - count_inversions(old_price))
        > 0,
        "has_hole": np.cumsum(filled_delta * level)
        > filled_count * (filled_count + 1) // 2,
        "filled_levels": filled_count.astype(np.int32),
    }
