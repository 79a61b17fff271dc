"""Reconstruct price ladders from occasional full snapshots and incremental row updates.

A row is valid from the frame that sets it until its next update or the next full snapshot.
These validity ranges are computed per row, which avoids replaying a contract's frames sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.functions.numbers import parse_decimal, parse_integer
from tapehouse.functions.sqltext import first_matching_reason
from tapehouse.operators.frames import CONTRACT_KEY
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.rows import (
    aggregate,
    derive,
    evaluate_once,
    last_by,
    lookup_join,
    project,
)
from tapehouse.runtime import materialize

FULL_LADDER_MIN_ROWS = 6

_FRAME_KEY = (*CONTRACT_KEY, "frame_no")
_LADDER_ROW_KEY = (*CONTRACT_KEY, "ladder_no", "ladder_row")


def reconstruct_ladders(
    frames: DataFrame, min_snapshot_rows: int = FULL_LADDER_MIN_ROWS
) -> DataFrame:
    """Add the ``asks`` and ``bids`` in effect after each valid ladder frame, best price first.

    A frame with at least ``min_snapshot_rows`` entries is a full snapshot. Entries without a row
    number are ignored, and duplicate entries for a row resolve to the last one. A row is treated
    as empty unless it has a positive price and a positive size on exactly one side.
    """
    valid_frames = materialize(
        derive(frames.filter("reason IS NULL"), frame="string(NULL)")
    )
    with_increments = derive(
        valid_frames,
        frame_no="1L",
        ladder_no=f"IF(size(steps) >= {min_snapshot_rows}, 1L, 0L)",
    )
    contract_groups = OrderedGroups.fit(valid_frames, CONTRACT_KEY, ["frame_id"])
    numbered_frames = materialize(
        contract_groups.running(with_increments, total=["frame_no", "ladder_no"])
    )

    updates = materialize(_explode_ladder_updates(numbered_frames))
    groups_desc = OrderedGroups.fit(updates, _LADDER_ROW_KEY, ["newest_first"])
    validity_ranges = groups_desc.trailing(
        updates, 1, set_again=f"lag(frame_no) {groups_desc.window()}"
    ).filter("side IS NOT NULL")
    last_frames = aggregate(
        numbered_frames, [*CONTRACT_KEY, "ladder_no"], last_frame="max(frame_no)"
    )
    active_levels = derive(
        lookup_join(validity_ranges, last_frames, [*CONTRACT_KEY, "ladder_no"]),
        frame_no="explode(sequence(frame_no, coalesce(set_again - 1, last_frame)))",
    )

    def build_side_expr(side: str, ascending: bool) -> str:
        return f"sort_array(collect_list(struct(price, size)) FILTER (WHERE side = '{side}'), {ascending})"

    sides = aggregate(
        active_levels,
        _FRAME_KEY,
        asks=build_side_expr("ask", True),
        bids=build_side_expr("bid", False),
    )
    books = numbered_frames.join(sides, list(_FRAME_KEY), "left")
    return derive(
        books, asks="coalesce(asks, array())", bids="coalesce(bids, array())"
    ).drop("steps")


def _explode_ladder_updates(numbered_frames: DataFrame) -> DataFrame:
    """Explode each frame into its ladder row updates. ``side`` is null for an empty row."""
    sizes = {
        side: parse_decimal(f"replace(step.{side}, ',', '')") for side in ("ask", "bid")
    }
    entries = evaluate_once(
        project(
            numbered_frames,
            *_FRAME_KEY,
            "ladder_no",
            "posexplode(steps) AS (place, step)",
        ),
        ladder_row=parse_integer("step.row"),
        price=parse_decimal("step.price"),
        **{side: f"greatest({size}, 0D)" for side, size in sizes.items()},
    )
    side = first_matching_reason(
        ask="price > 0 AND ask > 0 AND bid = 0", bid="price > 0 AND bid > 0 AND ask = 0"
    )
    columns = {"newest_first": "-frame_no", "side": side, "size": "ask + bid"}
    updates = project(
        entries.filter("ladder_row IS NOT NULL"),
        *_LADDER_ROW_KEY,
        "frame_no",
        "place",
        "price",
        **columns,
    )
    return last_by(updates, [*_LADDER_ROW_KEY, "frame_no"], ["place"])
