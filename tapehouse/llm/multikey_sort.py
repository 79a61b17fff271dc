"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) for strings stored in a single buffer.

Each key is eight bytes. Instead of recursing, each iteration partitions all unfinished groups at once.
"""

from __future__ import annotations

import numpy as np

from tapehouse.llm.shards import sizes_to_offsets, run_start_mask

KEY_BYTES = 8


def sliding_sort_keys(buffer: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a big-endian integer, preserving sort order."""
    return np.ndarray(
        max(buffer.nbytes - KEY_BYTES + 1, 0), ">u8", buffer, strides=(1,)
    )


def multikey_ranks(
    buffer: np.ndarray,
    starts: np.ndarray,
    length: int,
    groups: np.ndarray | None = None,
) -> np.ndarray:
    """Return the rank of each ``length``-byte string at ``starts``: the number of strings that sort before it.

    ``length`` must be at least 8. Equal strings get equal ranks. With ``groups``, strings sort by group first.
    """
    keys = sliding_sort_keys(buffer)
    key_offsets = np.minimum(np.arange(0, length, KEY_BYTES), length - KEY_BYTES)
    groups = np.zeros(len(starts), np.int8) if groups is None else groups
    indices = np.argsort(groups, kind="stable")
    base_ranks = np.flatnonzero(run_start_mask(groups[indices]))
    sizes, depths = np.diff(base_ranks, append=len(indices)), np.zeros(
        len(base_ranks), np.int64
    )
    ranks = np.empty(len(starts), np.int64)
    rng = np.random.default_rng(0)
    while True:
        done = (sizes <= 1) | (depths == len(key_offsets))
        is_ranked = np.repeat(done, sizes)
        ranks[indices[is_ranked]] = np.repeat(base_ranks[done], sizes[done])
        indices, base_ranks, sizes, depths = (
            indices[~is_ranked],
            base_ranks[~done],
            sizes[~done],
            depths[~done],
        )
        if not len(indices):
            return ranks
        group_starts = sizes_to_offsets(sizes)[:-1]
        current_keys = keys[
            starts[indices] + np.repeat(key_offsets[depths], sizes)
        ].astype(np.uint64)
        pivots = np.repeat(
            current_keys[
                group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
            ],
            sizes,
        )
        # Gathering all smaller, then all equal, then all larger strings keeps each new group contiguous.
        partitions = [
            np.flatnonzero(mask)
            for mask in (
                current_keys < pivots,
                current_keys == pivots,
                current_keys > pivots,
            )
        ]
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        n_less, n_equal, n_greater = (
            np.bincount(group_ids[partition], minlength=len(sizes))
            for partition in partitions
        )
        indices, sizes = indices[np.concatenate(partitions)], np.concatenate(
            [n_less, n_equal, n_greater]
        )
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])
