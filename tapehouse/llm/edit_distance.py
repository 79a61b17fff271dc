"""Fast checks for whether two strings are within a small Levenshtein distance of each other."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import xxhash

# An edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4
_INTACT_CLASSES = 4


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def bigram_parity_sketch(text: str) -> np.uint64:
    """Hash character bigrams into 64 buckets and return a bitmask of the buckets with an odd count."""
    codes = _code_points(text)
    buckets = (codes[:-1] * np.uint32(0x01000193) + codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> 26
    return np.bitwise_xor.reduce(np.uint64(1) << buckets.astype(np.uint64))


def spelling_blocking_keys(texts: Sequence[str], max_edits: int) -> np.ndarray:
    """Return a row of blocking keys per text. Texts within ``max_edits`` edits of each other share at least one key.

    Characters are partitioned into classes by code point, and the text's subsequence in each class is hashed.
    An edit changes at most two of those hashes. Each key combines one subset of hashes that could be unchanged.
    """
    n_classes = 2 * max_edits + _INTACT_CLASSES
    class_hashes = np.empty((len(texts), n_classes), np.uint64)
    for row, codes in enumerate(map(_code_points, texts)):
        class_hashes[row] = [
            xxhash.xxh3_64_intdigest(codes[codes % n_classes == class_id], class_id)
            for class_id in range(n_classes)
        ]
    return (
        class_hashes[:, list(combinations(range(n_classes), _INTACT_CLASSES))]
        .sum(axis=2)
        .view(np.int64)
    )


def _strip_common_prefix(left: str, right: str) -> tuple[str, str]:
    prefix_length = bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda n: left[: n + 1] != right[: n + 1],
    )
    return left[prefix_length:], right[prefix_length:]


def banded_levenshtein(left: str, right: str, max_edits: int) -> int:
    """Return the Levenshtein distance, or ``max_edits + 1`` if it exceeds ``max_edits``.

    Only diagonals within ``max_edits`` of the main diagonal are computed. The band is stored as bit vectors
    of deltas between adjacent cells and shifts down one row per column (Hyyrö, Nordic Journal of
    Computing 2003). Distances never decrease along a diagonal, which allows an early exit.
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return max_edits + 1
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    band_mask = (1 << 2 * max_edits + 1) - 1
    bottom_row_bit = 1 << 2 * max_edits
    target_bit = 1 << max_edits + len(left) - len(right)
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = char_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_edits, len(right)):
        if column + max_edits < len(left):
            next_char = left[column + max_edits]
            char_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(right[column], column)
        diagonal_zero = (
            (match_mask & vertical_pos) + vertical_pos ^ vertical_pos
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & target_bit:
            distance += 1
            if distance > max_edits:
                break
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        vertical_pos = (
            diagonal_zero & vertical_pos | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance
