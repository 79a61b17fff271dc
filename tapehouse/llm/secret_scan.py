"""Detect credentials in text by pattern and by entropy, using only built-in Spark functions.

Three regexes match assignments to credential-like names, cloud access keys and long hex strings.
In addition, a sliding window scans every long run of a character class and flags spans whose
Shannon entropy suggests random data. Offsets are 0-based and count code points; ends are exclusive.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"
# Every finding except an assignment lies within a candidate, so the other patterns need not scan the full text.
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags ``window`` consecutive ``alphabet`` characters with at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known high-entropy false positives: placeholders, UUIDs, plain numbers, words and
# identifiers or paths made of words, and alphabet or digit sequences.
ALLOWLIST_PATTERNS = (
    "(?i)example|placeholder|changeme|redacted",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^[0-9_/+-]+$",
    "^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[_/-][0-9]*+)++$",
    "(?i)abcdefghij|0123456789",
)

_SUM_BLOCK = 256
# Fixed-point scale for entropy. Summing integers keeps rounding error from accumulating along a run.
_UNITS_PER_BIT = 2**32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _equals_as_int(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right).cast("int")


def _flat_map(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(values, func))


def _running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in blocks because each append copies the array."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return _let(
            scan(totals, F.lit(0)),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, offsets[i]), 2, _SUM_BLOCK),
                )
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
        return F.transform(starts, lambda start: F.slice(values, start, _SUM_BLOCK))

    return _let(_let(numbers, split_into_blocks), scan_blocks)


def _find_matches(text: Column, pattern: str, offset: Column) -> Column:
    """Return the ``value`` and ``start`` of each match, deriving offsets from cumulative gap and match lengths."""

    def make_match(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"), (offset + end - F.length(value)).alias("start")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _running_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, make_match)
        ).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _make_span(kind_index: int, start: Column, end: Column) -> Column:
    return F.struct(
        start.alias("start"), F.lit(kind_index).alias("kind"), end.alias("end")
    )


def _matches_to_spans(kind: str, matches: Column) -> Column:
    kind_index = PATTERN_KINDS.index(kind)
    return F.transform(
        matches,
        lambda match: _make_span(
            kind_index, match["start"], match["start"] + F.length(match["value"])
        ),
    )


def _high_entropy_spans(
    run: Column, char_class: CharacterClass, kind_index: int
) -> Column:
    """Return a run's high-entropy windows, merged into spans.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. Each step
    removes one character and adds one, so only two counts and two terms of the sum need updating.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    term_deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])])
    max_total = round(
        (math.log2(window) - char_class.min_bits) * window * _UNITS_PER_BIT
    )

    def make_state(
        counts: Column, total: Column, start: Column, end: Column, closed: Column
    ) -> Column:
        """Build the accumulator: ``start`` and ``end`` bound the latest span, and ``closed`` holds earlier spans."""
        fields = {
            "counts": counts,
            "total": total,
            "start": start,
            "end": end,
            "closed": closed,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def get_spans(state: Column) -> Column:
        latest_span = _make_span(
            kind_index, run["start"] + state["start"], run["start"] + state["end"]
        )
        return F.when(
            state["end"] > 0, F.concat(state["closed"], F.array(latest_span))
        ).otherwise(state["closed"])

    def update_state(
        state: Column, index: Column, counts: Column, total: Column
    ) -> Column:
        start = index + 1 - window
        is_high_entropy = (start >= 0) & (total <= max_total)
        is_new_span = is_high_entropy & (state["end"] < start)
        return make_state(
            counts,
            total,
            start=F.when(is_new_span, start).otherwise(state["start"]),
            end=F.when(is_high_entropy, index + 1).otherwise(state["end"]),
            closed=F.when(is_new_span, get_spans(state)).otherwise(state["closed"]),
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            counts, incoming, outgoing = (
                state["counts"],
                symbols[index],
                F.get(symbols, index - window),
            )
            outgoing_delta = F.when(
                index >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = (
                state["total"]
                - outgoing_delta
                + term_deltas[counts[incoming] - _equals_as_int(incoming, outgoing)]
            )
            counts = F.transform(
                counts,
                lambda count, symbol: count
                + _equals_as_int(symbol, incoming)
                - _equals_as_int(symbol, outgoing),
            )
            return _let(total, lambda total: update_state(state, index, counts, total))

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        empty_spans = F.array().cast("array<struct<start: int, kind: int, end: int>>")
        initial_state = make_state(
            zero_counts, F.lit(0).cast("long"), F.lit(-1), F.lit(-1), empty_spans
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            initial_state,
            advance_window,
            get_spans,
        )

    chars = F.regexp_extract_all(run["value"], F.lit("."), 0)
    return _let(
        F.transform(
            chars, lambda char: F.position(char, F.lit(char_class.alphabet)) - 1
        ),
        scan_windows,
    )


def find_secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of every finding in a text, ordered by start and then by kind.

    Spans of the same kind never overlap. Entropy detection skips candidates that contain a match
    for any ``allowlist`` regex; ``PATTERN_KINDS`` spans are always reported.
    """
    kinds = [*PATTERN_KINDS, *(char_class.kind for char_class in char_classes)]
    allowlist_pattern = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"

    def find_entropy_spans(candidate: Column, char_class: CharacterClass) -> Column:
        runs = _find_matches(
            candidate["value"],
            rf"[\Q{char_class.alphabet}\E]{{{char_class.window},}}",
            candidate["start"],
        )
        return _flat_map(
            runs,
            lambda run: _high_entropy_spans(
                run, char_class, kinds.index(char_class.kind)
            ),
        )

    def scan_candidate(candidate: Column) -> Column:
        entropy_spans = F.concat(
            F.array(),
            *(find_entropy_spans(candidate, char_class) for char_class in char_classes),
        )
        return F.concat(
            _matches_to_spans(
                "access",
                _find_matches(
                    candidate["value"], _ACCESS_KEY_PATTERN, candidate["start"]
                ),
            ),
            _matches_to_spans(
                "hex",
                _find_matches(
                    candidate["value"], _HEX_STRING_PATTERN, candidate["start"]
                ),
            ),
            F.when(candidate["value"].rlike(allowlist_pattern), F.array()).otherwise(
                entropy_spans
            ),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = F.lit(kinds)[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN, F.lit(0)),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_CHARS,
    )
    spans = F.concat(
        _matches_to_spans("assign", assignments),
        _flat_map(_find_matches(text, _CANDIDATE_PATTERN, F.lit(0)), scan_candidate),
    )
    return F.transform(F.sort_array(spans), resolve_kind_name)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_secret_spans`` for every input row, without a shuffle.

    Null or empty text yields an empty list. Null and duplicate ids are passed through.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), char_classes, allowlist).alias("spans"),
    )
