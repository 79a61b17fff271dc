import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_levenshtein,
    bigram_parity_sketch,
    spelling_blocking_keys,
)
from tapehouse.llm.line_dedup import (
    LineMatchConfig,
    deduplicate_lines,
    remove_repeated_lines,
)
from tests.llm.corpora import corpus, sort_distinct_documents, edge_case_rows
from tests.support import assert_same_rows, collect_rows, values


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(rows, config):
    first_seen, results = {}, {}
    for doc_id, text in sort_distinct_documents(rows):
        lines, retained_lines, near_duplicates = (text or "").split("\n"), [], []
        for line_number, line in enumerate(lines):
            if not line.encode().strip():
                retained_lines.append(line)
            elif line not in first_seen:
                matches = [
                    (line_number, *location, distance)
                    for other, location in first_seen.items()
                    if min(len(line), len(other)) >= config.min_chars
                    and abs(len(line) - len(other)) <= config.max_edits
                    if (distance := levenshtein(line, other)) <= config.max_edits
                ]
                near_duplicates += matches[:1]
                retained_lines += [] if matches else [line]
                first_seen[line] = doc_id, line_number
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": "\n".join(retained_lines),
            "n_lines": sum(bool(line.encode().strip()) for line in lines),
            "n_removed": len(lines) - len(retained_lines),
            "near_repeats": near_duplicates,
        }
    return [results[row] for row in rows]


def generate_documents_with_typos(count):
    """Generate documents from a few base lines, applying up to four random edits to each line."""
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices("abcé東", k=length)) for length in (8, 19, 20, 21, 26, 33)
    ]

    def add_typos(line):
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", "x", "é"])
                + line[position + rng.randint(0, 1) :]
            )
        return line

    return [
        (n * 11 % count, "\n".join(map(add_typos, rng.choices([*base_lines, ""], k=6))))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(max_edits=3, min_chars=6, tile_chars=5000),
        LineMatchConfig(tile_chars=5000, max_tiles=1),
    ],
    ids=["whole keys", "tiles", "divided by spelling"],
)
def test_line_dedup_matches_brute_force_reference(spark, match):
    rows = [*generate_documents_with_typos(70), *edge_case_rows()]
    actual = collect_rows(deduplicate_lines(corpus(spark, rows), match))
    actual = [
        row
        | {
            "near_repeats": [
                tuple(duplicate.values()) for duplicate in row["near_repeats"]
            ]
        }
        for row in actual
    ]
    expected = reference_line_dedup(rows, match)
    assert sum(len(row["near_repeats"]) for row in expected) > 50
    assert_same_rows(actual, expected)


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    notice = "All rights reserved by the author, 2024"
    rows = [
        (1, notice),
        (2, f"{notice[:-1]}5\n"),
        (3, f"Own words\n\n{notice}"),
        (4, None),
        (None, notice),
    ]
    docs_df = corpus(spark, rows)
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, notice),
        (3, "Own words\n"),
        (4, None),
    ]


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(str(n % 50_000) for n in range(100_000))
    (deduplicated_text,) = values(
        remove_repeated_lines(corpus(spark, [(1, text)])), "text"
    )
    assert deduplicated_text.split("\n") == text.split("\n")[:50_000]


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(corpus(spark, [])).count() == 0


@settings(deadline=None, database=None, max_examples=1000)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_distance_and_prefilters_agree_with_full_levenshtein(
    left, right, max_edits
):
    distance = levenshtein(left, right)
    assert banded_levenshtein(left, right, max_edits) == min(distance, max_edits + 1)
    assert (
        int(bigram_parity_sketch(left) ^ bigram_parity_sketch(right)).bit_count()
        <= SKETCH_BITS_PER_EDIT * distance
    )
    assert (
        distance > max_edits
        or np.intersect1d(*spelling_blocking_keys([left, right], max_edits)).size
    )
