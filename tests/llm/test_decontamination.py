import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.decontamination import (
    detect_contamination,
    find_longest_matches,
    remove_contaminated,
    build_suffix_array,
)
from tests.llm.corpora import corpus, edge_case_rows, generate_prose
from tests.support import assert_same_rows, read_raw_rows, collect_rows, values

BENCHMARK_ITEM = " ".join(f"w{n}" for n in range(20))


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_decontaminate(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        counts = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
        }
        yield counts | {
            "contaminated": 20 * len(matched_positions) >= max(len(words), 1),
            "items": sorted(map(str, matched_ids - {None})),
        }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1_000_000, 200])
def test_detection_matches_brute_force_ngram_scan(spark, block_bytes):
    rng = random.Random(7)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "b-a"], k=rng.randint(4, max_words))
        )

    items = [(n, generate_text(14)) for n in range(15)] + [
        (None, generate_text(9)),
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (22, "ONE"),
    ]
    rows = [(n, generate_text(60)) for n in range(40)] + [
        (50, "a " * 500),
        *edge_case_rows(),
    ]
    actual = collect_rows(
        detect_contamination(
            corpus(spark, rows), benchmark(spark, items), 6, block_bytes
        )
    )
    for row in actual:
        row["items"] = sorted(
            {match["item_id"] for match in row.pop("matches")} - {None}
        )
    assert_same_rows(actual, reference_decontaminate(rows, items, 6))


def test_reports_maximal_matches_with_offsets(spark):
    words = BENCHMARK_ITEM.split()
    rows = [
        (1, f"x y {' '.join(words[2:17])} z {BENCHMARK_ITEM}"),
        (2, " ".join(words[:12])),
        (3, " ".join(words[12:])),
    ]
    contamination_df = detect_contamination(
        corpus(spark, [*rows, (None, BENCHMARK_ITEM), (4, BENCHMARK_ITEM)], 1),
        benchmark(spark, [(8, BENCHMARK_ITEM)]),
    )
    assert values(
        find_longest_matches(contamination_df), "item_id", "length", "doc_id", "start"
    ) == [("8", 20, 1, 18)]
    matches_by_doc = dict(values(contamination_df, "doc_id", "matches"))
    assert [tuple(match.values()) for match in matches_by_doc[1]] == [
        (2, 15, "8", 2),
        (18, 20, "8", 0),
    ]
    assert matches_by_doc[2] == matches_by_doc[3] == []


def test_removes_documents_at_five_percent_overlap(spark):
    docs = corpus(
        spark,
        [
            (1, f"{BENCHMARK_ITEM} {generate_prose(1, 380)}"),
            (2, f"{BENCHMARK_ITEM} {generate_prose(1, 381)}"),
            (3, None),
        ],
    )
    clean_df = remove_contaminated(docs, benchmark(spark, [(8, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [2, 3]


def test_handles_empty_benchmark_or_corpus(spark):
    assert remove_contaminated(
        corpus(spark, edge_case_rows()), benchmark(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        detect_contamination(
            corpus(spark, []), benchmark(spark, [(8, BENCHMARK_ITEM)])
        ).count()
        == 0
    )


def test_overlap_report_hashes_matched_item_ids(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(tiny_dir, "documents")
    ]
    expected = list(
        reference_decontaminate(
            rows, [tuple(row.values()) for row in read_raw_rows(tiny_dir, "benchmark")]
        )
    )
    for row in expected:
        item_ids = row.pop("items")
        row |= {
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        }
    assert_same_rows(
        queries.benchmark_overlap(spark, tiny_dir).drop("longest_match"), expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=60))
def test_suffix_array_is_sorted_up_to_first_sentinel(tokens):
    tokens = [*tokens, 0]
    suffixes = [
        tokens[start : tokens.index(0, start)]
        for start in build_suffix_array(np.array(tokens))
    ]
    assert suffixes == sorted(
        tokens[start : tokens.index(0, start)]
        for start, token in enumerate(tokens)
        if token
    )
