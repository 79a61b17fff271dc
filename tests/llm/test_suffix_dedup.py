import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries, suffix_dedup
from tapehouse.llm.corpus import identity, text_bytes
from tapehouse.llm.multikey_sort import multikey_ranks
from tapehouse.llm.suffix_dedup import SuffixSearchConfig, remove_repeated_spans
from tests.llm.corpora import (
    corpus,
    sort_distinct_documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, read_raw_rows, collect_rows


def reference_suffix_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [match.span() for match in re.finditer(b"\1+", removal_mask)],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return [results[row] for row in rows]


def generate_overlapping_documents(count):
    rng = random.Random(5)
    source_text = generate_prose(5, 300)
    for n in range(count):
        starts = [rng.randrange(len(source_text)) for _ in range(4)]
        excerpts = [
            source_text[start : start + rng.randint(60, 160)] for start in starts
        ]
        yield n * 7 % count, generate_prose(1000 + n, 2).join(excerpts)


@pytest.mark.parametrize(
    "search",
    [
        SuffixSearchConfig(),
        SuffixSearchConfig(bucket_suffixes=200, fan_out=4),
        SuffixSearchConfig(window=13, bucket_suffixes=100, max_buckets=12),
    ],
    ids=["one bucket", "several shuffles", "short window"],
)
def test_suffix_dedup_matches_sliding_window_reference(spark, search):
    passage = "".join(random.Random(1).choices("abcdef", k=100))
    rows = [
        *generate_overlapping_documents(60),
        *[(100, "a" * 700), (101, "ab" * 300), (102, "\0" * 150), (103, "é" * 90)],
        *[
            (110, f"x{passage}y"),
            (111, passage),
            (112, passage[1:]),
            (113, passage[:50]),
            (114, passage[50:]),
        ],
        *((200 + n, f"{n} {passage}{passage[:30]} {n}") for n in range(300)),
        (None, passage),
    ]
    rows += edge_case_rows() if search.window == 100 else []
    actual = collect_rows(remove_repeated_spans(corpus(spark, rows), search))
    actual = [
        row | {"spans": [tuple(span.values()) for span in row["spans"]]}
        for row in actual
    ]
    assert_same_rows(actual, reference_suffix_dedup(rows, search.window))


def test_skewed_prefix_is_distributed_evenly_across_buckets(spark, slicing):
    config = SuffixSearchConfig(bucket_suffixes=320)
    docs_df = corpus(spark, [(doc_id, "0123456789" * 10) for doc_id in range(4000)])
    (blocks,) = suffix_dedup._build_buckets(
        docs_df.select(*identity(), text_bytes().alias("text")), config
    )
    blocks = blocks.toArrow()
    bucket_sizes = np.bincount(
        blocks["bucket"],
        list(map(len, suffix_dedup._decompress_blocks(config, blocks.to_batches()))),
    )
    assert (
        bucket_sizes.sum() == 4000 and bucket_sizes.max() < 2 * config.bucket_suffixes
    )


def test_report_hashes_retained_bytes(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(tiny_dir, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": sum(end - start for start, end in row["spans"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_suffix_dedup(rows, 100)
    ]
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert [
        row["kept"] for row in collect_rows(remove_repeated_spans(corpus(spark, rows)))
    ] == [b"short"] * len(rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 255]), min_size=30, max_size=120),
    st.integers(8, 30),
)
def test_rank_equals_count_of_smaller_keys(data, length):
    sort_keys = [
        (start % 2, data[start : start + length])
        for start in range(len(data) - length + 1)
    ]
    starts = np.arange(len(sort_keys))
    ranks = multikey_ranks(np.uint8(data), starts, length, groups=starts % 2)
    assert ranks.tolist() == [
        sum(other < key for other in sort_keys) for key in sort_keys
    ]
