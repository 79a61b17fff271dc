import random
import re

import pytest
import xxhash

from tapehouse.llm import queries
from tapehouse.llm.components import find_component_roots
from tapehouse.llm.simhash import (
    SimHashConfig,
    remove_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import corpus, edge_case_rows, generate_prose
from tests.support import assert_same_rows, read_raw_rows, collect_rows, values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows, max_distance=3):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = []
    for fp in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fp}.union(*matching_groups)
        ]
    doc_fingerprints = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    component_ids = {
        fp: min((n for n, other in doc_fingerprints if other in group), default=None)
        for group in groups
        for fp in group
    }
    return [
        {"doc_id": row[0], "fingerprint": fp, "component_id": component_ids[fp]}
        for row, fp in zip(rows, fingerprints)
    ]


def generate_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by one word, so near-duplicate groups form chains."""
    words = generate_prose(1, 150).split()
    rng = random.Random(2)
    for n in range(count):
        words[rng.randrange(len(words))] = f"word{n}"
        yield n * 37 % count, " ".join(words)


@pytest.mark.parametrize(
    "method", [SimHashConfig(page_size=2), SimHashConfig(max_distance=5, segments=3)]
)
def test_groups_match_all_pairs_reference(spark, method):
    rows = [
        *generate_near_duplicate_chain(200),
        (300, "Two Words"),
        (301, "two\twords"),
        *edge_case_rows(),
    ]
    actual = collect_rows(find_near_duplicate_groups(corpus(spark, rows), method))
    expected = reference_components(rows, method.max_distance)
    assert 10 < len({row["component_id"] for row in expected}) < 150
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual], expected
    )


def test_report_formats_fingerprints_as_hex(spark, tiny_dir):
    expected = reference_components(
        [(row["doc_id"], row["text"]) for row in read_raw_rows(tiny_dir, "documents")]
    )
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_dir), expected_hex)


def test_keeps_one_row_per_group(spark):
    docs_df = corpus(
        spark,
        [
            (7, generate_prose(1, 50)),
            (3, generate_prose(1, 50)),
            (None, generate_prose(1, 50)),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        -5,
        3,
        900,
        903,
        904,
        905,
        906,
        906,
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).count() == 0


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 560)
    ]
    roots = dict(
        values(
            find_component_roots(spark.createDataFrame(edges, "high long, low long")),
            "node",
            "root",
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 560), 999], 500
    )
