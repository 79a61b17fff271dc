"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012). If two
fingerprints differ in at most d bits, one of their m segments differs in at most d // m bits. Each
segment's small Hamming ball is therefore looked up in that segment's table, and the candidates are
verified on all 64 bits. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.components import find_component_roots, local_component_edges
from tapehouse.llm.corpus import (
    DOC_KEY,
    wrap_rows,
    identity,
    materialize,
    text_bytes,
    join_findings,
)
from tapehouse.llm.shards import map_shards
from tapehouse.operators.rows import lookup_join

_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``shingle_words`` and ``max_distance`` determine the result; the rest only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    page_size: int = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words yields 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _expand_hamming_ball(
    fingerprints: DataFrame, n_segments: int, radius: int
) -> DataFrame:
    """Explode each fingerprint into a ``segment`` and ``key`` for every value within ``radius`` bits of a segment.

    Each pair only needs to be found in one direction, so keys greater than the segment's own value are dropped.
    """

    def to_mask_literal(bits) -> str:
        return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"

    struct_exprs = []
    for segment in range(n_segments):
        bits = range(64 * segment // n_segments, 64 * (segment + 1) // n_segments)
        for flips in (
            flips
            for distance in range(radius + 1)
            for flips in combinations(bits, distance)
        ):
            struct_exprs.append(
                f"named_struct('segment', {segment}, 'bits', {to_mask_literal(bits)}, 'flips', {to_mask_literal(flips)})"
            )
    return (
        fingerprints.selectExpr(
            "fingerprint", f"inline(array({', '.join(struct_exprs)}))"
        )
        .selectExpr(
            "fingerprint",
            "segment",
            "(fingerprint & bits) ^ flips AS key",
            "fingerprint & bits AS own",
        )
        .filter("key <= own")
        .drop("own")
    )


def _probe_segment_tables(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Join each probe ``fingerprint`` to the pages of candidate ``members`` stored under its segment key.

    Skewed keys are salted: their members are split into pages of about ``page_size``, and their probes across as
    many salt values (``lane``). Every page is replicated for each salt, which spreads the key across tasks.
    """
    join_keys = ["segment", "key"]
    index_entries = _expand_hamming_ball(fingerprints, config.segments, radius=0)
    page_counts = index_entries.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / config.page_size).cast("int").alias("shares")
    )
    skewed_keys = materialize(page_counts.filter("shares > 1"), "crowded-keys")

    def add_salt(df: DataFrame, salt_column: str) -> DataFrame:
        with_page_counts = df.join(skewed_keys, join_keys, "left").fillna({"shares": 1})
        return with_page_counts.withColumn(
            salt_column, F.pmod(F.hash("fingerprint"), "shares")
        )

    pages = (
        add_salt(index_entries, "page")
        .groupBy(*join_keys, "shares", "page")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    replicated_pages = pages.selectExpr(
        *join_keys, "members", "explode(sequence(0, shares - 1)) AS lane"
    )
    probes = add_salt(
        _expand_hamming_ball(
            fingerprints, config.segments, config.max_distance // config.segments
        ),
        "lane",
    )
    # Force a sort-merge join: Spark's size estimates ignore the probe fan-out, so it might broadcast the probes.
    return probes.join(replicated_pages.hint("merge"), [*join_keys, "lane"]).select(
        "fingerprint", "members"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by Hamming distance and emit only enough edges to preserve their connected components."""
    for batch in batches:
        candidates = batch["members"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            list(local_component_edges(probes[is_match], candidates[is_match])),
            ["high", "low"],
        )


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each input row's document key, ``doc_id``, ``fingerprint`` and its group's ``root`` fingerprint."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, config.shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint_col = map_shards(compute_fingerprints, "long", text_bytes()).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize(
        docs.select(*identity(), "doc_id", fingerprint_col), "fingerprints"
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = _probe_segment_tables(distinct_fingerprints, config).mapInArrow(
        partial(_verify_candidates, config.max_distance), "high long, low long"
    )
    roots = find_component_roots(edges)
    docs_with_roots = doc_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return docs_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Exact duplicates share a fingerprint, which is searched only once. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are grouped too, but cannot
    supply the group's id, so a group containing only such rows has a null ``component_id``.
    """
    grouped_docs = _assign_groups(docs, config)
    component_ids = grouped_docs.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(grouped_docs, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the earliest document per ``find_near_duplicate_groups`` group, unchanged and without duplicate rows."""
    earliest_keys = (
        _assign_groups(docs, config)
        .groupBy("root")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )
    return join_findings(
        wrap_rows(docs).dropDuplicates(DOC_KEY), earliest_keys, "left_semi"
    ).select("row.*")
