"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a partition-based edit-distance join (Li, Deng, Wang and Feng, VLDB
2011). If a line is split into ``max_edits + 1`` segments, at least one is unchanged by the edits.
Segments are therefore indexed by line length and segment number. Each line probes the index with the
few substrings that could be a segment of a line no longer than itself, and candidate pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapehouse.llm.corpus import (
    DOC_KEY,
    wrap_rows,
    identity,
    materialize,
    text_bytes,
    text_or_empty,
    join_findings,
)
from tapehouse.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_levenshtein,
    bigram_parity_sketch,
    spelling_blocking_keys,
)
from tapehouse.llm.shards import map_shards, iter_shard_slices
from tapehouse.operators.rows import evaluate_once, lookup_join

_LINE_KEY = [*DOC_KEY, "line_no"]
_LINE_KEY_TYPES = {"doc": pa.int64(), "version": pa.int32(), "line_no": pa.int32()}
_LINES_SCHEMA = pa.schema(
    _LINE_KEY_TYPES
    | {"digest": pa.binary(), "length": pa.int32(), "keys": pa.list_(pa.int64())}
)
_MATCHES_SCHEMA = pa.schema(
    _LINE_KEY_TYPES
    | {"like_doc": pa.int64(), "like_line": pa.int32(), "edits": pa.int32()}
)
_MIN_LINE_WEIGHT = 1024


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or if both have at least ``min_chars`` characters and are within ``max_edits``.

    ``tile_chars`` and ``max_tiles`` only affect performance. Lines that share a segment are verified
    in tiles of about ``tile_chars``, two tiles per task. Groups larger than ``max_tiles``, such as
    variants of a template, are first split further by spelling-based blocking keys.
    """

    max_edits: int = 2
    min_chars: int = 20
    tile_chars: int = 1024 * 1024
    max_tiles: int = 16

    def substrings(self, length: int) -> list[tuple[int, int, int]]:
        """Return (start, end, index id) per probe substring. The first ``max_edits + 1`` are the line's own segments.

        Some segment i is always unchanged, with at most i edits before it and the rest after it,
        which bounds its shift relative to either end of the line.
        """
        n_segments, probes = self.max_edits + 1, []
        for other_len in range(
            length, max(length - n_segments, self.min_chars - 1), -1
        ):
            for i in range(n_segments):
                start = other_len * i // n_segments
                end = other_len * (i + 1) // n_segments
                edits_after = self.max_edits - i
                for shift in range(
                    max(-i, length - other_len - edits_after),
                    min(i, length - other_len + edits_after) + 1,
                ):
                    if start + shift >= 0 and end + shift <= length:
                        probes.append(
                            (
                                other_len < length or shift != 0,
                                start + shift,
                                end + shift,
                                other_len * n_segments + i,
                            )
                        )
        return [probe[1:] for probe in sorted(probes)]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _compute_line_signatures(
    match: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    substrings = lru_cache(maxsize=4096)(match.substrings)
    hash64 = xxhash.xxh3_64_intdigest
    for shard in (
        batch[shard_slice]
        for batch in batches
        for shard_slice in iter_shard_slices(batch["text"])
    ):
        rows = []
        for doc, version, text in zip(*shard.to_pydict().values()):
            for line_no, raw_line in enumerate(text.split(b"\n")):
                if raw_line.strip():
                    line = raw_line.decode(errors="replace")
                    keys = [
                        hash64(line[start:end].encode(), index_id) >> 1
                        for start, end, index_id in substrings(len(line))
                    ]
                    rows.append(
                        (
                            doc,
                            version,
                            line_no,
                            xxhash.xxh3_128_digest(raw_line),
                            len(line),
                            keys,
                        )
                    )
        yield _to_record_batch(rows, _LINES_SCHEMA)


def _find_first_occurrences(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each distinct line's first position, length and probe keys. Duplicates are combined before the shuffle."""
    texts = docs.select(*identity(), text_bytes().alias("text"))
    signatures = texts.mapInArrow(
        partial(_compute_line_signatures, match), from_arrow_schema(_LINES_SCHEMA)
    )
    return (
        signatures.groupBy("digest")
        .agg(F.min(F.struct(*_LINE_KEY, "length", "keys")).alias("first"))
        .select("first.*")
    )


def _find_candidates(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return lines that share a ``key`` with another line. ``indexed`` is false if the line only probes that key."""
    n_segments = match.max_edits + 1
    segments = lines.select(
        *_LINE_KEY, "length", F.explode(F.slice("keys", 1, n_segments)).alias("key")
    )
    # Lines that share an indexed key are all recovered by their own probes. A sole owner is read from the index instead.
    owner_aggs = [
        F.first(name).alias(f"owner_{name}") for name in (*_LINE_KEY, "length")
    ]
    index = materialize(
        segments.groupBy("key").agg(F.count("*").alias("owners"), *owner_aggs),
        "segment-index",
    )
    is_owner = " AND ".join(f"{name} = owner_{name}" for name in _LINE_KEY)
    hits = (
        lines.select(*_LINE_KEY, "length", F.posexplode("keys").alias("number", "key"))
        .join(index.hint("merge"), "key")
        .where(f"owners > 1 OR NOT ({is_owner})")
    )
    stack_expr = f"""stack(2, doc, version, line_no, length, number < {n_segments}, true,
                        owner_doc, owner_version, owner_line_no, owner_length, true, owners = 1)
               AS (doc, version, line_no, length, indexed, wanted)"""
    candidates = hits.selectExpr("key", stack_expr).where("wanted")
    return candidates.groupBy("key", *_LINE_KEY, "length").agg(
        F.max("indexed").alias("indexed")
    )


def _verify_cell(cell: list[dict], max_edits: int) -> Iterator[tuple]:
    """Yield the earliest preceding match for each line in a cell (a tile pair). Rows must be in corpus order."""
    sketches = np.array([bigram_parity_sketch(row["line"]) for row in cell], np.uint64)
    indexed, tiles = (
        np.array([row[name] for row in cell]) for name in ("indexed", "tile")
    )
    for i, row in enumerate(cell[1:], 1):
        sketch_mask = (
            np.bitwise_count(sketches[:i] ^ sketches[i])
            <= SKETCH_BITS_PER_EDIT * max_edits
        )
        pair_mask = (tiles[:i] + row["tile"] == row["low"] + row["high"]) & (
            indexed[:i] | row["indexed"]
        )
        for candidate in map(cell.__getitem__, np.flatnonzero(sketch_mask & pair_mask)):
            if (
                edits := banded_levenshtein(candidate["line"], row["line"], max_edits)
            ) <= max_edits:
                yield row["doc"], row["version"], row["line_no"], candidate[
                    "doc"
                ], candidate["line_no"], edits
                break


def _verify_candidates(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for shard_slice in iter_shard_slices(batch["line"])
        for row in batch[shard_slice].to_pylist()
    )
    matches = []
    for _, cell in groupby(rows, itemgetter("key", "low", "high")):
        matches += _verify_cell(
            [row | {"line": row["line"].decode(errors="replace")} for row in cell],
            max_edits,
        )
        if len(matches) >= 10_000:
            yield _to_record_batch(matches, _MATCHES_SCHEMA)
            matches = []
    yield _to_record_batch(matches, _MATCHES_SCHEMA)


def _count_tiles(candidates: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the number of ``tiles`` needed for each key shared by multiple lines."""
    weight = F.sum(F.greatest("length", F.lit(_MIN_LINE_WEIGHT)))
    sizes = candidates.groupBy("key").agg(
        F.count("*").alias("lines"), F.ceil(weight / match.tile_chars).alias("filled")
    )
    return sizes.where("lines > 1").selectExpr(
        "key", "int(least(lines, filled)) AS tiles"
    )


def _with_line_text(docs: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Look up the text of each referenced line and add it as the ``line`` column."""
    refs_by_doc = line_refs.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(line_refs.drop(*DOC_KEY).columns)).alias("wanted")
    )
    return (
        join_findings(
            docs.select(*identity(), F.split(text_or_empty(), "\n").alias("lines")),
            refs_by_doc,
            "inner",
        )
        .selectExpr(
            *DOC_KEY,
            "inline(transform(wanted, w -> named_struct('w', w, 'line', binary(lines[w.line_no]))))",
        )
        .select(*DOC_KEY, "w.*", "line")
    )


def _split_hot_keys(
    docs: DataFrame, candidates: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Re-key the lines of hot keys by spelling-based blocking keys. Any two matching lines still share a key."""

    def compute_blocking_keys(lines: pa.Array) -> pa.Array:
        keys = spelling_blocking_keys(
            [line.decode(errors="replace") for line in lines.to_pylist()],
            match.max_edits,
        )
        return pa.array(list(keys), pa.list_(pa.int64()))

    texts = _with_line_text(docs, candidates.select(*_LINE_KEY, "length").distinct())
    texts = materialize(
        texts.withColumn(
            "keys", map_shards(compute_blocking_keys, "array<long>", F.col("line"))
        ),
        "overfull-lines",
    )
    entries = texts.select(*_LINE_KEY, "length", F.explode("keys").alias("key"))
    shared_entries = lookup_join(
        entries, _count_tiles(entries, match).hint("merge"), ["key"]
    )
    return shared_entries.join(
        texts.select(*_LINE_KEY, "line").hint("merge"), _LINE_KEY
    ).withColumn("indexed", F.lit(True))


def _find_near_duplicates(
    docs: DataFrame, lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return the earliest match and its edit distance for each distinct line that matches an earlier one."""
    candidates = materialize(_find_candidates(lines, match), "line-candidates")
    multi_tile_keys = materialize(
        _count_tiles(candidates, match).where("tiles > 1"), "crowded-segments"
    )
    with_tiles = candidates.join(multi_tile_keys, "key", "left").fillna({"tiles": 1})
    is_hot_key = F.col("tiles") > match.max_tiles
    candidate_lines = _with_line_text(docs, with_tiles.where(~is_hot_key))
    if not multi_tile_keys.where(is_hot_key).isEmpty():
        candidate_lines = candidate_lines.unionByName(
            _split_hot_keys(docs, with_tiles.where(is_hot_key), match)
        )
    cells = (
        candidate_lines.withColumn("tile", F.pmod(F.hash(*_LINE_KEY), "tiles"))
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .drop("length", "tiles", "other")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", *_LINE_KEY)
    )
    matches = cells.mapInArrow(
        partial(_verify_candidates, match.max_edits), from_arrow_schema(_MATCHES_SCHEMA)
    )
    return matches.groupBy(*_LINE_KEY).agg(
        F.min(F.struct("line_no", "like_doc", "like_line", "edits")).alias("link")
    )


def _build_dedup_results(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_lines``, ``n_removed`` and ``near_repeats``."""
    lines = materialize(_find_first_occurrences(docs, match), "distinct-lines")
    near_duplicates = materialize(
        _find_near_duplicates(docs, lines, match), "near-lines"
    )
    doc_results = (
        lines.select(*_LINE_KEY)
        .unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list("line_no").alias("firsts"),
            F.sort_array(F.collect_list("link")).alias("near_repeats"),
        )
        .selectExpr(
            *DOC_KEY,
            "array_except(firsts, near_repeats.line_no) AS fresh",
            "near_repeats",
        )
    )
    # Block predicate pushdown past these columns, which would re-split the text once per line.
    rows = evaluate_once(
        join_findings(wrap_rows(docs), doc_results),
        lines=r"split(coalesce(string(row.text), ''), '\n')",
    )
    rows = evaluate_once(
        rows,
        blank=r"filter(sequence(0, size(lines) - 1), i -> lines[i] NOT RLIKE r'\S')",
    )
    return rows.selectExpr(
        "row",
        r"array_join(transform(sort_array(blank || coalesce(fresh, array())), i -> lines[i]), '\n') AS text",
        "bigint(size(lines) - size(blank)) AS n_lines",
        "bigint(size(lines) - size(blank) - size(coalesce(fresh, array()))) AS n_removed",
        "coalesce(near_repeats, array()) AS near_repeats",
    )


def deduplicate_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``near_repeats`` for each input row.

    A line is removed if it matches an earlier input line, in the same or a preceding document.
    ``near_repeats`` lists the removed lines that are not exact duplicates, numbered from 0, each
    with its earliest match. Lines are considered equal if their 128-bit digests are equal.

    Blank lines are always kept and are not counted. Null text is returned as an empty string.
    Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    return (
        _build_dedup_results(docs.select("doc_id", "text"), match)
        .select("row.doc_id", "*")
        .drop("row")
    )


def remove_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Rewrite ``text`` as in ``deduplicate_lines``, dropping rows whose lines are all removed. Null text stays null."""
    rows = _build_dedup_results(docs, match).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
