"""Find benchmark text in a training corpus with suffix arrays.

A word-level suffix array is built for each shard of whole documents, then binary-searched for every
suffix of every benchmark item. Only the benchmark is sent to executors, in blocks of bounded size;
the corpus is searched without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A window is ``window`` consecutive words of an item, or all its words if it has fewer.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import (
    DOC_KEY,
    identity,
    materialize,
    text_bytes,
    join_findings,
)
from tapehouse.llm.shards import (
    SHARD_BYTES,
    PackedTexts,
    byte_lookup_table,
    expand_ranges,
    to_list_array,
    map_shards,
    run_start_mask,
    to_struct_array,
)
from tapehouse.operators.rows import union_by_name

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 8 * 1024 * 1024

_WORD_BYTES = byte_lookup_table((string.ascii_lowercase + string.digits).encode()) | (
    np.arange(256) >= 0x80
)
_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
# In a shard, _STOP marks a document end or an out-of-vocabulary word. _ITEM_END terminates items and never matches.
_STOP, _ITEM_END = 0, -1


@dataclass(frozen=True)
class _TokenSequences:
    """Texts encoded as token ids, each followed by a sentinel. Text ``i`` starts at ``bounds[i]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, token_ids: np.ndarray, word_bounds: np.ndarray, sentinel: int
    ) -> _TokenSequences:
        return cls(
            np.insert(token_ids, word_bounds[1:], sentinel),
            word_bounds + np.arange(len(word_bounds)),
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return text_indices, positions - self.bounds[text_indices]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items. ``suffixes`` is sorted to give successive searches memory locality."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _TokenSequences
    suffixes: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        words, bounds = (
            PackedTexts.of(items["text"].combine_chunks()).lowered().words(_WORD_BYTES)
        )
        encoded = words.dictionary_encode()
        sequences = _TokenSequences.of(
            encoded.indices.to_numpy() + 1, bounds, _ITEM_END
        )
        suffixes = build_suffix_array(
            np.append(np.maximum(sequences.tokens, _STOP), _STOP)
        )
        return cls(
            items["item_id"].combine_chunks(), encoded.dictionary, sequences, suffixes
        )

    def encode(self, texts: pa.Array) -> _TokenSequences:
        words, bounds = PackedTexts.of(texts).lowered().words(_WORD_BYTES)
        return _TokenSequences.of(
            pc.index_in(words, self.vocabulary).fill_null(_STOP - 1).to_numpy() + 1,
            bounds,
            _STOP,
        )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of the positive tokens sorted by suffix, using prefix doubling.

    Zeros are sentinels that end comparisons: each ranks below all positive tokens and above earlier
    zeros. The last token must be zero.
    """
    size = len(tokens)
    packed_keys = np.sort(tokens.astype(np.int64) * size + np.arange(size))
    keys, order = np.divmod(packed_keys, size)
    is_group_start = run_start_mask(keys) | (keys == _STOP)
    unresolved = np.arange(size)
    rank = np.empty(size, np.int64)
    depth = 1
    while len(unresolved):
        rank[order[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = order[unresolved]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + depth]
        key_order = np.argsort(keys)
        order[unresolved], is_group_start, depth = (
            tied_suffixes[key_order],
            run_start_mask(keys[key_order]),
            2 * depth,
        )
    return order[np.count_nonzero(tokens == _STOP) :]


def _lower_bounds(
    tokens: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
):
    """Binary-search each suffix array range for the first entry whose token is at least that range's target."""
    low, high = low.copy(), high.copy()
    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        is_below = tokens[order[middle]] < targets[pending]
        low[pending[is_below]], high[pending[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        pending = pending[low[pending] < high[pending]]
    return low


def _find_maximal_matches(
    shard: np.ndarray, block: _BenchmarkBlock, window: int
) -> np.ndarray:
    """Return maximal matches of at least one window as three rows: shard position, item position and length.

    All item suffixes are searched together, one word at a time. An entry that leaves a suffix's range after
    ``depth`` words has a common prefix of exactly that length. Each distinct first word is looked up only once.
    """
    order = build_suffix_array(shard)
    items = block.items
    suffixes = block.suffixes
    min_lengths = np.repeat(np.minimum(items.sizes(), window), np.diff(items.bounds))[
        suffixes
    ]
    bucket_starts = np.searchsorted(shard[order], np.arange(len(block.vocabulary) + 2))
    low = bucket_starts[items.tokens[suffixes]]
    high = bucket_starts[items.tokens[suffixes] + 1]
    match_batches = [np.empty((3, 0), np.int64)]
    depth = 1
    while len(suffixes):
        targets = items.tokens[suffixes + depth]
        next_low = _lower_bounds(shard[depth:], order, low, high, targets)
        next_high = _lower_bounds(shard[depth:], order, next_low, high, targets + 1)
        eligible = np.flatnonzero(min_lengths <= depth)
        for starts, stops in ((low, next_low), (next_high, high)):
            range_indices, entries = expand_ranges(starts[eligible], stops[eligible])
            shard_positions = order[entries]
            item_positions = suffixes[eligible[range_indices]]
            extends_left = (
                shard[shard_positions - 1] == items.tokens[item_positions - 1]
            )
            match_batches.append(
                np.array(
                    [
                        shard_positions,
                        item_positions,
                        np.full(len(range_indices), depth),
                    ]
                )[:, ~extends_left]
            )
        active = next_low < next_high
        suffixes = suffixes[active]
        min_lengths = min_lengths[active]
        low = next_low[active]
        high = next_high[active]
        depth = depth + 1
    matches = np.concatenate(match_batches, axis=1)
    return matches[:, np.argsort(matches[0])]


def _search_shard(block: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    shard = block.encode(texts)
    shard_positions, item_positions, lengths = _find_maximal_matches(
        shard.tokens, block, window
    )
    (doc_indices, starts), (item_indices, item_starts) = shard.locate(
        shard_positions
    ), block.items.locate(item_positions)
    matches = {
        "start": starts,
        "length": lengths,
        "item_id": block.item_ids.take(item_indices),
        "item_start": item_starts,
    }
    return to_struct_array(
        {
            "n_words": shard.sizes(),
            "matches": to_list_array(to_struct_array(matches), doc_indices, len(texts)),
        }
    )


def _build_search_columns(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block of about ``block_bytes``, holding each text's word count and matches."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(1)))
        ).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    # Each shard is searched for a whole block, so making shards at least block-sized bounds the cost per corpus byte.
    shard_bytes = max(SHARD_BYTES, total_bytes // n_blocks)
    schema = f"n_words long, matches {_MATCHES_SCHEMA}"
    for block_index in range(n_blocks):
        block = _BenchmarkBlock.of(
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
            ).toArrow()
        )
        yield map_shards(
            partial(_search_shard, block, window),
            schema,
            text_bytes(),
            shard_bytes=shard_bytes,
        )


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    return F.aggregate(
        matches,
        F.expr("named_struct('words', 0L, 'end', 0L)"),
        merge_interval,
        lambda acc: acc["words"],
    )


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passthrough_col: Column,
    window: int,
    block_bytes: int,
) -> DataFrame:
    search_cols = _build_search_columns(benchmark, window, block_bytes)
    prior_match_dfs = []
    search_col = next(search_cols)
    for next_search_col in search_cols:
        matches_df = docs.select(
            *identity(), F.explode(search_col["matches"]).alias("match")
        )
        prior_match_dfs.append(materialize(matches_df, "benchmark-matches"))
        search_col = next_search_col
    df = docs.select(*identity(), passthrough_col, search_col.alias("found"))
    matches = F.col("found.matches")
    if prior_match_dfs:
        df = join_findings(
            df,
            union_by_name(prior_match_dfs)
            .groupBy(*DOC_KEY)
            .agg(F.collect_set("match").alias("earlier")),
        )
        matches = F.concat(matches, F.coalesce("earlier", F.array()))
    n_hit = F.col("n_hit")
    return (
        df.withColumns(
            {"n_words": F.col("found.n_words"), "matches": F.sort_array(matches)}
        )
        .withColumn("n_hit", _count_covered_words(F.col("matches")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= CONTAMINATED_PERCENT * F.col("n_words")),
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated`` and ``matches`` for each input row.

    ``matches`` lists every maximal exact match that spans at least one window, with its length and its
    starting word offsets in the document and the item. ``n_hit`` counts the words covered by matches.
    A document is contaminated if ``n_hit`` is nonzero and at least 5% of its word count.

    Null texts in either table are treated as empty. Benchmark items are deduplicated, and items with a
    null id are still matched. Null or duplicate document ids are passed through.
    """
    scored_df = _with_contamination(
        docs, benchmark, F.col("doc_id"), window, block_bytes
    )
    return scored_df.select("doc_id", "n_words", "n_hit", "contaminated", "matches")


def find_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's longest match across all shards and its location, from ``detect_contamination`` output.

    Ties are broken by earliest position in the corpus.
    """
    match = F.struct("length", "doc_id", "start", "item_start")
    longest_match = F.min_by(
        match, F.struct(-F.col("length"), F.isnull("doc_id"), match)
    )
    matches_df = contamination_df.select("doc_id", F.inline("matches"))
    return (
        matches_df.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows flagged by ``detect_contamination``, leaving the rest unchanged. An empty benchmark drops nothing."""
    scored_df = _with_contamination(
        docs, benchmark, F.struct("*").alias("row"), window, block_bytes
    )
    return scored_df.filter(~F.col("contaminated")).select("row.*")
