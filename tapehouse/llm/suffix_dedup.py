"""Remove substrings that occur earlier in the corpus, using a distributed sparse suffix array.

A window is a substring of ``window`` bytes within one text. Its anchor is its minimizer, the position
whose bytes have the lowest hash. Equal windows therefore have their anchors at the same offset, and
the suffixes starting there share a prefix of ``lead`` bytes. It is enough to sort only the anchored
suffixes, about one in forty, each stored with the bytes of the windows it anchors. There are no
false negatives, and texts are compared byte for byte, never by hash.

1. Select splitters from a sample of the suffixes.
2. Use the splitters to range-partition the suffixes by prefix into buckets of bounded size. Ties are
   broken by position, so even a prefix shared by a third of the corpus spreads across many buckets.
3. Sort each bucket with multikey quicksort and compare the windows of suffixes with the same prefix.
4. Only a bucket's first and last prefix can also occur in another bucket. Compare their unresolved
   windows across bucket boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.corpus import (
    DOC_KEY,
    identity,
    materialize,
    text_bytes,
    join_findings,
)
from tapehouse.llm.multikey_sort import KEY_BYTES, sliding_sort_keys, multikey_ranks
from tapehouse.llm.shards import (
    PackedTexts,
    expand_ranges,
    to_list_array,
    map_shards,
    run_start_mask,
    iter_shard_slices,
    to_struct_array,
)
from tapehouse.operators.ordered import with_row_number
from tapehouse.operators.rows import union_by_name

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SCAN_WINDOWS = 2**16
_WINDOWS_PER_BATCH = 2**18
_SAMPLES_PER_BUCKET = 32
_TIE_BREAK_BYTES = 4096
_MAX_TASKS = 2**17
_BLOCKS_SCHEMA = "bucket int, lane int, block binary"
_FINDINGS_SCHEMA = "doc long, version int, start int, end int, window binary"


@dataclass(frozen=True)
class SuffixSearchConfig:
    """Suffix search settings. ``window`` determines the result; the rest only tune the sort.

    A bucket holds about ``bucket_suffixes`` suffixes. ``max_buckets`` caps the splitters that are
    collected and broadcast, at 32 bytes each; past that limit, buckets grow. Each shuffle partitions a
    task's suffixes into at most ``fan_out`` ranges, which later shuffles refine. Prefixes are processed
    in as many passes as there are shuffle levels, so extra levels do not increase peak disk usage.
    """

    window: int = 100
    bucket_suffixes: int = 2**17
    max_buckets: int = 2**21
    fan_out: int = 2**8

    def __post_init__(self) -> None:
        if not KEY_BYTES <= self.window <= 1000:
            raise ValueError(f"a window must have {KEY_BYTES} to 1000 bytes")

    @property
    def lead(self) -> int:
        return KEY_BYTES * max(1, self.window // 32)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.lead

    @property
    def record(self) -> np.dtype:
        """Dtype of a suffix record, which anchors the windows starting ``far`` to ``near`` bytes before ``position``.

        ``context`` holds those windows' bytes, zero-padded on both sides, with the anchor at index ``reach``.
        """
        context_fields = [
            ("context", np.uint8, self.reach + self.window),
            ("near", np.int16),
            ("far", np.int16),
        ]
        return np.dtype(
            [
                *context_fields,
                ("position", np.int32),
                ("version", np.int32),
                ("doc", np.int64),
            ]
        )


def _find_minimizers(data: np.ndarray, max_offset: int) -> np.ndarray:
    """For each start, return the leftmost position with the lowest hash up to ``max_offset`` bytes ahead."""
    min_hashes = sliding_sort_keys(data).astype(np.uint64) * _GOLDEN_RATIO >> 32 << 32
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    while width <= max_offset:
        step = min(width, max_offset + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes.astype(np.uint32)


def _drop_duplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    first_indices = np.unique(
        np.column_stack([batch[name].to_numpy() for name in DOC_KEY]),
        axis=0,
        return_index=True,
    )[1]
    return batch.take(first_indices) if len(first_indices) < len(batch) else batch


def _iter_suffixes(
    search: SuffixSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the texts' anchored suffixes in chunks of bounded size. Every window belongs to exactly one suffix."""
    window, max_offset = search.window, search.reach
    mask_template = np.repeat(
        np.uint8([0, 255, 0]), [max_offset, max_offset + window, max_offset]
    )
    masks = sliding_window_view(mask_template, max_offset + window)
    for shard in (
        batch[shard_slice]
        for batch in map(_drop_duplicate_rows, batches)
        for shard_slice in iter_shard_slices(batch["text"])
    ):
        texts = PackedTexts.of(shard["text"])
        contexts = sliding_window_view(
            np.pad(texts.data, (max_offset, window)), max_offset + window
        )
        n_windows = len(texts.data) - window + 1
        for chunk_start in range(0, n_windows, _SCAN_WINDOWS):
            chunk_size = min(_SCAN_WINDOWS, n_windows - chunk_start)
            minimizers = _find_minimizers(
                texts.data[
                    chunk_start : chunk_start + chunk_size + max_offset + KEY_BYTES - 1
                ],
                max_offset,
            )
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            anchors = minimizers[run_starts].astype(np.int64) + chunk_start
            doc_indices = np.searchsorted(texts.bounds, anchors, side="right") - 1
            far = anchors - np.maximum(
                run_starts + chunk_start, texts.bounds[doc_indices]
            )
            near = anchors - np.minimum(
                np.append(run_starts[1:], chunk_size) - 1 + chunk_start,
                texts.bounds[doc_indices + 1] - window,
            )
            anchors, doc_indices, near, far = (
                column[near <= far] for column in (anchors, doc_indices, near, far)
            )
            suffixes = np.empty(len(anchors), search.record)
            suffixes["context"] = (
                contexts[anchors] & masks[far] & masks[max_offset + near]
            )
            suffixes["near"], suffixes["far"], suffixes["position"] = (
                near,
                far,
                anchors - texts.bounds[doc_indices],
            )
            for name in DOC_KEY:
                suffixes[name] = shard[name].to_numpy()[doc_indices]
            yield suffixes


def _hash_positions(suffixes: np.ndarray, granularity: int) -> np.ndarray:
    """Hash each suffix's location, rounded down to ``granularity`` bytes. Different granularities hash independently."""
    hashes = (suffixes["doc"] + suffixes["version"] + granularity).astype(
        np.uint64
    ) * _GOLDEN_RATIO
    hashes = (
        (hashes ^ hashes >> 32)
        + (suffixes["position"] // granularity).astype(np.uint64)
    ) * _GOLDEN_RATIO
    return (hashes ^ hashes >> 32) * _GOLDEN_RATIO


def _get_prefixes(search: SuffixSearchConfig, suffixes: np.ndarray) -> np.ndarray:
    return suffixes["context"][:, search.reach : search.reach + search.lead]


def _sort_keys(search: SuffixSearchConfig, suffixes: np.ndarray) -> np.ndarray:
    """Build sort keys from the prefix and a tie-breaker that keeps nearby suffixes of a periodic text together."""
    tie_breakers = (
        _hash_positions(suffixes, _TIE_BREAK_BYTES)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return (
        np.hstack([_get_prefixes(search, suffixes), tie_breakers])
        .view(f"S{search.lead + 8}")
        .ravel()
    )


def _sample_splitters(texts: DataFrame, search: SuffixSearchConfig) -> np.ndarray:
    """Return evenly spaced keys from a sorted sample of all suffixes. The sample is sorted on the cluster."""
    sample_interval = max(1, search.bucket_suffixes // _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_chunks = (
            chunk[_hash_positions(chunk, 1) <= (2**64 - 1) // sample_interval]
            for chunk in _iter_suffixes(search, batches)
        )
        for suffixes in _rebatch(sampled_chunks, search.bucket_suffixes):
            yield pa.record_batch(
                {"key": pa.array(_sort_keys(search, suffixes).tolist(), pa.binary())}
            )

    sample = materialize(texts.mapInArrow(sample_keys, "key binary"), "suffix-sample")
    step = max(
        search.bucket_suffixes // sample_interval,
        math.ceil(sample.count() / search.max_buckets),
    )
    splitters = with_row_number(sample, ["key"], "place").filter(
        F.col("place") % step == step - 1
    )
    return np.sort(
        np.array(
            splitters.select("key").toArrow()["key"].to_pylist(), f"S{search.lead + 8}"
        )
    )


def _rebatch(chunks: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= min_rows:
            batch = np.concatenate(buffer)
            buffer = []
            n_rows = 0
            yield batch
    if n_rows:
        yield np.concatenate(buffer)


def _decompress_blocks(
    search: SuffixSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        for block in batch["block"]:
            yield np.frombuffer(codec.decompress(block.as_buffer()), search.record)


def _range_partition_suffixes(
    search: SuffixSearchConfig, read, splitters: Broadcast, stride: int, batches
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes into ranges of ``stride`` buckets. Blocks are compressed because contexts overlap heavily.

    A range has one salt value (``lane``) per bucket, so that many tasks can refine it in parallel.
    The salt comes from the partition id, so it is stable across task retries.
    """
    codec = zstandard.ZstdCompressor(level=1)
    range_bounds = splitters.value[stride - 1 :: stride].copy()
    salt = TaskContext.get().partitionId() % stride
    for suffixes in _rebatch(read(search, batches), search.bucket_suffixes):
        range_ids = np.searchsorted(range_bounds, _sort_keys(search, suffixes)).astype(
            np.int32
        )
        order = np.argsort(range_ids, kind="stable")
        range_starts = np.flatnonzero(run_start_mask(range_ids[order]))
        blocks = [
            codec.compress(suffixes.take(indices).view(np.uint8))
            for indices in np.split(order, range_starts[1:])
        ]
        salts = np.full(len(blocks), salt, np.int32)
        yield pa.record_batch(
            {
                "bucket": range_ids[order[range_starts]],
                "lane": salts,
                "block": pa.array(blocks, pa.binary()),
            }
        )


def _iter_suffixes_for_pass(
    share: int, shares: int, search: SuffixSearchConfig, batches
) -> Iterator[np.ndarray]:
    for suffixes in _iter_suffixes(search, batches):
        yield (
            suffixes[_get_prefixes(search, suffixes).sum(axis=1) % shares == share]
            if shares > 1
            else suffixes
        )


def _build_buckets(texts: DataFrame, search: SuffixSearchConfig) -> Iterator[DataFrame]:
    """Yield the suffix blocks for each pass, partitioned by ``bucket``. Each pass covers a subset of the prefixes."""
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_splitters(texts, search)
    )
    n_buckets = len(splitters.value) + 1
    n_levels = max(1, math.ceil(math.log(n_buckets, search.fan_out)))
    fan_out = math.ceil(n_buckets ** (1 / n_levels))
    for pass_index in range(n_levels):
        df = texts
        read = partial(_iter_suffixes_for_pass, pass_index, n_levels)
        for stride in (fan_out**level for level in reversed(range(n_levels))):
            blocks = df.mapInArrow(
                partial(_range_partition_suffixes, search, read, splitters, stride),
                _BLOCKS_SCHEMA,
            )
            partition_id = (
                F.col("bucket") * stride + F.col("lane")
                if stride > 1
                else F.col("bucket")
            )
            df = blocks.repartitionById(min(n_buckets, _MAX_TASKS), partition_id)
            read = _decompress_blocks
        yield df


def _first_index_by_rank(ranks: np.ndarray) -> np.ndarray:
    """For each entry, return the index of the first entry with the same rank."""
    first_indices = np.full(len(ranks), len(ranks))
    np.minimum.at(first_indices, ranks, np.arange(len(ranks)))
    return first_indices[ranks]


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document, returning each result's first span index and its end offset."""
    doc_offsets = doc_indices.astype(np.int64) << 32
    order = np.argsort(doc_offsets + starts, kind="stable")
    max_ends = np.maximum.accumulate((doc_offsets + ends)[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (doc_offsets + starts)[order[1:]] > max_ends[:-1]
    return order[is_new_span], (max_ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF).astype(
        np.int32
    )


class _Bucket:
    """A bucket's candidate suffixes in corpus order: those whose prefix repeats or may occur in another bucket."""

    def __init__(self, search: SuffixSearchConfig, suffixes: np.ndarray):
        self.search = search
        self.buffer = suffixes.view(np.uint8)
        row_offsets = np.arange(len(suffixes)) * suffixes.itemsize
        prefix_ranks = multikey_ranks(
            self.buffer, row_offsets + search.reach, search.lead
        )
        at_boundary = (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())
        candidates = np.flatnonzero(
            at_boundary | (np.bincount(prefix_ranks)[prefix_ranks] > 1)
        )
        candidates = candidates[
            np.lexsort(
                [suffixes[name][candidates] for name in ("position", "version", "doc")]
            )
        ]
        self.rows = row_offsets[candidates]
        self.leads = prefix_ranks[candidates]
        self.at_boundary = at_boundary[candidates]
        self.doc, self.version, self.position, self.near, self.far = (
            suffixes[name][candidates]
            for name in ("doc", "version", "position", "near", "far")
        )
        self.owner = np.cumsum(run_start_mask(self.doc, self.version))
        # Duplicate input rows produce the same suffix twice. Both get the same dense rank, so neither counts as earlier.
        self.place = np.cumsum(run_start_mask(self.owner, self.position))

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield spans that duplicate earlier text, plus boundary windows with no earlier match in this bucket.

        Within a long repeat, entire contexts are equal, so all their windows are resolved at once.
        """
        context_key_bytes = self.search.record.fields["position"][1]
        first_indices = _first_index_by_rank(
            multikey_ranks(self.buffer, self.rows, context_key_bytes, self.leads)
        )
        duplicates = np.flatnonzero(self.place > self.place[first_indices])
        yield self._spans(duplicates, self.far[duplicates], self.near[duplicates])
        remaining = np.flatnonzero(first_indices == np.arange(len(first_indices)))
        remaining = remaining[
            self.at_boundary[remaining]
            | (np.bincount(self.leads[remaining])[self.leads[remaining]] > 1)
        ]
        step = max(1, _WINDOWS_PER_BATCH // len(remaining))
        for min_offset in range(0, self.search.reach + 1, step):
            starts, stops = (
                np.clip(bound.astype(np.int64), min_offset, min_offset + step)
                for bound in (self.near, self.far + 1)
            )
            range_indices, anchor_offsets = expand_ranges(
                starts[remaining], stops[remaining]
            )
            yield from self._compare_windows(remaining[range_indices], anchor_offsets)

    def _compare_windows(
        self, suffix_indices: np.ndarray, anchor_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        window = self.search.window
        max_offset = self.search.reach
        buffer_starts = self.rows[suffix_indices] + max_offset - anchor_offsets
        first_indices = _first_index_by_rank(
            multikey_ranks(
                self.buffer,
                buffer_starts,
                window,
                self.leads[suffix_indices] * window + anchor_offsets,
            )
        )
        is_duplicate = (
            self.place[suffix_indices] > self.place[suffix_indices[first_indices]]
        )
        yield self._spans(
            suffix_indices[is_duplicate],
            anchor_offsets[is_duplicate],
            anchor_offsets[is_duplicate],
        )
        is_unresolved = self.at_boundary[suffix_indices] & (
            first_indices == np.arange(len(first_indices))
        )
        window_data = sliding_window_view(self.buffer, window)[
            buffer_starts[is_unresolved]
        ]
        windows = pa.Array.from_buffers(
            pa.binary(window),
            len(window_data),
            [None, pa.py_buffer(window_data.tobytes())],
        )
        text_starts = (self.position[suffix_indices] - anchor_offsets)[is_unresolved]
        yield self._rows(
            suffix_indices[is_unresolved],
            text_starts,
            text_starts + window,
            windows.cast(pa.binary()),
        )

    def _spans(
        self, suffix_indices: np.ndarray, far: np.ndarray, near: np.ndarray
    ) -> pa.RecordBatch:
        starts = self.position[suffix_indices] - far
        first_indices, ends = _merge_spans(
            self.owner[suffix_indices],
            starts,
            self.position[suffix_indices] - near + self.search.window,
        )
        return self._rows(
            suffix_indices[first_indices],
            starts[first_indices],
            ends,
            pa.nulls(len(first_indices), pa.binary()),
        )

    def _rows(
        self,
        suffix_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        windows: pa.Array,
    ) -> pa.RecordBatch:
        columns = [
            self.doc[suffix_indices],
            self.version[suffix_indices],
            starts.astype(np.int32),
            ends.astype(np.int32),
            windows,
        ]
        return pa.record_batch(columns, [*DOC_KEY, "start", "end", "window"])


def _find_repeated_spans(texts: DataFrame, search: SuffixSearchConfig) -> DataFrame:
    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(
            b"".join(_decompress_blocks(search, blocks.to_batches())), search.record
        )
        return pa.Table.from_batches(_Bucket(search, suffixes).findings())

    findings = union_by_name(
        materialize(
            blocks.groupBy("bucket").applyInArrow(
                find_bucket_duplicates, _FINDINGS_SCHEMA
            ),
            "suffix-findings",
        )
        for blocks in _build_buckets(texts, search)
    )
    # Each bucket emits a given window only once, so a window partition has at most one row per bucket.
    occurrence_rank = F.rank().over(
        Window.partitionBy("window").orderBy(*DOC_KEY, "start")
    )
    cross_bucket_spans = (
        findings.filter("window IS NOT NULL")
        .withColumn("order", occurrence_rank)
        .filter("order > 1")
        .drop("order")
    )
    spans = findings.filter("window IS NULL").unionByName(cross_bucket_spans)
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    doc_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    first_indices, ends = _merge_spans(doc_indices, starts, ends)
    merged_spans = to_list_array(
        to_struct_array({"start": starts[first_indices], "end": ends}),
        doc_indices[first_indices],
        len(texts),
    )
    deduplicated_texts = []
    for text, doc_spans in zip(texts.to_pylist(), merged_spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in doc_spans for bound in span.values()),
            len(text),
        ]
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return to_struct_array(
        {"spans": merged_spans, "kept": pa.array(deduplicated_texts, pa.binary())}
    )


def remove_repeated_spans(
    docs: DataFrame, search: SuffixSearchConfig = SuffixSearchConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a window that also occurs earlier in the original input, in the
    same document or a preceding one. Spans are maximal and end-exclusive. A span can split a multi-byte
    character, so ``kept`` is binary. Nothing is removed from null texts or texts shorter than a window.
    Duplicate input rows count as one document and are not deduplicated against each other.
    """
    keyed_docs = docs.select(*identity(), "doc_id", text_bytes().alias("text"))
    docs_with_spans = join_findings(
        keyed_docs, _find_repeated_spans(keyed_docs.drop("doc_id"), search)
    )
    deduplicated_col = map_shards(
        _remove_spans,
        "spans array<struct<start: int, end: int>>, kept binary",
        F.col("text"),
        F.col("spans"),
    )
    result = docs_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        deduplicated_col.alias("cut"),
    )
    return result.select("doc_id", "n_bytes", "cut.*")
