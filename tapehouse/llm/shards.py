"""Task-local text helpers that split Arrow batches into size-bounded shards and expose bytes and words as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_BYTES = 2 * 1024 * 1024


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning the range index and the value of every element."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_struct_array(columns: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    return pa.record_batch(dict(columns)).to_struct_array()


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent index. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists)).astype(
            np.int32
        ),
        values,
    )


@dataclass(frozen=True)
class PackedTexts:
    """Texts stored in one contiguous buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PackedTexts:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lowered(self) -> PackedTexts:
        """Return a copy with ASCII letters lowercased."""
        return PackedTexts(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def words(self, word_byte_table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split each text into maximal runs of word bytes, returning all words and each text's offsets into them."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(word_byte_table.tobytes()), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(inclusive_ends - starts + 1)),
            pa.py_buffer(self.data[in_word]),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ), np.searchsorted(starts, self.bounds)


def iter_shard_slices(
    texts: pa.Array, shard_bytes: int = SHARD_BYTES
) -> Iterator[slice]:
    """Split a batch into shards of whole texts. A shard exceeds ``shard_bytes`` by at most the size of its last text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // shard_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_shards(
    func: Callable[..., pa.Array],
    return_type: str,
    texts: Column,
    *extra_columns: Column,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each shard of ``texts`` and ``extra_columns``. ``texts`` must have no nulls."""

    def apply_per_shard(*columns: pa.Array) -> pa.Array:
        shard_slices = iter_shard_slices(columns[0], shard_bytes)
        return pa.concat_arrays(
            [
                func(*(column[shard_slice] for column in columns))
                for shard_slice in shard_slices
            ]
        )

    # The UDF is deterministic. It is marked nondeterministic only to stop Catalyst from re-evaluating it for a filter.
    return F.arrow_udf(apply_per_shard, return_type).asNondeterministic()(
        texts, *extra_columns
    )
