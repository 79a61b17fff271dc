"""Count tokens per document without encoding the documents.

A tokenizer splits text into pre-tokens, then splits each pre-token independently into subword pieces.
The piece count of each distinct pre-token is therefore computed once for the corpus, and a document's
token count is the sum of its pre-token frequencies multiplied by those piece counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize, text_bytes
from tapehouse.llm.shards import (
    to_list_array,
    map_shards,
    iter_shard_slices,
    to_struct_array,
)
from tapehouse.llm.tokenization import Tokenization, load

COMMON_PRE_TOKENS = 250_000
_COMMON_MAX_BYTES = 64

_SplitFn = Callable[[str], list[str]]


def _pre_tokenize(split: _SplitFn, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        (split(text.decode(errors="replace")) for text in texts.to_pylist()),
        pa.list_(pa.string()),
    )


def _count_pre_tokens(
    split: _SplitFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in iter_shard_slices(batch["text"]):
            counts = _pre_tokenize(
                split, batch["text"][shard_slice]
            ).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])


def _count_pieces(pieces: Callable[[str], int], pre_tokens: pa.Array) -> pa.Array:
    return pa.array(map(pieces, pre_tokens.to_pylist()), pa.int64())


def _join_common(split: _SplitFn, common: pa.Table, texts: pa.Array) -> pa.Array:
    """For each text, return the token count for pre-tokens in ``common`` and the frequencies of unmatched pre-tokens."""
    pre_tokens = _pre_tokenize(split, texts)
    n_tokens = np.zeros(len(texts), np.int64)
    encoded = pre_tokens.values.dictionary_encode()
    keys = (
        pre_tokens.value_parent_indices().to_numpy().astype(np.int64) << 32
        | encoded.indices.to_numpy()
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    doc_indices = keys >> 32
    dict_indices = keys & 0xFFFFFFFF
    piece_counts = common["pieces"].take(
        pc.index_in(encoded.dictionary, common["pre_token"].combine_chunks())
    )
    np.add.at(
        n_tokens,
        doc_indices,
        frequencies * piece_counts.fill_null(0).to_numpy()[dict_indices],
    )
    is_rare = piece_counts.is_null().to_numpy()[dict_indices]
    rare_pre_tokens = to_struct_array(
        {
            "pre_token": encoded.dictionary.take(dict_indices[is_rare]),
            "frequency": frequencies[is_rare],
        }
    )
    return to_struct_array(
        {
            "n_common": n_tokens,
            "rare": to_list_array(rare_pre_tokens, doc_indices[is_rare], len(texts)),
        }
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Tokenization,
    max_common_pre_tokens: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including rows with null or duplicate ids.

    ``tokenizer`` is a ``Tokenization`` or the path to a tokenizer file. Counts match those of the tokenizer's
    own library without BOS/EOS tokens, truncation or padding. Null or empty text has zero tokens.

    Pre-token frequencies are as skewed as word frequencies. The top ``max_common_pre_tokens``, of at most 64 bytes
    each, are therefore sent to the tasks for a map-side join; only the long tail needs a shuffle join.
    """
    split, pieces = (
        tokenizer if isinstance(tokenizer, Tokenization) else load(str(tokenizer))
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(
            partial(_count_pre_tokens, split), "pre_token string, occurrences long"
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn(
            "pieces",
            map_shards(partial(_count_pieces, pieces), "long", F.col("pre_token")),
        ),
        "pre-tokens",
    )
    common = (
        _most_frequent_pre_tokens(vocabulary, max_common_pre_tokens)
        .select("pre_token", "pieces")
        .toArrow()
    )
    counts_schema = (
        "n_common long, rare array<struct<pre_token: string, frequency: long>>"
    )
    counts_col = map_shards(
        partial(_join_common, split, common), counts_schema, F.col("text")
    )
    # Materialize the row ids before anything depends on them, so a task retry cannot change them.
    with_row_ids = texts.select(
        F.monotonically_increasing_id().alias("row"), "*", counts_col.alias("sums")
    )
    partial_counts = materialize(
        with_row_ids.select(
            "row", "doc_id", F.length("text").cast("long").alias("n_bytes"), "sums.*"
        ),
        "sums",
    )
    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(vocabulary.hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens. A log-frequency histogram avoids a global sort."""
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _COMMON_MAX_BYTES
    )
    frequency_bin = F.floor(4 * F.log2("occurrences"))
    cumulative_count = 0
    for cutoff_bin, count in sorted(
        short_pre_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return short_pre_tokens.filter(frequency_bin > cutoff_bin)
    return short_pre_tokens
