"""Exact text statistics used by the quality rules and the quality classifier.

Words are maximal runs of characters other than ASCII whitespace. Lines end at a line feed and are
counted only if they contain a word.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.shards import (
    NOT_SPACE,
    PackedTexts,
    byte_lookup_table,
    run_start_mask,
)

REPEAT_WORDS = 5
SHORT_WORD_BYTES = 3

_ASCII = np.arange(256) < 0x80
# Each non-ASCII character has exactly one UTF-8 lead byte. All non-ASCII characters count as letters.
_UTF8_LEAD = np.arange(256) >= 0xC0
_LETTERS = byte_lookup_table(string.ascii_letters.encode()) | _UTF8_LEAD

_CHARACTER_CLASSES = {
    "word_chars": NOT_SPACE & _ASCII | _UTF8_LEAD,
    "n_symbols": byte_lookup_table(b"#*$%&|<>"),
    "n_letters": _LETTERS,
    "n_capitals": byte_lookup_table(string.ascii_uppercase.encode()),
    "n_digits": byte_lookup_table(string.digits.encode()),
    "n_stops": byte_lookup_table(b".?"),
    "n_commas": byte_lookup_table(b",;:"),
    "n_exclamations": byte_lookup_table(b"!"),
}

MEASUREMENTS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
    "n_lettered_words",
)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for an array of UTF-8 texts. All counts are zero for an empty text.

    ``n_dup_lines`` counts lines equal to an earlier one. ``n_repeat_words`` counts words in a 5-gram
    that occurs more than once in the text. ``n_top_word`` is the count of the most frequent word.
    """
    words, offsets = PackedTexts.of(texts).words(NOT_SPACE)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = PackedTexts.of(encoded.dictionary)
    word_masks = {
        "n_repeat_words": _repeated_ngram_mask(word_ids, text_ids),
        "n_short_words": (np.diff(vocabulary.bounds) <= SHORT_WORD_BYTES)[word_ids],
        "n_lettered_words": np.logical_or.reduceat(
            _LETTERS[vocabulary.data], vocabulary.bounds[:-1]
        )[word_ids],
    }
    counts = {
        "n_words": np.diff(offsets),
        **_count_characters_and_lines(texts.to_pylist()),
        **_word_frequency_stats(word_ids, text_ids, len(texts)),
        **{
            name: np.bincount(text_ids[mask], minlength=len(texts))
            for name, mask in word_masks.items()
        },
    }
    return {name: counts[name].astype(np.int64) for name in MEASUREMENTS}


def _count_characters_and_lines(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{
            name: histograms[:, byte_mask].sum(axis=1)
            for name, byte_mask in _CHARACTER_CLASSES.items()
        },
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
    }


def _word_frequency_stats(
    word_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    pairs = np.sort(text_ids.astype(np.int64) << 32 | word_ids)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    run_text_ids = pairs[run_starts] >> 32
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, np.diff(run_starts, append=len(pairs)))
    return {
        "n_distinct_words": np.bincount(run_text_ids, minlength=n_texts),
        "n_top_word": max_counts,
    }


def _repeated_ngram_mask(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(word_ids), bool)
    if len(word_ids) < REPEAT_WORDS:
        return mask
    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WORDS] == text_ids[REPEAT_WORDS - 1 :]
    )
    ngrams = np.column_stack(
        [text_ids[starts], sliding_window_view(word_ids, REPEAT_WORDS)[starts]]
    )
    keys = pa.Array.from_buffers(
        pa.binary(4 * ngrams.shape[1]),
        len(ngrams),
        [None, pa.py_buffer(ngrams.tobytes())],
    )
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for offset in range(REPEAT_WORDS):
        mask[repeated_starts + offset] = True
    return mask
