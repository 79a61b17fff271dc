"""Load tokenizer files from three libraries as pre-tokenization and token counting functions."""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from collections.abc import Callable
from itertools import filterfalse
from pathlib import Path
from typing import NamedTuple

import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer, decoders, pre_tokenizers

# The usual pre-tokenization pattern for byte-level vocabularies. Rank files do not include one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Normalizer and pre-tokenizer configs of word-level tokenizers. Python produces the same pre-tokens several
# times faster for Latin letters and common punctuation, which are stable across Unicode versions.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_NON_LATIN_CHAR = re.compile("[^\t\n\r\x20-\x7e\xa0-\u017f\u2010-\u2027\u20ac]")

# Sentinel for any added token, such as an end-of-text marker. Real pre-tokens are never empty.
_ADDED_TOKEN = ""

# SentencePiece encodes a space as U+2581.
_SPACES_AND_WORD = re.compile("▁+[^▁]*|[^▁]+")
# Concatenated protobuf messages are merged. Appending this one disables a model's normalizer: an empty
# character map (field 2), no dummy prefix (3) and no whitespace collapsing (4).
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class Tokenization(NamedTuple):
    """``split`` returns a text's pre-tokens in any order; ``pieces`` counts the tokens in one pre-token."""

    split: Callable[[str], list[str]]
    pieces: Callable[[str], int]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> Tokenization:
    """Load a tokenizers ``.json`` file, a SentencePiece ``.model`` file or a ``.tiktoken`` rank file."""
    loaders = {
        ".json": from_tokenizers,
        ".model": from_sentencepiece,
        ".tiktoken": from_ranks,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(loaders)}: {path}"
        )
    return loaders[Path(path).suffix](path)


def from_tokenizers(path: str) -> Tokenization:
    """Load a byte-level tokenizer. As in the tokenizers library, each added token in a text counts as one token."""
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def count_tokens(pre_token: str) -> int:
        return (
            1
            if pre_token == _ADDED_TOKEN
            else len(model.tokenize(byte_level.pre_tokenize_str(pre_token)[0][0]))
        )

    return Tokenization(_PreTokenizer(tokenizer).split, count_tokens)


def from_sentencepiece(path: str) -> Tokenization:
    """Load a SentencePiece model. Encoding per word matches whole-text encoding if no piece crosses a word boundary."""
    model_proto = Path(path).read_bytes()
    processor, raw_processor = (
        SentencePieceProcessor(model_proto=model_proto + override)
        for override in (b"", _IDENTITY_NORMALIZER_SPEC)
    )
    if not all(
        _SPACES_AND_WORD.fullmatch(processor.id_to_piece(piece_id))
        for piece_id in range(len(processor))
    ):
        raise ValueError("only models whose pieces end before a space are supported")
    return Tokenization(
        lambda text: _SPACES_AND_WORD.findall(processor.normalize(text)),
        lambda pre_token: len(raw_processor.encode(pre_token)),
    )


def from_ranks(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Tokenization:
    """Load BPE ranks (one base64 token and its rank per line), using ``pattern`` for pre-tokenization."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = Encoding(
        Path(path).name, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    splitter = regex.compile(pattern)
    return Tokenization(
        lambda text: [match[0] for match in splitter.finditer(text)],
        lambda pre_token: len(encoding.encode_ordinary(pre_token)),
    )


def _latin_pattern() -> re.Pattern:
    def expand_category(match: re.Match) -> str:
        return "".join(
            char
            for char in map(chr, range(0x180))
            if unicodedata.category(char)[0] == match[1]
        )

    return re.compile(re.sub(r"\\p\{(.)\}", expand_category, _WORD_PATTERN))


class _PreTokenizer:
    """Added-token matching, normalization and pre-tokenization for a byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        added_tokens = config["added_tokens"]
        normalizer = config["normalizer"] or {}
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizers are supported")
        if any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or t["normalized"]
            and normalizer
            for t in added_tokens
        ):
            raise ValueError(
                "only added tokens that are matched literally are supported"
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        steps = normalizer.get("normalizers"), config["pre_tokenizer"].get(
            "pretokenizers"
        )
        self._latin = (
            _latin_pattern() if steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS) else None
        )

    def split(self, text: str) -> list[str]:
        segments = self._added.split(text)
        pre_tokens = [_ADDED_TOKEN] * (len(segments) - 1)
        for segment in segments:
            pre_tokens += (
                self._by_word(segment) if self._latin else self._by_the_library(segment)
            )
        return pre_tokens

    def _by_word(self, text: str) -> list[str]:
        """Pre-tokenize Latin words by regex and the rest with the library. Safe because no step spans a space."""
        if not _NON_LATIN_CHAR.search(text):
            return self._latin.findall(text.lower())
        words = text.split(" ")
        latin, non_latin = (
            " ".join(filter_fn(_NON_LATIN_CHAR.search, words))
            for filter_fn in (filterfalse, filter)
        )
        return self._latin.findall(latin.lower()) + self._by_the_library(non_latin)

    def _by_the_library(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        decode = decoders.ByteLevel().decode
        return [
            decode([encoded])
            for encoded, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]
