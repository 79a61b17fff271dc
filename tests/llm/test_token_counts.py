import base64
from functools import cache, partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tapehouse.llm import queries
from tapehouse.llm.token_counts import count_tokens
from tapehouse.llm.tokenization import BYTE_LEVEL_PATTERN, load, get_tokenizer_path
from tests.llm.corpora import corpus, edge_case_rows, generate_prose
from tests.support import assert_same_rows, read_raw_rows

EVERY_LATIN_CHARACTER = " ".join(
    f"a{chr(code)}b {chr(code)}!" for code in (*range(32, 127), *range(160, 384))
)
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>DONE<|startoftext|><|ENDOFTEXT|> isn't it?! 12345 ½ €5 — “so”",
    "  two  spaces\n\n\ttab 'll 'LL!'s ",
    EVERY_LATIN_CHARACTER,
    "".join(map(chr, range(0x2010, 0x2028))),
    "x" * 5000,
]
FRAGMENTS = [
    *"aZ9'sİΣé\u0301東😀▁ｆ \t\n\xa0\u2003\x1c\0.",
    "  ",
    "'ll",
    "the",
    "<s>",
    "<|endoftext|>",
]

loaded = cache(load)


@cache
def encoder(name):
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        return partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_token_counts(rows, name):
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": len(encoder(name)(text or "")),
        }
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_subword_counts_per_pre_token_sum_to_full_text_count(name, text):
    pre_tokenize, count_subwords = loaded(get_tokenizer_path(name))
    assert sum(map(count_subwords, pre_tokenize(text))) == len(encoder(name)(text))


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        load("vocabulary.txt")


@pytest.mark.parametrize(
    ("name", "common"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 300),
        ("byte_bpe_50k.json", 100_000),
        ("piece_bpe_32k.model", 300),
        ("byte_bpe_50k.tiktoken", 300),
    ],
)
def test_counts_match_reference_tokenizer_regardless_of_join_strategy(
    spark, name, common
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((10 + n, generate_prose(n, 50)) for n in range(10)),
        *edge_case_rows(),
    ]
    assert_same_rows(
        count_tokens(corpus(spark, rows), get_tokenizer_path(name), common),
        reference_token_counts(rows, name),
    )


def test_empty_corpus_returns_no_counts(spark):
    assert (
        count_tokens(corpus(spark, []), get_tokenizer_path(queries.TOKENIZER)).count()
        == 0
    )


def test_report_flags_documents_exceeding_context_length(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(tiny_dir, "documents")
    ]
    expected = [
        row | {"over_limit": row["n_tokens"] > 2048}
        for row in reference_token_counts(rows, queries.TOKENIZER)
    ]
    assert_same_rows(queries.document_tokens(spark, tiny_dir), expected)
