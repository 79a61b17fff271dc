import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.measurements import measure_texts
from tapehouse.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    QualityPolicy,
    QualityRule,
    compute_ablations,
    apply_policy,
    build_ledger,
    rule_bitmask,
)
from tests.llm.corpora import (
    corpus,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, read_raw_rows, collect_rows, values

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            bool(line.encode().strip()) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é", "#", "\r\n", "\xa0"]), max_size=30
        ),
        min_size=1,
    )
)
def test_texts_in_batch_are_measured_independently(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    metrics = pa.table(
        measure_texts(pa.array([text.encode() for text in texts], pa.binary()))
    )
    assert metrics.select(BASE_COUNT_COLUMNS).to_pylist() == [
        reference_counts(text) for text in texts
    ]


def test_ledger_includes_all_edge_case_rows(spark):
    ledger_df = build_ledger(corpus(spark, edge_case_rows())).select(
        "doc_id", *BASE_COUNT_COLUMNS
    )
    assert_same_rows(
        ledger_df,
        [
            {"doc_id": doc_id} | reference_counts(text)
            for doc_id, text in edge_case_rows()
        ],
    )


def test_policies_apply_to_persisted_ledger_without_source_text(spark, tmp_path):
    repeated_phrase = "one two three four five. "
    rows = [
        *[(1, generate_prose(1, 10)), (2, generate_prose(1, 9))],
        *[
            (3, repeated_phrase * 2 + generate_prose(3, 40)),
            (4, repeated_phrase * 2 + generate_prose(3, 39)),
        ],
        *[
            (5, generate_prose(5, 60).upper()),
            (6, generate_prose(6, 200).replace(".", "")),
        ],
    ]
    build_ledger(corpus(spark, rows), path=str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert values(apply_policy(ledger_df, BASE_POLICY).filter("kept"), "doc_id") == [
        1,
        3,
        5,
        6,
    ]
    assert values(
        apply_policy(ledger_df).filter("kept"), "doc_id", "policy_version"
    ) == [(1, 2), (3, 2), (6, 2)]
    strict_policy = QualityPolicy(3, fatal=0, doubtful=rule_bitmask("no_sentences"))
    assert values(
        apply_policy(ledger_df, strict_policy).filter("NOT kept"), "doc_id"
    ) == [6]


def test_ablations_count_marginal_removals_per_rule(spark):
    rows = [(0b0001, 5), (0b0001, 7), (0b0011, 11), (0b1100, 13), (0b0100, 17), (0, 19)]
    ledger_df = spark.createDataFrame(rows, "failure_bits long, n_words long")
    report_df = compute_ablations(
        ledger_df,
        QualityPolicy(9, fatal=0b0011, doubtful=0b1100, tolerance=1),
        RULES[:4],
    )
    assert {
        row["rule"]: tuple(row.values())[1:] for row in collect_rows(report_df)
    } == {
        "too_few_words": (3, 2, 12, 0b0001, 0b0011),
        "repeated_passages": (1, 0, 0, 0b0011, 0b0011),
        "symbol_heavy": (2, 1, 13, 0b0100, 0b1100),
        "shouting": (1, 1, 13, 0b1100, 0b1100),
    }


def test_default_policy_drops_low_quality_text_and_keeps_prose(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 2 else generate_prose(n, 20 + 9 * n))
        for n in range(40)
    ]
    assert values(
        apply_policy(build_ledger(corpus(spark, rows))).filter("kept"), "doc_id"
    ) == list(range(0, 40, 2))


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(corpus(spark, []), [*RULES, QualityRule(0, "again", "true")])


def test_empty_corpus_returns_empty_ledger(spark):
    ledger_df = build_ledger(corpus(spark, []))
    assert ledger_df.count() == compute_ablations(ledger_df).count() == 0


def test_report_never_keeps_documents_rejected_by_base_policy(spark, tiny_dir):
    report_df = queries.rule_verdicts(spark, tiny_dir)
    expected = [
        {"doc_id": row["doc_id"]} | reference_counts(row["text"])
        for row in read_raw_rows(tiny_dir, "documents")
    ]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
    assert_same_rows(report_df.select(*expected[0]), expected)
    assert report_df.filter("base_failed AND kept").isEmpty()
