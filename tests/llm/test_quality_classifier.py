import zlib

import numpy as np

from tapehouse.llm import additive_model, queries
from tapehouse.llm.additive_model import BoostingConfig
from tapehouse.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from tests.llm.corpora import (
    corpus,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
)
from tests.support import read_raw_rows, collect_rows, values

LABELLED_DOCUMENTS = [
    (
        n,
        generate_prose(n, 20 + n) if n % 3 else generate_low_quality_text(n),
        int(n % 3 > 0),
    )
    for n in range(240)
]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, data_dir):
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, data_dir))
    }
    assert len(scores) == len(read_raw_rows(data_dir, "documents"))
    assert all(row["held_out"] == held_out(doc_id) for doc_id, row in scores.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())
    held_out_labels = [
        row for row in read_raw_rows(data_dir, "labels") if held_out(row["doc_id"])
    ]
    for quality in (0, 1):
        is_correct = [
            scores[row["doc_id"]]["predicted"] == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9


def test_model_is_invariant_to_held_out_labels_duplicates_and_partitioning(spark):
    rows = [row[:2] for row in LABELLED_DOCUMENTS]
    baseline_model = fit_quality_model(
        corpus(spark, rows),
        create_labels_df(spark, (row[::2] for row in LABELLED_DOCUMENTS)),
        max_rows=100,
    )
    flipped_labels = [
        (n, 1 - quality if held_out(n) else quality)
        for n, _, quality in LABELLED_DOCUMENTS
    ] * 2
    invalid_labels = [(None, 0), (1, None), (2, 7), (10_000, 0)]
    perturbed_model = fit_quality_model(
        corpus(spark, rows[::-1] * 2, 5),
        create_labels_df(spark, flipped_labels + invalid_labels),
        max_rows=100,
    )
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(baseline_model.terms, perturbed_model.terms, strict=True)
    )


def test_drops_low_quality_rows_and_scores_edge_case_rows(spark):
    docs_df = corpus(spark, [row[:2] for row in LABELLED_DOCUMENTS])
    model = fit_quality_model(
        docs_df, create_labels_df(spark, (row[::2] for row in LABELLED_DOCUMENTS))
    )
    assert filter_by_quality(docs_df, model).columns == docs_df.columns
    assert values(filter_by_quality(docs_df, model), "doc_id") == [
        n for n, _, quality in LABELLED_DOCUMENTS if quality
    ]
    scores = values(
        corpus(spark, edge_case_rows()).select(quality_score(model).alias("score")),
        "score",
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )


def test_keeps_all_rows_when_labels_are_empty(spark):
    for rows in ([], edge_case_rows()):
        docs_df = corpus(spark, rows)
        assert filter_by_quality(
            docs_df, fit_quality_model(docs_df, create_labels_df(spark, []))
        ).count() == len(rows)


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(pairs):
        model = additive_model.fit(
            features[:4000], labels[:4000], BoostingConfig(pairs=pairs, pair_rounds=60)
        )
        return model, np.mean(
            (model.probability(features[4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.95 and fit_and_evaluate(pairs=0)[1] < 0.6
