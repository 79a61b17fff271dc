"""Score text quality with an interpretable additive model whose lookup tables can be audited."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm import additive_model
from tapehouse.llm.additive_model import AdditiveModel, BoostingConfig
from tapehouse.llm.corpus import text_bytes
from tapehouse.llm.measurements import measure_texts
from tapehouse.llm.shards import map_shards, to_struct_array

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000

_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "lettered_word_share": ("n_lettered_words", "n_words"),
}
FEATURES = ("log_words", *_RATIOS)


def _features(texts: pa.Array) -> list[np.ndarray]:
    counts = measure_texts(texts)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return [np.log1p(counts["n_words"]), *ratios]


def is_held_out() -> Column:
    """Flag the holdout set, which is excluded from training: a deterministic 20% of ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from text features alone.

    Training uses at most ``max_rows`` labelled documents outside the holdout set, sampled by id hash,
    which bounds the data that is broadcast and collected. Labels other than 0 and 1, and ids with
    conflicting labels, are ignored. Duplicate rows count once.
    """
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    training_labels = (
        labels.filter(F.col("quality").isin(0, 1) & ~is_held_out())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
        .orderBy(*hash_order)
        .limit(max_rows)
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = map_shards(
        lambda texts: to_struct_array(dict(zip(FEATURES, _features(texts)))),
        schema,
        text_bytes(),
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(training_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .select("doc_id", "label", "features.*")
        .distinct()
        .orderBy(*hash_order, *FEATURES)
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return additive_model.fit(feature_matrix, sample["label"].to_numpy(), config)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that ``text`` is high quality. Null or empty text is scored with all features at 0."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(np.column_stack(_features(texts))))

    return map_shards(score, "double", text_bytes())


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Rows are scored independently, without a shuffle."""
    return docs.filter(quality_score(model) >= threshold)
