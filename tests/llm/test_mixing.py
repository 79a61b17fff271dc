import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tapehouse.llm.mixing import MixingConfig, mix_sources, compute_source_weights
from tests.llm.corpora import corpus, edge_case_rows, generate_prose
from tests.support import collect_rows, values

SOURCE_SIZES = {"large": 9000, "middle": 900, "small": 100}


def compute_weights(spark, config, sizes=SOURCE_SIZES):
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_tokens long"
    )
    return {
        row["source"]: row
        for row in collect_rows(compute_source_weights(sources_df, config))
    }


def test_exponent_achieves_target_entropy(spark):
    weights = compute_weights(spark, MixingConfig(target_entropy=0.7, max_epochs=1000))
    entropy = -sum(row["weight"] * math.log(row["weight"]) for row in weights.values())
    assert entropy / math.log(3) == pytest.approx(0.7, abs=1e-5)
    assert weights["large"]["weight"] / weights["small"]["weight"] == pytest.approx(
        90 ** weights["large"]["exponent"]
    )
    assert sum(row["weight"] for row in weights.values()) == pytest.approx(1)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert (
        compute_weights(spark, MixingConfig(target_entropy=1, max_epochs=3))["small"][
            "quota"
        ]
        == 300
    )


def test_unreachable_entropy_clamps_to_proportional_or_uniform_weights(spark):
    assert (
        compute_weights(spark, MixingConfig(target_entropy=0))["large"]["exponent"] == 1
    )
    assert (
        compute_weights(spark, MixingConfig(target_entropy=1, budget=30))["large"][
            "quota"
        ]
        == 10
    )
    assert compute_weights(spark, MixingConfig(), {"only": 7})["only"]["quota"] == 7


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="epochs"):
        compute_weights(spark, MixingConfig(max_epochs=2, budget=20_001))


def test_sampling_fills_quotas_in_epoch_order_regardless_of_partitioning(spark):
    rows = [
        (
            n,
            generate_prose(n, 5 + n % 11),
            "hot" if n < 300 else "rare" if n < 320 else None,
        )
        for n in range(380)
    ]
    config = MixingConfig(block_tokens=60)
    mixture = collect_rows(mix_sources(corpus(spark, rows), config))
    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    for source in ("hot", "rare", None):
        samples = sorted(
            (row for row in mixture if row["source"] == source),
            key=lambda row: row["token_offset"],
        )
        offsets = list(
            accumulate((len(row["text"].split()) for row in samples), initial=0)
        )
        assert [row["token_offset"] for row in samples] == offsets[:-1]
        assert offsets[-2] < round(samples[0]["weight"] * total_tokens) <= offsets[-1]
        assert [row["epoch"] for row in samples] == sorted(
            row["epoch"] for row in samples
        )
        counts = Counter(row["doc_id"] for row in samples)
        assert {counts[n] for n, _, doc_source in rows if doc_source == source} <= {
            samples[-1]["epoch"],
            samples[-1]["epoch"] + 1,
        }
    rare_samples = sorted(
        (row["token_offset"], row["doc_id"])
        for row in mixture
        if row["source"] == "rare"
    )
    assert len(rare_samples) > 40 and [n for _, n in rare_samples[:20]] != [
        n for _, n in rare_samples[20:40]
    ]
    repartitioned_df = mix_sources(corpus(spark, rows[::-1], partitions=7), config)
    assert values(repartitioned_df, "doc_id", "epoch", "token_offset") == values(
        mixture, "doc_id", "epoch", "token_offset"
    )


def test_single_source_samples_edge_case_rows_once_and_preserves_columns(spark):
    mixture_df = mix_sources(
        corpus(spark, edge_case_rows()), tokens=F.length(F.trim("text"))
    )
    assert Counter(values(mixture_df, "doc_id", "text")) == Counter(
        row for row in edge_case_rows() if row[1]
    )
    assert set(values(mixture_df, "row", "a.b", "epoch")) == {("extra", "extra", 0)}


def test_empty_corpus_returns_empty_mixture(spark):
    assert mix_sources(corpus(spark, [])).count() == 0
