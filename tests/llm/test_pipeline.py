from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapehouse.llm.corpus import kept, materialize
from tests.llm.corpora import (
    corpus,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
)
from tests.support import values

BENCHMARK_ITEM = generate_prose(77, 30)
BOILERPLATE_LINE = "Subscribe to our newsletter for more, issue 41."
CLEAN_DOCUMENTS = [
    (n, f"{generate_prose(n, 60)}\n{generate_prose(-n - 500, 50)}", "ab"[n % 4 == 0])
    for n in range(60)
]
LOW_QUALITY_DOCUMENTS = [
    (n, generate_low_quality_text(n), "a") for n in range(100, 140)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": [row[0] for row in CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS],
        "quality": [1] * len(CLEAN_DOCUMENTS) + [0] * len(LOW_QUALITY_DOCUMENTS),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_and_preserves_clean_ones(spark, folder):
    injected_rows = [
        (200, CLEAN_DOCUMENTS[1][1], "a"),
        (201, f"{generate_prose(201, 90)}\n{BOILERPLATE_LINE}", "a"),
        (
            202,
            f"{generate_prose(202, 90)}\n{BOILERPLATE_LINE.replace('41', '52')}",
            "a",
        ),
        (203, CLEAN_DOCUMENTS[2][1].replace("\n", " "), "b"),
        (204, f"{generate_prose(204, 70)} {BENCHMARK_ITEM}", "b"),
    ]
    docs_df = corpus(
        spark, CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + injected_rows
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted({*values(docs_df, "doc_id")} - {*values(output_df, "doc_id")})
        )
        docs_df = output_df
    assert removed_ids == [
        [row[0] for row in LOW_QUALITY_DOCUMENTS],
        [200],
        [203],
        [204],
    ]
    assert values(docs_df.filter("doc_id = 202"), "text", "n_chars") == [
        (generate_prose(202, 90), len(generate_prose(202, 90)))
    ]
    assert (
        values(docs_df.filter("doc_id < 100"), "doc_id", "text", "source")
        == CLEAN_DOCUMENTS
    )
    sources = values(corpus_pipeline.mix_sources(spark, docs_df, folder), "source")
    assert sources.count("b") > 1.3 * sum(row[2] == "b" for row in CLEAN_DOCUMENTS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    assert set(
        values(stage(spark, corpus(spark, edge_case_rows()), folder), "doc_id")
    ) >= {904, 905, 906}
    assert stage(spark, corpus(spark, []), folder).count() == 0


def test_full_pipeline_has_no_duplicate_texts_in_first_epoch(spark, tiny_dir):
    first_epoch = values(
        corpus_pipeline.run(spark, tiny_dir).filter("epoch = 0"), "text"
    )
    assert len(set(first_epoch)) == len(first_epoch) > 100


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, stage

    first_stage = make_stage("first", "doc_id < 4")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "1 / (doc_id - 2) > 0")],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, tiny_dir, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 1")]
    )
    assert values(corpus_pipeline.run(spark, tiny_dir, tmp_path), "doc_id") == [2, 3]
    assert calls == ["first", "second", "second"]


def test_checkpoint_deletes_only_its_own_intermediate_files(spark, tmp_path):
    upstream_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(
            materialize(upstream_df.selectExpr("2 * id AS id"), "step")
        )
        return intermediate_dfs[0]

    def input_file_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    assert values(kept(spark, f"{tmp_path}/doubled", compute), "id") == [0, 2, 4]
    assert input_file_exists(upstream_df) and not input_file_exists(intermediate_dfs[0])
    assert kept(spark, f"{tmp_path}/empty", lambda: upstream_df.limit(0)).columns == [
        "id"
    ]
