"""Turn a raw corpus into a training mixture.

Each stage takes a SparkSession, the documents output by the previous stage, and the input table
directory. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import (
    decontamination,
    line_dedup,
    mixing,
    quality_classifier,
    simhash,
)
from tapehouse.llm.corpus import kept
from tapehouse.llm.queries import read_table
from tapehouse.runtime import build_session, create_temp_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents, then filter out low-quality documents."""
    model = quality_classifier.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.filter_by_quality(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop any documents left empty."""
    return line_dedup.remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by temperature sampling, using the remaining word count as the budget.

    Returns one row per document and epoch.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each output as Parquet under the stage name.

    Checkpoints persist in ``out_dir`` and a rerun resumes from them, so each corpus needs its own
    directory. If ``out_dir`` is omitted, they are stored in the shared temporary directory until the
    application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = out_dir or create_temp_folder(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        docs = kept(
            spark,
            f"{checkpoint_dir}/{stage_name}",
            partial(stage_fn, spark, docs, sf_dir),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir",
        help="folder for each stage's result; a stopped run goes on from there",
    )
    options = parser.parse_args()
    print(
        f"{run(build_session(), options.data_dir, options.out_dir).count()} documents drawn"
    )
