"""Shared DataFrame helpers for corpus operators: document keys, materialization and per-document joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.runtime import preferring, new_shared_path
from tapehouse.sources.files import HadoopFileSystem

DOC_KEY = ["doc", "version"]

# Shuffle files are not read again once a step is materialized, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_steps: ContextVar[list[str]] = ContextVar("steps")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def identity() -> list[Column]:
    """Return the two non-null key columns that identify a document and define the corpus sort order.

    ``doc`` is the document id, falling back to a text hash above 2**62 when the id is null.
    ``version`` distinguishes different texts that share an id.
    """
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + 2**62
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        F.hash(text_or_empty()).alias("version"),
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its document key, avoiding name collisions with temporary columns."""
    return docs.select(*identity(), F.struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join narrow per-document results to the documents, using a shuffle hash join to avoid sorting the texts."""
    return docs.join(findings.hint("shuffle_hash"), DOC_KEY, how)


def _write_parquet(df: DataFrame, path: str) -> None:
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the result survives executor loss.

    The files are deleted when the application exits, or as soon as an enclosing ``kept`` call has written its result.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    _write_parquet(df, path)
    HadoopFileSystem(spark, path).remove_at_exit(path)
    _steps.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _cleanup_materialized(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within this context."""
    paths: list[str] = []
    token = _steps.set(paths)
    try:
        yield
    finally:
        _steps.reset(token)
        for path in paths:
            HadoopFileSystem(spark, path).remove(path)


def kept(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read the Parquet table at ``path``, first computing and atomically writing it if it does not exist."""
    fs, (parent, _, name) = HadoopFileSystem(spark, path), path.rpartition("/")
    if not fs.exists(path):
        staging_path = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
        with _cleanup_materialized(spark):
            _write_parquet(compute(), staging_path)
        fs.move(staging_path, path)
    return spark.read.parquet(path)
