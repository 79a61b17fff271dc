"""Spark session utilities for all jobs: settings, shared directories, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources.files import HadoopFileSystem

MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the session config. These settings never affect results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SMALL_INPUT_BYTES = Setting("spark.tapehouse.smallInputBytes", 8 * MEBIBYTE)
MIN_SLICE_ROWS = Setting("spark.tapehouse.slice.minRows", 20_000)
MAX_SLICE_ROWS = Setting("spark.tapehouse.slice.maxRows", 2_000_000)
CACHE_BYTES_PER_CORE = Setting("spark.tapehouse.cacheBytesPerCore", 64 * MEBIBYTE)
TILE_SYMBOLS = Setting("spark.tapehouse.tileSymbols", 128)
INLINE_GLOSSARY_TERMS = Setting("spark.tapehouse.inlineGlossaryTerms", 2_000)
REPLAY_ROWS_PER_CORE = Setting("spark.tapehouse.replay.rowsPerCore", 1_000_000)
REPLAY_BYTES_PER_CORE = Setting("spark.tapehouse.replay.bytesPerCore", 128 * MEBIBYTE)

# Compression is not worth the cost for a cache that is read only two or three times. Adaptive query
# execution (AQE) should coalesce and split the cached plan's final stage like any other.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tapehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the settings that the jobs are tuned for.

    The last four defaults reduce planning overhead by caching generated code, sharing it between
    streams, and skipping detailed plan descriptions and call site capture.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapehouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tapehouse/{prefix}-{uuid.uuid4().hex[:12]}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    path = new_shared_path(spark, prefix)
    fs = HadoopFileSystem(spark, path)
    fs.make_folder(path)
    fs.remove_at_exit(path)
    return path


def resolve_job_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``out_dir``, or a new shared path if ``out_dir`` is not set."""
    return (
        f"{str(out_dir).rstrip('/')}/{name}"
        if out_dir
        else new_shared_path(spark, name)
    )


def get_input_bytes(rows: DataFrame) -> int:
    """Return the stored size of the largest source table of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` are small enough that key skew cannot overload a task."""
    return get_input_bytes(rows) < SMALL_INPUT_BYTES.get(rows.sparkSession)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before compute-intensive work."""
    return (
        rows.repartition(get_default_parallelism(rows.sparkSession))
        if is_small_input(rows)
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large intermediate result that downstream plans read several times.

    The result is written to shared storage to survive executor loss and is deleted when the
    application exits. Results of small inputs are cheaper to recompute and are returned unchanged.
    """
    if is_small_input(rows):
        return rows
    spark = rows.sparkSession
    path = new_shared_path(spark, "intermediate")
    rows.write.parquet(path)
    HadoopFileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


_conf_override_lock = threading.Lock()
_conf_override_ref_counts: Counter[tuple[int, str]] = Counter()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not explicitly set on the session.

    Threads share the session, so the library must use the same override value for a given key everywhere.
    """
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_ref_counts[id(spark), key]
            or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            _conf_override_ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_ref_counts[id(spark), key] -= 1
                if not _conf_override_ref_counts[id(spark), key]:
                    del _conf_override_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def _get_arrow_batch_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings that limit Arrow batches by row count only, which is faster.

    The byte limit is kept if there are binary columns, since their values can be arbitrarily large.
    """
    has_binary_columns = any(dtype == "binary" for _, dtype in rows.dtypes)
    return (
        {}
        if has_binary_columns
        else {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame of bounded size, such as a micro-batch, and unpersist it on exit."""
    try:
        with preferring(
            rows.sparkSession, _CACHE_SETTINGS | _get_arrow_batch_settings(rows)
        ):
            rows.persist().select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, or materialize to storage if too large for the executors."""
    spark = rows.sparkSession
    if get_input_bytes(rows) > CACHE_BYTES_PER_CORE.get(
        spark
    ) * get_default_parallelism(spark):
        with preferring(spark, _get_arrow_batch_settings(rows)):
            rows = materialize(rows)
        yield rows
    else:
        with cached(rows):
            yield rows


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
