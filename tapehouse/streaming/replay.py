"""Replay stored raw tables through a streaming job in ID order.

A table's files are not necessarily in arrival order, so new files are staged in the job's inbox,
partitioned by ID range, and released to the job one range at a time. Each staged copy has a
manifest of its source files, so nothing is copied or processed twice after a restart.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tapehouse.operators.ordered import compute_id_boundaries
from tapehouse.operators.rows import derive
from tapehouse.runtime import REPLAY_ROWS_PER_CORE, get_default_parallelism
from tapehouse.sources import inputs
from tapehouse.sources.files import HadoopFileSystem
from tapehouse.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(
    job: Job, data_dir: str, *names: str, loads: int = 1, poll_seconds: float = 0
) -> Job:
    """Replay unprocessed rows of the raw tables ``names`` in at least ``loads`` batches, and return ``job``.

    If ``poll_seconds`` is set, poll for new files at that interval until the query is stopped.
    """
    inboxes = [_PendingInput(job, data_dir, name) for name in names]
    query = job.start(
        *[inbox.stream() for inbox in inboxes], interval="20 milliseconds", parsed=True
    )
    batch_count = 0
    try:
        # Drain any range released by an interrupted run so it does not share a batch with the next range.
        query.processAllAvailable()
        while True:
            for inbox in inboxes:
                inbox.collect_new_files(loads)
            while released_inboxes := [
                inbox for inbox in inboxes if inbox.release_next_range()
            ]:
                query.processAllAvailable()
                if not query.isActive:
                    return job
                for inbox in released_inboxes:
                    inbox.discard_released()
                batch_count += 1
            if not poll_seconds or query.awaitTermination(poll_seconds):
                break
    finally:
        query.stop()
    if batch_count > 1:
        job.compact()
        job.vacuum()
    return job


def _range_index_expr(
    id_column: str, boundaries: Sequence[int], offset: int = 0
) -> str:
    """Build a SQL expression that counts the boundaries below an ID using binary search."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    lower_expr = _range_index_expr(id_column, boundaries[:middle], offset)
    upper_expr = _range_index_expr(
        id_column, boundaries[middle + 1 :], offset + middle + 1
    )
    return f"IF({id_column} <= {boundaries[middle]}L, {lower_expr}, {upper_expr})"


class _PendingInput:
    """Staging area for the rows of one raw table that a job has not yet processed."""

    def __init__(self, job: StreamJob, data_dir: str, name: str):
        self._job = job
        self._data_dir = data_dir
        self._name = name
        self._path = f"{job.root}/_inbox/{name}"
        self._files = HadoopFileSystem(job.spark, self._path)
        self._notes = [
            json.loads(self._files.read_text(path))
            for path in self._files.glob(f"{self._path}/*.json")
        ]
        self._waiting = [
            range_dir
            for manifest in self._notes
            for range_dir in self._ranges(manifest["copy"])
        ]
        self._own_ranges: set[str] = set()
        self._discardable: str | None = None

    def stream(self) -> DataFrame:
        schema = self._job.parse(
            inputs.read(self._job.spark, self._data_dir, self._name)
        ).schema
        reader = self._job.spark.readStream.schema(schema).options(
            **inputs.NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.parquet(f"{self._path}/released-*")

    def collect_new_files(self, loads: int) -> None:
        spark = self._job.spark
        df = inputs.read(spark, self._data_dir, self._name)
        input_files = set(df.inputFiles())
        new_files = sorted(
            input_files.difference(*[manifest["files"] for manifest in self._notes])
        )
        if self._notes and not new_files:
            return
        if len(new_files) < len(input_files):
            reader = spark.read.schema(df.schema).option(
                "basePath", inputs.table_path(self._data_dir, self._name)
            )
            df = reader.parquet(
                *[
                    re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(file))
                    for file in new_files
                ]
            ).drop("load")
        manifest = {"copy": f"copy-{uuid.uuid4().hex[:12]}", "files": new_files}
        self._write_ranges(df, loads, f"{self._path}/{manifest['copy']}")
        self._files.create_text(
            f"{self._path}/{len(self._notes):09d}.json", json.dumps(manifest)
        )
        self._notes.append(manifest)
        self._waiting += self._ranges(manifest["copy"])
        self._own_ranges.update(self._ranges(manifest["copy"]))

    def release_next_range(self) -> bool:
        if not self._waiting:
            return False
        range_dir = self._waiting.pop(0)
        released_dir = f"{self._path}/released-{uuid.uuid4().hex}"
        self._files.move(range_dir, released_dir)
        self._discardable = released_dir if range_dir in self._own_ranges else None
        return True

    def discard_released(self) -> None:
        """Delete the range the job just processed, if it was staged by this run."""
        if self._discardable:
            self._files.remove(self._discardable)

    def _write_ranges(self, df: DataFrame, loads: int, staging_dir: str) -> None:
        spark, id_column = self._job.spark, df.columns[0]
        batch_count = math.ceil(
            df.count()
            / (REPLAY_ROWS_PER_CORE.get(spark) * get_default_parallelism(spark))
        )
        boundaries = compute_id_boundaries(df, id_column, max(loads, batch_count))
        parsed_df = self._job.parse(df)
        ranges_df = derive(
            parsed_df,
            id_range=f"lpad({_range_index_expr(id_column, boundaries)}, 9, '0')",
        )
        (
            ranges_df.hint("rebalance", "id_range") if boundaries else ranges_df
        ).write.partitionBy("id_range").parquet(staging_dir)
        if not self._files.glob(f"{staging_dir}/id_range=*"):
            # Write an empty range so the job still runs a batch and creates its tables.
            parsed_df.limit(0).write.parquet(f"{staging_dir}/id_range=0")

    def _ranges(self, copy_name: str) -> list[str]:
        return self._files.glob(f"{self._path}/{copy_name}/id_range=*")
