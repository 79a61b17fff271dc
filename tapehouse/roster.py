"""Persistent symbol-to-worker assignments, rebalanced as workers leave and join."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import sharding
from tapehouse.operators.rows import derive, project
from tapehouse.sources.files import HadoopFileSystem
from tapehouse.sources.table import Layout, Table

LEAVE, JOIN = "leave", "join"


class WorkerAssignmentLog:
    """A log of each worker's ordered symbol list per step, with the step's membership change and online workers.

    A step is committed once its metadata file is written, so an interrupted step can be safely rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.assignments = Table(
            spark, f"{root}/assignments", Layout({"step": "step"}, ["worker", "place"])
        )
        self._notes = f"{root}/steps"
        self._files = HadoopFileSystem(spark, root)
        self._steps = [
            json.loads(self._files.read_text(step_path))
            for step_path in self._files.glob(f"{self._notes}/*.json")
        ]

    def start(self, symbols: DataFrame, workers: Sequence[str]) -> WorkerAssignmentLog:
        """Assign symbols round-robin unless an assignment exists. The order of ``workers`` breaks all later ties."""
        if not self._steps:
            round_robin_df = sharding.round_robin_assign(symbols, workers)
            assignments = project(
                round_robin_df,
                "symbol_code",
                "worker",
                place=f"symbol_index DIV {len(workers)}",
                moved="false",
            )
            self._record("start", assignments, dict.fromkeys(workers, True))
        return self

    def apply(self, changes: Sequence[str]) -> WorkerAssignmentLog:
        """Apply membership changes such as ``leave:pod-2`` and ``join:pod-2``, one step per change.

        The longest prefix of ``changes`` that matches the end of the log is skipped as already applied,
        so a sequence can be resubmitted after an interruption or with more changes appended.
        """
        applied, changes = [step["change"] for step in self._steps], list(changes)
        overlap = max(
            size
            for size in range(len(applied))
            if applied[len(applied) - size :] == changes[:size]
        )
        for change in changes[overlap:]:
            self._step(change)
        return self

    def _step(self, change: str) -> None:
        action, _, worker = change.partition(":")
        if action not in (LEAVE, JOIN) or not worker:
            raise ValueError(
                f"{change!r} is neither {LEAVE}:<worker> nor {JOIN}:<worker>"
            )
        online = self._steps[-1]["online"]
        other_workers = [name for name in online if online[name] and name != worker]
        assignments = derive(
            self.assignments.read(f"step = {len(self._steps) - 1}"), moved="false"
        )
        if online.get(worker, False) != (action == JOIN):
            assignments = (
                sharding.lists_after_join
                if action == JOIN
                else sharding.lists_after_leave
            )(assignments, other_workers, worker)
        self._record(change, assignments, online | {worker: action == JOIN})

    def _record(
        self, change: str, assignments: DataFrame, online: dict[str, bool]
    ) -> None:
        step = {"change": change, "online": online}
        self.assignments.replace_partitions(
            derive(assignments, step=str(len(self._steps)))
        )
        self._files.create_text(
            f"{self._notes}/{len(self._steps):09d}.json", json.dumps(step)
        )
        self._steps.append(step)
