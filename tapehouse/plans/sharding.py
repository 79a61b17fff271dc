"""Jobs that assign symbols to connector workers and rebalance them as workers join or leave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.sqltext import literal
from tapehouse.operators import sharding
from tapehouse.operators.rows import derive, project
from tapehouse.roster import WorkerAssignmentLog
from tapehouse.runtime import resolve_job_folder
from tapehouse.sources.inputs import read
from tapehouse.sources.table import Layout, output_table
from tapehouse.sources.topics import TOPIC_PARTITIONS

WORKERS = ("pod-0", "pod-1", "pod-2", "pod-3", "pod-4")
CHANGES = (
    "leave:pod-2",
    "leave:pod-0",
    "join:pod-2",
    "leave:pod-4",
    "join:pod-0",
    "join:pod-4",
)


def _build_assignment(
    spark: SparkSession, data_dir: str, workers: Sequence[str]
) -> DataFrame:
    return sharding.round_robin_assign(
        read(spark, data_dir, "derivative_symbols"), workers
    )


def assign_round_robin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: Sequence[str] = WORKERS,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Assign symbols round-robin to workers and buffer partitions, and write each worker's subscriptions."""
    table = output_table(
        spark,
        out_dir,
        "subscriptions",
        Layout(order=["worker", "action", "symbol_index"]),
    )
    subscriptions = table.replace(
        sharding.subscriptions(_build_assignment(spark, data_dir, workers), workers)
    ).read()
    shards = project(
        subscriptions.filter("action = 'subscribe'"),
        "symbol_code",
        "symbol_index",
        "worker",
    )
    return derive(shards, partition_no=f"int(symbol_index % {literal(partitions)})")


def filter_to_shard(
    spark: SparkSession,
    data_dir: str,
    workers: Sequence[str] = WORKERS,
    worker: str = WORKERS[0],
) -> DataFrame:
    """Return the given worker's subscribe or unsubscribe action for every symbol."""
    return sharding.subscriptions(_build_assignment(spark, data_dir, workers), [worker])


def reassign_on_loss(
    spark: SparkSession,
    data_dir: str,
    workers: Sequence[str] = WORKERS,
    lost: str = WORKERS[2],
) -> DataFrame:
    """Reassign a lost worker's symbols to the remaining workers, leaving other assignments unchanged."""
    return sharding.reassign_lost_worker_symbols(
        _build_assignment(spark, data_dir, workers), workers, lost
    )


def rebalance_on_join(
    spark: SparkSession,
    data_dir: str,
    workers: Sequence[str] = WORKERS[:4],
    joining: str = WORKERS[4],
) -> DataFrame:
    """Rebalance symbols evenly when a worker joins, with as few reassignments as possible."""
    return sharding.rebalance_for_new_worker(
        _build_assignment(spark, data_dir, workers), workers, joining
    )


def replay_worker_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: Sequence[str] = WORKERS,
    changes: Sequence[str] = CHANGES,
) -> DataFrame:
    """Apply worker join and leave events to the assignment log, and return each step's assignments and moves."""
    assignment_log = WorkerAssignmentLog(
        spark, resolve_job_folder(spark, out_dir, "roster")
    )
    assignment_log.start(read(spark, data_dir, "derivative_symbols"), workers).apply(
        changes
    )
    return project(
        assignment_log.assignments.read(),
        "step",
        "symbol_code",
        "worker",
        "place",
        "moved",
    )


def assign_rendezvous(
    spark: SparkSession,
    data_dir: str,
    workers: Sequence[str] = WORKERS,
    lost: str = WORKERS[2],
) -> DataFrame:
    """Assign symbols to workers by rendezvous hashing, and flag those reassigned when a worker is lost."""
    assignments = derive(
        sharding.rank_workers_by_rendezvous_hash(
            read(spark, data_dir, "derivative_symbols"), workers
        ),
        ranking="array_join(ranking, ',')",
        worker="ranking[0]",
        worker_after_loss=f"get(array_remove(ranking, {literal(lost)}), 0)",
    )
    return derive(assignments, moved="NOT worker <=> worker_after_loss")


def shard_balance_stats(
    spark: SparkSession, data_dir: str, workers: Sequence[str] = WORKERS
) -> DataFrame:
    """Measure how evenly round-robin assignment distributes the actual tick load across workers."""
    return sharding.compute_balance_stats(
        _build_assignment(spark, data_dir, workers),
        read(spark, data_dir, "ticks"),
        workers,
    )
