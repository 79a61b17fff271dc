"""Assignment of symbols to connector workers.

Symbols are a table of any size. Workers are a short list from the deployment, whose order breaks
ties. An assignment has a row per symbol, with ``symbol_code``, ``symbol_index`` and ``worker``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapehouse.functions.sqltext import array_literal, listed, literal, record
from tapehouse.operators.ordered import with_row_number
from tapehouse.operators.rows import aggregate, derive, project
from tapehouse.runtime import materialize


def _round_robin_expr(workers: Sequence[str], index_expr: str) -> str:
    if not workers:
        raise ValueError("there is no worker to assign symbols to")
    return f"{array_literal(workers)}[int(({index_expr}) % {len(workers)})]"


def _count_symbols_by_worker(
    assignment: DataFrame, workers: Sequence[str]
) -> dict[str, int]:
    count_exprs = listed(f"count_if(worker = {literal(worker)})" for worker in workers)
    return dict(
        zip(
            workers,
            aggregate(assignment, [], counts=f"array({count_exprs})").first().counts,
            strict=True,
        )
    )


def _with_reassignment(assignment: DataFrame, worker_expr: str) -> DataFrame:
    reassignments = project(
        assignment,
        "symbol_code",
        "symbol_index",
        worker_before="worker",
        worker_after=worker_expr,
    )
    return derive(reassignments, moved="worker_before != worker_after")


def _plan_handover(counts: dict[str, int], offset_from_end: str) -> tuple[str, int]:
    """Return SQL for a symbol's index in the transfer order, and the new worker's target symbol count.

    ``offset_from_end`` is SQL for the symbol's zero-based offset from the end of its worker's list.
    """
    donors = sorted(counts, key=lambda worker: -counts[worker])
    # The round-robin skips workers that have run out of symbols, which matters if the loads are uneven.
    donor_rank = f"array_position({array_literal(donors)}, worker)"
    transferred_counts = [
        f"least({counts[donor]}, {offset_from_end} + IF({n} < {donor_rank}, 1, 0))"
        for n, donor in enumerate(donors, 1)
    ]
    return " + ".join(transferred_counts), sum(counts.values()) // (len(counts) + 1)


def round_robin_assign(symbols: DataFrame, workers: Sequence[str]) -> DataFrame:
    """Assign symbols round-robin in expiry order, which spreads the busy front months across workers."""
    expiries = aggregate(
        symbols,
        ["symbol_code"],
        undated="min(expiry_date) IS NULL",
        expiry="min(expiry_date)",
    )
    indexed = with_row_number(
        expiries, ["undated", "expiry", "symbol_code"], "symbol_index"
    )
    return project(
        indexed,
        "symbol_code",
        "symbol_index",
        worker=_round_robin_expr(workers, "symbol_index"),
    )


def reassign_lost_worker_symbols(
    assignment: DataFrame, workers: Sequence[str], lost_worker: str
) -> DataFrame:
    """Reassign the symbols of ``lost_worker`` round-robin, least loaded worker first. No other symbols move."""
    assignment = materialize(assignment)
    counts = _count_symbols_by_worker(assignment, workers)
    target_workers = sorted(
        (worker for worker in workers if worker != lost_worker), key=counts.get
    )
    indexed = with_row_number(assignment, ["symbol_index"], "place", keys=["worker"])
    return _with_reassignment(
        indexed,
        f"IF(worker = {literal(lost_worker)}, {_round_robin_expr(target_workers, 'place')}, worker)",
    )


def rebalance_for_new_worker(
    assignment: DataFrame, workers: Sequence[str], joining: str
) -> DataFrame:
    """Move an even share to ``joining``, taking each worker's last symbol round-robin, most loaded first."""
    assignment = materialize(assignment)
    transfer_index, target_count = _plan_handover(
        _count_symbols_by_worker(assignment, workers), "place"
    )
    indexed = with_row_number(
        derive(assignment, last_first="-symbol_index"),
        ["last_first"],
        "place",
        keys=["worker"],
    )
    return _with_reassignment(
        indexed, f"IF({transfer_index} < {target_count}, {literal(joining)}, worker)"
    )


def lists_after_leave(
    lists: DataFrame, others: Sequence[str], leaving: str
) -> DataFrame:
    """Append the symbols of ``leaving`` round-robin to the other workers' lists, shortest first.

    Each worker's list is ordered by ``place``.
    """
    counts = _count_symbols_by_worker(lists, others)
    target_workers = sorted(others, key=counts.get)
    worker_expr = _round_robin_expr(target_workers, "place")
    length_expr = _round_robin_expr(
        [counts[worker] for worker in target_workers], "place"
    )
    return _apply_reassignment(
        lists,
        f"worker = {literal(leaving)}",
        worker_expr,
        f"{length_expr} + place DIV {len(target_workers)}",
    )


def lists_after_join(
    lists: DataFrame, others: Sequence[str], joining: str
) -> DataFrame:
    """Move symbols to ``joining`` round-robin from the ends of the other workers' lists, longest first."""
    counts = _count_symbols_by_worker(lists, others)
    length_expr = f"map_from_arrays({array_literal(counts)}, {array_literal(counts.values())})[worker]"
    transfer_index, target_count = _plan_handover(
        counts, f"({length_expr} - 1 - place)"
    )
    return _apply_reassignment(
        lists, f"{transfer_index} < {target_count}", literal(joining), transfer_index
    )


def _apply_reassignment(
    lists: DataFrame, move_condition: str, worker_expr: str, position_expr: str
) -> DataFrame:
    flagged = project(lists, "symbol_code", "worker", "place", moved=move_condition)
    return derive(
        flagged,
        worker=f"IF(moved, {worker_expr}, worker)",
        place=f"IF(moved, {position_expr}, place)",
    )


def rank_workers_by_rendezvous_hash(
    symbols: DataFrame, workers: Sequence[str]
) -> DataFrame:
    """Return each symbol with its worker ``ranking``, based only on a hash of the symbol and worker names.

    A symbol is assigned to its highest-ranked online worker, so when a worker leaves or rejoins,
    only that worker's symbols move.
    """
    scores = listed(
        record(
            score=f"xxhash64(symbol_code, {literal(worker)})",
            precedence=str(-index),
            worker=literal(worker),
        )
        for index, worker in enumerate(workers)
    )
    return derive(
        project(symbols, "symbol_code").distinct(),
        ranking=f"sort_array(array({scores}), false).worker",
    )


def subscriptions(assignment: DataFrame, workers: Sequence[str]) -> DataFrame:
    """Return an action per worker and symbol: ``subscribe`` for its own shard, otherwise ``unsubscribe``."""
    worker_symbols = project(
        assignment,
        "symbol_code",
        "symbol_index",
        owner="worker",
        worker=f"explode({array_literal(workers)})",
    )
    action = "IF(owner = worker, 'subscribe', 'unsubscribe')"
    return project(
        worker_symbols, "worker", "symbol_code", "symbol_index", action=action
    )


def compute_balance_stats(
    assignment: DataFrame, ticks: DataFrame, workers: Sequence[str]
) -> DataFrame:
    """Return each worker's symbol count and actual tick load, and the spread of both across workers."""
    tick_counts = aggregate(ticks, ["symbol_code"], ticks="count(DISTINCT arrival_id)")
    shards = listed(
        record(
            worker=literal(worker),
            symbol_count=f"count_if(worker = {literal(worker)})",
            tick_count=f"coalesce(sum(IF(worker = {literal(worker)}, ticks, 0)), 0)",
        )
        for worker in workers
    )
    loads = assignment.join(tick_counts, "symbol_code", "left")
    totals = aggregate(loads, [], shards=f"array({shards})", ticks="sum(ticks)")
    return project(
        project(totals, "*", "inline(shards)"),
        "worker",
        "symbol_count",
        "tick_count",
        tick_share="try_divide(tick_count, ticks)",
        symbol_spread="array_max(shards.symbol_count) - array_min(shards.symbol_count)",
        tick_spread="array_max(shards.tick_count) - array_min(shards.tick_count)",
    )
