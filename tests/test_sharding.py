import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tapehouse.operators import sharding
from tapehouse.plans.sharding import (
    CHANGES,
    WORKERS,
    assign_rendezvous,
    replay_worker_changes,
)
from tests.builders import append_input_files, table, terms
from tests.support import collect_rows, values


def create_assignment_df(spark, workers):
    rows = [
        {"symbol_code": f"S{n}", "symbol_index": n, "worker": worker}
        for n, worker in enumerate(workers)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def after(reassignments):
    return [
        worker for _, worker in values(reassignments, "symbol_index", "worker_after")
    ]


@pytest.mark.parametrize("symbol_count", [3, 47])
def test_load_stays_balanced_as_workers_leave_and_join(spark, symbol_count):
    rng = random.Random(symbol_count)
    active_workers = list(WORKERS)
    owners = [active_workers[n % len(active_workers)] for n in range(symbol_count)]
    for step, is_leaving in enumerate([True, True, False, True, False, False]):
        if is_leaving:
            changed_worker = rng.choice(active_workers)
            new_owners = after(
                sharding.reassign_lost_worker_symbols(
                    create_assignment_df(spark, owners), active_workers, changed_worker
                )
            )
            active_workers.remove(changed_worker)
        else:
            changed_worker = f"new-{step}"
            new_owners = after(
                sharding.rebalance_for_new_worker(
                    create_assignment_df(spark, owners), active_workers, changed_worker
                )
            )
            active_workers.append(changed_worker)
        assert all(
            changed_worker in pair
            for pair in zip(owners, new_owners, strict=True)
            if pair[0] != pair[1]
        )
        owners, loads = new_owners, [
            new_owners.count(worker) for worker in active_workers
        ]
        assert sum(loads) == symbol_count
        assert max(loads) - min(loads) <= 1


def test_new_worker_gets_fair_share_of_skewed_assignment(spark):
    reassignments = sharding.rebalance_for_new_worker(
        create_assignment_df(spark, "b" + "a" * 15), ["a", "b", "c"], "d"
    )
    assert "".join(after(reassignments)) == "d" + "a" * 12 + "ddd"


def test_subscriptions_cover_every_worker_symbol_pair(spark):
    commands = sharding.subscriptions(create_assignment_df(spark, "ab"), ["a", "b"])
    assert values(commands, "worker", "action", "symbol_code") == [
        *[("a", "subscribe", "S0"), ("a", "unsubscribe", "S1")],
        *[("b", "subscribe", "S1"), ("b", "unsubscribe", "S0")],
    ]


def test_workers_without_symbols_or_ticks_are_reported(spark):
    report = sharding.compute_balance_stats(
        create_assignment_df(spark, "a"), table(spark, "ticks", []), ["a", "b"]
    )
    assert values(report, *report.columns) == [
        ("a", 1, 0, None, 1, 0),
        ("b", 0, 0, None, 1, 0),
    ]


def test_rendezvous_hashing_is_balanced_and_reassigns_only_lost_worker_symbols(
    spark, data_dir
):
    rows = collect_rows(assign_rendezvous(spark, data_dir))
    for row in rows:
        ranking = row["ranking"].split(",")
        assert sorted(ranking) == list(WORKERS)
        assert row["worker"] == ranking[0]
        assert row["worker_after_loss"] == next(
            worker for worker in ranking if worker != "pod-2"
        )
        assert row["moved"] == (row["worker"] == "pod-2")
    for column, worker_count in [("worker", 5), ("worker_after_loss", 4)]:
        loads = Counter(values(rows, column))
        assert len(loads) == worker_count
        assert all(
            abs(load - len(rows) / worker_count) < 2 * math.sqrt(len(rows))
            for load in loads.values()
        )

    single_symbol_ranking = sharding.rank_workers_by_rendezvous_hash(
        table(spark, "derivative_symbols", [terms(1, rows[0]["symbol_code"])]),
        WORKERS[::-1],
    )
    assert ",".join(single_symbol_ranking.first().ranking) == rows[0]["ranking"]


def reference_rebalance(symbols, changes):
    shards = {
        worker: symbols[index :: len(WORKERS)] for index, worker in enumerate(WORKERS)
    }
    for step, change in enumerate([":", *changes]):
        action, worker = change.split(":")
        previous_shards = {name: list(shard) for name, shard in shards.items()}
        peers = sorted(
            set(shards) - {worker},
            key=lambda name: ((-1) ** (action == "join") * len(shards[name]), name),
        )
        if action == "leave" and worker in shards:
            for index, symbol in enumerate(shards.pop(worker)):
                shards[peers[index % len(peers)]].append(symbol)
        elif action == "join" and worker not in shards:
            shards[worker] = [
                shards[peers[n % len(peers)]].pop()
                for n in range(len(symbols) // (len(peers) + 1))
            ]
        assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
        for name, shard in shards.items():
            yield from (
                (step, code, name, position, code not in previous_shards.get(name, []))
                for position, code in enumerate(shard)
            )


@pytest.mark.parametrize("symbol_count", [3, 23])
def test_worker_change_replay_resumes_from_persisted_assignment(
    spark, tmp_path, symbol_count
):
    symbols = [f"S{number:02d}" for number in range(symbol_count)]
    append_input_files(
        tmp_path, derivative_symbols=[terms(*args) for args in enumerate(symbols)]
    )
    replay_worker_changes(spark, tmp_path, tmp_path, changes=CHANGES[:2])
    append_input_files(tmp_path, derivative_symbols=[terms(99, "listed later")])
    replay_worker_changes(spark, tmp_path, tmp_path)
    extra_changes = ["join:pod-1", "leave:pod-9", "join:pod-9"]
    steps = replay_worker_changes(spark, tmp_path, tmp_path, changes=extra_changes)
    assert values(steps, *steps.columns) == sorted(
        reference_rebalance(symbols, [*CHANGES, *extra_changes])
    )
