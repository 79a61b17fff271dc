"""Boundary condition tests for reports, using rows that fall exactly on each boundary."""

import math
from collections import defaultdict
from datetime import timedelta

from tapehouse.categories import INSTRUMENT_KEY, TICKS
from tapehouse.operators import audits, books, monitoring, releases, trades
from tapehouse.plans.monitoring import latency_percentiles_approx
from tests.builders import at, book_level, figure, release, table, terms, tick
from tests.support import read_raw_rows, collect_rows, values


def test_approximate_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies = defaultdict(list)
    for name in ("ticks", "book_levels"):
        for row in read_raw_rows(data_dir, name):
            if stored_at := row["ingestion_time_realtime_store"]:
                latency_ms = (stored_at - row["ingestion_time"]) / timedelta(
                    milliseconds=1
                )
                latencies[name, row["source_system_name"]].append(latency_ms)
    report = collect_rows(latency_percentiles_approx(spark, data_dir))
    assert len(report) == len(latencies)
    for row in report:
        exact = sorted(latencies[row["table_name"], row["source_system_name"]])
        assert (row["row_count"], row["min_ms"], row["max_ms"]) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for name, quantile in monitoring.PERCENTILES.items():
            min_rank = math.floor((quantile - 0.001) * len(exact))
            max_rank = math.ceil((quantile + 0.001) * len(exact))
            assert row[name] in exact[max(min_rank - 1, 0) : max_rank + 1]


def test_only_gaps_exceeding_tolerance_are_reported(spark):
    ticks = table(
        spark,
        "ticks",
        [tick(n, seconds) for n, seconds in enumerate([179.001, 59, 119, 0, 59])],
    )
    gaps = monitoring.find_time_gaps(ticks, INSTRUMENT_KEY, "tick_time", 60)
    assert values(gaps, "gap_start", "gap_seconds") == [(at(119), 60.001)]


def test_most_recent_ticks_ignore_duplicates(spark):
    ticks = table(
        spark, "ticks", [tick(1, 9)] * 20 + [tick(2, 5), tick(3, 5), tick(4, 0)]
    )
    assert values(trades.get_most_recent_ticks(ticks, 2), "recency", "arrival_id") == [
        (1, 1),
        (2, 3),
    ]
    assert trades.get_most_recent_ticks(ticks.limit(0), 2).isEmpty()


def test_blank_null_and_infinite_values_violate_required_fields(spark):
    rows = [
        tick(1, exchange_code="\t", symbol_type="missing"),
        tick(2, exchange_code="  ", size=math.inf),
    ]
    ticks = table(spark, "ticks", [*rows, *rows, tick(3, exchange_code=None)])
    violations = audits.required_field_violations(ticks, TICKS).filter("violations > 0")
    assert values(violations, *violations.columns) == [
        ("exchange_code", 3, 2, 2),
        ("size", 3, 1, 2),
    ]


def test_figures_to_trades_join_is_point_in_time_correct(spark, slicing):
    figures = [
        figure(1, 0, 1.0, ingestion_time=at(10)),
        figure(2, 0, 2.0, ingestion_time=at(20)),
        figure(3, 30, 3.0, ingestion_time=at(25)),
        figure(4, 0, 4.0, ingestion_time=at(40)),
        figure(5, 45, math.nan),
        figure(6, 40, 6.0, release_field="imports"),
    ]
    joined = releases.join_figures_to_trades(
        table(
            spark, "ticks", [tick(seconds, seconds) for seconds in (9, 10, 29, 30, 50)]
        ),
        table(spark, "derivative_symbols", [terms(1)]),
        table(spark, "economic_data", figures),
        table(
            spark,
            "economic_releases",
            [release(1, ["gas"]), release(2, ["crude", None, "crude"])],
        ),
    )
    expected = [
        (at(10), 1.0),
        (at(29), 2.0),
        (at(30), 3.0),
        (at(50), 3.0),
        (at(50), 6.0),
    ]
    assert values(joined, "tick_time", "release_field_value") == expected


def test_reaction_window_bounds_are_inclusive(spark):
    offsets = [-900.001, -900, -0.001, 0, 900, 900.001]
    reaction = releases.compute_release_reactions(
        table(
            spark,
            "ticks",
            [
                tick(n, seconds + 0.5, price=float(n))
                for n, seconds in enumerate(offsets)
            ],
        ),
        table(spark, "derivative_symbols", [terms(1)]),
        table(spark, "economic_data", [figure(1, 0.5, 1.0), figure(2, 0.5, 2.0)]),
        table(spark, "economic_releases", [release(1, ["crude"])]),
        900,
    )
    assert values(
        reaction, "ticks_before", "ticks_after", "price_before", "price_after"
    ) == [(2, 2, 2.0, 4.0)]


def test_book_level_is_forward_filled_until_next_update(spark, slicing):
    changes = [
        (0, "bid", 1, 9.0),
        (0, "bid", 2, 8.0),
        (1, "ask", 1, 10.0),
        (2, "bid", 2, 9.5),
        (3, "bid", 1, 0.0),
    ]
    levels = table(
        spark,
        "book_levels",
        [book_level(n, *change, size=4.0) for n, change in enumerate(changes)],
    )
    features = values(books.features(levels), "l2_time", "spread", "bid_depth")
    assert features == [
        (at(0), None, 6.0),
        (at(1), 1.0, 6.0),
        (at(2), 1.0, 6.0),
        (at(3), None, 2.0),
    ]
    violations = values(
        books.faulty_sides(levels),
        "l2_time",
        "out_of_order",
        "has_hole",
        "filled_levels",
    )
    assert violations == [(at(2), True, False, 2), (at(3), False, True, 1)]
