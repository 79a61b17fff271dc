import random

import numpy as np
import pyarrow as pa
import pytest

from tapehouse import runtime
from tapehouse.operators.ordered import (
    OrderedGroups,
    asof_join,
    exact_quantiles,
    with_row_number,
)
from tapehouse.operators.rows import derive
from tests.support import assert_same_rows, settings, values

_rng = random.Random(7)
ROWS = [
    {
        "key": _rng.choice(["hot"] * 6 + ["warm", "warm", "", f"cold{n}"]),
        "n": n,
        "x": _rng.choice([None] * 9 + [1, 2, n]),
    }
    for n in range(200)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


def history(row):
    return [
        other for other in ROWS if other["key"] == row["key"] and other["n"] <= row["n"]
    ]


def test_running_aggregates(rows, slicing):
    groups = OrderedGroups.fit(rows, ["key"], ["n"])
    result = groups.running(
        derive(rows, added="x", top="x"), last=["x"], total=["added"], greatest=["top"]
    )
    expected = []
    for row in ROWS:
        non_nulls = [other["x"] for other in history(row) if other["x"] is not None]
        aggregates = (
            {"x": non_nulls[-1], "added": sum(non_nulls), "top": max(non_nulls)}
            if non_nulls
            else {"added": None, "top": None}
        )
        expected.append(row | aggregates)
    assert_same_rows(result, expected)


def test_trailing_window_spans_multiple_small_slices(rows, slicing):
    groups = OrderedGroups.fit(rows, ["key"], ["n"])
    result = groups.trailing(
        rows, 10, recent=f"sum(n) {groups.window('ROWS 10 PRECEDING')}"
    )
    assert_same_rows(
        result,
        [
            row | {"recent": sum(other["n"] for other in history(row)[-11:])}
            for row in ROWS
        ],
    )


def test_trailing_window_handles_empty_slices_after_filtering(rows, slicing):
    groups = OrderedGroups.fit(rows, ["key"], ["n"])
    filtered = rows.filter("key = 'hot' AND (n < 10 OR n > 190)")
    row_ids = values(filtered, "n")
    result = groups.trailing(filtered, 1, earlier=f"lag(n) {groups.window()}")
    assert values(result, "n", "earlier") == list(
        zip(row_ids, [None, *row_ids], strict=False)
    )


def test_count_below_is_equal_for_ties(rows, slicing):
    tied = derive(rows, x="n % 4")
    result = OrderedGroups.fit(tied, ["key"], ["x"]).count_below(tied, "below")
    expected_counts = [
        sum(
            other["key"] == row["key"] and other["n"] % 4 < row["n"] % 4
            for other in ROWS
        )
        for row in ROWS
    ]
    assert values(result, "n", "below") == list(enumerate(expected_counts))


def test_assigns_global_row_numbers(rows, slicing):
    sorted_rows = sorted(ROWS, key=lambda row: (row["key"], row["n"]))
    assert_same_rows(
        with_row_number(rows, ["key", "n"], "place"),
        [row | {"place": i} for i, row in enumerate(sorted_rows)],
    )


def test_quantiles_are_exact(rows, slicing):
    probabilities = {"least": 0, "median": 0.5, "high": 0.93, "most": 1}
    result = exact_quantiles(
        derive(rows, x="double(n * n % 37)"), ["key"], "x", probabilities
    )
    expected = []
    for key in {row["key"] for row in ROWS}:
        sample = [row["n"] ** 2 % 37 for row in ROWS if row["key"] == key]
        quantiles = {
            name: float(np.quantile(sample, probability))
            for name, probability in probabilities.items()
        }
        expected.append({"key": key, "row_count": len(sample)} | quantiles)
    assert_same_rows(result, expected)


def test_asof_join_matches_latest_state_at_or_before_event_time(rows, slicing):
    events = rows.selectExpr("key", "n AS arrival_id", "n div 5 AS moment")
    states = rows.filter("x IS NOT NULL").selectExpr(
        "key", "n AS arrival_id", "n div 5 AS since", "x"
    )
    expected = []
    for row in ROWS:
        candidates = [
            other["x"]
            for other in history(row | {"n": row["n"] // 5 * 5 + 4})
            if other["x"] is not None
        ]
        expected.append((row["n"], candidates[-1] if candidates else None))
    assert (
        values(
            asof_join(events, states, ["key"], "moment", "since", ["x"]),
            "arrival_id",
            "x",
        )
        == expected
    )


def test_only_hot_keys_are_split_into_slices(spark):
    skewed = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    with settings(spark, {runtime.SMALL_INPUT_BYTES.name: 0}):
        groups = OrderedGroups.fit(skewed, ["key"], ["id"])
    slice_sizes = values(
        groups.sliced(skewed).groupBy(groups.parts).count(), "key", "count"
    )
    assert max(count for _, count in slice_sizes) < 50_000
    assert sum(key >= 0 for key, _ in slice_sizes) == 1000
    assert values(
        groups.of_cut_keys(groups.sliced(skewed)).select("key").distinct(), "key"
    ) == [-1]
