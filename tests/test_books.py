import random
from collections import defaultdict

from tapehouse.operators import books
from tests.builders import book_level, table
from tests.support import assert_same_rows, values


def reference_features_and_faults(rows):
    """Compute the expected features and faulty sides from the full order book at each timestamp."""
    sides = defaultdict(dict)
    features = {}
    faults = {}
    for row in sorted(rows, key=lambda row: (row["l2_time"], row["arrival_id"])):
        sides[row["side"]][row["level"]] = row["price"], row["size"]
        feature_row = features[row["l2_time"]] = {"l2_time": row["l2_time"]}
        for side in books.SIDES:
            active_levels = {
                level: quote for level, quote in sides[side].items() if min(quote) > 0
            }
            feature_row[f"best_{side}"] = (
                active_levels[1][0] if 1 in active_levels else None
            )
            feature_row[f"{side}_depth"] = float(
                sum(size / level for level, (_, size) in active_levels.items())
            )
        prices = {
            level: price
            for level, (price, _) in sides[row["side"]].items()
            if price > 0
        }
        price_diffs = [
            prices[level + 1] - price
            for level, price in prices.items()
            if level + 1 in prices
        ]
        faults[row["side"], row["l2_time"]] = {
            "side": row["side"],
            "l2_time": row["l2_time"],
            "out_of_order": any(
                diff < 0 if row["side"] == "ask" else diff > 0 for diff in price_diffs
            ),
            "has_hole": max(prices, default=0) > len(prices),
            "filled_levels": len(prices),
        }
    return list(features.values()), [
        row for row in faults.values() if row["out_of_order"] or row["has_hole"]
    ]


def assert_matches_reference(spark, rows):
    levels = table(spark, "book_levels", rows)
    for operator, expected in zip(
        (books.features, books.faulty_sides),
        reference_features_and_faults(rows),
        strict=True,
    ):
        assert_same_rows(operator(levels).select(*expected[0]), expected)


def test_supports_arbitrary_book_depth(spark):
    rows = [
        book_level(n, n // 7, "ask", n, float(n), max_level=2**31 - 1)
        for n in range(1, 2001)
    ]
    changes = [(1500, 1.0), (1500, 0.0), (1500, 1500.0), (2**31 - 1, 9.0)]
    rows += [
        book_level(3000 + n, 3000 + n, "ask", *change, max_level=2**31 - 1)
        for n, change in enumerate(changes)
    ]
    assert_matches_reference(spark, rows)


def test_random_book_updates_match_reference(spark, slicing):
    choice = random.Random(8).choice
    changes = [
        (
            choice(range(90)),
            choice(books.SIDES),
            choice(range(1, 5)),
            choice([0.0, 7.0, 8.0, 9.0]),
        )
        for _ in range(200)
    ]
    assert_matches_reference(
        spark,
        [
            book_level(n, *change, choice([0.0, 1.0, 2.5]))
            for n, change in enumerate(changes)
        ],
    )


def test_replacing_large_size_leaves_no_rounding_error_in_depth(spark):
    changes = [(1, 0.1), (2, 1e30), (2, 0.0), (1, 0.0)]
    rows = [
        book_level(n, n, "bid", level, 5.0, size)
        for n, (level, size) in enumerate(changes)
    ]
    actual = values(
        books.features(table(spark, "book_levels", rows)),
        "l2_time",
        "bid_depth",
        "imbalance",
    )
    assert [row[1:] for row in actual[2:]] == [(0.1, 1.0), (0.0, None)]
