import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pyarrow as pa

from tapehouse.categories import BOOK_LEVELS
from tapehouse.functions import clock, codes, csvtext, jsontext, numbers
from tapehouse.functions.sqltext import all_matching_reasons, literal, is_in
from tests import models
from tests.builders import at, book_level, table
from tests.support import collect_rows


def evaluate(spark, expression, inputs):
    df = spark.createDataFrame(pa.table({"x": list(inputs)})).selectExpr(
        f"{expression} AS result"
    )
    return [row["result"] for row in collect_rows(df)]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_literals_round_trip_through_sql(spark):
    constants = [
        "it's",
        "back\\slash\\",
        "${java.version}",
        "\n%_é暂",
        -3,
        1e-7,
        True,
        date(2025, 1, 2),
        at(0.5),
        None,
    ]
    (row,) = collect_rows(
        spark.range(1).selectExpr(
            *[f"{literal(value)} AS c{i}" for i, value in enumerate(constants)]
        )
    )
    assert list(row.values()) == constants


def test_is_in_returns_false_for_empty_list(spark):
    assert_expression_results(spark, is_in("x", []), {"a": False})


def test_all_matching_reasons_lists_every_violation(spark):
    assert_expression_results(
        spark,
        all_matching_reasons(small="x < 2", odd="x % 2 = 1"),
        {1: ["small", "odd"], 2: None, 3: ["odd"]},
    )


def test_parse_decimal_accepts_only_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["C46.3", "1,003", " 1", "1\n", "NaN", "1d", "0x10", "٣", "", None]
    )
    assert_expression_results(
        spark,
        numbers.parse_decimal("x"),
        {"46.360": 46.36, "-2": -2.0, "+1.5E3": 1500.0} | invalid_cases,
    )


def test_open_interest_is_in_whole_thousands(spark):
    assert_expression_results(
        spark,
        numbers.parse_open_interest("x"),
        {"260.9K": 260, "500": 500, "1.3M": None, "K": None, "1e30": None},
    )


def test_missing_size_defaults_to_zero(spark):
    assert_expression_results(
        spark, numbers.parse_size("x"), {None: 0.0, "": 0.0, "2.5": 2.5, "n/a": None}
    )


def test_finite_and_positive_predicates(spark):
    inputs = [math.nan, math.inf, -math.inf, -1.0, 0.0, 1e308]
    assert evaluate(spark, numbers.all_finite("x"), inputs) == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert evaluate(spark, numbers.all_positive("x"), inputs) == [False] * 5 + [True]


def test_futures_month_year_codes(spark):
    assert_expression_results(
        spark,
        codes.month_year_code("x"),
        {"20250120": "F25", "20311231": "Z31", "20251320": "25", "20250020": "25"},
    )


def test_parses_unit_amount_and_name(spark):
    units = ["1000_barrels", "0.01_US_dollar", "1_", "lots", "1._x", "-1_x", None]
    assert evaluate(spark, codes.unit_amount("x"), units) == [1000.0, 0.01] + [None] * 5
    assert (
        evaluate(spark, codes.unit_name("x"), units)
        == ["barrels", "US_dollar"] + [None] * 5
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = evaluate(
        spark,
        codes.safe_folder_name("x"),
        ["web", "Web", "", "..", "a/b", "é", "x" * 300],
    )
    assert names[0] == "web"
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) <= 100 for name in names
    )


def test_event_ref_preserves_null_positions_and_ignores_delivery_metadata(spark):
    level = book_level(1, 0, "bid", 2, 1e7, math.nan, exchange_code=None)
    duplicate = level | {
        "arrival_id": 2,
        "ingestion_time": at(9),
        "open_interest": 5,
        "component_instance_name": "other",
    }
    refs = (
        table(spark, "book_levels", [level, duplicate])
        .selectExpr(codes.event_ref(BOOK_LEVELS))
        .collect()
    )
    parts = [
        "web",
        "",
        "AAH25",
        "futures",
        at(0),
        "bid",
        2,
        12,
        "1.0E7",
        "1_USdollar",
        "NaN",
        "1_contract",
    ]
    assert [row[0] for row in refs] == [models.identity(*parts)] * 2


def test_dates_and_buckets_use_utc_including_before_epoch(spark):
    month_end = datetime(2025, 2, 28, 23, 59, 59, 999000, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    assert_expression_results(
        spark,
        clock.utc_date("x"),
        {month_end: date(2025, 2, 28), pre_epoch: date(1969, 12, 31)},
    )
    assert_expression_results(
        spark, clock.utc_month("x"), {month_end: "2025-02", pre_epoch: "1969-12"}
    )
    assert_expression_results(
        spark,
        clock.bucket_end("x", 300),
        {month_end: datetime(2025, 3, 1, tzinfo=UTC), pre_epoch: models.EPOCH},
    )


def test_parse_utc_accepts_only_valid_iso_timestamps(spark):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-30",
            "2025-03-03T24:00:00Z",
            "2025-03-03T15:00:60Z",
            "2025-3-3",
            "2025-03-03 15",
        ]
    )
    assert_expression_results(
        spark,
        clock.parse_utc("x"),
        {"2025-03-03T15:00:00Z": at(0), "2025-03-03": at(-15 * 3600)} | invalid_cases,
    )


def test_parse_object_requires_single_complete_json_object(spark):
    # Synthetic, deliberately malformed JSON.
    invalid_inputs = [
        '{"a":"b"}x',
        '{"a":"b"},{}',
        '{"a":"b"}]',
        '[{"a":"b"}]',
        "{'a':'b'}",
        '{"a":"b"',
        "null",
        "",
        None,
    ]
    invalid_inputs += ['{"a":"b"},null] junk', '{"a":"b"},null]']
    valid_cases = {
        ' {"a":"b"} ': {"a": "b"},
        "{}": {"a": None},
        '{"a":"]","c":[null]}': {"a": "]"},
    }
    assert_expression_results(
        spark,
        jsontext.parse_object("x", "struct<a: string>"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_json_escaping_matches_python_json_dumps(spark):
    texts = [
        "".join(map(chr, range(128))),
        "\\u001F",
        "\\\x1f",
        "\x0bABCDEF",
        "暂停 😀",
        None,
    ]
    serialized = evaluate(
        spark, jsontext.lower_case_escapes(jsontext.to_json_object(text="x")), texts
    )
    assert serialized == [
        json.dumps({"text": text}, ensure_ascii=False, separators=(",", ":"))
        for text in texts
    ]


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(1)
    documents = [
        "".join(rng.choices(["a", " ", ",", '"', '""', "\n", "\r\n", "é"], k=14))
        for _ in range(2_000)
    ]
    documents.append('"' + 'long ""cell"",\n' * 8_000 + '",' + "x," * 20_000)
    parsed = evaluate(
        spark,
        f"transform({csvtext.split_records('x')}, line -> {csvtext.cells('line')})",
        documents,
    )
    assert parsed == [
        [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]
        for text in documents
    ]
