import csv
import io
import re
from contextlib import suppress
from datetime import UTC, datetime

import pytest

from tapehouse.plans.warehouse import load_macro_bronze, load_macro_silver
from tapehouse.sources.table import Table
from tests import models
from tests.builders import append_input_files, macro_file, mapping
from tests.support import read_raw_rows, values

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Synthetic CSV reports with deliberate formatting and data quality issues.
FILES = [
    macro_file(
        1,
        BOM
        + 'By,Code,On,"Stocks, all"\r\n\r\nE,W,2025-01-02,"1,234.5"\r\nE,W,2025-01-09, 7 \r\n',
    ),
    macro_file(
        2,
        'On,By,Code,By,"Stocks, all",Note\n2025-01-02,E,W,rival,1,\n2025-01-02T00:00:00Z, E ,W,,12345678,"a\n""b"',
    ),
    macro_file(
        3,
        'By,Code,On,"Stocks, all"\nE,W,2025-01-09,n/a\nE,W,2025-02-30,1\n,W,2025-01-09,1\nE,W\nE,W,,,,"open',
    ),
    macro_file(
        4, "a,A,a,,file_id,load,x.y,`,${env:HOME}\n1,2,3,4,5,6,7,8,9\n", source="Ö/new"
    ),
    macro_file(5, "By,Code\n"),
    macro_file(6, ""),
    macro_file(7, None),
]
DICTIONARY = [
    mapping(1, "By", "publisher_code"),
    mapping(2, "Code", "release_code"),
    mapping(3, "On", "release_time"),
    mapping(4, "Stocks, all", "release_field_value", "stocks", "1_barrels"),
    mapping(5, "Stocks, all", "release_field_value", "stocks", "1000_barrels"),
    mapping(6, None, "release_code"),
]


@pytest.fixture(params=["given", "untidy"])
def folder(request, spark, data_dir, tmp_path):
    return (
        data_dir
        if request.param == "given"
        else append_input_files(tmp_path, macro_files=FILES, data_dictionary=DICTIONARY)
    )


def parse_macro_records(input_dir):
    for file in sorted(
        read_raw_rows(input_dir, "macro_files"), key=lambda file: file["file_id"]
    ):
        text = (file["content"] or "").removeprefix(BOM)
        records = [
            cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ]
        for record_no, cells in enumerate(records[1:], 1):
            yield file, record_no, records[0], cells


def release_time(text):
    with suppress(ValueError):
        if re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?", text):
            return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_bronze_preserves_every_cell(spark, folder):
    expected = [
        (
            file["file_id"],
            record_no,
            column_index + 1,
            file["source_system_name"],
            dict(enumerate(header)).get(column_index),
            cell,
        )
        for file, record_no, header, cells in parse_macro_records(folder)
        for column_index, cell in enumerate(cells)
    ]
    cells = load_macro_bronze(spark, folder)
    assert values(cells, *cells.columns) == expected


def test_silver_keeps_latest_valid_value_per_key(spark, folder):
    entries = sorted(
        read_raw_rows(folder, "data_dictionary"), key=lambda entry: entry["entry_id"]
    )
    field_mappings = {
        (e["source_system_name"], e["source_field"]): e
        for e in entries
        if e["kind"] == "mapping"
    }
    expected = {}
    for file, _, header, cells in parse_macro_records(folder):
        source = file["source_system_name"]
        if len(cells) != len(header):
            continue
        mapped_cells = [
            (field_mappings[source, n], c.strip(" "))
            for n, c in zip(header, cells, strict=True)
            if (source, n) in field_mappings
        ]
        first_values = {
            field_mapping["category_field"]: cell
            for field_mapping, cell in reversed(mapped_cells)
        }
        publisher = first_values.get("publisher_code")
        code = first_values.get("release_code")
        time = release_time(first_values.get("release_time", ""))
        for field_mapping, cell in mapped_cells:
            field = field_mapping["term"]
            unit = field_mapping["unit"]
            decimal_match = models.DECIMAL_PATTERN.fullmatch(cell.replace(",", ""))
            if field_mapping["category_field"] == "release_field_value" and all(
                [publisher, code, time, field, unit, decimal_match]
            ):
                key = (source, code, time, field)
                value = float(decimal_match[0])
                ref = models.identity(source, publisher, code, time, field, value, unit)
                expected[key] = (
                    *key,
                    publisher,
                    value,
                    unit,
                    file["fetched_at"],
                    file["file_id"],
                    ref,
                )
    silver = load_macro_silver(spark, folder)
    assert expected
    assert values(silver, *silver.columns) == sorted(expected.values())


def test_bronze_columns_are_matched_by_header_name(spark, tmp_path):
    append_input_files(tmp_path, macro_files=FILES)
    for _ in range(2):
        load_macro_bronze(spark, tmp_path, tmp_path)
    bronze = Table(spark, tmp_path / "bronze/office").read().filter("record_no = 1")
    assert values(bronze, "file_id", "Stocks, all", "Note") == [
        (1, "1,234.5", None),
        (2, "1", ""),
        (3, "n/a", None),
    ]


def test_invalid_records_and_cells_have_rejection_reasons(spark, tmp_path):
    load_macro_silver(
        spark,
        append_input_files(tmp_path, macro_files=FILES, data_dictionary=DICTIONARY),
        tmp_path,
    )
    rejected = Table(spark, tmp_path / "silver/macro_reports_unqualified").read()
    assert values(rejected, "file_id", "record_no", "reason") == [
        *[
            (3, 1, "bad_value"),
            (3, 2, "bad_time"),
            (3, 3, "no_code"),
            (3, 4, "wrong_cell_count"),
        ],
        *[(3, 5, "wrong_cell_count"), (4, 1, "no_mapped_value")],
    ]
