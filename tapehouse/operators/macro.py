"""Parse downloaded macroeconomic CSV reports into raw string records and economic category rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.categories import ECONOMIC_DATA, SOURCE_COLUMN
from tapehouse.functions import csvtext
from tapehouse.functions.clock import parse_utc
from tapehouse.functions.numbers import parse_decimal
from tapehouse.functions.sqltext import array_literal, first_matching_reason, literal
from tapehouse.operators.rows import (
    aggregate,
    to_category_events,
    derive,
    evaluate_once,
    last_by,
    lookup_join,
    project,
)
from tapehouse.runtime import spread

FILE_COLUMNS = ("file_id", SOURCE_COLUMN, "file_path", "fetched_at")
FIGURE_KEY = (*ECONOMIC_DATA.unique_key, SOURCE_COLUMN)
MACRO_LOADER = "macro_file_loader"

_BRONZE_COLUMNS = (*FILE_COLUMNS, "record_no", "header", "surplus_cells")

# Prefix each header name with its occurrence number so duplicate names get unique keys.
_OCCURRENCE = "size(filter(slice(header, 1, i + 1), other -> other = name))"
_HEADER_KEYS = f"transform(header, (name, i) -> {_OCCURRENCE} || ':' || name)"


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per data record, with ``record_no``, ``cells`` and the file's ``header``."""
    files_with_data = evaluate_once(
        spread(files), records=csvtext.split_records("content")
    ).filter("size(records) > 1")
    with_header = evaluate_once(files_with_data, header=csvtext.cells("records[0]"))
    with_header_keys = evaluate_once(with_header, header_keys=_HEADER_KEYS)
    columns = [*FILE_COLUMNS, "header", "header_keys"]
    records = project(
        with_header_keys,
        *columns,
        "posexplode(slice(records, 2, size(records))) AS (place, text)",
    )
    return evaluate_once(
        records, record_no="place + 1", cells=csvtext.cells("text")
    ).drop("place", "text")


def build_bronze_column_names(header_keys: Iterable[str]) -> dict[str, str]:
    """Map header keys to column names, adding a numeric suffix on case-insensitive collisions."""
    column_names: dict[str, str] = {}
    used_names = {*_BRONZE_COLUMNS, "load"}
    for key in sorted(header_keys):
        name = base_name = key.partition(":")[2] or "unnamed"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        column_names[key] = name
    return column_names


def to_bronze(records: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Convert one source's records to bronze rows with a string column per header name, null if missing.

    Each row also retains its file's ``header`` and any ``surplus_cells``, so the conversion is lossless.
    """
    cell_columns = [
        F.expr(
            f"get(cells, int(array_position(header_keys, {literal(key)})) - 1)"
        ).alias(name)
        for key, name in column_names.items()
    ]
    return derive(
        records, surplus_cells="slice(cells, size(header) + 1, size(cells))"
    ).select(*_BRONZE_COLUMNS, *cell_columns)


def unpivot_bronze(bronze: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Unpivot a bronze table to one row per cell, with the cell's position in the source file."""
    quoted_columns = [
        "`" + name.replace("`", "``") + "`" for name in column_names.values()
    ]
    cells_by_key = F.map_from_arrays(
        F.expr(array_literal(column_names)), F.array(*quoted_columns)
    ).cast("map<string,string>")
    cells_expr = (
        f"array_compact(transform({_HEADER_KEYS}, key -> by_key[key])) || surplus_cells"
    )
    with_cell_map = bronze.select(*_BRONZE_COLUMNS, cells_by_key.alias("by_key"))
    exploded = project(with_cell_map, "*", f"posexplode({cells_expr}) AS (place, cell)")
    named_cells = derive(
        exploded, column_no="place + 1", column_name="get(header, place)"
    )
    return project(
        named_cells,
        "file_id",
        "record_no",
        "column_no",
        SOURCE_COLUMN,
        "column_name",
        "cell",
    )


def _build_header_mappings(data_dictionary: DataFrame) -> DataFrame:
    """Build a map from header name to its latest data dictionary entry for each source."""
    entries = data_dictionary.filter("kind = 'mapping' AND source_field IS NOT NULL")
    latest_entries = last_by(entries, [SOURCE_COLUMN, "source_field"], ["entry_id"])
    mapping_expr = "map_from_entries(collect_list(struct(source_field, struct(category_field, term, unit))))"
    return aggregate(latest_entries, [SOURCE_COLUMN], mapping=mapping_expr)


def validate_figures(records: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Unpivot records to one row per figure using the data dictionary, adding any rejection ``reason``.

    A record with the wrong cell count or no mapped values produces a single rejected row.
    """
    mapped = evaluate_once(
        lookup_join(
            records, _build_header_mappings(data_dictionary), [SOURCE_COLUMN], "left"
        ),
        roles="transform(header, (name, i) -> struct(i + 1 AS column_no, mapping[name] AS entry))",
    )

    def build_cell_expr(field: str) -> str:
        return f"trim(get(cells, int(array_position(roles.entry.category_field, '{field}')) - 1))"

    with_release_fields = evaluate_once(
        mapped,
        publisher_code=build_cell_expr("publisher_code"),
        release_code=build_cell_expr("release_code"),
        release_time=parse_utc(build_cell_expr("release_time")),
        is_whole="size(cells) = size(header)",
    )
    value_mappings = "filter(roles, role -> is_whole AND role.entry.category_field = 'release_field_value')"
    figures = derive(
        project(with_release_fields, "*", f"inline_outer({value_mappings})"),
        release_field="entry.term",
        release_field_value=parse_decimal(
            "replace(trim(get(cells, column_no - 1)), ',', '')"
        ),
        release_field_value_unit="entry.unit",
    )
    reason = first_matching_reason(
        wrong_cell_count="NOT is_whole",
        no_mapped_value="column_no IS NULL",
        no_code="coalesce(publisher_code, '') = '' OR coalesce(release_code, '') = ''",
        incomplete_mapping="coalesce(release_field, '') = '' OR coalesce(release_field_value_unit, '') = ''",
        bad_time="release_time IS NULL",
        bad_value="release_field_value IS NULL",
    )
    validated = derive(figures, reason=reason).drop(
        "header_keys", "mapping", "roles", "entry", "is_whole"
    )
    return derive(
        validated,
        header="nvl2(reason, header, NULL)",
        cells="nvl2(reason, cells, NULL)",
    )


def get_latest_figures(validated: DataFrame) -> DataFrame:
    """Return the latest valid figures as category rows with ``file_id``. Later files supersede earlier ones."""
    order_by = ["file_id", "record_no", "column_no"]
    columns = [
        "publisher_code",
        "release_field_value",
        "release_field_value_unit",
        "fetched_at AS ingestion_time",
    ]
    latest_figures = last_by(
        project(validated.filter("reason IS NULL"), *FIGURE_KEY, *order_by, *columns),
        FIGURE_KEY,
        order_by,
    )
    return to_category_events(
        latest_figures, ECONOMIC_DATA, "file_id", component_instance_name=MACRO_LOADER
    )
