"""Per-table data quality reports. Redelivered rows are counted once unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tapehouse.categories import INDICATORS, SOURCE_COLUMN, EventCategory
from tapehouse.functions.clock import utc_date
from tapehouse.functions.codes import event_ref, unit_amount, unit_name
from tapehouse.functions.numbers import all_finite
from tapehouse.functions.sqltext import literal, over
from tapehouse.operators.rows import (
    aggregate,
    deduplicate_by_id,
    derive,
    lookup_join,
    project,
    unpivot,
)
from tapehouse.operators.screening import Glossary


def _is_missing_or_invalid(field: StructField) -> str:
    checks_by_type = {
        "string": f"trim({field.name}) = ''",
        "double": f"NOT {all_finite(field.name)}",
    }
    return f"({field.name} IS NULL OR {checks_by_type.get(field.dataType.typeName(), 'false')})"


def required_field_violations(rows: DataFrame, category: EventCategory) -> DataFrame:
    """Count null, blank or non-finite values for each required field."""
    required_fields = [field for field in category.schema if not field.nullable]
    # Use a bitmask with one bit per field so deduplication shuffles two numbers instead of whole rows.
    bitmask = " + ".join(
        f"IF({_is_missing_or_invalid(field)}, {1 << bit}, 0)"
        for bit, field in enumerate(required_fields)
    )
    deduplicated = project(rows, "arrival_id", faults=bitmask).distinct()
    field_aggs = {
        field.name: f"""struct(count_if(faults & {1 << bit} > 0) AS violations,
            min(IF(faults & {1 << bit} > 0, arrival_id, NULL)) AS first_arrival_id)"""
        for bit, field in enumerate(required_fields)
    }
    totals = aggregate(deduplicated, [], row_count="count(*)", **field_aggs)
    unpivoted = unpivot(
        totals,
        ["row_count"],
        ["column_name", "found"],
        {name: [name] for name in field_aggs},
    )
    return project(unpivoted, "column_name", "row_count", "found.*")


def find_domain_violations(rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Return each value the glossary does not allow, with its row count and first and last ingestion times."""
    checked, conditions = glossary.violations(rows, glossary.governed(rows))
    conditions = conditions or {SOURCE_COLUMN: "false"}
    bad_value_exprs = {
        name: [f"IF({condition}, string({name}), NULL)"]
        for name, condition in conditions.items()
    }
    invalid_rows = checked.filter(" OR ".join(conditions.values()))
    unpivoted = unpivot(
        invalid_rows,
        ["arrival_id", "ingestion_time"],
        ["column_name", "bad_value"],
        bad_value_exprs,
    )
    return aggregate(
        unpivoted.filter("bad_value IS NOT NULL"),
        ["column_name", "bad_value"],
        row_count="count(DISTINCT arrival_id)",
        first_seen="min(ingestion_time)",
        last_seen="max(ingestion_time)",
    )


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``children`` that are missing from ``parents``, with their row counts."""
    orphans = lookup_join(
        project(children, *join_keys, "arrival_id"),
        project(parents, *join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return aggregate(
        orphans,
        join_keys,
        orphan_rows="count(DISTINCT arrival_id)",
        first_arrival_id="min(arrival_id)",
    )


def key_repeats(rows: DataFrame, category: EventCategory) -> DataFrame:
    """Count duplicate and conflicting unique keys per source and identifier, including redeliveries."""
    value_column = category.value if category is INDICATORS else category.ref
    key_columns = [
        category.time,
        SOURCE_COLUMN,
        *[name for name in category.unique_key if name != category.time],
    ]
    key_counts = aggregate(
        rows,
        key_columns,
        uses="count(*)",
        conflicts=f"min({value_column}) != max({value_column})",
    )
    return aggregate(
        key_counts,
        [SOURCE_COLUMN, f"{category.identifier} AS identifier"],
        row_count="sum(uses)",
        key_count="count(*)",
        repeated_keys="count_if(uses > 1)",
        conflicting_keys="count_if(conflicts)",
        max_rows_per_key="max(uses)",
    )


def wrong_refs(rows: DataFrame, category: EventCategory) -> DataFrame:
    """Return rows whose ``event_ref`` does not match the hash of their values."""
    refs = project(rows, "arrival_id", "event_ref", expected_ref=event_ref(category))
    return refs.filter("NOT event_ref <=> expected_ref").distinct()


def count_failures_by_day(screened: DataFrame) -> DataFrame:
    """Count validation failures by source, ingestion date and reason, with their share of the rows checked."""
    group_keys = [SOURCE_COLUMN, "ingestion_date"]
    rows = derive(
        screened,
        ingestion_date=utc_date("ingestion_time"),
        reasons="array_join(reasons, ',')",
    )
    counts = aggregate(
        rows, [*group_keys, "reasons"], row_count="count(DISTINCT arrival_id)"
    )
    counts = derive(counts, checked_rows=f"sum(row_count) {over(group_keys)}")
    exploded = derive(counts, reason="explode(split(reasons, ','))")
    failures = aggregate(
        exploded,
        [*group_keys, "reason"],
        failed_rows="sum(row_count)",
        checked_rows="max(checked_rows)",
    )
    return derive(failures, failed_share="failed_rows / checked_rows")


def missing_rates(
    rows: DataFrame, fields: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the share of values that are null, blank or the word "missing" per source, day and field."""
    flags = {
        name: rf"coalesce({name} RLIKE r'^ *(?i:missing)? *\z', true)"
        for name in fields
    }
    deduplicated = project(
        rows,
        "arrival_id",
        SOURCE_COLUMN,
        ingestion_date=utc_date("ingestion_time"),
        **flags,
    ).distinct()
    group_keys = [SOURCE_COLUMN, "ingestion_date"]
    counts = aggregate(
        deduplicated,
        group_keys,
        row_count="count(*)",
        **{name: f"count_if({name})" for name in fields},
    )
    unpivoted = unpivot(
        counts,
        [*group_keys, "row_count"],
        ["field", "missing_rows"],
        {name: [name] for name in fields},
    )
    rates = project(
        unpivoted,
        *group_keys,
        "field",
        "row_count",
        "missing_rows",
        missing_share="missing_rows / row_count",
    )
    return derive(rates, breach=f"missing_share > {literal(threshold)}")


def convert_to_base_units(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` and scale each non-null value by the amount in its ``_unit`` column."""
    deduplicated = deduplicate_by_id(
        project(rows, "arrival_id", *fields, *[f"{name}_unit" for name in fields])
    )
    value_exprs = {name: [f"double({name})", f"{name}_unit"] for name in fields}
    values = unpivot(
        deduplicated, ["arrival_id"], ["field", "raw_value", "unit"], value_exprs
    ).filter("raw_value IS NOT NULL")
    decoded = derive(values, amount=unit_amount("unit"), unit_name=unit_name("unit"))
    return derive(
        decoded, base_value=f"IF({all_finite('raw_value')}, raw_value * amount, NULL)"
    )
