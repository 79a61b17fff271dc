"""Data-quality checks on the store's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BASE_CATEGORIES,
    CATEGORIES,
    ECONOMIC_DATA,
    INSTRUMENT_KEY,
    RELEASE_KEY,
    TICKS,
    EventCategory,
)
from tapehouse.functions.clock import parse_iso_datetime
from tapehouse.functions.sqltext import literal, is_in
from tapehouse.operators import audits, books
from tapehouse.operators.rows import project, union_by_name
from tapehouse.operators.screening import Glossary, screen_events
from tapehouse.runtime import resolve_job_folder
from tapehouse.sources.inputs import read
from tapehouse.sources.table import output_table
from tapehouse.store import RealtimeStore

STATUS_FIELDS = (
    "exchange_code",
    "symbol_type",
    "price_unit",
    "size_unit",
    "open_interest_unit",
)

Check = Callable[[DataFrame, EventCategory], DataFrame]

# Foreign key relationships: (child table, child row filter, parent table, join key).
_RELATIONSHIPS = (
    ("book_levels", "true", "ticks", INSTRUMENT_KEY),
    ("ticks", "true", "derivative_symbols", INSTRUMENT_KEY),
    (
        "indicators",
        f"NOT {is_in('indicator_scope', ECONOMIC_DATA.scopes)}",
        "ticks",
        INSTRUMENT_KEY,
    ),
    ("economic_data", "true", "economic_releases", RELEASE_KEY),
)


def _run_check_per_table(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[EventCategory],
    check: Check,
) -> DataFrame:
    reports = {
        category.table: check(read(spark, data_dir, category.table), category)
        for category in categories
    }
    return union_by_name(
        project(report, f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing or unusable value, per table and required field."""
    return _run_check_per_table(
        spark, data_dir, CATEGORIES, audits.required_field_violations
    )


def check_enum_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values not allowed by the glossary. Adding a value or field only requires a data dictionary entry."""
    glossary = Glossary(read(spark, data_dir, "data_dictionary"))
    return _run_check_per_table(
        spark,
        data_dir,
        CATEGORIES,
        lambda df, _: audits.find_domain_violations(df, glossary),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each table's declared unique key, distinguishing duplicates from conflicting rows."""
    return _run_check_per_table(spark, data_dir, CATEGORIES, audits.key_repeats)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orphan keys of each relationship in the data model."""
    return union_by_name(
        project(
            audits.find_orphan_keys(
                read(spark, data_dir, child).filter(condition),
                read(spark, data_dir, parent),
                join_key,
            ),
            child_table=literal(child),
            parent_table=literal(parent),
            source_system_name=join_key[0],
            publisher_code="publisher_code" if "publisher_code" in join_key else "''",
            identifier=join_key[-1],
            orphan_rows="orphan_rows",
            first_arrival_id="first_arrival_id",
        )
        for child, condition, parent, join_key in _RELATIONSHIPS
    )


def audit_event_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each event reference and list rows where it differs from the producer-assigned value."""
    return _run_check_per_table(spark, data_dir, BASE_CATEGORIES, audits.wrong_refs)


def unqualified_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that fail warehouse validation, by table, source, day and reason."""
    glossary = Glossary(read(spark, data_dir, "data_dictionary"))

    def count_failures(df: DataFrame, category: EventCategory) -> DataFrame:
        return audits.count_failures_by_day(
            screen_events(
                df, category, read(spark, data_dir, category.listing), glossary
            )
        )

    return _run_check_per_table(spark, data_dir, BASE_CATEGORIES, count_failures)


def missing_rate_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.02,
) -> DataFrame:
    """Compute missing-value rates for tick status fields and write an alert for each threshold breach."""
    computed_rates = audits.missing_rates(
        read(spark, data_dir, "ticks"), STATUS_FIELDS, threshold
    )
    stored_rates = (
        output_table(spark, out_dir, "missing_rates").replace(computed_rates).read()
    )
    output_table(spark, out_dir, "missing_rate_alerts").replace(
        stored_rates.filter("breach")
    )
    return stored_rates


def decode_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tick and macro values to base units so they are comparable across sources."""

    def convert_units(df: DataFrame, category: EventCategory) -> DataFrame:
        return audits.convert_to_base_units(
            df,
            [name for name in category.columns if f"{name}_unit" in category.columns],
        )

    return _run_check_per_table(spark, data_dir, [TICKS, ECONOMIC_DATA], convert_units)


def validate_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every timestamp at which a side of a stored order book had out-of-order prices or a missing level."""
    return books.faulty_sides(read(spark, data_dir, "book_levels"))


def check_derived_references(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "2025-03-03",
    store: str | None = None,
) -> DataFrame:
    """Find derived-table rows with no source tick at or after ``since``, such as those orphaned by retention.

    By default, the derived tables are first built from the full input. If ``store`` is the path
    to an existing store, its tables are checked without being rebuilt.
    """
    ticks = read(spark, [store, data_dir] if store else data_dir, "ticks")
    realtime_store = RealtimeStore(
        spark, store or resolve_job_folder(spark, out_dir, "derived_tables")
    )
    if not store:
        realtime_store.rebuild(
            ticks,
            read(spark, data_dir, "book_levels"),
            read(spark, data_dir, "indicators"),
        )
    return realtime_store.orphans(
        ticks.filter(f"tick_time >= {literal(parse_iso_datetime(since))}")
    )
