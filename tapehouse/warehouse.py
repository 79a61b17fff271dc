"""Warehouse layers: bronze (raw text), silver (validated category rows), gold (star schema) and data marts."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BOOK_LEVELS,
    ECONOMIC_DATA,
    INDICATORS,
    INSTRUMENT_KEY,
    SOURCE_COLUMN,
    TICKS,
    EventCategory,
)
from tapehouse.functions.clock import plus_seconds, utc_date
from tapehouse.functions.codes import safe_folder_name, resolve_scope_topic
from tapehouse.functions.sqltext import array_literal, literal
from tapehouse.operators.bars import OHLCV_COLUMNS, candles
from tapehouse.operators.dimensions import (
    DIM_DATE,
    DIM_INSTRUMENT,
    DIM_INTERVAL,
    DIM_RELEASE,
    DIM_SOURCE_SYSTEM,
    Dimension,
    with_dimension_keys,
    with_surrogate_keys,
)
from tapehouse.operators.rows import (
    deduplicate_by_id,
    derive,
    deduplicate_events,
    last_by,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.operators.screening import split_valid_invalid
from tapehouse.runtime import concurrently, materialize
from tapehouse.sources.table import (
    MicroBatch,
    Layout,
    Table,
    replace_all,
    warehouse_layout,
)
from tapehouse.streaming.repeats import DeduplicatingTable

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
MART = "mart"
FORMER_MEMBERS = "former_members"
LOAD_COLUMNS = ("time_ingested", "source_table_name", "platform_worker_name")

CANDLE_FACT = "fact_candles"
CANDLE_COLUMNS = ("candle_end_time", *OHLCV_COLUMNS, "open_interest")


class Fact(NamedTuple):
    """Fact table definition for a category: table name, subject dimension and retained columns."""

    table: str
    subject: Dimension
    columns: tuple[str, ...]


_MEASURES = ("price", "size", "open_interest")
FACTS = {
    TICKS.topic: Fact(
        "fact_derivatives_tick",
        DIM_INSTRUMENT,
        (*INSTRUMENT_KEY, "tick_time", *_MEASURES),
    ),
    BOOK_LEVELS.topic: Fact(
        "fact_derivatives_l2",
        DIM_INSTRUMENT,
        (*INSTRUMENT_KEY, "l2_time", "side", "level", *_MEASURES),
    ),
    ECONOMIC_DATA.topic: Fact(
        "fact_economic_release", DIM_RELEASE, ECONOMIC_DATA.identity
    ),
}


def without_superseded(valid_df: DataFrame, category: EventCategory) -> DataFrame:
    """Deduplicate events, keeping the first arrival of a market event or the latest revision of a figure or indicator."""
    if category is INDICATORS:
        normalized_df = derive(
            valid_df, indicator_scope=resolve_scope_topic("indicator_scope")
        )
        return last_by(
            normalized_df,
            ["category_schema_ref", "indicator_scope", "indicator_name"],
            ["arrival_id"],
        )
    if category is ECONOMIC_DATA:
        return last_by(valid_df, [*category.unique_key, SOURCE_COLUMN], ["arrival_id"])
    return deduplicate_events(valid_df)


class Warehouse:
    """A single run of a load job against the warehouse at ``root``.

    Args:
        worker: Job name, recorded in the audit columns of every row written.
        rebuild: Overwrite entire tables. Otherwise a load overwrites only the affected
            partitions, and dimensions retain members that other partitions may reference.
    """

    def __init__(
        self, spark: SparkSession, root: str, worker: str, rebuild: bool = False
    ):
        self.spark = spark
        self.root = root
        self._worker = worker
        self._rebuild = rebuild
        self._started = literal(datetime.now(UTC))

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", layout)

    def silver_table(self, category: EventCategory) -> Table:
        return self.table(
            SILVER, category.topic, warehouse_layout(category.time, category.sort_key)
        )

    def dimensions(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.table(GOLD, dimension.table).read()
            for dimension in dimensions
        }

    def load_silver(self, validated_df: DataFrame, category: EventCategory) -> Table:
        """Load valid store rows into the category's silver table and invalid rows into its quarantine table."""
        valid_df, invalid_df = split_valid_invalid(validated_df)
        deduplicated_df = derive(
            without_superseded(valid_df, category),
            ingestion_time_historical_store=self._started,
        )
        return self._load(
            self.silver_table(category),
            deduplicated_df,
            f"store.{category.table}",
            deduplicate_by_id(invalid_df),
        )

    def merge_silver(
        self,
        validated_df: DataFrame,
        category: EventCategory,
        source_table: str,
        batch: MicroBatch,
    ) -> Table:
        """Merge a batch of validated market events into silver, with the same result as loading all batches at once.

        New events are appended. A partition is rewritten only if a duplicate of one of its events has a lower arrival ID.
        """
        table = self.silver_table(category)
        if table.holds(batch):
            return table
        valid_df, invalid_df = split_valid_invalid(validated_df)
        quarantine_table = DeduplicatingTable(
            self.spark,
            table.unqualified().path,
            Layout(table.layout.partitions),
            "arrival_id",
        )
        quarantine_table.append(
            self.stamped(deduplicate_by_id(invalid_df), source_table)
        )
        events = self.stamped(
            derive(
                deduplicate_events(valid_df),
                ingestion_time_historical_store=self._started,
            ),
            source_table,
        )
        partitions_to_rewrite: set[str] = set()
        if table.exists():
            existing_df = project(
                table.read(),
                "event_ref",
                holder="arrival_id",
                held_in=table.layout.partition_name,
            )
            upserts_df = materialize(
                events.join(existing_df, "event_ref", "left").filter(
                    "holder IS NULL OR arrival_id < holder"
                )
            )
            partitions_to_rewrite = {
                name
                for (name,) in project(upserts_df, "held_in")
                .dropna()
                .distinct()
                .collect()
            }
            unchanged_df = (
                table.read_partitions(partitions_to_rewrite).join(
                    upserts_df, "event_ref", "left_anti"
                )
                if partitions_to_rewrite
                else None
            )
            events = union_by_name([project(upserts_df, *events.columns), unchanged_df])
        return table.publish(table.stage(events), partitions_to_rewrite, batch)

    def load_silver_reports(self, figures: DataFrame, invalid_df: DataFrame) -> Table:
        """Load figures from downloaded macro reports and quarantine their invalid records and cells."""
        table = self.table(
            SILVER,
            "macro_reports",
            warehouse_layout(ECONOMIC_DATA.time, ECONOMIC_DATA.sort_key),
        )
        output_dfs = [
            self.stamped(df, "lake.macro_files") for df in (figures, invalid_df)
        ]
        replace_all(*zip((table, table.unqualified()), output_dfs, strict=True))
        return table

    def load_silver_listing(self, current_df: DataFrame, name: str) -> Table:
        """Overwrite the silver copy of a slowly changing table with its current row versions."""
        return self.table(SILVER, name).replace(
            self.stamped(current_df, f"store.{name}")
        )

    def load_dimension(
        self, dimension: Dimension, members: DataFrame, source_table: str
    ) -> Table:
        """Load a dimension from its current members, which come from ``source_table``."""
        table = self.table(GOLD, dimension.table, Layout(order=[dimension.key]))
        existing_df = table.read_before()
        natural_key = dimension.natural_key
        # Never reassign a surrogate key to another member: facts may still reference one dropped by a rebuild.
        former_members_table = self.table(FORMER_MEMBERS, dimension.table)
        assigned_keys_df = (
            None
            if existing_df is None
            else union_by_name([existing_df, former_members_table.read_before()])
        )
        dimension_df = self.stamped(
            with_surrogate_keys(members, dimension, assigned_keys_df), source_table
        )
        if existing_df is not None:
            missing_members = lookup_join(
                existing_df, members, natural_key, "left_anti"
            )
            if not self._rebuild:
                dimension_df = union_by_name([dimension_df, missing_members])
            elif not missing_members.isEmpty():
                former_members_table.append(missing_members)
        return table.replace(dimension_df)

    def load_fact(
        self,
        events: DataFrame,
        category: EventCategory,
        source_table: str,
        invalid_df: DataFrame | None = None,
    ) -> Table:
        """Load a category's fact table from valid events, looking up keys in the stored dimensions."""
        return self._load(*self._facts(events, category), source_table, invalid_df)

    def replace_fact(
        self,
        events: DataFrame,
        category: EventCategory,
        source_table: str,
        *extra_columns: str,
    ) -> Table:
        """Overwrite a category's entire fact table with ``events``, also retaining ``extra_columns``."""
        table, facts = self._facts(events, category, *extra_columns)
        return table.replace(self.stamped(facts, source_table))

    def load_candles(self, trades: DataFrame, source_table: str) -> Table:
        """Build and load candles from valid ticks for every interval in the stored interval dimension."""
        intervals = project(
            self.table(GOLD, DIM_INTERVAL.table).read(),
            "duration_seconds",
            DIM_INTERVAL.key,
        ).collect()
        durations, interval_keys = zip(*sorted(intervals), strict=True)
        bars = derive(
            candles(trades, durations),
            candle_end_time="bar_end_time",
            date=utc_date("bar_end_time"),
            interval_key=f"map_from_arrays({array_literal(durations)}, {array_literal(interval_keys)})[duration_seconds]",
        )
        keyed_df = with_dimension_keys(
            bars, self.dimensions(DIM_DATE, DIM_INSTRUMENT, DIM_SOURCE_SYSTEM)
        )
        keys = [
            DIM_DATE.key,
            DIM_INSTRUMENT.key,
            DIM_SOURCE_SYSTEM.key,
            DIM_INTERVAL.key,
        ]
        facts = project(
            keyed_df, *keys, *INSTRUMENT_KEY, "duration_seconds", *CANDLE_COLUMNS
        )
        # Partition candles by start month to align with their ticks. A month's last candle ends
        # in the next month, and loading it must not overwrite that month's partition.
        start_time_expr = plus_seconds("candle_end_time", "-duration_seconds")
        layout = warehouse_layout(
            start_time_expr, ["duration_seconds", DIM_INSTRUMENT.key, "candle_end_time"]
        )
        return self._load(self.table(GOLD, CANDLE_FACT, layout), facts, source_table)

    def load_candle_mart(self, source: str, seconds: int, name: str) -> Table:
        """Overwrite a mart with the gold-layer candles for one source and interval."""
        predicate = f"source = {safe_folder_name(literal(source))} AND duration_seconds = {literal(seconds)}"
        intervals = self.table(GOLD, DIM_INTERVAL.table).read()
        labels = project(
            intervals,
            DIM_INTERVAL.key,
            interval_label="interval_value || '_' || interval_unit",
        )
        labelled_df = (
            self.table(GOLD, CANDLE_FACT)
            .read()
            .filter(predicate)
            .join(labels, DIM_INTERVAL.key)
        )
        mart_df = project(
            labelled_df,
            DIM_DATE.key,
            DIM_INSTRUMENT.key,
            "symbol_code",
            *CANDLE_COLUMNS,
            "interval_label",
        )
        table = self.table(
            MART, name, Layout(order=[DIM_INSTRUMENT.key, "candle_end_time"])
        )
        return table.replace(self.stamped(mart_df, f"{GOLD}.{CANDLE_FACT}"))

    def stamped(self, df: DataFrame, source_table: str) -> DataFrame:
        audit_values = (self._started, literal(source_table), literal(self._worker))
        return derive(df, **dict(zip(LOAD_COLUMNS, audit_values, strict=True)))

    def _facts(
        self, events: DataFrame, category: EventCategory, *extra_columns: str
    ) -> tuple[Table, DataFrame]:
        name, subject, columns = FACTS[category.topic]
        columns = [*columns, *extra_columns, "arrival_id"]
        dated_df = project(events, "event_ref", *columns, date=utc_date(category.time))
        keyed_df = with_dimension_keys(
            dated_df, self.dimensions(DIM_DATE, subject, DIM_SOURCE_SYSTEM)
        )
        table = self.table(
            GOLD, name, warehouse_layout(category.time, [subject.key, category.time])
        )
        return table, project(
            keyed_df,
            "event_ref",
            DIM_DATE.key,
            subject.key,
            DIM_SOURCE_SYSTEM.key,
            *columns,
        )

    def _load(
        self,
        table: Table,
        df: DataFrame,
        source_table: str,
        invalid_df: DataFrame | None = None,
    ) -> Table:
        targets = [(table, df)]
        if invalid_df is not None:
            targets.append(
                (table.unqualified(Layout(table.layout.partitions)), invalid_df)
            )
        staging_tasks = [
            partial(target.stage, self.stamped(output_df, source_table))
            for target, output_df in targets
        ]
        staged_loads = concurrently(self.spark, *staging_tasks)
        # Overwrite every partition with valid incoming rows in both tables, so a row whose validity
        # changed leaves no stale copy in the other table. In partitions where the load has only
        # invalid rows (e.g. a row with a wrong date), move just those rows and preserve the rest.
        valid_partitions = staged_loads[0].partitions
        invalid_only_partitions = (
            staged_loads[-1].partitions - staged_loads[0].partitions
        )
        for (target, _), load in zip(targets, staged_loads, strict=True):
            if not self._rebuild and invalid_only_partitions & target.partitions():
                existing_df = target.read_partitions(invalid_only_partitions)
                load += target.stage(
                    project(
                        existing_df.join(invalid_df, "arrival_id", "left_anti"),
                        *existing_df.columns,
                    )
                )
            target.publish(
                load,
                (
                    target.partitions()
                    if self._rebuild
                    else valid_partitions | invalid_only_partitions
                ),
            )
        return table
