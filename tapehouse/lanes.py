"""Pipelines that load ticks from the store and downloaded reports into the warehouse via the data lake."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tapehouse import maintenance
from tapehouse.categories import ECONOMIC_DATA, SOURCE_COLUMN, TICKS
from tapehouse.functions.clock import parse_iso_datetime, utc_date
from tapehouse.functions.codes import safe_folder_name
from tapehouse.functions.numbers import truncate_to_long
from tapehouse.operators import dimensions, macro
from tapehouse.operators.rows import aggregate, derive, last_by, project, union_by_name
from tapehouse.operators.screening import Glossary, screen_events, split_valid_invalid
from tapehouse.runtime import concurrently, reused
from tapehouse.sources.table import (
    MicroBatch,
    Layout,
    Table,
    store_layout,
    warehouse_layout,
)
from tapehouse.streaming.repeats import DeduplicatingTable
from tapehouse.warehouse import BRONZE, GOLD, SILVER, Warehouse

STORE, LAKE = "store", "lake"

_DELIVERIES = "deliveries"
_SOURCE_LAYOUT = Layout({"source": safe_folder_name(SOURCE_COLUMN)}, ["file_id"])


class TickPipeline:
    """Load ticks from a short-retention store into a permanent lake archive, then into the silver history.

    Each row carries the ``delivery`` number of the batch that wrote it to the store. Every table
    tracks the last batch it committed, so all steps are idempotent.
    """

    def __init__(
        self, warehouse: Warehouse, symbols_df: DataFrame, dictionary_df: DataFrame
    ):
        self._warehouse = warehouse
        self._screen = partial(
            screen_events,
            category=TICKS,
            listing=symbols_df,
            glossary=Glossary(dictionary_df),
        )
        self.store = warehouse.table(STORE, TICKS.table, store_layout(TICKS))
        self.lake = warehouse.table(
            LAKE,
            TICKS.table,
            Layout({"delivery": "delivery", **_SOURCE_LAYOUT.partitions}),
        )
        self.history = warehouse.silver_table(TICKS)

    def receive(self, ticks_df: DataFrame) -> None:
        """Append ticks not previously ingested to the store, preserving duplicates within the batch."""
        self._back_up()
        batch = MicroBatch(_DELIVERIES, self.store.last_batch(_DELIVERIES).number + 1)
        new_df = maintenance.find_missing_rows(ticks_df, self.lake)
        self.store.append(derive(new_df, delivery=f"{batch.number}L"), batch)

    def run_round(self, as_of: str | datetime, retention_days: int) -> None:
        """Archive new rows to the lake and update the history before expiring the store's old partitions."""
        self._back_up()
        self.update_history()
        midnight = parse_iso_datetime(as_of).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        maintenance.expire(
            self.store,
            TICKS.date,
            TICKS.time,
            midnight - timedelta(days=retention_days),
        )

    def update_history(self) -> None:
        """Incrementally merge new lake rows into the history, or backfill it in full if it does not exist."""
        validated_df = self._screen(
            self._unseen(self.lake, self.history).drop("delivery", "source")
        )
        self._warehouse.merge_silver(
            validated_df,
            TICKS,
            f"{LAKE}.{TICKS.table}",
            self.lake.last_batch(_DELIVERIES),
        )

    def census(self) -> DataFrame:
        """Return lake and store row counts, plus history event count and volume, per source and tick date."""
        tables = {
            "lake_rows": self.lake,
            "store_rows": self.store,
            "history_events": self.history,
        }
        combined_df = union_by_name(
            project(
                table.read(),
                SOURCE_COLUMN,
                "size",
                tick_date=utc_date(TICKS.time),
                counts_as=f"'{name}'",
            )
            for name, table in tables.items()
        )
        count_exprs = {name: f"count_if(counts_as = '{name}')" for name in tables}
        volume_expr = (
            f"try_sum(IF(counts_as = 'history_events', {truncate_to_long('size')}, 0))"
        )
        return aggregate(
            combined_df,
            [SOURCE_COLUMN, TICKS.date],
            **count_exprs,
            history_volume=volume_expr,
        )

    def _back_up(self) -> None:
        latest_batch = self.store.last_batch(_DELIVERIES)
        if not self.lake.holds(latest_batch):
            self.lake.append(
                self._unseen(self.store, self.lake).drop(TICKS.date), latest_batch
            )

    @staticmethod
    def _unseen(source: Table, target: Table) -> DataFrame:
        return source.read(f"delivery > {target.last_batch(_DELIVERIES).number}")


class MacroPipeline:
    """Load downloaded reports through the lake (files), bronze (raw records), silver (figures) and gold (facts)."""

    def __init__(
        self, warehouse: Warehouse, dictionary_df: DataFrame, releases_df: DataFrame
    ):
        self._warehouse = warehouse
        self._dictionary = dictionary_df
        self._releases = releases_df
        self.lake = self._once_per_file(LAKE, "macro_files")
        self.bronze = self._once_per_file(BRONZE, "macro_records")
        monthly_layout = warehouse_layout(ECONOMIC_DATA.time, ECONOMIC_DATA.sort_key)
        self.silver = warehouse.table(SILVER, "macro_figures", monthly_layout)
        self._loaded = warehouse.table(LAKE, "loaded_macro_files")

    def load_files(self, files_df: DataFrame) -> None:
        """Load new files through to silver. Each step is idempotent, and later files override earlier figures."""
        if self._loaded.exists():
            files_df = files_df.join(self._loaded.read(), "file_id", "left_anti")
        add_audit_columns = self._warehouse.stamped
        ids_df = project(files_df, "file_id")
        landed_df = (
            self.lake.append(files_df).read().join(ids_df, "file_id", "left_semi")
        )
        records_df = (
            self.bronze.append(macro.parse_csv_records(landed_df))
            .read()
            .join(ids_df, "file_id", "left_semi")
            .drop("source")
        )
        empty_files_df = derive(
            landed_df.join(records_df.filter("record_no = 1"), "file_id", "left_anti"),
            reason="'no_records'",
        )
        with reused(
            macro.validate_figures(records_df, self._dictionary)
        ) as validated_df:
            source_table = f"{BRONZE}.macro_records"
            figures_df = macro.get_latest_figures(validated_df)
            invalid_df = validated_df.filter("reason IS NOT NULL")
            concurrently(
                self._warehouse.spark,
                partial(
                    maintenance.merge_by_key,
                    self.silver,
                    add_audit_columns(figures_df, source_table),
                    macro.FIGURE_KEY,
                    "file_id",
                ),
                partial(
                    self._once_per_file(SILVER, "macro_figures_unqualified").append,
                    add_audit_columns(invalid_df, source_table),
                ),
                partial(
                    self._once_per_file(BRONZE, "macro_records_unqualified").append,
                    empty_files_df,
                ),
            )
        self._loaded.append(ids_df)

    def load_fact(self, streamed_df: DataFrame) -> Table:
        """Load the release fact table from silver, preferring valid figures from files over streamed ones."""
        warehouse = self._warehouse
        columns = ["event_ref", *ECONOMIC_DATA.identity]
        file_figures_df = project(
            self.silver.read(), *columns, "ingestion_time", "file_id"
        )
        validated_df = screen_events(
            file_figures_df, ECONOMIC_DATA, self._releases, Glossary(self._dictionary)
        )
        valid_df, invalid_df = split_valid_invalid(validated_df)
        combined_df = union_by_name(
            [
                derive(valid_df, origin="'file'"),
                project(streamed_df, *columns, "arrival_id", origin="'stream'"),
            ]
        )
        source_tables = f"{SILVER}.macro_figures,{SILVER}.{ECONOMIC_DATA.topic}"
        with reused(
            last_by(combined_df, macro.FIGURE_KEY, ["origin = 'file'"])
        ) as figures_df:
            dimension_members = {
                dimensions.DIM_DATE: dimensions.build_date_members(
                    project(figures_df, time=ECONOMIC_DATA.time)
                ),
                dimensions.DIM_SOURCE_SYSTEM: dimensions.build_source_members(
                    self._releases
                ),
                dimensions.DIM_RELEASE: dimensions.build_release_members(
                    self._releases
                ),
            }
            load_tasks = [
                partial(warehouse.load_dimension, *item, source_tables)
                for item in dimension_members.items()
            ]
            quarantine = warehouse.table(GOLD, "macro_figures_unqualified")
            concurrently(
                warehouse.spark,
                *load_tasks,
                partial(
                    quarantine.replace, warehouse.stamped(invalid_df, source_tables)
                ),
            )
            return warehouse.replace_fact(
                figures_df, ECONOMIC_DATA, source_tables, "origin", "file_id"
            )

    def _once_per_file(self, layer: str, name: str) -> Table:
        return DeduplicatingTable(
            self._warehouse.spark,
            self._warehouse.table(layer, name).path,
            _SOURCE_LAYOUT,
            "file_id",
        )
