"""Warehouse load jobs, per table or as a full rebuild. ``out_dir`` is the warehouse root directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import (
    BASE_CATEGORIES,
    BOOK_LEVELS,
    ECONOMIC_DATA,
    INDICATORS,
    INSTRUMENT_KEY,
    RELEASE_KEY,
    SOURCE_COLUMN,
    TICKS,
    EventCategory,
)
from tapehouse.functions.clock import MINUTE, parse_iso_datetime
from tapehouse.functions.codes import safe_folder_name
from tapehouse.functions.sqltext import literal
from tapehouse.lanes import MacroPipeline, TickPipeline
from tapehouse.operators import dimensions, macro
from tapehouse.operators.dimensions import (
    CANDLE_INTERVALS,
    DIM_DATE,
    DIM_INSTRUMENT,
    DIM_INTERVAL,
    DIM_RELEASE,
    DIM_SOURCE_SYSTEM,
)
from tapehouse.operators.ordered import build_id_range_predicates
from tapehouse.operators.rows import (
    aggregate,
    get_latest_versions,
    deduplicate_by_id,
    derive,
    project,
    union_by_name,
)
from tapehouse.operators.screening import (
    Glossary,
    screen_events,
    screen_indicators,
    split_valid_invalid,
)
from tapehouse.runtime import concurrently, reused, new_shared_path
from tapehouse.sources.inputs import read
from tapehouse.sources.table import Layout, Table
from tapehouse.warehouse import (
    BRONZE,
    FACTS,
    GOLD,
    LOAD_COLUMNS,
    MART,
    SILVER,
    Warehouse,
    without_superseded,
)

MART_SOURCE = "broker_web_stream"

Intervals = Sequence[tuple[int, str]]

_REFERENCE_TABLE_KEYS = {
    "derivative_symbols": INSTRUMENT_KEY,
    "economic_releases": RELEASE_KEY,
}
_METADATA_COLUMNS = (*LOAD_COLUMNS, "source", "event_month", "arrival_id")


class _Loader:
    """Loads raw tables from ``data_dir`` into a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        worker: str,
        rebuild: bool = False,
    ):
        self.warehouse = Warehouse(
            spark, out_dir or new_shared_path(spark, "warehouse"), worker, rebuild
        )
        self.raw = partial(read, spark, data_dir)
        self.together = partial(concurrently, spark)

    def screened(self, category: EventCategory) -> DataFrame:
        raw_df = self.raw(category.table)
        glossary = Glossary(self.raw("data_dictionary"))
        if category is INDICATORS:
            return screen_indicators(raw_df, glossary)
        return screen_events(raw_df, category, self.raw(category.listing), glossary)

    def silver(self, category: EventCategory) -> Table:
        return self.warehouse.load_silver(self.screened(category), category)

    def silver_listing(self, table_name: str) -> Table:
        return self.warehouse.load_silver_listing(
            get_latest_versions(
                self.raw(table_name), _REFERENCE_TABLE_KEYS[table_name]
            ),
            table_name,
        )

    def dates(self, categories: Sequence[EventCategory] = BASE_CATEGORIES) -> Table:
        event_times = union_by_name(
            project(self.raw(category.table), time=category.time)
            for category in categories
        )
        source_tables = ",".join(f"store.{category.table}" for category in categories)
        return self.warehouse.load_dimension(
            DIM_DATE, dimensions.build_date_members(event_times), source_tables
        )

    def sources(
        self,
        table_names: Sequence[str] = (
            *[category.table for category in BASE_CATEGORIES],
            *_REFERENCE_TABLE_KEYS,
        ),
    ) -> Table:
        members = dimensions.build_source_members(*map(self.raw, table_names))
        return self.warehouse.load_dimension(
            DIM_SOURCE_SYSTEM,
            members,
            ",".join(f"store.{name}" for name in table_names),
        )

    def instruments(self) -> Table:
        members = dimensions.build_instrument_members(self.raw("derivative_symbols"))
        return self.warehouse.load_dimension(
            DIM_INSTRUMENT, members, "store.derivative_symbols"
        )

    def releases(self) -> Table:
        members = dimensions.build_release_members(self.raw("economic_releases"))
        return self.warehouse.load_dimension(
            DIM_RELEASE, members, "store.economic_releases"
        )

    def intervals(self, intervals: Intervals) -> Table:
        members = dimensions.build_interval_members(self.warehouse.spark, intervals)
        return self.warehouse.load_dimension(DIM_INTERVAL, members, "configuration")

    def fact_inputs(
        self, category: EventCategory, *extra_steps: Callable[[], Table]
    ) -> tuple[DataFrame, DataFrame]:
        """Refresh the dimensions of a category's fact table and return its valid events and rejected rows."""
        load_entity_dim = (
            self.releases if category is ECONOMIC_DATA else self.instruments
        )
        steps = [
            partial(self.dates, [category]),
            partial(self.sources, [category.listing]),
            load_entity_dim,
            *extra_steps,
        ]
        valid_df, rejected_df = split_valid_invalid(
            self.together(partial(self.screened, category), *steps)[0]
        )
        events = project(
            valid_df, "event_ref", "arrival_id", *FACTS[category.topic].columns
        )
        return without_superseded(events, category), deduplicate_by_id(rejected_df)

    def fact(self, category: EventCategory) -> Table:
        events, rejected_df = self.fact_inputs(category)
        return self.warehouse.load_fact(
            events, category, f"store.{category.table}", rejected_df
        )

    def candles(self, intervals: Intervals) -> Table:
        trades, _ = self.fact_inputs(TICKS, partial(self.intervals, intervals))
        return self.warehouse.load_candles(trades, "store.ticks")

    def mart(self, source: str) -> Table:
        return self.warehouse.load_candle_mart(source, 5 * MINUTE, "candles_5m")


def _read_without_metadata(table: Table) -> DataFrame:
    return table.read().drop(*_METADATA_COLUMNS)


def load_macro_bronze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load macro CSV files as raw strings into one bronze table per source and return one row per cell."""
    loader = _Loader(spark, data_dir, out_dir, "load_macro_bronze")

    def load_source(
        records: DataFrame, source: str, table_name: str, header_keys: list[str]
    ) -> DataFrame:
        column_names = macro.build_bronze_column_names(header_keys)
        bronze_df = macro.to_bronze(
            records.filter(f"{SOURCE_COLUMN} = {literal(source)}"), column_names
        )
        return macro.unpivot_bronze(
            loader.warehouse.table(BRONZE, table_name).replace(bronze_df).read(),
            column_names,
        )

    with reused(macro.parse_csv_records(loader.raw("macro_files"))) as records:
        # Collect only the schemas to the driver: one row per source, with its column names.
        headers = project(
            records.filter("record_no = 1"), SOURCE_COLUMN, key="explode(header_keys)"
        )
        schemas = aggregate(
            headers,
            [SOURCE_COLUMN, f"{safe_folder_name(SOURCE_COLUMN)} AS label"],
            keys="collect_set(key)",
        ).collect()
        unpivoted_dfs = loader.together(
            *[partial(load_source, records, *schema) for schema in schemas]
        )
    return union_by_name(
        unpivoted_dfs or [macro.unpivot_bronze(macro.to_bronze(records, {}), {})]
    )


def load_macro_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot macro reports to one row per figure using the data dictionary. Later files override earlier ones."""
    loader = _Loader(spark, data_dir, out_dir, "load_macro_silver")
    records = macro.parse_csv_records(loader.raw("macro_files"))
    with reused(
        macro.validate_figures(records, loader.raw("data_dictionary"))
    ) as validated_df:
        table = loader.warehouse.load_silver_reports(
            macro.get_latest_figures(validated_df),
            validated_df.filter("reason IS NOT NULL"),
        )
    value_columns = [
        "publisher_code",
        "release_field_value",
        "release_field_value_unit",
        "ingestion_time",
    ]
    return project(
        table.read(),
        SOURCE_COLUMN,
        *ECONOMIC_DATA.unique_key,
        *value_columns,
        "file_id",
        "event_ref",
    )


def _read_silver_events(loader: _Loader, category: EventCategory) -> DataFrame:
    columns = [
        "arrival_id",
        *category.columns,
        "ingestion_time_realtime_store",
        "event_month",
    ]
    return project(loader.silver(category).read(), *columns)


def load_silver_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate ticks from the real-time store into silver, quarantining invalid rows."""
    return _read_silver_events(
        _Loader(spark, data_dir, out_dir, "load_silver_ticks"), TICKS
    )


def load_silver_book_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate order book levels from the real-time store into silver, quarantining invalid rows."""
    return _read_silver_events(
        _Loader(spark, data_dir, out_dir, "load_silver_book_levels"), BOOK_LEVELS
    )


def load_silver_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate indicators and upsert them into silver, keyed by their full scope. Revisions replace earlier values."""
    indicators = (
        _Loader(spark, data_dir, out_dir, "load_silver_indicators")
        .silver(INDICATORS)
        .read()
    )
    return indicators.drop(*LOAD_COLUMNS, "ingestion_time_historical_store", "source")


def build_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension covering all fact tables."""
    return _read_without_metadata(
        _Loader(spark, data_dir, out_dir, "build_dim_date", rebuild=True).dates()
    )


def build_dim_source_system(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the source system dimension."""
    return _read_without_metadata(
        _Loader(
            spark, data_dir, out_dir, "build_dim_source_system", rebuild=True
        ).sources()
    )


def build_dim_instrument(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the instrument dimension from the current contract terms."""
    return _read_without_metadata(
        _Loader(
            spark, data_dir, out_dir, "build_dim_instrument", rebuild=True
        ).instruments()
    )


def build_dim_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the macro release dimension from the current release descriptions."""
    return _read_without_metadata(
        _Loader(spark, data_dir, out_dir, "build_dim_release", rebuild=True).releases()
    )


def load_fact_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tick fact table with date, instrument and source keys."""
    return _read_without_metadata(
        _Loader(spark, data_dir, out_dir, "load_fact_ticks").fact(TICKS)
    )


def load_fact_book_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the order book fact table with date, instrument and source keys."""
    return _read_without_metadata(
        _Loader(spark, data_dir, out_dir, "load_fact_book_levels").fact(BOOK_LEVELS)
    )


def load_fact_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the macro release fact table. Corrections overwrite earlier figures."""
    facts = (
        _Loader(spark, data_dir, out_dir, "load_fact_releases")
        .fact(ECONOMIC_DATA)
        .read()
    )
    return project(
        facts,
        DIM_DATE.key,
        DIM_SOURCE_SYSTEM.key,
        DIM_RELEASE.key,
        *FACTS[ECONOMIC_DATA.topic].columns,
    )


def load_fact_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intervals: Intervals = CANDLE_INTERVALS,
) -> DataFrame:
    """Add ``intervals`` to the interval dimension and precompute candles for every interval in that dimension."""
    return _read_without_metadata(
        _Loader(spark, data_dir, out_dir, "load_fact_candles").candles(intervals)
    )


def load_mart_5m_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = MART_SOURCE,
) -> DataFrame:
    """Refresh the gold candles, then load one source's five-minute candles into the analyst data mart."""
    loader = _Loader(spark, data_dir, out_dir, "load_mart_5m_candles")
    loader.candles([(5, "minute")])
    return _read_without_metadata(loader.mart(source))


def run_macro_batch_lane(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load macro reports through the lake, bronze and silver into the release fact table.

    Files are split into ``runs`` batches by file ID. The fact table also includes streamed
    figures; when a figure appears in both, the report takes precedence.
    """
    loader = _Loader(spark, data_dir, out_dir, "run_macro_batch_lane")
    pipeline = MacroPipeline(
        loader.warehouse, loader.raw("data_dictionary"), loader.raw("economic_releases")
    )
    files = loader.raw("macro_files")
    streamed_figures = loader.silver(ECONOMIC_DATA).read()
    for batch_predicate in build_id_range_predicates(files, "file_id", runs):
        pipeline.load_files(files.filter(batch_predicate))
        fact_table = pipeline.load_fact(streamed_figures)
    columns = [*FACTS[ECONOMIC_DATA.topic].columns, "origin", "file_id"]
    return project(
        fact_table.read(),
        DIM_DATE.key,
        DIM_SOURCE_SYSTEM.key,
        DIM_RELEASE.key,
        *columns,
    )


def land_tick_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clocks: Sequence[str] = ("2025-02-28", "2025-03-05", "2025-03-07"),
    store_days: int = 3,
) -> DataFrame:
    """Load ticks from the real-time store through the lake into silver, reporting each layer's counts per round.

    One round runs per cutoff time in ``clocks``. Each round first loads the store with the ticks
    ingested before its cutoff; the final round loads all remaining ticks. Completed rounds are
    skipped, except that the final round always runs, so a daily job can pass a single cutoff.
    """
    loader = _Loader(spark, data_dir, out_dir, "land_tick_history")
    pipeline = TickPipeline(
        loader.warehouse,
        loader.raw("derivative_symbols"),
        loader.raw("data_dictionary"),
    )
    report_table = loader.warehouse.table(
        "reports", "tick_rounds", Layout({"round_no": "round_no"})
    )
    for round_no, cutoff in enumerate(clocks, 1):
        is_last = round_no == len(clocks)
        if is_last or f"round_no={round_no}" not in report_table.partitions():
            ingestion_predicate = (
                "true"
                if is_last
                else f"ingestion_time < {literal(parse_iso_datetime(cutoff))}"
            )
            pipeline.receive(loader.raw("ticks").filter(ingestion_predicate))
            pipeline.run_round(cutoff, store_days)
            report_table.replace_partitions(
                derive(pipeline.census(), round_no=str(round_no))
            )
    report_df = report_table.read(f"round_no <= {len(clocks)}")
    return project(report_df, "round_no", *report_df.drop("round_no").columns)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intervals: Intervals = CANDLE_INTERVALS,
) -> DataFrame:
    """Rebuild silver, gold and the mart from the raw tables, and report row and orphan counts per table.

    Each table is replaced atomically, so an interrupted run is safe to restart.
    """
    loader = _Loader(spark, data_dir, out_dir, "rebuild_warehouse", rebuild=True)
    warehouse = loader.warehouse

    def run_steps(steps: dict[str, Callable[[], Table]]) -> dict[str, Table]:
        return dict(zip(steps, loader.together(*steps.values()), strict=True))

    def load_fact(category: EventCategory) -> Table:
        events = warehouse.table(SILVER, category.topic).read()
        return warehouse.load_fact(events, category, f"{SILVER}.{category.topic}")

    def load_candles() -> Table:
        return warehouse.load_candles(
            warehouse.table(SILVER, TICKS.topic).read(), f"{SILVER}.{TICKS.topic}"
        )

    silver_steps = {
        f"load_silver_{category.table}": partial(loader.silver, category)
        for category in (TICKS, BOOK_LEVELS, INDICATORS)
    }
    dimension_steps = {
        "build_dim_date": loader.dates,
        "build_dim_source_system": loader.sources,
        "build_dim_instrument": loader.instruments,
        "build_dim_release": loader.releases,
    }
    supporting_steps = {
        "figures": partial(loader.silver, ECONOMIC_DATA),
        "intervals": partial(loader.intervals, intervals),
        **{
            name: partial(loader.silver_listing, name) for name in _REFERENCE_TABLE_KEYS
        },
    }
    fact_steps = {
        "load_fact_candles": load_candles,
        "load_fact_ticks": partial(load_fact, TICKS),
        "load_fact_book_levels": partial(load_fact, BOOK_LEVELS),
        "load_fact_releases": partial(load_fact, ECONOMIC_DATA),
    }
    mart_steps = {"load_mart_5m_candles": partial(loader.mart, MART_SOURCE)}
    tables = (
        run_steps(silver_steps | dimension_steps | supporting_steps)
        | run_steps(fact_steps)
        | run_steps(mart_steps)
    )

    loaded_dimensions = warehouse.dimensions(*dimensions.DIMENSIONS)
    layer_by_job = (
        dict.fromkeys(silver_steps, SILVER)
        | dict.fromkeys([*dimension_steps, *fact_steps], GOLD)
        | dict.fromkeys(mart_steps, MART)
    )
    return union_by_name(
        project(
            dimensions.census(
                tables[job].read(),
                loaded_dimensions if job in fact_steps | mart_steps else {},
            ),
            f"{literal(job)} AS job",
            f"{literal(layer)} AS layer",
            "*",
        )
        for job, layer in layer_by_job.items()
    )
