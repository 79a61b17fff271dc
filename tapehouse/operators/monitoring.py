"""Pipeline monitoring metrics: latency, throughput, out-of-order events, time gaps and data loss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tapehouse.categories import INSTRUMENT_KEY, RELEASE_KEY, SOURCE_COLUMN, TICKS
from tapehouse.functions.clock import (
    MINUTE,
    bucket_start,
    millis_between,
    seconds_between,
    utc_date,
    utc_month,
)
from tapehouse.functions.sqltext import array_literal, literal, over
from tapehouse.operators.ordered import OrderedGroups, exact_quantiles
from tapehouse.operators.rows import (
    aggregate,
    derive,
    deduplicate_events,
    project,
    union_by_name,
    unpivot,
)
from tapehouse.runtime import materialize

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# End-to-end latency thresholds: the platform's target and the maximum acceptable to users.
LATENCY_TARGETS_MS = {"share_600ms": 600, "share_4s": 4_000}

HOPS = {
    "connector": ("tick_time", "ingestion_time"),
    "store": ("ingestion_time", "ingestion_time_realtime_store"),
    "total": ("tick_time", "ingestion_time_realtime_store"),
}


def compute_latency_stats(ticks: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and the fraction within each target, per source, day and hop."""
    time_columns = ["tick_time", "ingestion_time", "ingestion_time_realtime_store"]
    hops = unpivot(
        project(ticks, "arrival_id", SOURCE_COLUMN, *time_columns).distinct(),
        [SOURCE_COLUMN, f"{utc_date('tick_time')} AS tick_date"],
        ["hop", "millis"],
        {hop: [millis_between(start, end)] for hop, (start, end) in HOPS.items()},
    )
    share_exprs = {
        name: f"sum(IF(millis <= {target}, frequency, 0)) / sum(frequency)"
        for name, target in LATENCY_TARGETS_MS.items()
    }
    keys = [SOURCE_COLUMN, "tick_date", "hop"]
    latencies = hops.filter("millis IS NOT NULL")
    return exact_quantiles(
        latencies, keys, "millis", PERCENTILES, max_ms="max(millis)", **share_exprs
    )


def estimate_store_latencies(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate connector-to-store latency percentiles per source.

    Uses a mergeable sketch with a relative rank error of 1 / ``accuracy``.
    """
    latencies = project(
        df, SOURCE_COLUMN, millis=millis_between(*HOPS["store"])
    ).filter("millis IS NOT NULL")
    percentiles_expr = (
        f"percentile_approx(millis, {array_literal(PERCENTILES.values())}, {accuracy})"
    )
    percentiles = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(PERCENTILES)
    }
    metrics = {
        "row_count": "count(*)",
        "min_ms": "min(millis)",
        **percentiles,
        "max_ms": "max(millis)",
    }
    return aggregate(latencies, [SOURCE_COLUMN], **metrics)


def compute_throughput(records: DataFrame) -> DataFrame:
    """Count records and bytes per topic and minute, with the peak second and busiest partition's share."""
    record_sizes = project(
        records,
        "record_id",
        "topic",
        "partition_no",
        second=bucket_start("appended_at", 1),
        bytes="coalesce(octet_length(record_value), 0)",
    )
    counts = aggregate(
        record_sizes.distinct(),
        ["topic", "partition_no", "second"],
        records="count(*)",
        bytes="sum(bytes)",
    )
    minute_keys = ["topic", "minute_start"]
    counts = derive(
        derive(counts, minute_start=bucket_start("second", MINUTE)).repartition(
            *minute_keys
        ),
        in_second=f"sum(records) {over([*minute_keys, 'second'])}",
        in_partition=f"sum(records) {over([*minute_keys, 'partition_no'])}",
    )
    return aggregate(
        counts,
        minute_keys,
        record_count="sum(records)",
        value_bytes="sum(bytes)",
        records_per_second=f"sum(records) / {MINUTE}",
        peak_second="min_by(second, struct(-in_second, second))",
        peak_records="max(in_second)",
        busiest_partition_share="max(in_partition) / sum(records)",
    )


def compute_out_of_order_stats(ticks: DataFrame) -> DataFrame:
    """Count out-of-order ticks and one-second batches that overlap in event time, per instrument."""
    events = deduplicate_events(
        project(
            ticks,
            "event_ref",
            "arrival_id",
            *INSTRUMENT_KEY,
            "tick_time",
            "ingestion_time",
        )
    )
    arrival_groups = OrderedGroups.fit(ticks, INSTRUMENT_KEY, ["arrival_id"])
    with_running_max = arrival_groups.running(
        derive(events.drop("event_ref"), newest="tick_time"), greatest=["newest"]
    )
    batches = materialize(
        aggregate(
            with_running_max,
            [*INSTRUMENT_KEY, "unix_seconds(ingestion_time) AS second"],
            ticks="count(*)",
            late="count_if(newest > tick_time)",
            lateness=f"max({millis_between('tick_time', 'newest')})",
            earliest="min(tick_time)",
            latest="max(tick_time)",
        )
    )
    batch_groups = OrderedGroups.fit(batches, INSTRUMENT_KEY, ["second"])
    return aggregate(
        batch_groups.trailing(
            batches, 1, overlapping=f"earliest <= lag(latest) {batch_groups.window()}"
        ),
        INSTRUMENT_KEY,
        tick_count="sum(ticks)",
        late_ticks="sum(late)",
        max_lateness_ms="max(lateness)",
        batch_count="count(*)",
        overlapping_batches="count_if(overlapping)",
    )


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, tolerance_seconds: int
) -> DataFrame:
    """Find gaps longer than ``tolerance_seconds`` between consecutive timestamps for each key."""
    # Buckets are as wide as the tolerance, so a gap cannot fit inside one and only its min and max
    # timestamps are needed. This bounds the rows per key by time range, regardless of event volume.
    bucket_expr = f"{bucket_start(time_column, tolerance_seconds)} AS bucket"
    buckets = aggregate(
        df,
        [*keys, bucket_expr],
        earliest=f"min({time_column})",
        latest=f"max({time_column})",
    )
    gaps = project(
        buckets,
        *keys,
        gap_start=f"lag(latest) {over(keys, ['bucket'])}",
        gap_end="earliest",
    )
    with_duration = derive(
        gaps,
        gap_seconds=seconds_between("gap_start", "gap_end"),
        overnight=f"{utc_date('gap_start')} != {utc_date('gap_end')}",
    )
    return with_duration.filter(f"gap_seconds > {tolerance_seconds}")


def compute_release_timeliness(figures: DataFrame, target_seconds: int) -> DataFrame:
    """Count the releases fully ingested within ``target_seconds`` of publication, per publisher and month."""
    publication_keys = [*RELEASE_KEY, "release_time"]
    field_arrivals = aggregate(
        figures, [*publication_keys, "release_field"], first_seen="min(ingestion_time)"
    )
    release_delays = aggregate(
        field_arrivals,
        publication_keys,
        delay=seconds_between("release_time", "max(first_seen)"),
    )
    on_time_count = f"count_if(delay <= {literal(target_seconds)})"
    return aggregate(
        release_delays,
        [
            SOURCE_COLUMN,
            "publisher_code",
            f"{utc_month('release_time')} AS release_month",
        ],
        issue_count="count(*)",
        on_time=on_time_count,
        on_time_share=f"{on_time_count} / count(*)",
        worst_delay_seconds="max(delay)",
    )


def _count_rows_by_layer(
    layers: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count the rows in each layer, grouped by ``columns``."""
    combined = union_by_name(
        project(df, *columns, layer=f"{index}Y")
        for index, df in enumerate(layers.values())
    )
    count_exprs = {
        f"{name}_copies": f"count_if(layer = {index})"
        for index, name in enumerate(layers)
    }
    return aggregate(combined, combined.columns[:-1], **count_exprs)


def reconcile(raw: DataFrame, buffer: DataFrame, store: DataFrame) -> DataFrame:
    """Reconcile tick events across layers, per source and day.

    Counts distinct events per layer, events missing from an adjacent layer, and buffer and store duplicates.
    """
    layers = {"raw": raw, "buffer": buffer, "store": store}
    event_counts = _count_rows_by_layer(
        layers, ["event_ref", SOURCE_COLUMN, f"{utc_date('tick_time')} AS tick_date"]
    )
    layer_pairs = [
        ("raw", "buffer"),
        ("buffer", "raw"),
        ("buffer", "store"),
        ("store", "buffer"),
    ]
    return aggregate(
        event_counts,
        [SOURCE_COLUMN, "tick_date"],
        **{f"{name}_events": f"count_if({name}_copies > 0)" for name in layers},
        **{
            f"{a}_not_in_{b}": f"count_if({a}_copies > 0 AND {b}_copies = 0)"
            for a, b in layer_pairs
        },
        **{
            f"{name}_repeats": f"sum(greatest({name}_copies - 1, 0))"
            for name in ("buffer", "store")
        },
    )


def find_row_count_mismatches(buffer: DataFrame, store: DataFrame) -> DataFrame:
    """Return tick rows whose counts differ between the buffer and store, comparing all tick columns."""
    return _count_rows_by_layer(
        {"buffer": buffer, "store": store}, TICKS.columns
    ).filter("buffer_copies != store_copies")
