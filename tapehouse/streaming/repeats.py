"""Duplicate detection for streams.

A redelivery is an exact copy of a row, so it can be looked up in the original's partition and
needs no state. A duplicate from a replica shares only the event's identity, so deliveries are
counted per identity in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.clock import bucket_start
from tapehouse.functions.sqltext import literal, is_in
from tapehouse.operators.rows import aggregate, derive, first_by, project, union_by_name
from tapehouse.sources.table import MicroBatch, Layout, Table

FALSE_PREDICATE = "false"

_MAX_RANGES = 32
_MAX_LOOKUPS = 2_000
_NUM_BUCKETS = 16

IDENTITY_INDEX_LAYOUT = Layout(
    {"bucket": f"int(pmod(identity, {_NUM_BUCKETS}))"}, ["identity"]
)


def build_pruning_predicate(df: DataFrame, table: Table, range_column: str) -> str:
    """Build a predicate that prunes ``table`` to the rows that could match ``df``.

    Only the partitions covered by ``df`` are read, and within those, Parquet statistics skip data
    outside its min/max range of ``range_column``. Ranges are computed per partition so that
    one late row does not widen the range for today's partition.
    """
    partitions = table.layout.partitions
    bounds = aggregate(
        derive(df, **partitions),
        list(partitions),
        low=f"min({range_column})",
        high=f"max({range_column})",
    )
    bounds = bounds.filter("low IS NOT NULL").toArrow().to_pydict()
    ranges = list(zip(bounds["low"], bounds["high"], strict=True))
    if not ranges:
        return FALSE_PREDICATE
    if len(ranges) > _MAX_RANGES:
        ranges = [(min(bounds["low"]), max(bounds["high"]))]
    range_predicate = " OR ".join(
        f"({range_column} >= {literal(low)} AND {range_column} <= {literal(high)})"
        for low, high in ranges
    )
    return " AND ".join(
        [
            *[is_in(name, set(bounds[name])) for name in partitions],
            f"({range_predicate})",
        ]
    )


def build_period_pruning_predicate(
    df: DataFrame, table: Table, time_column: str, seconds: int
) -> str:
    """Build a pruning predicate covering each full ``seconds``-long window that contains a ``time_column`` value."""
    window_start = bucket_start(time_column, seconds)
    bounds_expr = f"explode(array({window_start}, timestamp_micros(unix_micros({window_start}) + {seconds * 1_000_000 - 1}L)))"
    return build_pruning_predicate(
        project(df, **{time_column: bounds_expr}), table, time_column
    )


class DeduplicatingTable(Table):
    """A table whose appends skip rows with an id that is already stored."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout, id_column: str):
        super().__init__(spark, path, layout)
        self._id_column = id_column

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> Table:
        existing_df = self.read_before()
        if existing_df is not None:
            predicate = build_pruning_predicate(df, self, self._id_column)
            if predicate == FALSE_PREDICATE:
                return self
            df = project(
                df.join(existing_df.filter(predicate), self._id_column, "left_anti"),
                *df.columns,
            )
        return super().append(df, batch)


def build_identity_index_entries(events: DataFrame, time_column: str) -> DataFrame:
    """Build rows for an ``IDENTITY_INDEX_LAYOUT`` table, mapping each hashed ``event_ref`` to its event time."""
    return project(events, time_column, identity="xxhash64(event_ref)")


def lookup_indexed_times(
    index: Table, events: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return earlier batches' index entries for ``events``. Small key sets are pushed down to skip buckets and pages."""
    lookup_keys = project(events, identity="xxhash64(event_ref)").distinct()
    identities = [identity for (identity,) in lookup_keys.take(_MAX_LOOKUPS + 1)]
    predicate = "true"
    if len(identities) <= _MAX_LOOKUPS:
        predicate = f"{is_in('bucket', {identity % _NUM_BUCKETS for identity in identities})} AND {is_in('identity', identities)}"
    return index.read_before(batch, predicate).join(
        lookup_keys, "identity", "left_semi"
    )


def with_delivery_counts(
    events: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Add one row to the stream for each event in a micro-batch, holding its running ``deliveries`` count.

    ``get_first_deliveries`` uses these rows to identify new events. Unlike ``dropDuplicates``, this
    keeps the lowest id rather than an arbitrary one, counts duplicates before the shuffle, and never
    drops a late event. The state is one counter per event, retained indefinitely unless ``watermark``
    specifies an event-time column and a delay.
    """
    events_to_count, keys = events, ["event_ref"]
    if watermark:
        events_to_count = events.withWatermark(*watermark)
        keys = ["event_ref", watermark[0]]
    return union_by_name(
        [
            events,
            project(
                aggregate(events_to_count, keys, deliveries="count(*)"),
                "event_ref",
                "deliveries",
            ),
        ]
    )


def get_first_deliveries(df: DataFrame, id_column: str) -> DataFrame:
    """Return the first row of each event whose known deliveries are all in this micro-batch.

    ``forgotten`` flags events behind the watermark, which cannot be checked against the state store.
    """
    flag_exprs = {
        "is_new": f"coalesce(sum(deliveries), 0) <= count({id_column})",
        "forgotten": "count(deliveries) = 0",
    }
    return (
        first_by(df, ["event_ref"], [id_column], **flag_exprs)
        .filter("is_new")
        .drop("is_new", "deliveries")
    )
