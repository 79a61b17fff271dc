"""Skew-tolerant window operations over rows that are grouped by key and ordered.

A window sends all rows of a key to one task, and a front-month contract can be a third of a
table. ``OrderedGroups`` detects such hot keys from a sample and splits each into consecutive
slices. Each slice receives the state it needs from the preceding slices (a running total, the
last few rows) and is computed independently. Slice boundaries only affect parallelism, never
the result, and keys that are not hot are never split.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tapehouse.functions.sqltext import (
    array_literal,
    listed,
    literal,
    is_in,
    sort_key_expr,
    over,
    record,
)
from tapehouse.operators.rows import (
    aggregate,
    derive,
    evaluate_once,
    lookup_join,
    project,
    union_by_name,
)
from tapehouse.runtime import (
    MAX_SLICE_ROWS,
    MIN_SLICE_ROWS,
    is_small_input,
    materialize,
)

SLICE = "_slice"
IS_OVERLAP = "_borrowed"

# Boundaries are inlined in the query plan, so the slice size grows to keep their count within this limit.
_MAX_CUTS = 50_000
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by the ``order`` columns. Create with ``fit``.

    Attributes:
        cuts: the slice boundaries (start positions), ascending, as JSON of ``position_type``.
        cut_key_hashes: the hashes of the keys that are split into slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    position_type: DataType | None = None
    cut_key_hashes: Collection[int] = ()

    @classmethod
    def fit(
        cls,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedGroups:
        """Compute slice boundaries for data with the same distribution as ``like``.

        ``like`` is counted and sampled, so pass something cheap to scan, such as the raw table
        before deduplication or a materialized result. If the keys are expensive to compute, pass
        ``prepare`` to derive them on the sample only.
        """
        unsliced_groups = cls(keys, order)
        if is_small_input(like):
            return unsliced_groups
        row_count = like.count()
        hot_key_threshold, slice_rows = (
            (slice_rows, slice_rows)
            if slice_rows
            else _compute_slice_sizes(like.sparkSession, row_count)
        )
        slice_rows = max(slice_rows, row_count // _MAX_CUTS)
        if row_count <= hot_key_threshold:
            return unsliced_groups

        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = like.sample(step / slice_rows, seed=0)
        points = project(
            prepare(sample) if prepare else sample, point=unsliced_groups._position()
        ).distinct()
        ranked_points = derive(
            points,
            place=f"row_number() {over(['point.key'], ['point'])}",
            key_rows=f"count(*) {over(['point.key'])} * {slice_rows} / {step}",
        )
        boundary_points = ranked_points.filter(
            f"key_rows >= {hot_key_threshold} AND place % {step} = 0"
        ).orderBy("point")
        boundaries = project(
            boundary_points, "point.key", text="to_json(point)"
        ).collect()
        return cls(
            keys,
            order,
            [row.text for row in boundaries],
            points.schema[0].dataType,
            {row.key for row in boundaries},
        )

    @property
    def parts(self) -> list[str]:
        """The window partition columns: the keys, plus the slice number if any key is split."""
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    def window(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for expressions passed to ``trailing``."""
        return over(self.parts, self.order, frame)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice column if ``parts`` needs it. A key's slices are numbered consecutively, in order."""
        if not self.cuts:
            return rows
        # The slice number is the count of boundaries at or before the row, found by binary search. The
        # search is unrolled for code generation, and each step holds only the boundaries it can reach.
        rows = project(rows, "*", **{"_position": self._position(), SLICE: "0"})
        for stride in reversed(
            [1 << bit for bit in range(len(self.cuts).bit_length())]
        ):
            midpoints_json = F.lit(f"[{listed(self.cuts[stride - 1 :: 2 * stride])}]")
            midpoint = F.get(
                F.from_json(midpoints_json, ArrayType(self.position_type)), SLICE
            )
            rows = rows.withColumn("_passed", midpoint <= F.col("_position"))
            rows = derive(rows, **{SLICE: f"2 * {SLICE} + IF(_passed, 1, 0)"})
        return rows.drop("_position", "_passed")

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows whose key is split into slices."""
        return rows.filter(is_in(self._key_hash(), self.cut_key_hashes))

    def running(
        self,
        rows: DataFrame,
        *,
        last: Sequence[str] = (),
        total: Sequence[str] = (),
        greatest: Sequence[str] = (),
    ) -> DataFrame:
        """Replace columns with their last non-null value, sum or maximum up to and including each row."""
        commutative_aggs = {name: f"sum({name})" for name in total} | {
            name: f"max({name})" for name in greatest
        }

        def apply_running_aggs(df: DataFrame, window: str) -> DataFrame:
            agg_exprs = {
                name: f"last({name}, true)" for name in last
            } | commutative_aggs
            return derive(
                df, **{name: f"{expr} {window}" for name, expr in agg_exprs.items()}
            )

        rows, order = self.sliced(rows), self.order
        if self.cuts:
            last_value_aggs = {
                name: f"max_by({name}, nvl2({name}, {sort_key_expr(order)}, NULL))"
                for name in last
            }
            slice_summaries = aggregate(
                self.of_cut_keys(rows),
                self.parts,
                **last_value_aggs,
                **commutative_aggs,
            )
            preceding_window = over(
                self.keys, [SLICE], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            rows, order = _union_with_overlap(
                rows, apply_running_aggs(slice_summaries, preceding_window)
            ), [f"{IS_OVERLAP} DESC", *order]
        return self._own_rows(
            apply_running_aggs(
                rows, over(self.parts, order, "ROWS UNBOUNDED PRECEDING")
            )
        )

    def with_history(self, rows: DataFrame, lookback: int) -> DataFrame:
        """Slice ``rows`` and copy the preceding ``lookback`` rows into each slice, flagged ``IS_OVERLAP``."""
        rows = self.sliced(rows)
        if not self.cuts:
            return derive(rows, **{IS_OVERLAP: "false"})
        descending_window = over(self.parts, [f"{name} DESC" for name in self.order])
        slice_tails = derive(
            self.of_cut_keys(rows), _place=f"row_number() {descending_window}"
        ).filter(f"_place <= {lookback}")
        # Each row is needed by the next `lookback` rows, which may span several short slices.
        last_slice_expr = f"coalesce(lead({SLICE}, {lookback}) {over(self.keys, self.order)}, max({SLICE}) {over(self.keys)})"
        overlap_rows = derive(slice_tails, _reach=last_slice_expr).filter(
            f"_reach > {SLICE}"
        )
        overlap_rows = derive(
            overlap_rows, **{SLICE: f"explode(sequence({SLICE} + 1, _reach))"}
        )
        return _union_with_overlap(rows, overlap_rows.drop("_place", "_reach"))

    def trailing(self, rows: DataFrame, lookback: int, **columns: str) -> DataFrame:
        """Add columns that are computed over ``window()`` and read at most ``lookback`` preceding rows."""
        return self._own_rows(derive(self.with_history(rows, lookback), **columns))

    def overall(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Add per-key aggregates to every row. Keys must not be null."""
        if self.cuts:
            return lookup_join(
                rows, aggregate(rows, self.keys, **aggregates), self.keys
            )
        return derive(
            rows,
            **{name: f"{expr} {over(self.keys)}" for name, expr in aggregates.items()},
        )

    def count_below(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a zero-based rank per key: the number of rows that sort strictly lower. Ties share a rank."""
        if not self.cuts:
            return derive(
                rows,
                **{output_column: f"bigint(rank() {over(self.keys, self.order)} - 1)"},
            )
        rank_keys = [*self.keys, *self.order]
        counts = self.running(
            aggregate(rows, rank_keys, tied="count(*)", up_to="count(*)"),
            total=["up_to"],
        )
        return lookup_join(
            rows,
            project(counts, *rank_keys, **{output_column: "up_to - tied"}),
            rank_keys,
        )

    def _key_hash(self) -> str:
        return f"xxhash64({listed(self.keys)})" if self.keys else "0L"

    def _position(self) -> str:
        """Return SQL for a row's global sort key. Hash collisions are harmless: the keys share boundaries."""
        return record(key=self._key_hash(), place=f"struct({listed(self.order)})")

    def _own_rows(self, rows: DataFrame) -> DataFrame:
        return (rows.filter(f"NOT {IS_OVERLAP}") if self.cuts else rows).drop(
            IS_OVERLAP, SLICE
        )


def _union_with_overlap(rows: DataFrame, overlap_rows: DataFrame) -> DataFrame:
    return union_by_name(
        [
            derive(rows, **{IS_OVERLAP: "false"}),
            derive(overlap_rows, **{IS_OVERLAP: "true"}),
        ]
    )


def _compute_slice_sizes(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the hot-key threshold and slice size in rows, based on the average shuffle partition size."""
    rows_per_partition = row_count // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_rows = MIN_SLICE_ROWS.get(spark)
    max_rows = MAX_SLICE_ROWS.get(spark)
    return min(max(rows_per_partition, min_rows), max_rows), min(
        max(rows_per_partition // _SLICES_PER_PARTITION, min_rows), max_rows
    )


def compute_id_boundaries(
    rows: DataFrame, id_column: str, num_ranges: int
) -> list[int]:
    """Return the inclusive upper bounds that split the ids into ``num_ranges`` ranges of similar size.

    The last range has no upper bound. Fewer bounds are returned if there are too few ids.
    """
    if num_ranges <= 1:
        return []
    fractions = array_literal(i / num_ranges for i in range(1, num_ranges))
    return sorted(
        set(
            rows.selectExpr(f"approx_percentile({id_column}, {fractions})").first()[0]
            or []
        )
    )


def build_id_range_predicates(
    rows: DataFrame, id_column: str, num_ranges: int
) -> list[str]:
    """Return a SQL predicate for each id range from ``compute_id_boundaries``, in order."""
    boundaries = compute_id_boundaries(rows, id_column, num_ranges)
    lower, upper = (
        [f"{id_column} {comparison} {boundary}L" for boundary in boundaries]
        for comparison in (">", "<=")
    )
    return [
        " AND ".join(bounds)
        for bounds in zip(["true", *lower], [*upper, "true"], strict=True)
    ]


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number sorted by ``order``, within each key or over the whole table.

    Without ``keys``, the table is treated as one key and sliced like any hot key unless it is small.
    """
    rows = materialize(evaluate_once(rows, _table="0", **{output_column: "1L"}))
    numbered = OrderedGroups.fit(rows, keys or ["_table"], order).running(
        rows, total=[output_column]
    )
    return derive(numbered, **{output_column: f"{output_column} - 1"}).drop("_table")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Compute linearly interpolated quantiles per key without collecting a key's values in one place.

    ``fractions`` maps output columns to quantile fractions. The result also includes ``row_count``.
    Additional ``aggregates`` run over one row per distinct ``value``, with its ``frequency``.
    """
    histogram = materialize(
        aggregate(rows, [*keys, value], frequency="count(*)", _up_to="count(*)")
    )
    groups = OrderedGroups.fit(histogram, keys, [value])
    ranked = groups.running(
        groups.overall(histogram, _size="sum(frequency)"), total=["_up_to"]
    )

    def quantile_expr(fraction: float) -> str:
        position = f"(_size - 1) * {literal(float(fraction))}"
        low, high = (
            f"min({value}) FILTER (WHERE _up_to > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    quantiles = {name: quantile_expr(fraction) for name, fraction in fractions.items()}
    return aggregate(
        ranked, keys, row_count="sum(frequency)", **quantiles, **aggregates
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    value_columns: Sequence[str],
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join each event to the last non-null value of each of ``value_columns`` at or before its time.

    Both sides are unioned and sorted by time, so the cost is one sort however dense the states
    are. Both need an ``arrival_id`` to break ties. ``like`` optionally provides cheaper proxies
    for (events, states) to use for hot-key detection.
    """

    def build_timeline(
        left: DataFrame, right: DataFrame, *state_columns: str
    ) -> DataFrame:
        return union_by_name(
            [
                project(left, "*", _time=event_time, _is_event="true"),
                project(
                    right,
                    *keys,
                    "arrival_id",
                    *state_columns,
                    _time=state_time,
                    _is_event="false",
                ),
            ]
        )

    timeline = build_timeline(events, states, *value_columns)
    if like is None:
        timeline = materialize(timeline)
    groups = OrderedGroups.fit(
        build_timeline(*like) if like else timeline,
        keys,
        ["_time", "_is_event", "arrival_id"],
    )
    return (
        groups.running(timeline, last=value_columns)
        .filter("_is_event")
        .drop("_time", "_is_event")
    )
