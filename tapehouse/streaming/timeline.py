"""Index a growing history table so each micro-batch reads only the time range it affects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapehouse.functions.clock import HOUR, bucket_start
from tapehouse.functions.sqltext import over
from tapehouse.operators.rows import aggregate, derive, lookup_join, project
from tapehouse.sources.table import MicroBatch, Layout, Table
from tapehouse.streaming.job import StreamJob
from tapehouse.streaming.repeats import build_period_pruning_predicate


class HourlyCountIndex:
    """Index of row counts per key and hour for ``table``, which is partitioned by the date of ``time``."""

    def __init__(self, job: StreamJob, table: Table, keys: Sequence[str], time: str):
        self._table = table
        self._keys = list(keys)
        self._time = time
        self._hour = bucket_start(time, HOUR)
        table_name = table.path.rpartition("/")[2]
        self._counts = job.revised_table(
            f"{table_name}_per_hour", Layout(order=keys), [*keys, "hour"]
        )

    def stretch(
        self, changes: DataFrame, lookback: int, batch: MicroBatch
    ) -> DataFrame | None:
        """Read each changed key's history in whole hours, starting at least ``lookback`` rows before its first change."""
        counts = self._counts.read_before(batch)
        if counts is None:
            return None
        first_hours = aggregate(changes, self._keys, first_hour=f"min({self._hour})")
        later_hours_window = over(
            self._keys,
            ["hour DESC"],
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
        hours = derive(
            counts.join(first_hours, self._keys),
            found=f"sum(IF(hour < first_hour, row_count, 0)) {later_hours_window}",
        )
        required_hours = project(
            hours.filter(f"coalesce(found, 0) < {max(lookback, 1)}"),
            *self._keys,
            "hour",
        )
        pruning_predicate = build_period_pruning_predicate(
            project(required_hours, **{self._time: "hour"}),
            self._table,
            self._time,
            HOUR,
        )
        history_df = self._table.read_before(batch, pruning_predicate)
        return project(
            lookup_join(
                derive(history_df, hour=self._hour),
                required_hours,
                required_hours.columns,
                "left_semi",
            ),
            *history_df.columns,
        )

    def recount(
        self, df: DataFrame, revision: int, predicate: str = "true"
    ) -> tuple[Table, DataFrame]:
        """Return the index table and the counts to append. ``df`` must hold all current rows of the changed hours."""
        counts = aggregate(
            df,
            [*self._keys, f"{self._hour} AS hour"],
            row_count=f"count_if({predicate})",
        )
        return self._counts, derive(counts, revision=f"{revision}L")
