"""Versioned Parquet tables with atomic commits.

Every write is a plain Spark write to a new hidden staging directory. A commit renames it to ``load=<id>``
and adds a small version file listing the table's current directories. If a job fails before committing,
readers still see the previous version and the job can be safely rerun.
Nothing is overwritten in place, so a job can also read the table that it is replacing.

Superseded directories are moved to ``_retired``, which standard Parquet readers ignore.

A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.categories import INSTRUMENT_KEY, SOURCE_COLUMN, EventCategory
from tapehouse.functions.clock import utc_date, utc_month
from tapehouse.functions.codes import safe_folder_name
from tapehouse.functions.sqltext import listed, is_in
from tapehouse.runtime import concurrently, resolve_job_folder, preferring
from tapehouse.sources.files import HadoopFileSystem

Combine = Callable[[DataFrame], DataFrame]

# Event IDs are nearly unique, so dictionary encoding only adds overhead.
_WRITE_OPTIONS = {"parquet.enable.dictionary#event_ref": "false"}

# Unlike the default timestamp type, this one has the min/max statistics needed for data skipping on time ranges.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_MERGED_PREFIX = "merged-"
_PENDING, _RETIRED = "_pending", "_retired"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order.

    Attributes:
        partitions: partition column names mapped to the SQL expressions that compute them.
        order: sort columns within each file, which make Parquet statistics effective for data skipping.
        ordered_files: whether to also sort by ``order`` across files, at the cost of a sampling pass.
    """

    partitions: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    ordered_files: bool = False

    def placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.partitions.items()}
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort to write few files per partition; adaptive execution splits oversized partitions."""
        df = self.placed(df)
        columns = [*self.partitions, *self.order]
        df = (
            df.repartitionByRange(*columns)
            if self.ordered_files
            else df.hint("rebalance", *self.partitions)
        )
        return df.sortWithinPartitions(*columns) if columns else df

    @property
    def partition_name(self) -> str:
        """The SQL expression for a stored row's partition path, in the format returned by ``Table.partitions``."""
        segments = [f"'{name}=' || {name}" for name in self.partitions]
        return f"concat_ws('/', {listed(segments)})"


def date_layout(
    partition_column: str, time_column: str, order: Sequence[str] = ()
) -> Layout:
    """Return a layout partitioned by the UTC date of ``time_column``, stored as ``partition_column``."""
    return Layout({partition_column: utc_date(time_column)}, order)


def store_layout(category: EventCategory) -> Layout:
    """Return the realtime store layout: partitioned by event date, sorted by source, identifier and time."""
    return date_layout(category.date, category.time, category.sort_key)


def warehouse_layout(time_column: str, order: Sequence[str]) -> Layout:
    """Return the warehouse layout: partitioned by source and event month."""
    return Layout(
        {
            "source": safe_folder_name(SOURCE_COLUMN),
            "event_month": utc_month(time_column),
        },
        order,
    )


BAR_LAYOUT = date_layout(
    "bar_date", "bar_start_time", [*INSTRUMENT_KEY, "bar_start_time"]
)


class MicroBatch(NamedTuple):
    """A micro-batch identifier for idempotent writes. A table commits each batch at most once, even on retries."""

    stream: str
    number: int


@dataclass(frozen=True)
class StagedLoad:
    """Files that have been written but not yet committed to the table."""

    schema: StructType
    folders: list[str]

    @property
    def partitions(self) -> set[str]:
        return {_get_partition_path(folder) for folder in self.folders}

    def __add__(self, other: StagedLoad) -> StagedLoad:
        return StagedLoad(self.schema, self.folders + other.folders)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


def _get_partition_path(folder: str) -> str:
    """``load=1f/tick_date=2025-03-03`` lies in the partition ``tick_date=2025-03-03``."""
    return folder.partition("/")[2]


class Table:
    """A versioned Parquet table at ``path``.

    If ``combine`` is set, appends act as merge-on-read upserts. ``combine`` merges all rows for a key
    into one and is applied during reads and compaction, so the cost of an upsert scales with the
    number of incoming rows rather than the size of the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        combine: Combine | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout or Layout()
        self._combine = combine
        self._files = HadoopFileSystem(spark, self.path)
        self._own_loads: dict[str, set[str]] = {}
        self._own_versions: list[str] = []

    def unqualified(self, layout: Layout | None = None) -> Table:
        """Return the quarantine table for this table's rejected rows."""
        return Table(self.spark, f"{self.path}_unqualified", layout)

    def exists(self) -> bool:
        return self._current().number > 0

    def holds(self, batch: MicroBatch | None) -> bool:
        return self._current().holds(batch)

    def last_batch(self, stream: str) -> MicroBatch:
        """Return the last batch committed from ``stream``, with number -1 if there is none."""
        return MicroBatch(stream, self._current().batches.get(stream, -1))

    def partitions(self) -> set[str]:
        return {_get_partition_path(folder) for folder in self._current().folders}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` would be written to."""
        partitions_df = (
            self.layout.placed(df).selectExpr(self.layout.partition_name).distinct()
        )
        return {name for (name,) in partitions_df.collect()}

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the current version of the table, filtered by ``predicate``.

        In a keyed table, the filter runs before ``combine``, so it must match all or none of a key's rows.
        """
        df = self.read_before(None, predicate)
        if df is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return df

    def read_before(
        self, batch: MicroBatch | None = None, predicate: str = "true"
    ) -> DataFrame | None:
        """Read the snapshot preceding ``batch``, even on a retry. Return None if the table did not exist yet."""
        version, _ = self._around(batch)
        return (
            self._scan(version.schema, version.folders, predicate)
            if version.number
            else None
        )

    def read_batch(self, batch: MicroBatch) -> DataFrame:
        """Read the rows appended by ``batch``."""
        before, after = self._around(batch)
        return self._scan(after.schema, sorted({*after.folders} - {*before.folders}))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self.read(is_in(self.layout.partition_name, partitions))

    def replace(self, df: DataFrame, batch: MicroBatch | None = None) -> Table:
        if not self.holds(batch):
            self.publish(self.stage(df), self.partitions(), batch)
        return self

    def replace_partitions(self, df: DataFrame) -> Table:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        load = self.stage(df)
        return self.publish(load, load.partitions)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> Table:
        version = self._current()
        if not version.holds(batch):
            load = self.stage(df)
            if load.folders or not version.number:
                self.publish(load, (), batch)
        return self

    def compact(self) -> Table:
        """Compact partitions that contain multiple loads into fewer files.

        Partitioned tables without a key skip already compacted loads, so each row is rewritten at most once.
        """
        version = self._current()
        uncompacted = [
            folder
            for folder in version.folders
            if not folder.startswith(f"load={_MERGED_PREFIX}")
        ]
        fragmented = _find_fragmented_folders(
            uncompacted
            if self.layout.partitions and not self._combine
            else version.folders
        )
        if fragmented:
            self._commit(
                self.stage(self._scan(version.schema, fragmented), _MERGED_PREFIX),
                set(fragmented),
            )
        return self

    def unused_folders(self) -> list[str]:
        """List retired directories and staging directories that were never committed."""
        return self._files.glob(f"{self.path}/{{{_PENDING},{_RETIRED}}}/load=*")

    def vacuum(self) -> None:
        """Delete superseded data and version files, but only those written by this instance."""
        active_folders = set(self._current().folders)
        for load_name, folders in list(self._own_loads.items()):
            for unused in (
                folders - active_folders if folders & active_folders else [load_name]
            ):
                self._files.remove(f"{self.path}/{_RETIRED}/{unused}")
            folders &= active_folders
            if not folders:
                self._files.remove(f"{self.path}/{load_name}")
                del self._own_loads[load_name]
        # Retain the previous version, which a retried batch still needs.
        while len(self._own_versions) > 2:
            self._files.remove(self._own_versions.pop(0))

    def stage(self, df: DataFrame, prefix: str = "") -> StagedLoad:
        """Write ``df`` to a staging directory that is not visible to readers."""
        load_name = f"load={prefix}{uuid.uuid4().hex[:16]}"
        output_df = self.layout.arrange(df)
        with preferring(df.sparkSession, _WRITE_SETTINGS):
            writer = output_df.write.options(**_WRITE_OPTIONS).partitionBy(
                *self.layout.partitions
            )
            writer.parquet(f"{self.path}/{_PENDING}/{load_name}")
        folders = self._folders_of(f"{_PENDING}/{load_name}")
        if folders:
            self._own_loads[load_name] = set(folders)
        else:
            self._files.remove(f"{self.path}/{_PENDING}/{load_name}")
        return StagedLoad(output_df.schema, folders)

    def publish(
        self,
        load: StagedLoad,
        replaced_partitions: Collection[str],
        batch: MicroBatch | None = None,
    ) -> Table:
        """Atomically commit a staged load and drop the existing data in ``replaced_partitions``."""
        superseded = {
            folder
            for folder in self._current().folders
            if _get_partition_path(folder) in replaced_partitions
        }
        self._commit(load, superseded, batch)
        return self

    def _commit(
        self,
        load: StagedLoad,
        superseded: Collection[str],
        batch: MicroBatch | None = None,
    ) -> None:
        current = self._current()
        version = _TableVersion(
            number=current.number + 1,
            schema=load.schema.jsonValue(),
            folders=[folder for folder in current.folders if folder not in superseded]
            + load.folders,
            batches=current.batches | ({batch.stream: batch.number} if batch else {}),
        )
        for load_name in {folder.partition("/")[0] for folder in load.folders}:
            self._files.move(
                f"{self.path}/{_PENDING}/{load_name}", f"{self.path}/{load_name}"
            )
        self._files.create_text(
            self._version_path(version.number), json.dumps(asdict(version))
        )
        if not self._own_versions:
            # An earlier run may have failed mid-commit and left orphaned directories visible under the table path.
            superseded = {*self._folders_of("load=*")} - {*version.folders}
        for folder in superseded:
            self._files.move(
                f"{self.path}/{folder}", f"{self.path}/{_RETIRED}/{folder}"
            )
        self._own_versions.append(self._version_path(version.number))

    def _folders_of(self, load_pattern: str) -> list[str]:
        """List the leaf directories of loads matching ``load_pattern``, as relative paths starting at ``load=``."""
        segments = [load_pattern, *[f"{column}=*" for column in self.layout.partitions]]
        return [
            "/".join(path.split("/")[-len(segments) :])
            for path in self._files.glob("/".join([self.path, *segments]))
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _version(self, path: str | None) -> _TableVersion:
        return (
            _TableVersion(**json.loads(self._files.read_text(path)))
            if path
            else _TableVersion()
        )

    def _current(self) -> _TableVersion:
        return self._version(self._files.last_match(f"{self.path}/_versions/*.json"))

    def _around(self, batch: MicroBatch | None) -> tuple[_TableVersion, _TableVersion]:
        """Return the versions just before and after ``batch`` was committed, or the current one twice if it was not."""
        before = after = self._current()
        while before.holds(batch):
            before, after = (
                self._version(
                    self._version_path(before.number - 1) if before.number > 1 else None
                ),
                before,
            )
        return before, after

    def _scan(
        self, schema: dict, folders: list[str], predicate: str = "true"
    ) -> DataFrame:
        def read_folders(base_path: str, names: Collection[str]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType.fromJson(schema).add("load", "string")
            ).option("basePath", base_path)
            return reader.parquet(
                *[f"{base_path}/{name}" for name in sorted(names)]
            ).drop("load")

        superseded = {*folders} - {*self._current().folders}
        retired = {
            folder
            for folder in superseded
            if not self._files.exists(f"{self.path}/{folder}")
        }
        df = read_folders(self.path, {*folders} - retired)
        if retired:
            df = df.unionByName(read_folders(f"{self.path}/{_RETIRED}", retired))
        return (
            self._combine(df.filter(predicate))
            if self._combine and _find_fragmented_folders(folders)
            else df.filter(predicate)
        )


def output_table(
    spark: SparkSession, out_dir: str | None, name: str, layout: Layout | None = None
) -> Table:
    """Return the output table ``name`` under ``out_dir``, or at a new shared path if ``out_dir`` is not set."""
    return Table(spark, resolve_job_folder(spark, out_dir, name), layout)


def replace_all(*loads: tuple[Table, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    concurrently(
        loads[0][0].spark, *[partial(table.replace, df) for table, df in loads]
    )


def _find_fragmented_folders(folders: list[str]) -> list[str]:
    """Return the directories that belong to partitions with more than one load."""
    load_counts = Counter(_get_partition_path(folder) for folder in folders)
    return [
        folder for folder in folders if load_counts[_get_partition_path(folder)] > 1
    ]
