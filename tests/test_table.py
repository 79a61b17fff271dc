from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapehouse.categories import TICKS
from tapehouse.operators.rows import derive
from tapehouse.operators.trades import latest_trades
from tapehouse.sources.table import MicroBatch, Table, store_layout, warehouse_layout
from tapehouse.sources.versions import read_schema_versions
from tests.builders import SECONDS_PER_DAY, table, tick
from tests.support import assert_same_rows, values


@pytest.fixture
def ticks(spark):
    return lambda *rows: table(spark, "ticks", list(rows))


@pytest.fixture
def store(spark, tmp_path):
    return Table(spark, tmp_path / "the store", store_layout(TICKS))


def list_parquet_files(store):
    return set(Path(store.path).rglob("*.parquet"))


def test_files_are_partitioned_by_date_and_sorted(store, ticks):
    store.replace(
        ticks(
            *[
                tick(n, (n % 2) * SECONDS_PER_DAY - n, symbol_code="BA"[n % 3 % 2])
                for n in range(30)
            ]
        )
    )
    assert store.partitions() == {"tick_date=2025-03-03", "tick_date=2025-03-04"}
    assert len(list_parquet_files(store)) == 2
    for file in list_parquet_files(store):
        sort_keys = [
            (row["symbol_code"], row["tick_time"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_replace_partitions_preserves_other_partitions(store, ticks):
    store.replace(ticks(tick(1), tick(2, SECONDS_PER_DAY))).replace_partitions(
        ticks(tick(3, SECONDS_PER_DAY))
    )
    assert values(store.read(), "arrival_id") == [1, 3]
    assert values(
        store.replace(ticks(tick(4, SECONDS_PER_DAY))).read(), "arrival_id"
    ) == [4]


def test_failed_write_leaves_table_unchanged(store, ticks):
    store.replace(ticks(tick(1)))
    with pytest.raises(Exception, match="lost"):
        store.replace(derive(store.read(), price="double(raise_error('lost'))"))
    assert values(store.read(), "arrival_id") == [1]


def test_replace_can_read_from_target_table(store, ticks):
    store.replace(ticks(tick(1), tick(2)))
    assert values(
        store.replace(store.read().filter("arrival_id = 2")).read(), "arrival_id"
    ) == [2]


def test_micro_batch_append_is_idempotent_per_stream(store, ticks):
    for stream, batch_id, arrival_id in [
        ("a", 0, 1),
        ("a", 0, 1),
        ("a", 1, 2),
        ("a", 0, 1),
        ("b", 0, 3),
    ]:
        store.append(ticks(tick(arrival_id)), MicroBatch(stream, batch_id))
    assert values(store.read(), "arrival_id") == [1, 2, 3]


def test_read_before_returns_snapshot_preceding_batch(store, ticks):
    store.append(ticks(tick(1)), MicroBatch("a", 0)).append(
        ticks(tick(2)), MicroBatch("a", 1)
    ).compact()
    assert store.read_before(MicroBatch("a", 0)) is None
    assert values(store.read_before(MicroBatch("a", 1)), "arrival_id") == [1]
    assert values(store.read_before(MicroBatch("a", 2)), "arrival_id") == [1, 2]


def test_empty_batches_create_readable_table_without_data_files(store, ticks):
    with pytest.raises(FileNotFoundError):
        store.read()
    store.append(ticks(), MicroBatch("a", 0)).append(ticks(), MicroBatch("a", 1))
    assert store.read().columns[-1] == "tick_date"
    assert store.read().isEmpty()
    assert [path.name for path in Path(store.path).rglob("[!._]*")] == [
        "000000000001.json"
    ]


def test_keyed_table_reads_same_rows_after_compaction(spark, tmp_path, ticks):
    keyed_table = Table(spark, tmp_path, combine=latest_trades)
    keyed_table.append(ticks(tick(1, 5), tick(2, symbol_code="B"))).append(
        ticks(tick(3, 4), tick(4, 1, symbol_code="B"))
    )
    assert values(keyed_table.read(), "arrival_id") == [1, 4]
    keyed_table.compact().vacuum()
    assert values(keyed_table.read(), "arrival_id") == [1, 4]
    assert len(list_parquet_files(keyed_table)) == 1


def test_vacuum_preserves_files_from_other_runs(spark, store, ticks):
    (previous_run_file,) = list_parquet_files(store.replace(ticks(tick(1))))
    Table(spark, store.path, store.layout).replace(ticks(tick(2))).replace(
        ticks(tick(3))
    ).vacuum()
    assert len(list_parquet_files(store)) == 2
    (unused_dir,) = store.unused_folders()
    assert [
        file.name for file in Path(unused_dir.removeprefix("file:")).rglob("*.parquet")
    ] == [previous_run_file.name]


def test_compaction_skips_already_compacted_files(store, ticks):
    compacted_files = set(
        store.append(ticks(tick(1)))
        .append(ticks(tick(2)))
        .compact()
        .read()
        .inputFiles()
    )
    store.append(ticks(tick(3))).append(ticks(tick(4))).compact().vacuum()
    assert compacted_files < set(store.read().inputFiles())
    assert (
        len(list_parquet_files(store))
        == len(list(Path(store.path).glob("load=*")))
        == 2
    )
    assert values(store.read(), "arrival_id") == [1, 2, 3, 4]


def test_partitioning_preserves_edge_case_source_names(spark, tmp_path, ticks):
    source_names = ["", " ", "007", "a/b=c", "Å", "x" * 999]
    ticks_df = ticks(
        *[tick(n, source_system_name=name) for n, name in enumerate(source_names)]
    )
    partitioned_table = Table(
        spark, tmp_path, warehouse_layout("tick_time", [])
    ).replace(ticks_df)
    assert len(partitioned_table.partitions()) == 6
    assert_same_rows(partitioned_table.read().drop("source", "event_month"), ticks_df)


def test_read_schema_versions_resolves_columns_by_name(spark, tmp_path, ticks):
    ticks_df = ticks(tick(1, price=7.0, open_interest=5))
    ticks_df.drop("open_interest", "open_interest_unit").write.parquet(
        f"{tmp_path}/old"
    )
    ticks_df.selectExpr("'new' AS added", *ticks_df.columns[::-1]).write.parquet(
        f"{tmp_path}/new"
    )
    result_df = read_schema_versions(
        spark, {1: f"{tmp_path}/old", 3: f"{tmp_path}/new"}, TICKS
    )
    assert result_df.columns == ["arrival_id", "schema_version", *TICKS.columns]
    assert values(result_df, "schema_version", "price", "open_interest") == [
        (1, 7.0, None),
        (3, 7.0, 5),
    ]
