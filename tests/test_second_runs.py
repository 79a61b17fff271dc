"""Tests that incremental runs and restarts do not lose, duplicate or reprocess data."""

import math
import os
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tapehouse.categories import TICKS
from tapehouse.plans import store, streams, upkeep, warehouse
from tapehouse.plans.sql import load_statement
from tapehouse.sources.files import HadoopFileSystem
from tapehouse.sources.inputs import table_path
from tapehouse.sources.table import Table, store_layout
from tapehouse.streaming.ingest import TopicIngest, ingest_topics
from tapehouse.streaming.job import StreamJob
from tapehouse.streaming.replay import replay
from tests import models
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    append_input_files,
    frame,
    record,
    release,
    table,
    terms,
    tick,
    tick_record,
)
from tests.support import assert_same_rows, query_duckdb, fail_before_publish, values

FEBRUARY_OFFSET = -10 * SECONDS_PER_DAY


def corrupt_files(directory, pattern):
    """Corrupt files on purpose, so that reading them fails."""
    files = list(Path(directory).rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"must not be read")


class BatchRecorder(StreamJob):
    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.rows, self.batches = self.table("rows"), []

    def process(self, df, batch):
        self.batches.append(values(df, "arrival_id"))
        self.rows.append(df, batch)


def test_replay_reads_only_new_files_and_resumes_batches_after_failure(spark, tmp_path):
    input_dir = tmp_path / "raw data"
    job_dir = tmp_path / "job"
    append_input_files(input_dir, ticks=[tick(n) for n in (4, 1, 6)])
    append_input_files(input_dir, ticks=[tick(n) for n in (2, 5, 3)])
    assert replay(
        BatchRecorder(spark, job_dir), input_dir, "ticks", loads=3
    ).batches == [[1, 2], [3, 4], [5, 6]]
    assert not list((job_dir / "_inbox").rglob("*.parquet"))

    corrupt_files(input_dir, "[0-9].parquet")
    assert (
        replay(BatchRecorder(spark, job_dir), input_dir, "ticks", loads=3).batches == []
    )
    append_input_files(input_dir, ticks=[tick(n) for n in (9, 8, 7)])
    with fail_before_publish("/rows"), pytest.raises(StreamingQueryException):
        replay(BatchRecorder(spark, job_dir), input_dir, "ticks", loads=3)
    corrupt_files(input_dir, "[0-9].parquet")
    resumed_job = replay(BatchRecorder(spark, job_dir), input_dir, "ticks")
    assert resumed_job.batches == [[7], [8], [9]]
    assert values(resumed_job.rows.read(), "arrival_id") == list(range(1, 10))


def test_polling_replay_runs_until_query_terminates(spark, tmp_path):
    class InputAppendingRecorder(BatchRecorder):
        def process(self, df, batch):
            super().process(df, batch)
            if batch.number == 2:
                raise InterruptedError("enough")
            append_input_files(tmp_path, ticks=[tick(batch.number + 2)])

    job = InputAppendingRecorder(spark, tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="enough"):
        replay(
            job,
            append_input_files(tmp_path, ticks=[tick(1)]),
            "ticks",
            poll_seconds=0.05,
        )
    assert job.batches == [[1], [2], [3]]


def test_files_with_old_modification_times_are_ingested_and_archived(spark, tmp_path):
    for number in (1, 2):
        append_input_files(
            tmp_path,
            buffer_records=[tick_record(number)],
            raw_frames=[frame(number, "")],
            ticks=[tick(number)],
        )
        for file in tmp_path.glob("*.parquet/2.parquet"):
            os.utime(file, (time.time() - 30 * SECONDS_PER_DAY,) * 2)
        assert streams.ingest_tick_topic(spark, tmp_path, tmp_path).count() == number
        assert streams.archive_raw_frames(spark, tmp_path, tmp_path).count() == number
        assert (
            values(
                streams.archive_buffer_and_store(spark, tmp_path, tmp_path), "row_count"
            )
            == [number] * 2
        )


def test_plain_parquet_read_of_overwritten_table_has_no_duplicates(spark, tmp_path):
    for number in (1, 2):
        bars = store.bars_1s(
            spark, append_input_files(tmp_path, ticks=[tick(number, number)]), tmp_path
        )
    assert bars.count() == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bars_1s").select(bars.columns), bars
    )


def test_next_write_hides_files_from_interrupted_commit(spark, tmp_path):
    def append_tick(arrival_id):
        Table(spark, tmp_path, store_layout(TICKS)).append(
            table(spark, "ticks", [tick(arrival_id)])
        )

    with mock.patch.object(
        HadoopFileSystem, "create_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        append_tick(1)
    append_tick(2)
    assert values(spark.read.parquet(str(tmp_path)), "arrival_id") == [2]


def test_retention_loads_new_input_and_drops_expired_rows(spark, tmp_path):
    append_input_files(
        tmp_path, ticks=[tick(1), tick(2, 2 * SECONDS_PER_DAY)], buffer_records=[]
    )
    upkeep.prune_expired(spark, tmp_path, tmp_path)
    append_input_files(
        tmp_path, ticks=[tick(2, 2 * SECONDS_PER_DAY), tick(3, 3 * SECONDS_PER_DAY)]
    )
    for _ in range(2):
        report = upkeep.prune_expired(
            spark, tmp_path, tmp_path, store_clock="2025-03-08"
        )
        assert [
            (day.day, retained_count)
            for day, retained_count in values(report, "data_date", "rows_kept")
        ] == [(3, 0), (5, 2), (6, 1)]
    assert values(spark.read.parquet(f"{tmp_path}/retained_ticks"), "arrival_id") == [
        2,
        2,
        3,
    ]
    assert Table(spark, tmp_path / "retained_ticks").unused_folders()


@pytest.mark.parametrize(
    "load", [warehouse.load_silver_ticks, warehouse.load_fact_ticks]
)
def test_rejected_row_in_another_month_is_removed_without_affecting_valid_rows(
    spark, tmp_path, load
):
    def load_and_get_refs(name, *ticks):
        input_dir = append_input_files(
            tmp_path / name,
            ticks=list(ticks),
            derivative_symbols=[terms(1)],
            data_dictionary=[],
        )
        return values(load(spark, input_dir, tmp_path), "event_ref")

    load_and_get_refs(
        "first",
        tick(1, FEBRUARY_OFFSET),
        tick(2, FEBRUARY_OFFSET),
        tick(3),
        tick(4, FEBRUARY_OFFSET, math.nan),
    )
    invalid_ticks = [
        tick(2, FEBRUARY_OFFSET, math.nan),
        tick(6, FEBRUARY_OFFSET, math.nan, event_ref="ref-1"),
    ]
    assert load_and_get_refs("second", tick(5), *invalid_ticks) == ["ref-1", "ref-5"]
    (quarantine_path,) = tmp_path.glob("*/*_unqualified")
    assert values(Table(spark, quarantine_path).read(), "arrival_id") == [2, 4, 6]


def test_dropped_dimension_member_keeps_surrogate_key_when_restored(spark, tmp_path):
    def build_instrument_keys(*symbols):
        input_dir = append_input_files(
            tmp_path / "".join(symbols),
            derivative_symbols=[terms(*args) for args in enumerate(symbols)],
        )
        return dict(
            values(
                warehouse.build_dim_instrument(spark, input_dir, tmp_path),
                "symbol_code",
                "instrument_key",
            )
        )

    assert build_instrument_keys("AA", "ZZ") == {"AA": 1, "ZZ": 2}
    assert build_instrument_keys("AA") == {"AA": 1}
    assert build_instrument_keys("AA", "NEW") == {"AA": 1, "NEW": 3}
    assert build_instrument_keys("ZZ") == {"ZZ": 2}


def test_release_versions_are_merged_across_loads(spark, tmp_path):
    versions = [
        release(1, ["new"], ingestion_time=at(5)),
        release(2, ["old"], ingestion_time=at(1)),
    ]
    current_releases = upkeep.upsert_release_reference(
        spark, append_input_files(tmp_path, economic_releases=versions), tmp_path
    )
    assert values(current_releases, "underlyings") == ["new"]
    assert len(list(tmp_path.glob("current_releases/_versions/*.json"))) == 2


def test_feature_refresh_applies_late_history_and_skips_old_bar_partitions(
    spark, tmp_path
):
    def refresh(*ticks):
        return streams.hybrid_feature_refresh(
            spark,
            append_input_files(tmp_path, ticks=list(ticks)),
            tmp_path,
            at(5 * SECONDS_PER_DAY),
        )

    refresh(
        tick(0, price=5.0),
        *[tick(n, SECONDS_PER_DAY + 300 * n, float(n)) for n in range(1, 50)],
    )
    assert_same_rows(
        refresh(tick(50, 600, 7.0)),
        query_duckdb(tmp_path, load_statement("hybrid_feature_refresh")),
    )
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.rglob("bar_date=2025-03-03/*.parquet")
    }
    corrupt_files(tmp_path, "bar_date=2025-03-03/*.parquet")
    refresh(tick(51, SECONDS_PER_DAY + 300 * 48, 9.0))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(
        refresh(), query_duckdb(tmp_path, load_statement("hybrid_feature_refresh"))
    )
    assert (
        Table(spark, tmp_path / "feature_refresh/features").read("revision = 3").count()
        == 2
    )


def test_alerts_from_earlier_days_are_not_reprocessed(spark, tmp_path):
    def ingest_and_get_resume_times(*offsets):
        heartbeats = [
            frame(offset, {"topic": "system", "hb": models.millis(at(offset))}, offset)
            for offset in offsets
        ]
        return values(
            streams.stream_feed_timeout(
                spark, append_input_files(tmp_path, raw_frames=heartbeats), tmp_path
            ),
            "resumed_at",
        )

    assert ingest_and_get_resume_times(0, 100, SECONDS_PER_DAY) == [
        at(100),
        at(SECONDS_PER_DAY),
    ]
    corrupt_files(tmp_path, "beat_date=2025-03-03/*.parquet")
    assert ingest_and_get_resume_times(2 * SECONDS_PER_DAY) == [
        at(100),
        at(SECONDS_PER_DAY),
        at(2 * SECONDS_PER_DAY),
    ]
    assert values(
        Table(spark, tmp_path / "feed_timeouts/feed_alerts").read(), "revision"
    ) == [0, 0, 1]


def test_mirror_writes_are_exactly_once_across_redelivery_and_retry(spark, tmp_path):
    spark.sql(f"CREATE DATABASE mirrored LOCATION '{tmp_path}/database'")

    def ingest(*records):
        buffer_path = table_path(
            append_input_files(tmp_path, buffer_records=list(records)), "buffer_records"
        )
        _, query = ingest_topics(
            spark,
            buffer_path,
            [TICKS.topic],
            tmp_path / "store",
            interval=None,
            mirror="mirrored",
        )
        query.awaitTermination()

    def process_then_fail(*args, original_process=TopicIngest.process):
        original_process(*args)
        raise InterruptedError

    ingest(tick_record(1))
    with mock.patch.object(TopicIngest, "process", process_then_fail), pytest.raises(
        StreamingQueryException
    ):
        ingest(tick_record(1), tick_record(2))
    ingest(tick_record(2), record(3, None))
    assert values(spark.table(f"mirrored.{TICKS.topic}"), "event_ref") == [
        "ref-1",
        "ref-2",
    ]
