import itertools
import math
import random

import pytest
from pyspark.errors import StreamingQueryException

from tapehouse.categories import TICKS
from tapehouse.plans import streams
from tapehouse.plans.sql import load_statement
from tapehouse.sources.inputs import stream_table, read, table_path
from tapehouse.sources.table import Table
from tapehouse.streaming import views
from tapehouse.streaming.features import FeatureRefresh
from tapehouse.streaming.ingest import ingest_topics
from tests import models
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    control,
    append_input_files,
    frame,
    indicator,
    operation,
    record,
    tick,
    tick_record,
)
from tests.support import assert_same_rows, query_duckdb, fail_before_publish, values


def test_ingest_is_exactly_once_after_crash(spark, tmp_path):
    first_batch = [tick_record(5), record(6, b"cut")]
    second_batch = [tick_record(2, SECONDS_PER_DAY), tick_record(7, event_ref="ref-5")]
    streams.ingest_tick_topic(
        spark, append_input_files(tmp_path, buffer_records=first_batch * 2), tmp_path
    )
    append_input_files(
        tmp_path, buffer_records=[*first_batch, *second_batch, record(8, None)]
    )
    with fail_before_publish("_unqualified"), pytest.raises(StreamingQueryException):
        streams.ingest_tick_topic(spark, tmp_path, tmp_path)
    assert values(
        streams.ingest_tick_topic(spark, tmp_path, tmp_path), "record_id"
    ) == [2, 5, 7]
    assert values(
        Table(spark, tmp_path / "tick_ingest" / TICKS.topic).unqualified().read(),
        "record_id",
    ) == [6, 8]


def test_ingest_starts_from_latest_offset_only_on_first_run(spark, tmp_path):
    buffer_path = table_path(
        append_input_files(tmp_path, buffer_records=[tick_record(1)]), "buffer_records"
    )
    job, query = ingest_topics(
        spark,
        buffer_path,
        [TICKS.topic],
        tmp_path / "store",
        "latest",
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_input_files(tmp_path, buffer_records=[tick_record(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    append_input_files(tmp_path, buffer_records=[tick_record(3)])
    ingest_topics(
        spark, buffer_path, [TICKS.topic], tmp_path / "store", "latest", None
    )[1].awaitTermination()
    assert values(job.tables[TICKS.topic].read(), "record_id") == [2, 3]


def test_ingest_mirrors_records_to_catalog_table(spark, tmp_path):
    buffer_path = table_path(
        append_input_files(tmp_path, buffer_records=[tick_record(1), record(2, None)]),
        "buffer_records",
    )
    spark.sql(f"CREATE DATABASE realtime_store LOCATION '{tmp_path}/database'")
    _, query = ingest_topics(
        spark,
        buffer_path,
        [TICKS.topic],
        tmp_path / "store",
        interval=None,
        mirror="realtime_store",
    )
    query.awaitTermination()
    assert values(spark.table(f"realtime_store.{TICKS.topic}"), "event_ref") == [
        "ref-1"
    ]


def test_ingest_validation_fails_when_no_records_are_decoded(spark, tmp_path):
    with pytest.raises(RuntimeError, match="could be decoded"):
        streams.ingest_tick_topic(
            spark, append_input_files(tmp_path, buffer_records=[record(1, b"cut")])
        )
    with pytest.raises(RuntimeError, match="has had no records"):
        streams.ingest_tick_topic(
            spark,
            append_input_files(tmp_path / "quiet", buffer_records=[]),
            strict=True,
        )


def test_frames_are_archived_verbatim_without_duplicates(spark, tmp_path):
    rows = [
        frame(1, None),
        frame(2, ""),
        frame(3, ' {"topic": "smd+1"}\n'),
        frame(4, '{"topic":"SMD"}', SECONDS_PER_DAY),
    ]
    for batch in (rows[1:3], rows):
        archive = streams.archive_raw_frames(
            spark, append_input_files(tmp_path, raw_frames=batch), tmp_path
        )
    kinds = ["invalid", "invalid", "smd", "other"]
    expected = [
        (row["frame_id"], row["frame"], kind)
        for row, kind in zip(rows, kinds, strict=True)
    ]
    assert values(archive, "frame_id", "frame", "kind") == expected


def test_backups_preserve_source_duplicates_without_adding_more(spark, tmp_path):
    append_input_files(
        tmp_path,
        buffer_records=[record(1, b"abc"), record(2, None, "Odd Topic")],
        ticks=[tick(1), tick(2, SECONDS_PER_DAY)],
    )
    streams.archive_buffer_and_store(spark, tmp_path, tmp_path)
    manifest = streams.archive_buffer_and_store(
        spark,
        append_input_files(tmp_path, buffer_records=[record(1, b"abc")]),
        tmp_path,
    )
    assert_same_rows(
        manifest, query_duckdb(tmp_path, load_statement("archive_buffer_and_store"))
    )


def test_ticks_and_bars_are_consistent_after_crash_between_commits(spark, tmp_path):
    streams.stream_buffer_to_bars(
        spark,
        append_input_files(tmp_path, buffer_records=[tick_record(1, 30)]),
        tmp_path,
    )
    append_input_files(
        tmp_path,
        buffer_records=[
            tick_record(2, 10, price=7.0),
            tick_record(3, 30, event_ref="ref-1"),
        ],
    )
    with fail_before_publish("/ticks"), pytest.raises(StreamingQueryException):
        streams.stream_buffer_to_bars(spark, tmp_path, tmp_path)
    bars = streams.stream_buffer_to_bars(spark, tmp_path, tmp_path)
    assert values(bars, "open", "close", "tick_count") == [(7, 10, 2)]
    assert values(
        Table(spark, tmp_path / "buffer_to_bars/ticks").read(), "record_id"
    ) == [1, 2]


def test_order_book_retry_is_idempotent_when_only_state_was_committed(spark, tmp_path):
    events = [control(0), operation(1, 0, 1, 0, 1.0), operation(2, 0, 1, 0, 2.0)]
    streams.stream_replay_order_book(
        spark, append_input_files(tmp_path, socket_events=events[:2]), tmp_path
    )
    with fail_before_publish("/book_changes"), pytest.raises(StreamingQueryException):
        streams.stream_replay_order_book(
            spark, append_input_files(tmp_path, socket_events=events[2:]), tmp_path
        )
    assert_same_rows(
        streams.stream_replay_order_book(spark, tmp_path, tmp_path),
        models.replay_books(events),
    )


@pytest.mark.parametrize(
    ("run", "folder"),
    [
        (streams.stream_replay_order_book, "book_keeper"),
        (streams.stream_publish_socket_feeds, "socket_publisher"),
    ],
)
def test_quarantines_out_of_order_events_but_not_redeliveries(
    spark, tmp_path, run, folder
):
    events = [
        control(0),
        *(operation(event_id, 1, 1, 0, float(event_id)) for event_id in (1, 3, 4)),
    ]
    run(spark, append_input_files(tmp_path, socket_events=events[::2]), tmp_path)
    run(
        spark,
        append_input_files(
            tmp_path,
            socket_events=[*events, events[1], control(2, symbol_code="other")],
        ),
        tmp_path,
    )
    out_of_order_events = Table(spark, tmp_path / folder / "overtaken").read()
    assert values(out_of_order_events, "event_id", "price", "seen_until") == [
        (1, 1.0, 3)
    ]


def test_out_of_order_quote_is_quarantined_exactly_once_after_crash(spark, tmp_path):
    def make_quote(frame_id, conid):
        return frame(frame_id, {"topic": f"smd+{conid}", "conid": conid, "31": "1.5"})

    streams.stream_normalize_ticks(
        spark,
        append_input_files(
            tmp_path, raw_frames=[make_quote(5, 1)], contract_listings=[]
        ),
        tmp_path,
    )
    append_input_files(
        tmp_path,
        raw_frames=[
            make_quote(3, 1),
            make_quote(4, 2),
            make_quote(5, 1),
            make_quote(6, 1),
        ],
    )
    with fail_before_publish("/overtaken"), pytest.raises(StreamingQueryException):
        streams.stream_normalize_ticks(spark, tmp_path, tmp_path)
    streams.stream_normalize_ticks(
        spark, append_input_files(tmp_path, raw_frames=[make_quote(3, 1)]), tmp_path
    )
    out_of_order_quotes = Table(spark, tmp_path / "tick_normalizer/overtaken").read()
    assert values(out_of_order_quotes, "frame_id", "frame", "seen_until") == [
        (3, make_quote(3, 1)["frame"], 5)
    ]


def test_bars_apply_late_ticks_and_ignore_duplicates(spark, tmp_path):
    job = views.LiveBars(spark, tmp_path / "bars")
    job.batches_between_compactions = 2
    batches = [
        [tick(1, 30, open_interest=7), tick(2, 31, math.nan)],
        [tick(3, 9 * SECONDS_PER_DAY), tick(4, 40, 11.0)],
        [
            tick(5, 10, 8.0, open_interest=6),
            tick(6, 30, event_ref="ref-1"),
            tick(7, 5 * SECONDS_PER_DAY, event_ref="ref-2"),
        ],
        [tick(4, 40, 11.0)],
    ]
    for batch in batches:
        job.drain(
            stream_table(spark, append_input_files(tmp_path, ticks=batch), "ticks")
        )
        expected = query_duckdb(tmp_path, load_statement("stream_bars"))
        assert_same_rows(job.bars.read().select(*expected[0]), expected)


def test_dedup_watermark_bounds_state_and_distinguishes_late_events_from_duplicates(
    spark, tmp_path
):
    job = views.DistinctTicks(spark, tmp_path / "distinct", copy_horizon="1 hour")
    job.drain(
        stream_table(
            spark,
            append_input_files(tmp_path, ticks=[tick(1), tick(2, SECONDS_PER_DAY)]),
            "ticks",
        )
    )
    append_input_files(
        tmp_path,
        ticks=[
            tick(3, 5),
            tick(4, SECONDS_PER_DAY, event_ref="ref-2"),
            tick(5, event_ref="ref-1"),
        ],
    )
    with fail_before_publish("/ticks"), pytest.raises(StreamingQueryException):
        job.drain(stream_table(spark, tmp_path, "ticks"))
    job.drain(
        stream_table(
            spark,
            append_input_files(tmp_path, ticks=[tick(6, 5, event_ref="ref-3")]),
            "ticks",
        )
    )
    assert values(job.ticks.read(), "arrival_id") == [1, 2, 3]
    assert values(
        spark.read.format("statestore").load(job.checkpoint).select("key.*"),
        "event_ref",
    ) == ["ref-2"]


def test_tick_indicator_join_matches_regardless_of_arrival_order(spark, tmp_path):
    early_tick, late_tick = tick(1), tick(3, 10)
    on_time_indicator, late_indicator = (
        indicator(n, early_tick, ingestion_time=at(3600 + n - 2)) for n in (2, 3)
    )
    batches = [
        {
            "ticks": [early_tick, tick(2, 9 * SECONDS_PER_DAY)],
            "indicators": [indicator(1, late_tick)],
        },
        {
            "ticks": [late_tick, early_tick],
            "indicators": [
                on_time_indicator,
                late_indicator,
                indicator(4, early_tick, symbol_code="other"),
            ],
        },
        {"ticks": [late_tick | {"arrival_id": 4}], "indicators": [on_time_indicator]},
    ]
    for batch, expected_ids in zip(batches, ([], [1, 2], [1, 2]), strict=True):
        joined = streams.stream_tick_indicator_join(
            spark, append_input_files(tmp_path, **batch), tmp_path
        )
        assert values(joined, "indicator_arrival_id") == expected_ids


def test_feed_timeout_alert_stays_open_until_next_heartbeat(spark, tmp_path):
    frame_ids = itertools.count()

    def ingest_and_get_alerts(*rows):
        alerts = streams.stream_feed_timeout(
            spark, append_input_files(tmp_path, raw_frames=list(rows)), tmp_path
        )
        return values(alerts, "last_heartbeat", "resumed_at")

    def make_heartbeat(seconds):
        return frame(
            next(frame_ids),
            {"topic": "system", "hb": models.millis(at(seconds))},
            seconds,
        )

    assert (
        ingest_and_get_alerts(
            make_heartbeat(0), make_heartbeat(60), frame(next(frame_ids), None, 120)
        )
        == []
    )
    assert ingest_and_get_alerts(
        frame(next(frame_ids), {"topic": "smd+1"}, 120.001)
    ) == [(at(60), None)]
    assert ingest_and_get_alerts(make_heartbeat(200), make_heartbeat(100)) == [
        (at(100), at(200))
    ]


@pytest.mark.parametrize("trusted", [False, True])
def test_incremental_features_match_full_recompute_regardless_of_arrival_order(
    spark, tmp_path, trusted
):
    rng, rows = random.Random(4), []
    for arrival_id in range(150):
        event_id = rng.randrange(90)
        seconds = (event_id if trusted else rng.randrange(90)) * 1_700 // 3_000 * 3_000
        ingestion_time = at(rng.choice([-1, 1, 2]))
        fields = {
            "event_ref": f"ref-{event_id}",
            "ingestion_time": ingestion_time,
            "symbol_code": "AAB"[event_id % 3],
        }
        rows.append(
            tick(
                arrival_id,
                seconds,
                rng.choice([9.0, 10.0, 12.0, 0.0]),
                rng.choice([1.0, 2.5]),
                **fields,
            )
        )
    job = FeatureRefresh(spark, tmp_path / "features", at(0), trust_identities=trusted)
    for cutoff_seconds in (-1, 1, 2):
        append_input_files(
            tmp_path,
            ticks=[row for row in rows if row["ingestion_time"] <= at(cutoff_seconds)],
        )
        job.load_history(read(spark, tmp_path, "ticks"))
        if cutoff_seconds > 0:
            job.drain(stream_table(spark, tmp_path, "ticks"))
        assert_same_rows(
            job.features(),
            query_duckdb(tmp_path, load_statement("hybrid_feature_refresh")),
        )
