"""Alerts on connectors whose heartbeats have stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import SOURCE_COLUMN
from tapehouse.functions.clock import bucket_start, plus_seconds
from tapehouse.functions.sqltext import literal, over
from tapehouse.operators.frames import with_heartbeat
from tapehouse.operators.rows import aggregate, derive, project, union_by_name
from tapehouse.runtime import cached
from tapehouse.sources.table import MicroBatch, date_layout
from tapehouse.streaming.job import StreamJob
from tapehouse.streaming.timeline import HourlyCountIndex

CONNECTOR_KEY = (SOURCE_COLUMN, "component_instance_name")

_ALERT_KEY = (*CONNECTOR_KEY, "last_heartbeat")


class FeedTimeoutMonitor(StreamJob):
    """Maintain one alert per heartbeat gap longer than ``tolerance_seconds``.

    ``resumed_at`` is null while the gap is ongoing. The current time comes from the latest frame,
    not the wall clock, so a replay raises the same alerts. Each batch reads its connectors' heartbeats
    starting from the one preceding its earliest heartbeat, and writes only the alerts that changed.
    """

    def __init__(self, spark: SparkSession, root: str, tolerance_seconds: int = 60):
        super().__init__(spark, root)
        self._tolerance_seconds = tolerance_seconds
        self._alerts = self.revised_table(
            "feed_alerts", date_layout("alert_date", "last_heartbeat"), _ALERT_KEY
        )
        self._latest = self.table("last_heard", combine=_get_latest_activity)
        self._beats = self.table(
            "heartbeats", date_layout("beat_date", "heartbeat", ["heartbeat"])
        )
        self._timeline = HourlyCountIndex(self, self._beats, CONNECTOR_KEY, "heartbeat")

    def alerts(self) -> DataFrame:
        return project(
            self._alerts.read().filter("holds"), *_ALERT_KEY, "alert_time", "resumed_at"
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        # A timeout cannot fit within a tolerance-sized window, so only its first and last heartbeats are needed.
        window_start = bucket_start("heartbeat", self._tolerance_seconds)
        bounds_expr = "array(min(heartbeat), max(heartbeat))"
        windows = aggregate(
            with_heartbeat(df),
            [*CONNECTOR_KEY, window_start],
            ends=bounds_expr,
            received_at="max(received_at)",
        )
        with cached(
            project(
                windows,
                *CONNECTOR_KEY,
                "received_at",
                heartbeat="explode(array_distinct(ends))",
            )
        ) as activity:
            new_heartbeats = _get_distinct_heartbeats(activity)
            previous_activity = union_by_name(
                [activity.limit(0), self._latest.read_before(batch)]
            )
            with cached(
                _get_distinct_heartbeats(
                    union_by_name(
                        [
                            previous_activity,
                            self._timeline.stretch(new_heartbeats, 1, batch),
                        ]
                    )
                )
            ) as existing_heartbeats:
                heartbeats = union_by_name(
                    [existing_heartbeats, new_heartbeats]
                ).distinct()
                previous_alerts = self._silences(existing_heartbeats, previous_activity)
                current_alerts = self._silences(
                    heartbeats, union_by_name([previous_activity, activity])
                )
                upserts = current_alerts.subtract(previous_alerts)
                retractions = previous_alerts.join(
                    current_alerts, list(_ALERT_KEY), "left_anti"
                )
                changes = union_by_name(
                    [derive(upserts, holds="true"), derive(retractions, holds="false")]
                )
                self.append(
                    batch,
                    (self._alerts, derive(changes, revision=f"{batch.number}L")),
                    (self._latest, _get_latest_activity(activity)),
                    (self._beats, new_heartbeats),
                    self._timeline.recount(
                        heartbeats.join(
                            new_heartbeats, list(CONNECTOR_KEY), "left_semi"
                        ),
                        batch.number,
                    ),
                )

    def _silences(self, heartbeats: DataFrame, heard: DataFrame) -> DataFrame:
        now_micros = (
            aggregate(heard, [], micros="unix_micros(max(received_at))").first().micros
        )
        gaps = project(
            heartbeats,
            *CONNECTOR_KEY,
            last_heartbeat="heartbeat",
            alert_time=plus_seconds("heartbeat", self._tolerance_seconds),
            resumed_at=f"lead(heartbeat) {over(CONNECTOR_KEY, ['heartbeat'])}",
        )
        return gaps.filter(
            f"coalesce(resumed_at, timestamp_micros(bigint({literal(now_micros)}))) > alert_time"
        )


def _get_distinct_heartbeats(df: DataFrame) -> DataFrame:
    return project(
        df.filter("heartbeat IS NOT NULL"), *CONNECTOR_KEY, "heartbeat"
    ).distinct()


def _get_latest_activity(heard: DataFrame) -> DataFrame:
    return aggregate(
        heard, CONNECTOR_KEY, received_at="max(received_at)", heartbeat="max(heartbeat)"
    )
