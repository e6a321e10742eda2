"""Streaming alert jobs. Each job stores its table, state and checkpoint under one ``folder``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, window

from barovane import scratch
from barovane.functions.clock import format_date, from_us, to_us
from barovane.operators.messages import extract_routed_readings
from barovane.operators.presence import (
    DEFAULT_GAP_S,
    get_quorum_time_range,
    merge_activity_intervals,
    build_silence_alerts,
    aggregate_time_slots,
)
from barovane.operators.series import get_timestamped_temperatures
from barovane.schemas import SERIES_KEY, SUBSET_KEY
from barovane.sources.table import Table
from barovane.sources.topic import Topic
from barovane.streaming.live_table import BY_DAY, GroupedView, LiveTable
from barovane.streaming.runner import for_each_batch

_SILENCE_ALERT_SCHEMA = (
    "tenant_id bigint, subset_name string, sensor_id bigint, last_heard_at timestamp_ntz, "
    "raised_at timestamp_ntz, cleared_at timestamp_ntz, status string, day string"
)
_STRETCH_SCHEMA = "sensor_id bigint, start_us bigint, end_us bigint, next_us bigint, first_us bigint, day string"


def live_jump_alerts(
    topic: Topic,
    folder: str,
    every_s: int | None = None,
    max_swing: float = 10.0,
    period: str = "30 minutes",
    slide: str = "10 minutes",
) -> LiveTable:
    """Emit one alert per series and sliding window whose temperature range exceeds ``max_swing``.

    All values ever sent are included, so a correction can widen an alert's range but never retract
    the alert. The ledger stores each batch's min and max per window rather than raw readings.
    """
    group_cols = ["day", *SERIES_KEY, "window_start"]
    readings = (
        get_timestamped_temperatures(extract_routed_readings(topic.stream()))
        .withColumn("time", from_us(col("time_us")))
        .withColumn("window_start", window("time", period, slide)["start"])
        .withColumn("day", format_date(col("window_start")))
        .selectExpr(
            *group_cols,
            "temperature AS temperature_min",
            "temperature AS temperature_max",
        )
    )

    def aggregate_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy(group_cols).agg(
            F.min("temperature_min").alias("temperature_min"),
            F.max("temperature_max").alias("temperature_max"),
        )

    def detect_jumps(facts: DataFrame) -> DataFrame:
        return aggregate_ranges(facts).filter(
            expr("double(temperature_max) - temperature_min") > max_swing
        )

    view = GroupedView(folder, readings, readings.columns, group_cols, detect_jumps)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        view.update(aggregate_ranges(batch), batch_id)

    return LiveTable(
        for_each_batch(readings, process_batch, view.checkpoint, every_s), view.table
    )


def live_silence_alerts(
    topic: Topic,
    subsets: DataFrame,
    folder: str,
    every_s: int | None = None,
    silence_s: int = DEFAULT_GAP_S,
    quorum: int = 3,
) -> LiveTable:
    """Alert each of a sensor's subsets when it sends no valid data for ``silence_s`` seconds.

    An alert clears when the sensor resumes. ``sent_at`` comes from the sender's clock, so the
    current time is taken to be the latest time reached by ``quorum`` sensors; fewer sensors cannot
    advance it. Subset members that have never reported count as silent since the start of the topic
    and have a null ``last_heard_at``.

    Alerts depend only on which messages have arrived, not on their order or batching: a late
    message can shorten, split or retract an alert. The state holds each sensor's activity
    intervals. A batch reads every sensor's latest interval, and older ones only as far back as the
    batch's time range requires.
    """
    spark = topic.spark
    alert_key = (*SUBSET_KEY, "sensor_id", "raised_at")
    table = Table(spark, f"{folder}/table", _SILENCE_ALERT_SCHEMA, alert_key, BY_DAY)
    state = Table(
        spark, f"{folder}/stretches", _STRETCH_SCHEMA, ("sensor_id", "start_us"), BY_DAY
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_intervals, metrics = scratch.materialize_measured(
            aggregate_time_slots(batch, ["sensor_id"], silence_s),
            earliest_us=F.min("start_us"),
        )
        if metrics["earliest_us"] is None:
            return
        # Silences that ended before both this batch and the previous quorum time cannot change.
        time_range = get_quorum_time_range(state.read(), quorum)
        horizon_us = lit(
            min(metrics["earliest_us"], time_range[1]) if time_range else None
        ).cast("bigint")
        stored_intervals = state.read().filter(
            _is_within_horizon(col("next_us"), horizon_us)
        )
        intervals = scratch.materialize(
            merge_activity_intervals(stored_intervals, batch_intervals, silence_s)
        )
        # Write alerts before state, so a crash in between replays the batch against the old state.
        if time_range := get_quorum_time_range(intervals, quorum):
            alerts = build_silence_alerts(intervals, subsets, *time_range, silence_s)
            stored_alerts = table.read().filter(
                _is_within_horizon(col("cleared_at"), from_us(horizon_us))
                | isnull("last_heard_at")
            )
            table.supersede(
                stored_alerts, alerts.withColumn("day", format_date(col("raised_at")))
            )
        state.supersede(
            stored_intervals,
            intervals.withColumn("day", format_date(from_us(col("start_us")))),
        )

    sent_us = to_us(col("sent_at"))
    events = (
        extract_routed_readings(topic.stream())
        .select("sensor_id", sent_us.alias("time_us"))
        .dropna()
    )
    return LiveTable(
        for_each_batch(events, process_batch, f"{folder}/checkpoint", every_s), table
    )


def _is_within_horizon(time: Column, horizon: Column) -> Column:
    return time.isNull() | horizon.isNull() | (time >= horizon)
