"""Live dashboard tables. Each job stores its table, ledger and checkpoint under one ``folder``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from barovane import scratch
from barovane.functions.clock import SECOND_US, format_date, floor_div, from_us, to_us
from barovane.operators.counts import is_valid_hour
from barovane.operators.messages import extract_routed_readings
from barovane.operators.ordering import latest_per_key
from barovane.operators.presence import (
    DEFAULT_GAP_S,
    sessionize_intervals,
    interval_aggregates,
)
from barovane.operators.series import with_event_time
from barovane.operators.statistics import compute_subset_hourly_stats, summarize
from barovane.schemas import (
    DATASET_HOUR_KEY,
    MEASURES,
    MESSAGE_POSITION_COLUMNS,
    ROW_KEY,
    SERIES_KEY,
    SUBSET_KEY,
)
from barovane.sources.table import Table
from barovane.sources.topic import Topic
from barovane.streaming.live_table import BY_DAY, GroupedView, LiveTable
from barovane.streaming.runner import for_each_batch


def live_hourly_counts(
    topic: Topic, folder: str, every_s: int | None = None
) -> LiveTable:
    """Count distinct row keys per dataset and clock hour, so a resent reading counts once."""
    row_keys = (
        extract_routed_readings(topic.stream()).filter(is_valid_hour()).select(*ROW_KEY)
    )

    def count_readings(facts: DataFrame) -> DataFrame:
        return summarize(facts, DATASET_HOUR_KEY, measures=[])

    return GroupedView(
        folder, row_keys, ROW_KEY, DATASET_HOUR_KEY, count_readings
    ).start(every_s)


def live_subset_stats(
    topic: Topic, subsets: DataFrame, folder: str, every_s: int | None = None
) -> LiveTable:
    """Maintain hourly temperature statistics per subset, using each reading's latest version."""
    versions = extract_routed_readings(topic.stream()).select(
        *ROW_KEY, *MESSAGE_POSITION_COLUMNS, "temperature"
    )

    def compute_stats(facts: DataFrame) -> DataFrame:
        latest_df = latest_per_key(facts, ROW_KEY, MESSAGE_POSITION_COLUMNS)
        return compute_subset_hourly_stats(latest_df, subsets, ["temperature"]).drop(
            "sensor_count"
        )

    fact_key = [*DATASET_HOUR_KEY, *MESSAGE_POSITION_COLUMNS]
    summary_key = [*SUBSET_KEY, *DATASET_HOUR_KEY]
    view = GroupedView(
        folder, versions, fact_key, DATASET_HOUR_KEY, compute_stats, summary_key
    )
    return view.start(every_s)


def live_latest_readings(
    topic: Topic, folder: str, every_s: int | None = None, max_ahead_s: int = 3600
) -> LiveTable:
    """Maintain the latest reading per series. A late message never overwrites a newer reading.

    Readings timestamped more than ``max_ahead_s`` after their send time are dropped as clock skew,
    since they would permanently block updates to their series. The state is one row per series, so
    it fits in Spark's state store.
    """
    is_within_max_skew = (
        col("time_us") - to_us(col("sent_at")) <= max_ahead_s * SECOND_US
    )
    reading = struct("timestamp", *MEASURES, "sent_at")
    latest_df = (
        with_event_time(extract_routed_readings(topic.stream()))
        .filter(is_within_max_skew)
        .groupBy(*SERIES_KEY)
        .agg(max_by(reading, struct("tick", *MESSAGE_POSITION_COLUMNS)).alias("newest"))
        .select(*SERIES_KEY, "newest.*")
    )
    table = Table.like(latest_df, f"{folder}/table", SERIES_KEY, ["type_key"])

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(scratch.materialize(batch))

    query = for_each_batch(
        latest_df, upsert_batch, f"{folder}/checkpoint", every_s, "update"
    )
    return LiveTable(query, table)


def live_sessions(
    topic: Topic, folder: str, every_s: int | None = None, gap_s: int = DEFAULT_GAP_S
) -> LiveTable:
    """Sessionize each series' distinct readings, splitting on gaps longer than ``gap_s``.

    Readings are bucketed into slots of ``gap_s`` seconds. A slot cannot contain a longer gap, so it
    belongs to exactly one session. Each slot stores its running session state, and a batch resumes
    each series from its *seed*: the slot just before the earliest affected one. A late reading can
    still merge sessions of any age.
    """
    slot_us = gap_s * SECOND_US
    slot_key = ["slot", *SERIES_KEY]
    events = (
        with_event_time(extract_routed_readings(topic.stream()))
        .withColumn("slot", floor_div(col("time_us"), slot_us))
        .select(_day_from_micros(col("slot") * slot_us), *slot_key, "time_us", "tick")
    )

    def aggregate_slots(facts: DataFrame) -> DataFrame:
        return facts.groupBy("day", *slot_key).agg(*interval_aggregates())

    slots = GroupedView(
        f"{folder}/slots",
        events,
        [*slot_key, "tick"],
        ["day", *slot_key],
        aggregate_slots,
    )
    progress = Table.like(slots.table.read([]), f"{folder}/progress", slot_key, BY_DAY)
    empty_sessions = _get_latest_sessions(progress.read([]))
    table = Table.like(
        empty_sessions, f"{folder}/table", [*SERIES_KEY, "session_start"], BY_DAY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slots_by_series = slots.update(batch, batch_id).groupBy(*SERIES_KEY)
        seeds, metrics = scratch.materialize_lookup_with_metrics(
            slots_by_series.agg((F.min("slot") - 1).alias("seed")),
            earliest=F.min("seed"),
        )
        if metrics["earliest"] is None:
            return

        def filter_since_seed(df: DataFrame) -> DataFrame:
            is_recent = col("day") >= _day_from_micros(
                lit(metrics["earliest"] * slot_us)
            )
            recent_df = df.filter(is_recent & (col("slot") >= metrics["earliest"]))
            return recent_df.join(seeds, list(SERIES_KEY)).filter("slot >= seed")

        old_progress = scratch.materialize(filter_since_seed(progress.read()))
        later_slots = filter_since_seed(slots.table.read()).filter("slot > seed")
        new_progress = scratch.materialize(
            sessionize_intervals(
                old_progress.filter("slot = seed").unionByName(later_slots),
                SERIES_KEY,
                gap_s,
            )
        )
        # Seed rows never change and sessions are written first, so a failed batch is safe to replay.
        table.supersede(
            _get_latest_sessions(old_progress), _get_latest_sessions(new_progress)
        )
        progress.upsert(new_progress)

    return LiveTable(
        for_each_batch(events, process_batch, f"{folder}/checkpoint", every_s), table
    )


def _day_from_micros(time_us: Column) -> Column:
    return format_date(from_us(time_us)).alias("day")


def _get_latest_sessions(progress: DataFrame) -> DataFrame:
    """Return each session's state as of its last slot, with ``day`` set to its start date."""
    start_us = col("start_us")
    return progress.groupBy(
        _day_from_micros(start_us),
        *SERIES_KEY,
        from_us(start_us).alias("session_start"),
    ).agg(
        from_us(F.max("end_us")).alias("session_end"),
        F.max("event_count").alias("reading_count"),
    )
