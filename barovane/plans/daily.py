"""Daily pipeline: extract, shard, publish and consume one day, then count the stored rows."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barovane import filesystem, scratch
from barovane.functions.routing import parse_day_arg
from barovane.operators.counts import hourly_counts_by
from barovane.operators.parsing import classify_lines, is_routed
from barovane.plans.exports import extract_day, shard
from barovane.plans.lineage import LoadRun, file_shares
from barovane.plans.loading import quarantine
from barovane.plans.publishing import publish_archive
from barovane.schemas import DATASET_KEY, LINE_POSITION
from barovane.sources.archive import Paths
from barovane.sources.store import Store
from barovane.sources.topic import DEFAULT_PARTITIONS, FolderTopic, Topic
from barovane.streaming.ingest import ingest_topic

# The columns of a classified line that are needed for quarantine and lineage.
_VERDICT = (
    "file",
    *LINE_POSITION,
    *DATASET_KEY,
    "field_count",
    "line",
    "reject_reason",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Summary of a daily run, including the day's 24 hourly counts for each sensor type."""

    lines_read: int
    chunks: int
    messages_published: int
    rows_stored: int
    hourly_counts: DataFrame = field(repr=False)


def run_daily_ingest(
    paths: Paths,
    day: str,
    store: Store,
    work_folder: str,
    workers: int = DEFAULT_PARTITIONS,
    topic: Topic | None = None,
) -> DailyReport:
    """Ingest one day of the archive into the store through the topic.

    ``workers`` sets the number of chunks, and the partition count of the folder topic used when no
    ``topic`` is given. The day file, chunks and consumer checkpoint are kept under ``work_folder``.
    After an interruption, the same call resumes from the first incomplete stage.

    Rejected lines and lineage refer to the original archive files and line numbers. A rerun
    publishes the day again, but adds no rows to the readings or quarantine tables.
    """
    spark = store.spark
    day = parse_day_arg(day)
    folder = f"{work_folder}/{store.keyspace}/{day}"
    day_file = f"{folder}/day_file"
    chunk_folder = f"{folder}/chunks"
    topic = topic or FolderTopic(spark, f"{folder}/topic", workers)
    checkpoint = _StageCheckpoint(
        spark, f"{folder}/progress.json", repr((paths, workers, topic.name))
    )
    run = LoadRun()

    def extract() -> tuple[int, str]:
        file_counts_path = f"{folder}/file_shares/{run.id}"

        def quarantine_and_count(day_lines: DataFrame) -> None:
            classified = scratch.materialize(
                classify_lines(day_lines).select(*_VERDICT)
            )
            quarantine(classified.filter(~is_routed()), store.table("rejected_lines"))
            file_shares(classified).write.parquet(file_counts_path)

        return (
            extract_day(spark, paths, day, day_file, quarantine_and_count),
            file_counts_path,
        )

    line_count, file_counts_path = checkpoint.stage("extract", extract)
    chunk_count = checkpoint.stage(
        "shard", lambda: shard(spark, day_file, workers, chunk_folder).count()
    )
    published_count = checkpoint.stage(
        "publish", lambda: publish_archive(chunk_folder, topic, None).records_written
    )
    ingest_topic(
        topic, store, f"{folder}/checkpoint", republished=True
    ).awaitTermination()
    datasets = store.datasets_on(day)
    with scratch.cleanup(spark):
        run.record(store, spark.read.parquet(file_counts_path), datasets)
    checkpoint.finish()

    stored_readings = store.read(datasets)
    hourly_counts = hourly_counts_by(stored_readings, ["type_key"])
    report = DailyReport(
        line_count, chunk_count, published_count, stored_readings.count(), hourly_counts
    )
    _log.info("%s: %s", day, report)
    return report


class _StageCheckpoint:
    """Persists completed stage results so an interrupted run can resume with the same arguments."""

    def __init__(self, spark: SparkSession, path: str, arguments: str):
        self._spark = spark
        self._path = path
        self._arguments = arguments
        self._results: dict = self._load().get(arguments, {})

    def stage[Result](self, name: str, stage_fn: Callable[[], Result]) -> Result:
        if name not in self._results:
            # Save first to invalidate another run's checkpoint before its files are overwritten.
            self._save()
            self._results[name] = stage_fn()
            self._save()
        return self._results[name]

    def finish(self) -> None:
        self._results.clear()
        self._save()

    def _load(self) -> dict:
        if not filesystem.exists(self._spark, self._path):
            return {}
        try:
            return json.loads(filesystem.read_text(self._spark, self._path))
        except ValueError:
            # The checkpoint was only partially written. Every stage is safe to rerun.
            return {}

    def _save(self) -> None:
        filesystem.write_text(
            self._spark, self._path, json.dumps({self._arguments: self._results})
        )
