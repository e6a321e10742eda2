"""Ingest job metrics and the run log that persists them."""

import logging
import secrets
import time
from dataclasses import dataclass

from pyspark.sql.functions import lit

from barovane.functions.clock import format_date, utc_now
from barovane.sources.store import Store

_COUNTER_COLUMNS = ("records_read", "records_written", "records_rejected")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Record counts and duration for one job or batch.

    ``records_read`` includes headers and empty lines. ``records_written`` counts every reading
    passed downstream, including those with duplicate row keys.
    """

    job: str
    records_read: int
    records_written: int
    records_rejected: int
    duration_s: float

    @property
    def records_per_s(self) -> float:
        """Records written per second."""
        return self.records_written / self.duration_s if self.duration_s else 0.0

    def logged(self) -> "IngestReport":
        """Log the report and return it."""
        _log.info("%s", self)
        return self

    def __str__(self) -> str:
        return (
            f"{self.job}: read {self.records_read}, wrote {self.records_written}, "
            f"rejected {self.records_rejected} in {self.duration_s:.2f} s "
            f"({self.records_per_s:.0f} records/s)"
        )


class RunLog:
    """Writes a worker's rows to a namespace's ``ingest_log``: zeros at startup, then one per batch."""

    def __init__(self, store: Store, worker_kind: str, run_id: int | None = None):
        self._table = store.table("ingest_log")
        self._started = time.monotonic()
        self._totals = dict.fromkeys(_COUNTER_COLUMNS, 0)
        self._worker_kind = worker_kind
        self._run_id = time.time_ns() // 1_000_000 if run_id is None else run_id
        self._append(self._totals)

    def record(self, report: IngestReport) -> IngestReport:
        """Append a batch's report to the log and return it."""
        counts = {name: getattr(report, name) for name in _COUNTER_COLUMNS}
        self._totals = {
            name: self._totals[name] + counts[name] for name in _COUNTER_COLUMNS
        }
        self._append(counts)
        return report

    def total(self) -> IngestReport:
        """Return the worker's cumulative metrics since startup."""
        duration_s = time.monotonic() - self._started
        return IngestReport(self._worker_kind, **self._totals, duration_s=duration_s)

    def _append(self, counts: dict[str, int]) -> None:
        spark = self._table.spark
        bigint_values = {
            "log_id": secrets.randbits(63),
            "run_id": self._run_id,
            **counts,
        }
        columns = {
            name: lit(value).cast("bigint") for name, value in bigint_values.items()
        } | {
            "worker": lit(f"{self._worker_kind}-{spark.sparkContext.applicationId}"),
            "worker_kind": lit(self._worker_kind),
            "logged_at": utc_now(),
            "day": format_date(utc_now()),
        }
        self._table.append(spark.range(1, numPartitions=1).withColumns(columns))
