"""Migrate old datasets from the hot store to the cold store, and read across both tiers."""

import datetime
import json
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year, zeroifnull

from barovane import filesystem, scratch
from barovane.functions.clock import is_valid_date, utc_now
from barovane.operators import tiers
from barovane.operators.ordering import scaled_shuffle_partitions
from barovane.schemas import DATASET_KEY
from barovane.sources.folders import Partitions
from barovane.sources.store import ReadingsSource, Store

HOT_RETENTION_DAYS = 30


class IncompleteCopyError(RuntimeError):
    """Raised when hot rows are missing or differ in the cold copy. The hot rows are retained."""


def open_all_tiers(store: Store) -> ReadingsSource:
    """Return a source that reads ``store`` together with its cold store, if it has one."""
    cold = _find_cold_store(store)
    return TieredStore(store, cold) if cold else store


def _cold_store_pointer_path(hot: Store) -> str:
    return f"{hot.root}/cold_stores/{hot.keyspace}.json"


def _find_cold_store(hot: Store) -> Store | None:
    if not filesystem.exists(hot.spark, _cold_store_pointer_path(hot)):
        return None
    # An empty pointer file means a migration failed while writing it, before moving any data.
    pointer_json = filesystem.read_text(hot.spark, _cold_store_pointer_path(hot))
    return Store(hot.spark, **json.loads(pointer_json)) if pointer_json else None


@dataclass(frozen=True)
class TieredStore(ReadingsSource):
    """A keyspace split across a hot and a cold store, with a log of migrations between them."""

    hot: Store
    cold: Store

    def __post_init__(self):
        if None in (self.hot.keyspace, self.cold.keyspace):
            raise ValueError("both tiers must be opened on one keyspace")
        if self.hot.readings.location == self.cold.readings.location:
            raise ValueError("the hot and the cold store must be in different places")

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by both stores."""
        return self.hot.spark

    def marks(self) -> DataFrame:
        """Read the append-only migration log from the cold store."""
        return self.cold.table("tier_marks").read().drop("year")

    def append_marks(self, marks: DataFrame) -> None:
        """Append entries to the migration log. Their ids must be new."""
        self.cold.table("tier_marks").append(
            marks.withColumn("year", year("marked_at"))
        )

    def read(self, datasets: Partitions | None = None) -> DataFrame:
        """Return the readings from both tiers as if they were in a single store."""
        return self.read_with_tier(datasets).drop("tier")

    def read_with_tier(self, datasets: Partitions | None = None) -> DataFrame:
        """Read each dataset from the one tier with a complete copy, adding a ``tier`` column."""
        # List files in the reverse of the migration's write order to avoid seeing partial state.
        hot = self.hot.read(datasets)
        marks = self.marks()
        cold = self.cold.read(datasets)
        return tiers.read_tiered(hot, cold, marks)

    def migrate(
        self, as_of: datetime.date, hot_days: int = HOT_RETENTION_DAYS
    ) -> Partitions:
        """Move datasets older than ``hot_days`` to the cold store and return those moved.

        The steps are: mark in transit, copy, verify row by row, mark cold, clear the hot
        partitions. Eligibility depends only on the hot rows and the copy is an upsert, so rerunning
        completes an interrupted migration, repairs stale copies and moves late-arriving rows.

        Concurrent writes to the hot store are allowed during the copy and are blocked only for the
        last two steps. A day that was modified in the meantime stays hot until the next call.
        """
        if hot_days < 0:
            raise ValueError(f"the number of hot days cannot be negative: {hot_days}")
        first_hot_day = (as_of - datetime.timedelta(days=hot_days)).isoformat()
        is_expired = is_valid_date(col("day")) & (col("day") < first_hot_day)
        with self.hot.readings.writing():
            self._note_cold_store()
            expired_sizes = self.hot.readings.sizes_of(
                self.hot.read().filter(is_expired)
            )
            datasets_by_day = {
                day: list(datasets)
                for day, datasets in groupby(expired_sizes, key=itemgetter(0))
            }
            files_by_day = {day: self._hot_files(day) for day in datasets_by_day}
            expired_rows = self.hot.readings.read(expired_sizes)
        if not expired_sizes:
            return []
        with self.cold.readings.writing(), scratch.cleanup(self.spark):
            self._mark(expired_sizes, tiers.IN_TRANSIT)
            self.cold.readings.upsert(expired_rows, expired_sizes)
            with scaled_shuffle_partitions(self.spark, 2 * sum(expired_sizes.values())):
                self._verify(expired_rows, expired_sizes)
            with self.hot.readings.writing():
                unchanged_days = [
                    day
                    for day in datasets_by_day
                    if self._hot_files(day) == files_by_day[day]
                ]
                migrated = [
                    dataset
                    for day in unchanged_days
                    for dataset in datasets_by_day[day]
                ]
                self._mark(migrated, tiers.COLD)
                for day in unchanged_days:
                    self.hot.readings.clear(day)
        return migrated

    def _hot_files(self, day: str) -> frozenset[str]:
        return self.hot.readings.files(self.hot.datasets_on(day))

    def _note_cold_store(self) -> None:
        root = filesystem.qualify_path(self.spark, self.cold.root)
        existing_cold = _find_cold_store(self.hot)
        if existing_cold is None:
            pointer_json = json.dumps(
                {"root": unquote(root), "keyspace": self.cold.keyspace}
            )
            filesystem.write_text(
                self.spark, _cold_store_pointer_path(self.hot), pointer_json
            )
        elif existing_cold.readings.location != self.cold.readings.location:
            raise ValueError(
                f"this namespace has its cold store at {existing_cold.root}"
            )

    def _verify(self, hot_rows: DataFrame, datasets: Partitions) -> None:
        comparison = tiers.compare_copies(hot_rows, self.cold.read(datasets))
        mismatch = comparison.filter(
            (col("hot_only") > 0) | (col("differing") > 0)
        ).first()
        if mismatch:
            raise IncompleteCopyError(f"the cold copy is incomplete: {mismatch}")

    def _mark(self, datasets: Partitions, state: str) -> None:
        migration_log = self.marks()
        first_id = migration_log.agg(zeroifnull(F.max("mark_id"))).first()[0] + 1
        mark_rows = [
            (mark_id, *dataset) for mark_id, dataset in enumerate(datasets, first_id)
        ]
        marks = scratch.create_literal_df(
            self.hot.spark, mark_rows, "mark_id bigint, day string, type_key string"
        )
        if state == tiers.IN_TRANSIT:
            # Skip datasets already marked cold: their hot rows may have been deleted, so readers
            # must not switch back to the hot tier.
            marks = marks.join(
                tiers.get_cold_datasets(migration_log), list(DATASET_KEY), "left_anti"
            )
        self.append_marks(
            marks.withColumns({"state": lit(state), "marked_at": utc_now()})
        )
