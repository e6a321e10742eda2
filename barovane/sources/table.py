"""Keyed, partitioned Parquet tables that are modified only through Spark's built-in file writer.

Tables are merge-on-read, so write cost scales with the batch size. Rows with new keys are appended
to the base files. The less frequent updates and deletes are appended to a separate *corrections*
directory, which is merged with the base files at read time and into them during compaction.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barovane import filesystem, scratch
from barovane.operators.ordering import (
    SORT_TASK_ROWS,
    latest_per_key,
    scaled_shuffle_partitions,
    get_sort_partition_count,
)
from barovane.operators.pruning import build_pushdown_filter
from barovane.sources.folders import Folders, Partitions
from barovane.sources.lease import sole_writer

# Approximate row count per partition, keyed by partition values.
PartitionSizes = Mapping[tuple, int]

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = SORT_TASK_ROWS
# Compact a partition once its corrections reach both this size and this fraction of its base size.
FOLD_BYTES = 8 * 2**20
FOLD_SHARE = 0.25
# Maximum number of corrections whose keys are broadcast during a read.
BROADCAST_CORRECTIONS = 250_000
# Opening a file takes about as long as writing this many rows.
_FILE_COST_ROWS = 10_000


@dataclass(frozen=True)
class Table:
    """A Parquet table in ``folder``, or in its subfolder ``scope``, with one row per ``key``.

    The table is created when its first row is written and reads as empty until then. Writes leave
    partitions with no incoming rows untouched, and all except :meth:`append` are idempotent. Each
    key must map to a single partition. A concurrent writer blocks and eventually times out.

    Pass ``sizes`` to a write method to avoid counting the rows per partition.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    scope: str = ""

    @classmethod
    def like(
        cls, df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str]
    ) -> "Table":
        """Return a table at ``path`` with the same schema as ``df``."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return cls(df.sparkSession, path, schema, tuple(key), tuple(partition_by))

    @property
    def path(self) -> str:
        """The root directory of the table's partitions."""
        return f"{self.folder}/{self.scope}".rstrip("/")

    @property
    def location(self) -> str:
        """The table's path as an absolute URI."""
        return filesystem.qualify_path(self.spark, self.path)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others."""
        return (
            self._versions(partitions)
            .filter("NOT _removed")
            .drop("_revision", "_removed")
        )

    def read_around(
        self, rows: DataFrame, sizes: PartitionSizes, columns: Sequence[str]
    ) -> DataFrame:
        """Read the stored rows matching ``rows`` on ``columns``, with a few false positives."""
        return self.read(sizes).filter(self._near(rows, columns))

    def files(self, partitions: Partitions | None = None) -> frozenset[str]:
        """Return the data files of ``partitions``. The set changes whenever their rows change."""
        directories = (self._base, self._corrections)
        return frozenset(
            path
            for directory in directories
            for path in directory.scan(partitions).inputFiles()
        )

    def sizes_of(
        self, rows: DataFrame, weight_col: str | None = None
    ) -> PartitionSizes:
        """Count ``rows`` per partition, returning one entry for each directory to be written.

        If ``weight_col`` is given, sum that column instead of counting rows.
        """
        size_expr = F.sum(weight_col) if weight_col else F.count("*")
        partition_counts = rows.groupBy(*self.partition_by).agg(size_expr).collect()
        return {row[:-1]: row[-1] for row in sorted(partition_counts)}

    def key_counts(self, partitions: Partitions) -> DataFrame:
        """Return the ``count`` of keys ever stored in each partition, from the Parquet footers."""
        return self._base.scan(partitions).groupBy(*self.partition_by).count()

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the writer lease, first completing any staged compaction that was interrupted."""
        with sole_writer(
            self.spark, f"{self.folder}/_writers", self.scope.partition("=")[2]
        ):
            for name in filesystem.list_names(self.spark, self._rewrites):
                markers = filesystem.list_names(self.spark, f"{self._rewrites}/{name}")
                if "prepared" in markers and "applied" not in markers:
                    self._apply(f"{self._rewrites}/{name}")
            yield

    def append(self, rows: DataFrame, sizes: PartitionSizes | None = None) -> None:
        """Append rows whose keys are known to be new."""
        with self.writing():
            self._write(
                self._in_key_ranges(rows.select(self._columns), sizes), "append"
            )

    def append_missing(
        self, rows: DataFrame, sizes: PartitionSizes | None = None
    ) -> None:
        """Append the rows whose keys have never been stored. Keys in ``rows`` must be unique."""
        sizes = self.sizes_of(rows) if sizes is None else sizes
        if not sizes:
            return
        with self.writing():
            if self._base.existing(sizes):
                stored_df = self._base.scan(sizes).filter(self._near(rows, self.key))
                # Wrap the key in a struct to make the join null-safe.
                join_key = struct(*self.key).alias("_key")
                rows = rows.select("*", join_key).join(
                    stored_df.select(join_key), "_key", "left_anti"
                )
            self.append(rows, sizes)

    def replace(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to.

        Duplicate keys are allowed only with ``order``: the row highest in those columns is kept.
        """
        sizes = self.sizes_of(rows) if sizes is None else sizes
        if not sizes:
            return
        rows = rows.select(*dict.fromkeys([*self._columns, *order]))
        # The range shuffle for the file layout also co-locates duplicate keys. Deduplicate before
        # it only if the row counts per hash bucket indicate a possible hot key.
        if order and self._may_have_crowded_key(rows, sizes, self.key):
            rows = latest_per_key(rows, self.key, order)
        partitioned_df = self._in_key_ranges(rows, sizes)
        if order:
            partitioned_df = latest_per_key(partitioned_df, self._sort_key, order)
        with self.writing():
            # If there is nothing to overwrite, append mode avoids moving every file a second time.
            self._write(
                partitioned_df, "overwrite" if self._base.existing(sizes) else "append"
            )
            self._drop_corrections(sizes)

    def upsert(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        order: Sequence[str] = (),
        skip_when: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`replace`, but preserve stored rows with other keys, along with their files.

        An incoming row replaces the stored row with the same key unless ``skip_when`` is true. That
        condition can reference the existing row as the struct ``stored``. Returns the deduplicated
        incoming rows with a ``was_stored`` flag that marks existing keys.
        """
        sizes = self.sizes_of(rows) if sizes is None else sizes
        incoming_df = rows.select(
            *dict.fromkeys([*self._columns, *order]), self._key_hash
        )
        if order:
            incoming_df = latest_per_key(incoming_df, ["_key_hash", *self.key], order)
        if sizes:
            with self.writing():
                if self._base.existing(sizes):
                    return self._merge(
                        incoming_df, sizes, self._near(rows, self.key), skip_when
                    )
                self.replace(rows, sizes, order)
        return incoming_df.drop("_key_hash").withColumn("was_stored", lit(False))

    def upsert_bundles(
        self,
        bundles: DataFrame,
        unpack: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
    ) -> None:
        """Upsert the rows produced by ``unpack``. Each bundle holds the key prefix of its rows.

        If there is no existing data to merge with, shuffle and sort the bundles, which are fewer
        than their rows, and unpack them in the write tasks.
        """
        rows = unpack(bundles)
        sizes = self.sizes_of(rows)
        if not sizes:
            return
        key_prefix = [name for name in self._sort_key if name in bundles.columns]
        with self.writing():
            if self._base.existing(sizes) or self._may_have_crowded_key(
                rows, sizes, key_prefix
            ):
                self.upsert(rows, sizes, order)
                return
            partitioned_df = bundles.repartitionByRange(
                self._task_count(sizes), *key_prefix
            )
            rows = unpack(partitioned_df.sortWithinPartitions(*key_prefix))
            self._write(latest_per_key(rows, self._sort_key, order), "append")
            self._drop_corrections(sizes)

    def supersede(self, old: DataFrame, new: DataFrame) -> None:
        """Upsert ``new``, then delete the keys that are in ``old`` but not in ``new``."""
        new = scratch.materialize(new)
        key_cols = list(self._sort_key)
        deleted_keys = scratch.materialize(
            old.select(key_cols).subtract(new.select(key_cols))
        )
        self.upsert(new)
        if sizes := self.sizes_of(deleted_keys):
            with self.writing():
                stored_df = self._versions(sizes).filter(
                    self._near(deleted_keys, self.key)
                )
                tombstone_cols = {
                    "_revision": col("_revision") + 1,
                    "_removed": lit(True),
                }
                self._correct(
                    stored_df.join(deleted_keys, key_cols, "left_semi").withColumns(
                        tombstone_cols
                    ),
                    sizes,
                )

    def compact(self, partitions: Partitions | None = None) -> None:
        """Merge corrections into the base data and rewrite small files as fewer, sorted ones.

        Spark overwrites a partition by deleting it and then moving the new one in, so a crash in
        between would lose it. The rows are staged first so that the next writer can recover.
        """
        if not self._base.existing(None):
            return
        with self.writing():
            rows = self.read(partitions)
            if sizes := self.sizes_of(rows):
                staging_dir = f"{self._rewrites}/{time.time_ns()}-{uuid.uuid4().hex}"
                self._in_key_ranges(rows, sizes).write.parquet(f"{staging_dir}/rows")
                filesystem.write_text(self.spark, f"{staging_dir}/prepared", "")
                self._apply(staging_dir)
                fs, staging_path = filesystem.get_fs_and_path(self.spark, staging_dir)
                fs.delete(staging_path.suffix("/prepared"), False)
                fs.delete(staging_path, True)

    def clear(self, *leading_values: object) -> None:
        """Truncate the partitions that start with ``leading_values``, or all if none are given."""
        if self._base.existing(None):
            with self.writing():
                self._base.clear(leading_values)
                self._corrections.clear(leading_values)

    def _versions(self, partitions: Partitions | None) -> DataFrame:
        """Return the latest revision of each key, including tombstones.

        Only partitions with corrections need a join.
        """
        initial_revision = {"_revision": lit(0), "_removed": lit(False)}
        corrected_partitions = self._corrections.filled(partitions)
        rows = self._base.scan(partitions, but=corrected_partitions).withColumns(
            initial_revision
        )
        if not corrected_partitions:
            return rows
        corrections = self._corrections.scan(corrected_partitions)
        count = corrections.count()
        unchanged_df = self._uncorrected(
            self._base.scan(corrected_partitions), corrections, count
        )
        if count > BROADCAST_CORRECTIONS:
            # Otherwise each scan task sorts its whole input, then a fixed number of tasks re-sort it.
            corrections = corrections.repartition(
                get_sort_partition_count(self.spark, count), *self._sort_key
            )
        latest_df = latest_per_key(corrections, self._sort_key, ["_revision"])
        return rows.unionByName(unchanged_df.withColumns(initial_revision)).unionByName(
            latest_df
        )

    def _uncorrected(
        self, stored_df: DataFrame, corrections: DataFrame, count: int
    ) -> DataFrame:
        """Return the stored rows with no correction, using a hash join with a bounded build side."""
        key_cols = list(self._sort_key)
        corrected_keys = corrections.select(key_cols)
        if count <= BROADCAST_CORRECTIONS:
            return stored_df.join(broadcast(corrected_keys), key_cols, "left_anti")
        num_tasks = get_sort_partition_count(self.spark, stored_df.count() + count)
        partitioned_keys = corrected_keys.repartition(num_tasks, *key_cols).hint(
            "shuffle_hash"
        )
        return stored_df.repartition(num_tasks, *key_cols).join(
            partitioned_keys, key_cols, "left_anti"
        )

    def _merge(
        self,
        incoming_df: DataFrame,
        sizes: PartitionSizes,
        key_filter: Column,
        skip_when: Column | None,
    ) -> DataFrame:
        stored_df = self._versions(sizes).filter(key_filter)
        row_struct = struct(*self._columns)
        target_df = stored_df.select(
            *self.key, "_revision", when(~col("_removed"), row_struct).alias("stored")
        ).withColumn("_key_hash", self._key_hash)
        joined_df = incoming_df.join(target_df, ["_key_hash", *self.key], "left").drop(
            "_key_hash"
        )
        skip_write = row_struct.eqNullSafe(col("stored"))
        if skip_when is not None:
            skip_write |= skip_when.eqNullSafe(True)
        merge_cols = {
            "was_stored": col("stored").isNotNull(),
            "_revision": when(~skip_write, zeroifnull(col("_revision") + 1)),
            "_removed": lit(False),
        }
        is_new = col("_revision") == 0
        is_changed = col("_revision") > 0
        incoming_count = sum(sizes.values())
        # For a small batch, counting the candidate stored rows is not worth the extra scan.
        stored_count = stored_df.count() if incoming_count > MIN_TASK_ROWS else 0
        with scaled_shuffle_partitions(self.spark, incoming_count + stored_count):
            merged_df, metrics = scratch.materialize_measured(
                joined_df.withColumns(merge_cols).drop("stored"),
                new=count_if(is_new),
                changed=count_if(is_changed),
            )
        if metrics["new"]:
            self.append(
                merged_df.filter(is_new),
                _scale_sizes(sizes, metrics["new"] / incoming_count),
            )
        if metrics["changed"]:
            self._correct(
                merged_df.filter(is_changed),
                _scale_sizes(sizes, metrics["changed"] / incoming_count),
            )
        return merged_df.drop("_revision", "_removed")

    def _correct(self, revisions: DataFrame, sizes: PartitionSizes) -> None:
        self._corrections.write(
            self._in_key_ranges(revisions, sizes), "append", self._sort_key
        )
        if to_compact := list(
            filter(self._is_due_for_compaction, self._corrections.filled(sizes))
        ):
            self.compact(to_compact)

    def _is_due_for_compaction(self, partition: tuple) -> bool:
        correction_bytes = filesystem.get_folder_size(
            self.spark, self._corrections.folder(partition)
        )
        if correction_bytes < FOLD_BYTES:
            return False
        return correction_bytes >= FOLD_SHARE * filesystem.get_folder_size(
            self.spark, self._base.folder(partition)
        )

    def _apply(self, copy: str) -> None:
        rows = self.spark.read.schema(self.schema).parquet(f"{copy}/rows")
        self._write(rows, "overwrite")
        self._drop_corrections(self.sizes_of(rows))
        filesystem.write_text(self.spark, f"{copy}/applied", "")

    def _drop_corrections(self, partitions: Partitions) -> None:
        for partition in self._corrections.filled(partitions):
            self._corrections.clear(partition)

    def _near(self, rows: DataFrame, columns: Sequence[str]) -> Column:
        return build_pushdown_filter(
            rows, [name for name in columns if name not in self.partition_by]
        )

    def _may_have_crowded_key(
        self, rows: DataFrame, sizes: PartitionSizes, key: Sequence[str]
    ) -> bool:
        total_rows = sum(sizes.values())
        num_tasks = self._task_count(sizes)
        rows_per_task = max(total_rows // num_tasks, MIN_TASK_ROWS)
        if total_rows <= rows_per_task:
            return False
        bucket_counts = rows.groupBy(pmod(xxhash64(*key), lit(4 * num_tasks))).count()
        return not bucket_counts.filter(col("count") > rows_per_task).isEmpty()

    def _in_key_ranges(
        self, rows: DataFrame, sizes: PartitionSizes | None
    ) -> DataFrame:
        """Range-partition rows by key to balance tasks even when table partitions are skewed."""
        if sizes is None:
            return rows.repartitionByRange(*self._sort_key)
        return rows.repartitionByRange(self._task_count(sizes), *self._sort_key)

    def _task_count(self, sizes: PartitionSizes) -> int:
        cost_in_rows = sum(sizes.values()) + len(sizes) * _FILE_COST_ROWS
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, cost_in_rows // MIN_TASK_ROWS
        )
        return max(parallelism, cost_in_rows // MAX_TASK_ROWS + 1)

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._base.write(rows, mode, self._sort_key)

    @cached_property
    def _base(self) -> Folders:
        return Folders(self.spark, self.path, self.schema, self.partition_by)

    @cached_property
    def _corrections(self) -> Folders:
        path = f"{self.folder}_corrections/{self.scope}".rstrip("/")
        schema = f"{self.schema}, _revision int, _removed boolean"
        return Folders(self.spark, path, schema, self.partition_by)

    @property
    def _columns(self) -> list[str]:
        return self._base.no_rows.columns

    @property
    def _key_hash(self) -> Column:
        """A hash of the key. Most keys share a prefix, so sorting by the hash first is faster."""
        dtypes = dict(self._base.no_rows.dtypes)
        return xxhash64(*(col(name).cast(dtypes[name]) for name in self.key)).alias(
            "_key_hash"
        )

    @property
    def _sort_key(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.partition_by + self.key))

    @property
    def _rewrites(self) -> str:
        return f"{self.path}/_rewrites"


def _scale_sizes(sizes: PartitionSizes, fraction: float) -> PartitionSizes:
    return {partition: round(size * fraction) for partition, size in sizes.items()}
