"""Partitioned Parquet directories: partition paths, discovery, scans and writes."""

import hashlib
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    lit,
    octet_length,
    sha2,
    when,
)

from barovane import filesystem

# Each partition is identified by a tuple of its partition column values.
Partitions = Collection[tuple]

# Small pages let a filter on the sort key skip most of a file.
PAGE_ROWS = 4096

# Sensor types can be any length, but directory names cannot. Longer values are replaced by a
# prefix, a hyphen and a SHA-256 hash, and the full value is stored in a separate column.
_MAX_PARTITION_VALUE_BYTES = 128
_TRUNCATED_PREFIX_LENGTH = 32
_FULL_TYPE_KEY_COLUMN = "_whole_type_key"


@dataclass(frozen=True)
class Folders:
    """The Parquet files under ``path``. Partition values must be plain words, dates or numbers."""

    spark: SparkSession
    path: str
    schema: str
    levels: tuple[str, ...]

    @cached_property
    def no_rows(self) -> DataFrame:
        """An empty DataFrame with this directory's schema."""
        typed_nulls = lit(None).cast(f"struct<{self.schema}>").alias("row")
        return self.spark.range(1).select(typed_nulls).select("row.*").limit(0)

    def names(self, values: tuple) -> tuple[str, ...]:
        """Return the ``column=value`` path segments for the partition prefix ``values``."""
        return tuple(
            f"{column}={_truncate_with_hash(str(value))}"
            for column, value in zip(self.levels, values)
        )

    def folder(self, values: tuple) -> str:
        """Return the directory path for the partition prefix ``values``."""
        return "/".join([self.path, *self.names(values)])

    def existing(self, partitions: Partitions | None) -> list[str]:
        """Return the fewest existing directories covering exactly ``partitions`` (all if None)."""
        if partitions is None:
            return [self.path] if filesystem.exists(self.spark, self.path) else []
        return self._covering(self.path, [self.names(values) for values in partitions])

    def filled(self, partitions: Partitions | None) -> set[tuple]:
        """Return the partitions that contain files, with values as they appear in the paths."""
        root_dirs = self.existing(partitions)
        files = self._reader().parquet(*root_dirs).inputFiles() if root_dirs else []
        leaf_dirs = {path.rpartition("/")[0] for path in files}
        partition_paths = (
            leaf_dir.split("/")[-len(self.levels) :] for leaf_dir in leaf_dirs
        )
        return {
            tuple(segment.partition("=")[2] for segment in segments)
            for segments in partition_paths
        }

    def scan(self, partitions: Partitions | None, but: Partitions = ()) -> DataFrame:
        """Read ``partitions`` (all if None), listing only their files. Excludes those in ``but``."""
        paths = self.existing(partitions)
        if not paths:
            return self.no_rows
        df = self._reader().parquet(*paths)
        if partitions is not None:
            df = df.filter(self._is_among(partitions))
        if but:
            df = df.filter(~self._is_among(but))
        # Restore type_key only if a value was truncated, so filters on it still prune partitions.
        if "type_key" in self.levels and self._has_shortened_type(partitions):
            df = df.withColumn("type_key", coalesce(_FULL_TYPE_KEY_COLUMN, "type_key"))
        return df.selectExpr(*self.no_rows.columns)

    def write(self, df: DataFrame, mode: str, sort_key: tuple[str, ...]) -> None:
        """Append to or overwrite the partitions present in ``df``."""
        df = df.selectExpr(*self.no_rows.columns)
        if "type_key" in self.levels:
            df = df.withColumns(
                {
                    _FULL_TYPE_KEY_COLUMN: _type_key_if_too_long(),
                    "type_key": type_key_partition_value(),
                }
            )
        (
            df.sortWithinPartitions(*sort_key)
            .write.mode(mode)
            .options(
                partitionOverwriteMode="dynamic", **filesystem.unique_attempt_options()
            )
            .option("parquet.page.row.count.limit", PAGE_ROWS)
            .partitionBy(*self.levels)
            .parquet(self.path)
        )

    def clear(self, values: tuple) -> None:
        """Truncate the partitions under the prefix ``values`` by overwriting them with no rows."""
        if filesystem.exists(self.spark, self.folder(values)):
            # Partition the empty write; otherwise it would leave a data file behind.
            writer = self.no_rows.write.partitionBy(self.levels[0]).mode("overwrite")
            writer.option("partitionOverwriteMode", "static").parquet(
                self.folder(values)
            )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.schema(
            f"{self.schema}, {_FULL_TYPE_KEY_COLUMN} string"
        )
        return reader.option("basePath", self.path)

    def _covering(
        self, parent_dir: str, relative_paths: list[tuple[str, ...]]
    ) -> list[str]:
        if () in relative_paths:
            return [parent_dir]
        paths_by_child = defaultdict(list)
        for name, *rest in relative_paths:
            paths_by_child[f"{parent_dir}/{name}"].append(tuple(rest))
        names = filesystem.list_names(self.spark, parent_dir) if relative_paths else []
        child_dirs = [f"{parent_dir}/{name}" for name in names if "=" in name]
        matched_dirs = [
            path
            for child in child_dirs
            for path in self._covering(child, paths_by_child[child])
        ]
        return (
            [parent_dir]
            if matched_dirs and matched_dirs == child_dirs
            else matched_dirs
        )

    def _is_among(self, partitions: Partitions) -> Column:
        path_expr = " || '/' || ".join(
            f"'{column}=' || {column}" for column in self.levels
        )
        path_literals = ", ".join(
            f"'{'/'.join(self.names(values))}'" for values in partitions
        )
        return expr(f"{path_expr} IN ({path_literals})")

    def _has_shortened_type(self, partitions: Partitions | None) -> bool:
        depth = self.levels.index("type_key")
        if partitions is None:
            return filesystem.matches(
                self.spark, f"{self.path}/{'*=*/' * depth}type_key=*-*"
            )
        return any("-" in self.names(values)[depth] for values in partitions)


def type_key_partition_value() -> Column:
    """Return ``type_key`` as used in partition paths, truncated and hashed if it is too long."""
    prefix = left(_type_key_if_too_long(), lit(_TRUNCATED_PREFIX_LENGTH))
    digest = sha2(_type_key_if_too_long(), 256)
    return coalesce(concat(prefix, lit("-"), digest), "type_key")


def _type_key_if_too_long() -> Column:
    return when(octet_length("type_key") > _MAX_PARTITION_VALUE_BYTES, col("type_key"))


def _truncate_with_hash(value: str) -> str:
    if len(value) <= _MAX_PARTITION_VALUE_BYTES:
        return value
    return f"{value[:_TRUNCATED_PREFIX_LENGTH]}-{hashlib.sha256(value.encode()).hexdigest()}"
