"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that feeds several outputs, or the next iteration of a loop, is written once and read
back. This truncates its lineage in a way that survives executor loss, and gives the planner
accurate size statistics.

Every scratch directory gets a unique random name, and only these directories are ever deleted: at
the end of the enclosing :func:`cleanup` block, or otherwise when the application exits.
"""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    from_json,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from barovane import filesystem

BROADCAST_BYTES = 64 * 2**20

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="barovane-")
        fs, hadoop_path = filesystem.get_fs_and_path(spark, root)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is accessible to every executor."""
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        return create_persistent_scratch_dir(spark, label)
    scratch_dir = _create_unique_dir(spark, label)
    scoped_dirs.append(scratch_dir)
    return scratch_dir


def create_persistent_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is kept until application exit, even in a cleanup block."""
    scratch_dir = _create_unique_dir(spark, label)
    fs, hadoop_path = filesystem.get_fs_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _create_unique_dir(spark: SparkSession, label: str) -> str:
    scratch_dir = f"{get_scratch_root(spark)}/barovane-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    return scratch_dir


@contextmanager
def cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            fs, hadoop_path = filesystem.get_fs_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_lookup_with_metrics(
    frame: DataFrame, limit: int | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize_measured`, for the smaller side of a join.

    The table gets a broadcast hint only if its size, estimated during the write, is at most
    ``limit`` bytes (default :data:`BROADCAST_BYTES`). Adaptive query execution would reach the
    same decision only after shuffling the larger side as well.
    """
    size_bytes = zeroifnull(F.sum(_estimate_size_bytes(struct("*"), frame.schema)))
    lookup_df, observed_metrics = materialize_measured(
        frame, _bytes=size_bytes, **metrics
    )
    can_broadcast = observed_metrics.pop("_bytes") <= (limit or BROADCAST_BYTES)
    return broadcast(lookup_df) if can_broadcast else lookup_df, observed_metrics


def materialize_lookup(frame: DataFrame, limit: int | None = None) -> DataFrame:
    """Like :func:`materialize_lookup_with_metrics`, but return only the DataFrame."""
    return materialize_lookup_with_metrics(frame, limit)[0]


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value, including nested values, erring on the high side."""
    overhead = lit(16).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    if isinstance(kind, ArrayType):
        array_size = aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(array_size, overhead)
    if isinstance(kind, MapType):
        keys_size = _estimate_size_bytes(map_keys(value), ArrayType(kind.keyType))
        return keys_size + _estimate_size_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, StringType | BinaryType):
        return overhead + zeroifnull(octet_length(value))
    return overhead


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small metadata DataFrame from literals, so executors need no Python workers."""
    column_names = [column_ddl.split()[0] for column_ddl in schema.split(",")]
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )
