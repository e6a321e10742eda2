"""Helpers for running NumPy code over text in Spark's Python workers, in size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barovane import filesystem, scratch
from barovane.session import session_setting

SLICE_BYTES = 2 * 2**20

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that join later."""
    context = spark.sparkContext
    package_dir = Path(scratch.__file__).parent
    with _ship_lock:
        # If the library was loaded from an archive, it was already distributed via --py-files.
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{scratch.create_persistent_scratch_dir(spark, 'code')}/{package_dir.name}-workers.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        context.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_contexts.add(context)


def limit_batch_bytes(spark: SparkSession, limit: int) -> AbstractContextManager:
    """Limit Arrow batches to about ``limit`` bytes of whole rows for jobs run in this context.

    Unlike slicing, this counts all columns and also bounds the off-heap buffers.
    """
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(limit)
    )


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``limit`` bytes each, without splitting any string."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    texts: Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF to non-null ``texts``, producing one value per text."""
    ship_library(spark)

    @arrow_udf(result_type)
    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[row_slice]) for row_slice in slice_by_bytes(batch)]
        )

    # Prevent the optimizer from evaluating the UDF a second time for a filter on its result.
    return apply_to_slices.asNondeterministic()(texts)


def map_slices(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to slices of ``rows``, bounded by the byte size of ``column``.

    ``function`` must return a dict mapping the column names in ``schema`` to equal-length arrays.
    """

    def apply_to_slices(batch: pa.RecordBatch) -> Iterator[dict]:
        return (
            function(batch[row_slice]) for row_slice in slice_by_bytes(batch[column])
        )

    return map_batches(rows, apply_to_slices, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch. It must yield dicts of the columns in ``schema``."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return rows.mapInArrow(apply_to_batches, schema)
