"""Helper for starting streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barovane import scratch


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every_s: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``, triggering every ``every_s`` seconds or, if unset, running until caught up.

    A batch is committed only after ``batch_handler`` returns, and a handler error stops the query.
    A batch may therefore be replayed, so ``batch_handler`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.cleanup(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
