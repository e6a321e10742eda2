"""Load files for multiple tenants in one job, each into its tenant's keyspace."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from barovane import scratch
from barovane.operators.parsing import is_routed
from barovane.plans.lineage import LoadRun
from barovane.plans.loading import quarantine, read_classified_lines, store_lines
from barovane.plans.reporting import IngestReport
from barovane.sources.archive import Paths, parse_file_id, decode_file_name
from barovane.sources.store import Store

# The keyspace whose ``rejected_files`` table lists files that could not be assigned to a tenant.
UNASSIGNED_KEYSPACE = "_unassigned"

_log = logging.getLogger(__name__)


def load_tenants(
    paths: Paths, files: DataFrame, tenants: DataFrame, root: str
) -> IngestReport:
    """Upsert each file's readings and quarantine its invalid lines in its tenant's keyspace.

    ``files`` maps each ``file_id`` to a ``tenant_id`` and an optional ``file_name``; ``tenants``
    maps each tenant to a ``keyspace``. Files are matched by the id in their name, falling back to
    the registered file name. Unknown or ambiguous files are reported but not loaded.

    The row key is prefixed with the keyspace, so one job loads all tenants and keeps them isolated.
    """
    run, spark = LoadRun(files), files.sparkSession
    with scratch.cleanup(spark):
        lines = read_classified_lines(spark, paths)
        file_tenants, metrics = scratch.materialize_lookup_with_metrics(
            _resolve_file_tenants(lines, files.join(tenants, "tenant_id", "left")),
            strays=count("reject_reason"),
        )
        if metrics["strays"]:
            table = Store(spark, root, UNASSIGNED_KEYSPACE).table("rejected_files")
            quarantine(
                file_tenants.filter(~is_routed()).withColumn(
                    "file_id", parse_file_id()
                ),
                table,
            )
            _log.info(
                "%d files without a known tenant are in %s",
                metrics["strays"],
                table.path,
            )
        matched_files = file_tenants.filter(is_routed()).select(
            "file_id", "registered_id", "keyspace"
        )
        tenant_lines = lines.join(matched_files, "file_id").withColumn(
            "file_id", col("registered_id")
        )
        counts = store_lines(tenant_lines, Store(spark, root, keyspace=None), run)
    return IngestReport("tenant load", **counts, duration_s=run.elapsed_s).logged()


def _resolve_file_tenants(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each input ``file_id`` to its ``registered_id`` and ``keyspace``, or a ``reject_reason``.

    The join key is derived from the file name, so a generated id is never matched to the registry.
    """

    def build_id_key(file_id: Column) -> Column:
        """Prefix the id with a slash so the join key cannot collide with a file name."""
        return concat(lit("/"), file_id)

    input_files = (
        lines.select("file_id", "file")
        .distinct()
        .groupBy("file_id")
        .agg(F.min("file").alias("file"))
    )
    keyed_files = input_files.withColumn(
        "claim", coalesce(build_id_key(parse_file_id()), decode_file_name())
    )
    join_keys = [build_id_key(col("file_id")), *({"file_name"} & set(registry.columns))]
    registry_by_key = (
        registry.withColumn("claim", explode(array(*join_keys)))
        .groupBy("claim")
        .agg(
            F.max("file_id").alias("registered_id"),
            F.max("keyspace").alias("keyspace"),
            count_distinct(struct("keyspace")).alias("owners"),
        )
    )
    match_window = Window.partitionBy(
        coalesce(build_id_key(col("registered_id")), "file")
    )
    is_ambiguous = (col("owners") > 1) | (count("*").over(match_window) > 1)
    reason = when(isnull("keyspace"), "unknown_tenant").when(
        is_ambiguous, "ambiguous_file"
    )
    return keyed_files.join(registry_by_key, "claim", "left").withColumn(
        "reject_reason", reason
    )
