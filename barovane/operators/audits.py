"""Data quality reports on which records a load would keep, drop, deduplicate or update, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from barovane import scratch
from barovane.functions import text
from barovane.functions.clock import is_valid_date
from barovane.functions.routing import is_valid_sensor_type
from barovane.operators.ordering import latest_per_key
from barovane.operators.parsing import (
    classify_lines,
    data_lines,
    is_accepted,
    is_data_line,
    is_routed,
    route,
    split_lines,
)
from barovane.schemas import (
    DATASET_KEY,
    DATASET_HOUR_KEY,
    FLOAT_FIELDS,
    ROW_KEY,
    SERIES_KEY,
)

# Plausible range of surface air pressure in hectopascals. No real reading in pascals is this low.
SURFACE_PRESSURE_RANGE_HPA = (300, 1100)


def float_field_report(lines: DataFrame) -> DataFrame:
    """Count the valid, empty, unparsable and overflowing values per file and float field."""
    accepted = split_lines(data_lines(lines)).filter(is_accepted())
    values = (
        accepted.unpivot("file_id", list(FLOAT_FIELDS), "field_name", "text")
        .withColumn("number", text.to_float(col("text")))
        .withColumn("value", text.finite_or_null("number"))
    )
    empty_count = count_if(col("text") == "")
    return values.groupBy("file_id", "field_name").agg(
        count("value").alias("valid_count"),
        empty_count.alias("empty_count"),
        (count("*") - count("number") - empty_count).alias("unparsable_count"),
        (count("number") - count("value")).alias("overflow_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def sensor_id_variants_report(lines: DataFrame) -> DataFrame:
    """List each raw sensor id string with its parsed id and its line and file counts."""
    accepted = split_lines(data_lines(lines)).filter(is_accepted())
    variants = accepted.groupBy(col("sensor_id").alias("id_text")).agg(
        count("*").alias("line_count"), count_distinct("file_id").alias("file_count")
    )
    return variants.select(
        "id_text",
        text.to_sensor_id(col("id_text")).alias("sensor_id"),
        text.to_integer(col("id_text")).isNull().alias("defaulted"),
        "line_count",
        "file_count",
    )


def line_status_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count the header, empty, rejected, unroutable, superseded and kept lines in each file."""
    status = (
        when(col("line_no") == 1, "header")
        .when(~is_data_line(), "empty")
        .when(~is_accepted(), "rejected")
        .when(~is_routed(), "unroutable")
        .otherwise("routed")
    )
    classified = scratch.materialize(
        classify_lines(lines).select("file_id", *ROW_KEY, status.alias("outcome"))
    )
    statuses = ("header", "empty", "rejected", "unroutable", "routed")
    status_counts = classified.groupBy("file_id").agg(
        count("*").alias("lines_read"),
        *[count_if(col("outcome") == name).alias(f"{name}_lines") for name in statuses],
    )
    # Deduplication keeps one line per row key, from the last file that contains the key.
    kept_counts = (
        classified.filter(col("outcome") == "routed")
        .groupBy(*ROW_KEY)
        .agg(F.max("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(count("*").alias("kept_lines"))
    )
    return (
        files.select("file_id", "file_name")
        .join(status_counts.join(kept_counts, "file_id", "left"), "file_id", "full")
        .fillna(0)
        .withColumn("routed_lines", col("routed_lines") - col("kept_lines"))
        .withColumnRenamed("routed_lines", "superseded_lines")
    )


def find_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return duplicate row keys with their distinct version count and the line that is retained."""
    readings = scratch.materialize(
        classify_lines(data_lines(lines))
        .filter(is_routed())
        .select(*ROW_KEY, "file_id", "line_no", *FLOAT_FIELDS)
    )
    duplicate_keys = (
        readings.groupBy(*ROW_KEY, "file_id")
        .agg(count("*").alias("lines"), F.max("line_no").alias("line_no"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("file_count"),
            F.max("file_id").alias("winning_file_id"),
            max_by("line_no", "file_id").alias("winning_line_no"),
        )
        .filter(col("line_count") > 1)
    )
    retained_line_cols = ["winning_file_id", "winning_line_no"]
    # Most keys are unique, so filter them out before comparing the float fields.
    return (
        readings.join(scratch.materialize_lookup(duplicate_keys), list(ROW_KEY))
        .groupBy(duplicate_keys.columns)
        .agg(count_distinct(struct(*FLOAT_FIELDS)).alias("version_count"))
        .select(
            *ROW_KEY, "line_count", "file_count", "version_count", *retained_line_cols
        )
    )


def reconcile(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile archive line counts with stored row counts for each dataset.

    ``ingested - duplicates - missing + stored_only = stored``. Failed lines without a valid dataset
    key are counted under an empty type and day. The inputs are unioned and aggregated, not joined.
    """
    has_valid_dataset_key = is_valid_sensor_type(col("sensor_type")) & is_valid_date(
        col("day")
    )
    archive_rows = classify_lines(data_lines(lines)).select(
        *[
            when(has_valid_dataset_key, col(name)).otherwise("").alias(name)
            for name in DATASET_KEY
        ],
        *[
            when(is_routed(), col(name)).alias(name)
            for name in ROW_KEY
            if name not in DATASET_KEY
        ],
        is_routed().cast("int").alias("ingested"),
        (~is_routed()).cast("int").alias("failed"),
        lit(0).alias("stored"),
    )
    stored_rows = stored.selectExpr(
        *ROW_KEY, "0 AS ingested", "0 AS failed", "1 AS stored"
    )
    counts_per_key = (
        archive_rows.unionByName(stored_rows)
        .groupBy(*ROW_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("ingested", "failed", "stored")])
    )
    in_archive = col("ingested") > 0
    in_store = col("stored") > 0
    return counts_per_key.groupBy(*DATASET_KEY).agg(
        F.sum("ingested").alias("ingested"),
        (F.sum("ingested") - count_if(in_archive)).alias("duplicates"),
        count_if(in_archive & ~in_store).alias("missing"),
        F.sum("stored").alias("stored"),
        count_if(in_store & ~in_archive).alias("stored_only"),
        F.sum("failed").alias("failed"),
    )


def lineage_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize source files and ingested, stored and failed records per tenant and dataset.

    A failed line belongs to no dataset, so it is counted for every dataset its file contributes to.
    """
    tenant_files = files.filter(col("tenant_id").isNotNull())
    classified = scratch.materialize(
        classify_lines(data_lines(lines)).select(
            "file_id", *ROW_KEY, is_routed().alias("routed")
        )
    )
    routed = classified.filter("routed")
    failure_counts = (
        classified.filter("NOT routed")
        .groupBy("file_id")
        .agg(count("*").alias("failed"))
    )
    group_keys = ["tenant_id", *DATASET_KEY]
    source_stats = (
        routed.groupBy("file_id", *DATASET_KEY)
        .agg(count("*").alias("ingested"))
        .join(tenant_files, "file_id")
        .join(failure_counts, "file_id", "left")
        .groupBy(group_keys)
        .agg(
            count("*").alias("source_files"),
            F.sum("size_bytes").alias("source_bytes"),
            max_by("source_url", "file_id").alias("source_url"),
            F.max("downloaded_at").alias("last_downloaded_at"),
            F.sum("ingested").alias("records_ingested"),
            zeroifnull(F.sum("failed")).alias("records_failed"),
        )
    )
    stored_counts = (
        routed.join(
            scratch.materialize_lookup(tenant_files.select("file_id", "tenant_id")),
            "file_id",
        )
        .groupBy(group_keys)
        .agg(count_distinct("sensor_id", "timestamp").alias("records_stored"))
    )
    lineage_id = format_string("lineage-%s-%s-tenant%d", "day", "type_key", "tenant_id")
    return source_stats.join(stored_counts, group_keys).withColumn(
        "lineage_id", lineage_id
    )


def upsert_changes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify the latest write for each row key as an insert, an update or unchanged."""
    float_cols = sorted(FLOAT_FIELDS)
    routed = route(writes).filter(is_routed()).select(*ROW_KEY, "write_id", *float_cols)
    affected_hours = scratch.materialize_lookup(
        routed.select(*DATASET_HOUR_KEY).distinct()
    )
    existing_rows = stored.join(affected_hours, list(DATASET_HOUR_KEY), "left_semi")
    joined = latest_per_key(routed, ROW_KEY, ["write_id"]).join(
        existing_rows.select(*ROW_KEY, struct(*float_cols).alias("old")),
        list(ROW_KEY),
        "left",
    )
    changed_names_sql = ", ".join(
        f"if(old.{name} <=> {name}, null, '{name}')" for name in float_cols
    )
    erased_count_sql = " + ".join(
        f"int(old.{name} IS NOT NULL AND {name} IS NULL)" for name in float_cols
    )
    changed_fields = expr(f"if(old IS NULL, '', concat_ws(',', {changed_names_sql}))")
    change_kind = (
        when(col("old").isNull(), "insert")
        .when(changed_fields != "", "update")
        .otherwise("unchanged")
    )
    return joined.select(
        *ROW_KEY,
        "write_id",
        change_kind.alias("change_kind"),
        changed_fields.alias("changed_fields"),
        expr(erased_count_sql).alias("values_erased"),
    )


def find_pressure_unit_mismatches(readings: DataFrame) -> DataFrame:
    """Return series that report pressure in hPa instead of Pa, with the affected date range."""
    is_hpa = col("pressure").between(*SURFACE_PRESSURE_RANGE_HPA)
    hpa_date = when(is_hpa, col("day").try_cast("date"))
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(
            count("pressure").alias("pressure_count"),
            count_if(is_hpa).alias("hpa_count"),
            F.min(hpa_date).alias("first_hpa_day"),
            F.max(hpa_date).alias("last_hpa_day"),
        )
        .filter(col("hpa_count") > 0)
    )


def tenant_usage_report(
    lines: DataFrame, files: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Count the files, repeated downloads, data lines and data bytes of each registered tenant."""
    file_stats = (
        data_lines(lines)
        .groupBy("file_id")
        .agg(count("*").alias("lines"), F.sum(octet_length("line")).alias("bytes"))
    )
    usage = (
        files.join(file_stats, "file_id", "left")
        .groupBy("tenant_id")
        .agg(
            count("*").alias("file_count"),
            (count("*") - count_distinct("file_name")).alias("repeated_downloads"),
            F.sum("lines").alias("data_lines"),
            F.sum("bytes").alias("data_bytes"),
        )
    )
    return (
        tenants.select("tenant_id", "keyspace")
        .join(usage, "tenant_id", "left")
        .fillna(0)
    )
