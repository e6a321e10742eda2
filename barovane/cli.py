"""Command-line interface: ``python -m barovane <command>``. Each command runs one job or report."""

import argparse
import datetime
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barovane import queries, session
from barovane.operators import counts, statistics, worker_metrics
from barovane.plans import daily, exports, loading, publishing, tenants, tiering
from barovane.plans.reporting import RunLog
from barovane.sources.lease import TableBusyError
from barovane.sources.store import DEFAULT_KEYSPACE, Store
from barovane.sources.topic import DEFAULT_PARTITIONS, open_topic
from barovane.streaming import alerts, dashboards, ingest, monitors

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

_CLI_OPTIONS = {
    "files": dict(nargs="+", help="archive files, patterns or folders"),
    "--store": dict(required=True, help="the store's root folder"),
    "--keyspace": dict(
        default=DEFAULT_KEYSPACE, help="the tenant's namespace in the store"
    ),
    "--sensor-type": dict(required=True, help="such as BME280, in any case"),
    "--day": dict(required=True, help="yyyy-MM-dd or yyyy_MM_dd"),
    "--hour": dict(type=int, help="only this hour"),
    "--sensor-id": dict(type=int, help="only this sensor"),
    "--sensors": dict(type=int, nargs="+", help="only these sensors"),
    "--limit": dict(type=int, default=5, help="rows of each dataset"),
    "--output": dict(required=True, help="the folder to write"),
    "--chunks": dict(type=int, required=True),
    "--topic": dict(required=True, help="kafka://host:port/name, or a folder"),
    "--partitions": dict(
        type=int, default=DEFAULT_PARTITIONS, help="of a folder topic"
    ),
    "--workers": dict(
        type=int, default=DEFAULT_PARTITIONS, help="chunks and topic partitions"
    ),
    "--checkpoint": dict(
        required=True, help="where the stream notes how far it has read"
    ),
    "--every": dict(
        type=int, help="seconds between batches; without it, stop when caught up"
    ),
    "--batch-size": dict(
        type=int, help="most messages of Kafka, or files of a folder, in a batch"
    ),
    "--work-folder": dict(
        required=True, help="for the day file, chunks and checkpoint"
    ),
    "--cold-store": dict(required=True, help="the cold store's root folder"),
    "--as-of": dict(type=datetime.date.fromisoformat, required=True, help="yyyy-MM-dd"),
    "--hot-days": dict(type=int, default=tiering.HOT_RETENTION_DAYS),
    "--interval": dict(help="seconds; anything but a positive whole number means 10"),
    "--downloads": dict(
        required=True, help="Parquet table of file_id, tenant_id and file_name"
    ),
    "--registry": dict(required=True, help="Parquet table of tenant_id and keyspace"),
    "--subsets": dict(
        required=True, help="Parquet table of tenant_id, subset_name and sensor_id"
    ),
    "--snapshot": dict(required=True, help="the folder with the snapshot's tables"),
    "statement": dict(
        help="such as: SELECT * FROM sensor_measurements_bme280_2025_06_01 LIMIT 5"
    ),
    "folder": dict(help="the folder in which archive files appear"),
    "name": dict(help="one of the names that the list-queries command lists"),
}
_STORE_OPTIONS = "--store --keyspace"
_STREAMING_OPTIONS = "--topic --output --every --batch-size"
_USER_ERRORS = (
    ValueError,
    FileExistsError,
    exports.NoLinesError,
    TableBusyError,
    AnalysisException,
)

_commands: list[tuple[Command, str]] = []


def _register_command(options: str = "") -> Callable[[Command], Command]:
    """Register a command with its options. A ``?`` after an option makes it optional."""

    def decorator(handler: Command) -> Command:
        _commands.append((handler, options))
        return handler

    return decorator


@_register_command("files --day --output")
def extract_day(spark: SparkSession, args: Arguments):
    """Extract one day's lines from archive files."""
    return (
        f"wrote {exports.extract_day(spark, args.files, args.day, args.output)} lines"
    )


@_register_command("files --output")
def split_by_day(spark: SparkSession, args: Arguments):
    """Split archive files into one output per day."""
    return exports.split_by_day(spark, args.files, args.output)


@_register_command("files --chunks --output")
def shard(spark: SparkSession, args: Arguments):
    """Split archive files into contiguous chunks."""
    return exports.shard(spark, args.files, args.chunks, args.output)


@_register_command(f"files --topic --partitions {_STORE_OPTIONS}")
def publish(spark: SparkSession, args: Arguments):
    """Publish archive files to a topic, quarantining short lines in the store."""
    store = _open_store(spark, args)
    topic = open_topic(spark, args.topic, args.partitions)
    run_log = RunLog(store, "producer")
    return run_log.record(
        publishing.publish_archive(args.files, topic, store.table("rejected_lines"))
    )


@_register_command(f"--topic {_STORE_OPTIONS} --checkpoint --every --batch-size")
def consume(spark: SparkSession, args: Arguments):
    """Upsert a topic's messages into the store."""
    store = _open_store(spark, args)
    topic = open_topic(spark, args.topic, batch_size=args.batch_size)
    run_log = RunLog(store, "consumer")
    ingest.ingest_topic(
        topic, store, args.checkpoint, args.every, run_log.record
    ).awaitTermination()
    return run_log.total()


@_register_command(f"files {_STORE_OPTIONS} --downloads?")
def load(spark: SparkSession, args: Arguments):
    """Upsert archive files directly into the store."""
    downloads_df = spark.read.parquet(args.downloads) if args.downloads else None
    return loading.load_archive(args.files, _open_store(spark, args), downloads_df)


@_register_command(f"files {_STORE_OPTIONS}")
def load_mixed(spark: SparkSession, args: Arguments):
    """Upsert files of any sensor type into the table of named measures."""
    return loading.load_mixed_layouts(args.files, _open_store(spark, args))


@_register_command("files --downloads --registry --store")
def load_tenants(spark: SparkSession, args: Arguments):
    """Upsert each tenant's archive files into its own namespace."""
    downloads_df = spark.read.parquet(args.downloads)
    registry_df = spark.read.parquet(args.registry)
    return tenants.load_tenants(args.files, downloads_df, registry_df, args.store)


@_register_command(f"folder {_STORE_OPTIONS} --checkpoint --every --batch-size")
def watch(spark: SparkSession, args: Arguments):
    """Watch a directory and upsert each new file into the store."""
    store = _open_store(spark, args)
    run_log = RunLog(store, "consumer")
    query = ingest.ingest_folder(
        args.folder, store, args.checkpoint, args.every, run_log.record, args.batch_size
    )
    query.awaitTermination()
    return run_log.total()


@_register_command(f"files --day {_STORE_OPTIONS} --work-folder --workers --topic?")
def daily_run(spark: SparkSession, args: Arguments):
    """Extract, shard, publish and consume one day, and report its hourly counts."""
    topic = open_topic(spark, args.topic, args.workers) if args.topic else None
    report = daily.run_daily_ingest(
        args.files,
        args.day,
        _open_store(spark, args),
        args.work_folder,
        args.workers,
        topic,
    )
    print(report)
    return report.hourly_counts.orderBy("type_key", "hour")


@_register_command(f"files {_STORE_OPTIONS} --sensor-type --day")
def reload(spark: SparkSession, args: Arguments):
    """Overwrite one dataset with the matching readings from archive files."""
    row_count = loading.reload_dataset(
        args.files, _open_store(spark, args), args.sensor_type, args.day
    )
    return f"the dataset has {row_count} rows"


@_register_command(f"{_STORE_OPTIONS} --sensor-type --day")
def truncate(spark: SparkSession, args: Arguments):
    """Truncate one dataset."""
    _open_store(spark, args).truncate(args.sensor_type, args.day)


@_register_command(_STORE_OPTIONS)
def reset(spark: SparkSession, args: Arguments):
    """Truncate every table in a namespace."""
    _open_store(spark, args).reset()


@_register_command(f"{_STORE_OPTIONS} --day?")
def compact(spark: SparkSession, args: Arguments):
    """Compact one day's small files and corrections, or by default the quarantine and log tables."""
    _open_store(spark, args).compact(args.day)


@_register_command(f"{_STORE_OPTIONS} --cold-store --as-of --hot-days")
def migrate(spark: SparkSession, args: Arguments):
    """Migrate old datasets to the cold store, or resume an interrupted migration."""
    tiers = tiering.TieredStore(
        _open_store(spark, args), Store(spark, args.cold_store, args.keyspace)
    )
    return f"moved {len(tiers.migrate(args.as_of, args.hot_days))} datasets"


@_register_command(f"{_STORE_OPTIONS} --output")
def export(spark: SparkSession, args: Arguments):
    """Export the full history as archive files and list readings the format cannot represent."""
    return exports.export_readings(
        tiering.open_all_tiers(_open_store(spark, args)), args.output
    )


@_register_command(f"{_STORE_OPTIONS} --sensor-type --day --hour")
def hourly_counts(spark: SparkSession, args: Arguments):
    """Count a dataset's rows for all 24 hours or a single hour, and print the total."""
    hourly_rows = counts.hourly_counts(_load_readings(spark, args), args.hour).collect()
    lines = [f"{hour:>5} {count:>12}" for hour, count in hourly_rows]
    return "\n".join([*lines, f"total {sum(count for _, count in hourly_rows):>12}"])


@_register_command(f"{_STORE_OPTIONS} --sensor-type? --day? --hour --sensor-id")
def count(spark: SparkSession, args: Arguments):
    """Count rows per dataset, optionally filtered by hour or sensor."""
    counts_df = counts.count_rows(
        _load_readings(spark, args), args.hour, args.sensor_id
    )
    return counts_df.orderBy("type_key", "day")


@_register_command(f"{_STORE_OPTIONS} --sensor-type? --day? --hour --sensor-id --limit")
def rows(spark: SparkSession, args: Arguments):
    """Show the first rows of each dataset, optionally filtered by hour or sensor."""
    rows_df = counts.get_first_rows(
        _load_readings(spark, args), args.limit, args.hour, args.sensor_id
    )
    return rows_df.orderBy("type_key", "day", "hour", "sensor_id", "timestamp")


@_register_command(f"statement {_STORE_OPTIONS}")
def sql(spark: SparkSession, args: Arguments):
    """Run Spark SQL against the store, with each dataset exposed as a table."""
    return tiering.open_all_tiers(_open_store(spark, args)).sql(args.statement)


@_register_command(f"{_STORE_OPTIONS} --sensor-type? --day? --sensors")
def stats(spark: SparkSession, args: Arguments):
    """Report hourly statistics for all sensors or a subset."""
    stats_df = statistics.hourly_stats(
        _load_readings(spark, args), sensors=args.sensors
    )
    return stats_df.orderBy("type_key", "day", "hour")


@_register_command(f"{_STORE_OPTIONS} --sensor-type? --day? --hour")
def report(spark: SparkSession, args: Arguments):
    """Report row counts, sensor counts and means per dataset for all 24 hours or a single hour."""
    report_df = statistics.build_hourly_report(
        _load_readings(spark, args), hour=args.hour
    )
    return report_df.orderBy("type_key", "day", "hour")


@_register_command(_STORE_OPTIONS)
def lineage(spark: SparkSession, args: Arguments):
    """List the file-to-dataset lineage of each load."""
    lineage_df = _open_store(spark, args).table("load_lineage").read()
    return lineage_df.orderBy("started_at", "file_id", "type_key", "day")


@_register_command(_STORE_OPTIONS)
def runs(spark: SparkSession, args: Arguments):
    """Report the totals and rates of the namespace's producers and consumers."""
    return worker_metrics.summarize_ingest(
        _open_store(spark, args).table("ingest_log").read()
    )


@_register_command(f"{_STORE_OPTIONS} --interval")
def throughput(spark: SparkSession, args: Arguments):
    """Report the namespace's producer and consumer throughput per interval."""
    log_df = _open_store(spark, args).table("ingest_log").read()
    return worker_metrics.compute_ingest_throughput(log_df, args.interval).orderBy(
        "window_start"
    )


@_register_command(_STREAMING_OPTIONS)
def live_landing(spark: SparkSession, args: Arguments):
    """Stream the topic's raw messages into a landing table."""
    _run_streaming_job(monitors.land_messages, spark, args)


@_register_command(_STREAMING_OPTIONS)
def live_counts(spark: SparkSession, args: Arguments):
    """Maintain a table of hourly counts."""
    _run_streaming_job(dashboards.live_hourly_counts, spark, args)


@_register_command(_STREAMING_OPTIONS)
def live_latest(spark: SparkSession, args: Arguments):
    """Maintain a table of the latest reading per sensor."""
    _run_streaming_job(dashboards.live_latest_readings, spark, args)


@_register_command(f"{_STREAMING_OPTIONS} --subsets")
def live_subsets(spark: SparkSession, args: Arguments):
    """Maintain a table of hourly statistics per subset."""
    _run_streaming_job(
        dashboards.live_subset_stats, spark, args, spark.read.parquet(args.subsets)
    )


@_register_command(_STREAMING_OPTIONS)
def live_sessions(spark: SparkSession, args: Arguments):
    """Maintain a table of online sessions per sensor."""
    _run_streaming_job(dashboards.live_sessions, spark, args)


@_register_command(_STREAMING_OPTIONS)
def live_jumps(spark: SparkSession, args: Arguments):
    """Maintain a table of alerts for sudden temperature changes."""
    _run_streaming_job(alerts.live_jump_alerts, spark, args)


@_register_command(f"{_STREAMING_OPTIONS} --subsets")
def live_silence(spark: SparkSession, args: Arguments):
    """Maintain a table of alerts for subset sensors that stop reporting."""
    _run_streaming_job(
        alerts.live_silence_alerts, spark, args, spark.read.parquet(args.subsets)
    )


@_register_command(f"{_STREAMING_OPTIONS} {_STORE_OPTIONS}")
def live_rejects(spark: SparkSession, args: Arguments):
    """Maintain a table of reject rates and quarantine invalid messages."""
    _run_streaming_job(monitors.monitor_rejects, spark, args, _open_store(spark, args))


@_register_command("name --snapshot")
def query(spark: SparkSession, args: Arguments):
    """Run a predefined query on a snapshot."""
    catalog = queries.catalog()
    if args.name not in catalog:
        raise ValueError(f"there is no query {args.name!r}")
    return catalog[args.name].run(spark, args.snapshot)


@_register_command()
def list_queries(spark: SparkSession, args: Arguments):
    """List the predefined queries."""
    return "\n".join(
        f"{name:<28}{entry.purpose}" for name, entry in queries.catalog().items()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a Spark session if ``spark`` is not given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barovane").setLevel(logging.INFO)
    try:
        result = args.run(spark or _create_session(), args)
    except _USER_ERRORS as error:
        parser.exit(1, f"barovane: {error}\n")
    if isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barovane", description="Weather-sensor data on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=200, help="rows of a result to print"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _commands:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            name = option.removesuffix("?")
            overrides = {} if name == option else {"required": False}
            subparser.add_argument(name, **_CLI_OPTIONS[name] | overrides)
    return parser


def _create_session() -> SparkSession:
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if is_spark_submit:
        return session.create_cluster_session()
    return session.create_local_session(os.cpu_count())


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.keyspace)


def _load_readings(spark: SparkSession, args: Arguments) -> DataFrame:
    return tiering.open_all_tiers(_open_store(spark, args)).select(
        args.sensor_type, args.day
    )


def _run_streaming_job(
    job: Callable, spark: SparkSession, args: Arguments, *inputs: object
) -> None:
    topic = open_topic(spark, args.topic, batch_size=args.batch_size)
    job(topic, *inputs, args.output, args.every).query.awaitTermination()
