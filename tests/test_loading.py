"""What the load jobs do beside storing rows: quarantine, reports, lineage and statistics."""

import pytest

from barovane.operators.parsing import classify_lines
from barovane.plans import daily, loading, screening
from barovane.plans.lineage import file_shares, record_lineage
from barovane.plans.statistics import build_hourly_stats, upsert_and_refresh
from barovane.plans.tenants import UNASSIGNED_KEYSPACE, load_tenants
from barovane.scratch import create_literal_df
from barovane.sources.folders import Folders
from barovane.sources.snapshot import Snapshot
from barovane.sources.store import Store
from barovane.sources.table import Table
from tests.builders import (
    get_data_file_mtimes,
    line,
    get_physical_plan,
    readings,
    collect_sorted_rows,
    write_archive_file,
    make_pending_writes,
)


def test_loading_twice_is_loading_once(store, tmp_path):
    lines = [
        line(temperature=1),
        "",
        "a;b",
        line(sensor_type="x y"),
        line(temperature=2),
    ]
    source = write_archive_file(tmp_path / "a.csv", *lines)
    for _ in range(2):
        report = loading.load_archive(source, store)
    assert (report.records_read, report.records_written, report.records_rejected) == (
        6,
        2,
        2,
    )
    assert collect_sorted_rows(store.read(), "temperature") == [(2.0,)]
    assert collect_sorted_rows(
        store.table("rejected_lines").read().drop("file_id")
    ) == [
        (f"file:{source}", 4, 2, "a;b", "short_line"),
        (f"file:{source}", 5, 11, lines[3], "bad_type"),
    ]


def test_screening_quarantines_exactly_what_it_refuses(spark, store, awkward):
    snapshot = Snapshot(spark, awkward)
    refused = {
        "rejected_lines": screening.screen_lines(snapshot.lines(), store)
        .filter("NOT accepted")
        .select("file_id", "line_no", "field_count"),
        "rejected_rows": screening.screen_writes(snapshot.pending_writes(), store)
        .filter("dataset IS NULL")
        .select("write_id", "reject_reason"),
        "rejected_messages": screening.screen_messages(snapshot.topic(), store)
        .filter("NOT decoded")
        .select("partition_no", "msg_offset"),
    }
    for name, rows in refused.items():
        assert (
            collect_sorted_rows(store.table(name).read(), *rows.columns)
            == collect_sorted_rows(rows)
            != []
        )
    assert store.read().isEmpty()


def test_a_reload_drops_the_former_rows_and_nothing_else(spark, store, tmp_path):
    store.replace(readings(spark, {"sensor_type": "DHT22"}))
    others = get_data_file_mtimes(store.root)
    store.replace(readings(spark, {"sensor_id": 1}, {"timestamp": "2025-06-02"}))
    lines = [line(sensor_id=2), line(sensor_type="DHT22", sensor_id=3)]
    source = write_archive_file(tmp_path / "a.csv", *lines)
    assert loading.reload_dataset(source, store, "bme280", "2025-06-01") == 1
    assert loading.reload_dataset(source, store, "bme280", "2025-06-02") == 0
    assert collect_sorted_rows(store.read(), "type_key", "sensor_id") == [
        ("bme280", 2),
        ("dht22", 113),
    ]
    assert others.items() < get_data_file_mtimes(store.root).items()


def test_mixed_layouts_quarantine_files_and_lines(store, tmp_path):
    header = "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2"
    lines = [
        "5;SDS011;1;2;3;2025-06-01;4.5;x",
        "5;SDS011;1;2;3;2025-06-01;4.5",
        ";;;;;;;",
    ]
    write_archive_file(tmp_path / "in/file-1.csv", *lines, header=header)
    write_archive_file(tmp_path / "in/file-2.csv", line(), header=line())
    loading.load_mixed_layouts(str(tmp_path / "in"), store)
    measures = collect_sorted_rows(store.table("measures").read(), "measure", "reading")
    assert measures == [("p1", 4.5), ("p2", None)]
    assert collect_sorted_rows(store.table("rejected_files").read().drop("file")) == [
        (2, "bad_header")
    ]
    rejected = collect_sorted_rows(
        store.table("rejected_lines").read(), "line_no", "reject_reason"
    )
    assert rejected == [(3, "short_line"), (4, "bad_type")]


def test_lines_are_shuffled_before_they_become_measures(store, tmp_path, monkeypatch):
    common = "sensor_id;sensor_type;location;lat;lon;timestamp"
    start = "5;SDS011;1;2;3;2025-06-01"
    write_archive_file(
        tmp_path / "in/file-1.csv",
        f"{start};1;2",
        f"{start};3;4",
        header=f"{common};a;b",
    )
    write_archive_file(
        tmp_path / "in/file-2.csv", f"{start};x;5;6", header=f"{common};b;c;c"
    )
    measures = store.table("measures")
    plans = {}
    write = Folders.write

    def watched(folders, rows, *arguments):
        plans[folders.path] = get_physical_plan(rows)
        write(folders, rows, *arguments)

    monkeypatch.setattr(Folders, "write", watched)
    loading.load_mixed_layouts(str(tmp_path / "in"), store)
    after_shuffle, before_shuffle = plans[measures.path].split("Exchange")
    assert "posexplode" in after_shuffle and "posexplode" not in before_shuffle
    assert collect_sorted_rows(measures.read(), "measure", "reading") == [
        ("a", 3),
        ("b", None),
        ("c", 6),
    ]
    later = write_archive_file(
        tmp_path / "later.csv", f"{start};7;8", header=f"{common};c;d"
    )
    loading.load_mixed_layouts(later, store)
    merged = collect_sorted_rows(measures.read(), "measure", "reading")
    assert merged == [("a", 3), ("b", None), ("c", 7), ("d", 8)]


def test_tenants_are_kept_apart(spark, store, tmp_path):
    for file_id in (1, 2, 3, 4):
        lines = [line(temperature=file_id), f"short {file_id}"]
        write_archive_file(tmp_path / f"in/file-{file_id}.csv", *lines)
    files = create_literal_df(
        spark, [(1, 10), (2, 20), (3, 99)], "file_id bigint, tenant_id bigint"
    )
    keyspaces = [(10, "north"), (20, "south")]
    registry = create_literal_df(spark, keyspaces, "tenant_id bigint, keyspace string")
    for _ in range(2):
        load_tenants(str(tmp_path / "in"), files, registry, store.root)
    for file_id, keyspace in enumerate(["north", "south"], 1):
        namespace = Store(spark, store.root, keyspace)
        assert collect_sorted_rows(namespace.read(), "temperature") == [(file_id,)]
        assert collect_sorted_rows(
            namespace.table("rejected_lines").read(), "line"
        ) == [(f"short {file_id}",)]
    strays = Store(spark, store.root, UNASSIGNED_KEYSPACE).table("rejected_files")
    assert collect_sorted_rows(strays.read(), "file_id") == [(3,), (4,)]


def test_a_file_reaches_only_the_tenant_that_registered_it(spark, store, tmp_path):
    registered = [(1, 10, "x.csv"), (2, 20, "y.csv"), (3, 20, "2025-06-01 bme+280.csv")]
    registered += [
        (4, 10, "both.csv"),
        (5, 20, "both.csv"),
        (6, 10, "twice.csv"),
        (7, 10, "z.csv"),
    ]
    names = ["file-1.csv", "2025-06-01 bme+280.csv", "0-unknown.csv", "both.csv"]
    names += ["a/twice.csv", "b/twice.csv", "a/file-7.csv", "b/file-7.csv"]
    for number, name in enumerate(names):
        write_archive_file(tmp_path / "in" / name, line(sensor_id=number))
    files = create_literal_df(
        spark, registered, "file_id bigint, tenant_id bigint, file_name string"
    )
    registry = create_literal_df(
        spark, [(10, "north"), (20, "south")], "tenant_id bigint, keyspace string"
    )
    load_tenants(str(tmp_path / "in"), files, registry, store.root)
    everyone = Store(spark, store.root, keyspace=None)
    assert collect_sorted_rows(everyone.read(), "keyspace", "sensor_id") == [
        ("north", 0),
        ("south", 1),
    ]
    reasons = everyone.table("rejected_files").read().groupBy("reject_reason").count()
    assert collect_sorted_rows(reasons) == [
        ("ambiguous_file", 5),
        ("unknown_tenant", 1),
    ]
    lineage = everyone.table("load_lineage").read()
    assert collect_sorted_rows(lineage, "keyspace", "file_id", "tenant_id") == [
        ("north", 1, 10),
        ("south", 3, 20),
    ]


def test_a_load_records_what_each_file_did(store, tmp_path):
    loading.load_archive(
        write_archive_file(tmp_path / "file-1.csv", line(), line(sensor_id=1)), store
    )
    lines = [line(), line(), line(sensor_id=2), "short"]
    report = loading.load_archive(
        write_archive_file(tmp_path / "file-2.csv", *lines), store
    )
    records = store.table("load_lineage").read()
    counts = [name for name in records.columns if name.startswith("records_")]
    assert collect_sorted_rows(
        records, "file_id", "type_key", *counts, "dataset_rows"
    ) == [
        (1, "bme280", 2, 2, 0, 0, 2),
        (2, "", 0, 0, 0, 1, 0),
        (2, "bme280", 3, 1, 1, 0, 3),
    ]
    first, second = collect_sorted_rows(
        records.select("started_at", "ended_at", "duration_s").distinct()
    )
    assert (
        first[0] < first[1] < second[0] < second[1]
        and 0 < second[2] < report.duration_s
    )


def test_each_run_appends_its_lineage(spark, store, awkward):
    snapshot = Snapshot(spark, awkward)
    lines = snapshot.lines()
    files = snapshot.table("archive_files")
    runs = {record_lineage(lines, files, store) for _ in range(2)}
    records = store.table("lineage").read().collect()
    assert {record.run.id for record in records} == runs
    assert len(records) == 2 * len({record.lineage_id for record in records})
    for started_at, ended_at, duration_s in (record.execution for record in records):
        assert 0 < duration_s == (ended_at - started_at).total_seconds()


def test_refreshed_statistics_forget_replaced_values(spark, store):
    stored = [
        {"temperature": 99.0},
        {"timestamp": "2025-06-01T3"},
        {"sensor_type": "DHT22"},
    ]
    store.replace(readings(spark, *stored))
    build_hourly_stats(store)
    table = store.table("hourly_stats")
    untouched = get_data_file_mtimes(f"{table.path}/day=2025-06-01/type_key=dht22")
    for _ in range(2):
        upsert_and_refresh(make_pending_writes(spark, {"temperature": 5.0}), store)
        found = collect_sorted_rows(
            table.read(), "type_key", "hour", "temperature_max", "refreshed"
        )
        assert found == [
            ("bme280", 3, 20, False),
            ("bme280", 10, 5, True),
            ("dht22", 10, 20, False),
        ]
    assert untouched and untouched.items() < get_data_file_mtimes(table.path).items()


def test_the_daily_run_resumes_after_a_stop_at_every_stage(
    store, tmp_path, monkeypatch
):
    lines = [line(sensor_id=n % 4, temperature=n) for n in range(12)]
    others = [
        line(sensor_type="?"),
        "a;b;c;d;e;2025-06-01",
        line(timestamp="2025-06-02T10"),
    ]
    source = write_archive_file(tmp_path / "a.csv", *lines, *others)
    calls = []

    def fail_the_first_call(stage):
        def stand_in(*arguments, **options):
            calls.append(stage.__name__)
            if calls.count(stage.__name__) == 1:
                raise InterruptedError
            return stage(*arguments, **options)

        return stand_in

    def run():
        return daily.run_daily_ingest(
            source, "2025-06-01", store, f"{tmp_path}/work", workers=5
        )

    stages = ["extract_day", "shard", "publish_archive", "ingest_topic"]
    for name in stages:
        monkeypatch.setattr(daily, name, fail_the_first_call(getattr(daily, name)))
    for _ in stages:
        with pytest.raises(InterruptedError):
            run()
    for finished_runs in (1, 2):
        report = run()
        assert sorted(calls) == sorted(stages * (1 + finished_runs))
        assert (report.lines_read, report.messages_published, report.rows_stored) == (
            14,
            13,
            4,
        )
        assert collect_sorted_rows(store.read(), "temperature") == [
            (8,),
            (9,),
            (10,),
            (11,),
        ]
        assert collect_sorted_rows(report.hourly_counts.filter("record_count > 0")) == [
            ("bme280", 10, 4)
        ]
        rejected = collect_sorted_rows(
            store.table("rejected_lines").read(), "file", "line_no", "reject_reason"
        )
        assert rejected == [
            (f"file:{source}", 14, "bad_type"),
            (f"file:{source}", 15, "short_line"),
        ]
        assert store.table("rejected_messages").read().count() == 1
        lineage = store.table("load_lineage").read().filter("day != ''")
        assert (
            collect_sorted_rows(lineage, "file", "records_ingested")
            == [(f"file:{source}", 12)] * finished_runs
        )


def test_the_shares_of_a_file_in_parts_are_counted_without_sorting_its_lines(spark):
    rows = [
        ("a", 1, 1, "header"),
        ("a", 1, 2, line()),
        ("b", 1, 3, line()),
        ("b", 1, 4, "short"),
    ]
    lines = create_literal_df(
        spark, rows, "file string, file_id bigint, line_no bigint, line string"
    )
    shares = file_shares(classify_lines(lines))
    plan = get_physical_plan(shares)
    assert plan.rfind("HashAggregate") > plan.rfind("Sort")
    assert collect_sorted_rows(shares) == [
        (1, "", "", "a", 2, 0, 1),
        (1, "bme280", "2025-06-01", "a", 2, 2, 0),
    ]


@pytest.fixture
def counted_rows(monkeypatch) -> list[int]:
    """The number of rows in each pass that is made just to find the sizes of partitions."""
    passes, sizes_of = [], Table.sizes_of

    def note_the_rows(table, rows, *others):
        passes.append(rows.count())
        return sizes_of(table, rows, *others)

    monkeypatch.setattr(Table, "sizes_of", note_the_rows)
    return passes


def test_a_load_sizes_its_datasets_without_another_pass(store, tmp_path, counted_rows):
    lines = [
        line(sensor_id=n, sensor_type="DHT22" if n < 3 else "BME280") for n in range(10)
    ]
    loading.load_archive(write_archive_file(tmp_path / "file-1.csv", *lines), store)
    assert counted_rows == [2]
    assert collect_sorted_rows(store.read().groupBy("type_key").count()) == [
        ("bme280", 7),
        ("dht22", 3),
    ]


def test_a_reload_counts_its_rows_while_it_parses_them(
    spark, store, tmp_path, counted_rows
):
    store.replace(readings(spark, {"sensor_id": 9}))
    counted_rows.clear()
    lines = [line(sensor_id=n % 2, temperature=n) for n in range(4)]
    source = write_archive_file(tmp_path / "file-1.csv", *lines)
    assert loading.reload_dataset(source, store, "Bme280", "2025_06_01") == 2
    assert counted_rows == []
    assert collect_sorted_rows(store.read(), "sensor_id", "temperature") == [
        (0, 2.0),
        (1, 3.0),
    ]


def test_the_daily_run_parses_once_for_its_quarantine_and_lineage(
    store, tmp_path, monkeypatch
):
    plans = []

    def note_the_plan_and_stop(lines):
        plans.append(get_physical_plan(lines))
        raise InterruptedError

    monkeypatch.setattr(daily, "file_shares", note_the_plan_and_stop)
    source = write_archive_file(tmp_path / "file-1.csv", line(), line(sensor_type="?"))
    with pytest.raises(InterruptedError):
        daily.run_daily_ingest(source, "2025-06-01", store, f"{tmp_path}/work")
    assert "split(" not in plans[0]
    rejected = store.table("rejected_lines").read()
    assert collect_sorted_rows(rejected, "line_no", "reject_reason") == [
        (3, "bad_type")
    ]
