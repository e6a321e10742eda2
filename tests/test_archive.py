"""Tests for reading archive files as numbered lines and exporting them by day or in chunks."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barovane.operators import ordering
from barovane.plans import exports
from barovane.plans.loading import load_archive
from barovane.queries import tiers
from barovane.schemas import CSV_FIELDS, CSV_HEADER
from barovane.scratch import create_literal_df
from barovane.sources import archive, text_output
from barovane.sources.archive import read_lines
from barovane.sources.store import Store
from barovane.sources.text_output import restore_files
from tests.builders import (
    line,
    get_physical_plan,
    readings,
    collect_sorted_rows,
    write_archive_file,
)
from tests.comparison import assert_matches_sql


def exported(directory) -> list[list[str]]:
    """Return the data lines of each exported file in partition order, without using Spark."""

    def get_partition_values(path):
        return [
            int(part.split("=")[1]) for part in path.relative_to(directory).parts[:-1]
        ]

    contents = []
    for path in sorted(directory.rglob("part-*"), key=get_partition_values):
        header, *lines, end = path.read_bytes().decode().split("\n")
        assert (header, end) == (CSV_HEADER, "")
        contents.append(lines)
    return contents


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(exports, "BLOCK_ROWS", 4)
    monkeypatch.setattr(exports, "MAX_PART_LINES", 10)


@pytest.mark.parametrize("range_bytes", ["700", "1m"])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, range_bytes
):
    configure("spark.sql.files.maxPartitionBytes", range_bytes)
    configure("spark.sql.files.openCostInBytes", "1")
    files = {1: ["é" * (n % 40) for n in range(500)], 2: ["a\rb", "", " "], 3: []}
    for file_id, lines in files.items():
        write_archive_file(tmp_path / f"{file_id}.csv", *lines)
    expected = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate([CSV_HEADER, *lines], 1)
    ]
    assert (
        collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "file_id", "line_no", "line"
        )
        == expected
    )


def test_reads_crlf_compressed_unterminated_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"head\r\nx\r\r\nlast")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"head\ny\n"))
    (tmp_path / "c.csv").touch()
    actual = collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/*.csv*"), "file_id", "line_no", "line"
    )
    assert actual == [
        (1, 1, "head"),
        (1, 2, "x\r"),
        (1, 3, "last"),
        (2, 1, "head"),
        (2, 2, "y"),
    ]


def test_unnumbered_files_follow_numbered_files_in_natural_order(spark, tmp_path):
    names = ["chunk_10", "file-40", "chunk_2"]
    paths = [
        write_archive_file(tmp_path / f"{name}.csv", header=name) for name in names
    ]
    actual = collect_sorted_rows(read_lines(spark, paths), "file_id", "line")
    assert actual == [(40, "file-40"), (41, "chunk_2"), (42, "chunk_10")]


def test_files_with_conflicting_ids_get_unique_ids(spark, tmp_path):
    for name in ("a/file-1", "b/file-1", "a/file-2"):
        write_archive_file(tmp_path / f"{name}.csv", header=name)
    actual = collect_sorted_rows(read_lines(spark, str(tmp_path)), "file_id", "line")
    assert actual == [(2, "a/file-2"), (3, "a/file-1"), (4, "b/file-1")]


def test_filtered_out_lines_are_counted_but_not_materialized(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    write_archive_file(tmp_path / "a.csv", *map(str, range(2, 1000)))
    filtered_df = read_lines(spark, str(tmp_path), wanted=col("line").endswith("00"))
    assert collect_sorted_rows(filtered_df, "line_no", "line") == [
        (n, str(n)) for n in range(100, 1000, 100)
    ]
    file_metadata = (
        pq.read_metadata(path.removeprefix("file://"))
        for path in filtered_df.inputFiles()
    )
    assert sum(metadata.num_rows for metadata in file_metadata) < 50


def test_deduplicates_input_paths(spark, tmp_path):
    path = write_archive_file(tmp_path / "a.csv", "x")
    assert collect_sorted_rows(
        read_lines(spark, [path, path, str(tmp_path)]), "line_no"
    ) == [(1,), (2,)]


def test_missing_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(
            spark, [write_archive_file(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
        )


def test_long_file_is_restored_in_parts_and_read_as_one_file(spark, tmp_path):
    rows = [(-1, 1, "only")] + [
        (7, line_no, f"\ufeffü{line_no}"[line_no == 1 :]) for line_no in range(1, 26)
    ]
    lines_df = create_literal_df(
        spark, rows[::-1], "file_id bigint, line_no bigint, line string"
    )
    output_dir = tmp_path / "with space"
    output_dir.mkdir()
    restore_files(lines_df, str(output_dir), part_lines=10)
    expected_names = {
        "file--1.csv",
        "file-7.csv",
        "file-7.line-11.csv",
        "file-7.line-21.csv",
    }
    assert {
        path.name.removeprefix("name=") for path in output_dir.glob("name=*")
    } == expected_names
    assert (
        collect_sorted_rows(
            read_lines(spark, str(output_dir)), "file_id", "line_no", "line"
        )
        == rows
    )


def test_restore_writes_byte_identical_plain_files(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic test data.
    lines_df = spark.range(4).selectExpr(
        "id % 2 AS file_id",
        "id div 2 + 1 AS line_no",
        "concat(id, string(x'ff0d')) AS line",
    )
    restore_files(lines_df, tmp_path.as_uri())
    with pytest.raises(FileExistsError):
        restore_files(lines_df.limit(1), str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "name=file-0.csv": b"0\xff\r\n2\xff\r\n",
        "name=file-1.csv": b"1\xff\r\n3\xff\r\n",
    }


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.openCostInBytes", "4m")
    for file_id in range(400):
        (tmp_path / f"file-{file_id}.csv").write_text(f"{file_id}\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert dict(collect_sorted_rows(lines_df, "file_id", "line")) == {
        n: str(n) for n in range(400)
    }
    # Each task writes one scratch file, so the file count equals the task count.
    assert len(lines_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


def test_whole_file_read_of_small_files_matches_text_reader(
    spark, tmp_path, monkeypatch
):
    # The unusual line endings and invalid UTF-8 bytes are synthetic test data.
    bom = "\ufeff".encode()
    contents = [
        b"",
        b"\n",
        b"\n\n",
        b"a",
        b"a\r",
        b"a\r\r\n\nb\rc\n",
        b"\xff\x85\r\n\xc3\n\0\n",
    ]
    contents += [bom, bom + b"\n", bom * 2 + b"a\n" + bom, "é\u2028ü\r\n".encode()]
    for file_id, content in enumerate(contents):
        (tmp_path / f"file-{file_id}.csv").write_bytes(content)
    columns = ["file", "file_id", "line_no", F.hex("line")]
    assert "FileScan text" not in get_physical_plan(
        archive.scan_lines(spark, str(tmp_path))
    )
    whole_file_rows = collect_sorted_rows(read_lines(spark, str(tmp_path)), *columns)
    monkeypatch.setattr(archive, "WHOLE_FILE_BYTES", 0)
    assert len(whole_file_rows) == 15 and whole_file_rows == collect_sorted_rows(
        read_lines(spark, str(tmp_path)), *columns
    )


@pytest.mark.parametrize("named_files", [1, 10])
def test_large_files_mixed_with_small_files_are_read_once(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(archive, "WHOLE_FILE_BYTES", 4)
    monkeypatch.setattr(archive, "NAMED_FILES", named_files)
    files = {
        "a*": "large 1",
        "ab": "x",
        "b [1]{2}?%20": "large 2",
        "c/d": "large 3",
        "e": "y",
    }
    for name, text in files.items():
        write_archive_file(tmp_path / f"{name}.csv", header=text)
    actual = collect_sorted_rows(read_lines(spark, str(tmp_path)), "file_id", "line")
    assert actual == list(enumerate(files.values(), 1))


def test_line_numbers_are_materialized_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "BROADCAST_RANGES", 2)
    for name in ("file-1", "file-2", "other"):
        write_archive_file(tmp_path / f"{name}.csv", "x")
    lines_df = read_lines(spark, str(tmp_path))
    assert "Join" not in get_physical_plan(lines_df)
    assert collect_sorted_rows(lines_df, "file_id", "line_no") == [
        (n, k) for n in (1, 2, 3) for k in (1, 2)
    ]


def test_restore_sorts_by_numeric_keys_and_spans_arrow_batches(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    plans = []
    original_write = text_output._write_plain_files

    def capture_plan_and_write(df, output_dir):
        plans.append(get_physical_plan(df))
        original_write(df, output_dir)

    monkeypatch.setattr(text_output, "_write_plain_files", capture_plan_and_write)
    lines_df = spark.range(56).selectExpr(
        "id % 8 file_id", "id div 8 + 1 line_no", "string(id) line"
    )
    restore_files(lines_df, str(tmp_path))
    assert "Sort [file_id" in plans[0]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        f"name=file-{n}.csv": "".join(f"{k}\n" for k in range(n, 56, 8))
        for n in range(8)
    }


def test_restore_supports_non_local_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    rows = [
        (file_id, line_no, "x" * (line_no - 1))
        for file_id in (-1, 7)
        for line_no in range(1, 6)
    ]
    lines_df = create_literal_df(
        spark, rows[::-1], "file_id bigint, line_no bigint, line string"
    )
    output_dir = "viewfs://test/data/archive"
    restore_files(lines_df, output_dir, part_lines=2)
    assert (
        collect_sorted_rows(read_lines(spark, output_dir), "file_id", "line_no", "line")
        == rows
    )


@pytest.mark.parametrize(
    "rows, chunks, sizes",
    [(70, 3, [24, 24, 22]), (9, 4, [3, 3, 3]), (2, 5, [1, 1]), (0, 3, [])],
)
def test_concatenated_chunks_match_input(
    spark, tmp_path, small_blocks, rows, chunks, sizes
):
    lines = [f'#"row {i}" ' for i in range(rows)]
    write_archive_file(tmp_path / "in/a.csv", *lines[:5], "")
    write_archive_file(tmp_path / "in/b.csv", "", *lines[5:])
    report_df = exports.shard(
        spark, str(tmp_path / "in"), chunks, str(tmp_path / "out")
    )
    written_chunks = [
        sum(exported(path), []) for path in sorted(tmp_path.glob("out/chunk_id=*"))
    ]
    assert [len(chunk) for chunk in written_chunks] == sizes
    assert sum(written_chunks, []) == lines
    chunk_ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    assert collect_sorted_rows(report_df) == [
        (n, end - sizes[n] + 1, end, sizes[n]) for n, end in enumerate(chunk_ends)
    ]


def test_shard_rerun_removes_stale_chunks(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    source = write_archive_file(tmp_path / "a.csv", "1", "2", "3")
    for chunk_count in (3, 1):
        exports.shard(spark, source, chunk_count, str(tmp_path / "out"))
    assert exported(tmp_path / "out") == [["1", "2", "3"]]


@pytest.mark.parametrize("chunks", [0, -1, 2.0, "2", True])
def test_chunk_count_must_be_positive_integer(spark, tmp_path, chunks):
    with pytest.raises(ValueError):
        exports.shard(spark, str(tmp_path), chunks, str(tmp_path / "out"))


def test_extract_day_preserves_lines_and_keeps_output_after_failed_run(
    spark, tmp_path, small_blocks
):
    matching_lines = [line(sensor_id=n) for n in range(25)] + [
        "a;b;c;d;e;2025-06-01",
        line() + ';"x\ry" ',
    ]
    excluded_lines = [
        line(timestamp=" 2025-06-01T10"),
        line(timestamp="2025-06-02T10"),
        "a;2025-06-01",
    ]
    source = write_archive_file(tmp_path / "a.csv", *excluded_lines, *matching_lines)
    output_dir = tmp_path / "out"
    assert exports.extract_day(spark, source, "2025_06_01", str(output_dir)) == len(
        matching_lines
    )
    with pytest.raises(exports.NoLinesError):
        exports.extract_day(spark, source, "2025-07-01", str(output_dir))
    assert (
        len(exported(output_dir)) > 1
        and sum(exported(output_dir), []) == matching_lines
    )


def test_split_by_day_counts_lines_without_valid_day(spark, tmp_path, small_blocks):
    first_day_lines = [line(sensor_id=n) for n in range(30)]
    other_lines = [line(timestamp="2025-06-02"), line(timestamp="2025-06-31"), "short"]
    source = write_archive_file(tmp_path / "a.csv", *first_day_lines, *other_lines)
    report = exports.split_by_day(spark, source, str(tmp_path / "out"))
    assert report == exports.SplitReport(days=2, lines_written=31, lines_without_day=2)
    files = exported(tmp_path / "out/day=2025-06-01")
    assert len(files) == 3 and sorted(sum(files, [])) == sorted(first_day_lines)


def test_exported_readings_round_trip(spark, store, tmp_path, small_blocks):
    temperatures = [0.1, -3.4028235e38, 1e-45, 16777216.0, None]
    exportable = [
        {"sensor_id": n, "temperature": temperatures[n % 5]} for n in range(25)
    ] + [{"sensor_type": "L" * 300}]
    unexportable = [
        {"timestamp": f"2025-06-01T10{suffix}"} for suffix in ("\n0", ";", "\u2003")
    ]
    output_dir = tmp_path / "out"
    target_store = Store(spark, str(tmp_path / "copy"))
    write_archive_file(
        output_dir / "export=2020-01-01_old.csv/part=0/part-0.txt",
        line(sensor_type="old"),
    )
    store.replace(readings(spark, *exportable, *unexportable))
    skipped_df = exports.export_readings(store, str(output_dir))
    assert collect_sorted_rows(skipped_df, "timestamp") == [
        (overrides["timestamp"],) for overrides in unexportable
    ]
    assert len(exported(output_dir / "export=2025-06-01_bme280.csv")) == 3
    load_archive(str(output_dir), target_store)
    assert collect_sorted_rows(
        target_store.read().union(skipped_df)
    ) == collect_sorted_rows(store.read())


def test_export_task_count_scales_with_row_count(
    spark, store, tmp_path, small_blocks, monkeypatch
):
    store.replace(readings(spark, *({"sensor_id": n} for n in range(120))))
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 20)
    exports.export_readings(store, str(tmp_path / "out"))
    files = list((tmp_path / "out").rglob("part-*.txt"))
    assert sum(len(path.read_text().splitlines()) - 1 for path in files) == 120
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(task_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_archive_export_includes_hot_and_cold_tiers(spark, awkward):
    expected_sql = f"""
        SELECT day || '_' || type_key || '.csv' AS export_name, {", ".join(CSV_FIELDS)}
        FROM ({tiers.TIERED_READ_SQL})
        WHERE NOT regexp_matches(timestamp, '[;\\r\\n]|[\\s\\pZ]$')"""
    assert_matches_sql(
        tiers.archive_export(spark, awkward).drop("line"), expected_sql, awkward
    )


def test_export_refuses_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    source = write_archive_file(tmp_path / "in/part=0/a.csv", line())
    for existing_path in (str(tmp_path), source):
        with pytest.raises(FileExistsError):
            exports.split_by_day(spark, source, existing_path)
    with pytest.raises(ValueError, match="would replace the input"):
        exports.split_by_day(spark, source, str(tmp_path / "in"))
    assert (tmp_path / "in/part=0/a.csv").exists()
