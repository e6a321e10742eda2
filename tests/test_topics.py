"""Tests for message encoding, decoding and publishing. Malformed messages are synthetic."""

import datetime
import json
from collections import defaultdict

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from barovane.operators import ordering
from barovane.operators.messages import decode
from barovane.plans.publishing import publish_archive
from barovane.queries import sql_terms as terms
from barovane.queries import topics
from barovane.schemas import FLOAT_FIELDS, MESSAGE_FIELDS
from barovane.sources import topic as topic_sources
from barovane.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.builders import line, collect_sorted_rows, write_archive_file
from tests.comparison import assert_matches_sql, connect


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.msg_offset):
        groups[row.msg_key].append(row)
    return groups


def assert_partitioned_by_key(rows, partitions):
    for partition_no in range(partitions):
        offsets = sorted(
            row.msg_offset for row in rows if row.partition_no == partition_no
        )
        assert offsets == list(range(len(offsets)))
    assert {row.partition_no for row in rows} <= set(range(partitions))
    for key, messages in group_by_key(rows).items():
        assert key is None or len({row.partition_no for row in messages}) == 1


def test_encoded_messages_match_stored_values(spark, awkward):
    messages_df = topics.message_encode(spark, awkward)
    expected_sql = (
        f"SELECT sensor_id::VARCHAR AS msg_key, {terms.FIELDS} FROM {terms.HOT}"
    )
    assert_matches_sql(messages_df.drop("msg_value"), expected_sql, awkward)
    for row in messages_df.collect():
        payload = json.loads(row.msg_value, parse_constant=pytest.fail)
        assert tuple(payload) == MESSAGE_FIELDS
        for name, value in payload.items():
            is_float = name in FLOAT_FIELDS and value is not None
            assert row[name] == (float(np.float32(value)) if is_float else value)


def test_decode_defaults_missing_fields_and_replaces_invalid_bytes(spark):
    payloads_df = spark.sql(
        """VALUES (binary('{}')), (binary('{"day":"a') || X'FF' || binary('"}'))"""
    )
    decoded_df = decode(payloads_df.toDF("msg_value"))
    actual = collect_sorted_rows(decoded_df, "decoded", "sensor_id", "day", "lat")
    assert actual == [(True, 0, "", None), (True, 0, "a\ufffd", None)]


def test_all_accepted_lines_are_published_in_order(spark, awkward):
    published_rows = topics.archive_publish(spark, awkward).collect()
    assert_partitioned_by_key(published_rows, partitions=12)
    expected_sql = f"""
        SELECT {terms.FIELDS} FROM {terms.PARSED_LINES} WHERE accepted ORDER BY file_id, line_no"""
    expected = defaultdict(list)
    for fields in connect(awkward).sql(expected_sql).fetchall():
        expected[str(fields[0])].append(fields)
    assert {
        key: [row[3:] for row in rows]
        for key, rows in group_by_key(published_rows).items()
    } == expected


def test_republished_messages_are_unchanged_and_in_order(spark, awkward):
    republished_df = topics.message_publish(spark, awkward)
    expected_sql = f"""
        SELECT partition_no AS source_partition, msg_offset AS source_offset,
            decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
        FROM {terms.MESSAGES}"""
    assert_matches_sql(
        republished_df.drop("partition_no", "msg_offset"), expected_sql, awkward
    )
    rows = republished_df.collect()
    assert_partitioned_by_key(rows, partitions=5)
    for messages in group_by_key(rows).values():
        source_positions = [
            (row.source_partition, row.source_offset) for row in messages
        ]
        assert source_positions == sorted(source_positions)


def test_second_publish_appends_after_existing_offsets(spark, store, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejected_table = store.table("rejected_lines")
    for file_name, temperatures in {"b": [1, 2], "a": [3]}.items():
        source = write_archive_file(
            tmp_path / file_name, "short", *[line(temperature=t) for t in temperatures]
        )
        report = publish_archive(source, topic, rejected_table)
    assert (report.records_read, report.records_written, report.records_rejected) == (
        3,
        1,
        1,
    )
    assert collect_sorted_rows(decode(topic.read()), "msg_offset", "temperature") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert (
        collect_sorted_rows(rejected_table.read(), "line_no", "field_count")
        == [(2, 1)] * 2
    )


def test_publish_raises_on_write_failure(spark, tmp_path):
    topic = FolderTopic(spark, write_archive_file(tmp_path / "plain file") + "/topic")
    with pytest.raises(Py4JJavaError):
        topic.publish(
            spark.sql("SELECT X'31' AS msg_key, X'7B7D' AS msg_value, 0 AS ordinal")
        )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    assert open_topic(spark, "kafka://a:9092,b:9092/wx") == KafkaTopic(
        spark, "a:9092,b:9092", "wx"
    )
    assert open_topic(spark, "hdfs:///topics/wx", 3) == FolderTopic(
        spark, "hdfs:///topics/wx", 3
    )


def test_converts_messages_to_and_from_kafka_records(spark):
    messages_df = spark.range(30).selectExpr(
        "binary(string(id % 2)) AS msg_key",
        "binary(string(29 - id)) AS msg_value",
        "29 - id AS ordinal",
    )
    records_df = topic_sources.to_kafka_records(messages_df)
    assert [int(row.value) for row in records_df.collect() if row.key == b"1"] == list(
        range(0, 30, 2)
    )
    consumed_df = records_df.selectExpr(
        "*", "2 AS partition", "7L AS offset", "timestamp_seconds(60) AS timestamp"
    )
    envelope = topic_sources.from_kafka_records(consumed_df).first()
    assert (envelope.partition_no, envelope.msg_offset) == (2, 7)
    assert envelope.sent_at == datetime.datetime(1970, 1, 1, 0, 1)


def test_publish_scales_shuffle_partitions_with_archive_size(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "out"))
    partition_counts = []
    original_publish = FolderTopic.publish

    def record_shuffle_partitions(*args):
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
        original_publish(*args)

    monkeypatch.setattr(FolderTopic, "publish", record_shuffle_partitions)
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 2)
    source = write_archive_file(
        tmp_path / "file-1.csv", *(line(sensor_id=n % 4) for n in range(10))
    )
    publish_archive(source, topic, None)
    assert (
        partition_counts == ["5"]
        and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    )
    messages = topic.read().collect()
    assert len(messages) == 10
    assert_partitioned_by_key(messages, topic.partitions)
