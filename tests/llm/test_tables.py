"""Tests for salted joins, bounded sampling and word splitting."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from barovane.llm.arrays import Words
from barovane.llm.tables import (
    clean_binary_labels,
    bounded_sample,
    salted_join,
    uniform,
)
from barovane.llm.workers import slice_by_bytes
from tests.builders import collect_sorted_rows
from tests.llm.corpora import table


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_partition_skew(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    skewed_df = spark.range(12_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 12


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    skewed_df = spark.range(0, 12_000, 1, 96).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, spark.range(12_000).toDF("key"), ["key"], ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 12_000
        and max(partition_sizes) < 2 * sum(partition_sizes) / 12
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), uniform("id"), 100) for n in (1, 7)
    ]
    assert (
        collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
        and samples[0].count() == 100
    )


def test_clean_binary_labels_drops_conflicting_and_invalid_labels(spark):
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)]
    cleaned_df = clean_binary_labels(table(spark, labels, "doc_id bigint, label int"))
    assert collect_sorted_rows(cleaned_df) == [(1, 1), (5, 0)]


@given(st.lists(st.text("ab é\t\n\x0b ")))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded_words = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(st.lists(st.text("ab", max_size=12)))
def test_slices_cover_each_text_exactly_once(texts):
    slices = slice_by_bytes(pa.array(texts, pa.string()), limit=8)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts
