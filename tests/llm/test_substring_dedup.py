"""Tests for repeated passage detection against a brute-force comparison of all passages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barovane.llm import substring_dedup, workers
from barovane.llm.compact_windows import (
    interval_join,
    sliding_jaccard,
    cartesian_tree_windows,
)
from barovane.llm.substring_dedup import (
    PassageSearchConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, words

SMALL_INT_LISTS = st.lists(st.integers(0, 5), min_size=4, max_size=30)


def make_documents(spark, texts: list[list[str]]):
    return documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )


@given(SMALL_INT_LISTS, st.integers(1, 4))
def test_each_long_subsequence_maps_to_one_window_centered_on_its_minimum(
    values, width
):
    windows = list(
        zip(
            *cartesian_tree_windows(
                np.array(values), np.array([0]), np.array([len(values)]), width
            )
        )
    )
    for start in range(len(values)):
        for stop in range(start + width, len(values) + 1):
            centers = [
                center
                for left, center, right in windows
                if left <= start <= center < stop <= right
            ]
            assert centers == [start + np.argmin(values[start:stop])]


@given(SMALL_INT_LISTS, st.integers(1, 4))
def test_sliding_jaccard_matches_brute_force(values, width):
    left, right = values, values[::-1]
    set_pairs = [
        (set(left[n : n + width]), set(right[n : n + width]))
        for n in range(len(left) - width + 1)
    ]
    expected = [len(a & b) / len(a | b) for a, b in set_pairs]
    assert sliding_jaccard(np.array(left), np.array(right), width).tolist() == expected


def test_interval_join_does_not_match_across_groups():
    groups, starts, stops = np.array(
        [[1, 0, 5], [1, 3, 9], [1, 5, 7], [2, 0, 4], [2, 4, 9]]
    ).T
    member_indices, *overlap_bounds = interval_join(
        [groups], starts, stops, np.ones(5, int), least=2
    )
    assert np.column_stack([groups[member_indices], *overlap_bounds]).tolist() == [
        [1, 3, 7]
    ]


def test_detects_exact_and_edited_passages_and_ignores_short_matches(spark):
    passage = [f"p{n}" for n in range(120)]
    edited = [*passage[:60], "inserted", *passage[60:]]
    texts = [
        words(30, 0) + passage,
        words(10, 1) + [word.upper() for word in passage[:50]] + words(10, 2),
        words(5, 3) + passage[:35] + ["changed"] + passage[36:70] + words(9, 4),
        edited,
        words(40, 5) + passage[:49] + words(40, 6),
        words(60, 7) * 3,
    ]
    spans_df = find_repeated_passages(make_documents(spark, texts))
    assert collect_sorted_rows(spans_df) == [
        (0, 30, 150, 0, 1.0, True),
        (1, 10, 60, 0, 1.0, False),
        (2, 5, 75, 0, pytest.approx(41 / 51), False),
        (3, 0, 121, 0, 1.0, False),
    ]
    deduplicated = dict(
        collect_sorted_rows(
            remove_repeated_passages(make_documents(spark, texts), spans_df)
        )
    )
    assert [deduplicated[n].split() for n in (0, 1, 4)] == [
        texts[0],
        words(10, 1) + words(10, 2),
        texts[4],
    ]


def test_detects_all_exact_duplicates_in_overlapping_and_periodic_texts(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, length = random.Random(0), 12
    phrases = [words(rng.randint(1, 9), seed) for seed in range(14)]
    texts = [
        [
            word
            for _ in range(8)
            for word in rng.choice(phrases) * rng.choice([1, 1, 1, 9])
        ]
        for _ in range(250)
    ]
    first_doc_by_ngram, expected = {}, set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(text[start : start + length]), doc_id
                )
                < doc_id
            ):
                expected.update((doc_id, start + offset) for offset in range(length))
    spans_df = find_repeated_passages(
        make_documents(spark, texts), PassageSearchConfig(length, shingle_words=3)
    )
    duplicate_spans = collect_sorted_rows(
        spans_df.filter("NOT is_original"), "doc_id", "start_word", "end_word"
    )
    actual = {
        (doc_id, position)
        for doc_id, start, end in duplicate_spans
        for position in range(start, end)
    }
    assert expected <= actual and len(actual) < 1.05 * len(expected)


def changed(passage: list[str], position: int, word: str) -> list[str]:
    return [*passage[:position], word, *passage[position + 1 :]]


def test_detects_near_duplicate_despite_earlier_partial_matches_and_variants(spark):
    # The passages and their edits are synthetic test data.
    texts, expected = [], []
    for case in range(40):
        passage = [f"case{case}word{n}" for n in range(60)]
        variants = [
            changed(passage, position, f"other{case}") for position in (15, 22, 40)
        ]
        texts += [
            *(variants if case % 2 else [passage[:40] + words(30, case)]),
            passage,
        ]
        expected.append(
            (len(texts), 0, 60, len(texts) - 1, pytest.approx(41 / 51), False)
        )
        texts.append(changed(passage, 30, "changed"))
    spans_df = find_repeated_passages(make_documents(spark, texts))
    assert (
        collect_sorted_rows(
            spans_df.filter(spans_df.doc_id.isin([row[0] for row in expected]))
        )
        == expected
    )


def test_finds_only_matching_source_among_many_variants(spark):
    # The passages and their edits are synthetic test data.
    texts = []
    for case in range(3):
        passage = [f"case{case}word{n}" for n in range(60)]
        texts += [changed(passage, 20, f"other{n}") for n in range(198)]
        texts += [passage, changed(passage, 35, "changed")]
    spans_df = find_repeated_passages(make_documents(spark, texts)).filter(
        "doc_id % 200 = 199"
    )
    actual = collect_sorted_rows(
        spans_df, "doc_id", "start_word", "end_word", "source_id"
    )
    assert actual == [(doc_id, 0, 60, doc_id - 1) for doc_id in (199, 399, 599)]


def test_verifies_large_near_duplicate_cluster_in_small_batches(spark, monkeypatch):
    # The passage and its edits are synthetic test data.
    passage = [f"word{n}" for n in range(400)]
    texts = [changed(passage, n % 400, f"other{n}") for n in range(600)]
    large_batch_count = spark.sparkContext.accumulator(0)
    original_map_batches = workers.map_batches

    def spy_map_batches(df, function, schema):
        def count_and_apply(batch):
            large_batch_count.add(int(batch.nbytes > 2**20))
            return function(batch)

        return original_map_batches(df.coalesce(1), count_and_apply, schema)

    monkeypatch.setattr(workers, "map_batches", spy_map_batches)
    duplicates_df = find_repeated_passages(make_documents(spark, texts)).filter(
        "NOT is_original"
    )
    assert collect_sorted_rows(duplicates_df.select("doc_id").distinct()) == [
        (n,) for n in range(1, len(texts))
    ]
    assert large_batch_count.value == 0


def test_limits_candidate_pairs_for_passages_extending_a_common_passage(
    spark, monkeypatch
):
    # The passage and its surrounding words are synthetic test data.
    common_passage = [f"common{n}" for n in range(60)]
    prefixes = [[f"lead{n}word{position}" for position in range(8)] for n in range(120)]
    # Each prefix appears in two texts. A span extends across one substituted word, but not a four-word gap.
    cases = [
        (prefix + [f"gap{n}word{k}" for k in range(4)], 60)
        for n, prefix in enumerate(prefixes[20:])
    ]
    cases += [(prefix, 60) for prefix in prefixes[20:]]
    cases += [([*prefix, f"one{n}"], 60) for n, prefix in enumerate(prefixes[:20])]
    cases += [([*prefix, f"other{n}"], 69) for n, prefix in enumerate(prefixes[:20])]
    texts = [prefix + common_passage for prefix, _ in cases]
    span_lengths = [(n, length) for n, (_, length) in enumerate(cases) if n]
    expected = [
        (n, len(texts[n]) - length, len(texts[n])) for n, length in span_lengths
    ]
    expected += [(len(texts) + n, 0, length) for n, length in span_lengths]
    texts += [text[::-1] for text in texts]
    candidate_counts = []
    original_findings = substring_dedup._findings

    def spy_findings(candidates_df, *args):
        candidate_counts.append(candidates_df.filter("source_id IS NOT NULL").count())
        return original_findings(candidates_df, *args)

    monkeypatch.setattr(substring_dedup, "_findings", spy_findings)
    spans_df = find_repeated_passages(make_documents(spark, texts)).filter(
        "NOT is_original"
    )
    assert collect_sorted_rows(spans_df, "doc_id", "start_word", "end_word") == expected
    assert sum(candidate_counts) < 5 * len(texts)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    suffix_df = documents(spark, [(8, " ".join(LONG_TEXT.split()[-55:]))])
    docs = odd_docs.unionByName(suffix_df, allowMissingColumns=True)
    spans_df = find_repeated_passages(docs)
    assert collect_sorted_rows(spans_df) == [
        (6, 399_945, 400_000, 6, 1.0, True),
        (8, 0, 55, 6, 1.0, False),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(odd_docs, spans_df)
    ) == collect_sorted_rows(odd_docs)
    assert find_repeated_passages(no_docs).isEmpty()
