"""Tests for benchmark decontamination, using reference fingerprints and injected copies."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from barovane.llm import decontamination
from barovane.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    documents,
    table,
    add_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def item(length: int) -> list[str]:
    return [f"item{length}word{n}" for n in range(length)]


def test_window_fingerprint_is_bitwise_majority_of_bigram_hashes(spark):
    texts = spark.range(1).select("id", lit(words(110, 0)).alias("words"))
    (hashes,) = texts.selectExpr(
        "transform(sequence(0, 108), n -> xxhash64(words[n], words[n + 1]))"
    ).first()
    windows = decontamination.compute_window_fingerprints(
        texts, ["id"], 4, [1, 3, 24]
    ).collect()
    assert len(windows) == 27 + 25 + 4
    for _, start, size, fingerprint in windows:
        window_hashes = hashes[start : start + 4 * size]
        expected_bits = [
            2 * sum(value >> bit & 1 for value in window_hashes) > len(window_hashes)
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == expected_bits


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_lsh_join_matches_only_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 9)) for n in range(600)
    ]
    rows = [
        (n, 2, (0x1234_5678_9ABC_DEF0 ^ mask) - 2**63)
        for n, mask in enumerate(flip_masks)
    ]
    windows = table(spark, rows, "id int, size int, fingerprint bigint")
    index = decontamination.explode_lsh_blocks(
        windows.filter("id = 0").drop("id"), radius
    )
    matches = (
        decontamination.join_within_radius(windows, index, radius)
        .select("id")
        .distinct()
    )
    assert collect_sorted_rows(matches) == [(n,) for n in range(600) if n % 9 <= radius]


@pytest.mark.parametrize(
    "lengths, index_bytes", [((5, 7, 11), 2**20), ((8, 12, 15, 51, 52, 300), 60_000)]
)
def test_detects_copies_at_any_length_and_offset(spark, lengths, index_bytes):
    benchmark = table(
        spark, [(n, " ".join(item(n))) for n in lengths], BENCHMARK_SCHEMA
    )
    cases = [
        (length, prefix_len, suffix_len)
        for length in lengths
        for prefix_len in range(5)
        for suffix_len in (0, 9)
    ]
    rows = [
        (
            doc_id,
            ", ".join(
                words(prefix_len, 1) + item(length) + words(suffix_len, 2)
            ).upper(),
        )
        for doc_id, (length, prefix_len, suffix_len) in enumerate(cases)
    ]
    matches = find_contamination(
        documents(spark, rows), benchmark, MatchConfig(index_bytes=index_bytes)
    )
    assert collect_sorted_rows(matches) == [
        (doc_id, case[0], 1.0) for doc_id, case in enumerate(cases)
    ]


def test_detects_copies_with_one_edit_but_not_partial_copies(spark):
    item_words = item(40)
    substituted = [
        [*item_words[:n], "changed", *item_words[n + 1 :]] for n in range(40)
    ]
    inserted = [[*item_words[:n], "inserted", *item_words[n:]] for n in range(40)]
    texts = [
        *substituted,
        *inserted,
        item_words[:25],
        item_words[:20] + words(99, 0) + item_words[20:],
    ]
    docs = documents(
        spark, [(n, " ".join(words(n % 7, n) + text)) for n, text in enumerate(texts)]
    )
    matches = find_contamination(
        docs, table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    )
    similarities = dict(collect_sorted_rows(matches, "doc_id", "similarity"))
    assert list(similarities) == list(range(80))
    assert (similarities[20], similarities[60]) == pytest.approx((31 / 36, 32 / 36))


def test_copy_with_inner_substitution_requires_29_words_to_match(spark):
    # The benchmark items and their edits are synthetic.
    lengths = (15, 28, 29)
    rows = [(n, " ".join([*item(n)[:7], "changed", *item(n)[8:]])) for n in lengths]
    benchmark = table(
        spark, [(n, " ".join(item(n))) for n in lengths], BENCHMARK_SCHEMA
    )
    assert collect_sorted_rows(
        find_contamination(documents(spark, rows), benchmark)
    ) == [(29, 29, 0.8)]


def test_detects_copies_with_scattered_edits_within_similarity_threshold(spark):
    # The benchmark items and their edits are synthetic.
    cases = [
        (length, range(n, length, 28))
        for length in (220, 400, 900)
        for n in range(10, 22)
    ]
    cases += [(12, [0])] * 4 + [(12, [11])] * 4
    rows = []
    for doc_id, (length, edit_positions) in enumerate(cases):
        edited_words = [
            f"edit{doc_id}" if n in edit_positions else word
            for n, word in enumerate(item(length))
        ]
        rows.append(
            (doc_id, " ".join(words(doc_id % 4, 1) + edited_words + words(9, 2)))
        )
    benchmark = table(
        spark, [(n, " ".join(item(n))) for n in (12, 220, 400, 900)], BENCHMARK_SCHEMA
    )
    matches = collect_sorted_rows(
        find_contamination(documents(spark, rows), benchmark), "doc_id", "item_id"
    )
    assert matches == [(doc_id, case[0]) for doc_id, case in enumerate(cases)]


def test_downweights_template_shared_by_all_items(spark):
    items = [
        item(40) + [f"own{n}word{position}" for position in range(6)] for n in range(20)
    ]
    benchmark = table(
        spark, [(n, " ".join(text)) for n, text in enumerate(items)], BENCHMARK_SCHEMA
    )
    docs = documents(spark, [(1, " ".join(item(40))), (2, " ".join(items[3][:-1]))])
    template_weight = 36 * math.log(2)
    rare_idf = math.log(21)
    expected = pytest.approx(
        (template_weight + 5 * rare_idf) / (template_weight + 6 * rare_idf)
    )
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (2, 3, expected)
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "One text."),
        (4, SHORT_TEXT),
        (5, SHORT_TEXT),
        (None, EDGE_CASE_ROWS[3][1]),
    ]
    items.append((6, " ".join(LONG_TEXT.split()[-20:])))
    benchmark = add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    matches = collect_sorted_rows(find_contamination(odd_docs, benchmark))
    assert matches == [(None, None, 1.0), (4, 4, 1.0), (6, 6, 1.0)]
    clean_docs = odd_docs.filter("doc_id NOT IN (4, 6)")
    assert collect_sorted_rows(
        drop_contaminated(odd_docs, benchmark)
    ) == collect_sorted_rows(clean_docs)


def test_empty_benchmark_returns_no_matches(spark):
    docs = documents(spark, [(1, SHORT_TEXT)])
    assert find_contamination(docs, table(spark, [], BENCHMARK_SCHEMA)).isEmpty()
