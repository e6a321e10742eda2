"""Tests for SimHash components against bit-by-bit fingerprints and an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from barovane.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    simhash_components,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, table, words


def compute_reference_fingerprint(text: str) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    tokens = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(adjacency | adjacency.T, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return labels.tolist()


def build_hamming_adjacency(values: list[int], radius: int) -> np.ndarray:
    return np.array([[(a ^ b).bit_count() <= radius for a in values] for b in values])


@given(st.text("aAbÉé \t\x0b\x1c "))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == compute_reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 140_000) == compute_reference_fingerprint("a a a")


@pytest.mark.parametrize("radius, tile_size", [(2, 4), (3, 16)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))}
    while len(values) < 700:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = table(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    adjacency = np.eye(len(signed_values), dtype=bool)
    for a, b in build_fingerprint_edges(
        fingerprints_df, len(signed_values), radius, tile_size
    ).collect():
        adjacency[signed_values.index(a), signed_values.index(b)] = True
    assert label_connected_components(adjacency) == label_connected_components(
        build_hamming_adjacency(list(values), radius)
    )


def test_groups_successive_edits_transitively(spark):
    tokens, texts = words(1500, 0), []
    for i in range(40):
        tokens[i * 30] = f"edit{i}"
        texts += [" ".join(tokens), " ".join(words(20, i))]
    expected = label_connected_components(
        build_hamming_adjacency([fingerprint(text.encode()) for text in texts], 2)
    )
    docs = documents(spark, enumerate(texts))
    assert collect_sorted_rows(
        simhash_components(docs), "doc_id", "component_id"
    ) == list(enumerate(expected))
    assert 40 < len(set(expected)) < 60
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (n,) for n in sorted(set(expected))
    ]


def test_drop_near_duplicates_shuffles_text_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(documents(spark, [(1, "one text"), (2, "one text")])).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    ), exchange_inputs


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    components = collect_sorted_rows(
        simhash_components(odd_docs), "doc_id", "component_id"
    )
    assert components == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        *((n, n) for n in (4, 4, 5, 5, 6, 7)),
    ]
    expected_df = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted_rows(drop_near_duplicates(odd_docs)) == collect_sorted_rows(
        expected_df
    )
    assert simhash_components(no_docs).isEmpty()
