"""Tests that sequence packing round-trips the tokenizer's token IDs exactly."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barovane.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from barovane.llm.queries import VOCABULARY_FILE, load_training_encoder
from barovane.llm.tokenizing import Encoder, get_vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PLAN = PackingConfig(tiers=(16, 32, 128), ranks=2, rank_tokens=256)
ROWS = [(n, generate_text(1 + n * n % 90, n, "de")) for n in range(200)]


@pytest.fixture(scope="module")
def encoder():
    return load_training_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@example(["a<|endoftext|>b <|startoftext|> \u2003 c"])
@given(st.lists(st.text() | st.text("aΣİé's1.\x1c\x85   \n"), max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_full_word_cache_does_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr("barovane.llm.tokenizing.CACHED_WORDS", 30)
    encoder = load_training_encoder()
    for text in ["x" * 100, *(text for _, text in ROWS[:12])] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = get_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    ids, _ = Encoder(path, end_id=50256).encode(pa.array([text]))
    assert Tokenizer.from_file(path).decode(ids[:-1].tolist()) == text


@given(st.lists(st.integers(1, 300)))
def test_windows_and_steps_are_full_except_last(lengths):
    windows = fill_windows(lengths, PLAN.tiers)
    sizes = [sum(piece.length for piece in window.pieces) for window in windows]
    assert sum(sizes) == sum(lengths) and sizes[:-1] == [
        window.context for window in windows[:-1]
    ]
    token_counts = Counter()
    for step, rank, window in balance_steps(windows, PLAN):
        token_counts[step, rank] += window.context
    assert all(
        count == PLAN.rank_tokens or step == max(token_counts)[0]
        for (step, _), count in token_counts.items()
    )


def test_fills_gaps_from_shorter_tiers_and_packs_remainder_in_short_windows():
    windows = fill_windows([100, 28, 16, 20, 12], PLAN.tiers)
    actual = [
        (window.context, [piece.length for piece in window.pieces])
        for window in windows
    ]
    assert actual == [(128, [100, 28]), (32, [20, 12]), (16, [16])]


def test_balances_attention_cost_across_ranks():
    costs = Counter()
    for _, rank, window in balance_steps(
        fill_windows([128, 128] + [16] * 16, PLAN.tiers), PLAN
    ):
        costs[rank] += window.cost
    assert costs[0] == costs[1]


def test_packs_every_token_exactly_once(spark, ids_of):
    docs = documents(spark, ROWS)
    pieces_df = pack_documents(docs, load_training_encoder(), PLAN, shard_bytes=20_000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    reconstructed_ids = defaultdict(list)
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(reconstructed_ids[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        reconstructed_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed_ids == {doc_id: ids_of(text) for doc_id, text in ROWS}
    padded_shard_ids = [
        sequence_id >> 32
        for sequence_id, row in sequences.items()
        if len(row.token_ids) != 4 * row.context
    ]
    assert 1 < len(padded_shard_ids) == len(set(padded_shard_ids))
    repacked_df = pack_documents(
        docs.repartition(5), load_training_encoder(), PLAN, shard_bytes=20_000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(pieces_df)


def test_distributes_heavily_duplicated_row_across_shards(spark, ids_of):
    rows = [*ROWS, *[(None, generate_text(40, 1))] * 500]
    pieces_df = pack_documents(
        documents(spark, rows), load_training_encoder(), PLAN, shard_bytes=20_000
    )
    tokens_by_shard = Counter()
    tokens_by_doc = Counter()
    expected = Counter()
    for piece in pieces_df.collect():
        tokens_by_shard[piece.sequence_id >> 32] += piece.length
        tokens_by_doc[piece.doc_id] += piece.length
    for doc_id, text in rows:
        expected[doc_id] += len(ids_of(text))
    assert tokens_by_doc == expected
    assert max(tokens_by_shard.values()) < 2 * tokens_by_shard.total() / len(
        tokens_by_shard
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, ids_of):
    totals_df = (
        pack_documents(odd_docs, load_training_encoder())
        .groupBy("doc_id")
        .sum("length")
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(ids_of(text))
    assert dict(totals_df.collect()) == expected
    assert pack_documents(no_docs, load_training_encoder()).isEmpty()


def test_rejects_non_divisible_tiers():
    with pytest.raises(ValueError):
        PackingConfig(tiers=(48, 64))
