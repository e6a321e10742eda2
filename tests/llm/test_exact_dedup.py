"""Tests for exact deduplication, using a group-by on the full text as the reference."""

from collections import defaultdict

from barovane.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents


def test_distinguishes_texts_that_differ_at_any_byte(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Vary texts around the first three radix digit boundaries, including inside a two-byte character.
    texts = [
        "x" * n + suffix
        for n in (0, 63, 64, 1087, 1088, 17_472)
        for suffix in ("", "é", "è", "a", "A")
    ]
    rows = list(enumerate([*texts, *texts[::2], "a ", *["much copied" * 20] * 300]))
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    expected = [
        (n, ids_by_text[text][-1], len(ids_by_text[text]), n == ids_by_text[text][-1])
        for n, text in rows
    ]
    assert (
        collect_sorted_rows(group_exact_duplicates(documents(spark, rows))) == expected
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert collect_sorted_rows(group_exact_duplicates(odd_docs)) == [
        (None, None, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    assert group_exact_duplicates(no_docs).isEmpty()


def test_deduplication_preserves_schema_and_values(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        odd_docs.filter("text IS NOT NULL").distinct()
    )
