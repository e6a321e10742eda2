"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import re

from pyspark.sql.functions import concat, inline, lit

from barovane.llm.secret_scan import scan_secrets
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, table

OWNED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, account string, project string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "secret=",
        "ſecret",
        ": '",
        "=",
        " ",
        "\n",
        "😀",
        "AKIA",
        "QW3RT7Z",
        "c0ffee42",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), "doc_id", "doc_id")
    for doc_id, findings in scanned_df.collect():
        assert [
            finding[:3] for finding in findings if finding.kind in REFERENCE_RULES
        ] == find_reference_spans(texts[doc_id])
    assert {span[0] for text in texts for span in find_reference_spans(text)} == set(
        REFERENCE_RULES
    )


def test_assignment_spans_full_match_and_is_evaluated_by_value(spark):
    rows = [
        (0, '😀 Token = "0fe1dc2ba3987654" passwd=too_short', "a", "x"),
        (1, "secret:0fe1dc2ba3987654 db://me:m4de-up-w0rd@host", "b", "x"),
    ]
    scanned_df = scan_secrets(
        table(spark, rows, OWNED_DOCUMENTS_SCHEMA),
        owner="account",
        repository="project",
    )
    findings_df = scanned_df.select("doc_id", inline("findings"))
    assert collect_sorted_rows(
        findings_df, "doc_id", "kind", "start", "end", "owners"
    ) == [
        (0, "assign", 2, 27, 2),
        (0, "hex", 11, 27, 2),
        (1, "assign", 0, 23, 2),
        (1, "hex", 7, 23, 2),
        (1, "url", 32, 44, 1),
    ]


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    example_key = "AKIA" + "QW3RT7ZUP9LMNB2V"
    private_key = "AKIA" + "ZX8CV6BN4MK1JH5G"
    shared_secret = "0fe1dc2ba3987654"
    example_token = "glpat-" + "m4de-up-f0r-th3-tests"
    private_token = "glpat-" + "als0-inv3nted-h3re-x"
    rows = [
        (n, f"{example_key} {example_token}", f"owner{n % 4}", f"project{n % 8}")
        for n in range(200)
    ]
    rows += [
        (n, f"{private_key} {private_token}", "owner0", f"project{n}")
        for n in range(200, 206)
    ]
    rows += [
        (206, shared_secret, "owner0", "a"),
        (207, shared_secret, None, None),
        (208, "token=your_token_here", "x", "y"),
    ]
    scanned_df = scan_secrets(
        table(spark, rows, OWNED_DOCUMENTS_SCHEMA),
        owner="account",
        repository="project",
    )
    findings_df = scanned_df.filter("doc_id IN (0, 200, 207, 208)").select(
        "doc_id", inline("findings")
    )
    assert collect_sorted_rows(findings_df.drop("start", "end")) == [
        (0, "access", 4, 8, "example"),
        (200, "access", 1, 6, "live"),
        (200, "vendor", 1, 6, "live"),
        (207, "hex", 2, 2, "unclear"),
        (208, "assign", 1, 1, "example"),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    trailing_secret_df = odd_docs.withColumn(
        "text", concat("text", lit(" " + "0a" * 8))
    )
    actual_df = scan_secrets(trailing_secret_df, "key", "doc_id").select(
        "doc_id", "findings.end"
    )
    expected_df = trailing_secret_df.selectExpr(
        "doc_id", "array_compact(array(length(text)))"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert scan_secrets(no_docs, "doc_id", "doc_id").isEmpty()
