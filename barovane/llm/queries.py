"""Predefined corpus queries. Each takes ``(spark, folder)`` and runs over full tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.

The 25% of documents marked ``held_out`` are excluded from classifier training, so accuracy can be
evaluated on the query output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from barovane.llm.decontamination import find_contamination
from barovane.llm.exact_dedup import group_exact_duplicates
from barovane.llm.html_extraction import extract_main_text, fit_block_labeller
from barovane.llm.language import fit_language_model, identify_languages
from barovane.llm.packing import pack_documents
from barovane.llm.quality import fit_quality_model, score_quality
from barovane.llm.secret_scan import BASE_RULES, scan_secrets
from barovane.llm.simhash import simhash_components
from barovane.llm.substring_dedup import find_repeated_passages
from barovane.llm.tokenizing import Encoder, get_vocabulary_path
from barovane.llm.toxicity import fit_toxicity_model, score_toxicity

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Flag documents in the holdout set, a deterministic 25% split on the CRC-32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from ``labels`` as ``label``, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def load_training_encoder() -> Encoder:
    """Load the encoder used for sequence packing."""
    return Encoder(
        get_vocabulary_path(VOCABULARY_FILE), END_OF_DOCUMENT_ID, by_word=True
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ``token_ids`` with their CRC-32 checksum, ``ids_crc32``."""
    leading_cols = ["doc_id", "start", "length"]
    other_cols = pieces.drop(*leading_cols, "token_ids").columns
    return pieces.select(
        *leading_cols, crc32("token_ids").alias("ids_crc32"), *other_cols
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, folder, "quality"))
    )
    return scored.select(
        "doc_id", held_out(), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID retained after deduplication."""
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", digest)
    groups = group_exact_duplicates(docs, carry=["text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact or near-duplicate spans of at least 50 words shared between documents."""
    return find_repeated_passages(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4096 tokens and return each piece's position."""
    return with_checksums(
        pack_documents(read_table(spark, folder, "documents"), load_training_encoder())
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component."""
    docs = read_table(spark, folder, "documents")
    components = simhash_components(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS)
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic clauses."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
    )
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        "toxic_clauses",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and its similarity."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for secrets, using ``source`` as the owner and ``doc_id`` as the repository."""
    scanned = scan_secrets(
        read_table(spark, folder, "documents"), owner="source", repository="doc_id"
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_rule_names = [rule.name for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", name)).cast("long").alias(f"n_{name}")
            for name in base_rule_names
        ),
        sha2(format_spans(filter_findings("kind", *base_rule_names)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
