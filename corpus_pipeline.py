"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that
also contains ``labels`` and ``benchmark``. Every stage but the last only filters rows, preserving
all input columns and values regardless of column names. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from barovane import scratch
from barovane.llm import queries
from barovane.llm.decontamination import drop_contaminated
from barovane.llm.exact_dedup import drop_exact_duplicates
from barovane.llm.packing import pack_documents
from barovane.llm.quality import fit_quality_model, filter_by_quality
from barovane.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    model = fit_quality_model(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training sequence segments. Null text yields only the end token."""
    return queries.with_checksums(pack_documents(docs, queries.load_training_encoder()))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = scratch.create_scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        with scratch.cleanup(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
