"""Small test corpora. All prose is synthetic, generated from syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barovane import scratch

SYLLABLES = {
    "en": "th ing er an st wh ly ed ou ea sh".split(),
    "de": "sch ung keit ver ei ach pf tz ü ä lich".split(),
    "es": "ción ñ ado ll rr que os ja ue mente í".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score row key size group digit child carried kept keep_id words start shard fingerprint "
    "component leader item matches number label lang_pred cuts _salt _key"
).split()


def words(count: int, seed: int, lang: str = "en") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, lang: str = "en") -> str:
    """Generate random text in sentences of ten words."""
    tokens = words(word_count, seed, lang)
    return " ".join(
        " ".join(tokens[n : n + 10]).capitalize() + "."
        for n in range(0, word_count, 10)
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Materialize rows as a multi-file table."""
    return scratch.materialize(
        scratch.create_literal_df(spark, rows, schema).repartition(3)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents table from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each internal column name, to test for name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


LONG_TEXT = generate_text(400_000, seed=1)
SHORT_TEXT = generate_text(60, seed=2)
# Null, empty and blank texts, a null id, a duplicate row, an id with two texts, a very long text,
# and characters outside the Basic Multilingual Plane.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(70, seed=3)),
    (4, SHORT_TEXT),
    (4, SHORT_TEXT),
    (5, "One text."),
    (5, "Another text."),
    (6, LONG_TEXT),
    (7, "😀 \u0000 12   §"),
]
