"""Secret scanning based on corpus-wide ownership frequency, using only DataFrame functions.

Regex patterns find candidates but cannot distinguish a leaked key from one copied from a tutorial.
Corpus frequency can: example values appear in many repositories with unrelated owners, whereas a
live credential belongs to a single owner. Candidates are therefore hashed, and distinct
repositories and owners are counted per hash.

Texts are read once and never shuffled. Raw secrets are never persisted, only their hashes and
offsets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from barovane.llm.tables import salted_join, sanitize_text, written


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of ``pattern``.

    ``group`` captures the value to classify, and ``span_group`` the span to report. Both groups
    must end where the match ends. Matches with a value shorter than ``least_length`` are dropped.
    """

    name: str
    pattern: str
    group: int = 0
    least_length: int = 1
    span_group: int = 0


# Matches of these rules are always reported, regardless of verdict.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Known vendor token prefixes, passwords in URLs, and long mixed-case alphanumeric strings. These
# rules are less precise, so their matches are not reported when classified as examples.
EXTRA_RULES = (
    SecretRule(
        "vendor",
        r"(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretRule(
        "url", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1, least_length=8, span_group=1
    ),
    SecretRule("random", r"(?<!\w)(?=\w{24})(?=\w*[0-9])(?=\w*[A-Z])(?=\w*[a-z])\w+"),
)
SECRET_RULES = BASE_RULES + EXTRA_RULES

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxxxx|12345678"
)


@dataclass(frozen=True)
class SecretThresholds:
    """Minimum owner and repository counts for an example, and minimum entropy for a live secret."""

    example_owners: int = 3
    example_repositories: int = 5
    live_bits_per_character: float = 2.8

    def verdict(self) -> Column:
        """Classify a candidate as ``example``, ``live`` or ``unclear`` by its counts and content."""
        is_widespread = (col("owners") >= self.example_owners) & (
            col("repositories") >= self.example_repositories
        )
        is_likely_live = (col("owners") == 1) & (
            col("entropy") >= self.live_bits_per_character
        )
        return (
            when(is_widespread | col("is_placeholder"), "example")
            .when(is_likely_live, "live")
            .otherwise("unclear")
        )


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    thresholds: SecretThresholds = SecretThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then :data:`SECRET_RULES` order.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the number
    of ``owners`` and ``repositories`` containing its value, and a ``verdict``. ``owner`` and
    ``repository`` are column names. Repositories are scoped to their owner, and null counts as a
    distinct value.

    Null text has no findings. Duplicate rows are preserved and do not inflate the counts.
    """
    texts = docs.select(
        "doc_id",
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        sanitize_text().alias("text"),
    )
    matches = flatten(
        array(
            [
                _extract_matches(rule_index, rule)
                for rule_index, rule in enumerate(SECRET_RULES)
            ]
        )
    )
    scanned = written(
        texts.withColumns(
            {"row": monotonically_increasing_id(), "matches": matches}
        ).drop("text")
    )
    candidates = written(_with_match_offsets(scanned))
    digest_counts = written(_count_owners_and_repos(candidates))
    classified = salted_join(
        candidates, digest_counts, ["digest"], ["row"], sizes=digest_counts
    )
    classified = classified.withColumn("verdict", thresholds.verdict())
    reported = classified.filter(
        (col("number") < len(BASE_RULES)) | (col("verdict") != "example")
    )
    rule_name = lit([rule.name for rule in SECRET_RULES])[col("number")].alias("kind")
    finding = struct(
        rule_name, "start", "end", "owners", "repositories", "verdict"
    ).alias("finding")
    sorted_findings = array_sort(collect_list(struct("start", "number", finding)))[
        "finding"
    ]
    findings_by_row = reported.groupBy("row").agg(sorted_findings.alias("findings"))
    return (
        scanned.select("row", "doc_id")
        .join(findings_by_row, "row", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )


def _extract_matches(rule_index: int, rule: SecretRule) -> Column:
    """Extract all matches of a rule. ``advance`` is the distance between consecutive match ends."""
    values = regexp_extract_all("text", lit(rule.pattern), rule.group)
    spans = regexp_extract_all("text", lit(rule.pattern), rule.span_group)
    segments = regexp_extract_all("text", lit(rf"\G(?s:.*?){rule.pattern}"), 0)

    def build_extent(span: Column, segment: Column) -> Column:
        return struct(length(span).alias("width"), length(segment).alias("advance"))

    def build_match(value: Column, extent: Column) -> Column:
        return struct(
            lit(rule_index).alias("number"),
            extent["advance"].alias("advance"),
            extent["width"].alias("width"),
            length(value).alias("length"),
            unhex(sha2(value, 256)).alias("digest"),
            _entropy(value).alias("entropy"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    extents = zip_with(spans, segments, build_extent)
    matches = when(
        col("text").rlike(rule.pattern), zip_with(values, extents, build_match)
    )
    return matches.otherwise(array())


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _with_match_offsets(scanned: DataFrame) -> DataFrame:
    """Explode matches, add ``start`` and ``end`` offsets, and drop those below the minimum length."""
    matches = scanned.select(
        "row", "owner", "repository", posexplode("matches").alias("place", "match")
    )
    cumulative_window = (
        Window.partitionBy("row", "number")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    min_length = lit([rule.least_length for rule in SECRET_RULES])[col("number")]
    return (
        matches.select("row", "owner", "repository", "place", "match.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", col("end") - col("width"))
        .filter(col("length") >= min_length)
        .drop("place", "advance", "width", "length")
    )


def _count_owners_and_repos(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per hash, in stages that all allow map-side aggregation."""
    per_repository = candidates.groupBy("digest", "owner", "repository").agg(
        count("*").alias("size")
    )
    per_owner = per_repository.groupBy("digest", "owner").agg(
        count("*").alias("repositories"), F.sum("size").alias("size")
    )
    return per_owner.groupBy("digest").agg(
        count("*").alias("owners"),
        F.sum("repositories").alias("repositories"),
        F.sum("size").alias("size"),
    )
