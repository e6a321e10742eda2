"""Substring deduplication: find passages repeated across documents using compact windows.

A *passage* is a fixed number of consecutive words, and its tokens are its word shingles.

1. For each of several hash functions, a Cartesian tree groups a document's passages into compact
   windows that share a min-hash, their *signature*.
2. Each window is linked to the first occurrence of its signature in the corpus, so a passage in a
   million documents produces a million links rather than all pairs.
3. An interval join finds the passages whose links agree on one source under enough hash functions.
4. Those candidates are verified by the exact Jaccard similarity of their shingles.

A first occurrence may contain only part of a passage that two later documents share in full.
Passages whose signatures all recur but which match no source verbatim are called *ambiguous*, and
are compared with each other exactly. This guarantees that no verbatim duplicate is missed.

A first occurrence can likewise mask a near-duplicate by receiving its votes and then failing
verification. Passages with enough recurring signatures that still have no source are therefore
matched against each other by prefix filtering on their rarest shingles, until each has a source or
runs out of candidates. A passage that extends past a common passage is compared only with documents
that contain its rare boundary, not with every copy of the common part.

Texts are read once, into a table of four bytes per word. No task holds more than a slice of
documents or the links of individual documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    when,
)

from barovane.llm import arrays
from barovane.llm.arrays import Words
from barovane.llm.compact_windows import (
    interval_join,
    sliding_jaccard,
    cartesian_tree_windows,
)
from barovane.llm.prefix_filter import SpanBoundaries, Passages
from barovane.llm.tables import (
    salted_join,
    sanitize_text,
    written,
    materialize_with_metrics,
)
from barovane.llm.workers import (
    SLICE_BYTES,
    limit_batch_bytes,
    map_batches,
    map_slices,
    map_texts,
    ship_library,
)

_WORD_TYPE = np.dtype("<u4")
_WORD = re.compile(r"\S+\s*", re.ASCII)
_WINDOWS = "signature long, doc_id long, centre int, first int, stop int"
_OCCURRENCES = "signature long, doc_id long, centre int, size long"
_CANDIDATES = (
    "doc_id long, first int, stop int, source_id long, shift int, recurs boolean"
)
_SPAN = ("doc_id", "start", "end", "source_id", "similarity")
_FINDINGS = (
    "doc_id long, start int, end int, source_id long, similarity double, passage long, "
    "words binary, members binary"
)
_PLACES = "shingle long, doc_id long, start int, place int"
_PREFIXES = "key long, doc_id long, place int, first int, stop int, size long, turn long, seeks int"
_PAIRINGS = 4
# A passage is first compared with about this many documents per shingle. The number grows by the
# same factor on each pass.
_HOLDER_GROWTH = 32
# Verification needs many times the memory of its words and candidates, so keep its batches small.
_VERIFIED_BYTES = 2**19


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage match criteria. A candidate needs ``votes`` of the ``hashes`` functions to agree."""

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.passage_words
            and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and votes must be from 1 to hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per maximal span of words made up of passages shared with another document.

    ``start_word`` and the exclusive ``end_word`` are word offsets. Words are split on ASCII
    whitespace and compared in lowercase. A span that duplicates earlier documents has the smallest
    such id as ``source_id``, and the ``similarity`` of its best-matching passage. The original span
    is returned too, with ``is_original`` set and its own id as the source.

    Null texts, texts shorter than a passage and repeats within one document produce no rows. Rows
    with a null id cannot be referenced and are skipped. Rows that share an id are treated as one
    document, using the text with the most words.
    """
    with limit_batch_bytes(docs.sparkSession, SLICE_BYTES):
        words = written(_build_word_table(docs, search))
        candidates = _find_candidates(words, search)
    with limit_batch_bytes(docs.sparkSession, _VERIFIED_BYTES):
        return _merge_overlapping_spans(_verify_candidates(candidates, words, search))


def remove_repeated_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove non-original ``spans`` from ``text``, keeping all rows. Null text stays null."""
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                _remove_spans(text, ranges) if text and ranges else text
                for text, ranges in pairs
            ],
            pa.string(),
        )

    duplicates = spans.filter("NOT is_original").groupBy("doc_id")
    doc_spans = duplicates.agg(
        collect_list(array("start_word", "end_word")).alias("cuts")
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        doc_spans, "doc_id", "left"
    )
    cleaned_row = col("row").withField("text", remove_spans_udf("row.text", "cuts"))
    return joined.withColumn("row", cleaned_row).select("row.*")


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    offsets = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    bounds = [
        offsets[min(index, len(offsets) - 1)]
        for span in sorted(spans)
        for index in span
    ]
    return "".join(
        text[start:stop]
        for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    )


def _build_word_table(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return one row per document at least one passage long, with its word hashes in ``words``."""
    word_hashes = map_texts(docs.sparkSession, _hash_words, "binary", sanitize_text())
    hashed_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), word_hashes.alias("words")
    )
    long_enough = hashed_docs.filter(
        F.length("words") >= search.passage_words * _WORD_TYPE.itemsize
    )
    return long_enough.groupBy("doc_id").agg(
        F.max(struct(F.length("words"), "words"))["words"].alias("words")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary)).astype(_WORD_TYPE)[
        words.ids
    ]
    return pa.array(
        [row.tobytes() for row in np.split(hashes, words.offsets[1:-1])], pa.binary()
    )


def _hash_shingles(words: bytes, search: PassageSearchConfig) -> np.ndarray:
    return arrays.ngram_hashes(np.frombuffer(words, _WORD_TYPE), search.shingle_words)


def _hash_passages(
    shingles: np.ndarray, starts: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Hash the passage at each start by combining shingles that cover all of its words."""
    hashes = shingles[starts + search.width - 1]
    for offset in range(0, search.width, search.shingle_words):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + shingles[starts + offset]
    return hashes.view(np.int64)


def _compute_windows(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> dict[str, np.ndarray]:
    """Compute every hash function's compact windows, each covering passages ``[first, stop)``."""
    offsets = arrays.sizes_to_offsets(
        pc.binary_length(batch["words"]).to_numpy() // _WORD_TYPE.itemsize
    )
    shingles = _hash_shingles(b"".join(batch["words"].to_pylist()), search)
    ends = offsets[1:] - search.shingle_words + 1
    windows = []
    for seed in arrays.mix64(np.arange(1, search.hashes + 1, dtype=np.uint64)):
        hashes = arrays.mix64(shingles ^ seed).view(np.int64)
        left, centre, right = cartesian_tree_windows(
            hashes, offsets[:-1], ends, search.width
        )
        first, last = (
            np.maximum(left, centre - search.width + 1),
            np.minimum(centre, right - search.width),
        )
        doc_index = offsets.searchsorted(centre, "right") - 1
        # Periodic text produces runs of identical windows. Only the first is searched for, and
        # verification propagates its result to the rest.
        dedup_key = np.stack(
            [
                doc_index,
                last - first,
                *(_hash_passages(shingles, bound, search) for bound in (first, last)),
            ]
        )
        is_new = np.diff(dedup_key, prepend=-1).any(axis=0)
        positions = np.stack([centre, first, last + 1]) - offsets[doc_index]
        windows.append(
            np.vstack(
                [hashes[centre], batch["doc_id"].to_numpy()[doc_index], positions]
            )[:, is_new]
        )
    return dict(
        zip(("signature", "doc_id", "centre", "first", "stop"), np.hstack(windows))
    )


def _signature_occurrences(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> dict[str, np.ndarray]:
    """Return the first centre and the window count for each signature in each document."""
    windows = pa.table(_compute_windows(batch, search)).group_by(
        ["signature", "doc_id"], use_threads=False
    )
    stats = windows.aggregate([("centre", "min"), ("centre", "count")])
    stats = stats.rename_columns({"centre_min": "centre", "centre_count": "size"})
    return {name: stats[name].to_numpy() for name in stats.column_names}


def _link_shared_windows(words: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Join each window whose signature is in multiple documents to its first occurrence.

    Windows are computed twice rather than materialized, as they are larger than the word table.
    """
    occurrences = map_slices(
        words, "words", partial(_signature_occurrences, search=search), _OCCURRENCES
    )
    first_occurrences = occurrences.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"),
        min_by("centre", "doc_id").alias("source_centre"),
        F.sum("size").alias("size"),
        count("*").alias("documents"),
    )
    shared = written(first_occurrences.filter("documents > 1").drop("documents"))
    windows = map_slices(
        words, "words", partial(_compute_windows, search=search), _WINDOWS
    )
    linked = salted_join(
        windows, shared.drop("size"), ["signature"], ["doc_id"], sizes=shared
    )
    return linked.withColumn("shift", col("source_centre") - col("centre"))


def _find_candidates(words: DataFrame, search: PassageSearchConfig) -> DataFrame:
    links = _link_shared_windows(words, search)
    by_document = links.groupBy("doc_id").agg(
        collect_list(struct("first", "stop", "source_id", "shift")).alias("links")
    )
    return written(
        map_batches(by_document, partial(_join_intervals, search=search), _CANDIDATES)
    )


def _join_intervals(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[dict]:
    """Yield candidates with a source, then ambiguous and recurring passages with a null source."""
    doc_id = (
        batch["doc_id"].to_numpy().repeat(batch["links"].value_lengths().to_numpy())
    )
    first, stop, source_id, shift = (
        field.to_numpy() for field in batch["links"].flatten().flatten()
    )

    votes = (source_id != doc_id).astype(int)
    link_index, starts, stops = interval_join(
        [doc_id, source_id, shift], first, stop, votes, search.votes
    )
    starts = np.maximum(starts, -shift[link_index])
    yield {
        "doc_id": doc_id[link_index],
        "first": starts,
        "stop": stops,
        "source_id": source_id[link_index],
        "shift": shift[link_index],
        "recurs": pa.nulls(len(link_index)),
    }

    # A passage is ambiguous if all its signatures recur, unless enough of them first occur at this
    # position for every copy to find it. The weights reach the threshold only when it is ambiguous.
    weights = search.hashes + ((source_id != doc_id) | (shift != 0))
    threshold = search.hashes**2 + search.hashes - search.votes + 1
    ambiguous = interval_join([doc_id], first, stop, weights, threshold)
    recurring = interval_join([doc_id], first, stop, np.ones_like(votes), search.votes)
    for recurs, (link_index, starts, stops) in [(False, ambiguous), (True, recurring)]:
        yield {
            "doc_id": doc_id[link_index],
            "first": starts,
            "stop": stops,
            "source_id": pa.nulls(len(link_index)),
            "shift": pa.nulls(len(link_index)),
            "recurs": np.full(len(link_index), recurs),
        }


def _verify_candidates(
    candidates: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return all duplicate and original spans, read from materialized tables. They may overlap."""
    findings = _findings(candidates, words, search)
    ambiguous = findings.filter("passage IS NOT NULL").select(*_SPAN, "passage")
    exact_matches = written(_find_exact_matches(ambiguous))
    spans = (
        findings.filter("source_id IS NOT NULL")
        .select(*_SPAN)
        .unionByName(exact_matches)
    )
    segments = findings.filter("words IS NOT NULL").select(
        "doc_id", "start", "words", "members"
    )
    missed = _find_missed_duplicates(
        _build_prefix_table(segments, spans, search), words, search
    )
    return reduce(DataFrame.unionByName, missed, spans)


def _findings(
    candidates: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    joined = _with_source_words(candidates, words, search).join(words, "doc_id")
    return written(
        map_slices(
            joined, "words", partial(_verify_documents, search=search), _FINDINGS
        )
    )


def _with_source_words(
    candidates: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Collect ``candidates`` per document, each with the source words that it points to."""
    with_source = candidates.filter("source_id IS NOT NULL AND first < stop")
    joined = salted_join(
        with_source, words.toDF("source_id", "words"), ["source_id"], ["doc_id"]
    )
    start = (col("first") + col("shift")) * _WORD_TYPE.itemsize
    length = (
        col("stop") - col("first") + search.passage_words - 1
    ) * _WORD_TYPE.itemsize
    sliced = joined.withColumn("words", substring("words", start + 1, length))
    combined = sliced.unionByName(
        candidates.filter("source_id IS NULL"), allowMissingColumns=True
    )
    candidate = struct("source_id", "first", "stop", "shift", "recurs", "words")
    return combined.groupBy("doc_id").agg(
        sort_array(collect_list(candidate)).alias("candidates")
    )


def _verify_documents(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> dict[str, list]:
    findings = [
        finding
        for row in batch.to_pylist()
        for finding in _verify(**row, search=search)
    ]
    names = (*_SPAN, "passage", "words", "members")
    return {
        name: [finding[index] for finding in findings]
        for index, name in enumerate(names)
    }


def _verify(
    doc_id: int, candidates: list[dict], words: bytes, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield one document's verified spans, their originals, and its remaining ambiguous passages.

    These are followed by the segments of recurring passages that are not verbatim copies, with
    their words. Segments do not overlap. ``members`` is a mask with one byte per word, set where
    such a passage starts.
    """
    shingles = _hash_shingles(words, search)
    num_passages = len(shingles) - search.width + 1
    is_ambiguous = np.zeros(num_passages, bool)
    is_copied = np.zeros(num_passages, bool)
    source_ids = np.zeros(num_passages, np.int64)
    is_recurring = np.zeros(num_passages, bool)
    match_cache = {}
    for source_id, first, stop, shift, recurs, source_words in (
        candidate.values() for candidate in reversed(candidates)
    ):
        if source_id is None:
            (is_recurring if recurs else is_ambiguous)[first:stop] = True
            continue
        # Sources that duplicate each other have the same words, so compare those only once.
        if (first, source_words) not in match_cache:
            source_shingles = _hash_shingles(source_words, search)[
                : len(shingles) - first
            ]
            doc_shingles = shingles[first : first + len(source_shingles)]
            similar_spans = list(
                _find_similar_spans(doc_shingles, source_shingles, search)
            )
            equal_runs = (
                arrays.find_true_runs(doc_shingles == source_shingles) + first
            ).tolist()
            match_cache[first, source_words] = similar_spans, equal_runs
        similar_spans, equal_runs = match_cache[first, source_words]
        for start, end, similarity in similar_spans:
            for span_doc_id, offset in [(doc_id, first), (source_id, first + shift)]:
                yield span_doc_id, offset + start, offset + end, source_id, similarity, None, None, None
        for start, end in equal_runs:
            verbatim = slice(start, max(start, end - search.width + 1))
            is_copied[verbatim], source_ids[verbatim] = True, source_id

    passage_hashes = _hash_passages(shingles, np.arange(num_passages), search)
    first_index = arrays.first_occurrence_indices(passage_hashes)
    for start, stop in arrays.find_true_runs(is_copied[first_index] & ~is_copied):
        end = stop - 1 + search.passage_words
        yield doc_id, start, end, source_ids[first_index[start]], 1.0, None, None, None
    for start in np.flatnonzero(
        is_ambiguous[first_index] & ~is_copied[first_index]
    ).tolist():
        end = start + search.passage_words
        yield doc_id, start, end, None, 1.0, passage_hashes.item(start), None, None
    is_member = np.zeros(num_passages - 1 + search.passage_words, bool)
    is_member[:num_passages] = is_recurring[first_index] & ~is_copied[first_index]
    for start, end in _covered_word_ranges(is_member, search):
        segment = words[start * _WORD_TYPE.itemsize : end * _WORD_TYPE.itemsize]
        yield doc_id, start, end, None, None, None, segment, is_member[
            start:end
        ].tobytes()


def _covered_word_ranges(
    is_member: np.ndarray, search: PassageSearchConfig
) -> list[list[int]]:
    """Return the word ranges covered by the flagged passages, merging any that overlap."""
    ranges = []
    for start, stop in arrays.find_true_runs(is_member).tolist():
        if not ranges or ranges[-1][1] <= start:
            ranges.append([start, start])
        ranges[-1][1] = stop - 1 + search.passage_words
    return ranges


def _find_similar_spans(
    doc_shingles: np.ndarray, source_shingles: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield word spans of similar aligned passages, trimmed to their outermost shared shingles."""
    if len(doc_shingles) < search.width:
        return
    if np.array_equal(doc_shingles, source_shingles):
        yield 0, len(doc_shingles) + search.shingle_words - 1, 1.0
        return
    similarities = sliding_jaccard(doc_shingles, source_shingles, search.width)
    for start, stop in arrays.find_true_runs(similarities >= search.similarity):
        span = slice(start, stop + search.width - 1)
        shared = [start, span.stop - 1]
        if any(doc_shingles[end] != source_shingles[end] for end in shared):
            shared = start + np.flatnonzero(
                np.isin(doc_shingles[span], source_shingles[span], kind="sort")
            )
        if shared[-1] - shared[0] + 1 >= search.width:
            yield shared[0], shared[-1] + search.shingle_words, similarities[
                start:stop
            ].max()


def _find_exact_matches(ambiguous: DataFrame) -> DataFrame:
    """Return ambiguous passages found in multiple documents, with the smallest id as the source."""
    passage_stats = ambiguous.groupBy("passage").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("size"),
    )
    shared = written(passage_stats.filter("source_id < last_id"))
    matches = salted_join(
        ambiguous.drop("source_id"), shared, ["passage"], ["doc_id"], sizes=shared
    )
    return matches.drop("passage", "last_id", "size")


def _build_prefix_table(
    segments: DataFrame, spans: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Build the prefix filter table from the rarest shingles of each passage.

    ``seeks`` is 1 on the probe side (passages that need a source) and 0 on the index side
    (potential sources).
    """
    positions = map_slices(
        segments, "words", partial(_shingle_positions, search=search), _PLACES
    )
    shingle_counts = positions.groupBy("shingle").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("size"),
    )
    shared = written(shingle_counts.filter("first_id < last_id"))
    matches = salted_join(positions, shared, ["shingle"], ["doc_id"], sizes=shared)
    stats_col = expr(
        "struct(place, size, first_id < doc_id AS earlier, last_id > doc_id AS later)"
    )
    # Materialize here to release the shuffle files of all shingles before shuffling the segments.
    stats = written(
        matches.groupBy("doc_id", "start").agg(collect_list(stats_col).alias("shared"))
    )
    end = f"start + length(words) div {_WORD_TYPE.itemsize}"
    overlapping = expr(
        f"filter(settled, span -> span.start < {end} AND start < span.end)"
    )
    annotated = segments.join(_resolved_ranges(spans), "doc_id", "left").withColumn(
        "settled", overlapping
    )
    joined = annotated.join(stats, ["doc_id", "start"])
    return written(
        map_slices(
            joined, "words", partial(_compute_prefixes, search=search), _PREFIXES
        )
    )


def _resolved_ranges(spans: DataFrame) -> DataFrame:
    """Collect each document's ranges that already have a source into the ``settled`` column."""
    duplicates = spans.filter("doc_id != source_id").groupBy("doc_id")
    return duplicates.agg(collect_set(struct("start", "end")).alias("settled"))


def _shingle_positions(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> dict[str, np.ndarray]:
    """Return every shingle in a batch of segments, with its position within its segment."""
    lengths = pc.binary_length(batch["words"]).to_numpy() // _WORD_TYPE.itemsize
    offsets = arrays.sizes_to_offsets(lengths)[:-1]
    counts = lengths - search.shingle_words + 1
    positions = arrays.ranges(offsets, counts)
    return {
        "shingle": _hash_shingles(b"".join(batch["words"].to_pylist()), search)[
            positions
        ].view(np.int64),
        "doc_id": batch["doc_id"].to_numpy().repeat(counts),
        "start": batch["start"].to_numpy().repeat(counts),
        "place": positions - offsets.repeat(counts),
    }


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-struct column into parent row indices, followed by one array per field."""
    rows = np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _compute_prefixes(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> dict[str, np.ndarray]:
    lengths = pc.binary_length(batch["words"]).to_numpy() // _WORD_TYPE.itemsize
    offsets = arrays.sizes_to_offsets(lengths)
    word_rows = np.arange(len(batch)).repeat(lengths)
    doc_ids = batch["doc_id"].to_numpy()
    doc_offsets = offsets[:-1] - batch["start"].to_numpy()
    shingles = _hash_shingles(b"".join(batch["words"].to_pylist()), search)
    sizes, in_earlier_doc, in_later_doc = (
        np.zeros(len(shingles), dtype) for dtype in (np.int64, bool, bool)
    )
    row, position, *stats = _flatten_struct_lists(batch["shared"])
    for column, values in zip((sizes, in_earlier_doc, in_later_doc), stats):
        column[offsets[row] + position] = values
    # A shingle's first document gets rank 0. The others are ranked by hash, which avoids a sort.
    doc_hashes = arrays.mix64(doc_ids.view(np.uint64)).view(np.int64)[
        word_rows[: len(shingles)]
    ]
    ranks = doc_hashes % np.maximum(sizes, 1) * in_earlier_doc

    passages = Passages(shingles, sizes, search.width)
    num_passages = len(passages.distinct)
    stops = offsets[1:] - search.passage_words + 1
    is_member = np.frombuffer(b"".join(batch["members"].to_pylist()), bool)[
        :num_passages
    ]
    is_unresolved = np.ones(num_passages, bool)
    row, start, end = _flatten_struct_lists(batch["settled"])
    resolved = doc_offsets[row] + np.stack([start, end - search.passage_words + 1])
    for first, stop in resolved.clip(offsets[row], stops[row]).T.tolist():
        is_unresolved[first:stop] = False

    # A shingle that crosses a segment boundary belongs to no segment.
    segment_ids = word_rows[search.shingle_words - 1 :]
    segment_ids = np.where(
        segment_ids == word_rows[: len(segment_ids)], segment_ids, -1
    )
    chunks = [np.zeros((8, 0), np.int64)]
    for is_probe, is_shared in [(1, in_earlier_doc), (0, in_later_doc)]:
        overlap = passages.count(is_shared)
        boundaries = SpanBoundaries(passages, is_shared, segment_ids, search.similarity)
        for is_plain, other_is_plain in product((False, True), repeat=2):
            min_overlap = passages.least_shared(search.similarity, other_is_plain)
            is_eligible = (
                is_member & (passages.is_plain == is_plain) & (overlap >= min_overlap)
            )
            if is_probe:
                starts = passages.trimmed(is_eligible, is_shared)
                starts, boundary_keys = boundaries.sought(
                    starts[is_unresolved[starts]], _HOLDER_GROWTH
                )
            else:
                starts = np.flatnonzero(is_eligible)
                dedup_key = _hash_passages(shingles, starts, search) + word_rows[starts]
                starts = np.sort(starts[np.unique(dedup_key, return_index=True)[1]])
                boundary_keys = boundaries.held(starts, is_plain)
            # Two plain passages need the shortest prefixes, so each pairing gets its own join keys.
            pairing = (
                2 * is_plain + other_is_plain
                if is_probe
                else 2 * other_is_plain + is_plain
            )
            entries = [
                (pairing, positions)
                for positions in passages.prefixes(starts, min_overlap)
            ]
            # Boundary keys serve both pairings, and the looser one covers all passages of the other.
            if not other_is_plain:
                entries += [
                    (_PAIRINGS + key_type, positions)
                    for key_type, positions in boundary_keys
                ]
            for key_type, positions in entries:
                positions = positions[:, is_shared[positions[0]]]
                position = positions[0]
                row = word_rows[positions[0]]
                key = shingles[position].view(np.int64) ^ key_type
                probe_flags = np.full(len(row), is_probe)
                columns = [
                    key,
                    doc_ids[row],
                    positions - doc_offsets[row],
                    sizes[position],
                    ranks[position],
                ]
                chunks.append(np.vstack([*columns, probe_flags]))
    names = ("key", "doc_id", "place", "first", "stop", "size", "turn", "seeks")
    return dict(zip(names, np.hstack(chunks)))


def _find_missed_duplicates(
    prefixes: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield the spans that unresolved passages share with earlier documents with a common prefix.

    Each pass probes a larger batch of index entries, in rank (``turn``) order, and drops passages
    that have found a source. This avoids an all-pairs comparison within a large cluster of
    near-duplicates, while a passage without a source is still compared with every candidate.
    """
    index = prefixes.filter("seeks = 0").selectExpr(
        "key", "turn", "doc_id AS source_id", "place AS source_place"
    )
    first_ids = index.groupBy("key").agg(F.min("source_id").alias("first_id"))
    probes = salted_join(prefixes.filter("seeks = 1"), first_ids, ["key"], ["doc_id"])
    probes = probes.filter("first_id < doc_id").drop("first_id", "turn", "seeks")
    words = written(
        words.join(prefixes.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    rank_start = 0
    while True:
        probes, metrics = materialize_with_metrics(
            probes.filter(col("size") > rank_start), rows=count("*")
        )
        if not metrics["rows"]:
            return
        rank_stop = max(rank_start, 1) * _HOLDER_GROWTH
        index_batch = index.filter(col("turn").between(rank_start, rank_stop - 1))
        pairs = salted_join(probes, index_batch, ["key"], ["doc_id"]).filter(
            "source_id < doc_id"
        )
        aligned = pairs.withColumn("shift", col("source_place") - col("place"))
        # Verify neighbouring passages too, as they determine where a span is trimmed.
        first = greatest(F.min("first") - search.width, -col("shift"), lit(0))
        candidates = written(
            aligned.groupBy("doc_id", "source_id", "shift").agg(
                first.alias("first"),
                (F.max("stop") + search.width).alias("stop"),
                lit(None).cast("boolean").alias("recurs"),
            )
        )
        doc_ids = candidates.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        candidate_words = written(words.join(doc_ids.distinct(), "doc_id", "left_semi"))
        spans = _findings(candidates, candidate_words, search).select(*_SPAN)
        yield spans
        in_span = f"span.start <= start AND start + {search.passage_words} <= span.end"
        is_resolved = f"forall(sequence(first, stop - 1), start -> exists(settled, span -> {in_span}))"
        probes = probes.join(_resolved_ranges(spans), "doc_id", "left")
        probes = probes.filter(f"{is_resolved} IS NOT TRUE").drop("settled")
        rank_start = rank_stop


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans, pre-aggregating by start to reduce skew from popular originals."""
    partition_cols = ["doc_id", "is_original"]
    aggregations = [
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
        F.max("similarity").alias("similarity"),
    ]
    spans = spans.withColumn("is_original", col("doc_id") == col("source_id"))
    deduped = spans.groupBy(*partition_cols, "start").agg(*aggregations)
    window = Window.partitionBy(partition_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_group_start = deduped.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    grouped = with_group_start.withColumn(
        "start_word", F.max("opening").over(window)
    ).groupBy(*partition_cols, "start_word")
    return grouped.agg(*aggregations).select(
        "doc_id",
        "start_word",
        col("end").alias("end_word"),
        "source_id",
        "similarity",
        "is_original",
    )
