"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Two lines are within ``k`` word edits only if deleting at most ``k`` words from each makes them
equal (Bocek et al., 2007). These deletion variants are hashed and used as join keys to find
candidate pairs, which are then verified by word-level edit distance. The ``place`` column
identifies a line by its document key and line number.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from alarmsieve.functions.columns import named
from alarmsieve.llm.arrays import (
    batch_udf,
    slice_by_size,
    to_list_array,
    lengths_to_offsets,
)
from alarmsieve.llm.documents import (
    NOT_SPACE,
    SPACE,
    document_key,
    evaluate_once,
    unique_column_name,
    text_or_empty,
    with_joined_results,
    with_derived_columns,
)
from alarmsieve.llm.salting import (
    explode_salts,
    salted,
    collect_salts,
    with_group_aggregates,
    salted_join,
)
from alarmsieve.llm.staging import get_shuffle_partitions, materialize_to_staging

_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANTS_PER_BATCH = 1 << 17


def _split_words(line_col: str) -> Column:
    return array_remove(split(line_col, SPACE), "")


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already single-spaced and skip the regex."""
    needs_regex = reduce(or_, map(line.contains, ["  ", *"\t\v\f\r"]))
    return trim(
        when(needs_regex, regexp_replace(line, f"{SPACE}+", " ")).otherwise(line)
    )


def _word_count(normalized: Column) -> Column:
    return octet_length(normalized) - octet_length(replace(normalized, lit(" "))) + 1


def _take_words(normalized: Column, count: Column) -> Column:
    """Return the first ``count`` words of a single-spaced line, or the last ones if negative."""
    return call_function("substring_index", normalized, lit(" "), count)


def _probes(
    normalized: Column, n_words: Column, max_edits: int, min_words: int
) -> Column:
    """Hash line segments into blocking keys; lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, some segment ``i`` (zero-based) is
    unchanged and has at most ``i`` edits before it. If it is the last segment, it has no edits
    after it (Li et al., 2011).
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length = greatest(n_words - length_diff, lit(min_words))
        width = floor(length / (max_edits + 1)).cast("int")
        hashes.append(xxhash64(lit(max_edits), _take_words(normalized, -width)))
        for segment in range(max_edits):
            for shift in range(-segment, segment + 1):
                prefix = _take_words(normalized, width * (segment + 1) + shift)
                words = _take_words(prefix, -width) if segment else prefix
                hashes.append(xxhash64(lit(segment), words))
    return when(n_words >= min_words, array_distinct(array(*hashes)))


def _deletion_combinations(
    lengths: np.ndarray, n_deleted: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each row index with every choice of ``n_deleted`` positions."""
    row_indices, deletions, size = [], [], 0
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        combos = combinations(range(length), n_deleted)
        while chunk := list(islice(combos, max(_VARIANTS_PER_BATCH // len(rows), 1))):
            positions = np.array(chunk, np.int32).reshape(len(chunk), n_deleted)
            row_indices.append(np.repeat(rows, len(chunk)))
            deletions.append(np.tile(positions, (len(rows), 1)))
            size += len(row_indices[-1])
            if size >= _VARIANTS_PER_BATCH:
                yield np.concatenate(row_indices), np.concatenate(deletions)
                row_indices, deletions, size = [], [], 0
    if size:
        yield np.concatenate(row_indices), np.concatenate(deletions)


def _hash_deletion_variants(
    lines: pa.RecordBatch, max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Hash deletion variants using prefix sums, so cost per variant is independent of length."""
    lengths = pc.list_value_length(lines["hashes"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    weights = powers[np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)]
    terms = lines["hashes"].flatten().to_numpy().view(np.uint64) * weights
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    for n_deleted in range(max_edits + 1):
        for rows, deleted in _deletion_combinations(lengths, n_deleted):
            flat_deleted = offsets[rows] + deleted.T
            spans = zip(
                [offsets[rows], *(flat_deleted + 1)], [*flat_deleted, offsets[rows + 1]]
            )
            keys = sum(
                (prefix_sums[stop] - prefix_sums[start])
                * np.uint64(pow(_HASH_BASE, -shift, 1 << 64))
                for shift, (start, stop) in enumerate(spans)
            )
            gaps = (deleted - np.arange(n_deleted, dtype=np.int32)).ravel()
            columns = [
                keys.view(np.int64),
                to_list_array(gaps, np.arange(len(rows) + 1) * n_deleted),
                lines["place"].take(rows),
            ]
            yield pa.record_batch(columns, ["variant", "gaps", "place"])


def deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash and gap positions of each variant with up to ``max_edits`` words deleted."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["hashes"]).to_numpy()
            for row_slice in slice_by_size(lengths, 8 * _VARIANTS_PER_BATCH):
                yield from _hash_deletion_variants(batch[row_slice], max_edits)

    hashes = transform(_split_words("line"), lambda word: xxhash64(word)).alias(
        "hashes"
    )
    place_type = lines.schema["place"].dataType.simpleString()
    hashed_lines = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), "place"
    ).select("place", hashes)
    return hashed_lines.mapInArrow(
        generate_variants, f"variant long, gaps array<int>, place {place_type}"
    )


def _candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each ``place`` with ``earlier`` lines that share a variant, avoiding an all-pairs join.

    A gap shared by both lines is one substitution, not two edits, so each variant is keyed by every
    subset of its gaps that the other line could have in ``common``. Within a key, the earliest line
    that fits the edit budget represents the group, so a row gets at most one candidate regardless
    of line length.
    """
    shared = materialize_to_staging(
        with_group_aggregates(variants, ["variant"], "place", min_rows=2),
        "shared-variants",
    )
    subsets = expr("explode(sequence(0, shiftleft(1, size(gaps)) - 1))")
    keyed = shared.withColumn("subset", subsets).selectExpr(
        "place",
        "variant",
        "size(gaps) AS n_gaps",
        "filter(gaps, (gap, at) -> bit_get(subset, at) = 1) AS common",
    )
    eligible = (
        when(col("n_gaps") <= limit, col("place")) for limit in range(max_edits + 1)
    )
    earliest = array(*map(F.min, eligible)).alias("earliest")
    with_earliest = with_group_aggregates(
        keyed, ["variant", "common"], "place", earliest
    )
    earlier = get("earliest", max_edits - col("n_gaps") + F.size("common")).alias(
        "earlier"
    )
    return with_earliest.select("place", earlier).filter("earlier < place").distinct()


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    return mismatch is None or any(
        within_edit_distance(
            left[mismatch + left_skip :], right[mismatch + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _verified(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate within ``max_edits`` edits of its earlier line."""

    @batch_udf("boolean")
    def is_near_duplicate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for current_lines, earlier_lines in batches:
            line_pairs = zip(current_lines.to_pylist(), earlier_lines.to_pylist())
            yield pa.array(
                [
                    within_edit_distance(a.split(), b.split(), max_edits)
                    for a, b in line_pairs
                ],
                "bool",
            )

    encoded = lines.select("place", col("line").cast("binary"))
    paired = salted_join(
        pairs, encoded.toDF("earlier", "earlier_line"), "earlier", "place"
    )
    checked = paired.join(encoded, "place").withColumn(
        "close", is_near_duplicate("line", "earlier_line")
    )
    return checked.filter("close").select("place")


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Find distinct lines within ``max_edits`` word edits of an earlier line.

    A line that shares no blocking key (``probe``) cannot have a near duplicate, so its variants are
    not generated.
    """
    probes = distinct_lines.select(
        col("first").alias("place"), explode("probes").alias("probe")
    )
    candidates = with_group_aggregates(probes, ["probe"], "place", min_rows=2).select(
        "place.*"
    )
    candidates_by_doc = candidates.groupBy("document").agg(
        collect_set("number").alias("numbers")
    )
    candidate_lines = (
        texts.join(
            materialize_to_staging(candidates_by_doc, "wanted-lines").hint("merge"),
            "document",
        )
        .select("document", "numbers", split("text", "\n").alias("lines"))
        .withColumn("number", explode("numbers"))
        .select("document", "number", get("lines", "number").alias("line"))
        .dropDuplicates(["document", "number"])
    )
    lines = materialize_to_staging(
        candidate_lines.select(struct("document", "number").alias("place"), "line"),
        "lines",
    )
    variants = materialize_to_staging(deletion_variants(lines, max_edits), "variants")
    return _verified(
        materialize_to_staging(_candidate_pairs(variants, max_edits), "line-pairs"),
        lines,
        max_edits,
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the line ``numbers`` to remove for each ``document`` that contains duplicates."""
    numbered = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    normalized = (
        numbered.filter(col("line").rlike(NOT_SPACE))
        .withColumn("spaced", _normalize_whitespace(col("line")))
        .withColumn("n_words", _word_count(col("spaced")))
    )
    digests = normalized.select(
        struct("document", "number").alias("place"),
        xxhash64("spaced").alias("high"),
        xxhash64(lit(1), "spaced").alias("low"),
        _probes(col("spaced"), col("n_words"), max_edits, min_words).alias("probes"),
    )
    lines = salted(materialize_to_staging(digests, "line-digests"), "place")
    distinct_lines = lines.groupBy("high", "low", "probes").agg(
        F.min("place").alias("first"), F.count("*").alias("copies"), collect_salts()
    )
    distinct_lines = materialize_to_staging(distinct_lines, "distinct-lines")

    duplicate_keys = explode_salts(
        distinct_lines.filter("copies > 1").select("high", "low", "first", "salts")
    )
    duplicates = (
        lines.join(duplicate_keys, ["high", "low", "salt"])
        .filter("place != first")
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.unionByName(
            _find_near_duplicate_lines(texts, distinct_lines, max_edits)
        )
    line_numbers = collect_set("number").alias("numbers")
    return duplicates.select("place.*").groupBy("document").agg(line_numbers)


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, comparing lines word by word.

    Two lines are near duplicates if both have at least ``min_words`` words and they differ by at
    most ``max_edits`` word insertions, deletions or substitutions. Lines are ordered by document
    id, then line number, and compared against the original input, so an earlier line counts even if
    it is also removed. A line of ``n`` words has about ``n ** max_edits`` variants, so keep
    ``max_edits`` small.

    Rewrites the text column and adds ``removed_lines``, the zero-based numbers of the removed
    lines. Blank lines and null or empty texts are preserved. Null ids sort last, and texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document and get
    the same result. Empty input produces empty output.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    doc_key = document_key(id_col, text_col)
    texts = docs.select(
        doc_key.alias("document"), text_or_empty(text_col).alias("text")
    )
    duplicates = materialize_to_staging(
        _find_duplicate_lines(texts, max_edits, min_words), "repeated-lines"
    )

    removed_col = unique_column_name(docs, "_removed")
    removed = col(removed_col)

    def build_output_columns(lines: Column) -> dict[str, Column]:
        retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        deduped_text = array_join(
            transform(retained_indices, lambda i: get(lines, i)), "\n"
        )
        return {
            text_col: when(removed.isNull(), named(text_col)).otherwise(deduped_text),
            "removed_lines": coalesce(sort_array(removed), array().cast("array<int>")),
        }

    joined = with_joined_results(
        docs, doc_key, duplicates, lambda row: {removed_col: row["numbers"]}
    )
    lines = when(removed.isNotNull(), split(text_or_empty(text_col), "\n"))
    return with_derived_columns(
        joined, evaluate_once(lines), build_output_columns
    ).drop(removed_col)
