"""Exact substring deduplication (Lee et al., 2022): remove every long byte string that repeats.

The suffix index finds candidate locations that share a prefix of a few dozen bytes. Only their
surrounding bytes, called contexts, are then fetched and compared to find the duplicate windows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from alarmsieve.llm.arrays import (
    batch_udf,
    as_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from alarmsieve.llm.documents import (
    utf8_bytes,
    document_key,
    unique_column_name,
    with_joined_results,
    with_derived_columns,
)
from alarmsieve.llm.salting import with_group_aggregates
from alarmsieve.llm.staging import get_shuffle_partitions, materialize_to_staging
from alarmsieve.llm.suffix_index import DOCUMENT_KEY_TYPE, SuffixIndex, sample_suffixes

_CONTEXTS_PER_BATCH = 8192


def _fetch_contexts(texts: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    """Extract the bytes covered by each matched run of windows from its document."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_byte_buffer(batch["bytes"])
            text = memoryview(data)
            all_runs = batch["runs"].flatten()
            row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
            for chunk_start in range(0, len(all_runs), _CONTEXTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _CONTEXTS_PER_BATCH)
                start, lead, window_counts = all_runs[chunk].flatten()
                byte_starts = offsets[row_indices[chunk]] + start.to_numpy()
                byte_stops = byte_starts + window_counts.to_numpy() + window - 1
                contexts = [
                    bytes(text[a:b])
                    for a, b in zip(byte_starts.tolist(), byte_stops.tolist())
                ]
                columns = [
                    batch["document"].take(row_indices[chunk]),
                    start,
                    lead,
                    pa.array(contexts),
                ]
                yield pa.record_batch(columns, ["document", "start", "lead", "context"])

    runs = array_sort(collect_set(struct("start", "lead", "windows"))).alias("runs")
    runs_by_doc = matches.select("place.*").groupBy("document").agg(runs)
    schema = f"document {DOCUMENT_KEY_TYPE}, start int, lead int, context binary"
    return texts.join(runs_by_doc.hint("merge"), "document").mapInArrow(
        extract_contexts, schema
    )


def _sort_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte string's sort rank, and the longest common prefix (LCP) array by rank."""
    order = np.argsort(np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel())
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    mismatches[1:, :-1] = matrix[order[1:]] != matrix[order[:-1]]
    return np.argsort(order), mismatches.argmax(axis=1)


def _find_duplicate_windows(contexts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows. The batch must hold all contexts for each prefix.

    Contexts are sorted twice: by the bytes from the suffix onward, and by the preceding bytes in
    reverse. Two windows that start ``lookback`` bytes before their suffixes are equal if they fall
    in the same LCP interval in both orders. All windows of a context overlap, so its duplicate
    windows form a single span.
    """
    data, offsets = as_byte_buffer(contexts["context"])
    leads = contexts["lead"].to_numpy()
    min_lookback = leads - (np.diff(offsets) - window)
    windows = sliding_window_view(np.pad(data, window), window)
    forward_rank, forward_lcp = _sort_rows(windows[offsets[:-1] + leads + window])
    backward_rank, backward_lcp = _sort_rows(windows[offsets[:-1] + leads, ::-1])

    min_dup_lookback = np.full(len(leads), window, np.int32)
    max_dup_lookback = np.full(len(leads), -1, np.int32)
    for lookback in range(min_lookback.min(), leads.max() + 1):
        candidates = np.flatnonzero((min_lookback <= lookback) & (lookback <= leads))
        forward_group = np.cumsum(forward_lcp < window - lookback)[
            forward_rank[candidates]
        ]
        backward_group = np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
        duplicates = candidates[
            pd.Index(forward_group << 32 | backward_group).duplicated(keep=False)
        ]
        min_dup_lookback[duplicates] = np.minimum(
            min_dup_lookback[duplicates], lookback
        )
        max_dup_lookback[duplicates] = lookback

    matched = np.flatnonzero(max_dup_lookback >= 0)
    suffix_starts = (contexts["start"].to_numpy() + leads)[matched]
    offsets = [
        suffix_starts - max_dup_lookback[matched],
        suffix_starts - min_dup_lookback[matched] + window,
    ]
    documents = contexts["document"].take(matched)
    return pa.record_batch([documents, *offsets], ["document", "start", "stop"])


def _compare_by_prefix(contexts: DataFrame, window: int) -> DataFrame:
    """Partition contexts by prefix and return the spans of their duplicate windows."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_group_start = pc.index(rows["group"], rows["group"][-1]).as_py()
            pending = [rows[last_group_start:]]
            if last_group_start:
                yield _find_duplicate_windows(rows[:last_group_start], window)
        yield from (_find_duplicate_windows(rows, window) for rows in pending)

    partitioned = contexts.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(
        scan_partition, f"document {DOCUMENT_KEY_TYPE}, start int, stop int"
    )


def _compare_by_window(contexts: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans by hashing contexts and windows, for prefixes too skewed for one task."""

    def find_duplicates_by_digest(strings: DataFrame) -> DataFrame:
        stop = (col("start") + length("string")).alias("stop")
        digest = substring(unhex(sha2("string", 256)), 1, 16).alias("digest")
        hashed = strings.select(struct("document", "start", stop).alias("span"), digest)
        return with_group_aggregates(hashed, ["digest"], "span", min_rows=2).select(
            "span.*"
        )

    first_location = F.min(struct("document", "start")).alias("first")
    distinct_contexts = (
        contexts.groupBy("context").agg(first_location).select("first.*", "context")
    )
    shifts = explode(sequence(lit(0), length("context") - window))
    windows = (
        distinct_contexts.repartition(
            get_shuffle_partitions(contexts.sparkSession), "document", "start"
        )
        .withColumn("shift", shifts)
        .withColumn("start", col("start") + col("shift"))
        .withColumn("string", substring("context", col("shift") + 1, window))
    )
    duplicate_contexts = find_duplicates_by_digest(
        contexts.withColumnRenamed("context", "string")
    )
    return duplicate_contexts.unionByName(find_duplicates_by_digest(windows))


def find_duplicate_spans(
    texts: DataFrame,
    matches: DataFrame,
    window: int,
    depth: int,
    max_group: int = 16_384,
) -> DataFrame:
    """Extend index matches to (``document``, ``start``, ``stop``) spans, which may not be distinct.

    ``texts`` must hold the ``document`` and ``bytes`` of every indexed document. A skewed prefix,
    one with more than ``max_group`` matches, is distributed across the cluster by window instead,
    with the same result.
    """
    contexts = materialize_to_staging(
        _fetch_contexts(texts, matches, window), "contexts"
    ).withColumn("group", xxhash64(substring("context", col("lead") + 1, depth)))
    group_sizes = contexts.groupBy("group").count()
    skewed_groups = materialize_to_staging(
        group_sizes.where(col("count") > max_group).select("group"), "crowded-prefixes"
    )
    unskewed_spans = _compare_by_prefix(
        contexts.join(skewed_groups, "group", "anti"), window
    )
    return unskewed_spans.unionByName(
        _compare_by_window(contexts.join(skewed_groups, "group", "semi"), window)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Merge each text's overlapping or adjacent spans and return them with the remaining bytes."""

    @batch_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def merge_and_remove(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            data, offsets = as_byte_buffer(texts)
            row_indices = pc.list_parent_indices(span_lists).to_numpy()
            # Leave a one-byte gap between texts so that spans never merge across documents.
            base_offsets = offsets[row_indices] + row_indices
            endpoints = span_lists.flatten().flatten()
            starts, stops = (
                np.sort(endpoint.to_numpy() + base_offsets) for endpoint in endpoints
            )
            is_new_span = np.append(True, starts[1:] > stops[:-1])[: len(row_indices)]
            row_indices, base_offsets = (
                row_indices[is_new_span],
                base_offsets[is_new_span],
            )
            starts = starts[is_new_span] - base_offsets
            stops = stops[np.roll(is_new_span, -1)] - base_offsets

            boundaries = np.column_stack([starts, stops]) + offsets[row_indices, None]
            lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
            kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
            span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
            kept_offsets = np.int32(
                offsets - lengths_to_offsets(stops - starts)[span_offsets]
            )
            buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
            yield to_struct_array(
                spans=to_list_array(
                    to_struct_array(start=np.int32(starts), stop=np.int32(stops)),
                    span_offsets,
                ),
                kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            )

    return merge_and_remove(text, spans)


def _keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(document_key(id_col, text_col), utf8_bytes(text_col)).toDF(
        "document", "bytes"
    )


def index_batch(
    index: SuffixIndex,
    docs: DataFrame,
    batch_name: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Incrementally index a batch of new documents, without reading earlier documents.

    Idempotent: a batch whose name is already in the index is skipped, so jobs are safe to rerun.
    """
    if batch_name not in index.batch_names:
        suffixes = sample_suffixes(
            _keyed_bytes(docs, id_col, text_col), index.window, index.depth
        )
        index.add(materialize_to_staging(suffixes, "suffixes"), batch_name)


def remove_indexed_duplicates(
    docs: DataFrame,
    index: SuffixIndex,
    *,
    max_group: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Like ``remove_duplicate_substrings``, but use an existing index of exactly these documents."""
    texts = _keyed_bytes(docs, id_col, text_col)
    matches = index.matches
    periodic_stop = col("start") + col("repeats") * col("windows") + index.window - 1
    periodic_runs = matches.select("place.*").where("repeats > 1")
    spans = find_duplicate_spans(
        texts, matches, index.window, index.depth, max_group
    ).unionByName(
        periodic_runs.select("document", "start", periodic_stop.alias("stop"))
    )
    spans_by_doc = spans.groupBy("document").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )

    join_key = document_key(id_col, text_col)
    spans_col = unique_column_name(docs, "_spans")
    spans_by_doc = materialize_to_staging(spans_by_doc, "spans")
    docs_with_spans = with_joined_results(
        docs, join_key, spans_by_doc, lambda row: {spans_col: row["spans"]}
    )
    return with_derived_columns(
        docs_with_spans,
        _remove_spans(utf8_bytes(text_col), col(spans_col)),
        lambda result: {"removed_spans": result["spans"], "kept_bytes": result["kept"]},
    ).drop(spans_col)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 400,
    *,
    batches: int = 4,
    depth: int = 48,
    max_group: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. The corpus is indexed in ``batches`` batches.
    ``batches``, ``depth`` and ``max_group`` affect performance only, never the result.

    Adds ``removed_spans``, the merged spans as byte offsets, and ``kept_bytes``, which is binary
    because a span may end inside a multi-byte character. Null text is treated as empty. Each row is
    a separate document regardless of its id, so identical rows count as duplicates of each other.
    Empty input returns an empty DataFrame.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    index = SuffixIndex(docs.sparkSession, window=window, depth=depth)
    texts = _keyed_bytes(docs, id_col, text_col)
    suffixes = materialize_to_staging(
        sample_suffixes(texts, window, index.depth), "suffixes"
    )
    for batch_id in range(batches):
        index.add(
            suffixes.where(pmod(xxhash64("place.document"), lit(batches)) == batch_id)
        )
    column_kwargs = {"id_col": id_col, "text_col": text_col}
    return remove_indexed_duplicates(docs, index, max_group=max_group, **column_kwargs)
