"""SentencePiece encoding via a lookup table of the corpus's distinct words, and decoding.

If no piece crosses the word boundary marker, a text's token ids are the concatenated ids of its
marker-prefixed words, called chunks. Each distinct chunk in the corpus is then tokenized only once.
Word frequencies are highly skewed, so the lookup table is joined back in two parts: a bounded set
of frequent chunks (the head) is broadcast, and all other chunks go through a shuffle join. That
join salts chunks that are frequent but too long to broadcast, spreading them across several tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from alarmsieve.functions.columns import named
from alarmsieve.llm.arrays import (
    batch_udf,
    slice_by_size,
    as_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    iter_text_slices,
)
from alarmsieve.llm.documents import (
    utf8_bytes,
    compact_document_key,
    unique_column_name,
    with_joined_results,
    with_derived_columns,
)
from alarmsieve.llm.staging import materialize_to_staging
from alarmsieve.llm.vocabularies import broadcast_vocabulary

_SPACE_MARKER = "▁"
_MAX_BROADCAST_CHUNK_BYTES = 48
_LOOKUP_BYTES = 4 << 20
_ITEMS_PER_SLICE = 1 << 17

# A salt bucket targets 1 / _PORTIONS of all chunk occurrences, so at most _PORTIONS chunks are salted.
_PORTIONS, _MIN_PORTION_ROWS = 1 << 14, 1024


def _validate_model(model: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if encoding chunk by chunk could differ from encoding the whole text."""
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) or "\n" in piece != "\n"
        for piece in pieces
    ):
        raise ValueError("the model has pieces that reach across words")
    sample_text = " a  \t\nﬁ "
    if model.normalize(sample_text) != f" {sample_text}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "the model must mark the first word and leave the text as it is"
        )
    if model.unk_id() in model.encode("\n"):
        raise ValueError("the model must know the line feed")


def _smallest_id_dtype(model: SentencePieceProcessor) -> np.dtype:
    """Return the smallest little-endian integer dtype that can hold every token id."""
    return np.min_scalar_type(model.get_piece_size() - 1).newbyteorder("<")


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Prepend the model's prefix space to each text, and split before space runs and newlines.

    A space that follows another space, or a literal marker in the text, continues the current run.
    """
    data, text_offsets = as_byte_buffer(texts)
    is_non_empty = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][is_non_empty], 32)
    text_offsets = text_offsets + lengths_to_offsets(is_non_empty)
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    first_byte, second_byte, third_byte = _SPACE_MARKER.encode()
    candidates = np.flatnonzero(data[:-2] == first_byte)
    is_chunk_start[
        candidates[
            (data[candidates + 1] == second_byte) & (data[candidates + 2] == third_byte)
        ]
        + 3
    ] = False
    is_chunk_start[np.flatnonzero(data == 10)] = is_chunk_start[text_offsets] = True

    chunk_offsets = np.flatnonzero(is_chunk_start).astype(np.int32)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
    return to_list_array(chunks, np.searchsorted(chunk_offsets, text_offsets))


def build_chunk_table(texts_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each distinct ``chunk`` in column ``bytes`` with its ``count`` and packed ``ids``."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(
            (batch["bytes"] for batch in batches), _LOOKUP_BYTES
        ):
            counts = pc.value_counts(_split_into_chunks(texts).values)
            yield pa.record_batch(counts.flatten(), ["chunk", "count"])

    @batch_udf("binary")
    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=vocabulary.value)
        # Prefix a newline so the model encodes the chunk as is, without adding a marker to it.
        prefix_length = len(model.encode("\n"))
        id_dtype = _smallest_id_dtype(model)
        for chunks in iter_text_slices(batches):
            encoded = model.encode(
                [b"\n" + chunk for chunk in chunks.to_pylist()], num_threads=1
            )
            yield pa.array(
                [np.array(ids[prefix_length:], id_dtype).tobytes() for ids in encoded],
                pa.binary(),
            )

    partial_counts_df = texts_df.select("bytes").mapInArrow(
        count_chunks, "chunk binary, count long"
    )
    counts_df = partial_counts_df.groupBy("chunk").agg(F.sum("count").alias("count"))
    return counts_df.withColumn("ids", encode_chunks("chunk"))


def _broadcast_frequent_chunks(lookup_df: DataFrame, max_chunks: int) -> Broadcast:
    """Broadcast up to ``max_chunks`` of the most frequent short chunks, using a count histogram."""
    short_df = lookup_df.filter(length("chunk") <= _MAX_BROADCAST_CHUNK_BYTES)
    histogram_df = short_df.groupBy("count").agg(count("*").alias("chunks"))
    top_bins = histogram_df.orderBy(desc("count")).limit(max_chunks).toArrow()
    eligible_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["chunks"].to_numpy()) <= max_chunks
    ]
    frequent_df = short_df.filter(
        col("count") >= int(eligible_counts[-1]) if len(eligible_counts) else lit(False)
    )
    head = frequent_df.select("chunk", "ids", "count").toArrow()
    sorted_head = head.sort_by([("count", "descending"), ("chunk", "ascending")])
    columns = sorted_head["chunk"].combine_chunks(), sorted_head["ids"].combine_chunks()
    return lookup_df.sparkSession.sparkContext.broadcast(columns)


def _slots(chunks: pa.ListArray, broadcast_chunks: Broadcast) -> pa.Array:
    """Return each chunk's index in the broadcast table, or -1 if it is missing."""
    return pc.index_in(chunks.values, value_set=broadcast_chunks.value[0]).fill_null(-1)


def join_chunks(occurrences_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``ids`` from the lookup table via a salted join on ``chunk``; ``portion`` is the salt.

    Only hashes of the skewed chunks are broadcast, so long chunks cannot inflate the broadcast.
    """
    total_count = lookup_df.agg(F.sum("count")).first()[0] or 0
    num_salts = ceil(
        col("count") / max(total_count / _PORTIONS, _MIN_PORTION_ROWS)
    ).cast("int")
    skewed_keys = lookup_df.filter(num_salts > 1).groupBy(
        xxhash64("chunk").alias("digest")
    )
    skewed_keys = broadcast(skewed_keys.agg(F.max(num_salts).alias("portions")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(skewed_keys, xxhash64("chunk") == col("digest"), "left")
        return joined_df.fillna({"portions": 1}).select(
            *df.columns, salt.alias("portion")
        )

    salted_df = add_salt(
        occurrences_df, pmod(F.hash(*occurrences_df.columns), "portions")
    )
    replicated_df = add_salt(
        lookup_df.select("chunk", "ids"), expr("explode(sequence(0, portions - 1))")
    )
    return salted_df.join(replicated_df.hint("merge"), ["chunk", "portion"])


def _lookup_rare_chunk_ids(
    texts_df: DataFrame, lookup_df: DataFrame, broadcast_chunks: Broadcast
) -> DataFrame:
    """Collect the token ids of each document's non-broadcast chunks, ordered by position."""

    def extract_rare_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["bytes"]).to_numpy(), _LOOKUP_BYTES
            ):
                chunks = _split_into_chunks(batch["bytes"][row_slice])
                offsets = chunks.offsets.to_numpy()
                rare_indices = np.flatnonzero(
                    _slots(chunks, broadcast_chunks).to_numpy() < 0
                )
                row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
                documents = batch["document"][row_slice].take(row_indices)
                positions = rare_indices - offsets[row_indices]
                columns = [
                    documents,
                    np.int32(positions),
                    chunks.values.take(rare_indices),
                ]
                yield pa.record_batch(columns, ["document", "position", "chunk"])

    key_type = texts_df.schema["document"].dataType.simpleString()
    rare_df = texts_df.mapInArrow(
        extract_rare_chunks, f"document {key_type}, position int, chunk binary"
    )
    joined_df = join_chunks(
        rare_df.select("document.*", "position", "chunk"), lookup_df
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    doc_tokens_df = (
        joined_df.repartition("id", "version")
        .groupBy("id", "version")
        .agg(ordered_ids.alias("ids"))
    )
    return doc_tokens_df.select(struct("id", "version").alias("document"), "ids")


def _assemble_token_ids(
    chunk_indices: pa.Array,
    rare_id_lists: pa.Array,
    frequent_ids: pa.Array,
    id_dtype: np.dtype,
) -> pa.ListArray:
    """Expand each chunk index to its token ids; rare chunks' ids must be ordered by position."""
    flat_indices = chunk_indices.flatten().to_numpy().copy()
    rare_ids = rare_id_lists.flatten().cast(frequent_ids.type)
    flat_indices[flat_indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
    packed_ids, byte_offsets = as_byte_buffer(
        pa.concat_arrays([frequent_ids, rare_ids]).take(flat_indices)
    )
    row_offsets = lengths_to_offsets(pc.list_value_length(chunk_indices).to_numpy())
    return to_list_array(
        packed_ids.view(id_dtype).astype(np.int32),
        byte_offsets[row_offsets] // id_dtype.itemsize,
    )


def _add_special_tokens(
    ids: pa.ListArray, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.ListArray:
    """Prepend ``prefix_ids`` and append ``suffix_ids`` to each row's token ids."""
    offsets = ids.offsets.to_numpy()
    special_ids = np.array(prefix_ids + suffix_ids, np.int32)
    positions = np.repeat(
        np.column_stack([offsets[:-1], offsets[1:]]),
        [len(prefix_ids), len(suffix_ids)],
        axis=1,
    )
    values = np.insert(
        ids.values.to_numpy(), positions.ravel(), np.tile(special_ids, len(ids))
    )
    return to_list_array(values, offsets + len(special_ids) * np.arange(len(offsets)))


def _decode_ids(model: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    rows = (row.values.drop_null().to_numpy() for row in ids)
    return pa.array(
        [model.decode(row.tolist()) if len(row) else "" for row in rows], pa.string()
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
    head_size: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, identical to the SentencePiece library's encoding of the whole text.

    If ``decode`` is set, also add the ``decoded`` column of ``decode_pieces`` in the same pass.

    ``head_size`` limits the number of broadcast chunks, each at most 48 bytes; it affects only
    performance. Raises ``ValueError`` if the model's pieces cross word boundaries or if it
    normalizes the text.

    Null text is treated as empty and gets only the BOS and EOS ids. Every row is encoded from its
    own text, even if its document id is null or duplicated. Empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_path)
    model = SentencePieceProcessor(model_proto=vocabulary.value)
    _validate_model(model)
    doc_key = compact_document_key(docs, id_col, text_col)
    texts_df = docs.select(
        doc_key.alias("document"), utf8_bytes(text_col).alias("bytes")
    )
    lookup_df = materialize_to_staging(
        build_chunk_table(texts_df, vocabulary), "chunks"
    )
    broadcast_chunks = _broadcast_frequent_chunks(lookup_df, head_size)
    rare_df = materialize_to_staging(
        _lookup_rare_chunk_ids(texts_df, lookup_df, broadcast_chunks), "rare-chunks"
    )

    @batch_udf("array<int>")
    def find_chunk_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in map(_split_into_chunks, iter_text_slices(batches, _LOOKUP_BYTES)):
            yield pa.ListArray.from_arrays(
                chunks.offsets, _slots(chunks, broadcast_chunks)
            )

    prefix_ids = [model.bos_id()] * add_bos
    suffix_ids = [model.eos_id()] * add_eos
    output_cols = ["ids", "decoded"] if decode else ["ids"]

    @batch_udf("ids array<int>, decoded string")
    def assemble_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=vocabulary.value)
        for chunk_indices, rare_ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(chunk_indices).to_numpy(), _ITEMS_PER_SLICE
            ):
                content_ids = _assemble_token_ids(
                    chunk_indices[row_slice],
                    rare_ids[row_slice],
                    broadcast_chunks.value[1],
                    _smallest_id_dtype(model),
                )
                ids = _add_special_tokens(content_ids, prefix_ids, suffix_ids)
                texts = (
                    _decode_ids(model, ids)
                    if decode
                    else pa.nulls(len(ids), pa.string())
                )
                yield to_struct_array(ids=ids, decoded=texts)

    # Compute the join key and chunk indices before the join, so the text need not be shuffled.
    key_col, indices_col, rare_ids_col = (
        unique_column_name(docs, name) for name in ("_document", "_slots", "_rare")
    )
    indexed_df = docs.withColumns(
        {key_col: doc_key, indices_col: find_chunk_indices(utf8_bytes(text_col))}
    )
    joined_df = with_joined_results(
        indexed_df, col(key_col), rare_df, lambda row: {rare_ids_col: row["ids"]}
    )
    return with_derived_columns(
        joined_df,
        assemble_tokens(indices_col, rare_ids_col),
        lambda result: {name: result[name] for name in output_cols},
    ).drop(key_col, indices_col, rare_ids_col)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text for the token ids. Null lists count as empty; null ids are skipped."""
    vocabulary = broadcast_vocabulary(df.sparkSession, model_path)

    @batch_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=vocabulary.value)
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, 8 * _ITEMS_PER_SLICE):
                yield _decode_ids(model, id_lists[row_slice])

    ids = coalesce(named(ids_col).cast("array<int>"), array().cast("array<int>"))
    return df.withColumn("decoded", decode(ids))
