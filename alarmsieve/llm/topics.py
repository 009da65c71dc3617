"""Derive document weights and topics for data mixing when the corpus provides neither."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from alarmsieve.llm.arrays import (
    batch_udf,
    to_struct_array,
    iter_text_slices,
    split_words,
)
from alarmsieve.llm.documents import text_or_empty, with_derived_columns

# Shorter words are mostly stop words in any whitespace-delimited language.
_MIN_KEYWORD_BYTES = 7


def _compute_size_and_topic(texts: pa.Array, topics: int) -> pa.StructArray:
    words, row_indices = split_words(texts)
    candidates = np.flatnonzero(
        pc.binary_length(words).to_numpy() >= _MIN_KEYWORD_BYTES
    )
    encoded = pc.dictionary_encode(
        pc.ascii_lower(words.take(candidates)).cast(pa.binary())
    )
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    row_word_keys, counts = np.unique(
        row_indices[candidates] << 32 | hashes[encoded.indices], return_counts=True
    )
    top_keywords = np.full(len(texts), -1)
    np.maximum.at(
        top_keywords, row_word_keys >> 32, counts << 32 | row_word_keys & 0xFFFFFFFF
    )
    topic = pa.array(
        np.int32((top_keywords & 0xFFFFFFFF) % topics), mask=top_keywords < 0
    )
    return to_struct_array(
        n_tokens=np.bincount(row_indices, minlength=len(texts)), topic=topic
    )


def with_size_and_topic(
    docs: DataFrame, topics: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a ``topic`` from 0 to ``topics - 1``.

    The topic is a hash of the text's keyword: its most frequent long word, with ties broken by the
    highest hash. Texts with the same keyword therefore share a topic, with no model required. Text
    with no long word has a null topic; null or empty text also has 0 tokens.
    """

    @batch_udf("n_tokens long, topic int")
    def profile_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _compute_size_and_topic(texts, topics)
            for texts in iter_text_slices(batches)
        )

    return with_derived_columns(
        docs,
        profile_texts(text_or_empty(text_col)),
        lambda result: {"n_tokens": result.n_tokens, "topic": result.topic},
    )
