import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from alarmsieve.llm import queries
from alarmsieve.llm.documents import utf8_bytes
from alarmsieve.llm.piece_encoding import (
    build_chunk_table,
    decode_pieces,
    encode_pieces,
    join_chunks,
)
from alarmsieve.llm.vocabularies import broadcast_vocabulary, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_unchanged, sort_rows


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize("head_size", [0, 20, 100_000])
def test_matches_sentencepiece_regardless_of_head_size(
    corpus, path, library, head_size
):
    rng = random.Random(head_size)
    fragments = [*"   ▁\n\r\té𝔘1a", " " * 17, "the", "ing", "</s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    result = encode_pieces(
        corpus(texts), path, add_bos=True, add_eos=False, head_size=head_size
    )
    expected = [
        (doc_id, library.encode(text, add_bos=True))
        for doc_id, text in enumerate(texts)
    ]
    assert sort_rows(result.select("doc_id", "ids").collect()) == sort_rows(expected)


def test_chunk_table_has_one_row_per_distinct_word(spark, corpus, path):
    docs = corpus(["to be or not to be"] * 50).repartition(3)
    bytes_df = docs.select(utf8_bytes("text").alias("bytes"))
    chunks_df = build_chunk_table(bytes_df, broadcast_vocabulary(spark, path))
    counts = [(bytes(row.chunk), row["count"]) for row in chunks_df.collect()]
    assert sorted(counts) == [(b" be", 100), (b" not", 50), (b" or", 50), (b" to", 100)]


def test_edge_case_rows(odd_corpus, path, library):
    result = decode_pieces(encode_pieces(odd_corpus, path, head_size=50), path)
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    assert sort_rows(result.select("doc_id", "ids", "decoded").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_unchanged(result)


def test_decoding_skips_nulls(table, path, library):
    ids_df = table(
        "ids array<long>", [(None,), ([],), ([None, *library.encode("so")],)]
    )
    assert [row.decoded for row in decode_pieces(ids_df, path).collect()] == [
        "",
        "",
        "so",
    ]


def test_empty_input(corpus, path):
    assert decode_pieces(encode_pieces(corpus([]), path), path).collect() == []


def test_rejects_model_with_pieces_crossing_word_boundaries(corpus, library, tmp_path):
    # Deliberately corrupt the model by moving a word boundary marker into the middle of a piece.
    corrupt_model = library.serialized_model_proto().replace(
        "▁because".encode(), "be▁cause".encode()
    )
    (tmp_path / "crossing.model").write_bytes(corrupt_model)
    with pytest.raises(ValueError, match="across words"):
        encode_pieces(corpus(["text"]), str(tmp_path / "crossing.model"))


def test_query_matches_sentencepiece(spark, small_dir, documents, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row.doc_id, library.encode(row.text, add_eos=True))
        for row in documents.collect()
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    result = queries.sentencepiece_round_trip(spark, small_dir)
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_join_chunks_salts_skewed_key(spark):
    occurrences_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS chunk"
    )
    chunks_df = (
        occurrences_df.groupBy("chunk").count().selectExpr("*", "reverse(chunk) AS ids")
    )
    joined_df = join_chunks(occurrences_df, chunks_df).filter("ids = reverse(chunk)")
    size_stats_df = (
        joined_df.groupBy("chunk", "portion")
        .count()
        .selectExpr("sum(count)", "max(count)")
    )
    total_rows, max_group_size = size_stats_df.first()
    assert total_rows == 60_000 and max_group_size < 1200


def test_frequent_word_exceeding_head_length_limit_matches_sentencepiece(corpus):
    path = vocabulary_path(queries.PIECE_MODEL)
    texts = [f"{n} " + f"{'rule=' * 12} x " * 100 for n in range(30)]
    rows = encode_pieces(corpus(texts), path, add_eos=False).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == SentencePieceProcessor(model_file=path).encode(
        texts
    )


def test_query_preserves_session_config(spark, small_dir, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "32m"})
    queries.sentencepiece_round_trip(spark, small_dir)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "32m"
