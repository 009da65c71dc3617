import random

import pytest
from pyspark.sql.functions import col, lit

from alarmsieve.llm import queries
from alarmsieve.llm.hamming_search import HammingIndex, sign_code
from tests.llm.corpora import sort_rows

SCHEMA = "id long, code array<long>"


def to_int64_words(code, bits):
    unsigned = [code >> offset & (1 << 64) - 1 for offset in range(0, bits, 64)]
    return [word - (word >> 63 << 64) for word in unsigned]


def brute_force_top_k(query_rows, indexed_rows, k):
    for query_id, query_code in query_rows:
        ranked = sorted(
            ((query_code ^ code).bit_count(), row_id) for row_id, code in indexed_rows
        )
        for rank, (distance, row_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, row_id, distance


@pytest.mark.parametrize("bits, segment_bits, k", [(20, 10, 7), (70, 16, 2)])
def test_matches_brute_force_with_duplicates_ties_and_skewed_bucket(
    table, bits, segment_bits, k
):
    rng = random.Random(bits)
    centres = [rng.getrandbits(bits) for _ in range(8)]
    codes = [centres[0]] * 300 + [
        centres[1] ^ low_bits for low_bits in rng.sample(range(1024), 600)
    ]
    for _ in range(200):
        codes.append(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(bits), 5))
        )
    rows = list(zip(rng.sample(range(10**6), len(codes)), codes))

    def make_codes_df(pairs):
        return table(
            SCHEMA, [(row_id, to_int64_words(code, bits)) for row_id, code in pairs]
        )

    result = HammingIndex(make_codes_df(rows), bits, segment_bits=segment_bits).nearest(
        make_codes_df(rows[::9]), k
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_top_k(rows[::9], rows, k)
    )


def test_edge_case_rows(table):
    rows = [
        (1, [1]),
        (1, [1]),
        (2, None),
        (None, [2]),
        (3, []),
        (4, [None]),
        (5, [-1, 7]),
    ]
    extra_columns = {
        name: lit("mine") for name in ("bucket", "rank", "distance", "salt")
    }
    codes_df = table(SCHEMA, rows).withColumns(extra_columns)
    indexed_rows = [(1, 1), (3, 0), (4, 0), (5, 3)]
    expected = brute_force_top_k([*indexed_rows, (1, 1), (None, 2)], indexed_rows, 10)
    assert sort_rows(
        HammingIndex(codes_df, 2).nearest(codes_df).collect()
    ) == sort_rows(expected)


def test_empty_input(table):
    empty_df = table(SCHEMA, [])
    single_row_df = table(SCHEMA, [(1, [1])])
    assert HammingIndex(empty_df, 8).nearest(single_row_df).collect() == []
    assert HammingIndex(single_row_df, 8).nearest(empty_df).collect() == []


def test_sign_code_handles_edge_case_vectors(table):
    vectors = [None, [], [1.0, None, float("nan"), 0.0, -1.0, 2.0], [1.0] * 70]
    codes_df = table("v array<float>", zip(vectors)).select(sign_code(col("v"), 66))
    assert [row[0] for row in codes_df.collect()] == [None, [0, 0], [33, 0], [-1, 3]]


def test_query_has_full_recall(spark, small_dir):
    vectors = queries.read_corpus_table(spark, small_dir, "embeddings").collect()
    rows = [
        (row_id, sum((x > 0) << bit for bit, x in enumerate(vector)))
        for row_id, vector, _ in vectors
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 10)
    assert sort_rows(queries.nearest_codes(spark, small_dir).collect()) == sort_rows(
        expected
    )
