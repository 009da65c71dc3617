import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from alarmsieve.llm import queries
from alarmsieve.llm.token_counts import (
    context_limit_totals,
    length_histogram,
    length_quantiles,
    with_token_count,
)
from alarmsieve.llm.vocabularies import vocabulary_path
from tests.llm.corpora import assert_extra_columns_unchanged, sort_rows


@pytest.fixture(scope="module")
def length_of():
    """Return a reference token counter that uses a different library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_suffix_sums_match_brute_force(table):
    rng = random.Random(0)
    raw_lengths = [
        None,
        0,
        4095,
        4096,
        *[7] * 96,
        *(int(rng.lognormvariate(7, 2)) for _ in range(200)),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    histogram = length_histogram(
        table("n_tokens long", [(length,) for length in raw_lengths])
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def get_lengths_above(limit):
        return [length for length in lengths if length > limit]

    assert sort_rows(histogram.collect()) == sort_rows(
        (
            n,
            count,
            len(get_lengths_above(n)),
            sum(get_lengths_above(n)),
            300,
            sum(lengths),
        )
        + ((300 - len(get_lengths_above(n))) / 300, count_retained_tokens(n))
        for n, count in Counter(lengths).items()
    )
    limits = [0, 6, 7, 8, 2048, 4096, 10**12]
    percentiles = [0, 7, 50, 99, 100]
    assert sort_rows(context_limit_totals(histogram, limits).collect()) == sort_rows(
        (
            limit,
            len(get_lengths_above(limit)),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    )
    quantiles = length_quantiles(
        histogram, [percentile / 100 for percentile in percentiles]
    ).collect()
    expected = [lengths[max(3 * percentile - 1, 0)] for percentile in percentiles]
    assert [row.length for row in quantiles] == expected


def test_edge_case_rows(odd_corpus, corpus, length_of):
    ranks_path = vocabulary_path(queries.BYTE_RANKS)
    adversarial_docs = corpus(
        ["<|endoftext|>", " " * 1_200_000 + "x", "it's  \n\n\xa0 12\x1c " * 12_000]
    )
    result = with_token_count(odd_corpus, ranks_path)
    for row in (
        result.collect() + with_token_count(adversarial_docs, ranks_path).collect()
    ):
        assert row.n_tokens == length_of(row.text)
    assert_extra_columns_unchanged(result)


def test_empty_input(corpus):
    histogram = length_histogram(
        with_token_count(corpus([]), vocabulary_path(queries.BYTE_RANKS))
    )
    assert histogram.collect() == []
    assert sort_rows(context_limit_totals(histogram, [8]).collect()) == [(8, 0, 0, 0)]
    assert sort_rows(length_quantiles(histogram, [0.5]).collect()) == [(0.5, None)]


def test_query_counts_every_document(spark, small_dir, documents, length_of):
    result = queries.token_length_histogram(spark, small_dir).select("length", "n_docs")
    assert dict(result.collect()) == Counter(
        length_of(row.text) for row in documents.collect()
    )
