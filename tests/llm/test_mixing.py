import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from alarmsieve.llm import mixing, queries
from alarmsieve.llm.mixing import TemperatureWeights, Weights, fit_mixture, rake
from alarmsieve.llm.topics import with_size_and_topic
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_unchanged, sort_rows


@pytest.fixture
def skewed(spark):
    """Return documents where one source has half the rows and language depends on source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'web', elt(int(id % 3) + 1, 'books', 'code', 'news')) AS source",
        "if(pmod(hash(id), 10) < if(id % 2 = 0, 8, 5), 'en', if(id % 5 = 0, NULL, 'de')) AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "pmod(hash(id, 2), 200) + 1 AS n_tokens",
    )


def compute_shares(df, column, weight_column="probability"):
    weighted_tokens = F.sum(col("n_tokens") * col(weight_column).cast("double"))
    tokens_by_value = dict(df.groupBy(column).agg(weighted_tokens).collect())
    total_tokens = sum(tokens_by_value.values())
    return {value: tokens / total_tokens for value, tokens in tokens_by_value.items()}


def tempered_shares(docs, column, exponent, token_share):
    """Compute temperature-scaled shares by bisection, capped at each value's available tokens."""
    input_shares = compute_shares(docs.withColumn("all", lit(1)), column, "all")
    available = np.array(list(input_shares.values()))
    low = 0.0
    high = 1.0
    for _ in range(60):
        scale = (low + high) / 2
        allocated = np.minimum(scale * available**exponent, available)
        low, high = (scale, high) if allocated.sum() < token_share else (low, scale)
    return dict(zip(input_shares, allocated / token_share))


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([40.0, 10, 20, 30])
    rows, columns = np.divmod(np.arange(4), 2)
    a, b, c, d = tokens * rake(
        tokens, [rows, columns], [np.array([5.0, 15]), np.array([10.0, 10])]
    )
    assert [a + b, a + c, d + c, a * d / (b * c)] == pytest.approx([5, 10, 15, 6])


def test_sample_matches_three_marginals_regardless_of_partitioning(skewed):
    target_shares = {
        "source": {"web": 0.4, "books": 0.3, "code": 0.3, "news": 0.0},
        "lang": {"en": 0.5, "de": 0.4, None: 0.1},
        "topic": {0: 0.5, 1: 0.25, 2: 0.25},
    }
    mixture = fit_mixture(
        skewed, {name: Weights(shares) for name, shares in target_shares.items()}, 0.4
    )
    sample_df = mixture.draw(skewed)
    for column, target in target_shares.items():
        assert compute_shares(sample_df, column) == pytest.approx(target, abs=1e-7)
        assert compute_shares(sample_df, column, "selected") == pytest.approx(
            target, abs=0.015
        )
    agg_exprs = "sum(n_tokens * probability) / sum(n_tokens)", "max(probability)"
    token_share, max_probability = sample_df.selectExpr(*agg_exprs).first()
    assert (token_share, max_probability) == pytest.approx((0.4, 1))
    assert mixture.draw(skewed.repartition(7)).exceptAll(sample_df).isEmpty()


def test_underrepresented_value_is_fully_sampled_and_shortfall_is_reported(
    spark, skewed
):
    mixture = fit_mixture(skewed, {"source": Weights({"books": 9}, rest=1)}, 0.5)
    rest, books = mixture.report(spark).collect()
    assert pytest.approx(books.expected_tokens) == books.tokens < books.target_tokens
    assert rest.expected_tokens + books.tokens == pytest.approx(
        (rest.tokens + books.tokens) / 2
    )


def test_each_long_tail_value_matches_its_target_share(skewed):
    docs = skewed.withColumn(
        "source", expr("if(source = 'web', source, string(doc_id))")
    )
    sample_df = fit_mixture(docs, {"source": TemperatureWeights(0.9)}, 0.3).draw(docs)
    assert compute_shares(sample_df, "source") == pytest.approx(
        tempered_shares(docs, "source", 0.9, 0.3)
    )


def test_small_sources_are_fully_sampled_alongside_many_large_sources(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "id AS source", "if(id < 100, 1000000, 10000) AS n_tokens"
    )
    rows = (
        fit_mixture(docs, {"source": TemperatureWeights()})
        .draw(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.probability for row in rows] == pytest.approx([0.455] * 100 + [1] * 900)


def test_sample_matches_three_high_cardinality_marginals(skewed):
    high_cardinality_columns = {
        name: expr(f"int(sqrt(pmod(hash(doc_id, '{name}'), 90000) + 2500))")
        for name in queries.MIXTURE_TARGETS
    }
    docs = skewed.withColumns(high_cardinality_columns)
    sample_df = fit_mixture(docs, queries.MIXTURE_TARGETS).draw(docs)
    for column in high_cardinality_columns:
        assert compute_shares(sample_df, column) == pytest.approx(
            tempered_shares(docs, column, 0.5, 0.5)
        )


@pytest.mark.parametrize(
    ("targets", "token_share"),
    [
        ({"n_tokens": TemperatureWeights(0.2)}, 0.7),
        (
            {
                "topic": Weights({0: 2, 1: 0, 7: 1}, rest=1),
                "lang": TemperatureWeights(),
            },
            0.1,
        ),
    ],
)
def test_join_based_raking_matches_in_memory_raking(
    skewed, monkeypatch, targets, token_share
):
    def compute_probabilities():
        sample_df = fit_mixture(skewed, targets, token_share).draw(skewed)
        return sample_df.toArrow().sort_by("doc_id")["probability"].to_numpy()

    expected = compute_probabilities()
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 1)
    monkeypatch.delattr(mixing, "_raked_in_memory")
    np.testing.assert_allclose(compute_probabilities(), expected, rtol=0, atol=1e-9)


def test_topic_is_derived_from_most_frequent_long_word(corpus):
    texts = [
        "Volcanoes erupting, volcanoes",
        "a a a volcanoes",
        "erupting, a b c",
        "a b c",
        None,
    ]
    rows = with_size_and_topic(corpus(texts), topics=1000).collect()
    assert [row.n_tokens for row in rows] == [3, 4, 4, 3, 0]
    assert rows[0].topic == rows[1].topic != rows[2].topic
    assert rows[3].topic is rows[4].topic is None


def test_edge_case_rows(odd_corpus):
    docs = with_size_and_topic(odd_corpus).withColumn(
        "n_tokens", expr("nullif(n_tokens, 0)")
    )
    sample_df = fit_mixture(
        docs, {"topic": TemperatureWeights(), "with.dot": TemperatureWeights()}
    ).draw(docs)
    rows = sample_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.probability <= 1 for row in rows
    )
    assert (
        len({(row.probability, row.selected) for row in rows if row.doc_id == 4}) == 1
    )
    assert_extra_columns_unchanged(sample_df)


def test_empty_input(corpus):
    docs = with_size_and_topic(corpus([]))
    assert fit_mixture(docs, {"topic": TemperatureWeights()}).draw(docs).collect() == []


def test_query_applies_temperature_scaling_to_every_marginal(spark, medium_dir):
    sample_df = queries.source_mixture(spark, medium_dir).withColumn("all", lit(1))
    doc_ids_df = queries.read_corpus_table(spark, medium_dir).select("doc_id")
    assert sort_rows(sample_df.select("doc_id").collect()) == sort_rows(
        doc_ids_df.collect()
    )
    for column in queries.MIXTURE_TARGETS:
        weights = {
            value: share**0.5
            for value, share in compute_shares(sample_df, column, "all").items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_shares(sample_df, column) == pytest.approx(target, abs=0.005)
