import random

import duckdb
import pytest

from alarmsieve.llm import queries
from alarmsieve.llm.quality_rules import apply_quality_rules, clean_lines
from alarmsieve.llm.queries_sql import TEXT_STATISTICS_SQL
from tests.llm.corpora import assert_extra_columns_unchanged, sort_rows, generate_text


def assert_statistics_match_sql(result, docs):
    connection = duckdb.connect().register(
        "documents", docs.select("doc_id", "text").toArrow()
    )
    expected = connection.execute(TEXT_STATISTICS_SQL).fetchall()
    column_names = [column[0] for column in connection.description]
    assert sort_rows(result.select(*column_names).collect()) == sort_rows(expected)


def test_lines_are_flagged_by_expected_rule(corpus):
    expected_rule_by_line = {
        "A plain sentence.": None,
        "He said “so it is.” 10.0.0.1": None,
        "Really? Yes!": None,
        "这是一句话。还有": None,
        " \t": None,
        f"{generate_text(0, 60)} as the privacy policy says.": None,
        "Home | News | Contact.": "navigation",
        "» Back to top «": "navigation",
        "© 2024. All Rights Reserved.": "boilerplate",
        "version 1.2 of the thing": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
    }
    for row in clean_lines(corpus(list(expected_rule_by_line))).collect():
        failed_rules = [
            name for name, count in row.failed_lines.asDict().items() if count
        ]
        rule = expected_rule_by_line[row.text]
        assert (failed_rules, row.clean_text) == (
            ([rule], "") if rule else ([], row.text)
        )


def test_rejects_documents_that_exceed_removal_threshold_or_fail_base_rules(corpus):
    body = f"{generate_text(0, 200)}"[:699] + "."
    menu = generate_text(1, 100)
    texts = [
        f"{body}\n\n{menu[:300]}",
        f"{body}\n\n{menu[:301]}",
        "Short.",
        "so it goes. " * 30,
    ]
    rows = apply_quality_rules(corpus(texts)).collect()
    assert [row.base_failed for row in rows] == [False, False, True, True]
    assert [row.kept for row in rows] == [True, False, False, False]
    assert (rows[0].clean_text, rows[0].lost_share) == (f"{body}\n", pytest.approx(0.3))


def test_statistics_match_sql_on_repetitive_texts(corpus):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "𝔘|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    docs = corpus(
        ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    )
    assert_statistics_match_sql(apply_quality_rules(docs), docs)


def test_edge_case_rows(odd_corpus, corpus):
    result = apply_quality_rules(odd_corpus)
    assert sort_rows(result.filter("kept").select("doc_id").collect()) == sort_rows(
        [(4,), (4,), (5,), (5,), (None,), (2**63 - 2,)]
    )
    assert_extra_columns_unchanged(result)
    renumbered_docs = corpus([row.text for row in odd_corpus.collect()])
    assert_statistics_match_sql(apply_quality_rules(renumbered_docs), renumbered_docs)


def test_empty_input(corpus):
    assert apply_quality_rules(corpus([])).collect() == []


def test_query_matches_sql_and_labels(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir)
    assert_statistics_match_sql(result, queries.read_corpus_table(spark, medium_dir))
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = result.join(labels_df, "doc_id").filter("NOT base_failed").collect()
    assert sum(row.kept == row.quality for row in rows) / len(rows) >= 0.99
