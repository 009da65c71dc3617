"""Small corpus fixtures. All texts in this folder are synthetic test data."""

import pytest

from alarmsieve.llm.queries import read_corpus_table
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture
def corpus(table):
    """Return a factory that builds documents from texts (ids from 0) or ``(id, text)`` pairs."""

    def build_corpus(rows):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return table("doc_id long, text string", pairs)

    return build_corpus


@pytest.fixture
def odd_corpus(corpus):
    """Edge-case rows with extra columns whose names collide with those the operators use."""
    return corpus(EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return read_corpus_table(spark, small_dir)
