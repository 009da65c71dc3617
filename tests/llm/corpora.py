"""Synthetic texts and assertions shared by all operator tests."""

import random

CONFLICTING_COLUMN_NAMES = [
    "document",
    "bytes",
    "salt",
    "count",
    "place",
    "line",
    "row",
    "repeated",
    "_value",
    "_FOUND",
    "_spans",
    "_slots",
    "_removed",
    "_document",
    "with.dot",
]


def generate_text(seed, n_words, vocab_size=5000):
    """Generate a seeded random text of ``n_words`` words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}é"[: rng.randint(3, 6)] for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, generate_text(1, 120) + "."),
    (4, generate_text(1, 120) + "."),
    (5, generate_text(2, 120) + "."),
    (5, generate_text(3, 120) + "."),
    (None, generate_text(4, 120) + "."),
    (None, None),
    (-(2**63), "\x00 𝔘𝔫𝔦  ▁  İ"),
    (2**63 - 2, generate_text(5, 120_000) + "."),
    (6, "a" * 200_000),
]


def sort_rows(rows):
    """Return rows as tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted((tuple(row) for row in rows), key=repr)


def assert_extra_columns_unchanged(result_df):
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]
