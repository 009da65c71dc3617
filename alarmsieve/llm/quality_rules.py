"""Filter low-quality lines, then reject documents that lose too much text (Penedo et al., 2023).

A rule maps a line column to a boolean column that is true when the line fails the check.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from alarmsieve.llm.arrays import (
    batch_udf,
    to_struct_array,
    iter_text_slices,
    split_words,
)
from alarmsieve.llm.documents import (
    NOT_SPACE,
    evaluate_once,
    text_or_empty,
    with_derived_columns,
)

LineRule = Callable[[Column], Column]

# Menu and pagination phrases, matched against a whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)

# Legal notice and site banner phrases, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_MAX_MENU_ITEM_CHARS = 30
_MAX_NOTICE_CHARS = 200
_MAX_MARK_SHARE, _MIN_MARKS = 0.1, 4


def _count(characters: str, text: Column) -> Column:
    return regexp_count(text, lit(f"[{characters}]"))


def is_navigation(line: Column) -> Column:
    """Flag a line that is a common navigation phrase or has three or more short delimited items."""
    num_separators = _count("|»›•·", line)
    is_menu = (num_separators >= 2) & (
        length(line) / (num_separators + 1) <= _MAX_MENU_ITEM_CHARS
    )
    return is_menu | line.rlike(rf"(?i)^\W*+({'|'.join(NAVIGATION_PHRASES)})\W*+$")


def is_boilerplate(line: Column) -> Column:
    """Flag a short line with a boilerplate phrase; a full paragraph may use one legitimately."""
    has_phrase = line.rlike(f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    return (length(line) <= _MAX_NOTICE_CHARS) & has_phrase


def is_badly_punctuated(line: Column) -> Column:
    """Flag a line with no sentence-ending punctuation or with too many symbols."""
    has_sentence_end = line.rlike(r"""[。！？]|[.!?…]["'”’»)\]]*+(?!\S)""")
    max_symbols = greatest(lit(_MIN_MARKS - 1), _MAX_MARK_SHARE * length(line))
    return ~has_sentence_end | (_count("!?#*$%&<>=~^{}", line) > max_symbols)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def _word_counts(texts: pa.Array) -> pa.StructArray:
    """Count each text's words, their code points, and the words in its repeated trigrams."""
    words, row_indices = split_words(texts)
    encoded = pc.dictionary_encode(words)
    codes = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    # Factorizing after each word keeps trigram keys collision-free and within 64 bits.
    word_keys = pd.factorize(row_indices * vocab_size + codes)[0]
    trigram_keys = (
        pd.factorize(word_keys[:-2] * len(word_keys) + word_keys[1:-1])[0]
        * len(word_keys)
        + word_keys[2:]
    )
    repeat_starts = np.flatnonzero(pd.Index(trigram_keys).duplicated(keep=False))
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(3)] = True

    def sum_per_text(weights=None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    char_counts = sum_per_text(pc.utf8_length(words).to_numpy())
    return to_struct_array(
        n_words=sum_per_text(),
        word_chars=char_counts,
        n_repeat_words=sum_per_text(repeat_mask),
    )


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five counts computed over the full text, all 0 for null or empty text.

    The columns are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters in ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, the words in any trigram that occurs more than once.
    """

    @batch_udf("n_words long, word_chars long, n_repeat_words long")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_word_counts, iter_text_slices(batches))

    text = text_or_empty(text_col)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return with_derived_columns(
        docs,
        count_words(text),
        lambda counts: {
            "n_words": counts["n_words"],
            "word_chars": counts["word_chars"],
            "n_symbols": _count("#*$%&|<>", text).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "n_repeat_words": counts["n_repeat_words"],
        },
    )


def clean_lines(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the text without lines that fail a rule; blank lines are preserved.

    Also adds ``failed_lines``, which counts each removed line under the first rule it fails, and
    ``lost_share``, the fraction of characters removed, excluding newlines. Null text is treated as
    empty and has nothing removed.
    """

    def check_line(line: Column) -> Column:
        failed_rule = when(~line.rlike(NOT_SPACE), lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return struct(line.alias("line"), failed_rule.alias("failure"))

    def count_chars(lines: Column) -> Column:
        return length(array_join(lines["line"], ""))

    def build_output_columns(lines: Column) -> dict[str, Column]:
        passed = F.filter(lines, lambda line: line["failure"].isNull())
        failed = F.filter(lines, lambda line: line["failure"].isNotNull())
        other_failures = {name: array_remove(failed["failure"], name) for name in rules}
        failure_counts = (
            (size(failed) - size(remaining)).alias(name)
            for name, remaining in other_failures.items()
        )
        return {
            "clean_text": array_join(passed["line"], "\n"),
            "failed_lines": struct(*failure_counts),
            "lost_share": count_chars(failed) / greatest(count_chars(lines), lit(1)),
        }

    lines = transform(split(text_or_empty(text_col), "\n"), check_line)
    return with_derived_columns(docs, evaluate_once(lines), build_output_columns)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    *,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns from ``with_text_statistics`` and ``clean_lines``, plus two quality flags.

    ``base_failed`` is true if the original text is too short or too repetitive, which includes null
    and empty text. ``kept`` is true if the text passes both checks and cleaning removes at most
    ``max_lost_share`` of it. Results depend only on each row's text, so duplicate rows get identical
    results. Empty input returns no rows.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        clean_lines(with_text_statistics(docs, text_col), rules, text_col)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("lost_share") <= max_lost_share))
    )
