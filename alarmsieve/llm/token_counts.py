"""Token budget statistics computed from an exact histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of ``T`` tokens has fewer than ``sqrt(2 T) + 1`` distinct
lengths, and suffix sums over those lengths provide totals, quantiles and the number of tokens lost
to truncation at any context limit.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from alarmsieve.functions.columns import named
from alarmsieve.llm.arrays import batch_udf, iter_text_slices
from alarmsieve.llm.documents import utf8_bytes
from alarmsieve.llm.encoders import RankEncoder
from alarmsieve.llm.staging import materialize_to_staging
from alarmsieve.llm.vocabularies import broadcast_vocabulary

_LENGTHS_PER_BUCKET = 4096


def with_token_count(
    docs: DataFrame, ranks_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text using a byte-level BPE rank file.

    Special token strings are encoded as ordinary text. Null or empty text has 0 tokens.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, ranks_path)

    @batch_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = RankEncoder(vocabulary.value)
        for texts in iter_text_slices(batches):
            counts = [
                encoder.count(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
            yield pa.array(counts, pa.int64())

    return docs.withColumn("n_tokens", count_tokens(utf8_bytes(text_col)))


def length_histogram(docs: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Return one row per distinct ``length``, with ``n_docs`` and the suffix sums.

    ``docs_longer`` and ``tokens_longer`` cover strictly longer documents; ``total_docs`` and
    ``total_tokens`` cover the whole corpus. ``quantile`` is the fraction of documents at or below
    this length, and ``truncated_tokens`` is the number of tokens retained with this length as the
    context limit. Up to the next length, each extra token of context retains ``docs_longer`` more.

    Duplicate rows are counted, and null lengths are treated as 0. Empty input returns an empty
    DataFrame.
    """
    length = coalesce(named(length_col).cast("long"), lit(0)).alias("length")
    bins = materialize_to_staging(
        docs.groupBy(length).agg(count("*").alias("n_docs")), "lengths"
    )
    bins = bins.withColumn("band", floor(col("length") / _LENGTHS_PER_BUCKET))
    metrics = {"docs": col("n_docs"), "tokens": col("n_docs") * col("length")}

    def exclusive_cumsum(metric: Column, window_spec) -> Column:
        return F.sum(metric).over(window_spec) - metric

    # Sum within length buckets so that the unpartitioned window only processes one row per bucket.
    bucket_totals = bins.groupBy("band").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    descending_window = Window.orderBy(desc("band"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucket_totals.select(
        "band",
        *(
            exclusive_cumsum(col(name), descending_window).alias(f"{name}_beyond")
            for name in metrics
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"total_{name}")
            for name in metrics
        ),
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("length"))
    suffix_sum_cols = (
        (col(f"{name}_beyond") + exclusive_cumsum(metric, bucket_window)).alias(
            f"{name}_longer"
        )
        for name, metric in metrics.items()
    )
    joined = bins.join(bucket_totals, "band")
    histogram = joined.select(
        "length", "n_docs", *suffix_sum_cols, "total_docs", "total_tokens"
    )
    return histogram.withColumns(
        {
            "quantile": expr("(total_docs - docs_longer) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_longer + length * docs_longer"
            ),
        }
    )


def context_limit_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents, retained tokens and lost tokens for each ``context_limit``."""

    def build_totals_expr(limit: int) -> Column:
        length_over_limit = when(col("length") > limit, col("length"))
        docs_longer, tokens_longer = (
            coalesce(min_by(expr(suffix_sum), length_over_limit), lit(0))
            for suffix_sum in (
                "docs_longer + n_docs",
                "tokens_longer + n_docs * length",
            )
        )
        lost_tokens = tokens_longer - limit * docs_longer
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            docs_longer.alias("truncated_docs"),
            (coalesce(F.max("total_tokens"), lit(0)) - lost_tokens).alias(
                "truncated_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(
        array(*map(build_totals_expr, limits)).alias("answers")
    ).select(inline("answers"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers each ``share`` of documents, or null if none does."""

    def build_quantile_expr(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(1_000_000)
        cumulative_docs = col("total_docs") - col("docs_longer")
        reaches_quantile = (
            cumulative_docs * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        min_length = F.min(when(reaches_quantile, col("length")))
        return struct(
            lit(float(probability)).alias("share"), min_length.alias("length")
        )

    return histogram.agg(
        array(*map(build_quantile_expr, probabilities)).alias("answers")
    ).select(inline("answers"))
