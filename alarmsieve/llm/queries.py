"""Predefined corpus jobs, each taking a Spark session and a data directory.

They apply the operators with production settings to whole tables. Large results, such as texts and
token ids, are reported by their sizes and SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    substring_index,
    to_json,
)

from alarmsieve.llm.documents import utf8_bytes
from alarmsieve.llm.hamming_search import HammingIndex, sign_code
from alarmsieve.llm.line_dedup import remove_duplicate_lines
from alarmsieve.llm.mixing import TemperatureWeights, fit_mixture
from alarmsieve.llm.piece_encoding import encode_pieces
from alarmsieve.llm.quality_classifier import (
    CompressionClassifier,
    fit_compression_classifier,
)
from alarmsieve.llm.quality_rules import apply_quality_rules
from alarmsieve.llm.simhash import near_duplicate_groups
from alarmsieve.llm.staging import session_settings, materialize_to_staging
from alarmsieve.llm.substring_dedup import remove_duplicate_substrings
from alarmsieve.llm.token_counts import length_histogram, with_token_count
from alarmsieve.llm.topics import with_size_and_topic
from alarmsieve.llm.vocabularies import vocabulary_path
from alarmsieve.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"

QUALITY_THRESHOLD = 0.7

# Sample half of all tokens, using square-root weights to flatten each distribution.
MIXTURE_TARGETS = {
    "topic": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.5),
    "source": TemperatureWeights(0.5),
}
MIXTURE_TOKEN_SHARE = 0.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of document ids held out for evaluating the quality classifier."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2)


def fit_quality_model(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_compression_classifier(docs, labels_df.filter(~is_held_out()))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every 50th embedding by Hamming distance on sign bits."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    num_bits = embeddings_df.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes_df = embeddings_df.select(
        "vec_id", sign_code(col("embedding"), num_bits)
    ).toDF("id", "code")
    return HammingIndex(codes_df, num_bits).nearest(
        codes_df.filter("id % 50 = 0"), k=10
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and each context limit's cost."""
    docs = read_corpus_table(spark, data_dir).select("text")
    return length_histogram(with_token_count(docs, vocabulary_path(BYTE_RANKS)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, line cleaning metrics and quality flags."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        "failed_lines.navigation AS n_navigation_lines",
        "failed_lines.boilerplate AS n_boilerplate_lines",
        "failed_lines.punctuation AS n_punctuation_lines",
        "sha2(clean_text, 256) AS clean_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the compression classifier, and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    scored_df = fit_quality_model(docs, data_dir).score(docs, QUALITY_THRESHOLD)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability, fitted by raking, and whether it was sampled."""
    enriched_df = with_size_and_topic(read_corpus_table(spark, data_dir))
    profiles_df = materialize_to_staging(
        enriched_df.select("doc_id", "source", "lang", "topic", "n_tokens"), "profiles"
    )
    return fit_mixture(profiles_df, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE).draw(
        profiles_df
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 400-byte substrings."""
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), window=400
    )
    n_bytes = length(utf8_bytes("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, using Hamming distance <= 2."""
    docs = read_corpus_table(spark, data_dir)
    groups_df = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are within one word edit of an earlier line."""
    deduped_df = remove_duplicate_lines(read_corpus_table(spark, data_dir), max_edits=1)
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return deduped_df.select("doc_id", n_removed, "removed_lines", "text")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with an EOS token, then decode it back to text."""
    docs = read_corpus_table(spark, data_dir)
    model_path = vocabulary_path(PIECE_MODEL)
    # Serializing to JSON avoids allocating an object per id, as joining a string array would.
    comma_separated_ids = substring_index(
        substring_index(to_json("ids"), "[", -1), "]", 1
    )
    space_separated_ids = replace(comma_separated_ids, lit(","), lit(" "))
    # Keep batches small, since each worker also holds the broadcast chunk table in memory.
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}):
        digests_df = encode_pieces(docs, model_path, decode=True).select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(space_separated_ids, 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
        return materialize_to_staging(digests_df, "piece-digests")
