"""Convert raw documents to token ids: filter, deduplicate lines and documents, mix, and encode.

Each stage takes the Spark session, the previous stage's output and the data folder. Every stage
except the last preserves its input columns, including extra ones. Nulls and edge cases are handled
as documented by each operator, and empty input produces empty output.
"""

import hashlib
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, size, when, xxhash64

from alarmsieve.llm import queries
from alarmsieve.llm.documents import NOT_SPACE
from alarmsieve.llm.line_dedup import remove_duplicate_lines
from alarmsieve.llm.mixing import fit_mixture
from alarmsieve.llm.piece_encoding import encode_pieces
from alarmsieve.llm.simhash import drop_near_duplicates
from alarmsieve.llm.staging import materialize
from alarmsieve.llm.topics import with_size_and_topic
from alarmsieve.llm.vocabularies import vocabulary_path
from alarmsieve.runtime import scratch_folder, session_builder
from alarmsieve.sources.versions import VersionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_input_columns(stage: Stage) -> Stage:
    """Make a stage return its input columns, temporarily aliasing extras to avoid collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        indexed_columns = enumerate(docs.columns)
        aliases = [
            name if name in _COLUMNS else f"extra_{i}" for i, name in indexed_columns
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_input_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    model = queries.fit_quality_model(docs, sf_dir)
    return model.score(docs, queries.QUALITY_THRESHOLD).filter("predicted = 1")


@_preserve_input_columns
def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents that become blank."""
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    deduped_df = remove_duplicate_lines(docs, max_edits=1)
    return deduped_df.filter(is_unchanged | col("text").rlike(NOT_SPACE)).withColumn(
        "n_chars", n_chars
    )


@_preserve_input_columns
def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_preserve_input_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target source, language and topic proportions."""
    enriched_df = with_size_and_topic(docs)
    mixture = fit_mixture(
        enriched_df, queries.MIXTURE_TARGETS, queries.MIXTURE_TOKEN_SHARE
    )
    return mixture.draw(enriched_df).filter("selected")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids, followed by the EOS id."""
    encoded_df = encode_pieces(docs, vocabulary_path(queries.PIECE_MODEL))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def _fingerprint_files(df: DataFrame) -> int | None:
    """Hash the path, size and modification time of a table's files without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return df.select(file_hash.alias("mark")).distinct().agg(bit_xor("mark")).first()[0]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each result as Parquet.

    Each stage writes to a versioned folder under ``output``, which defaults to a scratch folder.
    With ``resume``, a stage is skipped if it has already completed there on the same input. Adding,
    removing or modifying any document or label file causes all stages to rerun.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    upstream_ref = f"{_fingerprint_files(docs)} {_fingerprint_files(labels)}"
    for name, stage in STAGES:
        folder = VersionedFolder(spark, f"{output}/{name}")
        tag = f"from-{hashlib.sha256(upstream_ref.encode()).hexdigest()[:12]}"
        current = folder.current()
        if resume and current and current.tag == tag:
            docs = spark.read.parquet(current.path)
            upstream_ref = current.path
        else:
            with folder.new_version(tag) as upstream_ref:
                docs = materialize(stage(spark, docs, sf_dir), upstream_ref)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, logging each stage's output path."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--output", required=True, help="folder of the stages' results")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("alarmsieve").setLevel(logging.INFO)
    run(
        session_builder("corpus").getOrCreate(),
        args.source,
        args.output,
        resume=args.resume,
    )


if __name__ == "__main__":
    main()
