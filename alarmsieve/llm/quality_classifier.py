"""Compression-based quality scoring: good text compresses better with a good-text dictionary.

Two zstandard dictionaries are trained, one on good text and one on bad. A text's *gain* is the
number of bytes the good dictionary saves over the bad one, per byte of text. Platt scaling turns
the gain into a probability; it is fitted on labelled texts held out from dictionary training
(Platt, 1999).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count_if,
    floor,
    length,
    substring,
    transform,
    when,
)

from alarmsieve.functions.columns import named
from alarmsieve.functions.metrics import logistic
from alarmsieve.functions.randomness import shuffle_key
from alarmsieve.llm.arrays import batch_udf, iter_text_slices
from alarmsieve.llm.documents import (
    NOT_SPACE,
    utf8_bytes,
    text_or_empty,
    with_derived_columns,
)
from alarmsieve.runtime import create_local_dataframe
from alarmsieve.settings import DEFAULT_SEED
from alarmsieve.sources import storage
from alarmsieve.sources.versions import VersionedFolder, resolve_data_path

# Compress in blocks; otherwise a long text would match against itself instead of the dictionary.
_BLOCK_BYTES = 1024
_BLOCKS_PER_SAMPLE = 4
_COMPRESSION_LEVEL = 3
_MIN_DICTIONARY_BYTES = 1024
_MAX_DICTIONARY_BYTES = 110 << 10
_MIN_TRAINING_BLOCKS = 8

# Smooth the gain with this many bytes of average text, so short texts do not get extreme scores.
_PRIOR_BYTES = 128

_DICTIONARY_FILES = ("bad.dict", "good.dict")
_CURVE_FILE = "curve.json"

Blocks = Sequence[bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries for bad and good text (at most 110 KiB each) and their calibration parameters."""

    dictionaries: tuple[bytes, bytes] = (b"", b"")
    mean_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``, so later batches are scored consistently."""
        calibration = {
            "mean_gain": self.mean_gain,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        with VersionedFolder(spark, folder).new_version() as path:
            for name, dictionary in zip(_DICTIONARY_FILES, self.dictionaries):
                storage.write_bytes(spark, f"{path}/{name}", dictionary)
            storage.write_json(spark, f"{path}/{_CURVE_FILE}", calibration)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``; raise ``OSError`` if any of its files is missing."""
        path = resolve_data_path(spark, folder)
        dictionaries = (
            storage.read_bytes(spark, f"{path}/{name}") for name in _DICTIONARY_FILES
        )
        return cls(
            tuple(dictionaries), **storage.read_json(spark, f"{path}/{_CURVE_FILE}")
        )

    def bytes_saved(self, texts: Iterable[Iterable[bytes]]) -> np.ndarray:
        """Return how many bytes the good dictionary saves over the bad one on each text's blocks."""
        bad_compressor, good_compressor = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            for dictionary in map(zstandard.ZstdCompressionDict, self.dictionaries)
        )
        saved_bytes = (
            sum(
                len(bad_compressor.compress(block))
                - len(good_compressor.compress(block))
                for block in blocks
            )
            for blocks in texts
        )
        return np.fromiter(saved_bytes, np.int64)

    def gain(self, saved_bytes, text_size):
        """Return the smoothed ratio of bytes saved to text size; accepts arrays or columns."""
        return (saved_bytes + self.mean_gain * _PRIOR_BYTES) / (
            text_size + _PRIOR_BYTES
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability of good quality, and ``predicted``, 1 if >= ``threshold``.

        The score uses the full text and no other column, so identical texts get identical scores.
        Null or blank text scores 0. Empty input returns no rows.
        """

        @batch_udf("long")
        def compute_saved_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                yield pa.array(
                    self.bytes_saved(map(_split_into_blocks, texts.to_pylist()))
                )

        def build_output_columns(saved_bytes: Column) -> dict[str, Column]:
            gain = self.gain(saved_bytes, length(utf8_bytes(text_col)))
            has_words = text_or_empty(text_col).rlike(NOT_SPACE)
            score = when(
                has_words, logistic(self.slope * gain + self.intercept)
            ).otherwise(0.0)
            return {"score": score, "predicted": (score >= threshold).cast("int")}

        return with_derived_columns(
            docs, compute_saved_bytes(utf8_bytes(text_col)), build_output_columns
        )


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _sample_blocks_by_label(
    texts_df: DataFrame, labels_df: DataFrame, sample_size: int, seed: int
) -> list[list[Blocks]]:
    """Sample up to ``sample_size`` texts per label, taking a few evenly spaced blocks from each."""
    sort_key = shuffle_key(seed, "quality sample", "id")

    def take_per_label(df: DataFrame, *tiebreakers: str) -> list:
        bad_df, good_df = (
            df.filter(f"label = {n}").orderBy(sort_key, *tiebreakers).limit(sample_size)
            for n in (0, 1)
        )
        return bad_df.union(good_df).collect()

    sampled_ids_df = create_local_dataframe(
        texts_df.sparkSession, take_per_label(labels_df), "id long, label int"
    )
    num_blocks = ceil(length("bytes") / _BLOCK_BYTES)
    block_indices = (
        floor(num_blocks * i / _BLOCKS_PER_SAMPLE) for i in range(_BLOCKS_PER_SAMPLE)
    )
    blocks = transform(
        array_distinct(array(*block_indices)),
        lambda index: substring(
            "bytes", (index * _BLOCK_BYTES + 1).cast("int"), _BLOCK_BYTES
        ),
    )
    sampled_df = texts_df.join(broadcast(sampled_ids_df), "id").filter(num_blocks > 0)
    blocks_df = sampled_df.select("id", "label", blocks.alias("blocks")).distinct()
    rows = take_per_label(blocks_df, "blocks")
    return [[row.blocks for row in rows if row.label == label] for label in (0, 1)]


def _train_dictionaries(samples: list[list[Blocks]]) -> tuple[bytes, bytes]:
    """Train equal-sized dictionaries, excluding repeated lines as uninformative boilerplate."""
    blocks_by_label = [
        list(dict.fromkeys(block for text in texts for block in text))
        for texts in samples
    ]
    line_counts = Counter(
        line
        for blocks in blocks_by_label
        for block in blocks
        for line in set(block.split(b"\n"))
    )

    def drop_repeated_lines(block: bytes) -> bytes:
        return b"\n".join(line for line in block.split(b"\n") if line_counts[line] == 1)

    blocks_by_label = [
        list(filter(None, map(drop_repeated_lines, blocks)))
        for blocks in blocks_by_label
    ]
    min_label_bytes = min(sum(map(len, blocks)) for blocks in blocks_by_label)
    dict_size = min(min_label_bytes // 4, _MAX_DICTIONARY_BYTES)
    if (
        dict_size < _MIN_DICTIONARY_BYTES
        or min(map(len, blocks_by_label)) < _MIN_TRAINING_BLOCKS
    ):
        # Too little text to train on; zstandard also accepts raw content as a dictionary.
        return tuple(b"".join(blocks)[:min_label_bytes] for blocks in blocks_by_label)
    dictionaries = (
        zstandard.train_dictionary(
            dict_size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        )
        for blocks in blocks_by_label
    )
    return tuple(dictionary.as_bytes() for dictionary in dictionaries)


def _fit_logistic_regression(
    gains: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit slope and intercept of a weighted logistic regression by damped Newton steps."""
    features = np.column_stack([gains, np.ones(len(gains))])
    coefficients = np.zeros(2)
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        coefficients += (
            0.5 * np.linalg.pinv(hessian) @ (features.T @ (weights * (targets - probs)))
        )
    return coefficients.tolist()


def _calibrate(
    model: CompressionClassifier, samples: list[list[Blocks]], class_priors: np.ndarray
) -> CompressionClassifier:
    """Fit the Platt scaling parameters, reweighting the samples to match the class priors."""
    texts = [text for label_texts in samples for text in label_texts]
    label_counts = np.array([len(label_texts) for label_texts in samples])
    weights = np.repeat(class_priors / label_counts, label_counts)
    targets = np.repeat(
        [1 / (label_counts[0] + 2), 1 - 1 / (label_counts[1] + 2)], label_counts
    )
    saved_bytes = model.bytes_saved(texts)
    text_sizes = np.array([sum(map(len, text)) for text in texts])
    model = replace(
        model, mean_gain=float(np.average(saved_bytes / text_sizes, weights=weights))
    )
    slope, intercept = _fit_logistic_regression(
        model.gain(saved_bytes, text_sizes), targets, weights
    )
    return replace(model, slope=slope, intercept=intercept)


def fit_compression_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    max_rows_per_label: int = 4000,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> CompressionClassifier:
    """Fit a classifier on the documents that ``labels_df`` marks as good (1) or bad (0).

    Training uses at most ``max_rows_per_label`` documents per label, sampled by a hash of the id,
    and up to 4 KiB of each. Two thirds train the dictionaries and the rest are used for
    calibration; class priors are computed before sampling.

    Null ids, null labels, ids with conflicting labels and empty texts are excluded from training,
    and duplicate rows count once. If either label has fewer than three texts, including on empty
    input, the model gives every non-blank text the smoothed proportion of good labels as its score.
    """
    texts_df = docs.select(
        named(id_col).cast("long").alias("id"), utf8_bytes(text_col).alias("bytes")
    )
    label = named(label_col).cast("int")
    resolved_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy(named(id_col).cast("long").alias("id"))
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .join(texts_df, "id", "semi")
    )
    label_counts = (
        np.array(
            resolved_labels_df.agg(
                *(count_if(col("label") == n) for n in (0, 1))
            ).first()
        )
        + 1
    )
    samples = _sample_blocks_by_label(
        texts_df, resolved_labels_df, max_rows_per_label, seed
    )
    if min(map(len, samples)) < 3:
        return CompressionClassifier(
            intercept=float(np.log(label_counts[1] / label_counts[0]))
        )
    model = CompressionClassifier(
        _train_dictionaries([texts[len(texts) // 3 :] for texts in samples])
    )
    return _calibrate(
        model,
        [texts[: len(texts) // 3] for texts in samples],
        label_counts / label_counts.sum(),
    )
