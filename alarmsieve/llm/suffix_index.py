"""An incremental index of sorted suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

The arrays are sparse (Grabowski and Raniszewski, 2015). Each window of ``window`` bytes is sampled
at one suffix, its minimizer. The minimizer depends only on the window's content, so equal windows
select the same offset, and adjacent windows usually share one. About two suffixes per window length
are kept, and no full-window match is missed. Suffixes are sorted by their first ``depth`` bytes.

Each suffix is a row with ``prefix`` and ``place`` columns. ``place`` identifies the ``document``
and the run of windows that share the minimizer: ``start`` is the offset of the first window,
``lead`` is the suffix's offset from ``start``, and ``windows`` is the number of windows in the run.
In periodic text, ``repeats`` counts consecutive occurrences of the same run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, least

from alarmsieve.llm.arrays import (
    SLICE_BYTES,
    slice_by_size,
    as_byte_buffer,
    to_struct_array,
)
from alarmsieve.llm.salting import explode_salts, salted, collect_salts
from alarmsieve.llm.staging import (
    read_bucketed,
    get_shuffle_partitions,
    materialize,
    write_bucketed,
)
from alarmsieve.runtime import scratch_folder
from alarmsieve.settings import require
from alarmsieve.sources import storage
from alarmsieve.sources.versions import VersionedFolder

DOCUMENT_KEY_TYPE = "struct<id: long, version: long>"
_LOCATION_TYPE = f"struct<document: {DOCUMENT_KEY_TYPE}, start: int, lead: int, windows: int, repeats: int>"
_SUFFIX_SCHEMA = f"prefix binary, place {_LOCATION_TYPE}"
_MANIFEST_FILE = "index.json"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_PASS = 1 << 15


def _select_minimizers(data: np.ndarray, window: int, depth: int) -> np.ndarray:
    """For each window, return the offset of the leftmost suffix whose leading bytes hash lowest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    leading_bytes = np.ndarray(len(data) - depth + 1, "<u8", padded, strides=1)
    ranks = (leading_bytes << np.uint64(8 * max(8 - depth, 0))) * _HASH_MULTIPLIER
    ranks &= ~_LOW_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    num_candidates = window - depth + 1
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        num_covered += step
    return (ranks & _LOW_32_BITS_MASK).view(np.int64)


def _minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, depth: int
) -> np.ndarray:
    """Return the row index, start, lead and length of each run of windows sharing a minimizer."""
    minimizers = np.empty(len(data) - window + 1, np.int32)
    for chunk_start in range(0, len(minimizers), _WINDOWS_PER_PASS):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_PASS + window - 1]
        minimizers[chunk_start : chunk_start + _WINDOWS_PER_PASS] = (
            _select_minimizers(chunk, window, depth) + chunk_start
        )
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    starts = np.union1d(change_points, offsets[offsets < len(minimizers)])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)), offsets[row_indices + 1] - window + 1
    )
    return np.stack([row_indices, starts, minimizers[starts] - starts, stops - starts])[
        :, stops > starts
    ]


def _collapse_periodic_runs(
    text: bytes, runs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive runs with identical bytes, and return the runs with their repeat counts."""
    row_indices, starts, _, lengths = runs
    is_repeat = np.append(
        False, (row_indices[1:] == row_indices[:-1]) & (lengths[1:] == lengths[:-1])
    )
    is_repeat[is_repeat] = [
        text[start : start + length + window - 1]
        == text[start - length : start + window - 1]
        for start, length in zip(
            starts[is_repeat].tolist(), lengths[is_repeat].tolist()
        )
    ]
    first_indices = np.flatnonzero(~is_repeat)
    return runs[:, first_indices], np.diff(first_indices, append=len(row_indices))


def sample_suffixes(texts: DataFrame, window: int, depth: int) -> DataFrame:
    """Sample minimizer suffixes from (``document``, ``bytes``) rows at least ``window`` bytes long."""
    if not 1 <= depth <= window:
        raise ValueError("depth must lie between 1 and the window length")

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                np.diff(as_byte_buffer(batch["bytes"])[1]), SLICE_BYTES
            ):
                data, offsets = as_byte_buffer(batch["bytes"][chunk])
                text = data.tobytes()
                runs, repeats = _collapse_periodic_runs(
                    text, _minimizer_runs(data, offsets, window, depth), window
                )
                row_indices, starts, leads, lengths = runs
                prefixes = [
                    text[start : start + depth] for start in (starts + leads).tolist()
                ]
                locations = to_struct_array(
                    document=batch["document"][chunk].take(row_indices),
                    start=np.int32(starts - offsets[row_indices]),
                    lead=np.int32(leads),
                    windows=np.int32(lengths),
                    repeats=np.int32(repeats),
                )
                yield pa.record_batch(
                    {"prefix": pa.array(prefixes, pa.binary()), "place": locations}
                )

    eligible_texts = texts.filter(F.length("bytes") >= window).select(
        "document", "bytes"
    )
    return eligible_texts.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA)


@dataclass(frozen=True)
class Level:
    """A suffix array covering ``batches`` batches, where ``batches`` is a power of two."""

    batches: int
    suffixes: DataFrame


class SuffixIndex:
    """Indexes batches of suffixes and finds those that share a prefix with another indexed suffix.

    Each level is a sorted, bucketed table deduplicated by prefix. Only the first suffix per prefix
    is stored, since the others are already recorded as matches. Buckets therefore stay balanced no
    matter how often a passage repeats, and scans and merges run as bucketed joins with no shuffle.
    After ``n`` batches there is one level for each set bit of ``n``.

    If ``folder`` is given, the index is persisted and a later session can resume from it, even with
    a different number of shuffle partitions. A batch is committed only once it is fully written, so
    a job can safely be interrupted at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window: int = 400,
        depth: int = 48,
    ) -> None:
        self.window = window
        self.depth = min(depth, window)
        folder = storage.qualify_path(
            spark, folder or scratch_folder(spark, "suffix-index")
        )
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)
        self._layout = {
            "window": self.window,
            "depth": self.depth,
            "shards": get_shuffle_partitions(spark),
        }
        versions = self._folder.versions()
        if versions:
            self._layout = storage.read_json(
                spark, f"{versions[-1].path}/{_MANIFEST_FILE}"
            )
            is_compatible = (self._layout["window"], self._layout["depth"]) == (
                self.window,
                self.depth,
            )
            require(
                is_compatible,
                f"the index in {folder} was built with other settings: {self._layout}",
            )
        # Each level is stored in the version directory of the last batch it covers.
        n = len(versions)
        level_sizes = (
            1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1
        )
        self.levels = [
            self._level(versions[n - n % size - 1].path, size) for size in level_sizes
        ]

    @property
    def batch_names(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [version.tag for version in self._folder.versions()]

    @property
    def matches(self) -> DataFrame:
        """The ``place`` of every matched suffix. May contain duplicates."""
        paths = (f"{version.path}/matches" for version in self._folder.versions())
        return self._spark.read.schema(f"place {_LOCATION_TYPE}").parquet(*paths)

    def add(self, suffixes: DataFrame, batch_name: str = "") -> None:
        """Sort a batch, match it against every level, and merge levels of equal size."""
        salted_suffixes = salted(suffixes, "place")
        has_duplicates = (F.sum("place.repeats") > 1).alias("tied")
        first_per_prefix = salted_suffixes.groupBy("prefix").agg(
            F.min("place").alias("place"), has_duplicates, collect_salts()
        )
        levels = list(self.levels)
        with self._folder.new_version(batch_name) as path:
            new_level = self._written(first_per_prefix, path, 1)
            suffix_array = self._spark.read.schema(first_per_prefix.schema).parquet(
                f"{path}/level-1"
            )
            duplicate_prefixes = explode_salts(
                suffix_array.filter("tied").drop("place")
            )
            batch_matches = salted_suffixes.join(
                duplicate_prefixes, ["prefix", "salt"], "semi"
            ).select("place")
            level_matches = (self._merge_scan(new_level, level) for level in levels)
            materialize(
                reduce(DataFrame.unionByName, level_matches, batch_matches),
                f"{path}/matches",
            )
            while levels and levels[-1].batches == new_level.batches:
                new_level = self._written(
                    self._merged(levels.pop(), new_level), path, 2 * new_level.batches
                )
            storage.write_json(self._spark, f"{path}/{_MANIFEST_FILE}", self._layout)
        self.levels = [*levels, new_level]

    def _level(self, path: str, num_batches: int) -> Level:
        level_path = f"{path}/level-{num_batches}"
        num_buckets = self._layout["shards"]
        return Level(
            num_batches,
            read_bucketed(
                self._spark, level_path, _SUFFIX_SCHEMA, "prefix", num_buckets
            ),
        )

    def _written(self, suffixes: DataFrame, path: str, num_batches: int) -> Level:
        write_bucketed(
            suffixes, f"{path}/level-{num_batches}", "prefix", self._layout["shards"]
        )
        return self._level(path, num_batches)

    @staticmethod
    def _side_by_side(left: Level, right: Level, how: str) -> DataFrame:
        right_suffixes = right.suffixes.withColumnRenamed("place", "other_place")
        return left.suffixes.join(right_suffixes.hint("merge"), "prefix", how)

    def _merge_scan(self, new_level: Level, old_level: Level) -> DataFrame:
        locations = explode(array("place", "other_place")).alias("place")
        return self._side_by_side(new_level, old_level, "inner").select(locations)

    def _merged(self, old_level: Level, new_level: Level) -> DataFrame:
        first_location = least("place", "other_place").alias("place")
        return self._side_by_side(old_level, new_level, "full").select(
            "prefix", first_location
        )
