"""Split 64-bit words into segments and enumerate values at a given Hamming distance."""

from dataclasses import dataclass
from itertools import pairwise, product
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, expr, lit

_MASK_CHUNK_BITS = 8


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` consecutive bits in a word, starting at bit ``low``."""

    low: int
    width: int

    @property
    def bits(self) -> range:
        """The bit positions in the segment."""
        return range(self.low, self.low + self.width)

    def of(self, word: Column) -> Column:
        """Clear all bits outside the segment."""
        return word.bitwiseAND(_long_literal(((1 << self.width) - 1) << self.low))


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _long_literal(value: int) -> Column:
    return lit(_to_signed_int64(value)).cast("long")


def split_into_segments(n_bits: int, n_segments: int) -> list[Segment]:
    """Split the lowest ``n_bits`` bits of a word into segments of nearly equal width."""
    if not 1 <= n_segments <= n_bits <= 64:
        raise ValueError("a word has 1 to 64 bits, and a segment has at least one")
    boundaries = (n_bits * i // n_segments for i in range(n_segments + 1))
    return [Segment(low, high - low) for low, high in pairwise(boundaries)]


def hamming_ball_size(n_bits: int, radius: int) -> int:
    """Count the values within Hamming distance ``radius`` of a given value."""
    return sum(comb(n_bits, distance) for distance in range(radius + 1))


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits in which two words differ."""
    return bit_count(left.bitwiseXOR(right))


def _masks_by_weight(bits: list[int]) -> Column:
    """Build an array literal of all masks over a small set of bits, grouped by Hamming weight."""
    masks = [0]
    for bit in bits:
        masks += [mask | 1 << bit for mask in masks]
    groups = (
        ", ".join(
            f"{_to_signed_int64(mask)}L" for mask in masks if mask.bit_count() == weight
        )
        for weight in range(len(bits) + 1)
    )
    return expr("array(" + ", ".join(f"array({group})" for group in groups) + ")")


def with_flip_masks(
    df: DataFrame, bits: range | list[int], distances: range
) -> DataFrame:
    """Explode each row by every ``flips`` mask over ``bits`` with Hamming weight in ``distances``.

    Masks are assembled from 8-bit chunks, so they are streamed regardless of how many there are.
    """
    chunks = [
        list(bits[low : low + _MASK_CHUNK_BITS])
        for low in range(0, len(bits), _MASK_CHUNK_BITS)
    ]
    weight_ranges = (range(min(len(chunk), distances[-1]) + 1) for chunk in chunks)
    weight_splits = [
        split for split in product(*weight_ranges) if sum(split) in distances
    ]
    splits_sql = ", ".join(
        f"array({', '.join(map(str, split))})" for split in weight_splits
    )
    weights = explode(expr(f"array({splits_sql})").cast("array<array<int>>"))
    df = df.select("*", weights.alias("weights"), _long_literal(0).alias("flips"))
    for i, chunk in enumerate(chunks):
        masks = explode(_masks_by_weight(chunk)[col("weights")[i]])
        df = df.withColumn("mask", masks).withColumn("flips", expr("flips | mask"))
    return df.drop("weights", "mask")
