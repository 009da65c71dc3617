"""Render conversations with a chat template, tokenize them, and build loss masks.

Each conversation is rendered in full and tokenized once, with character offsets. The spans of the
turns to train on are then mapped to tokens by binary search, so the masks align with the tokens
the model sees.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alarmsieve.llm.arrays import SLICE_BYTES, slice_by_size
from alarmsieve.llm.documents import text_or_empty
from alarmsieve.llm.encoders import load_encoder
from alarmsieve.llm.staging import get_shuffle_partitions
from alarmsieve.llm.vocabularies import broadcast_vocabulary

Turn = tuple[str, str]
Span = tuple[str, int, int]

_FORMATTED_SCHEMA = (
    "conv_id long, part struct<stretch: long, number: int>, is_whole boolean, n_turns int, "
    "text string, ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that delimit turns. Each is encoded as a single token.

    Text and role names are escaped by doubling backslashes and inserting a backslash after the
    first character of any control token. This prevents turn injection and is fully reversible.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    """Opening and closing delimiters for each role's turns."""
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    """Delimiters for any other role: before the name, between name and text, and after the text."""

    def __post_init__(self) -> None:
        controls = self.controls
        openers = [opener for opener, *_ in (*self.roles.values(), self.other_role)]
        has_overlap = any(
            other.startswith(control[offset:]) or control[offset:].startswith(other)
            for control in controls
            for other in controls
            for offset in range(control == other, len(control))
        )
        if has_overlap or len(set(openers)) < len(openers):
            raise ValueError(
                "control strings must not overlap, and each role needs its own opener"
            )
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """Return the distinct control tokens."""
        delimiters = (delimiter for pair in self.roles.values() for delimiter in pair)
        return list(dict.fromkeys([*delimiters, *self.other_role]))

    def render(
        self, turns: Iterable[Turn], reserved: Iterable[str] = ()
    ) -> tuple[str, list[Span]]:
        """Return the rendered turns and a (role, start, stop) span for each turn's text.

        Tokens in ``reserved`` are escaped along with the control tokens.
        """
        controls = {*self.controls, *reserved}

        def escape(text: str) -> str:
            text = text.replace("\\", "\\\\")
            for control in sorted(controls):
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
            return text

        segments, spans, offset = [], [], 0
        for role, text in turns:
            before_name, after_name, after_text = self.other_role
            delimiters = self.roles.get(role)
            opener, closer = delimiters or (
                before_name + escape(role) + after_name,
                after_text,
            )
            segments.append(opener + escape(text) + closer)
            spans.append(
                (role, offset + len(opener), offset + len(segments[-1]) - len(closer))
            )
            offset += len(segments[-1])
        return "".join(segments), spans

    @staticmethod
    def unescape(text: str) -> str:
        """Unescape a text, or a concatenation of escaped texts."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, rendered: str) -> Iterator[Turn]:
        """Parse a rendered conversation back into (role, text) turns."""
        segments = re.split(f"({'|'.join(map(re.escape, self.controls))})", rendered)
        role_by_opener = {opener: role for role, (opener, _) in self.roles.items()}
        for i in range(1, len(segments), 2):
            if segments[i] in role_by_opener:
                yield role_by_opener[segments[i]], self.unescape(segments[i + 1])
            elif segments[i] == self.other_role[0]:
                yield self.unescape(segments[i + 1]), self.unescape(segments[i + 3])


def loss_mask(offsets: ArrayLike, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span; both inputs are sorted character ranges."""
    starts, stops = np.ascontiguousarray(np.transpose(offsets), np.int64)
    mask = np.zeros(len(starts), bool)
    for start, stop in spans:
        mask[stops.searchsorted(start, "right") : starts.searchsorted(stop, "left")] = (
            True
        )
    return mask


def iter_rows(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[tuple]:
    """Iterate over the rows of Arrow batches, converting a bounded amount of text at a time."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[text_col]).to_numpy(), SLICE_BYTES
        ):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def _batch_by_size(items: Iterable, size_fn, limit: int) -> Iterator[list]:
    """Batch consecutive items, emitting each batch once its total size reaches the limit."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _partition_by_turn_range(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Partition turns by conversation and turn range (``stretch``), and sort within partitions.

    If a conversation has only one range, that range starts with a sentinel row with a null role.
    """
    turn_number = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    utf8_cols = (
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    df = turns_df.select(
        col("conv_id").cast("long"), turn_number.alias("turn"), *utf8_cols
    )
    df = df.withColumn("stretch", expr(f"turn div {int(turns_per_part)}"))
    range_bounds = F.min("stretch").alias("stretch"), F.max("stretch").alias("last")
    single_range_df = df.groupBy("conv_id").agg(*range_bounds).where("stretch = last")
    sentinels_df = single_range_df.selectExpr("conv_id", "stretch", "'' AS text")
    return (
        df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition(
            get_shuffle_partitions(turns_df.sparkSession), "conv_id", "stretch"
        )
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
        .select("conv_id", "stretch", "role", "text")
    )


def _parts(
    range_turns: Iterator[Turn], chars_per_part: int
) -> Iterator[tuple[int, bool, list[Turn]]]:
    """Split a turn range into numbered parts, flagging a part that is the whole conversation."""
    first = next(range_turns)
    is_single_range = first[0] is None
    turns = range_turns if is_single_range else chain([first], range_turns)
    parts = _batch_by_size(turns, lambda turn: len(turn[1]) + 1, chars_per_part)
    for part_number, (part, next_part) in enumerate(pairwise(chain(parts, [None]))):
        yield part_number, is_single_range and part_number == 0 and next_part is None, part


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    learned_roles: Collection[str] = ("assistant",),
    learn_closer: bool = False,
    turns_per_part: int = 1024,
    chars_per_part: int = 1 << 19,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, ``n_turns``, the rendered ``text``, its token ``ids`` and their
    ``loss_mask``. The mask selects the text of turns from ``learned_roles``; with ``learn_closer``
    it also selects their end-of-turn tokens, so the model learns to stop. ``tokenizer_path`` points
    to a byte-level rank file, which is fastest, or the JSON file of any tokenizer.

    Each conversation produces one row, flagged ``is_whole``, unless it exceeds ``turns_per_part``
    turn numbers or ``chars_per_part`` characters. In that case it is split at turn boundaries and
    distributed across tasks. No token crosses a turn delimiter, so concatenating the rows in
    ``part`` order exactly reproduces the text, ids and mask of the full conversation.

    Turns are sorted by number (nulls last), then by role and text; duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input produces empty output.
    """
    vocabulary = broadcast_vocabulary(turns_df.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for (conv_id, range_id), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            encoder = encoder or load_encoder(vocabulary.value, template.controls)
            for part_number, is_whole, part in _parts(
                (row[2:] for row in rows), chars_per_part
            ):
                text, spans = template.render(part, encoder.reserved)
                ids, offsets = encoder.encode(text)
                loss_spans = [
                    (start, stop + learn_closer)
                    for role, start, stop in spans
                    if role in learned_roles
                ]
                mask = loss_mask(offsets, loss_spans)
                yield conv_id, (range_id, part_number), is_whole, len(
                    part
                ), text, ids, mask

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_size(
            iter_examples(batches), lambda row: len(row[4]), SLICE_BYTES
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return _partition_by_turn_range(turns_df, turns_per_part).mapInArrow(
        format_partition, schema
    )
