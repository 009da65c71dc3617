"""Round-trip audit of formatted conversations, to detect lost turns and incorrect loss masks."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alarmsieve.llm.arrays import SLICE_BYTES, slice_by_size
from alarmsieve.llm.chat import ChatTemplate, iter_rows
from alarmsieve.llm.encoders import load_encoder
from alarmsieve.llm.vocabularies import broadcast_vocabulary

_PARTS_SCHEMA = (
    "conv_id long, part struct<stretch: long, number: int>, is_whole boolean, n_turns long, "
    "turns string, learned string, formatted_chars long"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def _compute_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Aggregate sorted parts into one row per conversation, streaming one part at a time.

    Rows flagged ``is_whole`` contain precomputed digests instead of text.
    """
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for (
            _,
            _,
            is_whole,
            part_n_turns,
            turns_bytes,
            loss_bytes,
            part_loss_chars,
            part_chars,
        ) in conv_parts:
            turns_hasher.update(turns_bytes)
            loss_hasher.update(loss_bytes)
            n_turns += part_n_turns
            loss_chars += part_loss_chars
            formatted_chars += part_chars
        if not is_whole:
            turns_bytes = turns_hasher.digest()
            loss_bytes = loss_hasher.digest()
        yield conv_id, n_turns, turns_bytes.hex(), loss_chars, loss_bytes.hex(), formatted_chars


def audit_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Summarise each conversation using only its rendered text, token ids and loss mask.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the text, each serialised as role,
    line feed, text and line feed. ``loss_chars`` and ``loss_sha256`` cover the decoded, unescaped
    tokens selected by the mask. ``formatted_chars`` is the length of the rendered text. Text is
    shuffled only for multi-part conversations.
    """
    vocabulary = broadcast_vocabulary(formatted_df.sparkSession, tokenizer_path)
    part_schema = StructType.fromDDL(_PARTS_SCHEMA)
    digest_schema = to_arrow_schema(StructType.fromDDL(_DIGESTS_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or load_encoder(vocabulary.value, template.controls)
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                chunk, decoded_rows = batch[row_slice], []
                for text, ids, mask in zip(
                    chunk["text"].to_pylist(), chunk["ids"], chunk["loss_mask"]
                ):
                    turns = [
                        f"{role}\n{content}\n"
                        for role, content in template.read_turns(text)
                    ]
                    loss_ids = ids.values.filter(mask.values).to_numpy()
                    loss_text = template.unescape(encoder.decode(loss_ids))
                    decoded_rows.append(
                        (len(turns), "".join(turns), loss_text, len(text))
                    )
                passthrough_cols = chunk.select(["conv_id", "part", "is_whole"]).columns
                yield pa.record_batch(
                    [*passthrough_cols, *map(pa.array, zip(*decoded_rows))],
                    part_schema.names,
                )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _compute_digests(iter_rows(batches, "turns"))
        while rows := list(islice(digests, 4096)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=digest_schema
            )

    parts_df = formatted_df.mapInArrow(decode_partition, part_schema).selectExpr(
        "conv_id",
        "part",
        "is_whole",
        "n_turns",
        "if(is_whole, unhex(sha2(turns, 256)), binary(turns)) AS turns",
        "if(is_whole, unhex(sha2(learned, 256)), binary(learned)) AS learned",
        "length(learned) AS loss_chars",
        "formatted_chars",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(hash_partition, _DIGESTS_SCHEMA)
