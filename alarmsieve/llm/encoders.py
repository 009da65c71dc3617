"""Tokenizers that also tell where each token lies in its text, loaded inside tasks."""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from alarmsieve.llm.arrays import lengths_to_offsets

# How byte-level BPE cuts a text before merging. The branch for trailing white space changes no cut;
# it spares the matcher from backtracking through a long run.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"
)

_END_OF_TEXT = "<|endoftext|>"
_WHITESPACE_END = regex.compile(r"\p{White_Space}\P{White_Space}")
_PART_CHARS = 1 << 16


class RankEncoder:
    """Byte-level BPE from a rank file. The end of text and the controls get the next free ids.

    Tokens cover the bytes of a text without gaps, so their offsets follow from their lengths.
    """

    def __init__(self, definition: bytes, controls: Sequence[str] = ()) -> None:
        entries = map(bytes.split, definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.reserved = list(dict.fromkeys([_END_OF_TEXT, *controls]))
        special = {
            mark: n for n, mark in enumerate(self.reserved, max(ranks.values()) + 1)
        }
        self._bpe = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._lengths = np.zeros(self._bpe.n_vocab, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._lengths[list(special.values())] = [len(mark.encode()) for mark in special]

    def _parts(self, text: str, reserved: Sequence[str]) -> Iterator[str]:
        """Cut a long text where the pattern cuts it anyway: before a gap's last white space."""

        def is_free(at: int) -> bool:
            near = (
                text.find(m, max(at + 1 - len(m), 0), at + 1 + len(m)) for m in reserved
            )
            return all(place < 0 for place in near)

        start = 0
        while len(text) - start > _PART_CHARS:
            gaps = (
                gap.start()
                for gap in _WHITESPACE_END.finditer(text, start + _PART_CHARS)
            )
            cut = next(filter(is_free, gaps), None)
            if cut is None:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def count(self, text: str) -> int:
        """Count the tokens of a text in which reserved strings are ordinary text."""
        return sum(
            len(self._bpe.encode_ordinary(part)) for part in self._parts(text, ())
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Give the ids, and for each the range of characters that it has a byte of."""
        parts = self._parts(text, self.reserved)
        found = [
            self._bpe.encode_to_numpy(part, allowed_special="all") for part in parts
        ]
        ids = np.concatenate(found).astype(np.int32)
        bounds = lengths_to_offsets(self._lengths[ids])
        begun = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10, dtype=np.int32
        )
        return ids, np.column_stack([begun[bounds[:-1]] - 1, begun[bounds[1:] - 1]])

    def decode(self, ids: np.ndarray) -> str:
        """Give the text of the ids."""
        return self._bpe.decode(ids.tolist())


class JsonEncoder:
    """Any tokenizer of the ``tokenizers`` library, with the controls added to its special tokens.

    The library traces offsets through every step, which makes it several times slower.
    """

    def __init__(self, definition: bytes, controls: Sequence[str] = ()) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(list(controls))
        added = self._tokenizer.get_added_tokens_decoder().values()
        self.reserved = [token.content for token in added]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Give the ids, and for each the range of characters that it stands for."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoded.ids, np.int32), np.array(
            encoded.offsets, np.int32
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        """Give the text of the ids."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def load_encoder(
    definition: bytes, controls: Sequence[str]
) -> RankEncoder | JsonEncoder:
    """Load the content of a tokenizer's JSON file or of a rank file."""
    kind = JsonEncoder if definition.lstrip().startswith(b"{") else RankEncoder
    return kind(definition, controls)
