"""Word splitting and array helpers shared by the text operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_BREAKS = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# A-Z become small, other ASCII characters but letters become spaces.
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; a null is empty."""
    return (text or "").encode("utf-8")


def ascii_lower_words(text: str | None) -> list[bytes]:
    """White-space separated words (space and U+0009 to U+000D) with A-Z lower-cased."""
    return utf8(text).lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8").translate(_BREAKS).split()


def letter_runs(text: str | None) -> list[bytes]:
    """The longest stretches of ASCII letters and characters from U+0080 on, with A-Z lower-cased."""
    return utf8(text).translate(_LETTERS).split()


class Numbering:
    """Numbers distinct items in the order they first appear."""

    def __init__(self) -> None:
        self.index: defaultdict = defaultdict(count().__next__)

    def codes(self, items: list) -> np.ndarray:
        return np.fromiter(map(self.index.__getitem__, items), np.int32, len(items))

    def items(self) -> list:
        return list(self.index)

    def __len__(self) -> int:
        return len(self.index)


def ragged_take(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[offsets[r]:offsets[r + 1]]`` for each ``r`` of ``rows``."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    shift = np.repeat(offsets[rows] - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


class WordIds:
    """Token ids of texts that are encoded word by word.

    ``encode_words`` gets each new word once and returns the ids of all of them, one word after the
    other, with the number of ids of each. Words are remembered until there are over ``most``."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 250_000) -> None:
        self.encode_words, self.most = encode_words, most
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = Numbering(), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, given as lists of words, and the number of ids of each text."""
        if len(self.words) > self.most:
            self._forget()
        known = len(self.words)
        codes = [self.words.codes(words) for words in texts]
        if len(self.words) > known:
            ids, lengths = self.encode_words(self.words.items()[known:])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        words = np.concatenate([*codes, np.empty(0, np.int32)])
        ends = np.cumsum([len(c) for c in codes], dtype=np.int64)
        return ragged_take(self.ids, self.offsets, words), np.diff(np.r_[0, np.cumsum(np.diff(self.offsets)[words])][ends], prepend=0)


def slices(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about so many bytes of ``text``, each of a row at least."""
    offset = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offset, offset[start] + chars, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
