"""SentencePiece BPE encoding by suffix-array matching, and decoding.

No piece spans the start of a word, so a batch is encoded by its distinct words. Their
concatenation is indexed by a suffix array, and a binary search for each piece of the
vocabulary gives all places where it occurs. Each occurrence is an edge between two positions of
a word. The edges are sorted by position and relaxed from left to right: an edge extends the
encoding that ends where it starts if byte-pair merging would leave the two neighbouring pieces
apart. Exactly one edge into each position does, and the path to a word's end is the encoding
that merging gives.

Models must be BPE with byte fallback and without text normalisation. Null and empty texts have
no ids. Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wordcell.llm.text import WordIds, slices
from wordcell.sources.warehouse import read_table

SPACE = "▁"
SLICE_BYTES = 2_000_000
#: Characters indexed at once; an index with its edges takes some 300 bytes for each.
INDEX_CHARS = 300_000
_NEVER = 1 << 40
_WORDS = re.compile(r" [^ \n]*|\n|[^ \n]+")
#: Characters that fit into one 64-bit key, and keys that cover the longest piece.
_PACKED, _KEYS = 4, 4
_CHAR_BITS = 15


@dataclass
class Vocabulary:
    """Pieces by id, and for the pieces that merging can make the order and the halves of their last merge."""

    surface: list[bytes]
    byte_ids: np.ndarray
    pieces: dict[str, int]
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merge_keys: np.ndarray
    merge_order: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        spec, kinds = model.trainer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        texts = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if spec.model_type != spec.BPE or not spec.byte_fallback or model.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models with byte fallback and without normalisation are supported")
        if any(SPACE in t.lstrip(SPACE) or "\n" in t[1:] or t[:1] == "\n" != t for t in texts) or max(map(len, texts)) > _PACKED * _KEYS:
            raise ValueError("pieces must lie within a word and have 16 characters at most")
        n = len(model.pieces)
        by_score = np.unique([-p.score for p in model.pieces], return_inverse=True)[1]
        merges = {}
        for text, piece in texts.items():
            for cut in range(1, len(text)):
                if text[:cut] in texts and text[cut:] in texts:
                    merges[texts[text[:cut]], texts[text[cut:]]] = piece
        order, left, right = np.full(n + 1, -1), np.full(n + 1, -1), np.full(n + 1, -1)
        pieces = {}
        for text, piece in texts.items():
            if len(text) > 1 and text.strip(SPACE):
                last = _last_merge([texts.get(c, n) for c in text], merges, by_score)
                if last is None or merges[last] != piece:
                    continue  # merging never makes this piece
                left[piece], right[piece], order[piece] = *last, by_score[piece]
            if len(text) == 1 or text.strip(SPACE):
                pieces[text] = piece
        keys = np.array([a * (n + 1) + b for a, b in merges], np.int64)
        sort = np.argsort(keys)
        results = np.fromiter(merges.values(), np.int64, len(merges))
        surface = [
            bytes([int(p.piece[3:-1], 16)]) if p.type == kinds.BYTE
            else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b""
            for p in model.pieces
        ]
        byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                byte_ids[surface[i][0]] = i
        return cls(surface, byte_ids, pieces | {t: i for t, i in texts.items() if not t.strip(SPACE)}, order, left, right, keys[sort], by_score[results[sort]])


def _last_merge(symbols: list[int], merges: dict, by_score: np.ndarray) -> tuple[int, int] | None:
    """The last pair merged in a short text, or None if more than one piece remains."""
    last = None
    while len(symbols) > 1:
        pairs = [(by_score[merges[pair]], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        if not pairs:
            return None
        i = min(pairs)[1]
        last = symbols[i], symbols[i + 1]
        symbols = [*symbols[:i], merges[last], *symbols[i + 2 :]]
    return last


class Encoder:
    """Encodes words, each with a space at most, and that in front."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = v = vocabulary
        self.unknown = len(v.surface)
        searched = {text: piece for text, piece in v.pieces.items() if len(text) == 1 or text.strip(SPACE)}
        letters = sorted(set("".join(searched)))
        self.letter = np.zeros(0x110000, np.int16)  # 0: in no piece
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.ids = np.fromiter(searched.values(), np.int64, len(searched))
        self.lengths = np.fromiter(map(len, searched), np.int64, len(searched))
        self.length_of = np.ones(self.unknown + 1, np.int64)
        self.length_of[self.ids] = self.lengths
        codes = np.zeros((len(searched), _PACKED * _KEYS), np.int64)
        for row, text in enumerate(searched):
            codes[row, : len(text)] = self.letter[[ord(c) for c in text]]
        beyond = np.arange(_PACKED * _KEYS) >= self.lengths[:, None]
        self.first = self._keys(codes)
        self.last = self._keys(np.where(beyond, (1 << _CHAR_BITS) - 1, codes))
        self.known = np.full(1 << 20, -1, np.int64)
        self.apart = np.zeros(1 << 20, bool)
        self.space = v.pieces.get(SPACE, -1)
        self.runs = {len(t): i for t, i in v.pieces.items() if not t.strip(SPACE)}

    @staticmethod
    def _keys(codes: np.ndarray) -> list[np.ndarray]:
        shifts = _CHAR_BITS * np.arange(_PACKED - 1, -1, -1)
        return [(codes[:, k : k + _PACKED] << shifts).sum(1) for k in range(0, _PACKED * _KEYS, _PACKED)]

    def _search(self, index: list[np.ndarray], bounds: list[np.ndarray], after: bool) -> np.ndarray:
        """For each piece, how many suffixes come before (or not after) its bound."""
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(index[0]))
        for _ in range(len(index[0]).bit_length()):
            middle = np.minimum((low + high) // 2, len(index[0]) - 1)
            before = np.full(len(low), after)
            for keys, bound in zip(reversed(index), reversed(bounds)):
                key = keys[middle]
                before = (key < bound) | ((key == bound) & before)
            open_ = low < high
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of a piece."""
        codes = np.concatenate([self.letter[text].astype(np.int64), np.zeros(_PACKED * (_KEYS + 1), np.int64)])
        n = len(text)
        packed = sum(codes[k : len(codes) - _PACKED + k] << (_CHAR_BITS * (_PACKED - 1 - k)) for k in range(_PACKED))
        keys = [packed[k : k + n] for k in range(0, _PACKED * _KEYS, _PACKED)]
        suffixes = np.lexsort(keys[::-1])
        index = [key[suffixes] for key in keys]
        low, high = self._search(index, self.first, False), self._search(index, self.last, True)
        times = high - low
        starts = suffixes[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        strange = np.flatnonzero(codes[:n] == 0)
        return np.concatenate([starts, strange]), np.concatenate([np.repeat(self.ids, times), np.full(len(strange), self.unknown)])

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves neighbours ``a`` and ``b`` as they are.

        Their merges are undone, the latest first. Each time, the two parts that touch must not have a
        merge that would have come before the one just undone; of equals the left one comes first."""
        v = self.vocabulary
        a, b = a.copy(), b.copy()
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NEVER)
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * (self.unknown + 1) + y
            at = np.minimum(np.searchsorted(v.merge_keys, key), len(v.merge_keys) - 1)
            merged = (v.merge_keys[at] == key) & (2 * v.merge_order[at] < limit[open_])
            apart[open_[merged]] = False
            left_last = v.order[x] > v.order[y]
            whole = (v.order[x] < 0) & (v.order[y] < 0)
            limit[open_] = np.where(left_last, 2 * v.order[x], 2 * v.order[y] + 1)
            a[open_], b[open_] = np.where(left_last, v.right[x], x), np.where(left_last, y, v.left[y])
            open_ = open_[~merged & ~whole]
        return apart

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stay_apart`` with a memory of fixed size."""
        pair = a * (self.unknown + 1) + b
        slot = (pair * 0x9E3779B1 >> 13) & (len(self.known) - 1)
        new = self.known[slot] != pair
        result = self.apart[slot]
        if new.any():
            pairs, which = np.unique(pair[new], return_inverse=True)
            found = self._stay_apart(*np.divmod(pairs, self.unknown + 1))
            result[new] = found[which]
            slots, first = np.unique((pairs * 0x9E3779B1 >> 13) & (len(self.known) - 1), return_index=True)
            self.known[slots], self.apart[slots] = pairs[first], found[first]
        return result

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the number of ids of each."""
        size = np.cumsum([len(word) for word in words])
        cuts = np.searchsorted(size, np.arange(INDEX_CHARS, size[-1], INDEX_CHARS)) if len(words) else []
        edges = np.unique([0, *cuts, len(words)])
        parts = [self._encode(words[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 2

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        begin = np.repeat(ends - lengths, lengths)
        start, piece = self._edges(text)
        end = start + self.length_of[piece]
        inside = end <= (begin + np.repeat(lengths, lengths))[start]
        start, piece, end = start[inside], piece[inside], end[inside]
        position = end - begin[start]
        small = position.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else position
        order = np.argsort(small, kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        steps = np.r_[0, np.cumsum(np.bincount(position))]
        first = start == begin[start]
        into = np.full(len(text), self.unknown)  # by the last character's position
        for a, b in zip(steps[:-1], steps[1:]):
            fits = first[a:b].copy()
            later = np.flatnonzero(~fits)
            fits[later] = self._compatible(into[start[a:b][later] - 1], piece[a:b][later])
            into[end[a:b][fits]-1] = piece[a:b][fits]
        is_end = np.zeros(len(text), bool)
        at, begins = ends[lengths > 0], (ends - lengths)[lengths > 0]
        while len(at):  # back from each word's end
            is_end[at - 1] = True
            at = at - self.length_of[into[at - 1]]
            at, begins = at[at > begins], begins[at > begins]
        chosen = np.flatnonzero(is_end)
        ids, word = into[chosen], np.searchsorted(ends, chosen, "right")
        strange = np.flatnonzero(ids == self.unknown)
        if len(strange):
            spelt = [self.vocabulary.byte_ids[list(chr(text[chosen[i]]).encode())] for i in strange]
            times = np.ones(len(ids), np.int64)
            times[strange] = [len(s) for s in spelt]
            ids, word = np.repeat(ids, times), np.repeat(word, times)
            ids[ids == self.unknown] = np.concatenate(spelt)
        return ids, np.bincount(word, minlength=len(words))

    def join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Spaces merge with one another after all else, from the left."""
        alone = ids == self.space
        if not (alone[1:] & alone[:-1]).any():
            return ids
        out, edges = [], np.flatnonzero(np.diff(np.r_[False, alone, False].astype(np.int8)))
        before = 0
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            run: list[int] = []
            for _ in range(b - a):
                run.append(1)
                while len(run) > 1 and run[-2] + run[-1] in self.runs:
                    run[-2:] = [run[-2] + run[-1]]
            out += [ids[before:a], np.array([self.runs[n] for n in run], ids.dtype)]
            before = b
        return np.concatenate([*out, ids[before:]])


def split_words(text: str | None) -> list[str]:
    """Words with the space before them; a text gets a space in front."""
    return _WORDS.findall(" " + text.replace(SPACE, " ")) if text else []


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    return b"".join(map(vocabulary.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of each text, and the text that they decode to."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        words = WordIds(encoder.encode_words)
        for batch in (piece for batch in batches for piece in slices(batch, SLICE_BYTES)):
            flat, lengths = words.encode([split_words(text) for text in batch.column("text").to_pylist()])
            ids = [encoder.join_spaces(part) for part in np.split(flat, np.cumsum(lengths)[:-1])]
            decoded = [decode(vocabulary, part.tolist()) for part in ids]
            offsets = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.record_batch([batch.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Ids and decoded text of every document. The model is ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``
    unless another file is given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, root, "documents"), Vocabulary.load(model_file))
