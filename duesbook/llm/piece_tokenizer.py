"""SentencePiece encoding and decoding of text batches by suffix-array matching.

A batch's distinct words are laid end to end and their suffixes sorted once.  A binary
search then finds the range of suffixes that start with each piece of the vocabulary, which
is every place the piece could be used.  These edges, sorted by where they end, are relaxed
from left to right.  An edge may follow the piece before it only if merging by rank would
leave the two apart; for each prefix of a word exactly one path satisfies that, the one
that merging pairs by rank would reach.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Characters of new words indexed at once, and words and their pieces remembered between batches.
INDEX_CHARACTERS = 250_000
KNOWN_WORDS = 600_000
KNOWN_PIECES = 10_000_000
TEXTS_AT_ONCE = 200
# Slots for remembered pairs of pieces, as a power of two.
PAIR_BITS = 21
START, UNREACHED = -1, -2


def merge_by_rank(text: str, rank: dict[str, float]) -> list[str]:
    """Join the neighbouring pair with the best score until no pair is a piece."""
    parts = list(text)
    while len(parts) > 1:
        scores = [rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        best = max(range(len(scores)), key=scores.__getitem__)
        if scores[best] == -np.inf:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


@dataclass
class Pieces:
    """The vocabulary: text and score of each ordinary piece, and the ids of single bytes."""

    text: list[str]
    rank: dict[str, float]
    ids: dict[str, int]
    byte_ids: np.ndarray
    checksum: int
    pairs: np.ndarray = field(default_factory=lambda: np.full(1 << PAIR_BITS, -1, dtype=np.int64))
    apart: np.ndarray = field(default_factory=lambda: np.zeros(1 << PAIR_BITS, dtype=bool))

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        rank = {text[i]: model.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in rank):
            raise ValueError("a piece reaches beyond one word")
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # Pieces that merging cannot build are never part of an encoding.
        return cls(text, rank, {text[i]: i for i in plain if merge_by_rank(text[i], rank) == [text[i]]}, byte_ids,
                   zlib.crc32(repr((text, sorted(rank.items()))).encode()))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of pieces whether merging by rank leaves the two as they are.

        A pair is remembered in the slot its hash names until another pair takes the slot.
        """
        pairs = left << 32 | right
        slots = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)
        out = self.apart[slots]
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            asked, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            texts = [[self.text[k >> 32], self.text[k & 0xFFFFFFFF]] for k in asked.tolist()]
            found = np.array([merge_by_rank("".join(t), self.rank) == t for t in texts])
            out[new] = found[which]
            # Of pairs that share a slot the last one stays, in both arrays.
            taken, last = np.unique(slots[new][first][::-1], return_index=True)
            self.pairs[taken], self.apart[taken] = asked[::-1][last], found[::-1][last]
        return out


class Encoder:
    """Encodes texts; words met before are looked up."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        alphabet = sorted({c for p in pieces.ids for c in p})
        self.letter = np.ones(0x110000, dtype=np.uint64)  # 1: in no piece, 0: between words
        self.letter[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        self.order = sorted(pieces.ids)
        self.lengths = np.array([len(p) for p in self.order])
        self.piece = np.array([pieces.ids[p] for p in self.order])
        self.columns = -(-int(self.lengths.max()) // 4)
        padded = np.zeros((len(self.order), self.columns * 4), dtype=np.uint64)
        for i, p in enumerate(self.order):
            padded[i, :len(p)] = self.letter[[ord(c) for c in p]]
        self.least = _packed(padded.T)
        padded[np.arange(self.columns * 4) >= self.lengths[:, None]] = 0xFFFF
        self.most = _packed(padded.T)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.start, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty one."""
        if not texts:
            return []
        if len(self.words) > KNOWN_WORDS or len(self.ids) > KNOWN_PIECES:
            self.forget()
        split = [_words(t) for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        size, part = 0, []
        for w in [*new, None]:
            if w is None or size > INDEX_CHARACTERS:
                self._learn(part)
                size, part = 0, []
            if w is not None:
                part.append(w)
                size += len(w)
        at = np.array([self.words[w] for words in split for w in words], dtype=np.int64)
        count = self.start[at + 1] - self.start[at]
        ends = np.cumsum(count)
        flat = self.ids[np.repeat(self.start[at] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends))[np.cumsum([len(words) for words in split])]
        return np.split(flat, bounds[:-1])

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        ids, counts = self._index(words)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.start = np.concatenate((self.start, self.start[-1] + np.cumsum(counts)))
        self.ids = np.concatenate((self.ids, ids))

    def _index(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)
        length = np.array([len(w) for w in words])
        after = np.cumsum(length + 1) - 1  # the gap behind each word
        first = after - length
        letters = self.letter[points]
        letters[after] = 0

        start, piece, size = self._edges(letters)
        lone = np.flatnonzero(letters == 1)  # characters in no piece stand for themselves
        unknown = len(self.pieces.text)
        start = np.concatenate((start, lone))
        piece = np.concatenate((piece, np.full(len(lone), unknown)))
        size = np.concatenate((size, np.ones(len(lone), dtype=np.int64)))
        origin = np.repeat(first, length + 1)
        reach = start + size - origin[start]
        order = np.argsort(reach, kind="stable")
        start, piece, size = start[order], piece[order], size[order]
        steps = np.flatnonzero(np.diff(reach[order], prepend=-1, append=reach.max() + 1))

        last = np.full(len(points) + 1, UNREACHED)
        back = np.zeros(len(points) + 1, dtype=np.int64)
        last[first] = START  # a gap holds the state before the word that follows it
        ends = np.full(len(points) + 1, UNREACHED)
        for a, b in zip(steps, steps[1:]):
            s, p = start[a:b], piece[a:b]
            before = np.where(s == origin[s], START, ends[s])
            fits = (before == START) | (before == unknown) | ((p == unknown) & (before >= 0))
            ask = np.flatnonzero(~fits & (before >= 0))
            if len(ask):
                fits[ask] = self.pieces.stay_apart(before[ask], p[ask])
            to = (s + size[a:b])[fits]
            ends[to], back[to] = p[fits], s[fits]

        used = np.zeros(len(points) + 1, dtype=bool)
        at, begin = after, first
        while len(at):
            used[at] = True
            at = back[at]
            more = at > begin
            at, begin = at[more], begin[more]
        place = np.flatnonzero(used)
        ids = ends[place]
        owner = np.searchsorted(after, place)
        return self._with_bytes(ids, points[place - 1], owner, unknown, len(words))

    def _edges(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, piece, length) of every occurrence of a piece, from the sorted suffixes."""
        padded = np.concatenate((letters, np.zeros(self.columns * 4, dtype=np.uint64)))
        at = np.flatnonzero(letters > 1)
        keys = _packed([padded[at + k] for k in range(self.columns * 4)])
        order = np.lexsort(keys[::-1])
        at, keys = at[order], [k[order] for k in keys]
        low, high = _search(keys, self.least, False), _search(keys, self.most, True)
        count = high - low
        index = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return at[index], np.repeat(self.piece, count), np.repeat(self.lengths, count)

    def _with_bytes(self, ids, points, owner, unknown, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters outside the vocabulary as bytes."""
        lone = ids == unknown
        width = np.ones(len(ids), dtype=np.int64)
        kinds, which = np.unique(points[lone], return_inverse=True)
        spelled = [chr(c).encode() for c in kinds.tolist()]
        width[lone] = np.array([len(b) for b in spelled], dtype=np.int64)[which]
        out = np.repeat(ids, width)
        begin = np.cumsum(width) - width
        octets = np.array([list(b.ljust(4, b"\0")) for b in spelled], dtype=np.int64).reshape(-1, 4)
        for k in range(4):
            has = width[lone] > k
            out[begin[lone][has] + k] = self.pieces.byte_ids[octets[which[has], k]]
        return out.astype(np.int32), np.bincount(owner, width, n_words).astype(np.int64)


def _packed(letters) -> list[np.ndarray]:
    """Four letters to a 64-bit key, the first letter weighing most."""
    return [letters[i] << np.uint64(48) | letters[i + 1] << np.uint64(32) | letters[i + 2] << np.uint64(16) | letters[i + 3]
            for i in range(0, len(letters), 4)]


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """For each wanted key the first suffix not before it, or the first one after it."""
    low = np.zeros(len(wanted[0]), dtype=np.int64)
    high = np.full(len(low), len(keys[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, max(len(keys[0]) - 1, 0))
        less, equal = np.zeros(len(low), dtype=bool), np.ones(len(low), dtype=bool)
        for k, w in zip(keys, wanted):
            less |= equal & (k[middle] < w)
            equal &= k[middle] == w
        right = open_ & (less | equal if after else less)
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def _words(text: str) -> list[str]:
    """Words with the spaces before them; the text starts as if after a space."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return [SPACE + p for p in parts]
    words, spaces = [], ""
    for p in parts:
        spaces += SPACE
        if p:
            words.append(spaces + p)
            spaces = ""
    return [*words, spaces] if spaces else words


class Decoder:
    def __init__(self, pieces: Pieces):
        self.octets = [p.replace(SPACE, " ").encode() if p in pieces.rank else b"" for p in pieces.text]
        for byte, i in enumerate(pieces.byte_ids.tolist()):
            self.octets[i] = bytes([byte])

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts first."""
        return b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_ready: dict[int, tuple[Encoder, Decoder]] = {}


def _tools(pieces: Pieces) -> tuple[Encoder, Decoder]:
    """One encoder and decoder for all tasks of a worker process, so words stay known."""
    if pieces.checksum not in _ready:
        _ready.clear()
        _ready[pieces.checksum] = Encoder(pieces), Decoder(pieces)
    return _ready[pieces.checksum]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Each row as struct ``doc`` with ``pieces``, its ids, and ``restored``.

    ``restored`` tells whether decoding gives the text back.  It does unless the text itself
    holds the sign that stands for a space.  Null texts read as empty and have no pieces.
    """
    vocabulary = Pieces.load(model_file)

    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _tools(vocabulary)
        for batch in batches:
            # Rows leave in small batches, so only a few texts' pieces are held at a time.
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.iloc[i:i + TEXTS_AT_ONCE]]
                found = encoder.encode(texts)
                restored = [decoder.decode(ids.tolist()) == t for ids, t in zip(found, texts)]
                yield pd.DataFrame({"pieces": found, "restored": np.array(restored, dtype=bool)})

    return docs.select(F.struct(*docs.columns).alias("doc"), encode(text).alias("coded")).select("doc", "coded.*")


def decode_pieces(coded: DataFrame, model_file: str, pieces: str = "pieces", out: str = "text") -> DataFrame:
    """Add the text of each row's piece ids; null ids give a null text."""
    vocabulary = Pieces.load(model_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, decoder = _tools(vocabulary)
        for batch in batches:
            yield pd.Series([None if ids is None else decoder.decode(ids.tolist()) for ids in batch], dtype=object)

    return coded.withColumn(out, decode(pieces))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_root: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_ids(read(spark, data_root, "documents"))


def piece_ids(docs: DataFrame) -> DataFrame:
    """doc_id, the text's piece ids and their number, and whether they decode to the text."""
    return encode_texts(docs, default_model()).select(
        "doc.doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")
