"""Benchmark passages in training texts, found by latent semantic retrieval.

Texts are cut into overlapping passages, each a TF-IDF vector over the benchmark's words.
A randomised SVD, whose sketch every partition adds to, gives a small latent space in which
passages are projected on benchmark items, or on pieces of long ones.  Passages that reach far
enough along an item are then checked word by word against all of it: how much of the item appears in order (longest common subsequence), and
whether its answer, the last sentence, is there.  Light paraphrases still pass the first
test, chance likeness fails the second; an almost whole item needs no answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read, row_key, utf8
from duesbook.workspace import materialize

STEP, STEPS = 16, 3  # a passage is three steps of sixteen words; passages start at every step
PASSAGE = STEP * STEPS
RANK = 256
RAREST = 8  # words of each piece of an item that stand for it in the latent space
SPREAD = 4  # pieces searched together differ less than so many times in weight
HELD = 0.4  # least part of the piece's own length that a candidate has in the piece's direction
ORDERED_SHARE = 0.7  # of an item's words, in order
ANSWER_SHARE = 0.5  # of the answer's words
WHOLE_SHARE = 0.9  # of an item's words, in order: a copy whatever became of the answer
# Items compared in one pass over the texts, long ones counted by their pieces; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 2_000
MAX_BROADCAST_LEAKS = 1_000_000

SEPARATORS = bytes.maketrans(b"".join(bytes([c]) for c in range(128) if not chr(c).isalnum()),
                             b" " * sum(not chr(c).isalnum() for c in range(128)))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(SEPARATORS).split()


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers; 0 stands for every word the benchmark lacks."""

    ids: list
    words: list[np.ndarray]
    answers: list[frozenset]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        vocabulary: dict[bytes, int] = {}
        ids, words, answers = [], [], []
        for item, text in rows:
            found = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of((text or "").encode())]
            if found:
                sentences = [s for s in re.split(r"[.!?]\s+|\n", text) if words_of(s.encode())]
                ids.append(item)
                words.append(np.array(found))
                answers.append(frozenset(vocabulary[w] for w in words_of(sentences[-1].encode())))
        return cls(ids, words, answers, vocabulary)


def _numbered(docs: DataFrame, items: Items) -> DataFrame:
    """Every text as the numbers of its words, which later passes read instead of the text."""
    kind = np.uint16 if len(items.vocabulary) < 65_535 else np.uint32

    @F.pandas_udf("binary")
    def numbers(texts: pd.Series) -> pd.Series:
        get = items.vocabulary.get
        return pd.Series([np.fromiter((get(w, 0) for w in words_of(t)), kind).tobytes() for t in texts], dtype=object)

    return docs.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                       numbers(utf8("text")).alias("words"), F.lit(np.dtype(kind).itemsize).alias("width"))


def _read_numbers(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(w, np.uint16 if n == 2 else np.uint32).astype(np.int64)
            for w, n in zip(batch["words"], batch["width"])]


def _passages(docs: list[np.ndarray], weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weighed words of all texts with the step they stand in, and each step's text and start."""
    steps = np.array([max(-(-len(d) // STEP), 1) for d in docs])
    first = np.cumsum(steps) - steps
    flat = np.concatenate(docs) if docs else np.zeros(0, dtype=np.int64)
    lengths = np.array([len(d) for d in docs])
    begin = np.cumsum(lengths) - lengths
    place = np.arange(len(flat)) - np.repeat(begin, lengths)
    step = np.repeat(first, lengths) + place // STEP
    used = weight[flat] > 0
    doc = np.repeat(np.arange(len(docs)), steps)
    return flat[used], step[used], doc, np.arange(len(doc)) - np.repeat(first, steps)


def _embed(words: np.ndarray, step: np.ndarray, doc: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of word vectors over each passage: a step and those after it in the same text."""
    sums = np.zeros((len(doc), vectors.shape[1]), dtype=np.float32)
    if len(words):
        at = np.flatnonzero(np.diff(step, prepend=-1))
        sums[step[at]] = np.add.reduceat(vectors[words], at)
    out = sums.copy()
    for k in range(1, STEPS):
        same = doc[k:] == doc[:-k] if len(doc) > k else np.zeros(0, dtype=bool)
        out[:len(same)][same] += sums[k:][same]
    return out


@dataclass(frozen=True)
class Block:
    """Pieces of items that are searched together, in a latent space of their own."""

    items: list[int]  # number of the item each piece is from
    pieces: list[np.ndarray]
    weight: np.ndarray  # of each word of the benchmark


def _pieces(items: Items) -> list[tuple[int, np.ndarray]]:
    """Every item in pieces that one passage can hold; those of a long item overlap by half."""
    out = []
    for i, words in enumerate(items.words):
        last = max(len(words) - PASSAGE, 0)
        starts = np.linspace(0, last, -(-last // (PASSAGE // 2)) + 1).astype(int)
        out.extend((i, words[at:at + PASSAGE]) for at in starts)
    return out


def _blocks(numbered: DataFrame, items: Items) -> list[Block]:
    """Pieces by how much their words weigh: the inverse document frequency over all texts of
    each piece's rarest words, 0 for the others.

    Dividing by the root of the frequency keeps frequent words from filling the latent space.
    An item that very many texts share then weighs next to nothing, so it is kept apart from
    rarer ones, whose words would outweigh it wherever they stand beside it.
    """
    n_words = len(items.vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(n_words + 1, dtype=np.int64)
        for batch in batches:
            for d in _read_numbers(batch):
                seen[np.unique(d)] += 1
        yield pd.DataFrame({"word": np.flatnonzero(seen), "n": seen[seen > 0]})

    total = numbered.count()
    found = np.zeros(n_words + 1)
    for r in numbered.mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[r.word] = r.n
    weight = np.log((total + 1) / (found + 1)) / np.sqrt(found + 1)
    weight = np.maximum(weight, 1e-6)
    heaviest = weight[found > 0].max(initial=1e-6)  # in any text
    levels: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for i, piece in _pieces(items):
        words = np.unique(piece)
        telling = words[np.argsort(found[words], kind="stable")[:RAREST]]
        level = int(np.log(max(heaviest / np.linalg.norm(weight[telling]), 1.0)) / np.log(SPREAD))
        levels.setdefault(level, []).append((i, piece, telling))
    blocks = []
    for _, members in sorted(levels.items()):
        used = np.zeros(n_words + 1, dtype=bool)
        used[np.concatenate([telling for *_, telling in members])] = True
        blocks.append(Block([i for i, *_ in members], [piece for _, piece, _ in members], np.where(used, weight, 0.0)))
    return blocks


def _latent_space(numbered: DataFrame, block: Block, seed: int = 0) -> np.ndarray:
    """Word vectors of the latent space: right singular vectors of the passage matrix.

    One pass: each partition adds its passages' share of A'AS for a random sketch S drawn from
    the items' own span, and the Nystrom formula turns the sum into singular vectors.
    """
    weight = block.weight
    n = len(weight)
    rank = min(RANK, len(block.pieces), int((weight > 0).sum()))
    rng = np.random.default_rng(seed)
    rows = np.zeros((len(block.pieces), n))
    for i, w in enumerate(block.pieces):
        np.add.at(rows[i], w, weight[w])
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    sketch = np.linalg.qr(rows.T @ rng.normal(size=(len(rows), rank)))[0]
    start = (sketch * weight[:, None]).astype(np.float32)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, rank), dtype=np.float64)
        for batch in batches:
            for i in range(0, len(batch), 500):
                words, step, doc, _ = _passages(_read_numbers(batch.iloc[i:i + 500]), weight)
                if not len(words):
                    continue
                passages = _embed(words, step, doc, start)
                # A word of a step belongs to every passage that covers the step.
                back = passages.copy()
                for k in range(1, STEPS):
                    same = doc[k:] == doc[:-k]
                    back[k:][same] += passages[:-k][same]
                order = np.argsort(words, kind="stable")
                at = np.flatnonzero(np.diff(words[order], prepend=-1))
                total[words[order][at]] += np.add.reduceat(back[step[order]], at)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"word": used, "row": [r.tobytes() for r in total[used].astype(np.float32)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for word, row in zip(batch["word"], batch["row"]):
                row = np.frombuffer(row, np.float32).astype(np.float64)
                total[word] = total[word] + row if word in total else row
        yield pd.DataFrame({"word": pd.Series(list(total), dtype="int64"), "row": [r.tobytes() for r in total.values()]})

    summed = numbered.mapInPandas(add_up, "word long, row binary").repartition("word").mapInPandas(merge, "word long, row binary")
    product = rows.T @ (rows @ sketch)  # the items are passages too
    for r in summed.toLocalIterator():
        product[r.word] += np.frombuffer(r.row, np.float64) * weight[r.word]
    core = sketch.T @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-9
    basis = np.linalg.svd(product @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)[0]
    return (basis * weight[:, None]).astype(np.float32)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit per word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _search(numbered: DataFrame, items: Items) -> DataFrame:
    """doc_id, row_key and the item a text holds most of, with the share of it in order."""
    if not items.ids:
        return numbered.select("doc_id", "row_key", F.lit(None).cast("string").alias("item"), F.lit(0.0).alias("share"))
    spaces = []
    for block in _blocks(numbered, items):
        vectors = _latent_space(numbered, block)
        latent = np.array([vectors[w].sum(axis=0) for w in block.pieces])
        size = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        spaces.append((block, vectors, latent / size, size))

    def candidates(docs: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Text, start of the passage in it, and item that the passage may hold a piece of."""
        for block, vectors, latent, size in spaces:
            words, step, doc, place = _passages(docs, block.weight)
            passages = _embed(words, step, doc, vectors)
            able = np.flatnonzero(np.linalg.norm(passages, axis=1) >= HELD * size.min())  # a shorter one reaches no piece
            near = np.argwhere(passages[able] @ latent.T >= HELD * size.T)
            for p, i in near.tolist():
                yield int(doc[able[p]]), int(place[able[p]]) * STEP, block.items[i]

    def look(batch: pd.DataFrame) -> tuple[list, list[float]]:
        docs = _read_numbers(batch)
        best: list = [None] * len(docs)
        share = [0.0] * len(docs)
        for d, start, i in dict.fromkeys(candidates(docs)):
            item = items.words[i]
            part = docs[d][max(start - len(item), 0):start + PASSAGE + len(item)]
            answered = len(items.answers[i].intersection(part.tolist())) >= ANSWER_SHARE * len(items.answers[i])
            found = common_subsequence(item, _densest(part, item)) / len(item)
            if found >= (ORDERED_SHARE if answered else WHOLE_SHARE) and found > share[d]:
                best[d], share[d] = str(items.ids[i]), found
        return best, share

    def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                best, share = look(part)
                yield pd.DataFrame({"doc_id": part["doc_id"], "row_key": part["row_key"],
                                    "item": pd.Series(best, index=part.index, dtype=object), "share": share})

    numbered = numbered.withColumn("doc_id", F.col("doc_id").cast("string"))  # a null id stays null
    return numbered.mapInPandas(leaks, "doc_id string, row_key long, item string, share double").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def _densest(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The stretch, a quarter longer than the item, with most of the item's words."""
    size = len(item) + len(item) // 4 + 2
    if len(text) <= size:
        return text
    held = np.concatenate(([0], np.cumsum(np.isin(text, item))))
    at = int((held[size:] - held[:-size]).argmax())
    return text[at:at + size]


def find_leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """For every row doc_id, row_key, ``item_id`` of the benchmark item it contains, if any,
    and ``share``, how much of that item stands there in order.

    Null and empty texts contain nothing; items without words are never found.
    """
    pieces = F.greatest(F.lit(1), F.ceil(F.size(F.split("text", r"[\p{ASCII}&&\P{Alnum}]+")) * 2 / PASSAGE) - 1)
    n = benchmark.agg(F.sum(pieces)).first()[0] or 0
    parts = max(1, -(-n // items_at_once))
    kind = benchmark.schema["item_id"].dataType
    found = None
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = Items.of([tuple(r) for r in rows.select("item_id", "text").distinct().orderBy("item_id", "text").collect()])
        one = _search(materialize(_numbered(docs, items)), items)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = materialize(found).groupBy("doc_id", "row_key").agg(F.max(F.struct("share", "item")).alias("best")).select(
            "doc_id", "row_key", "best.item", "best.share")
    return found.select("doc_id", "row_key", F.col("item").cast(kind).alias("item_id"), "share")


def document_leaks(spark: SparkSession, data_root: str) -> DataFrame:
    """Whether each document contains a benchmark item, and which."""
    found = find_leaks(read(spark, data_root, "documents"), read(spark, data_root, "benchmark"))
    return found.select("doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", "share")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaked = materialize(find_leaks(docs, benchmark).where("item_id is not null").select("row_key").distinct())
    leaked = F.broadcast(leaked) if leaked.count() <= MAX_BROADCAST_LEAKS else leaked
    return (docs.select(row_key("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("doc"))
            .join(leaked, "row_key", "left_anti").select("doc.*"))
