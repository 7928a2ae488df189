"""Toxic documents, found by averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, and a passage's is
the mean over its words, so an unseen misspelling is read through the n-grams it shares
with known words.  Embeddings and softmax are trained together.  Labels belong to whole
documents while toxic words are few, so a document counts by its most toxic passage:
training alternates between choosing that passage and fitting the model to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read, training_rows, utf8
from duesbook.llm.logistic import sigmoid

# Labelled documents of each class read for training.
MAX_PER_CLASS = 2_000
PASSAGE_WORDS = 8
BUCKET_BITS = 16
DIMENSIONS = 8
ROUNDS = 3
STEPS = 40
KNOWN_WORDS = 400_000

# Sentence punctuation separates words; inside a word, other signs may stand for letters.
SEPARATORS = bytes.maketrans(b".,;:!?\"()[]|", b" " * 12)
SIGNS = "'*#%&$@+-_=~/\\<>{}^`"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words; one that is repeated in a row counts once."""
    words = text.lower().translate(SEPARATORS).split()
    return [w for w, before in zip(words, [b"", *words]) if w != before]


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character 3- to 5-grams and of the word itself, with owners."""
    texts = [f"<{w.decode('utf-8', 'replace').strip(SIGNS)}>" for w in words]
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    start = np.cumsum(lengths) - lengths
    base, mix = np.uint64(1_000_003), np.uint64(0x9E3779B97F4A7C15)
    place = np.arange(len(letters)) - np.repeat(start, lengths)
    powers = np.cumprod(np.concatenate(([1], np.full(int(lengths.max()), base))).astype(np.uint64))
    whole = np.add.reduceat(letters * powers[place], start) + np.uint64(7)
    grams, owners = [whole], [np.arange(len(texts))]
    rolling = letters.copy()
    for n in range(2, 6):
        rolling = rolling[:-1] * base + letters[n - 1:]
        if not len(rolling):
            break
        if n >= 3:
            inside = owner[:len(rolling)] == owner[n - 1:]
            grams.append(rolling[inside] * np.uint64(2 * n + 1))
            owners.append(owner[:len(rolling)][inside])
    buckets = (np.concatenate(grams) * mix) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what an n-gram adds to the log-odds; equals embedding times softmax."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        buckets, owners = subwords(words)
        return np.bincount(owners, self.weights[buckets], len(words)) / np.bincount(owners, minlength=len(words))


def passages(n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of overlapping passages that cover every word."""
    last = max(n_words - PASSAGE_WORDS, 0)
    starts = np.unique(np.append(np.arange(0, last + 1, PASSAGE_WORDS // 2), last))
    return starts, np.minimum(starts + PASSAGE_WORDS, n_words)


def most_toxic(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean score of the passage with the highest mean.

    Passages are averaged over their full length, so a short text is not favoured.
    """
    starts, ends = passages(len(scores))
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    means = (sums[ends] - sums[starts]) / PASSAGE_WORDS
    best = int(means.argmax())
    return int(starts[best]), float(means[best])


def _fit_passages(rows: list[list[int]], toxic: np.ndarray, buckets: np.ndarray, owners: np.ndarray,
                  n_words: int, seed: int) -> ToxicityModel:
    """Adam on the embeddings and the softmax together, over the given passages."""
    used, word = np.unique(np.concatenate([np.asarray(r) for r in rows]), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    new = np.full(n_words, -1)
    new[used] = np.arange(len(used))
    mine = new[owners] >= 0
    grams, gram_at = new[owners[mine]], buckets[mine]
    order = np.argsort(grams, kind="stable")
    grams, gram_at = grams[order], gram_at[order]
    known, gram_at = np.unique(gram_at, return_inverse=True)
    per_word = np.bincount(grams)[:, None]
    first = np.searchsorted(grams, np.arange(len(used)))
    row_first = np.searchsorted(row, np.arange(len(rows)))
    rng = np.random.default_rng(seed)
    parts = {"e": rng.normal(0, 0.1, (len(known), DIMENSIONS)), "w": rng.normal(0, 0.5, (DIMENSIONS, 2)), "b": np.zeros(2)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parts.items()}
    target = np.column_stack([~toxic, toxic]).astype(float)
    weight = (target / np.maximum(target.sum(axis=0), 1)).sum(axis=1, keepdims=True) / 2
    by_bucket = np.argsort(gram_at, kind="stable")
    bucket_first = np.searchsorted(gram_at[by_bucket], np.arange(len(known)))
    by_word = np.argsort(word, kind="stable")
    word_first = np.searchsorted(word[by_word], np.arange(len(used)))
    for step in range(1, STEPS + 1):
        vectors = np.add.reduceat(parts["e"][gram_at], first) / per_word
        hidden = np.add.reduceat(vectors[word], row_first) / PASSAGE_WORDS
        logits = hidden @ parts["w"] + parts["b"]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        error = (p - target) * weight
        back = (error @ parts["w"].T / PASSAGE_WORDS)[row]
        to_words = np.add.reduceat(back[by_word], word_first) / per_word
        grads = {"w": hidden.T @ error + 1e-5 * parts["w"], "b": error.sum(axis=0),
                 "e": np.add.reduceat(to_words[grams][by_bucket], bucket_first) + 1e-7 * parts["e"]}
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            rate = 0.1 if k != "e" else 0.3
            # One scale for the whole embedding keeps frequent n-grams ahead of chance ones.
            size = np.sqrt((v if k != "e" else v.max()) / (1 - 0.99 ** step)) + 1e-12
            parts[k] -= rate * m / (1 - 0.9 ** step) / size
    softmax = parts["w"][:, 1] - parts["w"][:, 0]
    weights = np.zeros(1 << BUCKET_BITS)
    weights[known] = parts["e"] @ softmax
    return ToxicityModel(weights, float(parts["b"][1] - parts["b"][0]))


def train(texts: list[bytes], toxic: list[int], seed: int = 0) -> ToxicityModel:
    """Train on labelled texts.  Without both classes, every text scores the known one."""
    index: dict[bytes, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in words_of(t)], dtype=np.int64) for t in texts]
    label = np.array(toxic, dtype=bool)[[len(d) > 0 for d in docs]]
    docs = [d for d in docs if len(d)]
    if not docs or label.all() or not label.any():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 5.0 if docs and label.all() else -5.0)
    words = list(index)
    buckets, owners = subwords(words)
    # The first passages are chosen by how much more often toxic documents hold an n-gram.
    order = np.argsort(owners, kind="stable")
    grams, at = buckets[order], np.searchsorted(owners[order], np.arange(len(words) + 1))
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for d, y in zip(docs, label):
        held = np.zeros(1 << BUCKET_BITS, dtype=bool)
        for w in np.unique(d):
            held[grams[at[w]:at[w + 1]]] = True
        seen[int(y)] += held
    odds = (np.log((seen[1] + 0.5) / (label.sum() + 1)) - np.log((seen[0] + 0.5) / ((~label).sum() + 1)))
    odds *= (seen.sum(axis=0) / (seen.sum(axis=0) + 3)) ** 2  # rare n-grams prove little
    scores = np.maximum.reduceat(odds[grams], at[:-1])
    rng = np.random.default_rng(seed)
    clean: list[list[int]] = []
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    for _ in range(ROUNDS):
        found = [most_toxic(scores[d]) for d in docs]
        worst = [d[s:s + PASSAGE_WORDS] for d, (s, _) in zip(docs, found)]
        means = np.array([m for _, m in found])
        # A passage like those of clean documents says nothing about why its text is labelled.
        telling = label & (means > np.quantile(means[~label], 0.95))
        clean += [p for p, y in zip(worst, label) if not y]
        clean += [d[s:s + PASSAGE_WORDS] for d, y in zip(docs, label) if not y
                  for s in [int(rng.integers(0, max(len(d) - PASSAGE_WORDS, 0) + 1))]]
        if not telling.any():
            telling = label
        rows = [p for p, y in zip(worst, telling) if y] + clean
        model = _fit_passages(rows, np.arange(len(rows)) < telling.sum(), buckets, owners, len(words), seed)
        scores = np.bincount(owners, model.weights[buckets], len(words)) / np.bincount(owners, minlength=len(words))
    return model


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Probability that a text is toxic; a text without words has that of an empty passage."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for texts in batches:
            found = np.zeros(len(texts))
            for i in range(0, len(texts), 500):
                docs = [words_of(t) for t in texts.iloc[i:i + 500]]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [w for w in set().union(*docs) if w not in known]
                known.update(zip(new, model.word_scores(new).tolist()))
                for k, words in enumerate(docs):
                    if words:
                        found[i + k] = most_toxic(np.fromiter(map(known.__getitem__, words), float, len(words)))[1]
            yield pd.Series(sigmoid(found + model.bias))

    return score(utf8(column))


def fit(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Train on at most ``max_per_class`` labelled documents of each class."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = training_rows(labels.where("toxic = 1"), "doc_id", max_per_class).unionAll(
        training_rows(labels.where("toxic = 0"), "doc_id", max_per_class))
    rows = (docs.select("doc_id", utf8("text").alias("text"))
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas())
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def held_out(id_column: str = "doc_id") -> Column:
    """Every fifth document by checksum is kept away from training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs, labels = read(spark, data_root, "documents"), read(spark, data_root, "labels")
    score = toxicity_score(fit(docs, labels.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
