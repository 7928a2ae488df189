"""Personal data and credentials in texts.

Addresses, IPs, cards and phone numbers have formats that settle the matter.  Anything
else that looks like a token with digits is a candidate, on which several weak labelers
vote or abstain: known formats, a gazetteer of telling words nearby, the characters
around it and its own shape.  Expectation-maximisation over the counted vote patterns of
the whole corpus estimates how reliable each labeler is; a classifier trained on the
resulting probabilities then decides, also where most labelers abstain.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read
from duesbook.llm.logistic import Logistic, fit_logistic, sigmoid

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same matches in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-+/")
KNOWN_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z_-]{20,}|xox[abprs]-[0-9A-Za-z-]{10,}"
                           r"|[0-9a-f]{32,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
TELLING_WORDS = re.compile(r"(?i)password|passwd|pwd|token|secret|api.?key|access.?key|credential|ssn|iban|passport")
NEARBY = 24
LABELERS = 4
# Share of right votes expected of formats, telling words, assignments and shape before any data.
TRUST = (0.97, 0.8, 0.8, 0.8)
YES, NO, NONE = "y", "n", "-"
PARTS = 4 + 3 * LABELERS


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            taken = found.end()
        else:
            taken = max(taken, at + 1)
        at = text.find("@", taken)


def sure_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything whose format alone decides, by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def candidates(text: str, sure: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str]]:
    """Tokens of 8 or more signs with a digit, outside the sure spans, with their pattern.

    The pattern holds the labelers' votes and the coarse shape; few different ones exist.
    """
    taken = sorted((a, b) for _, a, b in sure)
    digit, i, end = DIGIT.search(text), 0, 0
    while digit:
        start, stop = digit.start(), digit.end()
        while start > end and text[start - 1] in TOKEN:
            start -= 1
        while stop < len(text) and text[stop] in TOKEN:
            stop += 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if stop - start >= 8 and not (i < len(taken) and taken[i][0] < stop):
            yield start, stop, _pattern(text[start:stop], text[max(0, start - NEARBY):start])
        end = stop
        digit = DIGIT.search(text, stop)


def _pattern(token: str, before: str) -> str:
    digits = sum(c.isdigit() for c in token)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    plain = digits == len(token.replace("-", "").replace("/", ""))
    votes = (YES if KNOWN_FORMATS.fullmatch(token) else NONE,
             YES if TELLING_WORDS.search(before) else NO if turns <= 1 else NONE,
             YES if before.rstrip("\"' ")[-1:] in ("=", ":") else NONE,
             NO if plain or "/" in token else YES if turns >= 4 else NONE)
    shape = (min(len(token) // 8, 5), digits * 4 // len(token), min(turns, 9), int(token.upper() == token))
    return "".join(votes) + "".join(map(str, shape))


def pattern_features(pattern: str) -> list[float]:
    return [float(v == p) for v in pattern[:LABELERS] for p in (YES, NO, NONE)] + [float(c) for c in pattern[LABELERS:]]


def estimate(patterns: dict[str, int], rounds: int = 50) -> np.ndarray:
    """Probability that candidates of each pattern are personal, from the votes' agreement.

    A labeler is described by how often its votes are right; abstaining says nothing.
    Labelers are assumed to be right more often than not, which tells the two classes apart.
    """
    count = np.array(list(patterns.values()), dtype=float)
    vote = np.array([[{YES: 1, NO: -1, NONE: 0}[v] for v in p[:LABELERS]] for p in patterns])
    trust, share = np.array(TRUST), 0.5
    right = trust
    for _ in range(rounds):
        belief = sigmoid(vote @ np.log(right / (1 - right)) + np.log(share / (1 - share)))
        agrees = np.where(vote > 0, belief[:, None], 1 - belief[:, None]) * (vote != 0)
        voted = count @ (vote != 0)
        right = np.clip((count @ agrees + 50 * trust) / (voted + 50), 0.6, 0.99)
        share = float(np.clip((count @ belief + 1) / (count.sum() + 2), 0.2, 0.8))
    return belief


def fit(docs: DataFrame, text: str = "text") -> Logistic:
    """Count the vote patterns of all texts, weigh the labelers and train the classifier."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch["t"]:
                if t and DIGIT.search(t):
                    seen.update(p for _, _, p in candidates(t, sure_spans(t)))
        yield pd.DataFrame({"pattern": pd.Series(list(seen), dtype=object), "n": np.array(list(seen.values()), dtype="int64")})

    rows = (docs.select(F.col(text).alias("t")).mapInPandas(counted, "pattern string, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    patterns = {r.pattern: r.n for r in rows}
    if not patterns:
        return fit_logistic(np.zeros((0, PARTS)), np.zeros(0))
    x = np.array([pattern_features(p) for p in patterns])
    return fit_logistic(x, estimate(patterns), np.sqrt(list(patterns.values())))


class Finder:
    """All spans of a text: the sure ones and the candidates the classifier accepts."""

    def __init__(self, model: Logistic):
        self.model = model
        self.accepted: dict[str, bool] = {}

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        spans = sure_spans(text)
        if DIGIT.search(text):
            more = []
            for start, end, pattern in candidates(text, spans):
                if pattern not in self.accepted:
                    self.accepted[pattern] = bool(self.model.probability(np.array([pattern_features(pattern)]))[0] > 0.5)
                if self.accepted[pattern]:
                    more.append(("secret", start, end))
            spans += more
        return spans


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_personal_data(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts and places of personal data in every document; positions count characters.

    A null text reads as empty and has no spans.
    """
    docs = read(spark, data_root, "documents")
    model = fit(docs)
    fields = "n_email long, n_ip long, n_card long, n_phone long, n_secret long, base_sha256 string, spans string"

    @F.pandas_udf(fields)
    def found(texts: pd.Series) -> pd.DataFrame:
        find, rows = Finder(model), []
        for t in texts:
            spans = find(t or "")
            kinds = Counter(kind for kind, _, _ in spans)
            sure = written([s for s in spans if s[0] != "secret"])
            rows.append((*(kinds[k] for k in KINDS), hashlib.sha256(sure.encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, such as <EMAIL>; overlaps become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in ``text`` and ``n_chars`` counted anew."""
    model = fit(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        find = Finder(model)
        return pd.Series([t and redacted(t, find(t)) for t in texts], dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
