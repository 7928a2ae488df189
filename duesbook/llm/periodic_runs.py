"""Words that repeat in a loop: stretches of a text with a period, found and collapsed.

A run is a stretch of consecutive words in which words one period apart are equal, that no
neighbouring word extends, and that is long enough: at least ``LEAST_WORDS`` words and
``LEAST_TURNS`` periods.  Its period is the smallest one.

The runs of a text come from its suffix automaton.  The states along the suffix links of a
prefix stand for the strings that end there.  Going through the prefixes in order, each
prefix recolours its path up to the root with its own end, as the access operation of a
link-cut tree does: every piece of path that carried another end is met once and joined.
A string that ended ``d`` words earlier and is at least ``2 d`` long shows a run of period
``d``; the longest string of the piece tells where that run starts.

Only stretches in which every eight words stand twice get an automaton.  No run leaves such
a stretch, since a run holds at least two periods and eight words, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm.common import utf8

LEAST_WORDS = 24
LEAST_TURNS = 3
# Words that a stretch must repeat; a run of LEAST_WORDS and LEAST_TURNS repeats any 8.
GRAM = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeating_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches whose every GRAM words stand in the stretch twice."""
    if len(hashes) < LEAST_WORDS:
        return []
    grams = hashes.view(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] * _MIX ** np.uint64(width) + (grams[width:] ^ (grams[width:] >> np.uint64(31)))
    at = np.arange(len(grams))
    while True:
        # Cut where a gram was left out, then keep the grams that their stretch holds again.
        stretch = np.cumsum(np.diff(at, prepend=at[:1]) != 1)
        long = np.bincount(stretch) >= LEAST_WORDS - GRAM + 1
        keep = long[stretch]
        keys = grams[at] ^ (stretch.astype(np.uint64) * _MIX)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        keep &= again
        if keep.all():
            break
        at = at[keep]
        if not len(at):
            return []
    firsts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lasts = np.append(firsts[1:], len(at)) - 1
    return [(int(at[a]), int(at[b]) + GRAM) for a, b in zip(firsts, lasts)]


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state of each prefix."""
    follow: list[dict] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(link)
        follow.append({})
        link.append(0)
        length.append(n)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] != length[at] + 1:  # shorter strings now end in more places: split them off
                whole, target = target, len(link)
                follow.append(follow[whole].copy())
                link.append(link[whole])
                length.append(length[at] + 1)
                link[whole] = target
                while at >= 0 and follow[at].get(word) == whole:
                    follow[at][word] = target
                    at = link[at]
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's path; any way up to the root crosses few paths."""
    order = np.argsort(length).tolist()
    size = [1] * len(link)
    heaviest = [-1] * len(link)
    for v in reversed(order[1:]):
        up = link[v]
        size[up] += size[v]
        if heaviest[up] < 0 or size[v] > size[heaviest[up]]:
            heaviest[up] = v
    top = list(range(len(link)))
    for v in order[1:]:
        if heaviest[link[v]] == v:
            top[v] = top[link[v]]
    return top


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a word sequence, by start, then period."""
    link, length, prefixes = suffix_automaton(words)
    top = heavy_paths(link, length)
    # Per path its pieces from the deepest to the topmost: (longest string, where it last ended).
    pieces: list[list[tuple[int, int]]] = [[] for _ in link]
    last_end: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        found: dict[int, int] = {}
        while state >= 0:
            longest, path = length[state], pieces[top[state]]
            reached = -1
            while path and path[-1][0] <= longest:
                reached, before = path.pop()
                if reached >= (LEAST_TURNS - 1) * (end - before):
                    found[end - before] = max(reached, found.get(end - before, 0))
            if path and reached < longest:
                apart = end - path[-1][1]
                if longest >= (LEAST_TURNS - 1) * apart:
                    found[apart] = max(longest, found.get(apart, 0))
            path.append((longest, end))
            state = link[top[state]]
        for period, shared in found.items():
            if shared + period >= LEAST_WORDS:
                last_end[end + 1 - shared - period, period] = end
    return sorted((start, end + 1 - start, period) for (start, period), end in last_end.items())


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text's words."""
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    # Equal hashes only choose the stretches; the automaton compares the words themselves.
    return [(first + start, length, period) for first, end in repeating_stretches(hashes)
            for start, length, period in runs_of(words[first:end])]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, with only the first period of each run."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as struct ``doc`` with its ``runs`` and ``collapsed``, the text without them.

    Words are what white space separates (space and the control signs 9 to 13).  A null or
    empty text has no runs and collapses to an empty text.  Rows are looked at one by one, so
    repeated rows and ids stay as they are.
    """
    @F.pandas_udf(f"runs {RUNS_TYPE}, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for t in batch:
                words = t.split()  # on bytes: ASCII white space only
                found = text_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(collapse(words, found).decode())
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.select(F.struct(*docs.columns).alias("doc"), find(utf8(text)).alias("f")).select("doc", "f.*")


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each run cut down to its first period; texts without runs stay as they are."""
    found = with_runs(docs, text)
    new = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col(f"doc.{text}"))
    return found.select(*[new.alias(c) if c == text else F.col(f"doc.{c}") for c in docs.columns])


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all
    runs (``start,length,period`` and a line feed each) and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shortest period.
    """
    def ahead(a, b):  # more periods first; exact, since whole numbers are compared
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left != right, left > right).otherwise(
            F.struct(a["start"], a["period"]) <= F.struct(b["start"], b["period"]))

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.aggregate("runs", none, lambda a, b: F.when(a.isNull(), b).when(ahead(a, b), a).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.concat_ws("\n", lines), F.lit("\n"))).otherwise("")
    return with_runs(docs).withColumn("best", best).select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
