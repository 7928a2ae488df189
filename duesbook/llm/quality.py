"""Document quality: a text classifier combined with what its site is known for.

A classifier reads surface features of the text.  Its probabilities, summed per site
and per section of a site, give every section a posterior share of good documents:
sections with few documents lean on their site, and sites with few on the whole corpus,
as far as the observed spread between groups justifies.  A document's own evidence is
left out of the share it is judged with.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read, training_rows, utf8
from duesbook.llm.logistic import Logistic, fit_logistic
from duesbook.workspace import materialize

# Labelled documents read to fit the classifier.
MAX_LABELLED = 20_000
# Groups above this number are joined by shuffling instead of broadcasting them.
MAX_BROADCAST_GROUPS = 200_000
KEEP_FROM = 0.5

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@\\^_`{}~[]"
N_FEATURES = 8


def surface_features(text: bytes) -> list[float]:
    """Shares of capitals, digits, symbols, exclamation marks and bars; word repetition."""
    words = text.split()
    if not words:
        return [0.0] * N_FEATURES
    n = len(text)

    def share(characters: bytes) -> float:
        return 1 - len(text.translate(None, characters)) / n

    counts = Counter(words)
    top = max(counts.values()) / len(words)
    return [share(UPPER), share(DIGITS), share(SYMBOLS), share(b"!"), share(b"|"),
            top if len(words) >= 10 else 0.0, min(n / len(words), 30.0), np.log(len(words))]


def text_probability(model: Logistic, column: str = "text") -> Column:
    """The classifier's probability that a text is good; 0 for texts without words."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        x = np.array([surface_features(t) for t in texts])
        return pd.Series(np.where(x.any(axis=1), model.probability(x), 0.0))

    return probability(utf8(column))


def fit_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Logistic:
    """Fit on at most ``max_labelled`` documents with a label in ``quality``."""
    chosen = training_rows(labels.where("quality in (0, 1) and doc_id is not null")
                           .select("doc_id", "quality").distinct(), "doc_id", max_labelled)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([surface_features(t) for t in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", features(utf8("text")).alias("x")).toPandas())
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    known = x.any(axis=1)
    return fit_logistic(x[known], rows["quality"].to_numpy(dtype=float)[known])


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many documents the parent's share is worth, from the spread between groups."""
    share = F.col("good") / F.col("n")
    expected = parent * (1 - parent) / F.col("n")
    row = groups.agg(F.sum(F.col("n") * (share - parent) ** 2).alias("seen"),
                     F.sum(F.col("n") * expected).alias("chance"),
                     F.sum("n").alias("n"), F.sum(F.col("n") * parent * (1 - parent)).alias("whole")).first()
    if not row.n:
        return 1.0
    between = max((row.seen - row.chance) / row.n, 1e-6)
    return float(min(max(row.whole / row.n / between - 1, 1.0), 10_000.0))


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (1 - q))


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column,
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` as struct ``doc`` with ``text_score``, ``section_share`` and ``quality``.

    ``site`` and ``section`` name a document's place; a null counts as a place of its own.
    Texts without words get quality 0.  Two passes read the texts, so that no text is
    shuffled; only sums per section are.
    """
    model = fit_classifier(docs, labels, max_labelled)
    place = [F.coalesce(site.cast("string"), F.lit("")).alias("site"),
             F.coalesce(section.cast("string"), F.lit("")).alias("section")]
    score = text_probability(model).alias("text_score")
    sections = materialize(docs.select(*place, score).groupBy("site", "section")
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")))
    total = sections.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(total.good / total.n if total.n else 0.5)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    k_site = _strength(sites, overall)
    sites = sites.select("site", ((k_site * overall + F.col("good")) / (k_site + F.col("n"))).alias("site_share"))
    sections = sections.join(sites, "site")
    k_section = _strength(sections, F.col("site_share"))
    sections = materialize(sections)
    groups = F.broadcast(sections) if sections.count() <= MAX_BROADCAST_GROUPS else sections
    share = ((k_section * F.col("site_share") + F.col("good") - F.col("text_score"))
             / (k_section + F.col("n") - 1))
    posterior = 1 / (1 + F.exp(-(_logit(F.col("text_score")) - _logit(overall) + _logit(F.col("section_share")))))
    return (docs.select(F.struct(*docs.columns).alias("doc"), *place, score)
            .join(groups, ["site", "section"]).withColumn("section_share", share)
            .withColumn("quality", F.when(F.col("text_score") > 0, posterior).otherwise(0.0))
            .select("doc", "text_score", "section_share", "quality"))


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    scored = score_quality(read(spark, data_root, "documents"), read(spark, data_root, "labels"),
                           F.col("source"), F.col("lang"))
    return scored.select("doc.doc_id", "text_score", "section_share", "quality",
                         (F.col("quality") >= KEEP_FROM).alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality reaches the threshold, with their columns unchanged."""
    scored = score_quality(docs, labels, F.col("source"), F.col("lang"))
    return scored.where(F.col("quality") >= KEEP_FROM).select("doc.*")
