"""Toxicity scores from positive and unlabelled text.

Reviewers confirm toxic documents; nobody vouches for the rest. A classifier
trained on "confirmed against unlabelled" would learn to reject toxic documents
that no one has found yet. Here the risk of the unlabelled sample is corrected by
the class prior: the toxic share's part, known from the confirmed examples, is
taken out of it. Where that estimate turns negative the model has begun to fit
single documents; it then counts as zero (the non-negative estimator).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.llm.staging import lowest_hashes, read_table, stage

WORD = re.compile(r"[^\W\d_]+")
# Documents to learn from: at most so many confirmed toxic ones, and twice as many unlabelled ones.
MAX_POSITIVE = 2000
DECAY = 1e-4  # pull of the weights towards zero
MIN_SUPPORT = 5  # toxic training documents that a feature must occur in


def features(text: str | None) -> set[str]:
    """The distinct words of a text and their beginnings of three to eight letters (with a trailing mark)."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "-" for w in words for n in range(3, min(8, len(w)) + 1)}


class ToxicityModel:
    """Logistic model over feature presence; ``weights`` holds the features that tell toxic text apart."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._by_word: dict[str, tuple[str, ...]] = {}

    def known(self, word: str) -> tuple[str, ...]:
        found = self._by_word.get(word)
        if found is None:
            if len(self._by_word) > 500_000:
                self._by_word.clear()
            names = [word, *(word[:n] + "-" for n in range(3, min(8, len(word)) + 1))]
            found = self._by_word[word] = tuple(x for x in names if x in self.weights)
        return found

    def score(self, text: str | None) -> float:
        seen = {x for w in set(WORD.findall((text or "").lower())) for x in self.known(w)}
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[x] for x in sorted(seen))))))


def telling_features(sample: DataFrame, prior: float) -> list[str]:
    """Features much more common in toxic text than in clean text, by document counts over the sample.

    ``sample`` has side (1 confirmed toxic, 0 unlabelled) and found (features).
    The clean share is the unlabelled one less its toxic part.
    """
    n = dict(sample.groupBy("side").count().collect())
    n_p, n_u = max(1, n.get(1, 0)), max(1, n.get(0, 0))
    counts = sample.select("side", F.explode("found").alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("side").alias("p"), F.sum(1 - F.col("side")).alias("u")).where(F.col("p") >= MIN_SUPPORT)
    clean = F.greatest(F.lit(0.0), F.col("u") / n_u - prior * F.col("p") / n_p) / (1 - prior)
    by_chance = n_p * (clean + 1 / n_u)  # toxic documents that would have it if toxic text were like clean text
    telling = counts.where(F.col("p") > MIN_SUPPORT + by_chance + 6 * F.sqrt(by_chance))
    return sorted(r[0] for r in telling.select("feature").collect())


def train(
    positive: list[list[str]], unlabelled: list[list[str]], names: list[str], prior: float, steps: int = 400
) -> ToxicityModel:
    """Fit the non-negative positive-unlabelled risk with logistic loss over the features ``names``.

    ``prior`` is the share of toxic documents among the unlabelled ones.
    """
    n_p, n_u = len(positive), len(unlabelled)
    at = {x: i for i, x in enumerate(names)}

    def grid(docs: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(docs), len(names) + 1), np.float32)
        out[:, -1] = 1
        for i, doc in enumerate(docs):
            out[i, [at[x] for x in doc]] = 1
        return out

    if not names or not n_p or not n_u:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    x_p, x_u = grid(positive), grid(unlabelled)
    w, m, v = (np.zeros(len(names) + 1) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        s_p, s_u = sigmoid(x_p @ w), sigmoid(x_u @ w)
        slope = -prior * ((1 - s_p) @ x_p) / n_p  # risk of calling toxic text clean
        # Risk of calling clean text toxic: that of all unlabelled text less its toxic part.
        if -np.log(1 - s_u + 1e-9).mean() + prior * np.log(1 - s_p + 1e-9).mean() > 0:
            slope += (s_u @ x_u) / n_u - prior * (s_p @ x_p) / n_p
        slope += DECAY * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({x: float(w[i]) for x, i in at.items()}, float(w[-1]))


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by crc32 of the id as text; the model never sees their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE) -> ToxicityModel:
    """Train on a bounded sample, the same at every run: rows with the smallest hash of their id.

    Takes up to ``max_positive`` confirmed toxic documents and twice as many
    unlabelled ones, none of them held out. The class prior is the toxic share
    of the reviewed documents. Features are extracted on the executors.
    """
    ids = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    reviewed, toxic = ids.where("toxic IS NOT NULL").agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    prior = min(0.5, max(0.001, toxic / max(1, reviewed)))
    order = F.xxhash64(F.col("doc_id"), F.lit("toxicity"))
    confirmed = lowest_hashes(ids.where("toxic = 1"), order, max_positive, toxic).select("doc_id", F.lit(1).alias("side"))
    # The unlabelled ones come from the other end of the hashes.
    back = F.bitwise_not(order)
    others = lowest_hashes(docs, back, 2 * max_positive, docs.count()).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = confirmed.orderBy(order).limit(max_positive)
    chosen = chosen.union(others.select("doc_id", F.lit(0)).distinct().orderBy(back).limit(2 * max_positive))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"side": batch["side"], "found": [sorted(features(t)) for t in batch["text"]]})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("side", "text")
    sample = stage(texts.mapInPandas(extract, "side int, found array<string>"), "toxicity-sample")
    names = telling_features(sample, prior)
    sides: tuple[list, list] = ([], [])
    known = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    for side, found in sample.select("side", F.array_intersect("found", known)).toLocalIterator():
        sides[side].append(found)
    return train(sides[1], sides[0], names, prior)


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1; null and empty texts get the model's base rate."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, run(F.col("text").cast("string")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) for every document.

    Labels, languages, sources and ids are no inputs of a score. Repeated rows
    get equal scores; a null doc_id is scored and counts as not held out. Without
    any toxic label, every score is the smallest class prior.
    """
    scored = score(docs.select(F.col("doc_id").cast("long"), "text"), fit(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole corpus, learnt from its labels."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
