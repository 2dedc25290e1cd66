"""Toxicity scores by weak supervision.

Abusive wording differs between languages and corpora, so the voters are mined
from labelled documents: lexicon voters fire on a whole word, pattern voters
on the beginning of a word, which covers its endings and compounds. A
generative label model then estimates each voter's accuracy from its agreement
with the others, starting at its accuracy on the labelled documents, and
discounts voters that fire together beyond what the class explains. Annotators
are one more, very accurate voter. Its posterior labels train
a linear classifier on all frequent terms, whose scores are calibrated on the
known labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm.tables import id_remainder, read_table
from transitlake.llm.words import LETTERS, Texts, chunks, find_words

BUCKETS = 1 << 22
STEM_BYTES = (4, 5, 6, 7, 8)
# Labelled documents used for training: at most so many toxic and harmless ones.
SAMPLE_TOXIC, SAMPLE_HARMLESS = 4_000, 8_000
MAX_VOTERS = 400
MAX_TERMS = 2_000
# A term needs so many toxic texts, and this share of them, to count.
MIN_TEXTS, MIN_SHARE = 4, 0.01
THRESHOLD = 0.3


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word and word beginning, and the text that it stands in."""
    words = find_words(texts, LETTERS)
    running, text = texts.prefix_hash(), words.text_index()
    buckets, owners = [(texts.span_hash(running, words.starts, words.ends) >> np.uint64(42))], [text]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        # The low bits tell a beginning from a whole word of the same letters.
        hashes = texts.span_hash(running, starts, starts + size) * np.uint64(2 * size + 1)
        buckets.append(hashes >> np.uint64(42))
        owners.append(text[longer])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights`` per term bucket (nearly all zero) and the bias of a calibrated linear classifier."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity of every text; a term counts once per text."""
        scores = [np.zeros(0)]
        for texts in chunks(column):
            buckets, text = _terms(texts)
            telling = self.weights[buckets] != 0
            pairs = np.unique(text[telling] * BUCKETS + buckets[telling])
            total = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(texts))
            scores.append(1 / (1 + np.exp(-(total + self.bias))))
        return np.concatenate(scores)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def label_model(votes: np.ndarray, accuracy: np.ndarray, silent_share: float, annotated: np.ndarray,
                annotator_accuracy: float = 0.97, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from which voters fired on it (rows of 0 and 1).

    ``accuracy`` is a first guess of how often a text is toxic when a voter
    fires; a silent voter abstains. ``silent_share`` is the share of toxic texts
    among those where all are silent. Each round estimates every voter's
    accuracy from the texts that it fires on, as the other voters judge them.
    Voters whose votes correlate beyond what the class explains share one
    vote, and don't confirm each other. The annotators' label (1, 0, or NaN where
    there is none) is one more vote, of known accuracy.
    """
    silent = votes.sum(axis=1) == 0
    base = _logit(np.array([0.5, silent_share]))[silent.astype(int)]
    base = base + np.nan_to_num(2 * annotated - 1) * _logit(np.array(annotator_accuracy))
    fired = votes.sum(axis=0)
    p = np.where(silent, silent_share, (votes @ accuracy) / np.maximum(votes.sum(axis=1), 1))
    for _ in range(rounds):
        on_toxic, on_harmless = p @ votes / (p.sum() + 1e-9), (1 - p) @ votes / ((1 - p).sum() + 1e-9)
        rest = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_harmless)
        size = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(size, size), 0, 1)
        np.fill_diagonal(alike, 1)
        evidence = _logit(accuracy) / alike.sum(axis=1)
        others = base[:, None] + votes @ (evidence[:, None] * (1 - alike))
        judged = votes / (1 + np.exp(-np.clip(others, -30, 30)))
        accuracy = (judged.sum(axis=0) + 2 * accuracy) / (fired + 2)
        p = 1 / (1 + np.exp(-np.clip(base + votes @ (_logit(accuracy) / alike.sum(axis=1)), -30, 30)))
    return p


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression by full-batch Adam steps."""
    w, m, v = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y
        g = np.append(x.T @ error / len(y) + ridge * w[:-1], error.mean()).astype(np.float32)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def _one_of_each(terms: list[np.ndarray], rarely: float = 0.01) -> np.ndarray:
    """Indexes of texts without the near-copies among them, which share their smallest rare term.

    Many copies of one text would make all of its words look telling.
    """
    often = np.bincount(np.concatenate([np.zeros(0, np.int64), *terms]), minlength=BUCKETS) > max(2, rarely * len(terms))
    spread = lambda t: (t * 2654435761) % (1 << 32)
    least = [spread(own).min() if len(own := t[~often[t]].astype(np.int64)) else -1 - i for i, t in enumerate(terms)]
    return np.sort(np.unique(least, return_index=True)[1])


def fit(terms: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train on the distinct terms of labelled texts; ``toxic_share`` is the share of toxic ones in the corpus."""
    weights = np.zeros(BUCKETS, np.float32)
    single = _one_of_each(terms)
    terms, toxic = [terms[i] for i in single], toxic[single]
    n1, n0 = int(toxic.sum()), int((1 - toxic).sum())
    if not n1 or not n0:
        return ToxicityModel(weights, 6.0 if n1 else -6.0)
    known = np.repeat(toxic, [len(t) for t in terms])
    flat = np.concatenate(terms)
    on_toxic = np.bincount(flat[known == 1], minlength=BUCKETS)
    on_harmless = np.bincount(flat[known == 0], minlength=BUCKETS)
    odds = np.log((on_toxic + 0.5) / (n1 + 1)) - np.log((on_harmless + 0.5) / (n0 + 1))
    worth = np.where(on_toxic >= max(MIN_TEXTS, MIN_SHARE * n1), np.abs(odds) * (on_toxic / n1 + on_harmless / n0), 0)
    worth[on_toxic * n0 < 4 * on_harmless * n1] = 0
    frequent = np.argsort(-worth, kind="stable")[:MAX_TERMS]
    frequent = frequent[worth[frequent] > 0]
    if not len(frequent):
        return ToxicityModel(weights, float(np.log(toxic_share / (1 - toxic_share))))
    column = np.full(BUCKETS, -1)
    column[frequent] = np.arange(len(frequent))
    x = np.zeros((len(terms), len(frequent)), np.float32)
    for i, t in enumerate(terms):
        own = column[t]
        x[i, own[own >= 0]] = 1
    voters = np.flatnonzero(odds[frequent] > np.log(8))[:MAX_VOTERS]
    votes, silent = x[:, voters], x[:, voters].sum(axis=1) == 0
    accuracy = (toxic @ votes + 1) / (votes.sum(axis=0) + 2)
    posterior = label_model(votes, accuracy, float((toxic[silent].sum() + 1) / (silent.sum() + 2)), toxic)
    w, bias = _logistic(x, posterior)
    # Calibrate on the known labels, weighted to the corpus' share of toxic texts.
    raw = x @ w + bias
    scale, shift = _logistic(np.stack([raw / 4], axis=1), toxic.astype(np.float32), steps=400)
    shift += np.log(toxic_share / (1 - toxic_share)) - np.log(n1 / n0)
    weights[frequent] = w * scale[0] / 4
    return ToxicityModel(weights, float(bias * scale[0] / 4 + shift))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_toxic: int = SAMPLE_TOXIC, max_harmless: int = SAMPLE_HARMLESS) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents (label 1: toxic, 0: harmless).

    Rows without a label or an id are ignored. Only the sample's term hashes
    reach the driver.
    """

    @arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        found = []
        for part in chunks(texts):
            buckets, text = _terms(part)
            pairs = np.unique(text * BUCKETS + buckets)
            found += np.split((pairs % BUCKETS).astype(np.int32), np.searchsorted(pairs, np.arange(1, len(part)) * BUCKETS))
        return pa.array(found, pa.list_(pa.int32()))

    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    n, toxic = known.agg(F.count(F.lit(1)), F.sum("_label")).first()
    mixed = lambda k, most: known.filter(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(most)
    chosen = mixed(1, max_toxic).union(mixed(0, max_harmless))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
            .select(terms_of("_text").alias("terms"), "_label").toArrow())
    share = float(np.clip((toxic or 0) / max(n, 1), 1e-3, 1 - 1e-3))
    return fit([t.values.to_numpy() for t in rows["terms"]], rows["_label"].to_numpy(), share)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` plus ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without any telling term.
    Columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(texts))

    scored = docs.withColumn("score", of_texts(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by a checksum of the id, whose labels training never sees.
    """
    docs = read_table(spark, root, "documents")
    remainder = id_remainder("doc_id", 4)
    model = train(docs, read_table(spark, root, "labels").filter(remainder != 2))
    slim = docs.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "text")
    return score(slim, model).select("doc_id", "held_out", "score", "predicted")
