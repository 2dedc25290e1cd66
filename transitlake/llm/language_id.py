"""Language identification from averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text is hashed to an
embedding; their mean goes through a linear softmax. Since mean and softmax
layer are both linear, embeddings and weights are multiplied once after
training, and a document costs one look-up per subword. Probabilities are
calibrated on documents that training did not see; the same documents fix the
score below which a prediction is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm.tables import id_remainder, read_table
from transitlake.llm.words import LOWER, Texts, chunks

BUCKETS = 1 << 14
DIMENSIONS = 16
# Labelled documents used for training, taken in the order of a hash of their id.
SAMPLE_ROWS = 4_000
# Of the documents that calibration sees, this share of right predictions stays accepted.
ACCEPTED = 0.99
UNDETERMINED = "und"


def _subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword and the first subword of every text.

    Subwords that would reach over the end of a text fall into bucket 0, which
    is kept out of every sum.
    """
    data = LOWER[texts.data].astype(np.uint32)
    n = len(data)
    three = np.zeros(n, np.uint32)
    if n > 3:
        three[:-2] = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)
    four = three.copy()
    if n > 3:
        four[:-3] |= data[3:] << 24
    buckets = np.empty((n, 2), np.int32)
    for k, grams in enumerate((three, four)):
        buckets[:, k] = ((grams * np.uint32(2654435761) + np.uint32(k)) >> np.uint32(18)) % (BUCKETS - 1) + 1
        for back in range(1, k + 3):
            ends = texts.offsets[1:] - back
            buckets[ends[ends >= texts.offsets[:-1]], k] = 0
    return buckets.ravel(), 2 * texts.offsets


def _has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letter = ((LOWER[texts.data] >= 97) & (LOWER[texts.data] <= 122))
    found = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[texts.offsets]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()))
    return found


@dataclass
class LanguageModel:
    """``weights`` holds one row of class scores per subword bucket, row 0 being zero."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    min_score: float

    def predict(self, column: pa.Array) -> pa.StructArray:
        """``lang``, ``score`` and ``accepted`` of every text."""
        langs, scores = [], []
        for texts in chunks(column):
            buckets, starts = _subwords(texts)
            summed = np.zeros((len(texts), len(self.languages)))
            full = np.flatnonzero(np.diff(starts))
            counts = np.add.reduceat((buckets > 0).astype(np.int64), starts[full]) if len(full) else 0
            for k in range(len(self.languages)):
                if len(full):
                    summed[full, k] = np.add.reduceat(self.weights[:, k][buckets], starts[full]) / np.maximum(counts, 1)
            p = _softmax((summed + self.bias) * self.sharpness)
            letters = _has_letter(texts) & (self.languages != [UNDETERMINED])
            best = p.argmax(axis=1)
            langs += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
            scores.append(np.where(letters, p.max(axis=1), 0.0))
        scores = np.concatenate([np.zeros(0), *scores])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(scores >= self.min_score)],
                                          ["lang", "score", "accepted"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(shares: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, batch: int = 32,
        rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Train on the subword shares (buckets, share of each) of labelled texts by stochastic gradient descent."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    checked, trained = order[:len(y) // 5], order[len(y) // 5:]
    embeddings = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            x[i, shares[r][0]] = shares[r][1]
        return x

    # Shares of one bucket are small, so the embeddings take far larger steps than the layer.
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(trained), max(1, len(trained) // batch)):
            x = dense(rows)
            mean = x @ embeddings
            error = _softmax(mean @ layer + bias) - np.eye(len(languages), dtype=np.float32)[y[rows]]
            error /= max(1, len(rows))
            used = np.flatnonzero(x.any(axis=0))
            back = error @ layer.T
            layer -= rate * 10 * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embeddings[used] -= rate * 200 * (x[:, used].T @ back)
    weights = embeddings @ layer
    weights[0] = 0
    scores = np.array([dense(np.array([r]))[0] @ weights + bias for r in checked]).reshape(-1, len(languages))
    grid = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(scores * s)[np.arange(len(checked)), y[checked]] + 1e-9).sum() for s in grid]
    sharpness = float(grid[int(np.argmin(loss))]) if len(checked) else 1.0
    p = _softmax(scores * sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == y[checked]]
    return LanguageModel(languages, weights, bias, sharpness, float(np.quantile(right, 1 - ACCEPTED)) if len(right) else 0.0)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> LanguageModel:
    """Fit a model on at most ``sample_rows`` documents whose language is known.

    Only the subword counts of whole texts reach the driver, at most one number
    per bucket and document. Rows without id, text or language are ignored;
    a model that has no row to learn from finds every text ``und``.
    """

    @arrow_udf("struct<buckets: array<int>, shares: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        buckets, shares = [], []
        for part in chunks(texts):
            found, starts = _subwords(part)
            for a, b in zip(starts, starts[1:]):
                own, n = np.unique(found[a:b][found[a:b] > 0], return_counts=True)
                buckets.append(own)
                shares.append((n / max(1, n.sum())).astype(np.float32))
        return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                          ["buckets", "shares"])

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    chosen = known.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    rows = (known.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
            .join(F.broadcast(chosen), "_id").select(count("_text").alias("c"), "_lang").select("c.*", "_lang")).toArrow()
    if not rows.num_rows:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 1.0)
    shares = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(rows["buckets"], rows["shares"])]
    return fit(shares, rows["_lang"].to_pylist())


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is ``und`` with score 0 if the text is null or holds no
    letter. ``accepted`` is false where the score is too low to rely on. Columns
    of these names are replaced.
    """

    @arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    found = docs.withColumn("_found", of_texts(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"),
                              "accepted": F.col("_found.accepted")}).drop("_found")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a checksum of the id, that training never sees.
    """
    docs = read_table(spark, root, "documents")
    remainder = id_remainder("doc_id", 5)
    model = train(docs.filter(remainder != 0))
    slim = docs.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "text")
    return predict(slim, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
