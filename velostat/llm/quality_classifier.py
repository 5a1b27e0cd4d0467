"""Telling good texts from bad ones with a linear model learned from labels.

Naive Bayes support vectors: a text is the set of n-grams that it has, each scaled
by the logarithm of how much more often good texts have it than bad ones. A linear
model is fitted to that with the hinge loss, by dual coordinate descent: one text
at a time, its multiplier is set to the best value given all others.

A text has two views. One is its bytes, which show symbols, capitals and markup.
The other is its outline, a letter for each word that says whether the word is new,
has occurred before, or repeats the word in front, which shows padding in words that
no training text has. Hashing puts the n-grams of both into a fixed number of
buckets, so tables and model don't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
BUCKETS = 1 << BITS
LONGEST = 4  # n-grams have from 2 to so many letters
BLOCK = 1 << 20  # bytes worked on at a time


def _outline(text: str) -> bytes:
    seen, last, letters = set(), None, bytearray()
    for word in text.split():
        letters += b"=" if word == last else b"r" if word in seen else b"n"
        seen.add(word)
        last = word
    return bytes(letters)


def features(text: str | None) -> np.ndarray:
    """The sorted buckets of the n-grams that a text has; none for a NULL or a text of one byte."""
    found = [np.empty(0, np.uint32)]
    for view, data in enumerate((text.encode(), _outline(text)) if text else ()):
        numbers = np.frombuffer(data, np.uint8)
        for at in range(0, len(numbers), BLOCK):
            letters = numbers[at : at + BLOCK + LONGEST - 1].astype(np.uint32)
            gram = letters
            for size in range(2, LONGEST + 1):
                gram = (gram[:-1] << np.uint32(8)) | letters[size - 1 :]
                kind = np.uint32((2 * size + view) * 0x3C6EF372 & 0xFFFFFFFF)  # keeps sizes and views apart
                found.append((gram * np.uint32(0x9E3779B1) + kind) >> np.uint32(32 - BITS))
            found = [_distinct(np.concatenate(found))]
    return found[0].astype(np.int32)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers.sort()
    return numbers[np.append(True, numbers[1:] != numbers[:-1])] if len(numbers) else numbers


@dataclass
class QualityModel:
    ratios: np.ndarray  # of each bucket: log of its share among good texts over that among bad ones
    weights: np.ndarray  # of each scaled bucket
    offset: float
    slope: float  # slope and shift turn a margin into a probability
    shift: float

    def margin(self, own: np.ndarray) -> float:
        scaled = self.ratios[own]
        return float(scaled @ self.weights[own]) / max(float(np.sqrt(scaled @ scaled)), 1e-9) + self.offset

    def score(self, text: str | None) -> float:
        return float(_probability(self.slope * self.margin(features(text)) + self.shift))


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_count_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """From how many good and bad texts have each bucket; one more of each is added, so none is zero."""
    share = lambda counts: (counts + 1) / (counts + 1).sum()
    return np.log(share(good) / share(bad))


def dual_coordinate_descent(
    rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 3
) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, offset and multipliers that minimise half their squares plus cost times the hinge losses.

    rows holds the buckets of each text. A text's scaled indicators have length 1,
    with one more that is always 1 for the offset.
    """
    weights, offset, multipliers = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    scaled = [ratios[own] for own in rows]
    scaled = [x / max(np.sqrt(x @ x), 1e-9) for x in scaled]
    squares = np.array([x @ x + 1 for x in scaled])
    sides, rng = np.where(good, 1.0, -1.0), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            own, x, side = rows[i], scaled[i], sides[i]
            slope = side * (x @ weights[own] + offset) - 1
            new = min(max(multipliers[i] - slope / squares[i], 0.0), cost)
            step = (new - multipliers[i]) * side
            if step:
                weights[own] += step * x
                offset += step
                multipliers[i] = new
    return weights, offset, multipliers


def _calibrated(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best; the targets stay off 0 and 1, so both are finite."""
    hits = good.sum()
    wanted = np.where(good, (hits + 1) / (hits + 2), 1 / (len(good) - hits + 2))
    x, found = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = _probability(x @ found)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, x.T @ (p - wanted)), -5, 5)
    return float(found[0]), float(found[1])


def fit(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> QualityModel:
    """Fit the linear model to four texts in five, and its probabilities to the fifth."""
    aside = np.arange(len(rows)) % 5 == 4
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:  # too few texts to keep some aside
        aside = np.zeros(len(rows), bool)
    taught = np.flatnonzero(~aside)
    weights, offset, _ = dual_coordinate_descent([rows[i] for i in taught], good[taught], ratios)
    model = QualityModel(ratios, weights, offset, 1.0, 0.0)
    judged = np.flatnonzero(aside if aside.any() else ~aside)
    model.slope, model.shift = _calibrated(np.array([model.margin(rows[i]) for i in judged]), good[judged])
    return model


def _featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([features(text.as_py()) for text in batch.column("text")], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([found, batch.column("good")], ["own", "good"])


def train_quality(
    texts: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = 3000,
    seed: int = 3,
) -> QualityModel | None:
    """Learn from texts whose key has a label of 1 (good) or 0 (bad) in labels; other labels and NULLs are left out.

    The model is fitted on the driver to a random sample of about per_label
    labelled rows of each kind, or to all of them where there are fewer. As the
    sample is drawn before texts are read, no text is shuffled. None if there
    isn't a text of either label.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
    shares = {r["good"]: min(1.0, per_label / r["count"]) for r in known.groupBy("good").count().collect()}
    own_key = F.col(key).alias("key")
    sample = (
        texts.select(own_key, F.col(text).cast("string").alias("text"))
        .join(F.broadcast(known.sampleBy("good", shares, seed)), "key")  # about 2 * per_label short rows
        .select("text", "good")
        .mapInArrow(_featured, "own array<int>, good boolean")
        .toArrow()
    )
    own = [x.values.to_numpy() for x in sample.column("own")]
    good = np.array(sample.column("good").to_pylist(), bool)
    if len(set(good)) < 2:
        return None
    # In an order by content, so that the same rows give the same model however they were dealt.
    order = sorted(range(len(own)), key=lambda i: (xxhash.xxh3_64_intdigest(own[i].tobytes()), good[i]))
    counts = np.zeros((2, BUCKETS), np.int64)
    for buckets, side in zip(own, good):
        counts[int(side), buckets] += 1
    return fit([own[i] for i in order], good[order], log_count_ratios(counts[1], counts[0]))


def score_quality(df: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """df with score, the probability that its whole text is good.

    A NULL, an empty text and one without known n-grams get the score that the
    model gives to no evidence, and every text gets 0.5 if there is no model. A
    column of df called score is replaced. Every row stays.
    """
    if model is None:
        return df.withColumn("score", F.lit(0.5))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        score = shared.value.score
        return pa.array([score(text.as_py()) for text in texts], pa.float64())

    return df.withColumn("score", F.arrow_udf(judge, "double")(F.col(text).cast("string")))
