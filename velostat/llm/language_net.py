"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window's bytes, each keeps its strongest
response, and a softmax layer turns these into language probabilities. The
network is trained in numpy on a bounded sample of labelled texts. A whole text
is cut into windows of fixed length; its probabilities are the windows' mean,
weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.exprs import free_name

UNKNOWN = "und"
WINDOW = 256  # bytes; shorter texts are padded with byte 0


@dataclass
class LanguageNet:
    languages: list[str]
    embedding: np.ndarray  # byte x dimension
    filters: dict[int, np.ndarray]  # by width: place x dimension x filter
    bias: np.ndarray
    weights: np.ndarray  # feature x language
    offset: np.ndarray

    def tables(self) -> dict[int, np.ndarray]:
        """What each byte at each place of a filter adds to its response."""
        return {w: np.einsum("bd,kdf->kbf", self.embedding, f).astype(np.float32) for w, f in self.filters.items()}

    def features(self, windows: np.ndarray, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Strongest response of every filter in every window, and where it was."""
        best, places = [], {}
        for width, table in tables.items():
            span = windows.shape[1] - width + 1
            response = table[0][windows[:, :span]]
            for k in range(1, width):
                response += table[k][windows[:, k : k + span]]
            places[width] = response.argmax(axis=1)
            best.append(np.take_along_axis(response, places[width][:, None, :], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), places

    def probabilities(self, windows: np.ndarray, tables: dict[int, np.ndarray]) -> np.ndarray:
        best = []
        for width, table in tables.items():
            span = windows.shape[1] - width + 1
            response = np.take(table[0], windows[:, :span], axis=0)
            for k in range(1, width):
                response += np.take(table[k], windows[:, k : k + span], axis=0)
            best.append(response.max(axis=1))
        return _softmax(np.maximum(np.concatenate(best, axis=1) + self.bias, 0) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _training_windows(texts: list[bytes], picked: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random stretch of each text, padded; short ones too, as texts of a few words must be told as well."""
    out = np.zeros((len(picked), WINDOW), np.uint8)
    for row, i in enumerate(picked):
        size = WINDOW if rng.random() < 0.5 else int(rng.integers(8, WINDOW))
        start = int(rng.integers(0, max(1, len(texts[i]) - size)))
        piece = np.frombuffer(texts[i][start : start + size], np.uint8)
        out[row, : len(piece)] = piece
    return out


def train(
    texts: list[str],
    labels: list[str],
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 16,
    dimensions: int = 8,
    steps: int = 600,
    batch: int = 96,
    rate: float = 0.01,
    seed: int = 5,
) -> LanguageNet:
    """Fit a network to labelled texts by Adam on the cross entropy; languages count alike."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, wanted = [t.encode() for t in texts], np.array([languages.index(x) for x in labels])
    by_language = [np.flatnonzero(wanted == i) for i in range(len(languages))]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = LanguageNet(
        languages,
        draw(256, dimensions),
        {w: draw(w, dimensions, filters) for w in widths},
        np.zeros(len(widths) * filters, np.float32),
        draw(len(widths) * filters, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    values = [net.embedding, *net.filters.values(), net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(languages), batch)
        windows = _training_windows(data, np.array([rng.choice(by_language[c]) for c in chosen]), rng)
        features, places = net.features(windows, net.tables())
        error = _softmax(features @ net.weights + net.offset)
        error[np.arange(batch), chosen] -= 1
        error /= batch
        back = (error @ net.weights.T) * (features > 0)
        embedding, by_width = np.zeros_like(net.embedding), []
        for i, (width, kernel) in enumerate(net.filters.items()):
            part = back[:, i * filters : (i + 1) * filters]
            # Only the bytes under each filter's strongest response matter.
            at = places[width][:, :, None] + np.arange(width)
            seen = windows[np.arange(batch)[:, None, None], at]
            by_width.append(np.einsum("nf,nfkd->kdf", part, net.embedding[seen]))
            np.add.at(embedding, seen, part[:, :, None, None] * kernel.transpose(2, 0, 1)[None])
        slopes = [embedding, *by_width, back.sum(axis=0), features.T @ error, error.sum(axis=0)]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def train_on(
    labelled: DataFrame, text: str, lang: str, per_language: int = 1000, stretch: int = 2000, seed: int = 5
) -> LanguageNet | None:
    """Train on a sample of about per_language texts of each language, a random stretch of each.

    The bound keeps the sample small enough for one machine whatever the size of
    the table. None if no row has both a text and a language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return None
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - stretch, F.lit(1))).cast("int")
    sample = rows.sampleBy("lang", shares, seed).select(F.substr("text", start + 1, F.lit(stretch)).alias("text"), "lang")
    # In a fixed order, so that the same table gives the same network.
    picked = sorted(map(tuple, sample.collect()), key=lambda r: (r[1], r[0]))
    return train([r[0] for r in picked], [r[1] for r in picked], seed=seed) if picked else None


def _predictor(net: LanguageNet, block: int):
    tables = net.tables()

    def predict(texts: pa.Array) -> pa.Array:
        """A struct of lang_pred and score for each text; NULL texts are unknown."""
        total = np.zeros((len(texts), len(net.languages)))
        windows, owners, sizes, waiting = [], [], [], 0

        def flush() -> None:
            p = net.probabilities(np.concatenate(windows), tables)
            np.add.at(total, np.concatenate(owners), p * np.concatenate(sizes)[:, None])
            for x in (windows, owners, sizes):
                x.clear()

        for i, text in enumerate(texts):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
            for at in range(0, len(data), block * WINDOW):  # a long text takes many blocks
                piece = data[at : at + block * WINDOW]
                rows = -(-len(piece) // WINDOW)
                padded = np.zeros(rows * WINDOW, np.uint8)
                padded[: len(piece)] = piece
                windows.append(padded.reshape(rows, WINDOW))
                owners.append(np.full(rows, i))
                sizes.append(np.minimum(WINDOW, len(piece) - WINDOW * np.arange(rows)))
                waiting += rows
                if waiting >= block:
                    flush()
                    waiting = 0
        if waiting:
            flush()
        known = total.sum(axis=1)
        share = total / np.maximum(known, 1e-12)[:, None]
        names = np.array([*net.languages, UNKNOWN], dtype=object)
        found = names[np.where(known > 0, share.argmax(axis=1), len(net.languages))]
        score = np.clip(share.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang_pred", "score"])

    def predict_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(predict, batches)

    return predict_all


def predict_language(df: DataFrame, net: LanguageNet | None, text: str = "text", block: int = 128) -> DataFrame:
    """df with lang_pred and score, its probability, from the whole text alone.

    A text without any letter, a NULL, and every text if there is no net, get
    "und" and 0. Columns of df called lang_pred or score are replaced. Every row
    stays. block is the number of windows worked on at once.
    """
    if net is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    predict = F.arrow_udf(_predictor(net, block), "struct<lang_pred:string,score:double>")
    language = free_name(df, "language")
    return (
        df.withColumn(language, predict(F.when(F.col(text).rlike(r"\p{L}"), F.col(text))))
        .withColumns({"lang_pred": F.col(language)["lang_pred"], "score": F.col(language)["score"]})
        .drop(language)
    )
