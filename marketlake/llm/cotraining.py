"""A quality classifier for documents, trained by co-training on two views.

One classifier sees the text: hashed words and the frequencies of its bytes. The other sees only metadata:
source, language and length. Over some rounds, each labels unlabelled documents of which it is sure, and
the other learns from them. Held-out labels calibrate both views and weigh them in the final score.

The classifiers are fitted on the driver, on labelled and unlabelled documents drawn apart, each up to a number
that is a parameter; every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.words import blocks, mix, word_hashes


@dataclass(frozen=True)
class CoTraining:
    """``labelled``, ``pool``: about how many labelled and unlabelled documents to fit on at most. ``sure``: calibrated probability from which a
    view labels for the other. ``words``: size of the table that words are hashed to."""

    labelled: int = 20_000
    pool: int = 20_000
    rounds: int = 3
    sure: float = 0.98
    words: int = 1 << 15
    steps: int = 6
    seed: int = 5


def text_features(column: pa.Array, how: CoTraining) -> list[tuple[np.ndarray, np.ndarray]]:
    """Indices and values for each text: distinct words, and the square roots of byte shares."""
    found = []
    for _, offsets, data in blocks(column):
        words, first = word_hashes(offsets, data)
        slots = (mix(words, how.seed) % np.uint64(how.words)).astype(np.int64)
        for k in range(len(offsets) - 1):
            own, raw = np.unique(slots[first[k] : first[k + 1]]), np.bincount(data[offsets[k] : offsets[k + 1]], minlength=256)
            seen = np.flatnonzero(raw)
            found.append((np.concatenate((own, how.words + seen)),
                          np.concatenate((np.full(len(own), 1 / np.sqrt(max(1, len(own)))), 4 * np.sqrt(raw[seen] / max(1, len(data[offsets[k] : offsets[k + 1]])))))))
    return found


def meta_features(source: str | None, lang: str | None, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    raw = (f"source={source}", f"lang={lang}", f"size={(size or 0).bit_length()}")
    slots = [zlib.crc32(x.encode()) % 1021 for x in raw]
    return np.unique(slots), np.ones(len(set(slots)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, size: int, how: CoTraining) -> np.ndarray:
    """Logistic regression by AdaGrad; the last weight is the bias."""
    weights, squares, rng = np.zeros(size + 1), np.full(size + 1, 1e-4), np.random.default_rng(how.seed)
    for _ in range(how.steps):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            at, value = (np.concatenate([rows[i][j] for i in part]) for j in (0, 1))
            owner = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            error = 1 / (1 + np.exp(-(np.bincount(owner, weights[at] * value, len(part)) + weights[-1]))) - y[part]
            slope = np.bincount(at, error[owner] * value, size + 1) / len(part) + 1e-6 * weights
            slope[-1] = error.mean()
            squares += slope**2
            weights -= 0.1 * slope / np.sqrt(squares)
    return weights


def logits(rows: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[at] @ value + weights[-1] for at, value in rows]) if rows else np.zeros(0)


def calibrate(scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of ``y`` on columns of scores and a constant, by Newton's method."""
    x, w = np.column_stack((scores, np.ones(len(y)))), np.zeros((scores.shape[1] if scores.ndim > 1 else 1) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
    return w


@dataclass
class Model:
    text: np.ndarray
    meta: np.ndarray
    both: np.ndarray  # weights of the two views' logits, and a constant

    def scores(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack((text, meta, np.ones(len(text)))) @ self.both, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, how: CoTraining = CoTraining()) -> Model:
    """Fit on samples of ``docs`` drawn by a hash of the doc_id. Good is quality 1 and not toxic.

    Without labels of both kinds every document scores one half."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.min(good.cast("int")).alias("y"))
    ids = docs.select("doc_id").filter("doc_id is not null").distinct().join(marks, "doc_id", "left")
    total, known = ids.agg(F.count("*"), F.count("y")).first()
    limit = lambda most, n: F.lit(int(min(1.0, most / max(1, n)) * (1 << 30)))
    place = F.pmod(F.xxhash64("doc_id", F.lit(how.seed)), F.lit(1 << 30))
    drawn = ids.filter(place < F.when(F.col("y").isNull(), limit(how.pool, total - known)).otherwise(limit(how.labelled, known)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column(0), how)
            yield pa.record_batch([pa.array([x[0].astype(np.int32) for x in found], pa.list_(pa.int32())), pa.array([x[1].astype(np.float32) for x in found], pa.list_(pa.float32())),
                                   *batch.columns[1:]], ["at", "value", "source", "lang", "n_chars", "y", "doc_id"])

    rows = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(drawn), "doc_id").select("text", "source", "lang", "n_chars", "y", "doc_id").mapInArrow(
        read, "at array<int>, value array<float>, source string, lang string, n_chars long, y int, doc_id long").toArrow().sort_by("doc_id")
    text = [(a.values.to_numpy(), v.values.to_numpy()) for a, v in zip(rows["at"], rows["value"])]
    meta = [meta_features(*x) for x in zip(*(rows[c].to_pylist() for c in ("source", "lang", "n_chars")))]
    y = np.array([np.nan if v is None else v for v in rows["y"].to_pylist()], float)
    sizes = (how.words + 256, 1021)
    known = np.flatnonzero(~np.isnan(y))
    held, own = known[::4], np.setdiff1d(known, known[::4])
    if not len(held) or len(set(y[own])) < 2:
        return Model(np.zeros(sizes[0] + 1), np.zeros(sizes[1] + 1), np.zeros(3))
    pool = np.flatnonzero(np.isnan(y))
    views, taught = (text, meta), [dict(zip(own, y[own])) for _ in range(2)]
    for turn in range(how.rounds + 1):
        weights = [fit([view[i] for i in known_], np.array(list(known_.values())), size, how) for view, known_, size in zip(views, taught, sizes)]
        if turn == how.rounds:
            break
        for k, view in enumerate(views):
            slope, level = calibrate(logits([view[i] for i in held], weights[k]), y[held])
            p = 1 / (1 + np.exp(-np.clip(slope * logits([view[i] for i in pool], weights[k]) + level, -30, 30)))
            taught[1 - k].update((int(i), float(v > 0.5)) for i, v in zip(pool, p) if max(v, 1 - v) >= how.sure)
    return Model(*weights, calibrate(np.column_stack([logits([v[i] for i in held], w) for v, w in zip(views, weights)]), y[held]))


def score(docs: DataFrame, model: Model, how: CoTraining = CoTraining()) -> DataFrame:
    """``doc_id``, ``score`` (probability of a good document) and ``good`` for each row of ``docs`` (doc_id,
    text, source, lang, n_chars). Null texts have no words, null metadata is a value of its own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = logits(text_features(batch.column(1), how), model.text)
            meta = logits([meta_features(*x) for x in zip(*(c.to_pylist() for c in batch.columns[2:]))], model.meta)
            p = model.scores(text, meta)
            yield pa.record_batch([batch.column(0), pa.array(p), pa.array(p >= 0.5)], ["doc_id", "score", "good"])

    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(read, "doc_id long, score double, good boolean")
