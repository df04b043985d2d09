"""Linear models over hashed text features, fitted on a bounded labelled sample.

A feature block lists a hashed feature for every occurrence, text after text; a
text's score is the sum of its features' weights times the block's scale. The same
fit serves two classes and ordered grades: grades share one weight vector and
differ in their thresholds (proportional odds).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.tokens import hash_words, run_starts, text_chunks
from taxilake.session import state_root

WORD_BITS, CHAR_BITS = 18, 16
#: Labelled rows a model is fitted on at most.
SAMPLE_ROWS = 8_000
_FIT_ROWS = 500  # of the sample, taken at a time to bound the driver's memory
_SAMPLE_PARTS = 16


@dataclass(frozen=True)
class Block:
    """Feature ids of all texts end to end, where each text starts, and each text's scale."""

    features: np.ndarray
    starts: np.ndarray
    scale: np.ndarray


Featurize = Callable[[list[bytes]], list[Block]]


def _block(features: np.ndarray, sizes: np.ndarray, scale: np.ndarray) -> Block:
    return Block(features, np.cumsum(sizes) - sizes, scale)


def word_block(texts: list[bytes]) -> Block:
    """Each word's share of its text; an end mark keeps empty texts in place."""
    words: list[bytes] = []
    sizes = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.lower().split()
        sizes[i] = len(own) + 1
        words += own
        words.append(b"\n")
    return _block((hash_words(words) >> np.uint64(64 - WORD_BITS)).astype(np.int32), sizes, 1 / sizes)


def char_block(texts: list[bytes]) -> Block:
    """Each run of three bytes' share of its text, case kept."""
    data = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.uint32)
    mixed = data * np.uint32(0x9E3779B1)
    mixed[:-1] ^= data[1:] * np.uint32(0x85EBCA77)
    mixed[:-2] ^= data[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x27D4EB2F)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    return _block((mixed >> np.uint32(32 - CHAR_BITS)).astype(np.int32) + (1 << WORD_BITS), sizes, 1 / sizes)


def words_and_chars(texts: list[bytes]) -> list[Block]:
    return [word_block(texts), char_block(texts)]


FEATURES = (1 << WORD_BITS) + (1 << CHAR_BITS)


def scores(blocks: list[Block], weights: np.ndarray) -> np.ndarray:
    """Each text's weighted sum."""
    return sum(np.add.reduceat(weights[b.features], b.starts, dtype=np.float64) * b.scale for b in blocks)


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: Column, limit: int = SAMPLE_ROWS,
                    id_col: str = "doc_id") -> DataFrame:
    """(id, text, grade) of at most ``limit`` labelled rows, chosen by the hash of their id.

    Ids labelled more than once take their highest grade; rows without id or grade are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), grade.cast("int").alias("grade")).dropna()
              .groupBy("id").agg(F.max("grade").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    # the sample is bounded by limit, whatever the table's size
    return (docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(chosen), "id")
            .select("id", "text", "grade"))


@dataclass(frozen=True)
class Ordinal:
    """Shared weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, margin: np.ndarray) -> np.ndarray:
        """For each text, the chances that its grade is over 0, over 1, and so on."""
        return _sigmoid(margin[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def gather(sample: DataFrame, featurize: Featurize) -> list:
    """The sample's (id, grade, distinct features, values), in order of id; bounded by the sample."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch):
                keys, values = [], []
                for b in featurize(texts):
                    sizes = np.diff(np.append(b.starts, len(b.features)))
                    owner = np.repeat(np.arange(len(texts)), sizes)
                    order = np.sort((owner << 32) | b.features)
                    first = run_starts(order)
                    keys.append(order[first])
                    values.append(np.diff(np.append(first, len(order))) * b.scale[order[first] >> 32])
                keys, values = np.concatenate(keys), np.concatenate(values).astype(np.float32)
                order = np.argsort(keys, kind="stable")
                keys, values = keys[order], values[order]
                bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
                part = batch.slice(start, len(texts))
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), cut(keys.astype(np.int32)), cut(values)],
                    names=["id", "grade", "features", "values"])

    state_root(sample.sparkSession)
    rows = sample.mapInArrow(run, f"id {sample.schema['id'].dataType.simpleString()}, grade int, "
                                  "features binary, values binary")
    # stored first and then read part by part: the driver's JVM never holds the whole sample
    rows = rows.repartition(_SAMPLE_PARTS).checkpoint().toLocalIterator()
    return sorted(rows, key=lambda r: (r["id"], bytes(r["features"])))


def fit(rows: list, features: int = FEATURES, grades: int = 2, ridge: float = 1e-6,
        passes: int = 80, step: float = 0.5) -> Ordinal:
    """Fit a proportional-odds model to gathered rows by full-batch AdaGrad.

    Without rows, or with a single grade, the model says the same of every text.
    """
    y = np.array([r["grade"] for r in rows], np.int64)
    share = np.array([(y > k).mean() if len(y) else 0.0 for k in range(grades - 1)])
    share = np.clip(share, 1e-3, 1 - 1e-3)
    theta = np.log((1 - share) / share)
    weights = np.zeros(features)
    if len(np.unique(y)) < 2:
        return Ordinal(weights.astype(np.float32), theta)
    blocks = [rows[i:i + _FIT_ROWS] for i in range(0, len(rows), _FIT_ROWS)]
    seen, theta_seen = np.full(features, 1e-12), np.full(grades - 1, 1e-12)
    for _ in range(passes):
        slope, tilt = -ridge * weights, np.zeros(grades + 1)
        for k, block in enumerate(blocks):
            _add_slopes(block, y[k * _FIT_ROWS:k * _FIT_ROWS + len(block)], len(y), weights, theta, slope, tilt)
        seen += slope ** 2
        weights += step * slope / np.sqrt(seen)
        theta_seen += tilt[1:-1] ** 2
        theta = np.sort(theta + step * tilt[1:-1] / np.sqrt(theta_seen))
    return Ordinal(weights.astype(np.float32), theta)


def _add_slopes(rows: list, y: np.ndarray, total: int, weights: np.ndarray, theta: np.ndarray,
                slope: np.ndarray, tilt: np.ndarray) -> None:
    """Add some rows' share of the log likelihood's slopes, by weight and by threshold."""
    ids = np.frombuffer(b"".join([r["features"] for r in rows]), np.int32)
    values = np.frombuffer(b"".join([r["values"] for r in rows]), np.float32)
    sizes = np.array([len(r["features"]) // 4 for r in rows])
    margin = np.add.reduceat(weights[ids] * values, np.cumsum(sizes) - sizes)
    edges = np.concatenate((np.full((len(y), 1), 0.0), _sigmoid(theta[None, :] - margin[:, None]),
                            np.full((len(y), 1), 1.0)), axis=1)
    low, high = edges[np.arange(len(y)), y], edges[np.arange(len(y)), y + 1]
    chance = np.maximum(high - low, 1e-12)
    slope += np.bincount(ids, weights=values * np.repeat((low + high - 1) / total, sizes), minlength=len(weights))
    np.add.at(tilt, y + 1, high * (1 - high) / chance / total)
    np.add.at(tilt, y, -low * (1 - low) / chance / total)


def calibrate(margin: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Platt's slope and offset, so sigmoid(slope * margin + offset) is a probability."""
    positive = y.sum()
    if not len(y) or positive in (0, len(y)):
        return 1.0, 0.0
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    x = np.stack((margin, np.ones(len(y))), axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = _sigmoid(x @ found)
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        found = found + np.linalg.solve(bend, x.T @ (target - p) - 1e-3 * (found - [1.0, 0.0]))
    return max(float(found[0]), 1e-3), float(found[1])


@dataclass(frozen=True)
class Classifier:
    """A calibrated two-class model over words and characters."""

    model: Ordinal
    slope: float
    offset: float

    def probability(self, texts: list[bytes]) -> np.ndarray:
        return self.of(words_and_chars(texts))

    def of(self, blocks: list[Block]) -> np.ndarray:
        margin = scores(blocks, self.model.weights) - self.model.thresholds[0]
        return _sigmoid(self.slope * margin + self.offset)


def fit_classifier(sample: DataFrame, featurize: Featurize = words_and_chars) -> Classifier:
    """Fit on four fifths of a labelled sample and calibrate on the rest."""
    rows = gather(sample, featurize)
    held = rows[::5]
    model = fit([r for i, r in enumerate(rows) if i % 5])
    margin = np.array([float(model.weights[np.frombuffer(r["features"], np.int32)]
                             @ np.frombuffer(r["values"], np.float32)) for r in held])
    return Classifier(model, *calibrate(margin - model.thresholds[0], np.array([r["grade"] for r in held])))
