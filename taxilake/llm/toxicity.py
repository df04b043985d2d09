"""Toxicity grades by cumulative-link ordinal regression over sparse text features.

Grades share one weight vector; ordered thresholds separate them. The features are
the distinct words of a text and their beginnings, so a word never seen in training
still counts through its stem. The result is the expected severity.

Labels say only whether a text is toxic. Its grade is 2 where it holds more marker
features than the median toxic text of the sample, and 1 otherwise; markers are features
that toxic texts of the sample hold more often than chance explains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.linear import Block, Ordinal, fit, gather, labelled_sample, scores
from taxilake.llm.tokens import hash_words, run_starts, text_chunks

BITS = 18
STEM_BYTES = 6
#: A text counts as toxic from this expected severity on.
MIN_SEVERITY = 0.25
_PUNCTUATION = b".,;:!?\"'()[]"


def _features(texts: list[bytes]) -> list[Block]:
    """Each text's distinct words and stems, without punctuation at their ends."""
    words: list[bytes] = []
    sizes = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = {w.strip(_PUNCTUATION) for w in text.lower().split()}
        own |= {b"^" + w[:STEM_BYTES] for w in own}
        own.add(b"\n")  # keeps empty texts in place
        sizes[i] = len(own)
        words += own
    keys = (np.repeat(np.arange(len(texts), dtype=np.uint64), sizes) << np.uint64(32)) \
        | (hash_words(words) >> np.uint64(64 - BITS))
    keys = np.sort(keys)
    keys = keys[run_starts(keys)]
    starts = np.searchsorted(keys >> np.uint64(32), np.arange(len(texts), dtype=np.uint64))
    return [Block((keys & np.uint64((1 << BITS) - 1)).astype(np.int64), starts, np.ones(len(texts)))]


def _informative(rows: list) -> np.ndarray:
    """For each feature, how much it tells toxic texts from others; 0 for rare and neutral ones.

    The log ratio of its shares in both kinds of text, smoothed, beyond what chance gives.
    """
    def shares(grade: int) -> tuple[np.ndarray, int]:
        own = [np.frombuffer(r["features"], np.int32) for r in rows if r["grade"] == grade]
        return (np.bincount(np.concatenate(own), minlength=1 << BITS) if own else np.zeros(1 << BITS)), len(own)

    (clean, n_clean), (toxic, n_toxic) = shares(0), shares(1)
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    noise = 2.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - noise, 0)


def _graded(rows: list, telling: np.ndarray) -> list[dict]:
    """Rows with a severity grade, and only features that tell toxic texts from others, so weighted."""
    graded = []
    for r in rows:
        own = np.frombuffer(r["features"], np.int32)
        own = own[(telling[own] != 0) | (own == _ALWAYS)]
        graded.append({"grade": r["grade"], "features": own.tobytes(), "markers": int((telling[own] > 0).sum()),
                       "values": np.where(own == _ALWAYS, 1, telling[own]).astype(np.float32).tobytes()})
    median = np.median([r["markers"] for r in graded if r["grade"]] or [0])
    return [r | {"grade": r["grade"] and 1 + int(r["markers"] > median)} for r in graded]


_ALWAYS = int(hash_words([b"\n"])[0] >> np.uint64(64 - BITS))  # the mark that every text has


def fit_severity(sample: DataFrame) -> Ordinal:
    """Fit the grades 0 (not toxic), 1 and 2 on a bounded sample of (id, text, grade 0 or 1)."""
    rows = gather(sample, _features)
    telling = _informative(rows)
    model = fit(_graded(rows, telling), features=1 << BITS, grades=3, ridge=1e-6, step=0.3, passes=300)
    scale = telling.copy()
    scale[_ALWAYS] = 1
    return Ordinal((model.weights * scale).astype(np.float32), model.thresholds)


def grade(docs: DataFrame, model: Ordinal) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (most likely) and ``toxic`` to every row of ``docs``.

    Whole texts are scored; null ones are empty. Columns of ``docs`` named like an added one go.
    """
    added = ("severity", "grade", "toxic")
    docs = docs.drop(*added)
    place = docs.columns.index("text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + ["severity double", "grade int"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, batch.schema.names[place]):
                over = model.exceed(scores(_features(texts), model.weights))
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(over.sum(axis=1)), pa.array((over >= 0.5).sum(axis=1), pa.int32())],
                    names=[*part.schema.names, "severity", "grade"])

    return docs.mapInArrow(run, schema).withColumn("toxic", F.col("severity") >= MIN_SEVERITY)


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_severity(labelled_sample(docs, labels, F.col("toxic")))
    return grade(docs, model).drop("text")
