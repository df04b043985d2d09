"""Quality rules: a hashed n-gram classifier beside fixed counts of each text.

The counts catch what needs no model: too few words, and texts that mostly repeat
their own three-word windows. Of the others, a logistic regression over hashed
words and characters, fitted on labelled rows and calibrated, rejects those whose
chance of being good text is under a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.linear import Classifier, char_block, fit_classifier, labelled_sample, word_block
from taxilake.llm.linear import Block, WORD_BITS
from taxilake.llm.tokens import combine, hash_words, run_starts, set_aside, text_chunks

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Texts are rejected under this chance of being good.
MIN_QUALITY = 0.5
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicate_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, the words inside three-word windows that occur more than once in it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(np.cumsum(sizes)[owner] - np.arange(len(hashes)) >= 3)
    if not len(at):
        return np.zeros(len(sizes), np.int64)
    window = combine(combine(hashes[at], hashes[at + 1]), hashes[at + 2])
    key = (owner[at].astype(np.uint64) << np.uint64(52)) | (window >> np.uint64(12))
    order = np.argsort(key)
    first = run_starts(key[order])
    runs = np.diff(np.append(first, len(key)))
    again = at[order[np.repeat(runs > 1, runs)]]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=len(sizes))


def text_counts(texts: list[bytes]) -> tuple[list[np.ndarray], Block]:
    """The counts of each text, and its words as classifier features."""
    words: list[bytes] = []
    sizes, dup_lines = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    ends = []
    for i, text in enumerate(texts):
        own = text.split()
        sizes[i], dup_lines[i] = len(own), _duplicate_lines(text)
        words += own
        ends.append(len(words))
    exact = hash_words(words)
    lowered = hash_words([w.lower() for w in words])
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    kinds = np.zeros(256, np.uint8)
    kinds[:] = 1
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[128:192] = 0  # continuation bytes: a code point counts once
    symbols = np.zeros(256, np.uint8)
    symbols[list(_SYMBOLS)] = 1
    total = lambda table: np.add.reduceat(table[data], starts, dtype=np.int64)
    # an end mark keeps empty texts in place among the features
    features = np.insert((lowered >> np.uint64(64 - WORD_BITS)).astype(np.int32), ends, _END_FEATURE)
    block = Block(features, np.cumsum(sizes + 1) - sizes - 1, 1 / (sizes + 1))
    return [sizes, total(kinds), total(symbols), dup_lines, _repeated_words(exact, sizes)], block


_END_FEATURE = int(word_block([b""]).features[0])


def base_failed(n_words: Column | str = "n_words", n_repeat_words: Column | str = "n_repeat_words") -> Column:
    """Too short, or mostly made of its own repeated windows."""
    words, repeated = (F.col(c) if isinstance(c, str) else c for c in (n_words, n_repeat_words))
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def apply_rules(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the counts, ``quality``, ``base_failed`` and ``kept`` to whole ``docs``; null texts are empty.

    All columns of ``docs`` stay, but those named like an added one, which it replaces.
    """
    added = (*_COUNTS, "quality")
    docs = docs.drop(*added, "base_failed", "kept")
    place = docs.columns.index("text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + [f"{c} bigint" for c in _COUNTS] + ["quality double"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, batch.schema.names[place]):
                counts, words = text_counts(texts)
                quality = classifier.of([words, char_block(texts)])
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, counts), pa.array(quality)],
                                                 names=[*part.schema.names, *added])

    return (docs.mapInArrow(run, schema).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_QUALITY)))


def train(source_dir: str, spark: SparkSession) -> Classifier:
    """Fit the classifier on the labelled documents of a folder of tables."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return fit_classifier(labelled_sample(docs, labels, F.col("quality")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, chance of good quality and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs, train(source_dir, spark)).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "quality")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    docs, own = set_aside(docs, "text")
    return apply_rules(docs, train(source_dir, spark)).where("kept").select(*own)
