"""White-space words of UTF-8 texts, hashed in bulk inside a task.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text turned into Python words at a time; bounds a task's memory.
CHUNK_BYTES = 4 << 20
#: Texts in one chunk at most, so a text's place fits beside a hash in 64 bits.
CHUNK_TEXTS = 1 << 12

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as bytes) of a batch, about ``limit`` bytes at a time; null is empty."""
    values = batch.column(column).cast(pa.binary())
    sizes = np.cumsum(np.diff(np.frombuffer(values.buffers()[1], np.int32)
                              [values.offset:values.offset + len(values) + 1]).astype(np.int64))
    start = 0
    while start < len(values):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        end = min(end, start + CHUNK_TEXTS)
        yield start, [t or b"" for t in values.slice(start, end - start).to_pylist()]
        start = end


def set_aside(docs: DataFrame, *kept: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but ``kept`` under a reserved name, and the columns that undo it.

    What is added in between can then bear any name without touching the rows' own columns.
    """
    names = {c: c if c in kept else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())),
            [F.col(n).alias(c) for c, n in names.items()])


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(words):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    x = (left * _MULTIPLIER) ^ (right + (left >> _HALF))
    x ^= x >> _HALF
    x *= _FINISH
    return x ^ (x >> _HALF)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Positions where a sorted array's value changes, the first included."""
    if not len(ordered):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and each value's place among them."""
    order = np.argsort(values)
    ordered = values[order]
    first = run_starts(ordered)
    which = np.empty(len(values), np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    return ordered[first], which
