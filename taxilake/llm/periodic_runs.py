"""Periodic runs of words: stretches that repeat one block four times or more.

A run of period q is where many words in a row equal the word q places on. Periods are
taken by octave, from 2^k to 2^(k+1) - 1. An octave has an anchor every 2^(k+1) words, and
Z-functions from each anchor, forwards and backwards, tell for all periods of the octave how
far the words match their images. Every run holds an anchor after which it matches for 2^k
words, so anchors where no period does are passed over. Periods under 8 are compared whole.

A text longer than one tile is dealt out as overlapping tiles of its octaves, each solved
wherever it lands. They yield fragments of matching stretches; those of one document and
period that touch are stitched after a shuffle. Shorter texts are a single tile each and are
solved many at a time where they are read, with nothing to stitch or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.tokens import text_chunks

#: Times a run holds its period at least, and words in it at least.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Words of a tile, margins apart, while its octaves are small against it.
TILE_WORDS = 1 << 15
_FIRST_OCTAVE = 3  # below it, periods are compared whole
_PROBE = 8  # words that must match after an anchor before a Z-function is worth it
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def number_words(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """All texts' words; numbers equal where words are, text after text; and where each text starts.

    After every text comes a number that occurs once, so no run crosses two texts.
    """
    seen: dict[bytes, int] = {}
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    numbers = np.empty(sizes.sum(), np.int32)
    starts = np.cumsum(sizes) - sizes
    for i, own in enumerate(words):
        numbers[starts[i]:starts[i] + len(own)] = [seen.setdefault(w, len(seen)) for w in own]
        numbers[starts[i] + len(own)] = -1 - i
    return words, numbers, starts


def z_function(w: list[int]) -> list[int]:
    """For every place, how many numbers from there on equal those from the start on."""
    n = len(w)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and w[k] == w[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _whole(words: np.ndarray, period: int, first: int, last: int) -> Iterator[tuple]:
    """Matching stretches of one short period between ``first`` and ``last``; cut ones always count."""
    last = min(last, len(words) - period)
    if last <= first:
        return
    apart = np.concatenate(([first - 1], first + np.flatnonzero(
        words[first:last] != words[first + period:last + period]), [last]))
    begin, end = apart[:-1] + 1, apart[1:]
    keep = ((end - begin >= (MIN_REPEATS - 1) * period) | ((begin == first) | (end == last)) & (end > begin))
    for a, b in zip(begin[keep].tolist(), end[keep].tolist()):
        yield period, a, b


def _anchored(words: np.ndarray, octave: int, anchors: np.ndarray) -> Iterator[tuple]:
    """Matching stretches around anchors, cut one step before and two after each."""
    least, step, n = 1 << octave, 2 << octave, len(words)
    at = np.repeat(anchors, least)
    period = np.tile(np.arange(least, step), len(anchors))
    fits = at + period + _PROBE <= n
    at, period = at[fits], period[fits]
    for k in range(_PROBE):
        same = words[at + k] == words[at + period + k]
        at, period = at[same], period[same]
    for i in np.unique(at).tolist():
        ahead = z_function(words[i:i + 3 * step].tolist())
        own = [q for q in period[at == i].tolist() if ahead[q] >= least]
        if not own:
            continue
        # backwards, the words before the anchor are the pattern and those before its image the text
        low = max(0, i - step)
        back = words[low:i][::-1].tolist()
        behind = z_function([*back, -1 << 40, *words[low:i + step][::-1].tolist()])
        top = len(back) + 1 + min(step, n - i)
        for q in own:
            yield q, i - min(behind[top - q], len(back)) if back else i, i + min(ahead[q], 2 * step)


def fragments(words: np.ndarray, octaves: range, first: int, last: int) -> Iterator[tuple]:
    """(period, start, end) of stretches whose words equal those ``period`` on, for some octaves.

    Stretches or anchors from ``first`` up to ``last`` are taken; words beyond are their margin.
    """
    for k in octaves:
        if k < _FIRST_OCTAVE:
            for period in range(1 << k, 2 << k):
                yield from _whole(words, period, first, last)
        else:
            yield from _anchored(words, k, np.arange(first, last, 2 << k))


def _octaves(n: int) -> range:
    """The octaves with a period that ``n`` words can repeat often enough."""
    return range((n // MIN_REPEATS).bit_length())


def stitched(found: Iterable[tuple]) -> list[tuple]:
    """(start, length, period) of the runs that touching fragments make up."""
    joined: list[list] = []
    for period, start, end in sorted(found):
        if joined and joined[-1][0] == period and start <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], end)
        else:
            joined.append([period, start, end])
    runs: dict[tuple, int] = {}
    for period, start, end in joined:  # by rising period, so the smallest one of a stretch stays
        length = end - start + period
        if length >= max(MIN_WORDS, MIN_REPEATS * period):
            runs.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words: list[bytes], runs: Iterable[tuple]) -> bytes:
    """The words outside runs and those of each run's first period, joined by single spaces."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    gone = np.cumsum(dropped) > 0
    return b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)


def _solve_texts(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple]]]:
    """The words and runs of texts that are one tile each."""
    words, numbers, starts = number_words(texts)
    longest = max(map(len, words), default=0)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found: list[tuple] = []
    for k in _octaves(longest):
        if k < _FIRST_OCTAVE:
            found += fragments(numbers, range(k, k + 1), 0, len(numbers))
            continue
        large = np.flatnonzero(sizes >= MIN_REPEATS << k)
        counts = -(-sizes[large] // (2 << k))
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found += _anchored(numbers, k, np.repeat(starts[large], counts) + place * (2 << k))
    own: list[list[tuple]] = [[] for _ in texts]
    for run in stitched(found):
        i = int(np.searchsorted(starts, run[0], side="right")) - 1
        own[i].append((run[0] - int(starts[i]), *run[1:]))
    yield from zip(words, own)


def _result(batch: pa.RecordBatch, solved: Iterable[tuple[list[bytes], list[tuple]]]) -> pa.RecordBatch:
    solved = list(solved)
    runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for _, own in solved]
    text = pa.array([collapse(words, own) for words, own in solved], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array([len(w) for w, _ in solved], pa.int64()), pa.array(runs, _RUN_TYPE), text],
        names=["id", "n_words", "runs", "collapsed"])


def tiles(n: int, tile: int = 0) -> Iterator[tuple[range, int, int, int, int]]:
    """(octaves, first, last, begin, end): how ``n`` words are dealt out, margins included.

    Octaves that are small against a tile share it; each larger one has tiles of its own.
    """
    tile = tile or TILE_WORDS
    shared = max(_FIRST_OCTAVE, (tile // 8).bit_length() - 1)
    every = _octaves(n)
    for octaves in [every[:shared], *(every[k:k + 1] for k in every[shared:])]:
        if not octaves:
            continue
        step = 2 << octaves[-1]
        size = -(-max(tile, 4 * step) // step) * step
        for first in range(0, n, size):
            yield octaves, first, min(n, first + size), max(0, first - step), min(n, first + size + 3 * step)


def _long_text_runs(docs: DataFrame) -> DataFrame:
    """(key, runs) of texts dealt out as tiles; ``docs`` has key and text."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch):
                for i, text in enumerate(texts, start):
                    _, numbers, _ = number_words([text])
                    for octaves, first, last, begin, end in tiles(len(numbers) - 1):
                        yield pa.RecordBatch.from_pylist([{
                            "key": batch.column(0)[i].as_py(), "low": octaves[0], "high": octaves[-1] + 1,
                            "first": first, "last": last, "begin": begin, "words": numbers[begin:end].tobytes()}],
                            schema=pa.schema([("key", pa.int64()), ("low", pa.int32()), ("high", pa.int32()),
                                              ("first", pa.int64()), ("last", pa.int64()), ("begin", pa.int64()),
                                              ("words", pa.binary())]))

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begin = row["begin"]
                found = list(fragments(np.frombuffer(row["words"], np.int32), range(row["low"], row["high"]),
                                       row["first"] - begin, row["last"] - begin))
                period, start, end = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), row["key"])), pa.array(period), pa.array(start + begin),
                     pa.array(end + begin)], names=["key", "period", "start", "end"])

    dealt = docs.mapInArrow(deal, "key bigint, low int, high int, first bigint, last bigint, begin bigint, words binary")
    found = (dealt.repartition("key", "low", "first")
             .mapInArrow(solve, "key bigint, period bigint, start bigint, end bigint"))
    each = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(each.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("start") + F.col("period")
    return (found.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("piece", F.sum("new").over(each.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "period", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("key", "start", length.alias("length"), "period")
            .where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_REPEATS * F.col("period")))
            .groupBy("key", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``, which has ``id_col`` and text.

    A run is a stretch of words with smallest period q that repeats four times or more, has six
    words or more and can't be extended. ``runs`` lists start, length and period in that order;
    ``collapsed`` is the text with one period left of each run. Null texts are empty, rows may
    share an id or have none, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, runs {_RUNS}, collapsed string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch):
                yield _result(batch.slice(start, len(texts)), _solve_texts(texts))

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch):
                part = batch.slice(start, len(texts))
                runs = [[(r["start"], r["length"], r["period"]) for r in own or ()] for own in part.column(2).to_pylist()]
                yield _result(part, zip(map(bytes.split, texts), runs))

    # two bytes hold a word and its space, so a text this short is within one tile
    short = F.octet_length("text") <= 2 * TILE_WORDS
    long = docs.where(~short).withColumn("key", F.xxhash64("id", "text"))
    found = _long_text_runs(long.select("key", "text"))
    return docs.where(short).mapInArrow(run, schema).union(
        long.join(found, "key", "left").select("id", "text", "runs").mapInArrow(finish, schema))


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each row of ``periodic_runs``, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one of the smallest period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start, -r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
