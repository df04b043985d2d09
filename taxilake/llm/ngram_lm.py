"""Interpolated modified Kneser-Ney language model over hashed n-grams.

Counting: tasks reduce their texts to distinct n-grams before anything is
shuffled, as packed blocks dealt by the hash of the n-gram's history, so all
continuations of a history meet in one shard. A block writes each word's hash
once and numbers its n-grams' words by it. A shard holds a bounded share of
the histories; each order passes the distinct n-grams on to the next lower one,
whose counts are therefore Kneser-Ney continuation counts.

Storage: every shard is a file of sorted hash arrays in a shared folder. Workers
map it into memory and look a batch's n-grams up in hash order, so a page is
touched once per batch and nothing is loaded whole.

The folder must be one that workers can map (a shared mount). Files are
written under a temporary name and renamed, so a task that runs again after a
lost executor leaves the same files.
"""

from __future__ import annotations

import json
import mmap
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.tokens import combine, distinct, hash_words, run_starts, text_chunks
from taxilake.session import state_root

END, BEGIN = b"\n", b"\t"  # not words: words hold no white space
#: N-grams held by a counting task before they are reduced and sent on.
FLUSH_TOKENS = 1 << 22
#: Bytes of training text for each shard of the model.
SHARD_BYTES = 32 << 20
_BIG = 255  # counts from here on are kept beside the one-byte counts


@dataclass(frozen=True)
class Model:
    """What a worker needs to score: the folder, and totals of the training text."""

    folder: str
    order: int
    shard_bits: int
    tokens: int
    types: int
    discounts: tuple[tuple[float, float, float], ...]  # by order, unigrams first
    unigram_mass: tuple[float, float]  # continuation total, and what discounts free


# -- n-grams of texts ---------------------------------------------------------

def _tokens(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of begin marks, words and end marks; positions of real tokens; tokens per text."""
    words: list[bytes] = []
    sizes = np.empty(len(texts), np.int64)
    pad = [BEGIN] * (order - 1)
    for i, text in enumerate(texts):
        own = text.lower().split()
        sizes[i] = len(own) + 1
        words += pad
        words += own
        words.append(END)
    real = np.ones(len(words), bool)
    starts = np.cumsum(sizes + order - 1) - sizes - order + 1
    for k in range(order - 1):
        real[starts + k] = False
    return hash_words(words), np.flatnonzero(real), sizes


def _grams(tokens: np.ndarray, at: np.ndarray, order: int) -> list[np.ndarray]:
    """The hashes of each position's token and of those before it, the nearest first."""
    return [tokens[at - k] for k in range(order)]


def _histories(grams: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the 1, 2, ... tokens before each position."""
    found = grams[1:2]
    for before in grams[2:]:
        found.append(combine(found[-1], before))
    return found


# -- counting -----------------------------------------------------------------

def _reduce(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """One row per n-gram, counts summed."""
    key = combine(_histories(grams)[-1], grams[0]) if len(grams) > 1 else grams[0]
    order = np.argsort(key)
    first = run_starts(key[order])
    kept = order[first]
    return [g[kept] for g in grams], [np.add.reduceat(c[order], first) if len(first) else c for c in counts]


def _pack(grams: list[np.ndarray], counts: list[np.ndarray], bits: int) -> Iterator[tuple[int, bytes]]:
    """Rows dealt into shards by the hash of their history, each shard's as one compressed block."""
    shards = _shard(_histories(grams)[-1] if len(grams) > 1 else grams[0], bits)
    order = np.argsort(shards, kind="stable")
    bounds = np.searchsorted(shards[order], np.arange((1 << bits) + 1))
    press = zstandard.ZstdCompressor(level=1).compress
    for shard in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[shard]:bounds[shard + 1]]
        words, numbers = distinct(np.concatenate([g[own] for g in grams]))
        columns = [*numbers.astype(np.uint32).reshape(len(grams), -1), *(c[own].astype(np.uint32) for c in counts)]
        # rows with equal words side by side, and equal bytes of a column too, compress well
        near = np.argsort(columns[min(1, len(grams) - 1)].astype(np.uint64) << np.uint64(32) | columns[len(grams) - 1])
        planes = [c[near].view(np.uint8).reshape(-1, 4).T.tobytes() for c in columns]
        head = np.array([len(words), len(own), len(grams)], np.int64).tobytes()
        yield int(shard), press(b"".join([head, words.tobytes(), *planes]))


def _unpack(block: bytes) -> tuple[list[np.ndarray], list[np.ndarray]]:
    data = zstandard.ZstdDecompressor().decompress(block)
    n_words, n, order = np.frombuffer(data, np.int64, 3).tolist()
    words = np.frombuffer(data, np.uint64, n_words, 24)
    columns = [np.ascontiguousarray(p.T).view(np.uint32).ravel()
               for p in np.frombuffer(data, np.uint8, offset=24 + 8 * n_words).reshape(-1, 4, n)]
    return [words[c] for c in columns[:order]], [c.astype(np.int64) for c in columns[order:]]


def _pair(history: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """An n-gram's hash; its top bits are its history's, so both lie in one shard."""
    low = np.uint64(64 - bits)
    return ((history >> low) << low if bits else np.uint64(0)) | (combine(history, word) >> np.uint64(bits))


def _shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


_PACKED = "shard int, block binary, stats array<bigint>"
_PACKED_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.binary()), ("stats", pa.list_(pa.int64()))])


def _row(shard: int, block: bytes | None, stats: list[int] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([v], f.type) for v, f in zip((shard, block, stats), _PACKED_ARROW)],
        schema=_PACKED_ARROW)


def _count_texts(order: int, bits: int):
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        grams = [np.concatenate(c) for c in zip(*held)]
        held.clear()
        for shard, block in _pack(*_reduce(grams, [np.ones(len(grams[0]), np.int64)]), bits):
            yield _row(shard, block)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        size = 0
        for batch in batches:
            for _, texts in text_chunks(batch):
                tokens, at, _ = _tokens(texts, order)
                held.append(_grams(tokens, at, order))
                size += len(at)
                if size >= FLUSH_TOKENS:
                    yield from flush(held)
                    size = 0
        if size:
            yield from flush(held)

    return run


def _save(folder: str, level: int, shard: int, arrays: dict[str, np.ndarray], counts: dict[str, np.ndarray]) -> None:
    """Write a shard's arrays as one file: where each lies, as JSON, and their bytes.

    Counts take one byte each; those too large for it stand beside, with their places.
    """
    arrays = dict(arrays)
    for name, values in counts.items():
        big = np.flatnonzero(values >= _BIG)
        arrays |= {name: np.minimum(values, _BIG).astype(np.uint8), f"{name}_at": big, f"{name}_big": values[big]}
    places, at = {}, 0
    for name, values in arrays.items():
        places[name] = (values.dtype.str, at, len(values))
        at += -(-values.nbytes // 8) * 8
    head = json.dumps(places).encode()
    head += b" " * (-len(head) % 8)
    path = _file(folder, level, shard)
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for values in arrays.values():
            out.write(values.tobytes() + b"\0" * (-values.nbytes % 8))
    os.replace(own, path)


def _load(folder: str, level: int, shard: int) -> dict[str, np.ndarray]:
    """A shard's arrays, mapped into memory. Every shard has its file, so a missing one is an error."""
    with open(_file(folder, level, shard), "rb") as f:
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    size = int.from_bytes(data[:8], "little")
    return {name: np.frombuffer(data, kind, n, 8 + size + at)
            for name, (kind, at, n) in json.loads(data[8:8 + size]).items()}


def _file(folder: str, level: int, shard: int) -> str:
    return os.path.join(folder, f"{level}-{shard}.ngrams")


def _store_level(folder: str, level: int, bits: int):
    """Merge each shard's n-grams of one order, store them, and pass on the next lower order's.

    Rows of statistics (order, n-grams counted 1 to 4 times, types, continuation
    total, free counts of 3 and more, tokens) travel along to the result.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, list] = {}
        place = TaskContext.get().partitionId()
        if place < 1 << bits:
            shards[place] = []  # a shard without n-grams has a file too
        for batch in batches:
            for row in batch.to_pylist():
                if row["stats"] is not None:
                    yield _row(row["shard"], None, row["stats"])
                else:
                    shards.setdefault(row["shard"], []).append(row["block"])
        for shard in sorted(shards):
            runs = [_unpack(block) for block in shards.pop(shard)]
            empty = [np.empty(0, np.uint64)] * level, [np.empty(0, np.int64)]
            grams, counts = ([np.concatenate(c) for c in zip(*side)] for side in zip(*(runs or [empty])))
            del runs
            grams, counts = _reduce(grams, counts)
            count, raw = counts[0], counts[-1]  # of the highest order they are the same
            yield _row(shard, None, [level, *(int((count == k).sum()) for k in (1, 2, 3, 4)), len(count),
                                     int(count.sum()), int((count >= 3).sum()), int(raw.sum())])
            if level == 1:
                _save(folder, level, shard, {"key": grams[0]}, {"count": count, "raw": raw})
                continue
            history = _histories(grams)[-1]
            key = _pair(history, grams[0], bits)
            order = np.argsort(key)
            arrays, stored = {"key": key[order]}, {"count": count[order]}
            order = np.argsort(history)
            lead, ranked = history[order], count[order]
            first = run_starts(lead)
            total = lambda x: np.add.reduceat(x, first, dtype=np.int64) if len(first) else x.astype(np.int64)
            _save(folder, level, shard, arrays | {"history": lead[first]}, stored | {
                "total": total(ranked), "ones": total(ranked == 1), "twos": total(ranked == 2), "more": total(ranked > 2)})
            del key, history, lead, ranked, order, arrays, stored
            for to, block in _pack(*_reduce(grams[:-1], [np.ones(len(count), np.int64), raw]), bits):
                yield _row(to, block)

    return run


def shared_path(folder: str) -> str:
    """The local path of a folder on a mount that driver and workers share."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{folder}: workers map the model's files, so its folder must be "
                         "on a shared mount; pass one as model_dir")
    return url.path


def train(docs: DataFrame, order: int = 3, model_dir: str | None = None) -> Model:
    """Count the n-grams of ``docs.text`` and store the model in a new folder of ``model_dir``.

    ``model_dir`` defaults to the session's shared checkpoint folder. A null text
    counts as an empty one, which still ends in one end token.
    """
    spark = docs.sparkSession
    folder = os.path.join(shared_path(model_dir or state_root(spark)), f"ngrams-{uuid.uuid4().hex}")
    os.makedirs(folder)
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, -(-size // SHARD_BYTES) - 1).bit_length()
    rows = texts.mapInArrow(_count_texts(order, bits), _PACKED)
    for level in range(order, 0, -1):
        rows = (rows.repartitionById(1 << bits, F.col("shard"))
                .mapInArrow(_store_level(folder, level, bits), _PACKED))
    fields = ("level", "n1", "n2", "n3", "n4", "types", "total", "more", "tokens")
    sums = (rows.select(*(F.col("stats")[i].alias(f) for i, f in enumerate(fields)))
            .groupBy("level").agg(*(F.sum(f).alias(f) for f in fields[1:])).collect())
    by_level = {r["level"]: r for r in sums}
    if not by_level[1]["types"]:
        return Model(folder, order, bits, 0, 0, ((0.0,) * 3,) * order, (0.0, 0.0))
    discounts = tuple(_discounts(by_level[k]) for k in range(1, order + 1))
    low = by_level[1]
    free = sum(d * n for d, n in zip(discounts[0], (low["n1"], low["n2"], low["more"])))
    return Model(folder, order, bits, low["tokens"], low["types"], discounts, (float(low["total"]), free))


def _discounts(n) -> tuple[float, float, float]:
    """Chen and Goodman's discounts for counts of 1, 2 and more, from the counts of counts."""
    if not (n["n1"] and n["n2"]):
        return 0.5, 0.5, 0.5  # too little text to estimate them
    y = n["n1"] / (n["n1"] + 2 * n["n2"])
    own = (1 - 2 * y * n["n2"] / n["n1"], 2 - 3 * y * n["n3"] / n["n2"],
           3 - 4 * y * n["n4"] / n["n3"] if n["n3"] else 1.0)
    return tuple(min(max(d, 0.05), k) for k, d in zip((0.95, 1.95, 2.95), own))


# -- scoring ------------------------------------------------------------------

class _Arrays:
    """The mapped files of one order; lookups go through a shard at a time, in hash order."""

    def __init__(self, model: Model, level: int):
        self.model, self.level, self.open = model, level, {}

    def _get(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self.open:
            self.open[shard] = _load(self.model.folder, self.level, shard)
        return self.open[shard]

    def find(self, keys: np.ndarray, index: str, *names: str) -> list[np.ndarray]:
        """The values ``names`` of each key in the sorted array ``index``; 0 where it is missing."""
        out = [np.zeros(len(keys), np.int64) for _ in names]
        order = np.argsort(keys)
        keys = keys[order]
        shards = _shard(keys, self.model.shard_bits)
        bounds = np.searchsorted(shards, np.arange((1 << self.model.shard_bits) + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            arrays = self._get(shard)
            there = arrays[index]
            if not len(there):
                continue
            part = slice(bounds[shard], bounds[shard + 1])
            place = np.minimum(np.searchsorted(there, keys[part]), len(there) - 1)
            hit = there[place] == keys[part]
            at, place = order[part][hit], place[hit]
            for values, name in zip(out, names):
                found = arrays[name][place].astype(np.int64)
                full = np.flatnonzero(found == _BIG)
                found[full] = arrays[f"{name}_big"][np.searchsorted(arrays[f"{name}_at"], place[full])]
                values[at] = found
        return out


def _discounted(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return count - np.array((0.0, *discounts))[np.minimum(count, 3)]


def _log_probabilities(model: Model, levels: list[_Arrays], tokens, at) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each token's model probability, and its plain count in the training text."""
    bits = model.shard_bits
    word = tokens[at]
    seen, which = distinct(word)
    cont, raw = levels[0].find(seen, "key", "count", "raw")
    total, free = model.unigram_mass
    flat = 1.0 / (model.types + 1)  # one more type stands for all unknown words
    chance = (_discounted(cont, model.discounts[0]) + free * flat) / total if total else np.full(len(seen), flat)
    chance, raw = chance[which], raw[which]
    for k, history in enumerate(_histories(_grams(tokens, at, model.order)), start=1):
        d = model.discounts[k]
        different, which = distinct(history)
        total, ones, twos, more = (x[which] for x in levels[k].find(
            different, "history", "total", "ones", "twos", "more"))
        known = np.flatnonzero(total)
        (count,) = levels[k].find(_pair(history[known], word[known], bits), "key", "count")
        freed = d[0] * ones[known] + d[1] * twos[known] + d[2] * more[known]
        chance[known] = (_discounted(count, d) + freed * chance[known]) / total[known]
    return np.log10(chance), raw


_SCORES = (("n_tokens", "bigint"), ("n_known", "bigint"), ("base_score", "double"), ("score", "double"))


def score(docs: DataFrame, model: Model, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Score every whole text of ``docs``: log10 probability under the model and a unigram base.

    Returns the columns ``keep`` and n_tokens (words and the end), n_known (tokens
    seen in training), base_score (add-one unigram), score, and perplexity.
    """
    keep = list(keep)
    kept = docs.select(*keep, "text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
                       + [f"{n} {t}" for n, t in _SCORES])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = [_Arrays(model, k) for k in range(1, model.order + 1)]
        for batch in batches:
            parts = []
            for _, texts in text_chunks(batch, limit=8 << 20):
                tokens, at, sizes = _tokens(texts, model.order)
                logs, raw = _log_probabilities(model, levels, tokens, at)
                first = np.cumsum(sizes) - sizes
                base = np.log10((raw + 1.0) / (model.tokens + model.types + 1))
                parts.append((sizes, np.add.reduceat((raw > 0).astype(np.int64), first),
                              np.add.reduceat(base, first), np.add.reduceat(logs, first)))
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] or [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns],
                                             names=[*keep, *(n for n, _ in _SCORES)])

    return (kept.mapInArrow(run, schema)
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def is_held_out(doc_id: str, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document belongs to the fold kept out of training; one without an id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def corpus_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", is_held_out("doc_id").alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return (score(docs, model, keep=("doc_id", "held_out"))
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score", "perplexity"))
