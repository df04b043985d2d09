"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

One hash of every shingle fills all bins of a signature; empty bins borrow from
a bin found by a fixed random walk (optimal densification), so short texts keep
unbiased signatures. Bands of bins are bucket keys. Texts with equal sets are
first folded into one class, then every bucket links its members to its smallest
class only, so a bucket of n classes costs n candidate pairs.

A member that turns out unlike its bucket's centre may still resemble another
member. Those left in a different component than the centre are compared with
the bucket's other members, unless the pair is already ruled out by the Jaccard
distances to the centre, a metric, or by sketches of both sets. A sketch has one
bit per slot that some shingle falls in: two sets differ in at least as many
shingles as their sketches differ in bits, so no link is lost and only pairs
that may be links need their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.tokens import combine, hash_words, run_starts, text_chunks
from taxilake.session import state_root

BINS, BANDS, ROWS = 256, 42, 6
SKETCH_BITS = 2048
_ROW_BITS = np.uint64(12)  # of a text's place in its chunk
_HASH_BITS = np.uint64(52)


def shingle_sets(texts: list[bytes], width: int) -> np.ndarray:
    """Sorted (place of text, 52-bit hash) keys of each text's distinct word shingles.

    A text with fewer words than ``width`` has its whole word sequence as one shingle.
    """
    words: list[bytes] = []
    sizes = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.lower().split()
        sizes[i] = len(own)
        words += own
    hashes = hash_words(words)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    left = ends[owner] - np.arange(len(words))  # words from here to the text's end
    found = hashes
    whole = [(owner[at], found[at]) for at in [np.flatnonzero((sizes[owner] == 1) & (left == 1))]] if width > 1 else []
    for k in range(1, width):
        found = combine(found[:-1], hashes[k:]) if len(found) else found
        if k < width - 1:
            at = np.flatnonzero((sizes[owner] == k + 1) & (left == k + 1))
            whole.append((owner[at], found[at]))
    at = np.flatnonzero(left >= width)
    owners = np.concatenate([owner[at], *(o for o, _ in whole)]).astype(np.uint64)
    values = np.concatenate([found[at], *(v for _, v in whole)])
    keys = np.sort((owners << _HASH_BITS) | (values >> _ROW_BITS))
    return keys[run_starts(keys)]


def _walks() -> np.ndarray:
    """Bins that each bin tries in turn when it is empty, the same for every text."""
    return np.random.default_rng(20_011).integers(0, BINS, (1024, BINS))


def _sketches(keys: np.ndarray, n: int) -> np.ndarray:
    """The sketches of ``n`` texts' shingle sets, 64 bits to a number."""
    bits = np.zeros((n, SKETCH_BITS), bool)
    bits[(keys >> _HASH_BITS).astype(np.int64), (keys % np.uint64(SKETCH_BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _bands(keys: np.ndarray, n: int, walks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle count, set fingerprint and band hashes of ``n`` texts."""
    owner = (keys >> _HASH_BITS).astype(np.int64)
    value = keys & np.uint64((1 << 52) - 1)
    counts = np.bincount(owner, minlength=n)
    prints = np.zeros((n, 2), np.uint64)
    for k, seed in enumerate((np.uint64(0x51), np.uint64(0xC3))):
        np.add.at(prints[:, k], owner, combine(np.full(len(value), seed), value))
    slot = (keys >> np.uint64(44)).astype(np.int64)  # text and bin
    first = run_starts(slot)
    values, filled = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    values[slot[first]], filled[slot[first]] = value[first], True
    rows = np.flatnonzero(counts)
    empty = np.flatnonzero(~filled.reshape(n, BINS)[rows].ravel())
    empty = rows[empty // BINS] * BINS + empty % BINS
    for step in range(1 << 20):
        if not len(empty):
            break
        source = empty // BINS * BINS + (walks[step % 1024][empty % BINS] + step // 1024) % BINS
        ready = filled[source]
        values[empty[ready]] = values[source[ready]]
        empty = empty[~ready]
    parts = values.reshape(n, BINS)[:, :BANDS * ROWS].reshape(n, BANDS, ROWS)
    hashed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for k in range(ROWS):
        hashed = combine(hashed, parts[:, :, k])
    return counts, prints, hashed.astype(np.int64)


def signatures(docs: DataFrame, width: int, id_col: str = "doc_id") -> DataFrame:
    """(id, n_shingles, set_print, bands, sketch) of every whole text; null texts are empty."""
    def lists(rows: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = _walks()
        for batch in batches:
            for start, texts in text_chunks(batch):
                keys = shingle_sets(texts, width)
                counts, prints, bands = _bands(keys, len(texts), walks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts),
                     pa.array([p.tobytes() for p in prints], pa.binary()),
                     lists(bands), lists(_sketches(keys, len(texts)))],
                    names=["id", "n_shingles", "set_print", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(
        run, "id bigint, n_shingles bigint, set_print binary, bands array<bigint>, sketch array<bigint>")


def _overlaps(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add to (a, b) pairs the sizes of both sets' intersection and union."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, left in text_chunks(batch, "text_a"):
                n = len(left)
                for more, right in text_chunks(batch.slice(start, n), "text_b"):
                    own = left[more:more + len(right)]
                    x, y = shingle_sets(own, width), shingle_sets(right, width)
                    both = np.sort(np.concatenate((x, y)))
                    same = both[1:][both[1:] == both[:-1]]
                    count = lambda k: np.bincount((k >> _HASH_BITS).astype(np.int64), minlength=len(own))
                    common = count(same)
                    at = batch.slice(start + more, len(own))
                    yield pa.RecordBatch.from_arrays(
                        [at.column(0), at.column(1), pa.array(common), pa.array(count(x) + count(y) - common)],
                        names=["a", "b", "common", "total"])

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a bigint, b bigint, common bigint, total bigint"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Rows sharing an id are one node,
    with the text of one of them; rows without an id or without words link with nothing.
    """
    spark = docs.sparkSession
    state_root(spark)
    signed = signatures(docs, width, id_col).checkpoint()
    worded = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = worded.groupBy("set_print").agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"),
                                              F.min("n_shingles").alias("n"))
    copies = worded.select("id", "set_print").join(classes.select("set_print", "rep"), "set_print") \
        .where("id != rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    # a set this small can only be similar enough if it is equal
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
    members = classes.where(F.col("n") >= least).select("rep", F.explode("bands").alias("bucket"))
    centres = (members.groupBy("bucket").agg(F.min("rep").alias("centre"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "centre"))
    buckets = members.join(centres, "bucket").checkpoint()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text").join(
        buckets.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    stars = buckets.where("rep != centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
    near = _overlaps(stars, texts, width).checkpoint()
    alike = F.expr(f"100 * common >= {percent} * total")
    links = near.where(alike).select("a", "b")
    first = connected_components(links)
    sets = worded.select(F.col("id").alias("rep"), F.col("n_shingles").alias("n"), "sketch")
    rest = _unsettled(buckets, near, first, sets, percent)
    more = _overlaps(rest, texts, width).where(alike).select("a", "b")
    found = connected_components(links.union(more).union(copies))
    return (signed.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def _unsettled(buckets: DataFrame, near: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket in different components that may still be links.

    The distances to the bucket's centre and the sketches of both sets must allow it.
    """
    part = found.select(F.col("node").alias("rep"), F.col("component").alias("part"))
    far = near.select(F.col("a").alias("centre"), F.col("b").alias("rep"),
                      (1 - F.col("common") / F.col("total")).alias("distance"))
    placed = (buckets.join(far, ["centre", "rep"], "left").join(part, "rep", "left")
              .select("bucket", "rep", F.coalesce("part", "rep").alias("part"),
                      F.coalesce("distance", F.lit(0.0)).alias("distance"), "centre")
              .join(part.select(F.col("rep").alias("centre"), F.col("part").alias("main")), "centre", "left")
              .withColumn("main", F.coalesce("main", "centre")))
    contested = placed.where("part != main").select("bucket").distinct()
    placed = (placed.where("rep != centre").join(contested, "bucket", "left_semi")
              .join(sets.dropDuplicates(["rep"]), "rep").checkpoint())
    apart = placed.where("part != main").select("bucket", *(F.col(c).alias(f"x_{c}") for c in (
        "rep", "part", "distance", "n", "sketch")))
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("x_sketch")[i])) for i in range(SKETCH_BITS // 64))
    return (placed.join(apart, "bucket")
            .where((F.col("part") != F.col("x_part"))
                   & ((F.col("part") == F.col("main")) | (F.col("rep") < F.col("x_rep")))
                   & (F.abs(F.col("distance") - F.col("x_distance")) <= 1 - percent / 100 + 1e-9)
                   & ((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("x_n"))))
            .select(F.least("rep", "x_rep").alias("a"), F.greatest("rep", "x_rep").alias("b")).distinct())


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets overlap by 85 percent or more."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs, width=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
