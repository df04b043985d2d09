"""How document filters interact: what each removes in every order they can be applied.

Four filters look at one text alone; the last fails a text that a smaller id has too. A
counting Bloom filter over all texts clears those that are certainly unique: a text whose
cells were not all hit twice has no equal. Only the others shuffle, and their whole texts
decide. The prepass is a filter of at most ``MAX_CELLS`` bits, so it can be broadcast; in a
table too large for it more texts shuffle, and the result stays the same.

Every document then counts once under the set of filters it fails. Those counts add up to
any order's result, so the orders are worked out on a few rows per part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.tokens import text_chunks
from taxilake.session import state_root

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
#: One letter for each filter: length, variety, capitals, symbols, repeated text.
FILTERS = "ABCDE"
#: Bits of the duplicate sketch: 16 for each document, up to 64 MB in all.
CELLS_PER_TEXT, MAX_CELLS = 16, 1 << 29
_BITMAP_BITS = 1 << 15  # of one row of Spark's bitmap aggregate
_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(128, 192))


def own_failures(text: bytes) -> int:
    """Filters A to D that a text fails, as bits from the lowest."""
    words = text.split()
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS)))
               > MAX_CAPITAL_PERCENT * len(text.translate(None, _CONTINUED))) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def repeat_sketch(prints: DataFrame, cells: int) -> np.ndarray:
    """Bytes whose bits mark the cells hit at least twice by the hashes in column ``print``."""
    hit = prints.select(F.explode(F.array(*_cells(cells))).alias("cell"))
    twice = hit.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    rows = (twice.groupBy(F.expr(f"cell div {_BITMAP_BITS}").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("cell") % _BITMAP_BITS).alias("bits"))).collect()
    sketch = np.zeros(max(cells, _BITMAP_BITS) // 8, np.uint8)
    for r in rows:
        sketch[r["part"] * _BITMAP_BITS // 8:][:_BITMAP_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return sketch


def _cells(cells: int) -> list:
    """The two cells of a text's hash."""
    return [F.col("print").bitwiseAND(F.lit(cells - 1)),
            F.shiftrightunsigned("print", 32).bitwiseAND(F.lit(cells - 1))]


def document_failures(docs: DataFrame, cells: int | None = None) -> DataFrame:
    """(doc_id, part, fails, n): the filters that documents fail, as counts that add up.

    ``docs`` has doc_id, text and lang; a null text or lang is empty. A document in the repeated
    filter has two rows more: one that takes it out of its first set, one that puts it in its
    final one. Rows without an id never fail for repetition, nor do rows that share text and id.
    """
    spark = docs.sparkSession
    state_root(spark)
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("print", F.xxhash64("text"))
    if cells is None:
        cells = min(MAX_CELLS, 1 << (CELLS_PER_TEXT * docs.count()).bit_length())
    sketch = spark.sparkContext.broadcast(repeat_sketch(docs, cells))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = sketch.value
            hit = np.ones(len(batch), bool)
            for shift in (0, 32):
                cell = (batch.column(3).to_numpy().view(np.uint64) >> np.uint64(shift)) & np.uint64(cells - 1)
                hit &= (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            fails = [own_failures(t) for _, texts in text_chunks(batch) for t in texts]
            text = pa.compute.if_else(pa.array(hit), batch.column(2), pa.scalar(None, batch.column(2).type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), text, batch.column(3), pa.array(fails, pa.int32())],
                names=["doc_id", "part", "text", "print", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(run, f"doc_id {id_type}, part string, text string, print bigint, bits int")
    letters = [F.when(F.col("bits").bitwiseAND(1 << i) != 0, c).otherwise("") for i, c in enumerate(FILTERS[:4])]
    found = found.withColumn("fails", F.concat(*letters)).drop("bits").checkpoint()
    maybe = found.where("text IS NOT NULL AND doc_id IS NOT NULL")
    first = maybe.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("print").alias("print"))
    late = maybe.drop("text").join(first.drop("text"), ["doc_id", "print"], "left_anti")
    row = lambda df, fails, n: df.select("doc_id", "part", fails.alias("fails"), F.lit(n).cast("long").alias("n"))
    fails = F.col("fails")
    return (row(found, fails, 1).union(row(late, fails, -1))
            .union(row(late, F.concat(fails, F.lit(FILTERS[4])), 1)))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every filter order removes, in each part of the corpus.

    ``labels`` has doc_id, quality and toxic; an id labelled more than once takes the highest
    of each. Returns part, filter_order, step and, as counts of documents: kept, removed,
    redundant (failing, but removed by an earlier filter), unique_fails (failing this filter
    alone), good_lost, toxic_lost and shapley (removed by this filter over all orders). An
    empty ``docs`` gives no rows.
    """
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("int").alias("toxic")).where("good + toxic > 0")
    counts = document_failures(docs).join(labels, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        *(F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")))
    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")
    steps = (counts.select("*", orders)
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("own", F.expr("contains(fails, substring(filter_order, step, 1))"))
             .withColumn("gone", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")))
    total = lambda condition, c="n": F.sum(F.when(F.expr(condition), F.col(c)).otherwise(0))
    found = steps.groupBy("part", "filter_order", "step").agg(
        total("NOT own AND NOT gone").alias("kept"), total("own AND NOT gone").alias("removed"),
        total("own AND gone").alias("redundant"), total("own AND length(fails) = 1").alias("unique_fails"),
        total("own AND NOT gone", "good").alias("good_lost"), total("own AND NOT gone", "toxic").alias("toxic_lost"))
    shares = found.groupBy("part", F.expr("substring(filter_order, step, 1)").alias("filter")).agg(
        F.sum("removed").alias("shapley"))
    return (found.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
            .join(shares, ["part", "filter"]).drop("filter"))


def document_filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filters' interactions over all documents of a folder of tables."""
    return filter_interactions(spark.read.parquet(f"{source_dir}/documents.parquet"),
                               spark.read.parquet(f"{source_dir}/labels.parquet"))
