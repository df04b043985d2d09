"""A training corpus from raw documents: judged, filtered, deduplicated and packed.

Each stage is a function of (spark, docs, source_dir) that takes what the stage before kept.
All but the last return the columns of ``documents``; the last places every kept document in
training sequences. ``run`` writes each stage's result and reads it back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import near_dedup, packing, quality_rules, site_quality
from taxilake.llm.tokens import set_aside
from taxilake.session import state_root


def judge_sites(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that their text and their site's record say are poor."""
    return site_quality.keep_good(spark, docs, source_dir)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the fixed counts or the quality model."""
    return quality_rules.keep_good(spark, docs, source_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles.

    Rows that share an id but not the text are documents of their own. Of rows with the same
    id and text one stays; documents without an id all stay.
    """
    docs, own = set_aside(docs, "doc_id", "text")
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = near_dedup.near_duplicates(keyed, width=5, percent=80, id_col="_key")
    first = found.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("_key")).distinct()
    kept = keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).drop("_key")
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(*own)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document in training sequences of several permitted lengths."""
    return packing.pack_by_tokenizer(docs)


STAGES = [
    ("site quality", judge_sites),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored in the shared folder."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
