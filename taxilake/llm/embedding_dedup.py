"""Near-duplicate embeddings of one label, by comparing all of its vectors.

Equal vectors are folded into one class first. The classes of a label are dealt into
shards of a bounded size, and every two shards of a label meet once, in a task that holds
just these two, so no link is missed. A matrix product in single precision finds the candidates;
pairs count once their cosine in double precision reaches the threshold. At this shard size
the product takes less time than searching a graph of neighbours, which also misses links.

A task returns, for each vector, its number of links and one vector it is joined to, so the
output grows with the vectors and not with the links among them.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.session import state_root

#: Classes in a shard, on average; fewer if they are wider than ``SHARD_WIDTH`` numbers.
SHARD_VECTORS = 16_000
SHARD_WIDTH = 64
BLOCK = 256  # vectors compared with a shard at once
CHECKED = 1 << 20  # numbers read at once to confirm candidates
_SLACK = 1e-4  # more than single precision's error


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(part: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's ids, copies and vectors."""
    body = part["rep"].to_numpy(np.int64), part["copies"].to_numpy(np.int64), np.stack(part["embedding"].to_numpy())
    return pd.DataFrame({"label": [part["label"].iloc[0]], "shard": [part["shard"].iloc[0]],
                         "shards": [part["shards"].iloc[0]], "body": [pickle.dumps(body)]})


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked vector and the smallest one that these links join it to."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _link_shards(threshold: float):
    """Compares the two shards of a group, or its only one with itself."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        packs = [pickle.loads(body) for body in part["body"]]
        (ids, copies, vectors), (others, other_copies, asked) = packs[0], packs[-1]
        if len(packs) == 1 and part["low"].iloc[0] != part["high"].iloc[0]:  # the other shard is empty
            asked = asked[:0]
        unit = _unit(vectors)
        single = unit.astype(np.float32).T
        links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
        nodes = roots = np.empty(0, np.int64)
        for start in range(0, len(asked), BLOCK):
            block = _unit(asked[start:start + BLOCK])
            q, at = np.nonzero(block.astype(np.float32) @ single >= threshold - _SLACK)
            sure = others[start + q] != ids[at]
            step = max(1, CHECKED // unit.shape[1])
            for i in range(0, len(q), step):
                near = slice(i, i + step)
                sure[near] &= np.einsum("md,md->m", block[q[near]], unit[at[near]]) >= threshold
            q, at = start + q[sure], at[sure]
            other_links += np.bincount(q, weights=copies[at], minlength=len(others)).astype(np.int64)
            if len(packs) == 2:
                links += np.bincount(at, weights=other_copies[q], minlength=len(ids)).astype(np.int64)
            found = _roots(others[q], ids[at])
            nodes, roots = _roots(np.concatenate((nodes, found[0])), np.concatenate((roots, found[1])))
        counted = np.concatenate((ids[links > 0], others[other_links > 0]))
        return pd.DataFrame({
            "rep": np.concatenate((counted, nodes)), "root": np.concatenate((counted, roots)),
            "links": np.concatenate((links[links > 0], other_links[other_links > 0], np.zeros(len(nodes), np.int64)))})

    return run


def meetings(packs: DataFrame) -> DataFrame:
    """Each shard once for every shard of its label, under the numbers of the two that meet."""
    partners = packs.select("label", "shard", "body", F.explode(F.expr("sequence(0, shards - 1)")).alias("other"))
    return partners.select("label", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "body")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98,
                           shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are compared within a label. Null labels, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing. Vectors of different
    lengths are compared with those of their own. Rows that repeat an id are one vector each.
    """
    state_root(vectors.sparkSession)
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    sound = rows.where(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sound = sound.withColumn("print", F.sha2(F.to_json(F.struct("embedding")), 256))
    classes = (sound.groupBy("label", "print")
               .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
                    F.first("embedding").alias("embedding"))
               .withColumn("label", F.struct("label", F.size("embedding").alias("width"))).checkpoint())
    sizes = classes.groupBy("label").agg(F.ceil(
        F.count("*") * F.greatest("label.width", F.lit(SHARD_WIDTH)) / (SHARD_WIDTH * shard_vectors)).alias("shards"))
    shards = (classes.join(sizes, "label")
              .select(F.to_json("label").alias("label"), F.pmod(F.xxhash64("rep"), "shards").cast("long").alias("shard"),
                      "shards", "rep", "copies", "embedding"))
    packs = (shards.groupBy("label", "shard")
             .applyInPandas(_pack, "label string, shard bigint, shards bigint, body binary").checkpoint())
    spread = int(packs.agg(F.sum(F.col("shards") + 1)).first()[0] or 2) // 2  # a task for each two shards that meet
    found = (meetings(packs).repartition(spread, "label", "low", "high").groupBy("label", "low", "high")
             .applyInPandas(_link_shards(threshold), "rep bigint, links bigint, root bigint").checkpoint())
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    members = sound.select("vec_id", F.struct("label", F.size("embedding").alias("width")).alias("label"), "print").join(
        classes.select("label", "print", "rep", "copies"), ["label", "print"])
    joined = connected_components(
        found.select(F.col("rep").alias("a"), F.col("root").alias("b"))
        .union(members.select(F.col("vec_id").alias("a"), F.col("rep").alias("b"))))
    linked = (members.join(counts, "rep", "left")
              .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
              .groupBy("vec_id").agg(F.max("n_links").alias("n_links")))
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    found = near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
