"""Embedding links against a full comparison of made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from taxilake.llm.embedding_dedup import SHARD_VECTORS, meetings, near_duplicate_vectors


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05,
                           base[0] + rng.normal(size=(200, 16)) * 0.08, base[1:4], base[1:4]])
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(near)]
    rows += [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, rows[0][1], None),
             (9004, [None] * 16, 0), (9005, [], 0), (9006, [1.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in rows[:len(near)]}
    links = {i: [j for j in sound if j != i and sound[j][1] == l and float(v @ sound[j][0]) >= 0.98]
             for i, (v, l) in sound.items()}

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        return min(seen)

    got = near_duplicate_vectors(vectors, shard_vectors=50).collect()
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got)
    true = sum(map(len, links.values()))
    assert true > 1000 and found == true
    for r in got:
        assert r.component_id == (smallest(r.vec_id) if r.vec_id in links else r.vec_id)
        assert r.n_links == len(links.get(r.vec_id, []))
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_rare_pairs_across_full_shards_are_all_found(spark):
    """Most vectors are merely alike, crowded around few centres; their near copies lie in other shards."""
    rng = np.random.default_rng(8)
    n = 3 * SHARD_VECTORS - 1000
    base = rng.normal(size=(30, 64))[rng.integers(0, 30, n)] + rng.normal(size=(n, 64)) * 0.22
    every = np.concatenate([base, base[:1000] + rng.normal(size=(1000, 64)) * 0.01]).astype(np.float32)
    unit = every.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    pairs = [np.argwhere(unit[i:i + 1000] @ unit.T >= 0.98) + (i, 0) for i in range(0, len(unit), 1000)]
    a, b = np.concatenate(pairs).T
    links = np.bincount(a, minlength=len(unit)) - 1  # without itself
    smallest, before = np.arange(len(unit)), None
    while not np.array_equal(smallest, before):
        before = smallest.copy()
        np.minimum.at(smallest, a, before[b])
    assert 2000 <= links.sum() < len(unit)
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(unit)), "embedding": every.tolist(), "label": 1}))
    got = near_duplicate_vectors(vectors).toPandas().sort_values("vec_id")
    assert (got["n_links"].to_numpy() == links).all()
    assert (got["component_id"].to_numpy() == smallest).all()


def test_shards_meet_once_and_two_at_a_time(spark):
    packs = spark.createDataFrame([("x", i, 4, bytes([i])) for i in range(4)], "label string, shard long, shards long, body binary")
    met = {(r.low, r.high): sorted(r.bodies) for r in meetings(packs).groupBy("low", "high").agg(
        F.collect_list("body").alias("bodies")).collect()}
    assert met == {(i, j): [bytes([x]) for x in sorted({i, j})] for i in range(4) for j in range(i, 4)}
