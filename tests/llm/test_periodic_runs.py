"""Periodic runs against a plain search over all periods, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from taxilake.llm import periodic_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_texts():
    """Texts of repeating blocks next to and inside each other, made up for the test."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            block = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.choice([1, 2, 3, 5, 9, 17, 40, 70]))
            words += (block * rng.randint(1, 9))[:500]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return [*texts, "", None, " \n ", "one", "the " * 900, "漢字 \x1c " * 5, "A a A a A a A a", "x" * 3000 + " y" * 6]


@pytest.mark.parametrize("tile", [1 << 15, 64])
def test_runs_match_a_search_over_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)  # small tiles are stitched together
    rows = list(enumerate(made_texts())) + [(None, "a " * 200), (7, "b c " * 100), (7, "b c " * 100)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs.periodic_runs(docs)
    digests = {(r.id, r.collapsed_sha256): r for r in periodic_runs.run_digests(found).collect()}
    got = sorted((-1 if r.id is None else r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        want.append((-1 if doc is None else doc, len(words), runs, left))
        row = digests[doc, hashlib.sha256(left.encode()).hexdigest()]
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * longest[1] // longest[2] if runs else None
        assert (row.start, row.length, row.period, row.exponent_milli) == (*longest, milli)
    assert got == sorted(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.periodic_runs(docs).count() == 0
