"""Filter interactions against plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from taxilake.llm import filter_audit


def brute_force(rows, labels):
    fails, parts = [], defaultdict(list)
    for i, (doc, text, lang) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = set()
        if len(words) < 200:
            own.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            own.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            own.add("C")
        if re.search(r"[#$%&*|]", text):
            own.add("D")
        if doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows):
            own.add("E")
        fails.append(own)
        parts[lang or ""].append(i)
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    out, shapley = {}, defaultdict(int)
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, f in enumerate(order, 1):
                failing = {i for i in members if f in fails[i]}
                removed = failing & left
                redundant = len(failing - left)
                left -= removed
                shapley[part, f] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), redundant, sum(fails[i] == {f} for i in members),
                    sum(rows[i][0] in good for i in removed), sum(rows[i][0] in toxic for i in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def made_rows():
    """Texts that fail every mix of filters, made up for the test."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        vocabulary = [f"w{k}" for k in range(rng.choice([40, 3000]))]
        text = " ".join(rng.choices(vocabulary, k=rng.choice([5, 199, 200, 400])))
        text += rng.choice(["", "", " #", " &", "\x1c|"]) + "AB " * rng.choice([0, 0, 80])
        rows.append((i, text, rng.choice(["en", "de", None, ""])))
    rows += [(200 + i, rows[i % 30][1], "fr") for i in range(60)]
    rows += [(300, None, "en"), (301, "", None), (302, "Ünï 漢字 " * 150, "en"), (None, rows[0][1], "en"),
             (5, rows[5][1], "en"), (6, "another text under an id seen before", "en"), (303, "A" * 5000, "en")]
    return rows


@pytest.mark.parametrize("most", [1 << 29, 64])
def test_orders_match_a_walk_through_the_documents(spark, monkeypatch, most):
    monkeypatch.setattr(filter_audit, "MAX_CELLS", most)  # a full sketch must not change the result
    rows = made_rows()
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 250, 2)] + [(4, 1, 1), (None, 1, 1), (8, None, None)]
    labels = [(d, q, None if t is None else int(t)) for d, q, t in labels]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, print string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, marks).collect()
    want = brute_force(rows, labels)
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                              r.toxic_lost, r.shapley) for r in found}
    assert len(found) == len(got) == len(want) == 600 * 4
    assert got == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, marks).count() == 0
