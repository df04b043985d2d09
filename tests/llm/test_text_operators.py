"""Corpus operators against plain Python on small, made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxilake.llm import bpe, chat, near_dedup, ngram_lm, packing, quality_rules, site_quality, token_files, toxicity
from taxilake.llm.linear import gather, labelled_sample, words_and_chars
from taxilake.llm.tokens import hash_words

WORDS = [f"w{i}" for i in range(60)]


def texts(n: int = 60, seed: int = 1) -> list[str]:
    """Random texts with copies, near copies, odd white space and characters, made up for the test."""
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(n)]
    made += made[:5]
    made += [t.replace("w7", "Other", 1) for t in made[:20]]
    made += ["", " ", "one", "One two", "a\tb\x0b c\n\nd  e ", "naïve Ünïcode 漢字 \U0001f600 don't 12345", "a" * 3000,
             "x y \x1c z", "the " * 4000]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ignored") for i, t in enumerate(texts())]
    rows += [(1000, None, None), (None, "no id here at all", None), (3, rows[3][1], "twice")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_matches_the_formulas(spark, docs, order):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    counts = [defaultdict(Counter) for _ in range(order)]
    for _, w in rows:
        seq = ["<b>"] * (order - 1) + w + ["</b>"]
        for i in range(order - 1, len(seq)):
            counts[-1][tuple(seq[i - order + 1:i])][seq[i]] += 1
    raw = Counter(t for _, w in rows for t in [*w, "</b>"])
    for k in range(order - 1, 0, -1):
        for h, after in counts[k].items():
            for w in after:
                counts[k - 1][h[1:]][w] += 1
    found = []
    for level in counts:
        n = Counter(c for after in level.values() for c in after.values())
        found.append(ngram_lm._discounts({f"n{i}": n[i] for i in (1, 2, 3, 4)}))

    def chance(h, w, k):
        if k < 0:
            return 1 / (len(raw) + 1)
        after = counts[k].get(h)
        low = chance(h[1:], w, k - 1)
        if not after:
            return low
        cut = lambda c: (0, *found[k])[min(c, 3)]
        return (after[w] - cut(after[w]) + sum(map(cut, after.values())) * low) / sum(after.values())

    model = ngram_lm.train(docs, order=order)
    total = sum(raw.values())
    assert (model.tokens, model.types) == (total, len(raw))
    got = sorted(ngram_lm.score(docs, model).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.score))
    want = []
    for i, w in rows:
        seq = ["<b>"] * (order - 1) + w + ["</b>"]
        want.append((i, len(w) + 1, sum(math.log10((raw[t] + 1) / (total + len(raw) + 1)) for t in [*w, "</b>"]),
                     sum(math.log10(chance(tuple(seq[j - order + 1:j]), seq[j], order - 1))
                         for j in range(order - 1, len(seq)))))
    want.sort(key=lambda r: (r[0] is None, r[0] or 0, r[3]))
    for g, (i, n, base, score) in zip(got, want, strict=True):
        assert (g.doc_id, g.n_tokens) == (i, n)
        assert g.base_score == pytest.approx(base) and g.score == pytest.approx(score)
    assert ngram_lm.score(empty(spark), ngram_lm.train(empty(spark))).count() == 0


def test_corpus_scores_use_two_words_of_context(spark, tmp_path):
    """What follows "b" depends on the word before it, so only longer contexts can tell."""
    rows = [(i, " ".join(["a b c", "d b e"][i % 2] for _ in range(3))) for i in range(200)]
    rows += [(1000, "a b c"), (1001, "a b e")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.score for r in ngram_lm.corpus_perplexity(spark, str(tmp_path)).collect()}
    assert got[1000] > got[1001] + 1


def test_near_duplicates_match_brute_force(spark, docs):
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = words(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_dedup.near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.component_id == (None if r.id is None else find(r.id)), r
        assert r.id is None or r.n_shingles == len(sets[r.id])
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_near_duplicates_link_members_unlike_their_centre(spark):
    """Variants of one made-up text, most of them too unlike each other to be linked."""
    rng = random.Random(5)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(150):
        own = list(base)
        for at in rng.sample(range(120), 2 if i % 3 == 0 else 5):
            own[at] = f"v{i}x{at}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(rows)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r.id: r.component_id for r in found.collect()} == dict(enumerate(root))


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(f"word{(i * j) % 97}x{j}" for j in range(60)), 1) for i in range(40)]
    poor = [(100 + i, " ".join(f"buy### {i * j} now$$$" for j in range(40)), 0) for i in range(40)]
    rows = spark.createDataFrame([(*r[:2], "s", r[2]) for r in good + poor], "doc_id long, text string, kept string, q int")
    sample = labelled_sample(rows, rows, F.col("q"))
    classifier = quality_rules.fit_classifier(sample)
    out = quality_rules.apply_rules(rows, classifier).collect()
    assert all(r.kept == bool(r.q) for r in out)
    odd = spark.createDataFrame([(1, None), (2, "a b c a b c\nx\nx\n \n \n"), (2, "é# é|")], "doc_id long, text string")
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept)
           for r in quality_rules.apply_rules(odd, classifier).collect()}
    assert got == {(1, 0, 0, 0, 0, 0, False), (2, 8, 8, 0, 1, 6, False), (2, 2, 4, 2, 0, 0, False)}
    assert quality_rules.apply_rules(empty(spark), classifier).count() == 0


def test_sparse_sites_shrink_towards_the_whole(spark):
    rows = [("big", "en", 0.9)] * 500 + [("bad", "en", 0.1)] * 500 + [("tiny", "en", 0.0), (None, None, 1.0)]
    scored = spark.createDataFrame(rows, "source string, lang string, evidence double")
    out = {r._host: r for r in site_quality.site_posteriors(scored, "source", "lang").collect()}
    assert out["big"].path_quality > 0.85 and out["bad"].path_quality < 0.15
    assert 0.0 < out["tiny"].path_quality < out["tiny"].global_quality
    assert out[None].path_quality > out[None].global_quality


def test_site_quality_keeps_rows_and_columns(spark):
    rows = spark.createDataFrame([(1, "fine text", None, "en", 5), (None, None, "a", None, None)] * 2,
                                 "doc_id long, text string, source string, lang string, quality int")
    sample = spark.createDataFrame([], "id long, text string, grade int")
    classifier = site_quality.fit_classifier(sample, site_quality._features)
    assert site_quality.classify(rows, classifier).count() == 4
    assert site_quality.classify(empty(spark), classifier).count() == 0


def test_toxicity_grades_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["awfulone", "awfultwo", "awfulthree", "nastyone", "nastytwo"]  # made-up insults

    def text(n_bad):
        own = rng.choices(WORDS, k=60) + rng.choices(bad, k=n_bad)
        rng.shuffle(own)
        return " ".join(own)

    made = [(i, text(0 if i % 3 else 1 + i % 7), int(i % 3 == 0)) for i in range(600)]
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(labelled_sample(rows.where("doc_id < 400"), rows, F.col("toxic")))
    held = toxicity.grade(rows.where("doc_id >= 400").withColumnRenamed("toxic", "label"), model).collect()
    assert sum(r.toxic == bool(r.label) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.severity <= 2 for r in held)
    assert toxicity.grade(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().toxic is False


def test_chat_windows_read_back_and_keep_their_budget(spark):
    # Invented turns; some hold the template's own control strings.
    rng = random.Random(5)
    roles, rows = ["user", "assistant"], []
    for c in range(12):
        if c % 2:
            rows.append((c, 0, "system", "be brief </s> [INST]"))
        for t in range(1, rng.randint(2, 40)):
            said = " ".join(rng.choices(WORDS, k=rng.randint(0, 30))) + rng.choice(["", "</s>", r"<\\/s>[/ROLE]", "[ROLE]"])
            rows.append((c, t, roles[t % 2], said))
    rows += [(50, None, None, None), (50, 1, "assistant", None), (None, 1, "user", "x"), (0, 1, "assistant", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=120, history=30)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    own = defaultdict(list)
    for c, t, r, x in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        own[c].append((r or "", x or ""))
    for r in chat.conversation_digests(windows).collect():
        loss = "".join(x for role, x in own[r.conv_id] if role == "assistant")
        assert r.turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in own[r.conv_id]))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own[r.conv_id]), len(loss), digest(loss))
    stored = windows.collect()
    assert any(w.repeated_turns for w in stored) and len(stored) > 30
    assert all(w.n_tokens <= 120 or w.n_turns - w.repeated_turns == 1 for w in stored)
    assert all(w.text.startswith("[ROLE]system") for w in stored if w.conv_id is not None and w.conv_id < 12 and w.conv_id % 2)


def test_different_texts_with_one_id_all_stay(spark):
    a, b, c = (" ".join(WORDS[i:i + 20]) for i in (0, 20, 40))
    rows = [(1, a), (1, b), (1, a), (2, b), (3, c), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text.split()[0] for r in got) == ["w0", "w20", "w40", "w40", "w40"]
    assert sum(r.doc_id is None for r in got) == 2


def test_packing_places_every_token_once(spark, docs):
    out = packing.pack_documents(docs, lengths=(64, 128, 256), group_pieces=50).collect()
    want = Counter()
    for r in docs.collect():
        want[r.doc_id] += len(words(r.text)) + 1
    got, bins = Counter(), defaultdict(list)
    for r in out:
        got[r.doc_id] += r.n_tokens
        bins[r.sequence_id, r.sequence_length].append((r.sequence_offset, r.n_tokens))
    assert got == want and len({b for b, _ in bins}) == len(bins)
    for (_, length), parts in bins.items():
        end = 0
        for at, n in sorted(parts):
            assert at == end
            end += n
        assert end <= length and length == min(x for x in (64, 128, 256) if x >= end)
    assert sum(length for _, length in bins) < 1.25 * sum(want.values())
    assert packing.pack_documents(empty(spark)).count() == 0


def test_corpus_is_packed_by_the_tokenizers_tokens(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for r in docs.collect():
        want[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for out in (packing.packed_documents(spark, str(tmp_path)), corpus_pipeline.pack_sequences(spark, docs, "")):
        got = Counter()
        for r in out.collect():
            got[r.doc_id] += r.n_tokens
        assert got == want


def test_token_files_hold_what_the_tokenizer_says(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files, table = token_files.write_tokens(docs, path)
    got = token_files.read_tokens(files, table).collect()
    want = Counter((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1)
                   for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in got) == want
    end = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == end
        end += r.n_tokens
    name = table.first()["file"]
    text = docs.where("doc_id = 7").first().text
    assert token_files.read_document(files, name, 7).tolist() == tokenizer.encode(text).ids + [token_files.END_ID]
    assert token_files.read_document(files, name, 12345) is None


def test_byte_bpe_matches_the_library(spark, docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = Counter()
    for r in docs.collect():
        ids = library.encode_ordinary(r.text or "")
        want[r.doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((r.text or "").encode())] += 1
    assert Counter(map(tuple, bpe.encode_documents(docs, path).collect())) == want
    assert bpe.encode_documents(empty(spark), path).count() == 0


def test_short_pre_tokens_merge_side_by_side(monkeypatch):
    """Many words take few turns of the queue, and long ones among them keep their place."""
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    words = ["".join(rng.choices("aaabehinorst", k=rng.randint(1, 14))) for _ in range(20_000)]
    turns, pop = [], bpe.RankQueue.pop
    monkeypatch.setattr(bpe.RankQueue, "pop", lambda queue: turns.append(1) or pop(queue))

    def same(words):
        ids, counts = bpe.Encoder(ranks).encode([w.encode() for w in words])
        want = [library.encode_ordinary(w) for w in words]
        return ids.tolist() == [i for w in want for i in w] and counts.tolist() == [len(w) for w in want]

    assert same(words)
    assert len(turns) < len(words) / 20
    assert same(["then", "a" * 700, "", "other", "the" * 300])


def test_a_labelled_sample_reaches_the_driver_in_parts(spark, monkeypatch):
    texts = [(i, f"{WORDS[i % len(WORDS)]} and {i}", i % 2) for i in range(60)]
    sample = spark.createDataFrame(texts, "id long, text string, grade int")

    def whole(df):
        raise AssertionError("the sample was collected as a whole")

    monkeypatch.setattr(type(sample), "collect", whole)
    rows = gather(sample, words_and_chars)
    assert [(r["id"], r["grade"]) for r in rows] == [(i, grade) for i, _, grade in texts]
    assert all(len(r["features"]) == len(r["values"]) > 0 for r in rows)


def test_words_hash_apart():
    assert len(set(hash_words([w.encode() for w in WORDS]).tolist())) == len(WORDS)


def test_packing_keeps_ids_beside_a_null_one(spark):
    docs = spark.createDataFrame([(9007199254740993, "a b"), (None, "c d")], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_documents(docs).collect()} == {9007199254740993, None}


def test_a_lost_model_file_is_an_error(spark, docs, tmp_path):
    model = ngram_lm.train(docs, order=2, model_dir=str(tmp_path))
    os.rename(f"{model.folder}/2-0.ngrams", f"{model.folder}/elsewhere")
    with pytest.raises(Exception, match="2-0.ngrams"):
        ngram_lm.score(docs, model).collect()


def test_texts_that_are_no_utf8_are_read_with_replacements(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    folder = os.environ["TOKENIZER_DIR"]
    fixed = spark.createDataFrame([(1, "a\ufffdb")], "doc_id long, text string")
    both = lambda f: [f(d).collect() for d in (docs, fixed)]
    a, b = both(lambda d: bpe.encode_documents(d, f"{folder}/byte_bpe_50k.tiktoken"))
    assert a == b
    a, b = both(packing.pack_by_tokenizer)
    assert a == b
    a, b = both(lambda d: token_files.read_tokens(*token_files.write_tokens(d, f"{folder}/byte_bpe_50k.json")))
    assert a == b


def test_filters_return_the_rows_own_columns(spark, tmp_path):
    """Columns named like those that a stage adds come back as they were."""
    good = " ".join(WORDS)
    rows = [(i, good + f" x{i}" if i % 2 else "# " * 90, "en", "s", "mine", "b", i, "h", "k") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string, "
                                       "kept string, global_quality long, _host string, _key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    whole = {tuple(r) for r in docs.collect()}
    for stage in (corpus_pipeline.judge_sites, corpus_pipeline.apply_quality_rules, corpus_pipeline.drop_near_duplicates):
        left = stage(spark, docs, str(tmp_path))
        assert left.schema == docs.schema
        found = {tuple(r) for r in left.collect()}
        assert found and found <= whole
