"""Gram models, quality classes, near duplicates and personal data on small made-up texts."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm import byte_models, lm_scoring, near_duplicates, personal_data, quality_classifier

WORDS = "river stone light green walk table under seven often paper".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def brute_context_tree(text: bytes, learned: list[bytes], depth: int) -> float:
    """Context-tree weighting by its definition: one tree of dictionaries for each binary decision."""
    def decisions(text):
        padded = bytes(depth) + text
        for i, byte in enumerate(text, depth):
            for place in range(8):
                yield byte >> 7 - place & 1, (place, byte >> 8 - place), padded[i - depth:i][::-1]

    seen, children = {}, {}
    for bit, node, context in (d for t in learned for d in decisions(t)):
        for k in range(depth + 1):
            seen.setdefault((node, context[:k]), [0, 0])[bit] += 1
            if k:
                children.setdefault((node, context[:k - 1]), set()).add(context[:k])
    own = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(node, context):
        alone = own(*seen.get((node, context), (0, 0)))
        if len(context) == depth:
            return alone
        longer = sum(weighted(node, c) for c in children.get((node, context), ()))
        return np.logaddexp(alone, longer) + math.log(0.5)

    total = 0.0
    for bit, node, context in decisions(text):
        mixed, left = 0.0, 1.0
        for k in range(depth + 1):
            zeros, ones = seen.get((node, context[:k]), (0, 0))
            stop = 1.0 if k == depth else math.exp(own(zeros, ones) + math.log(0.5) - weighted(node, context[:k]))
            mixed, left = mixed + left * stop * ((ones, zeros)[not bit] + 0.5) / (zeros + ones + 1), left * (1 - stop)
        total += math.log10(mixed)
    return total


def brute_kneser_ney(text: bytes, learned: list[bytes], depth: int) -> float:
    """Interpolated modified Kneser-Ney by its definition, with dictionaries of whole grams."""
    padded = lambda t: bytes(depth) + t
    counts = {depth: {}}
    for t in map(padded, learned):
        for i in range(depth, len(t)):
            counts[depth][t[i - depth:i + 1]] = counts[depth].get(t[i - depth:i + 1], 0) + 1
    for k in range(depth, 0, -1):
        counts[k - 1] = {}
        for gram in counts[k]:
            counts[k - 1][gram[1:]] = counts[k - 1].get(gram[1:], 0) + 1

    def chance(gram):
        if not gram:
            return 1 / 256
        level = counts[len(gram) - 1]
        n = [sum(c == i for c in level.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        cut = [0] + [min(i, max(0, i - (i + 1) * y * n[i] / n[i - 1])) if n[i - 1] else 0.5 for i in (1, 2, 3)]
        same = [c for g, c in level.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        count = level.get(gram, 0)
        return (count - cut[min(count, 3)] + sum(cut[min(c, 3)] for c in same) * chance(gram[1:])) / sum(same)

    text = padded(text)
    return sum(math.log10(chance(text[i - depth:i + 1])) for i in range(depth, len(text)))


@pytest.mark.parametrize("model, brute", [(lm_scoring.ContextTree(), brute_context_tree), (quality_classifier.KneserNey(), brute_kneser_ney)])
@pytest.mark.parametrize("depth", [2, 4, 7])
def test_scores_equal_the_definition(spark, model, brute, depth):
    texts = ["the cat sat on the mat", "The bat sat\n on a hat", "", None, "\u00e9t\u00e9 \0 the", "that cat, that hat", "zzz \U0001f600"]
    docs = spark.createDataFrame([(i, t, i < 5) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean").repartition(3)
    rows = byte_models.score_documents(docs, F.col("doc_id"), F.col("text"), F.col("learn"), F.lit("en"), depth, model).collect()
    running = [byte_models.running_text(t or "") for t in texts]
    assert len(rows) == len(texts)
    for row in rows:
        assert row.score == pytest.approx(brute(running[row.doc_id], running[:5], depth), rel=1e-5)


def test_context_trees_grow_in_runs(monkeypatch):
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 1_000_000).astype(np.uint64))
    uses, model = np.ones(len(grams)), lm_scoring.ContextTree()
    tracemalloc.start()
    sums = model.rise(grams, uses, 4)
    peak = tracemalloc.get_traced_memory()[1] - sums.nbytes
    tracemalloc.stop()
    assert peak < 5 * grams.nbytes + sums.nbytes
    above = np.full(sums.size // 9 * 16, 0.1)
    scores = model.score(grams, uses, 4, above)
    monkeypatch.setattr(byte_models, "runs", lambda grams, depth: [slice(0, len(grams))])
    assert (model.rise(grams, uses, 4).tobytes(), model.score(grams, uses, 4, above).tobytes()) == (sums.tobytes(), scores.tobytes())


@pytest.mark.parametrize("model", [lm_scoring.ContextTree(), quality_classifier.KneserNey()])
def test_families_learn_apart(spark, model):
    rows = [(f"{lang}{i}", prose(i + 50 * (lang == "b")), lang, i < 5) for lang in "ab" for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, learn boolean")
    score = lambda docs: {r.doc_id: r.score for r in byte_models.score_documents(
        docs, F.col("doc_id"), F.col("text"), F.col("learn"), F.col("lang"), 4, model).collect()}
    assert score(docs) == pytest.approx(score(docs.where("lang = 'a'")) | score(docs.where("lang = 'b'")))


def test_texts_like_the_learned_ones_score_better(spark):
    rows = [(i, prose(i), "en", True) for i in range(20)] + [
        (20, prose(99), "en", False), (21, "qzx jkw vvv " * 20, "en", False), (22, None, None, None), (22, "", "en", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    scores = lm_scoring.score_texts(docs, F.col("doc_id"), F.col("text"), F.col("learn"), 3).collect()
    each = {r.doc_id: r.score / r.n_words for r in scores}
    assert len(scores) == 24 and each[20] > each[21] and math.isfinite(each[22])
    known = next(r for r in scores if r.doc_id == 20)
    assert (known.n_words, known.n_known, known.train_tokens) == (61, 61, 20 * 61)


def test_texts_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)], "doc_id long, text string")
    scores = byte_models.score_documents(docs, F.col("doc_id"), F.col("text"), F.lit(True), F.lit("en"), 4, quality_classifier.KneserNey())
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(block") == 1  # the scores alone travel to the blocks
    assert scores.count() == 20 and not [t for t in spark.catalog.listTables() if t.name.startswith("texts_")]


def test_unlike_documents_are_rejected(spark):
    rows = [(i, prose(i), "en") for i in range(60)] + [(60, "#%% @@! " * 40, "en"), (61, None, "xx"), (None, prose(1), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 50").select("doc_id")
    verdicts = {r.doc_id: r.kept for r in quality_classifier.classify(docs, trusted).collect()}
    assert len(verdicts) == 63 and not verdicts[60] and all(kept for i, kept in verdicts.items() if i != 60)


def test_every_language_with_trusted_documents_has_a_threshold(spark):
    rows = [(i, prose(i), f"l{i % 5}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = quality_classifier.classify(docs, docs.select("doc_id"), trusted_documents=4).collect()
    assert len(verdicts) == 50 and all(r.threshold is not None for r in verdicts)


def similarity(a, b):
    return near_duplicates.similarities([near_duplicates.packed(*a)], [near_duplicates.packed(*b)])[0]


def test_similarity_equals_its_definition():
    pick = np.random.default_rng(2)
    for most in (1, 4) * 10:
        a, b = ((np.sort(pick.choice(40, 20, replace=False)), pick.integers(1, most + 1, 20)) for _ in range(2))
        v, w = dict(zip(*a)), dict(zip(*b))
        brute = sum(1 / sum(max(v.get(j, 0) / v[i], w.get(j, 0) / w[i]) for j in {*v, *w}) for i in {*v} & {*w})
        assert similarity(a, b) == pytest.approx(brute)


def test_signatures_estimate_similarity():
    a = (np.arange(300), np.ones(300, int))
    b = (np.arange(50, 350), np.ones(300, int))
    agree = near_duplicates.signature(*a, 4000) == near_duplicates.signature(*b, 4000)
    assert agree.mean() == pytest.approx(similarity(a, b), abs=0.04)


def test_classes_of_copies(spark):
    base = [f"w{random.Random(5).random()}{i}" for i in range(200)]
    near = [" ".join(base[:i * 3] + ["changed"] + base[i * 3 + 1:]) for i in range(1, 12)]
    texts = [" ".join(base), " ".join(base), *near, prose(1), prose(2), None, "", "one two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit(0))
    rows = near_duplicates.near_duplicates(docs, F.col("doc_id"), F.col("text")).collect()
    classes = {}
    for row in rows:
        classes.setdefault(row.class_id, set()).add(row.doc_id)
    assert sorted(map(sorted, classes.values())) == [list(range(13)), [13], [14], [15, 16], [17, 18]]
    assert sum(r.is_first for r in rows) == 5
    assert near_duplicates.near_duplicates(docs.limit(0), F.col("doc_id"), F.col("text")).count() == 0


# Addresses and numbers below are made up for the tests.
def test_patterns_and_learned_spans(spark):
    texts = [f"{prose(i, 8)} +1 ({200 + i}) 555-{1000 + i} {prose(i, 3)} 4111111111111111 or a{i}@mail.example.com, 10.1.2.{i}" for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "", "1" * 50]], "text string")
    field = personal_data.learn(docs, F.col("text"))
    probe = "call (348) 555-9642 or b@x.example.org now; version 2.0, 12 cats"
    row = spark.createDataFrame([(probe,)], "text string").withColumn("spans", personal_data.find(F.col("text"), field))
    row = row.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).first()
    assert row.clean == "call [phone] or [email] now; version 2.0, 12 cats"
    assert [s.by_pattern for s in row.spans] == [True, False]
    found = docs.select(personal_data.find(F.col("text"), field).alias("s")).collect()
    assert [len(r.s) for r in found] == [4] * 40 + [0, 0, 0]


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(personal_data.SpanField, "fit", lambda self, texts: texts)
    texts = [f"a{i}@mail.example.com" for i in range(4)]
    docs = spark.createDataFrame([(t,) for t in texts * 20], "text string")
    assert set(personal_data.learn(docs, F.col("text"), 4)) == set(texts)


def test_patterns_drop_what_fails():
    assert personal_data.pattern_spans("256.1.1.1 4111111111111112 +1 234 a@b @c.d") == []
    assert personal_data.pattern_spans("a@b.c@d.e@f.g") == [("email", 0, 5), ("email", 6, 13)]


def test_grams_reach_across_words():
    grams = byte_models.grams_of([byte_models.running_text("ab C"), b" "], 2)
    text = b"\0\0ab c  "
    assert grams.tolist() == [text[i] | text[i - 1] << 16 | text[i - 2] << 8 for i in range(2, len(text))] + [32]


def test_places_of_grams():
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 5000, np.uint64))
    wanted = np.random.default_rng(2).permutation(np.repeat(np.arange(len(grams)), 3))
    assert (byte_models.finder(grams)(grams[wanted]) == wanted).all()
    assert byte_models.finder(grams[:1])(grams[:1]).tolist() == [0]


def test_estimates_of_large_counts():
    counts = np.array([0.0, 3.0, 4095.0, 4096.0, 1e7])
    brute = [2 * math.lgamma(n + 0.5) - math.lgamma(2 * n + 1) - math.log(math.pi) for n in counts]
    assert lm_scoring.estimate(counts, counts) == pytest.approx(brute, rel=1e-9, abs=1e-6)


def test_word_order_counts(spark):
    passage = "one two six ten red sky old map"
    rows = [(i, passage, True) for i in range(20)] + [(20, passage, False), (21, " ".join(passage.split()[::-1]), False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scores = lm_scoring.score_texts(docs, F.col("doc_id"), F.col("text"), F.col("learn")).collect()
    each = {r.doc_id: r for r in scores}
    assert each[20].score > each[21].score + 3 and each[20].n_known == each[21].n_known == 9
