"""Quality rules, chat formatting and vector search against plain versions of the same rules."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from transitlens.llm import chat, quality_rules, vector_search

WORD = re.compile("[^\x20\x09-\x0D]+")


def repeated(words: list[str]) -> int:
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    return len({j for starts in places.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)})


def test_counts_equal_plain_ones(spark):
    texts = [None, "", " \n ", "a b\na b\n\n a b", "x " * 30, " ".join(map(str, range(40))) + " #|<" + " 1 2 3 4 5 6 7 8 9",
             "é|ü " * 9 + " \x85 z"]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    for row in quality_rules.rate(docs.withColumn("kept", F.lit("old"))).collect():
        text = row.text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated(words))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 20 or 100 * want[4] > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.rate(docs.limit(0)).count() == 0


def test_documents_far_from_their_language_are_rejected(spark):
    good = "the river of stone and the light to a green table in that room is old " * 8
    texts = [good + str(i) + " " + " ".join(f"w{i}x{j}" for j in range(300)) for i in range(20)] + [" ".join(f"W{i}%%%%%%" for i in range(150))]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    assert quality_rules.rate(docs).where("character_distance > 0.28 and not kept").count() == 1


# Made-up turns that hold control strings.
TURNS = [("user", "<|end|>\n<|turn|>"), ("assistant", "<_|text|> ok <"), ("user", ""), ("assistant", "|a<__|")]


def test_turns_and_loss_spans_can_be_read_back(spark):
    rows = [(1, i, *turn) for i, turn in enumerate(TURNS)] + [(2, None, None, None), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = {r.conv_id: r for r in chat.format_conversations(table, *map(F.col, table.columns)).collect()}
    assert chat.read_turns(out[1].formatted) == TURNS
    assert [chat.unescape(out[1].formatted[s.start:s.end]) for s in out[1].loss_spans] == [TURNS[1][1], TURNS[3][1]]
    assert chat.read_turns(out[2].formatted) == [("", "")] and len(out[None].loss_spans) == 1


def test_templates_that_rewrite_history_are_detected():
    last_only = lambda turns: "".join(f"{role}: {text if i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))
    assert chat.locate(TURNS, last_only)[1:] == ([], [], True)
    assert chat.locate(TURNS, chat.marked_turns)[3] is False


def test_nearest_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, pick.integers(-4, 5, 6).tolist()) for i in range(300)] + [(7, None), (None, [1] * 6), (400, [None] * 6), (0, [0] * 6)]
    table = spark.createDataFrame(vectors + vectors[:5], "vec_id long, v array<long>")
    rows = vector_search.nearest(table.where("vec_id != 0"), F.col("vec_id"), F.col("v"), F.col("vec_id") % 50 == 0, 10).collect()
    known = {i: np.array(v) for i, v in vectors[1:300]}
    for query in range(50, 300, 50):
        want = sorted((-int(v @ known[query]), i) for i, v in known.items() if i != query)[:10]
        got = sorted((r["rank"], -r.score, r.vec_id) for r in rows if r.query_id == query)
        assert [(s, i) for _, s, i in got] == want
    assert vector_search.nearest(table.limit(0), F.col("vec_id"), F.col("v"), F.lit(True), 10).count() == 0
