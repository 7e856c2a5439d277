"""Merkle proofs, conversation repair and the vector forest against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm import conversation_repair, merkle, vector_forest


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree with runs of 16, and each leaf's siblings on the way up."""
    siblings, places, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for found, place in zip(siblings, places):
            run = place // 16 * 16
            found.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        places = [place // 16 for place in places]
        nodes = [sha256("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def test_merkle_proofs_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(merkle, "ROWS_A_PART", 1000)
    sizes = {None: 3, "": 1, "a": 4100, "b": 16, "é": 17}
    rows = [(source, i, sha256(f"{source}{i}")) for source, size in sizes.items() for i in range(size)]
    rows += [("dup", 5, "same")] * 3 + [("dup", None, "null id")]
    table = spark.createDataFrame(rows, "tree string, id long, leaf string").repartition(5)
    received = F.when(F.col("id") == 2, "changed")
    got = merkle.manifest(table, F.col("tree"), F.col("id"), F.col("leaf"), received).collect()
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[1:] for r in rows if r[0] == s), key=lambda r: (r[0] is not None, r)) for s in sources}
    built = {s: plain_tree([leaf for _, leaf in leaves]) for s, leaves in trees.items()}
    root, above = plain_tree([built[s][0] for s in sources])
    want = []
    for source, top in zip(sources, above):
        for (i, leaf), path in zip(trees[source], built[source][1]):
            path = path + top
            folded = "changed" if i == 2 else leaf
            for left, right in path:
                folded = sha256(left + folded + right)
            want.append((leaf, built[source][0], sha256("".join(a + b for a, b in path)), folded))
            assert (folded == root) == (i != 2)
    assert sorted((r.leaf, r.subroot, r.proof_sha256, r.folded_root) for r in got) == sorted(want)
    assert {r.root for r in got} == {root}
    assert merkle.manifest(table.limit(0), F.col("tree"), F.col("id"), F.col("leaf"), received).count() == 0


def test_row_digest_tells_null_from_empty(spark):
    row = spark.createDataFrame([("é", None, "", 12)], "a string, b string, c string, d long")
    assert row.select(merkle.row_digest(*map(F.col, row.columns))).first()[0] == sha256("2:é-0:2:12")


def cheapest(word: str) -> tuple[int, str]:
    """Price and edits of the best repair, by trying every string of up to ``2 * len + 2`` edits."""
    best = None
    for length in range(2 * len(word) + 3):
        for audit in itertools.product("DIKR", repeat=length):
            if length - audit.count("I") != len(word):
                continue
            price, roles, letters = 0, "", iter(word)
            for edit in audit:
                letter = next(letters) if edit != "I" else ""
                price += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + 3 * (edit in "KR" and letter.isupper())
                if edit in "KR" and letter == "x":
                    price += 1000
                if edit != "D":
                    roles += letter.lower() if edit == "K" else "?"
            fits = any(re.fullmatch("(s?(ua)+)?", "".join(roles_tried)) for roles_tried in
                       itertools.product(*["ua" if role == "?" else role for role in roles]))
            if fits and (best is None or (price, "".join(audit)) < best):
                best = price, "".join(audit)
    return best


def test_edits_are_the_cheapest():
    words = ["".join(w) for n in range(4) for w in itertools.product("suaxUAo", repeat=n)]
    words = [w for i, w in enumerate(words) if len(w) < 3 or i % 9 == 0]
    words.sort(key=lambda w: w[::-1])
    assert conversation_repair.solve(words) == [cheapest(w) for w in words]


def test_conversations_are_repaired(spark):
    # Made-up turns with every fault.
    rows = [(1, 0, "system", "Be short."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"), (1, 3, "assistant", "Because"),
            (1, 7, "user", " \n"), (2, None, "tool", "x."), (2, None, None, None), (None, 4, "user", "Hi!"), (3, 2, "assistant", "No.")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("word", F.lit("other"))
    columns = list(map(F.col, ("conv_id", "turn", "role", "text")))
    got = {r.conv_id: r for r in conversation_repair.repair(table, *columns).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 1, 1, 1, 1)
    assert (first.cost, first.audit) == (11, "KKKDD")
    assert [tuple(t) for t in first.repaired] == [row[2:] for row in rows[:3]]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].cost) == (0, 1, "DD", 8)
    assert (got[None].audit, [t.role for t in got[None].repaired]) == ("KI", ["user", "assistant"])
    assert (got[3].audit, [tuple(t) for t in got[3].repaired]) == ("IK", [("user", ""), ("assistant", "No.")])
    assert conversation_repair.repair(table.limit(0), *columns).count() == 0


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_forest_finds_nine_tenths_of_the_neighbours(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_forest, "ROWS_A_BLOCK", 500)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(30, 16))
    vectors = centres[pick.integers(0, 30, 3000)] + spread * pick.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (None, [1.0] * 16), (5001, [0.0] * 16), (5020, [float("nan")] + [1.0] * 15), (5040, [1.0]), (5060, [None] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:3], "id long, v array<double>")
    got = vector_forest.neighbours(table, F.col("id"), F.col("v"), F.col("id") % 20 == 0, 20).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        want = sorted((-round(s, 9), i) for i, s in enumerate(scores) if i != query)[:20]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 21))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in near)
        assert [(-s, i) for _, i, s in sorted(near)] == sorted((-s, i) for _, i, s in near)
        hits += len({i for _, i in want} & {i for _, i, _ in near})
    assert hits >= 0.9 * 20 * len(found)


def test_small_tables_are_searched_whole(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)], "id long, v array<float>")
    got = vector_forest.neighbours(table, F.col("id"), F.col("v"), F.col("id") == 2, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(5, 11.0), (4, 9.0), (3, 7.0), (1, 3.0), (0, 1.0)]
    assert vector_forest.neighbours(table.limit(0), F.col("id"), F.col("v"), F.lit(True), 20).count() == 0
