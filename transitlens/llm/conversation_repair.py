"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty or has an optional system turn and then pairs of user and
assistant turns. Keeping a turn is free; giving it another role, deleting it and inserting an
empty one have prices, and the cheapest edits are sought.

What an edit costs depends only on each turn's role and fault, so a conversation is spelled as a
word with one letter a turn. The distinct words of all conversations form an automaton that
shares their endings. Each of its nodes holds, for every state of the grammar, the lowest price
of the rest of the word and the edits that reach it, and is worked out once for all words that
end alike. The words are sorted by their reversed letters for this, so a task keeps only the nodes
of the word at hand.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.staging import staged

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

# States of the grammar: nothing yet, after the system, a user and an assistant turn.
STATES = range(4)
_ALLOWED = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The state that a turn with the role that is due leads to; only users and assistants are ever due.
_DUE = (2, 2, 3, 2)
_DUE_ROLE = {2: "user", 3: "assistant"}

_LAST_LETTER = re.compile("([^\x20\x09-\x0D])[\x20\x09-\x0D]*\\Z")
_TURN = "struct<role: string, text: string>"

# Cheapest way on from a state: price, first edit, and the way on after it.
Way = tuple[int, str, "Way | None"]


def faults(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """The word of a conversation and the number of turns with each fault.

    Letters are the role's initial (``o`` for roles other than system, user and assistant), in
    upper case where the text is cut off, or ``x`` for blank and repeated turns.
    """
    word, seen, count = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for i, turn in enumerate(turns):
        role, text = turn
        last = _LAST_LETTER.search(text)
        fault = ("blank" if not last else "duplicate" if turn in seen
                 else "truncated" if last[1] not in ".!?" else None)
        seen.add(turn)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        word.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        if fault:
            count[fault] += 1
        if i and turns[i - 1][0][:1] + role[:1] not in ("su", "ua", "au"):
            count["illegal"] += 1
    return "".join(word), count


def _with_insertions(ways: list[Way]) -> list[Way]:
    """The ways of one node once turns may be inserted before its first one."""
    first = lambda *options: min(options, key=lambda way: way[:2])
    inserted = lambda way: (INSERT_COST + way[0], "I", way)
    user, assistant = first(ways[2], inserted(ways[3])), first(ways[3], inserted(ways[2]))
    return [first(ways[0], inserted(user)), first(ways[1], inserted(user)), user, assistant]


_IMPOSSIBLE = (10 ** 9, "~", None)
END = _with_insertions([(0, "", None), _IMPOSSIBLE, _IMPOSSIBLE, (0, "", None)])


def before(letter: str, after: list[Way]) -> list[Way]:
    """The node for ``letter`` in front of the node ``after``: a way for each state.

    Ways of equal price differ in their first edit, and the one that sorts first is taken.
    """
    ways = []
    for state in STATES:
        options = [(DELETE_COST + after[state][0], "D", after[state])]
        if letter != "x":
            cut = TRUNCATED_COST * letter.isupper()
            due = after[_DUE[state]]
            options.append((REROLE_COST + cut + due[0], "R", due))
            kept = _ALLOWED.get((state, letter.lower()))
            if kept is not None:
                options.append((cut + after[kept][0], "K", after[kept]))
        ways.append(min(options, key=lambda way: way[:2]))
    return _with_insertions(ways)


def edits(way: Way | None) -> str:
    """The initials of all edits on a way."""
    found = []
    while way:
        found.append(way[1])
        way = way[2]
    return "".join(found)


def solve(words: list[str]) -> list[tuple[int, str]]:
    """Lowest price and edits of each word; words that end alike and follow each other share nodes."""
    nodes, last, found = [END], "", []
    for word in words:
        shared = len(os.path.commonprefix([last, word[::-1]]))
        del nodes[shared + 1:]
        last = word[::-1]
        for letter in last[shared:]:
            nodes.append(before(letter, nodes[-1]))
        found.append((nodes[-1][0][0], edits(nodes[-1][0])))
    return found


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits; roles of changed and inserted turns follow from the grammar."""
    state, rest, out = 0, iter(turns), []
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = _ALLOWED[state, role[0]] if edit == "K" else _DUE[state]
        out.append((role if edit == "K" else _DUE_ROLE[state], text))
    return out


def repair(rows: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """One row per conversation: conv_id, gaps, counts of each fault, cost, audit and repaired turns.

    Turns come in the order of ``turn`` (null first), ties by role and text. ``gaps`` counts the
    numbers missing between the lowest and the highest turn. Of a turn's faults the first counts:
    blank, equal to an earlier turn, or cut off before a full stop, exclamation or question mark.
    ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` has one letter an
    edit: Keep, Rerole, Delete or Insert; of equally cheap ones it is the first in the alphabet.

    Null roles and texts are empty, rows without a conversation id form one conversation, and an
    empty table gives no rows. A conversation must fit one task.
    """
    counts = ("blank", "duplicate", "truncated", "illegal")

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [faults([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            batch["word"] = [word for word, _ in read]
            yield batch.assign(**{name: [count[name] for _, count in read] for name in counts})

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = solve(batch["word"].tolist())
            yield batch.assign(cost=[cost for cost, _ in found], audit=[audit for _, audit in found])

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [[(t["role"], t["text"]) for t in turns] for turns in batch.pop("turns")]
            batch["repaired"] = [[{"role": role, "text": text} for role, text in apply_edits(t, audit)]
                                 for t, audit in zip(turns, batch["audit"])]
            yield batch

    fields = F.struct(turn.cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                      F.coalesce(text, F.lit("")).alias("text"))
    # Ids travel as text: pandas would turn whole numbers next to a null into fractions.
    kind = rows.select(conversation.alias("conv_id")).schema["conv_id"].dataType
    grouped = rows.select(conversation.cast("string").alias("conv_id"), fields.alias("row")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("turns"),
        F.coalesce(F.max("row.turn") - F.min("row.turn") + 1 - F.count_distinct("row.turn"), F.lit(0)).alias("gaps"))
    listed = ", ".join(f"{name} long" for name in counts)
    turns = grouped.select("conv_id", "gaps", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    turns = staged(turns.mapInPandas(spelled, f"conv_id string, gaps long, turns array<{_TURN}>, word string, {listed}"),
                   "conversation-words")
    words = turns.select("word").distinct().withColumn("reversed", F.reverse("word"))
    words = words.repartitionByRange("reversed").sortWithinPartitions("reversed").select("word")
    words = words.mapInPandas(solved, "word string, cost long, audit string")
    found = turns.join(words, "word").select("conv_id", "gaps", *counts, "cost", "audit", "turns")
    return found.mapInPandas(
        repaired, f"conv_id string, gaps long, {listed}, cost long, audit string, repaired array<{_TURN}>",
    ).withColumn("conv_id", F.col("conv_id").cast(kind))
