"""Chat formatting with any template, by rendering successive turn prefixes.

A template is a function from a list of (role, text) turns to one string, and nothing else is
known about it. The turns are rendered one prefix at a time. Where each output starts with the
one before, the new part is the last turn's span; where one doesn't, the template rewrites
history, and no span of that conversation can be trusted. Two more renderings with a one-letter
text show where in its span a turn's text lies, which gives the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
Span = tuple[int, int]

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Make every ``<|`` of a text differ from a control string: one ``_`` goes between."""
    return re.sub(r"<(_*)\|", r"<_\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<_(_*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: marks around each turn's role and text."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` has rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate(turns: list[Turn], template: Template) -> tuple[str, list[Span], list[Span], bool]:
    """Rendered conversation, span of each turn, span of each text, and whether history changes.

    The spans are empty lists if the template rewrites earlier turns or alters a text's length
    beyond recognition, such as by leaving it out.
    """
    before, spans, texts = template([]) if not turns else "", [], []
    for n, (role, _) in enumerate(turns, 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), [], [], True
        probes = [template([*turns[:n - 1], (role, letter)]) for letter in "ab"]
        start = len(commonprefix(probes))
        end = len(now) - (len(probes[0]) - start - 1)
        if start == len(probes[0]) or end < start:
            return template(turns), [], [], False
        spans.append((len(before), len(now)))
        texts.append((start, end))
        before = now
    return before, spans, texts, False


def format_conversations(rows: DataFrame, conversation: Column, turn: Column, role: Column, text: Column,
                         template: Template = marked_turns, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, spans, loss_spans and rewrites_history.

    Turns come in the order of ``turn`` (null first), ties by role and text; repeated rows are
    repeated turns. Null roles and texts are empty; rows without a conversation id form one
    conversation. Spans are code points, end exclusive; ``loss_spans`` cover the texts of
    ``learned_role``. A conversation is rendered whole, so it must fit one task.
    """
    span = "array<struct<start: long, end: long>>"

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for turns in batch.pop("turns"):
                turns = [(t["role"], t["text"]) for t in turns]
                formatted, spans, texts, rewrites = locate(turns, template)
                learned = [s for s, (role, _) in zip(texts, turns) if role == learned_role]
                named = [[{"start": a, "end": b} for a, b in x] for x in (spans, learned)]
                out.append((formatted, *named, rewrites))
            columns = ["formatted", "spans", "loss_spans", "rewrites_history"]
            yield batch.reset_index(drop=True).join(pd.DataFrame(out, columns=columns))

    turns = F.struct(turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = (rows.select(conversation.cast("string").alias("conv_id"), turns.alias("row"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")))
    return grouped.mapInPandas(
        rendered, f"conv_id string, formatted string, spans {span}, loss_spans {span}, rewrites_history boolean",
    ).withColumn("conv_id", F.col("conv_id").cast("long"))
