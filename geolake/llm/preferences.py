"""Formatting preference pairs for training: one shared prompt and two completions with masks.

The chosen and the rejected conversation usually share their first turns. The longest
common run of turns is rendered once as the prompt. What follows is rendered for
each side, with the character spans that training should learn from: the
assistant's own words, not the user's and not the turn markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text before a turn's words and after them.
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
_TURNS = "array<struct<role:string,text:string>>"


def _turns(name: str) -> Column:
    """The conversation as plain turns: null conversations, turns, roles and texts become empty."""
    whole = F.coalesce(F.col(name), F.array().cast(_TURNS))
    clean = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return F.transform(whole, clean)


def _header(turn: Column) -> Column:
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column, role: str) -> Column:
    """Character spans of the role's words, each with its closing marker, in the rendered turns."""
    span = "struct<start:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(turn["text"]) + len(CLOSE)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")).cast(span))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``pair_id, n_shared, prompt, chosen, rejected, chosen_spans, rejected_spans`` for each pair of conversations.

    ``pairs`` has a ``pair_id`` and the turns ``chosen`` and ``rejected``, arrays of
    ``role, text``. ``prompt`` renders the ``n_shared`` turns with which both begin; the
    completions render the rest. Spans are character offsets into their completion.

    Null conversations count as empty, null roles and texts as "". Equal
    conversations leave both completions empty. Repeated pairs and null ids are formatted like
    others, other columns are ignored, and an empty table gives an empty table.
    """
    turns = pairs.select("pair_id", _turns("chosen").alias("a"), _turns("rejected").alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    differs = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get("a", i) != F.get("b", i)))
    split = turns.withColumn("n_shared", F.get(differs, F.lit(0)))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.size(name))
    parts = split.select("pair_id", "n_shared", F.slice("a", F.lit(1), F.col("n_shared")).alias("both"), *(F.when(F.size(n) > 0, rest(n)).otherwise(F.col(n)).alias(n) for n in "ab"))
    return parts.select(
        "pair_id",
        "n_shared",
        _render(F.col("both")).alias("prompt"),
        _render(F.col("a")).alias("chosen"),
        _render(F.col("b")).alias("rejected"),
        _learned(F.col("a"), learn_from).alias("chosen_spans"),
        _learned(F.col("b"), learn_from).alias("rejected_spans"),
    )
