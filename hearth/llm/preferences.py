"""Preference formatting: one prompt and two masked completions from a chosen and a rejected conversation.

The turns that both conversations share from the start are rendered once, as the prompt.  What follows differs and
becomes the two completions, cut into pieces that say whether a model is trained on them: what the assistant says is,
everything else (role markers, users' turns) is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.expressions import let

#: Text before and after a turn; ``{role}`` stands for its role.
OPENING, CLOSING = "<|im_start|>{role}\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def collect_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text) in the order of ``turn``, from one row for each turn.

    Repeated rows count once; a null role or text becomes empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations share from the start."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.transform(F.sequence(F.lit(1), shorter), lambda i: F.element_at(a, i).eqNullSafe(F.element_at(b, i)))
    apart = let(same, lambda s: F.array_position(s, False))
    return F.when(shorter < 1, 0).otherwise(let(apart, lambda p: F.when(p == 0, shorter).otherwise(p - 1))).cast("int")


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _completion(turns: Column, start: Column) -> Column:
    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(_opening(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["text"], F.lit(CLOSING)).alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")))

    return F.flatten(F.transform(F.slice(turns, start + 1, F.size(turns)), pieces))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """conv_id, prompt, prompt_turns, and the completions ``chosen`` and ``rejected`` as arrays of (text, trained).

    ``pairs`` holds conv_id and two arrays of (role, text), ``chosen`` and ``rejected``.  A null conversation counts
    as one without turns.  Equal conversations are all prompt and leave two empty completions.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    turns = pairs.select("conv_id", *(F.coalesce(c, empty).alias(c) for c in ("chosen", "rejected")))
    turns = turns.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING)))
    return turns.select(
        "conv_id", F.array_join(prompt, "").alias("prompt"), "prompt_turns",
        _completion(F.col("chosen"), F.col("prompt_turns")).alias("chosen"), _completion(F.col("rejected"), F.col("prompt_turns")).alias("rejected"))
