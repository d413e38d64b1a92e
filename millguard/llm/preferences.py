"""Rendering preference pairs for training on chosen against rejected answers.

The two conversations of a pair are compared turn by turn. The turns before
the first difference are the prompt, rendered once; the rest of either side is
its completion. Only the assistant's turns in a completion carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Turn numbers that one output row covers.
MOST_TURNS = 4096


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation and turn number; repeated rows count once, and
    different rows under one number follow each other by role and text."""
    said = F.sort_array(F.collect_set(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return conversations.where("conv_id is not null").groupBy("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn")).agg(said.alias(name))


def _rendered(said: Column, trained: bool) -> Column:
    """Each message as text and whether its characters carry loss. A marker spelled
    inside a message gets a space, so that it can't end the turn."""
    def one(message: Column) -> Column:
        text = F.regexp_replace(message["text"], r"<\|(im_start|im_end)\|>", r"<| $1|>")
        text = F.concat(F.lit(START), message["role"], F.lit("\n"), text, F.lit(END + "\n"))
        loss = (message["role"] == "assistant") if trained else F.lit(False)
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.transform(said, one)


def format_preferences(chosen: DataFrame, rejected: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by conv_id.

    Returns conv_id, part, last_part, and for prompt, chosen and rejected the rendered
    text with its mask: one (length, loss) per message, lengths in characters adding up
    to the text. A pair is one row (part 0 of 0) unless its turn numbers span more than
    ``most_turns``, which bounds what a task holds; it is then continued in further
    parts, and joining each column in order of part gives the whole pair. With equal
    sides both completions are empty; with one side missing all of the other is
    completion. Turns without a number come first. Rows without conv_id belong to no pair."""
    turns = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["conv_id", "turn"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    split = turns.groupBy("conv_id").agg(F.min(F.when(differs, F.col("turn"))).alias("split"), F.min("turn").alias("from"), F.max("turn").alias("to"))
    turns = turns.join(split, "conv_id")
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    parts = {
        "prompt": F.when(shared, _rendered(F.col("chosen"), False)),
        "chosen": F.when(~shared, _rendered(F.col("chosen"), True)),
        "rejected": F.when(~shared, _rendered(F.col("rejected"), True)),
    }
    def part(turn: str) -> Column:
        return F.floor((F.col(turn) - F.col("from")) / most_turns)

    said = turns.select("conv_id", "turn", part("turn").alias("part"), part("to").alias("last_part"), *(c.alias(k) for k, c in parts.items()))
    ordered = said.groupBy("conv_id", "part", "last_part").agg(*(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.when(F.col(k).isNotNull(), F.struct("turn", k)))), lambda x: x[k]
        )).alias(k) for k in parts
    ))
    return ordered.select("conv_id", "part", "last_part", *(
        column for k in parts for column in (
            F.array_join(F.transform(k, lambda x: x["text"]), "").alias(k),
            F.transform(k, lambda x: F.struct(F.length(x["text"]).alias("length"), x["loss"].alias("loss"))).alias(f"{k}_mask"),
        )
    ))
