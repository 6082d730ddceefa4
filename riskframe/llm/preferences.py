"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that both conversations start with become the prompt, rendered once.
What follows is rendered for each side, with the character ranges that carry
loss: the assistant's text and its end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.columns import let, totals

START, END = "<|{}|>\n", "<|end|>\n"


def turns_of(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; identical rows count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def rendered(turn: Column) -> Column:
    """A turn between its marks.  Marks inside its text are broken up, so they can't pose as turns."""
    text = F.regexp_replace(turn["text"], "<\\|", "< |")
    before, after = START.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), text, F.lit(END))


def completion(turns: Column) -> Column:
    """The rendered ``text`` of some turns and its ranges with loss (``train``)."""

    def joined(pieces: Column) -> Column:
        ends = totals(F.transform(pieces, lambda p: F.length(p["text"])))
        placed = F.zip_with(pieces, ends, lambda p, end: F.struct(p["role"].alias("role"), (end - F.length(p["text"])).alias("start"), end.alias("end")))
        own = lambda p: F.struct((p["start"] + F.length(p["role"]) + len(START.format(""))).alias("start"), p["end"].alias("end"))
        train = F.transform(F.filter(placed, lambda p: p["role"] == "assistant"), own)
        return F.struct(F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"), train.alias("train"))

    return let(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), rendered(t).alias("text"))), joined)


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations of one ``conv_id`` and format them for preference training.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Ids that only one table has, and null ids, form no pair.  Null
    roles and texts count as empty.  If one conversation starts with the whole
    other one, the shorter side's completion is empty.
    """

    def differs(i: Column) -> Column:
        a, b = F.col("a")[i], F.col("b")[i]
        return (a["role"] != b["role"]) | (a["text"] != b["text"])

    shorter = F.least(F.size("a"), F.size("b"))
    common = F.coalesce(F.array_min(F.filter(F.sequence(F.lit(0), shorter - 1), differs)), shorter)
    pairs = turns_of(chosen, "a").join(turns_of(rejected, "b"), "conv_id").withColumn("n_common", common)
    rest = lambda side: completion(F.slice(side, F.col("n_common") + 1, F.size(side)))
    return pairs.select(
        "conv_id", "n_common", F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_common")), rendered), "").alias("prompt"),
        rest("a").alias("c"), rest("b").alias("r"),
    ).select(
        "conv_id", F.col("n_common").cast("long").alias("n_common"), "prompt", F.col("c.text").alias("chosen"), F.col("c.train").alias("chosen_train"),
        F.col("r.text").alias("rejected"), F.col("r.train").alias("rejected_train"),
    )
