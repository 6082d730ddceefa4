"""Spelling variants: frequent words and the rarer ones that differ by one character.

Words that differ by one character begin or end alike, so they meet in one of
two groups: by their first or by their last characters.  Each group is searched
with an index over its own words (:mod:`riskframe.llm.suffix_ranks`).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.suffix_ranks import near_words
from riskframe.llm.tables import store

#: Shortest word considered; shorter ones have too many neighbours with other meanings.
SHORTEST = 7
#: Words per index, about; groups of words that begin or end alike are put together up to it and divided beyond it.
INDEXED_WORDS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """Unbroken runs of Latin letters in a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def vocabulary(words: DataFrame, min_count: int = 2) -> DataFrame:
    """Distinct values of the column ``word`` with their number ``n``, without short and rare ones; null is no word."""
    counts = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_pairs(vocab: DataFrame) -> DataFrame:
    """Every word (``word``, ``n``) with each other one (``near``, ``near_n``) that differs by one character.

    One character is inserted, deleted or replaced.  ``vocab`` has distinct
    words of :data:`SHORTEST` characters or more.  Both orders of a pair are listed.
    """
    groups = vocab.count() // INDEXED_WORDS + 1
    shared = SHORTEST // 2
    ends = F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", 1, shared).alias("_end")),
        F.struct(F.lit(True).alias("backwards"), F.substring("word", -shared, shared).alias("_end")),
    )
    rows = vocab.select("word", "n", F.inline(ends))
    rows = rows.select("word", "n", "backwards", F.pmod(F.xxhash64("_end"), F.lit(groups)).alias("group"))
    # Words that begin alike can't be spread by hash.  Large groups are indexed in parts, and all their words searched in each.
    parts = rows.groupBy("backwards", "group").agg(F.ceil(F.count(F.lit(1)) / (3 * INDEXED_WORDS)).alias("parts"))
    # One row per index.
    rows = rows.join(F.broadcast(parts), ["backwards", "group"])
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = rows.withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))

    def search(group: pa.Table) -> pa.Table:
        words, counts = group["word"].to_pylist(), group["n"].to_numpy()
        word, near = near_words(words, group["indexed"].to_numpy(zero_copy_only=False), group["backwards"][0].as_py())
        names = group["word"].combine_chunks()
        columns = names.take(pa.array(word)), pa.array(counts[word]), names.take(pa.array(near)), pa.array(counts[near])
        return pa.table(dict(zip(("word", "n", "near", "near_n"), columns)))

    return rows.groupBy("backwards", "group", "part").applyInArrow(search, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` until a word without one, the ``root``; there are no circles."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = store(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        reached = found.select("word", "root")
        if found.where("next is not null").isEmpty():
            return reached


def spelling_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Group the spelling variants among the occurrences ``word``.

    Per distinct word of :data:`SHORTEST` characters or more that occurs twice
    or more (``n``): the number of words that differ by one character
    (``n_near``), and as ``form`` the most frequent of them, with its count
    ``form_n``, if that is at least ``times`` as frequent; ties go to the first
    in code-point order.  ``root`` is the last form that is reached from form to
    form, or the word itself.  Other columns are ignored; an empty table gives no rows.
    """
    vocab = store(vocabulary(words), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_pairs(vocab).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.minus") >= times * F.col("n")
    found = vocab.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.minus")).alias("form_n"),
    )
    found = store(found, "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
