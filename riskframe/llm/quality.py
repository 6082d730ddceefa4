"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once.  The ledger stores what was measured and one bit
per failed rule, so a new policy, or the question what a policy would keep
without one of its rules, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.columns import let, words_of
from riskframe.llm.tables import read_table

#: Rule to the condition that a failing document meets, over the measured columns.  A rule's place is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Versioned policies: the rules that reject a document.  Published versions don't change.
POLICIES = {
    "length-1": ("few_words", "repeated_phrases"),
    "prose-1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs again in the same text."""

    def covered(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        windows = F.transform(starts, lambda i: F.struct(F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]).alias("key"), i.alias("at")))
        return let(F.sort_array(windows), lambda s: let(F.sort_array(F.transform(F.filter(s, twice(s)), lambda w: w["at"])), total))

    def twice(s: Column):
        return lambda w, j: F.coalesce(F.get(s, j - 1)["key"] == w["key"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["key"] == w["key"], F.lit(False))

    def total(starts: Column) -> Column:
        # Each window adds the words that the one before it hasn't covered.
        own = F.transform(starts, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - at, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, n: a + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 2, let(hashes, covered)).otherwise(F.lit(0).cast("long"))


def quality_ledger(docs: DataFrame, *carried: str) -> DataFrame:
    """Measurements and failure bits (``failed``) of every document.

    ``docs`` has ``doc_id`` and ``text``; of its other columns, the ``carried``
    ones stay.  Null and empty texts have no words and so fail ``few_words``.  Repeated rows get a
    row each.
    """

    def measure(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
        count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit("[ \\t-\\r]"))).cast("long").alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            count("\\p{Lu}").alias("n_capitals"),
            count("!").alias("n_exclamations"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = docs.select("doc_id", *carried, let(text, lambda t: let(words_of(t), lambda w: measure(t, w))).alias("m")).select("doc_id", *carried, "m.*")
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0).cast("long") for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row meets a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What a policy keeps as it is (``without`` null), and without each of its rules.

    Documents are first counted by their failure bits, so the second step sees
    one row per combination of failed rules.
    """
    rules = POLICIES[policy]
    cases = [F.struct(F.lit(None).cast("string").alias("without"), F.lit(mask(rules)).alias("bits"))]
    cases += [F.struct(F.lit(r).alias("without"), F.lit(mask(rules) & ~mask((r,))).alias("bits")) for r in rules]
    counted = ledger.groupBy("failed").agg(F.count("*").alias("n")).withColumn("case", F.explode(F.array(*cases)))
    kept = F.sum(F.when(F.col("failed").bitwiseAND(F.col("case.bits")) == 0, F.col("n")).otherwise(0))
    return counted.groupBy("case.without").agg(kept.alias("n_kept"), F.sum("n").alias("n_docs"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for all ``documents``."""
    return quality_ledger(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("length-1")).alias("base_failed"), passes("prose-1").alias("kept"), "failed",
    )
