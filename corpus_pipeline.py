"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it left, and
the data folder.  Its result is written and read again before the next one.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.jaccard_join import near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.phrase_index import contamination
from riskframe.llm.quality import passes, quality_ledger
from riskframe.llm.secret_scan import find_secrets, redact
from riskframe.llm.tables import read_table, store
from riskframe.llm.tokens import default_vocabulary


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc`` beside their text and a key for ``doc_id`` that differs unless id and text are equal."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the current quality policy."""
    return quality_ledger(keyed(docs), "doc").where(passes("prose-1")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of repeated rows."""
    others = near_duplicates(keyed(docs)).where("doc_id != class_id").select("doc_id")
    return keyed(docs).join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select("doc.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaked = contamination(keyed(docs), read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return keyed(docs).join(leaked, "doc_id", "left_anti").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = find_secrets(docs.select("text", F.struct("*").alias("doc")))
    text = redact(F.col("text"), F.concat("known", "random"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, with their token ids."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
