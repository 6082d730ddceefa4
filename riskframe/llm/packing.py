"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n (with as many of the longest length as fit).  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of one length form a bucket: a batch drawn from a bucket is a full
rectangle.  Write the result with ``partitionBy("length")`` to store buckets
apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table
from riskframe.llm.tokens import END_ID, default_vocabulary, word_ids

LONGEST = 4096
PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary"


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest``, in falling order, that add up to ``n``."""
    rest = [1 << b for b in range(longest.bit_length() - 2, -1, -1) if n % longest >> b & 1]
    return [longest] * (n // longest) + rest


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: its document, place there, token ids, number and length.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    document ends with the end id, so a null or empty text gives one sequence
    of length 1.  Repeated rows are packed each on their own.  ``sequence_id``
    is unique, ``offset`` is the piece's place in its sequence (always 0).
    The work is one pass without a shuffle.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = ids_of.encode(text.as_py()) + end
                start, n = 0, len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, n, start, length, ids[4 * start : 4 * (start + length)]))
                    start += length
            if rows:
                columns = zip(*rows)
                types = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "doc_tokens", "start", "length", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum instead of its ids."""
    return pack_documents(docs, vocabulary or default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents"))
