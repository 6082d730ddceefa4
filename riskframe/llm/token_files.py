"""Compressed token files: canonical length-limited Huffman codes over token ids.

A corpus is stored as two tables.  ``codebook`` has the code length of every
id; canonical codes follow from the lengths alone.  ``blocks`` has one row per
run of whole documents in ascending ``doc_id`` order: their ids as one bit
stream, and the bit offset of every 256th id.  A block decodes without any
other block, and all its checkpoints decode at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import new_folder, read_table, store
from riskframe.llm.tokens import END_ID, default_vocabulary, word_ids

LONGEST_CODE = 16
CHECKPOINT_EVERY = 256
#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18
BLOCKS = "part long, part_start long, doc_ids array<long>, doc_tokens array<long>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used], np.zeros(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    chosen = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:chosen].sum())
        lengths[used[:singles]] += 1
        chosen = 2 * (chosen - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes numbered upwards by length, then id."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (longest - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order])
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The checkpoints and the bit stream of ``ids``."""
    size = lengths[ids]
    ends = np.cumsum(size)
    at = ends - size
    shifted = codes[ids].astype(np.uint64) << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    n = int(ends[-1] >> 5) + 2 if len(ids) else 0
    # Codes never overlap, so adding them sets their bits.
    words = np.bincount(word, (shifted >> np.uint64(32)).astype(float), n)
    words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), n)
    return at[::CHECKPOINT_EVERY].astype("<u8").tobytes(), words.astype(">u4").tobytes()


def decode_ids(n: int, checkpoints: bytes, bits: bytes, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all its checkpoints side by side."""
    table = np.zeros(1 << LONGEST_CODE, np.uint32)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(codes[used] << (LONGEST_CODE - lengths[used]))]
    filled = np.repeat(used, 1 << (LONGEST_CODE - lengths[used]))
    table[: len(filled)] = filled
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
    out = np.zeros((CHECKPOINT_EVERY, len(at)), np.uint32)
    for step in range(min(n, CHECKPOINT_EVERY)):
        # The last checkpoint may have fewer ids; it then reads on in place.
        window = pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (48 - (at & 31)).astype(np.uint64)
        out[step] = table[window.astype(np.int64) & 0xFFFF]
        at = at + lengths[out[step]]
    return out.T.ravel()[:n]


def token_table(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the ids of each whole text with the end id, as unsigned 16-bit where they fit."""
    end = END_ID.to_bytes(4, "little")
    kind = id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(vocabulary)
        for batch in batches:
            ids = [np.frombuffer(ids_of.encode(t.as_py()) + end, "<u4").astype(kind).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def id_type(vocabulary: str) -> str:
    """NumPy type that holds every id of the vocabulary."""
    return "<u2" if word_ids(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Tokenize ``docs`` and write them below ``path`` as ``codebook`` and ``blocks``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts are stored as the end id alone, repeated rows each on their
    own, rows without a ``doc_id`` first.  An empty table gives empty files.
    A block holds whole documents, so memory follows the longest text.
    """
    spark, kind = docs.sparkSession, id_type(vocabulary)
    tokens = store(token_table(docs, vocabulary), "token-ids")
    # At most one row per vocabulary entry comes to the driver.
    counted = id_counts(tokens, kind).collect()
    counts = np.zeros(max((r["id"] for r in counted), default=0) + 1, np.int64)
    counts[[r["id"] for r in counted]] = [r["n"] for r in counted]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, bits long").coalesce(1).write.parquet(f"{path}/codebook")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, held, doc_ids, parts = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            nonlocal done, held, doc_ids, parts
            marks, bits = encode_ids(np.concatenate(parts), lengths, codes)
            row = [part], [done], [doc_ids], [[len(p) for p in parts]], [marks], [bits]
            done, held, doc_ids, parts = done + held, 0, [], []
            lists = pa.list_(pa.int64())
            types = [pa.int64(), pa.int64(), lists, lists, pa.binary(), pa.binary()]
            names = ["part", "part_start", "doc_ids", "doc_tokens", "checkpoints", "bits"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, kind))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield close()
        if parts:
            yield close()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit.
    """
    # At most one row per vocabulary entry comes to the driver.
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r["id"] for r in book), default=0) + 1, np.int64)
    lengths[[r["id"] for r in book]] = [r["bits"] for r in book]
    codes = canonical_codes(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, sizes, marks, bits = (batch.column(i)[row].as_py() for i in range(6))
                ends = np.cumsum(sizes)
                ids = decode_ids(int(ends[-1]), marks, bits, lengths, codes).astype("<u4")
                texts = [ids[e - n : e].tobytes() for e, n in zip(ends, sizes)]
                starts = start + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sizes), pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(texts, pa.binary())],
                    ["part", "doc_id", "part_start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row per written file: what all files before it hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = blocks.mapInArrow(decode, "part long, doc_id long, part_start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the ``documents`` table as token files and list what reading them gives."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, default_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
