"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word shingles.

Sets of five-word shingles are split by a sampled token: the shingle that a
random hash function ranks first.  Two sets of similarity s share it with
probability s.  Large buckets are split again on the next sampled token, small
ones are compared by brute force: first by short sketches, then, where those are
close, by the whole sets.  The splitting is repeated until similar pairs have
met with the wanted probability, and each pair counts where it first meets.

Documents with equal shingles are one class from the start.  Buckets that stay
large are compared in blocks of bounded size.  Pairs never leave their task:
it returns the number of links of each set and a tree that connects them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import components
from riskframe.llm.shingles import rolling_hashes, word_codes
from riskframe.llm.tables import read_table, store

SHINGLE, SIMILARITY = 5, 0.8
#: Share of pairs at the least similarity that must be found.
RECALL = 0.9999
#: Sampled tokens by which a bucket can be split, and sets that are compared at once.
DEPTH, BUCKET = 2, 2048
SKETCH = 64
SETS = "doc_id long, set_id long, size long, tokens array<long>, sketch binary, shingles binary"


def runs_for(similarity: float, recall: float = RECALL) -> int:
    """Repetitions after which pairs of this similarity have met with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999) ** DEPTH)))


def agreement_for(similarity: float, recall: float = RECALL) -> int:
    """Sketch values in which pairs of this similarity agree at least, with probability ``recall``."""
    agree, lost = 0, (1 - similarity) ** SKETCH
    while lost <= 1 - recall:
        agree += 1
        lost += math.comb(SKETCH, agree) * similarity**agree * (1 - similarity) ** (SKETCH - agree)
    return agree


def effort_for(similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Repetitions and sketch agreement that together find pairs of this similarity with probability ``recall``.

    Pairs that never meet and pairs whose sketches differ too much may each be half of those lost.
    """
    each = (1 + recall) / 2
    return runs_for(similarity, each), agreement_for(similarity, each)


def shingle_sets(docs: DataFrame, runs: int, shingle: int = SHINGLE) -> DataFrame:
    """Shingles (32-bit hashes) of every document, with sampled tokens and a sketch.

    A text of fewer words is one shingle; one of none has no set.
    """
    draws = np.random.default_rng(0).integers(1, 1 << 63, runs * DEPTH + SKETCH, np.uint64) | np.uint64(1)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                codes = word_codes(text.as_py())
                if not len(codes):
                    rows.append((doc_id, None, 0, None, None, None))
                    continue
                own = np.unique(rolling_hashes(codes, min(shingle, len(codes))))
                least = np.full(len(draws), np.iinfo(np.uint64).max)
                for at in range(0, len(own), 4096):
                    np.minimum(least, (own[at : at + 4096, None] * draws).min(0), out=least)
                rows.append((
                    doc_id, xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63), len(own), least[:-SKETCH].view(np.int64),
                    (least[-SKETCH:] >> np.uint64(24)).astype(np.uint8).tobytes(), (own >> np.uint64(32)).astype("<u4").tobytes(),
                ))
            if rows:
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.binary(), pa.binary()]
                names = ["doc_id", "set_id", "size", "tokens", "sketch", "shingles"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sets, SETS)


def buckets(classes: DataFrame, runs: int) -> DataFrame:
    """Where each set is compared: ``bucket`` by run, and the part of it (``p``, ``q``) that one task takes."""
    token = lambda level: F.col("tokens")[F.col("run") * DEPTH + level]
    rows = classes.select("set_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    rows = rows.withColumns({"bucket": F.xxhash64("run", token(0)), **{f"t{k}": token(k) for k in range(1, DEPTH)}}).drop("tokens")
    for level in range(1, DEPTH):
        large = rows.groupBy("bucket").count().where(F.col("count") > BUCKET)
        rows = rows.join(large, "bucket", "left").withColumn(
            "bucket", F.when(F.col("count").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", f"t{level}"))
        ).drop("count", f"t{level}")
    rows = store(rows, "buckets")
    paths = rows.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("run", "bucket"))).alias("path"))
    paths = paths.select("set_id", F.transform("path", lambda x: x["bucket"]).alias("path"))
    shared = rows.join(rows.groupBy("bucket").count().where("count > 1"), "bucket")
    parts = F.ceil(F.col("count") / BUCKET)
    own = F.pmod(F.xxhash64("set_id"), parts)
    dealt = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.select("set_id", "run", "bucket", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own").join(paths, "set_id")


def compared(part: pa.Table, similarity: float, shared_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of one task that meet here first and whose sizes and ``shared_of(rows, i)`` allow the similarity."""
    sizes = part["size"].to_numpy()
    own, run = part["own"].to_numpy(), part["run"][0].as_py()
    across = part["p"][0].as_py() != part["q"][0].as_py()
    path = np.array(part["path"].to_pylist(), np.int64)[:, :run]
    n = len(sizes)
    for at in range(0, n, 128):
        rows = np.arange(at, min(at + 128, n))
        close = shared_of(rows)
        close &= np.minimum(sizes[rows, None], sizes) >= similarity * np.maximum(sizes[rows, None], sizes)
        close &= rows[:, None] < np.arange(n)
        if across:
            close &= own[rows, None] != own
        i, j = np.nonzero(close)
        i += at
        new = np.concatenate([~(path[a] == path[b]).any(1) for a, b in zip(np.array_split(i, len(i) // 65536 + 1), np.array_split(j, len(j) // 65536 + 1))])
        yield i[new], j[new]


def sketched(part: pa.Table, similarity: float, agreement: int) -> np.ndarray:
    """Sets of a task that have a partner by their sketches."""
    sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)

    def close(rows: np.ndarray) -> np.ndarray:
        same = np.zeros((len(rows), len(sketches)), np.uint8)
        for k in range(SKETCH):
            same += sketches[rows, k, None] == sketches[:, k]
        return same >= agreement

    found = np.zeros(len(sketches), bool)
    for i, j in compared(part, similarity, close):
        found[i] = found[j] = True
    return found


def verified(part: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set of a task by its whole shingles, and the smallest set it hangs together with."""
    sizes, copies = part["size"].to_numpy(), part["copies"].to_numpy()
    held = [np.frombuffer(s, "<u4") for s in part["shingles"].to_pylist()]
    values, column, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    common = counts > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    width, n = int(common.sum()), len(held)

    def matrix(rows: np.ndarray, lo: int, hi: int) -> np.ndarray:
        out = np.zeros((len(rows), hi - lo), np.float32)
        mine = (owner >= rows[0]) & (owner <= rows[-1]) & (column >= lo) & (column < hi)
        out[owner[mine] - rows[0], column[mine] - lo] = 1
        return out

    # All sets against all in slices of columns, so memory stays bounded.
    step = max(256, (1 << 24) // max(n, 1))
    shared = np.zeros((n, n), np.float32)
    for lo in range(0, width, step):
        slice_ = matrix(np.arange(n), lo, min(lo + step, width))
        shared += slice_ @ slice_.T

    def close(rows: np.ndarray) -> np.ndarray:
        both = shared[rows].astype(float)
        return both * (1 + similarity) >= similarity * (sizes[rows, None] + sizes) - 1e-6

    links, root = np.zeros(n, np.int64), np.arange(n)
    for i, j in compared(part, similarity, close):
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return links, root


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, recall: float = RECALL) -> DataFrame:
    """Per document: its class, the document it copies, and its number of links.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity``.  ``class_id`` is the smallest ``doc_id`` of all
    documents that links connect, ``copy_of`` the smallest with equal shingles,
    ``n_links`` the number of other documents linked directly, copies included.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    without words have no links and a class of their own.  Repeated rows are
    copies of each other.
    """
    runs, agreement = effort_for(similarity, recall)
    sets = store(shingle_sets(docs, runs, shingle), "shingle-sets")
    equal = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")
    )
    classes = store(equal, "shingle-classes")
    task = ["bucket", "p", "q"]

    def sketch(key: tuple, part: pa.Table) -> pa.Table:
        return part.filter(pa.array(sketched(part, similarity, agreement))).select(kept)

    def verify(key: tuple, part: pa.Table) -> pa.Table:
        links, root = verified(part, similarity)
        ids = part["set_id"].to_numpy()
        return pa.table({"set_id": ids, "links": links, "root": ids[root]})

    rows = buckets(classes, runs).join(classes.select("set_id", "size", "copies", "sketch"), "set_id")
    kept = [c for c in rows.columns if c != "sketch"]
    near = rows.groupBy(*task).applyInArrow(sketch, rows.select(kept).schema)
    near = store(near, "near-sets")
    wanted = near.select("set_id").distinct()
    # Copies have equal shingles, so those of any one stand for the class.
    whole = sets.select("set_id", "shingles").join(wanted.hint("merge"), "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    found = store(near.join(whole, "set_id").groupBy(*task).applyInArrow(verify, "set_id long, links long, root long"), "set-links")
    labels = components(found.where("set_id != root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = classes.join(counted, "set_id", "left").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("label", F.coalesce("label", "set_id"))
    smallest = joined.groupBy("label").agg(F.min("copy_of").alias("class_id"))
    by_set = joined.join(smallest, "label").select("set_id", "class_id", "copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = lambda name: F.coalesce(name, "doc_id").alias(name)
    return sets.select("doc_id", "set_id").join(by_set, "set_id", "left").select("doc_id", own("class_id"), own("copy_of"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
