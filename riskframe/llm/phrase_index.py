"""Positional inverted index over documents, and phrase search for benchmark decontamination.

The index is split by document: each *segment* covers a few million words of
whole documents and has, for each of its terms, the positions where it stands.
A search reads only the terms of the searched phrases.  In each segment it
starts from a phrase's rarest term and intersects the offset-adjusted positions
of the next rarest, so most phrases end after one or two short lists.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, store
from riskframe.llm.words import plain_words

#: Words in a window that counts as a match.
WINDOW = 10
SEGMENT_WORDS = 1 << 22
#: Characters of phrases searched at a time; more are searched in further blocks.
BLOCK_CHARS = 1 << 24
INDEX = "segment long, term binary, steps binary, doc_ids array<long>, doc_words array<long>"
SPANS = "segment long, row int, item_id string, first long, last long, exact boolean"


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of ``doc_id`` and ``text``; other columns are ignored.

    One row per segment and term with its positions (as steps from one to the
    next), and one row per segment without a term that lists its documents.
    Null and empty texts are listed with no words, repeated rows each on their
    own.  The result is stored, so segment numbers never change.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        codes: dict[bytes, int] = defaultdict()
        codes.default_factory = codes.__len__
        stream, doc_ids, doc_words = array("i"), [], []

        def close() -> pa.RecordBatch:
            found = np.frombuffer(stream, np.int32) if stream else np.zeros(0, np.int32)
            # A document's words follow the last one's after a gap of one.
            at = np.arange(len(found)) + np.repeat(np.arange(len(doc_words)), doc_words)
            order = np.argsort(found, kind="stable")
            counts = np.bincount(found, minlength=len(codes))
            ends = np.cumsum(counts)
            at = at[order]
            steps = np.diff(at, prepend=0)
            firsts = (ends - counts)[counts > 0]
            steps[firsts] = at[firsts]
            bounds = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
            lists = pa.Array.from_buffers(pa.binary(), len(codes), [None, bounds, pa.py_buffer(steps.astype("<i4"))])
            n, many = len(codes), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([segment] * (n + 1), pa.int64()), pa.array([*codes, None], pa.binary()),
                 pa.concat_arrays([lists, pa.nulls(1, pa.binary())]),
                 pa.array([None] * n + [doc_ids], many), pa.array([None] * n + [doc_words], many)],
                ["segment", "term", "steps", "doc_ids", "doc_words"],
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = plain_words(text.as_py())
                stream.extend(map(codes.__getitem__, words))
                doc_ids.append(doc_id)
                doc_words.append(len(words))
                if len(stream) >= SEGMENT_WORDS:
                    yield close()
                    segment += 1
                    codes.clear()
                    stream, doc_ids, doc_words = array("i"), [], []
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return store(rows.mapInArrow(index, INDEX), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``segment``, ``row``, ``doc_id`` and ``n_words`` of every indexed document."""
    listed = index.where("term is null").select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("row", "d"))
    return listed.select("segment", "row", F.col("d.doc_ids").alias("doc_id"), F.col("d.doc_words").alias("n_words"))


def window_matches(
    terms: list[bytes], width: int, places: dict[bytes, np.ndarray], begins: np.ndarray, ends: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``terms`` in one segment: where each starts, its document, and whether it matches word for word."""
    starts, rows, exact = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    sizes = [len(places.get(t, ())) for t in terms]
    for begin in range(len(terms) - width + 1):
        if not all(sizes[begin : begin + width]):
            continue
        order = sorted(range(begin, begin + width), key=sizes.__getitem__)
        rarest = places[terms[order[0]]]
        row = np.searchsorted(begins, rarest, "right") - 1
        # A window can start wherever the rarest term is near its place.
        shifts = np.arange(-slack, slack + 1)
        at, row = (rarest[:, None] - (order[0] - begin) + shifts).ravel(), np.repeat(row, len(shifts))
        same = (at >= begins[row]) & (at + width <= ends[row])
        if not slack:
            at, row, same = at[same], row[same], same[same]
        for k in order if slack else order[1:]:
            if not len(at):
                break
            own, wanted = places[terms[k]], at + (k - begin)
            # The word must stand near its place, and in the same document.
            near = own[np.minimum(np.searchsorted(own, np.maximum(wanted - slack, begins[row])), len(own) - 1)]
            kept = (near >= np.maximum(wanted - slack, begins[row])) & (near <= wanted + slack) & (near < ends[row])
            if slack:
                same &= own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted
            at, row, same = at[kept], row[kept], same[kept]
        starts.append(at)
        rows.append(row)
        exact.append(same)
    return np.concatenate(starts), np.concatenate(rows), np.concatenate(exact)


def find_phrases(index: DataFrame, phrases: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where ``window`` consecutive words of a phrase stand in the indexed documents.

    ``phrases`` has ``item_id`` and ``text``; a phrase of fewer words is one
    window, one of none matches nothing.  With ``slack`` above 0, each word may
    stand that many places from where the phrase has it, within one document
    (proximity matches).  Returns merged spans (word numbers ``first`` to
    ``last`` of document ``row`` in ``segment``), those of word-for-word matches
    (``exact``) apart from the others.

    Phrases are searched in blocks of bounded size; each block is searched in
    all segments, and its spans are stored before the next one is read.  So the
    driver holds one block at a time, however many phrases there are.
    """
    rows = phrases.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("length(text) > 0")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // BLOCK_CHARS)
    found = index.sparkSession.createDataFrame([], SPANS)
    for block in range(n_blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = [(r["item_id"], plain_words(r["text"])) for r in own.collect()]
        found = found.unionByName(store(_search(index, [x for x in items if x[1]], window, slack), "phrase-spans"))
    return found


def _search(index: DataFrame, items: list[tuple[str, list[bytes]]], window: int, slack: int) -> DataFrame:
    def search(part: pd.DataFrame) -> pd.DataFrame:
        listed = part["term"].isna()
        sizes = np.array(part.loc[listed, "doc_words"].iloc[0], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        ends = begins + sizes
        places = {bytes(t): np.cumsum(np.frombuffer(s, "<i4"), dtype=np.int64) for t, s in zip(part["term"][~listed], part["steps"][~listed])}
        spans = []
        for item_id, terms in items:
            width = min(window, len(terms))
            starts, row, exact = window_matches(terms, width, places, begins, ends, slack)
            if not len(starts):
                continue
            order = np.lexsort((starts, row, exact))
            starts, row, exact = starts[order], row[order], exact[order]
            new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (exact[1:] != exact[:-1]) | (np.diff(starts) > width)])
            final = np.r_[new[1:], len(starts)] - 1
            first = np.maximum(starts[new], begins[row[new]]) - begins[row[new]]
            last = np.minimum(starts[final] + width, ends[row[new]]) - 1 - begins[row[new]]
            spans.append(pd.DataFrame({"row": row[new], "item_id": item_id, "first": first, "last": last, "exact": exact[new]}))
        out = pd.concat(spans) if spans else pd.DataFrame({c: [] for c in ("row", "item_id", "first", "last", "exact")})
        out.insert(0, "segment", part["segment"].iloc[0])
        return out.astype({"item_id": object})

    terms = sorted({t for _, words in items for t in words})
    wanted = index.sparkSession.createDataFrame([(t,) for t in terms], "term binary")
    # A block's terms have at most BLOCK_CHARS characters.
    needed = index.where("term is not null").join(F.broadcast(wanted), "term", "left_semi")
    needed = needed.unionByName(index.where("term is null"))
    return needed.select("segment", "term", "steps", "doc_words").groupBy("segment").applyInPandas(search, SPANS)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the benchmark items found.

    Null ``item_id``s count as the text ``null``; items repeated under one id
    count once.  Without any match, ``items`` is empty.
    """
    index = build_index(docs)
    spans = find_phrases(index, benchmark.withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit("null"))), window)
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("first", "last"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["end"], s["first"] - 1))).alias("n"),
            F.greatest(a["end"], s["last"]).alias("end"),
        ),
    )["n"]
    hits = spans.groupBy("segment", "row").agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    listed = indexed_documents(index).join(hits, ["segment", "row"], "left")
    return listed.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of the ``benchmark`` table."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
