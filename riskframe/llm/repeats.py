"""Removal of word passages that occur earlier in the corpus.

A window is a fixed number of consecutive words of one document.  Each window
gets a Rabin-Karp hash, hashes are counted over the corpus, and the words under
windows that also start earlier are removed; neighbouring windows merge into
maximal intervals.

Documents are dealt into blocks of bounded size, and a block sends each hash at
most once, however often its documents repeat it.  So a passage that a third of
all documents share costs one row per block.  Only hashes that can repeat are
sent: equal windows have equal shorter windows, of which the one with the
smallest hash is counted first, for about every seventh word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.shingles import codes_in_a_row, joined, leftmost_minima, rolling_hashes
from riskframe.llm.tables import read_table
from riskframe.llm.words import raw_words

WINDOW = 20
BLOCK_CHARS = 1 << 22
#: Texts of about so many characters are hashed together; their numbers stay in the processor's cache.
HASHED_CHARS = 1 << 17
NO_ID = -(1 << 63)
COLUMNS = "doc_id long, n_words long, n_removed long, kept string, removed array<struct<first:long,last:long>>"


def short(window: int) -> int:
    """Words in the shorter windows that are counted first."""
    return max(1, window * 2 // 5)


def in_order(docs: pa.Table) -> tuple[list, list[str | None]]:
    """Ids and texts of a block in ascending order of id, null first."""
    ids = docs["doc_id"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: NO_ID if ids[i] is None else ids[i])
    texts = docs["text"]
    return [ids[i] for i in order], [texts[i].as_py() for i in order]


def hashed_together(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in groups of about ``HASHED_CHARS``, each with the place of its first one."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= HASHED_CHARS or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, chars = i + 1, 0


def whole_windows(counts: np.ndarray, window: int) -> np.ndarray:
    """Which windows over the words of several texts in a row lie in one text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(window, len(ends) + 1) <= ends[: max(0, len(ends) - window + 1)]


def block_windows(ids: list, texts: list, window: int) -> tuple[np.ndarray, ...]:
    """Hash, smallest short hash, document id and start of all windows of a block."""
    hashes, smallest, owners, starts = [], [], [], []
    of_id = np.array([NO_ID if i is None else i for i in ids], np.int64)
    for place, group in hashed_together(texts):
        codes, counts = codes_in_a_row(group)
        whole = np.flatnonzero(whole_windows(counts, window))
        if len(whole):
            parts = rolling_hashes(codes, short(window))
            hashes.append(rolling_hashes(codes, window)[whole])
            smallest.append(parts[leftmost_minima(parts, window - short(window) + 1)[whole]])
            text = np.repeat(np.arange(len(group)), counts)[whole]
            owners.append(of_id[place + text])
            starts.append(whole - (np.cumsum(counts) - counts)[text])
    return joined(hashes, np.uint64), joined(smallest, np.uint64), joined(owners, np.int64), joined(starts, np.int64)


def first_places(hashes: np.ndarray, owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each window's first occurrence in the block, and whether it starts later than that."""
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    first = first[group]
    return first, (owners != owners[first]) | (starts != starts[first])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words under windows that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or at a smaller start in
    the same one.  ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``n_words``, ``n_removed``, the ``kept`` words joined by
    spaces and the ``removed`` intervals.  Null and empty texts have no words.
    Rows of equal id and text are one document that is listed repeatedly: they
    don't remove each other.  A null id comes before all others.  Two different
    windows count as equal if their 64-bit hashes are.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // BLOCK_CHARS) or 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))

    def shorter(key: tuple, part: pa.Table) -> pa.Table:
        found = []
        for _, group in hashed_together(part["text"].to_pylist()):
            codes, counts = codes_in_a_row(group)
            whole = whole_windows(counts, window)
            if whole.any():
                parts = rolling_hashes(codes, short(window))
                chosen = np.zeros(len(parts), bool)
                chosen[leftmost_minima(parts, window - short(window) + 1)[whole]] = True
                found.append(parts[chosen])
        hashes, counts = np.unique(joined(found, np.uint64), return_counts=True)
        return pa.table({"hash": hashes.view(np.int64), "block": pa.array([key[0].as_py()] * len(hashes), pa.int64()), "n": np.minimum(counts, 2)})

    def candidates(key: tuple, part: pa.Table, repeated: pa.Table) -> pa.Table:
        hashes, smallest, owners, starts = block_windows(*in_order(part), window)
        chosen = np.isin(smallest.view(np.int64), repeated["hash"].to_numpy())
        hashes, owners, starts = hashes[chosen], owners[chosen], starts[chosen]
        _, first = np.unique(hashes, return_index=True)
        return pa.table({
            "hash": hashes[first].view(np.int64), "block": pa.array([key[0].as_py()] * len(first), pa.int64()),
            "doc_id": owners[first], "start": starts[first],
        })

    def cut(key: tuple, part: pa.Table, later: pa.Table) -> pa.Table:
        ids, texts = in_order(part)
        hashes, _, owners, starts = block_windows(ids, texts, window)
        _, repeated = first_places(hashes, owners, starts)
        repeated |= np.isin(hashes.view(np.int64), later["hash"].to_numpy())
        done, out = 0, []
        for doc_id, text in zip(ids, texts):
            words = raw_words(text)
            n = max(0, len(words) - window + 1)
            edges = np.zeros(len(words) + 1, np.int64)
            at = np.flatnonzero(repeated[done : done + n])
            done += n
            edges[at] += 1
            edges[at + window] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
            spans = [{"first": int(a), "last": int(b) - 1} for a, b in zip(turns[::2], turns[1::2])]
            kept = b" ".join(w for w, g in zip(words, gone) if not g) if spans else b" ".join(words)
            out.append((doc_id, len(words), int(gone.sum()), kept.decode(), spans))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))]
        names = ["doc_id", "n_words", "n_removed", "kept", "removed"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names)

    grouped = blocks.groupBy("block")
    counted = grouped.applyInArrow(shorter, "hash long, block long, n long")
    repeated = counted.withColumn("n", F.sum("n").over(Window.partitionBy("hash"))).where("n > 1").select("hash", "block")
    windows = grouped.cogroup(repeated.groupBy("block")).applyInArrow(candidates, "hash long, block long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    later = windows.withColumn("first", F.min(place).over(Window.partitionBy("hash"))).where(place > F.col("first")).select("hash", "block")
    return grouped.cogroup(later.groupBy("block")).applyInArrow(cut, COLUMNS)


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of all ``documents``."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
