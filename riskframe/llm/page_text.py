"""Main text of web pages, by a recurrent labeller of text blocks.

A page is read as a sequence of blocks: runs of text between block-level tags.
Each block is described by the tags and class names on its path and by its
hashed words.  A bidirectional LSTM decides for every block, knowing all others
of the page, whether it belongs to the article.

There are no labelled pages, so the model learns from markup that speaks for
itself (``<article>``, ``<nav>``, class names such as ``cookie-notice``).  In
training, such hints are hidden at random, so that it also learns to judge by
words, neighbours and position.  They are also exchanged for others of their
kind and mixed with names that mean nothing, so that it knows layouts which the
training pages don't have.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.block_labeller import Labeller
from riskframe.llm.shingles import word_codes
from riskframe.llm.tables import read_table

#: Pages that the model is trained on at most.
TRAINING_PAGES = 400
#: Width of the hashed path and word vectors; powers of two.
PATH, WORDS = 256, 16
#: Text blocks that are labelled at once, unless a single page has more.
BLOCKS = 1 << 16

PIECES = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

MAIN = frozenset({"article", "main"})
#: Tags and class names that mark what isn't part of an article.
ASIDE = frozenset(
    "head title nav navbar menu breadcrumb breadcrumbs footer aside sidebar form button select option dialog ad ads advert advertisement sponsored "
    "promo banner cookie cookies consent notice popup modal newsletter subscribe signup login search share social related recommended widget toolbar "
    "pagination comment comments comentarios kommentare commentaires replies reply respond disqus contentinfo navigation complementary".split()
)
#: Words in class names that tell how a page is laid out, not what an element holds: ``no-sidebar``, ``comments-open``.
LAYOUT = frozenset("no has with without hide open closed".split())
#: Start tag: open tags that it ends, and those that keep it from looking further out.
ENDS = {
    "p": ({"p"}, None),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}


@functools.lru_cache(maxsize=100_000)
def names_of(tag: str, attributes: str) -> frozenset[str]:
    """A tag's name and the words of its class, id and role; names about the layout stay whole."""
    names = {tag}
    # What stands on the whole page says nothing about its parts.
    for name in " ".join(NAMED.findall(attributes)).lower().split() if attributes and tag not in ("html", "body", "main") else ():
        words = re.findall(r"[a-z]+", name)
        names |= {"-".join(words)} if LAYOUT & {*words} else {*words}
    return frozenset(names)


def page_blocks(page: str) -> list[tuple[str, frozenset[str]]]:
    """Text blocks in page order, each with the names on its path."""
    blocks, held, path = [], [], frozenset()
    # Open tags, each with all names from the outermost tag to it, and how often each is open.
    open_tags: list[tuple[str, frozenset[str]]] = []
    n_open: dict[str, int] = {}

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((text, path))

    def add(text: str) -> None:
        nonlocal path
        if not held and text and not text.isspace():
            path = open_tags[-1][1] if open_tags else frozenset()
        if held or text and not text.isspace():
            held.append(text)

    def end(tags: set[str], within: set[str] | None = frozenset()) -> None:
        """End the innermost open tag of ``tags`` and all inside it, but look no further out than ``within`` (None: than a block)."""
        if n_open.keys().isdisjoint(tags):
            return
        for k in reversed(range(len(open_tags))):
            tag = open_tags[k][0]
            if tag in tags:
                while len(open_tags) > k:
                    ended = open_tags.pop()[0]
                    n_open[ended] -= 1
                    if not n_open[ended]:
                        del n_open[ended]
                return
            if tag not in INLINE if within is None else tag in within:
                return

    at = 0
    for piece in PIECES.finditer(page):
        add(page[at : piece.start()])
        at = piece.end()
        tag = (piece[3] or "").lower()
        if not tag:
            continue
        if tag == "br" and held:
            held.append(" ")
        if tag not in INLINE:
            close()
        if piece[2]:
            end({tag}, None if tag == "p" else frozenset())
            continue
        # Authors may leave out end tags; the next item, cell or block then ends the one before it.
        if tag in ENDS:
            end(*ENDS[tag])
        elif tag not in INLINE:
            end({"p"}, None)
        if tag not in EMPTY:
            outer = open_tags[-1][1] if open_tags else frozenset()
            names = names_of(tag, piece[4])
            open_tags.append((tag, outer if names <= outer else outer | names))
            n_open[tag] = n_open.get(tag, 0) + 1
    add(page[at:])
    close()
    return blocks


@functools.lru_cache(maxsize=100_000)
def path_vector(path: frozenset[str]) -> np.ndarray:
    """Hashed names of a path."""
    out = np.zeros(PATH, np.float32)
    for name in path:
        out[xxhash.xxh32_intdigest(name) % PATH] += 1
    return out


def features(blocks: list[tuple[str, frozenset[str]]]) -> np.ndarray:
    """One vector per block: path, words, length and whether it ends like a sentence."""
    out = np.zeros((len(blocks), PATH + WORDS + 2), np.float32)
    for row, (text, path) in zip(out, blocks):
        codes = word_codes(text)
        row[:PATH] = path_vector(path)
        row[PATH:-2] = np.bincount((codes & np.uint64(WORDS - 1)).view(np.int64), minlength=WORDS) / max(1, len(codes))
        row[-2:] = np.log1p(len(codes)) / 5, text[-1] in ".!?"
    return out


def hinted(blocks: list[tuple[str, frozenset[str]]]) -> np.ndarray:
    """Labels that the markup gives: outside what is marked as aside, and within the article if one is marked."""
    marked = any(path & MAIN for _, path in blocks)
    return np.array([not path & ASIDE and (bool(path & MAIN) or not marked and "header" not in path) for _, path in blocks], bool)


def varied(blocks: list[tuple[str, frozenset[str]]], label: np.ndarray, draw: np.random.Generator) -> tuple[list[tuple[str, frozenset[str]]], np.ndarray]:
    """The same page as another site might mark it up, with its labels."""
    kinds = sorted(ASIDE)
    hidden = {n for n in sorted(MAIN) if draw.random() < 0.7} | {n for n in kinds if draw.random() < 0.2}
    other = {n: kinds[draw.integers(len(kinds))] for n in kinds if draw.random() < 0.6}
    around = {f"name{draw.integers(1 << 30)}" for _ in range(draw.integers(4))}
    paths = [{other.get(n, n) for n in path - hidden} | around for _, path in blocks]
    label, texts = label.copy(), [text for text, _ in blocks]
    if draw.random() < 0.5:
        # Short items, such as those of a list within the article.
        begin = draw.integers(len(blocks))
        for k in range(begin, min(len(blocks), begin + 6)):
            texts[k] = " ".join(texts[k].split(" ", 3)[: draw.integers(1, 4)])
    for _ in range(draw.integers(4)):
        # Side matter within the page, such as comments below the article.
        begin = draw.integers(len(blocks))
        end = begin + draw.integers(1, 2 + len(blocks) // 8)
        label[begin:end] = False
        name = kinds[draw.integers(len(kinds))]
        for path in paths[begin:end]:
            path.add(name)
    return [(text, frozenset(path)) for text, path in zip(texts, paths)], label


def train_labeller(pages: list[str], seed: int = 0) -> Labeller:
    """Fit the labeller to the hints of some pages, as they are and with varied markup."""
    draw = np.random.default_rng(seed)
    sequences, labels = [], []
    for blocks in filter(None, map(page_blocks, pages)):
        label = hinted(blocks)
        for own, wanted in [(blocks, label), *(varied(blocks, label, draw) for _ in range(5))]:
            sequences.append(features(own))
            labels.append(wanted)
    model = Labeller(PATH + WORDS + 2, seed)
    if sequences:
        model.fit(sequences, labels, rounds=max(10, 36_000 // len(sequences)))
    return model


def extract_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``text``: the article of every page, its blocks joined by line ends.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows get a row each.  Without a ``model``, one is trained on at
    most ``TRAINING_PAGES`` pages, those with the smallest hashes.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    if model is None:
        ranked = rows.where("length(html) > 0").withColumn("rank", F.xxhash64("page_id", "url"))
        # Only the ranks of candidates are gathered to find the last one that counts, then the pages up to it.
        last = ranked.select("rank").orderBy("rank").limit(TRAINING_PAGES).agg(F.max("rank")).first()[0]
        sample = ranked.where(F.col("rank") <= F.lit(last)).select("html").limit(TRAINING_PAGES)
        model = train_labeller([r["html"] for r in sample.collect()])

    def labelled(rows: list[tuple]) -> pa.RecordBatch:
        chosen = model.predict([features(blocks) for *_, blocks in rows])
        texts = ["\n".join(text for (text, _), p in zip(blocks, found) if p > 0.5) for (*_, blocks), found in zip(rows, chosen)]
        page_ids, urls, _ = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(page_ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_blocks = [], 0
        for batch in batches:
            for page_id, url, page in zip(*batch.columns):
                blocks = page_blocks(page.as_py() or "")
                if held and n_blocks + len(blocks) > BLOCKS:
                    yield labelled(held)
                    held, n_blocks = [], 0
                held.append((page_id.as_py(), url.as_py(), blocks))
                n_blocks += len(blocks)
        if held:
            yield labelled(held)

    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
