import random
import re
import tracemalloc

import numpy as np

from riskframe.llm import repeats
from riskframe.llm.repeats import remove_repeats, repeat_report
from riskframe.llm.shingles import WordCodes, codes_in_a_row, leftmost_minima, rolling_hashes, word_codes


def brute_force(docs, window):
    first, split = {}, [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in docs]
    order = lambda i: -(1 << 63) if i is None else i
    for i, words in split:
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, (order(i), s)), (order(i), s))
    out = []
    for i, words in split:
        gone = {s + j for s in range(len(words) - window + 1) if first[tuple(words[s : s + window])] < (order(i), s) for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


def test_removal_equals_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_CHARS", 400)
    draw = random.Random(11)
    passages = [draw.choices("abcdefgh", k=draw.randrange(3, 14)) for _ in range(12)]
    text = lambda: " ".join(w for _ in range(draw.randrange(6)) for w in (draw.choice(passages) if draw.random() < 0.5 else draw.choices("abcdefgh", k=5)))
    docs = [(draw.randrange(-50, 500), text()) for _ in range(60)] + [(600, None), (601, ""), (602, "a " * 40), (None, "a " * 9)]
    docs = list(dict(docs).items())
    docs += docs[:3]
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs_of(*docs), 5).collect()]
    assert sorted(found, key=str) == brute_force(docs, 5)
    assert remove_repeats(docs_of()).count() == 0


def test_window_hashes():
    codes = word_codes("a b c a b c d a b")
    hashes = rolling_hashes(codes, 3)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 6 and len(rolling_hashes(codes[:2], 3)) == 0
    assert leftmost_minima(np.array([3, 1, 1, 2, 0]), 3).tolist() == [1, 1, 4]


def test_report_equals_brute_force(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeat_report(spark, small_dir).collect()}
    assert found == {i: (n, gone) for i, n, gone, _ in brute_force(docs, 20)}


def test_remembered_words_take_little_memory():
    tracemalloc.start()
    codes = WordCodes()
    for i in range(400_000):
        codes[b"word%d" % i]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_words_of_many_texts_are_hashed_together(docs_of, monkeypatch):
    texts = ["b a\u00a0c", None, "", " \t\f", "a\vb  a", "a", "ab \x1cb\n"]
    codes, counts = codes_in_a_row(texts)
    words = [w for t in texts for w in re.findall(r"[^ \t-\r]+", t or "")]
    assert counts.tolist() == [2, 0, 0, 0, 3, 1, 2]
    assert len(codes) == len(words) and len(set(codes.tolist())) == len(set(zip(words, codes.tolist()))) == len(set(words))
    groups = []
    monkeypatch.setattr(repeats, "codes_in_a_row", lambda group: groups.append(len(group)) or codes_in_a_row(group))
    repeats.block_windows(list(range(300)), ["some few words"] * 300, 2)
    assert groups == [300]
