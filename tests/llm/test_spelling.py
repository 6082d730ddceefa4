import random
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import spelling
from riskframe.llm.spelling import letter_runs, spelling_groups
from riskframe.llm.suffix_ranks import near_words


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_groups(counts, times=10):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        rows[word] = [form, None, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {(word, *row) for word, row in rows.items()}


def test_both_reading_directions_find_each_pair_once():
    rng = random.Random(1)
    words = list({"".join(rng.choice("abé") for _ in range(rng.randrange(2, 8))) for _ in range(400)})
    found = []
    for backwards in (False, True):
        word, near = near_words(words, np.ones(len(words), bool), backwards)
        found += [(words[a], words[b]) for a, b in zip(word, near)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if is_near(a, b)}


@pytest.mark.parametrize("indexed_words", [20_000, 30])
def test_groups_equal_brute_force(spark, monkeypatch, indexed_words):
    # With small indexes, the words that begin alike need several.
    monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed_words)
    rng = random.Random(7)
    # Made up for the test: words with typing errors, of errors, in chains of growing frequency.
    stems = ["andaaab" + "".join(rng.choice("abß") for _ in range(rng.randrange(5))) for _ in range(60)]
    stems += ["".join(rng.choice("abcdè") for _ in range(8)) for _ in range(20)] + ["x" * 3000]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 5, 300])
        for _ in range(6):
            i = rng.randrange(len(stem))
            words += [rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + "a" + stem[i:], stem[:i] + "b" + stem[i + 1 :]])] * rng.choice([1, 2, 25])
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    df = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1), (None, 1)], "word string, n int")
    found = {tuple(r) for r in spelling_groups(df).collect()}
    assert found == brute_groups(counts)
    assert any(row[1] not in (None, row[2]) for row in found)


def test_empty_table_and_letter_runs(spark):
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
    df = spark.createDataFrame([("Ab1ÀÉ-straßE x", ), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(df.text)).collect()] == [["ab", "ÀÉ", "straße", "x"], None]
