import hashlib
import random

from riskframe.llm import phrase_index
from riskframe.llm.phrase_index import benchmark_leaks, build_index, contamination, find_phrases, indexed_documents
from riskframe.llm.words import plain_words


def brute_force(docs, items, window=10):
    found = []
    for doc_id, text in docs:
        words, hit, ids = plain_words(text), set(), set()
        for item_id, phrase in items:
            terms = plain_words(phrase)
            width = min(window, len(terms))
            for i in range(len(terms) - width + 1 if terms else 0):
                for j in range(len(words) - width + 1):
                    if words[j : j + width] == terms[i : i + width]:
                        hit.update(range(j, j + width))
                        ids.add(str(item_id))
        found.append((doc_id, len(words), len(hit), sorted(ids)))
    return sorted(found, key=str)


def test_contamination_equals_brute_force(spark, docs_of, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 200)
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choices("a b c", k=n))
    docs = [(i, text(draw.randrange(200))) for i in range(30)] + [(31, None), (32, ""), (3, "Ünder, a-B"), (3, "Ünder, a-B"), (None, "a b a")]
    items = [(i, text(n)) for i, n in enumerate([10, 12, 3, 9, 25, 11, 0])] + [(10, "ünder a"), (2, "a b a"), (2, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs_of(*docs), bench).collect()]
    assert sorted(found, key=str) == brute_force(docs, items)
    assert contamination(docs_of(), bench).count() == 0
    assert {r.n_hit for r in contamination(docs_of(*docs), bench.limit(0)).collect()} == {0}


def near_brute_force(docs, terms, width, slack):
    """Documents in which each word of a window stands within ``slack`` of its place."""
    found = set()
    for doc_id, text in docs:
        words = text.split()
        for i in range(len(terms) - width + 1):
            for at in range(-width - slack, len(words) + slack):
                if all(t in words[max(0, at + k - slack) : max(0, at + k + slack + 1)] for k, t in enumerate(terms[i : i + width])):
                    found.add(doc_id)
    return found


def test_proximity_matches(spark, docs_of):
    docs = [(1, "one two very three four"), (2, "one two three four"), (3, "four two"), (4, "one two three"), (5, "four"), (6, "two one four three")]
    phrases = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    index = build_index(docs_of(*docs).coalesce(1))
    assert find_phrases(index, phrases, 4).count() == 1
    ids = indexed_documents(index)
    for slack in (1, 2):
        found = find_phrases(index, phrases, 4, slack).join(ids, ["segment", "row"]).collect()
        # The last word of the phrase stands in document 5, not in 4.
        assert {r.doc_id for r in found} == near_brute_force(docs, "one two three four".split(), 4, slack) and {r.doc_id for r in found if r.exact} == {2}
        assert all(0 <= r["first"] <= r["last"] < r.n_words for r in found)


def test_proximity_equals_brute_force(spark, docs_of):
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choices("abcdef", k=draw.randrange(1, 12)))) for i in range(80)]
    index = build_index(docs_of(*docs))
    for slack in (0, 1, 2):
        terms = draw.choices("abcdef", k=6)
        phrases = spark.createDataFrame([(1, " ".join(terms))], "item_id long, text string")
        found = find_phrases(index, phrases, 4, slack).join(indexed_documents(index), ["segment", "row"])
        assert {r.doc_id for r in found.collect()} == near_brute_force(docs, terms, 4, slack)


def test_each_block_is_searched_before_the_next_is_read(spark, docs_of, monkeypatch, capsys):
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 10)
    phrases = spark.createDataFrame([(i, f"word{i} end") for i in range(6)], "item_id long, text string")
    found = find_phrases(build_index(docs_of((1, "word1 end word4 end"))), phrases)
    found.explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "Pandas" not in plan
    assert sorted((r.item_id, r.first, r.last) for r in found.collect()) == [("1", 0, 1), ("4", 2, 3)]


def test_leaks_of_the_tables(spark, small_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select("doc_id" if name == "documents" else "item_id", "text").collect()]
    wanted = {d: (n, h, hashlib.sha256(",".join(i).encode()).hexdigest()) for d, n, h, i in brute_force(read("documents")[:60], read("benchmark"))}
    found = {r.doc_id: (r.n_words, r.n_hit, r.items_sha256) for r in benchmark_leaks(spark, small_dir).collect()}
    assert {d: found[d] for d in wanted} == wanted
