import math
import random

from riskframe.llm import jaccard_join
from riskframe.llm.components import components
from riskframe.llm.jaccard_join import SKETCH, effort_for, near_duplicate_report, near_duplicates, runs_for


def brute_force(docs, similarity=0.8):
    sets = {}
    for i, t in docs:
        words = (t or "").split()
        width = min(5, len(words))
        sets[i] = {tuple(words[s : s + width]) for s in range(len(words) - width + 1)} if words else set()
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])] for i in sets}
    label = {}
    for i in sorted(sets):
        todo = [] if i in label else [i]
        while todo:
            j = todo.pop()
            if j not in label:
                label[j] = i
                todo += links[j]
    return {i: (label[i], len(links[i])) for i in sets}


def made_up(draw):
    docs = []
    for _ in range(12):
        words = draw.choices("abcdefghijklmnopqrst", k=draw.randrange(20, 200))
        for _ in range(draw.randrange(1, 9)):
            own = list(words)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(len(own))] = "x"
            docs.append((len(docs), " ".join(own)))
    return docs + [(900, None), (901, ""), (902, "a b"), (903, "a b"), (904, "a b c")]


def test_classes_equal_brute_force(docs_of):
    docs = made_up(random.Random(2))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs_of(*docs)).collect()}
    assert found == brute_force(docs)
    assert near_duplicates(docs_of()).count() == 0


def test_large_buckets_are_split_without_losing_links(docs_of, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 3)
    docs = made_up(random.Random(4))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs_of(*docs)).collect()}
    assert found == brute_force(docs)


def test_repetitions_follow_the_recall():
    assert runs_for(0.8, 0.9999) == 10 and runs_for(0.99, 0.9) == 1


def test_buckets_and_sketches_together_keep_the_recall():
    for similarity, recall in ((0.8, 0.9999), (0.8, 0.99), (0.5, 0.999), (1.0, 0.9999)):
        runs, agreement = effort_for(similarity, recall)
        apart = (1 - similarity**2) ** runs
        unlike = sum(math.comb(SKETCH, k) * similarity**k * (1 - similarity) ** (SKETCH - k) for k in range(agreement))
        assert apart + unlike <= 1 - recall


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (7, 7)], "a long, b long")
    assert {r.node: r.label for r in components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_report_equals_brute_force(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_report(spark, small_dir).collect()} == brute_force(docs)
