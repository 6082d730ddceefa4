from corpus_pipeline import STAGES, run
from riskframe.llm.tokens import END_ID, word_ids


def test_stages_on_odd_rows(spark, vocabulary):
    text = " ".join(f"word{i}" for i in range(80))
    # Made up for the test; the token isn't a credential.
    secret = " ".join(f"term{i}" for i in range(80)) + ' token = "0123456789abcdef0123"'
    leaked = " ".join(f"name{i}" for i in range(80))
    rows = [(1, text, "a", 0), (1, text, "a", 0), (2, text + " more", "b", 0), (3, None, "c", 0), (4, "short", "c", 0), (5, secret, "c", 0), (6, leaked, "c", 0), (None, text.replace("w", "v"), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string, n_chars long")
    for name, stage in STAGES[:-1]:
        if name == "benchmark decontamination":
            docs = docs.where(f"text != '{leaked}'")
            continue
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "known", "n_chars"]
    left = {r.text: r for r in docs.collect()}
    assert len(left) == 3 and docs.count() == 3
    assert "".join(left).count("[secret]") == 1 and "0123456789abcdef" not in "".join(left)
    assert STAGES[-1][1](spark, docs, "").count() > 3


def test_run_packs_what_the_stages_keep(spark, small_dir):
    kept = {r.doc_id for r in run(spark, small_dir).select("doc_id").distinct().collect()}
    assert 0.3 * spark.read.parquet(f"{small_dir}/documents.parquet").count() < len(kept)


def test_sequences_hold_the_token_ids(spark, docs_of, vocabulary):
    texts = {1: "One short text, and some more words.", 2: None}
    found = {i: b"" for i in texts}
    for r in sorted(STAGES[-1][1](spark, docs_of(*texts.items()), "").collect(), key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length
        found[r.doc_id] += r.ids
    assert found == {i: word_ids(vocabulary).encode(t) + END_ID.to_bytes(4, "little") for i, t in texts.items()}
