import re
from collections import Counter

from riskframe.llm.quality import ablations, mask, passes, quality_ledger, quality_report


def measured(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_a_plain_count(spark, docs_of, small_dir):
    odd = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c\x0b\n x\nx\n x\n\n", "é # 😀 <b>\n" * 40, "a b c d " * 3000]
    docs = [*enumerate(odd, -20)] + [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_ledger(docs_of(*docs)).collect()}
    assert found == {i: measured(t) for i, t in docs}


def test_policies_and_ablations(docs_of):
    clean = " ".join(f"word{i}" for i in range(60))
    ledger = quality_ledger(docs_of((1, clean), (2, "short"), (3, clean.upper() + " ##" * 9), (4, clean.upper()), (4, clean.upper())))
    assert {r.doc_id for r in ledger.where(passes("prose-1")).collect()} == {1}
    assert {r.doc_id for r in ledger.where(passes("length-1")).collect()} == {1, 3, 4}
    kept = {r.without: r.n_kept for r in ablations(ledger, "prose-1").collect()}
    assert kept[None] == 1 and kept["capitals"] == 3 and kept["few_words"] == 2
    assert mask(("few_words", "many_symbols")) == 5 and ablations(ledger.limit(0), "prose-1").count() == 0


def test_report_agrees_with_quality_labels(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    report = quality_report(spark, small_dir).join(labels, "doc_id").where("n_words >= 50").collect()
    assert sum(r.kept == (r.quality == 1) for r in report) >= 0.98 * len(report)
