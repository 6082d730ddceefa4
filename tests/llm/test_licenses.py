import random
import re

from riskframe.llm.licenses import BASE_PHRASES, license_report, outermost, scan_licenses, signature_rules


def test_rules_are_ordered_and_many():
    rules = signature_rules()
    assert len(rules) > 200 and [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)


def test_scan_licenses(docs_of):
    rows = {r.doc_id: r for r in scan_licenses(docs_of(
        (1, "x Licensed under the Apache License,\n * Version 2.0. And the MIT license; or MIT License"),
        (2, "# SPDX-License-Identifier: GPL-3.0-or-later"), (3, None), (4, ""), (5, "a commit licensee cc bypass"),
        (6, "CC BY CC-BY"), (7, "under the GNU General Public License, version 3."),
    )).collect()}
    assert rows[1].base_labels == ["apache", "mit"] and rows[1].labels == ["apache", "apache-2.0", "mit"]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].n_words, rows[1].score) == (3, 4, 14, 16, 0.9)
    assert [(d.first, d.last) for d in rows[1].detections] == [(1, 8), (11, 12), (14, 15)]
    assert rows[2].labels == ["gpl-3.0"] and rows[2].score == 1 and rows[2].first_word is None
    assert [(rows[i].n_words, rows[i].labels, rows[i].score) for i in (3, 4, 5)] == [(0, [], 0), (0, [], 0), (5, [], 0)]
    assert (rows[6].n_base, rows[6].last_word) == (2, 2) and rows[7].labels == ["gpl", "gpl-3.0"]
    assert scan_licenses(docs_of()).count() == 0


def examples(pattern):
    """Texts that a rule's pattern matches: with and without its optional parts, and with each alternative."""
    pattern = pattern.removesuffix("(?= )").replace(r"\w+", "word")
    for whole in (True, False):
        for k in range(7):
            text = re.sub(r"\[(\w)[^]]*\]", r"\1", pattern)
            text = re.sub(r"([^)])\?", r"\1" if whole else "", text)
            while "(" in text:
                text = re.sub(r"\(([^()]*)\)(\??)", lambda m: "" if m[2] and not whole else (m[1].split("|") * 7)[k], text)
            yield text.strip()


def test_each_rule_finds_its_examples_alone(docs_of):
    wanted = {(t, r.label) for r in signature_rules() for t in examples(r.pattern.pattern.decode())}
    texts = sorted({t for t, _ in wanted})
    found = {texts[r.doc_id]: r for r in scan_licenses(docs_of(*enumerate(texts))).collect()}
    assert len(texts) > 500 and [(t, label) for t, label in sorted(wanted) if label not in found[t].labels] == []


NOTICES = {
    "License: MIT": "mit", "MPL 2.0": "mpl-2.0", "GPLv3": "gpl-3.0", "released under GPL v2": "gpl-2.0", "GNU GPL version 3": "gpl-3.0",
    "under the LGPL": "lgpl", "LGPLv2.1": "lgpl", "BSD license": "bsd", "3-clause BSD license": "bsd-3-clause", "MIT licensed": "mit",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "Copyright 2020 A. All rights reserved.": "proprietary",
    "Copyright 2020 A. All rights reserved.\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "er kam mit dem Zug an der Apache Brücke an": "",
}


def test_common_notices(docs_of):
    texts = list(NOTICES)
    found = {texts[r.doc_id]: ",".join(set(r.labels) - {"cc-by"}) for r in scan_licenses(docs_of(*enumerate(texts))).collect()}
    assert found == NOTICES


def test_detections_within_others_are_dropped():
    draw = random.Random(3)
    rule = lambda: signature_rules()[0]._replace(priority=draw.randrange(3), label=draw.choice("ab"))
    for _ in range(300):
        found = [(b, b + draw.randrange(1, 9), rule()) for b in draw.choices(range(20), k=draw.randrange(12))]
        kept = []
        for d in sorted(found, key=lambda d: (-d[2].priority, d[0] - d[1], d[0], d[2].label)):
            if not any(b <= d[0] and d[1] <= e for b, e, _ in kept):
                kept.append(d)
        assert outermost(found) == sorted(kept, key=lambda d: d[:2])


def test_base_phrases_equal_brute_force(spark, small_dir):
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_report(spark, small_dir).collect()}
    wanted = {}
    for doc_id, text in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        wanted[doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert found == wanted and any(n for _, n, *_ in wanted.values())
