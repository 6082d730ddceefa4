"""License notices in texts, by ordered signature rules.

Texts are reduced to lower-case words, so line breaks, comment signs and
punctuation don't matter.  A rule is a pattern over those words; it is tried
only on texts with the longest piece of text that all its matches contain.
Rules of higher priority win over detections that lie within theirs.
Reserved rights count only where no license is found: many licenses reserve
them before they grant some.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table
from riskframe.llm.words import plain_words

#: Phrases whose plain mention names a license.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label: how the license is named, as patterns over lower-case words.
NAMES = {
    "agpl": (r"(gnu )?affero general public licen[cs]e", r"(gnu )?affero gpl", r"(gnu )?agpl( version)?( ?v?3( 0)?)?"),
    "apache-1.1": (r"apache( software)? licen[cs]e( version)? 1 1",),
    "apache-2.0": (r"apache( software)? licen[cs]e( version| v)? ?v?2( 0)?", r"apache 2( 0)?", r"asl 2 0"),
    "artistic-2.0": (r"artistic licen[cs]e( version)?( 2 0)?",),
    "bsd": (r"bsd( style| type)? licen[cs]e", r"berkeley software distribution licen[cs]e"),
    "bsd-2-clause": (r"(simplified|freebsd|2 clause) bsd( licen[cs]e)?", r"bsd 2 clause( licen[cs]e)?"),
    "bsd-3-clause": (r"(new|revised|modified|3 clause) bsd( licen[cs]e)?", r"bsd 3 clause( licen[cs]e)?"),
    "bsd-4-clause": (r"(original|4 clause) bsd( licen[cs]e)?", r"bsd 4 clause( licen[cs]e)?"),
    "bsl-1.0": (r"boost software licen[cs]e( version)?( 1 0)?",),
    "cc0-1.0": (r"cc0( 1 0)?( universal)?", r"creative commons zero"),
    "cc-by": (r"creative commons attribution( [1-4] [05])?( international| unported| generic)?", r"cc by( [1-4] [05])?"),
    "cc-by-sa": (r"(creative commons )?attribution share ?alike( [1-4] [05])?", r"cc by sa( [1-4] [05])?"),
    "cc-by-nc": (r"(creative commons )?attribution non ?commercial( [1-4] [05])?", r"cc by nc( [1-4] [05])?"),
    "cc-by-nd": (r"(creative commons )?attribution no ?derivatives( [1-4] [05])?", r"cc by nd( [1-4] [05])?"),
    "cc-by-nc-sa": (r"(creative commons )?attribution non ?commercial share ?alike( [1-4] [05])?", r"cc by nc sa( [1-4] [05])?"),
    "cc-by-nc-nd": (r"(creative commons )?attribution non ?commercial no ?derivatives( [1-4] [05])?", r"cc by nc nd( [1-4] [05])?"),
    "cddl-1.0": (r"common development and distribution licen[cs]e( version)?( 1 [01])?", r"cddl( version)?( ?v?1 [01])?"),
    "epl": (r"eclipse public licen[cs]e( version| v)?( ?[12] 0)?", r"epl ?v?[12] 0"),
    "eupl": (r"european union public licen[cs]e( version| v)?( ?1 [12])?", r"eupl( ?v?1 [12])?"),
    "gfdl": (r"gnu free documentation licen[cs]e( version)?( 1 [123])?", r"gnu fdl( 1 [123])?", r"gfdl( 1 [123])?"),
    "gpl": (r"(gnu )?gpl",),
    "gpl-2.0": (r"gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?", r"(gnu )?gpl( version)? ?v? ?2( 0)?"),
    "gpl-3.0": (r"gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?", r"(gnu )?gpl( version)? ?v? ?3( 0)?"),
    "isc": (r"isc licen[cs]e",),
    "lgpl": (r"(gnu )?(lesser|library) general public licen[cs]e( version| v)?( ?[23]( [01])?)?", r"(gnu )?lgpl( version)?( ?v? ?[23]( [01])?)?"),
    "mit": (r"mit licen[cs]e", r"x11 licen[cs]e", r"expat licen[cs]e"),
    "mpl-1.1": (r"mozilla public licen[cs]e( version| v)? ?1 1", r"mpl( version)? ?v?1 1"),
    "mpl-2.0": (r"mozilla public licen[cs]e( version| v)? ?2( 0)?", r"mpl( version)? ?v?2( 0)?"),
    "ms-pl": (r"microsoft public licen[cs]e",),
    "odbl": (r"open (data commons open )?database licen[cs]e( v1 0)?",),
    "ofl-1.1": (r"(sil )?open font licen[cs]e( version)?( 1 1)?",),
    "postgresql": (r"postgresql licen[cs]e",),
    "psf-2.0": (r"python software foundation licen[cs]e( version 2)?",),
    "unlicense": (r"(the )?unlicense",),
    "wtfpl": (r"do what the \w+ you want to public licen[cs]e", r"wtfpl"),
    "zlib": (r"zlib( libpng)? licen[cs]e",),
    "proprietary": (r"all rights reserved", r"proprietary and confidential", r"unauthori[sz]ed copying of this file"),
    "public-domain": (r"(released|placed|dedicated) (in|into|to) the public domain",),
}

#: Label: sentences that stand only in that license's own text or notice.
SENTENCES = {
    "agpl": (r"ensure cooperation with the community in the case of network server software",),
    "apache-2.0": (r"you may not use this file except in compliance with the licen[cs]e", r"terms and conditions for use reproduction and distribution"),
    "artistic-2.0": (r"state the conditions under which a package may be copied",),
    "bsd": (r"redistribution and use in source and binary forms with or without modification are permitted",),
    "bsd-3-clause": (r"may be used to endorse or promote products derived from this software without specific prior written permission",),
    "bsd-4-clause": (r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",),
    "bsl-1.0": (r"machine executable object code generated by a source language processor",),
    "epl": (r"the accompanying program is provided under the terms of this eclipse public licen[cs]e",),
    "gpl": (r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e",),
    "gpl-2.0": (r"the licen[cs]es for most software are designed to take away your freedom to share and change it",),
    "gpl-3.0": (r"the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works",),
    "isc": (r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": (r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e",),
    "mit": (r"permission is hereby granted free of charge to any person obtaining a copy of this software",),
    "mpl-2.0": (r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0",),
    "ofl-1.1": (r"this font software is licensed under the sil open font licen[cs]e",),
    "postgresql": (r"for any purpose without fee and without a written agreement is hereby granted",),
    "unlicense": (r"this is free and unencumbered software released into the public domain",),
    "zlib": (r"this software is provided as is without any express or implied warranty", r"altered source versions must be plainly marked as such"),
}

#: Label: addresses at which the license is published, split into words.
ADDRESSES = {
    "agpl": r"gnu org licen[cs]es agpl",
    "apache-2.0": r"apache org licen[cs]es licen[cs]e 2 0",
    "artistic-2.0": r"perlfoundation org artistic licen[cs]e 2 0",
    "bsd-2-clause": r"opensource org licen[cs]es? bsd 2 clause",
    "bsd-3-clause": r"opensource org licen[cs]es? bsd 3 clause",
    "bsl-1.0": r"boost org licen[cs]e 1 0",
    "cc-by": r"creativecommons org licen[cs]es by [1-4] [05]",
    "cc-by-nc": r"creativecommons org licen[cs]es by nc [1-4] [05]",
    "cc-by-nc-nd": r"creativecommons org licen[cs]es by nc nd [1-4] [05]",
    "cc-by-nc-sa": r"creativecommons org licen[cs]es by nc sa [1-4] [05]",
    "cc-by-nd": r"creativecommons org licen[cs]es by nd [1-4] [05]",
    "cc-by-sa": r"creativecommons org licen[cs]es by sa [1-4] [05]",
    "cc0-1.0": r"creativecommons org publicdomain zero 1 0",
    "epl": r"eclipse org legal epl",
    "gfdl": r"gnu org licen[cs]es fdl",
    "gpl": r"gnu org licen[cs]es gpl",
    "isc": r"opensource org licen[cs]es? isc",
    "lgpl": r"gnu org licen[cs]es lgpl",
    "mit": r"opensource org licen[cs]es? mit",
    "mpl-2.0": r"mozilla org mpl 2 0",
    "odbl": r"opendatacommons org licen[cs]es odbl",
    "ofl-1.1": r"sil org ofl",
    "public-domain": r"creativecommons org publicdomain mark 1 0",
    "unlicense": r"unlicense org",
    "wtfpl": r"wtfpl net",
}

#: Label: names too short or too common to count without a word about licensing beside them.
SHORT_NAMES = {"apache": "apache", "bsd": "bsd", "isc": "isc", "mit": "mit", "postgresql": "postgresql", "zlib": "zlib"}

#: SPDX short identifiers as they read after splitting into words.
IDENTIFIERS = (
    "0bsd", "afl 3 0", "agpl 3 0", "apache 1 1", "apache 2 0", "artistic 2 0", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause",
    "bsl 1 0", "cc0 1 0", "cc by 3 0", "cc by 4 0", "cc by nc 4 0", "cc by nc sa 4 0", "cc by nd 4 0", "cc by sa 3 0", "cc by sa 4 0",
    "cddl 1 0", "ecl 2 0", "epl 1 0", "epl 2 0", "eupl 1 2", "gfdl 1 3", "gpl 2 0", "gpl 3 0", "isc", "lgpl 2 1", "lgpl 3 0", "mit",
    "mit 0", "mpl 1 1", "mpl 2 0", "ms pl", "ncsa", "odbl 1 0", "ofl 1 1", "postgresql", "python 2 0", "unlicense", "wtfpl", "zlib",
)

#: How a name is used: pattern around it, priority and confidence.
USES = (
    (r"{}", 1, 0.6),
    (r"(licensed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?{}", 3, 0.9),
    (r"(subject to|governed by|covered by) (the )?(terms of )?(the )?{}", 2, 0.8),
    (r"(see|read) the {} for", 2, 0.8),
    (r"licen[cs]e {}", 2, 0.8),
)


#: How a short name is used.
SHORT_USES = (
    (r"(licensed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?{}", 3, 0.8),
    (r"licen[cs]e( is| type| name)? {}", 2, 0.7),
    (r"{} licensed", 2, 0.7),
)


class Rule(NamedTuple):
    """A signature: its pattern is tried only where the keyword occurs."""

    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


def keyword_of(pattern: str) -> str:
    """The longest piece of text that every match of a pattern contains.

    Groups, sets of characters and optional characters count as gaps.
    """
    gap = "\n"
    pattern = re.sub(r"(\[[^]]*\]|\\w|[^)])[?+]|\[[^]]*\]", gap, pattern)
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)\??", gap, pattern)
    return max(pattern.split(gap), key=len)


@functools.cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules, in falling priority."""

    def rule(priority: int, label: str, name: str, confidence: float, use: str = "{}") -> Rule:
        # The words around a name are too common to be keywords.
        return Rule(priority, label, keyword_of(name).encode(), re.compile(f" {use.format(name)}(?= )".encode()), confidence)

    rules = [rule(priority, label, name, confidence, use) for label, names in NAMES.items() for name in names for use, priority, confidence in USES]
    rules += [rule(priority, label, name, confidence, use) for label, name in SHORT_NAMES.items() for use, priority, confidence in SHORT_USES]
    rules += [rule(4, label, sentence, 1.0) for label, sentences in SENTENCES.items() for sentence in sentences]
    rules += [rule(4, label, address, 0.9) for label, address in ADDRESSES.items()]
    rules += [rule(5, re.sub(r" (?=\d+$)", ".", name).replace(" ", "-"), "spdx licen[cs]e identifier", 1.0, f"{{}} {name}") for name in IDENTIFIERS]
    return tuple(sorted(rules, key=lambda r: -r.priority))


@functools.cache
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    """The rules that each keyword opens."""
    out: dict[bytes, list[Rule]] = {}
    for rule in signature_rules():
        out.setdefault(rule.keyword, []).append(rule)
    return out


def outermost(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections in text order, without those that lie within one of higher priority, or of equal priority and greater length."""
    kept: list[tuple[int, int, Rule]] = []
    found = sorted(found, key=lambda d: (-d[2].priority, d[0], -d[1], d[2].label))
    for _, level in itertools.groupby(found, key=lambda d: d[2].priority):
        starts = [d[0] for d in kept]
        reaches = list(itertools.accumulate((d[1] for d in kept), max))
        reach = -1
        for begin, end, rule in level:
            before = bisect.bisect_right(starts, begin)
            if end > reach and not (before and reaches[before - 1] >= end):
                kept.append((begin, end, rule))
            reach = max(reach, end)
        kept.sort(key=lambda d: d[:2])
    return kept


def word_numbers(line: bytes, places: list[int]) -> list[int]:
    """How many words stand before each of some ascending places."""
    return list(itertools.accumulate(line.count(b" ", a, b) for a, b in zip([0, *places], places)))


def detect(line: bytes) -> list[tuple[int, int, Rule]]:
    """Detections as ranges of words."""
    found = outermost([(m.start(), m.end(), r) for keyword, rules in rules_by_keyword().items() if keyword in line for r in rules for m in r.pattern.finditer(line)])
    if any(r.label != "proprietary" for *_, r in found):
        found = [d for d in found if d[2].label != "proprietary"]
    firsts = word_numbers(line, [begin for begin, *_ in found])
    return [(first, first + line.count(b" ", begin, end) - 1, rule) for first, (begin, end, rule) in zip(firsts, found)]


def phrase_places(line: bytes) -> list[tuple[int, str]]:
    """First word and label of every base phrase."""
    found = []
    for phrase, label in BASE_PHRASES.items():
        # The space behind a phrase may be the one before the next.
        places = [m.start() for m in re.finditer(f" {phrase}(?= )".encode(), line)]
        found += [(n, label) for n in word_numbers(line, places)]
    return found


COLUMNS = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, detections array<struct<first:long,last:long,label:string>>, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions and notices of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per input row: places of the base phrases (``n_base``, the smallest and
    largest start in words), their labels, all labels, the detections of the
    signature rules, and the confidence of the surest one (0 without any).
    Null and empty texts have no words and no labels.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())])
        texts = pa.list_(pa.string())
        types = [pa.int64()] * 5 + [texts, texts, pa.list_(kind), pa.float64()]
        names = [c.strip().split(" ")[0] for c in re.split(r", (?=\w+ )", COLUMNS)]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = plain_words(text.as_py())
                line = b" %s " % b" ".join(words)
                base, detections = phrase_places(line), detect(line)
                own = sorted({label for _, label in base})
                starts = [s for s, _ in base]
                rows.append((
                    doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None), own,
                    sorted({*own, *(r.label for _, _, r in detections)}),
                    [{"first": f, "last": e, "label": r.label} for f, e, r in detections],
                    max([0.6 * bool(base), *(r.confidence for _, _, r in detections)]),
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, COLUMNS)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of all ``documents``."""
    found = scan_licenses(read_table(spark, sf_dir, "documents")).drop("detections")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
