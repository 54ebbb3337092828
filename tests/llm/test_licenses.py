"""License scans against the same rules applied by Python, and on notices whose labels are known."""

import re

import pytest

from quarry.llm import licenses

TEXTS = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "GNU General Public License, version 3": ["gpl", "gpl-3"],
    "under the GNU Lesser General Public License v2.1 or later": ["gpl", "lgpl-2.1"],
    "Released under the MIT License.": ["licensed", "mit"],
    "Apache License\nand Apache License 2.0": ["apache", "apache-2"],
    "Copyright (c) 2019 X. All rights reserved. ALL RIGHTS\n\nRESERVED": ["copyright", "reserved"],
    "Übercc by ccby c c by all rights reservedé": [],
    "a permit and the license of poets": [],
}


def _expected(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    phrases = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
               if words[i:i + len(phrase.split())] == phrase.split()]
    joined, found = " ".join(words), []
    starts = {m.start(): i for i, m in enumerate(re.finditer("[^ ]+", joined))}
    ends = {m.end(): i for i, m in enumerate(re.finditer("[^ ]+", joined))}
    for rank, rule in enumerate(licenses.rules()):
        group = next(k for k, c in enumerate(licenses.CONFIDENCE) if c == rule.confidence)
        for m in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", joined):
            found.append((starts[m.start()], ends[m.end()], group, rank, rule))
    stay = [d for d in found if not any(
        o is not d and o[0] <= d[0] and o[1] >= d[1] and o[2] <= d[2] and
        ((o[0], o[1]) != (d[0], d[1]) or o[3] < d[3]) for o in found)]
    labels = {label for _, label in phrases} | {d[4].label for d in stay}
    score = max([d[4].confidence for d in stay] + [0.4 if phrases else 0.0])
    return len(words), sorted(phrases), sorted(labels), score


def test_scan_equals_python(spark, corpus):
    texts = [*TEXTS, "\n".join(TEXTS), " cc by" * 3000, "gnu gpl v2 gpl 2 0 or later", *(t for _, t, _ in corpus)]
    rows = [(None if i % 7 == 0 else i // 2, i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, score long, text string, words string, n_words int").repartition(4)
    got = sorted(((r["n_words"], sorted((p["first"], p["label"]) for p in r["phrases"]), r["labels"], r["score"])
                  for r in licenses.scan_licenses(docs).collect()), key=repr)
    assert got == sorted(map(_expected, texts), key=repr)
    assert licenses.scan_licenses(docs.where("false")).count() == 0


@pytest.mark.parametrize("text", TEXTS)
def test_known_notices(spark, text):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == TEXTS[text]
