"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from quarry.llm.spelling import count_words, spelling_variants

LETTERS = "abcdeßéÀ"


def _edits(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in LETTERS}
            | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}) - {word}


def _texts():
    """Words made up from few letters, so that many are one edit apart, with runs of equal letters and very frequent ones."""
    rnd = random.Random(11)
    words = {"".join(rnd.choice(LETTERS[:rnd.choice([2, 4, 8])]) for _ in range(rnd.randint(4, 12))) for _ in range(400)}
    words |= {rnd.choice(sorted(_edits(w))) for w in sorted(words) for _ in range(3)}
    words |= {"a" * n for n in range(4, 30)} | {"ab" * n for n in range(3, 9)}
    texts = [None, "", "123 ..", "word " * 20_000]
    for w in sorted(words):
        texts.append(rnd.choice([" ", "1", "\n"]).join([w, w.upper() if w.isascii() else w] * rnd.choice([1, 2, 3, 8, 60])) + " " + w)
    return texts


def test_forms_equal_those_of_all_pairs(spark):
    texts = _texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted(_edits(w) & n.keys(), key=lambda o: (-n[o], o)) for w in n}
    form = {w: o[0] if o and n[o[0]] >= 5 * n[w] else None for w, o in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(6)
    got = spelling_variants(count_words(docs)).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(n) > 500
    assert {tuple(r) for r in got} == {(w, form[w], root(w), k, len(near[w]), n.get(form[w])) for w, k in n.items()}
    assert sum(form[w] is not None for w in n) > 50


def test_no_words(spark):
    assert spelling_variants(count_words(spark.createDataFrame([(None,), ("",)], "text string"))).count() == 0
