import random

import pytest

# Texts made up for the tests: null, blank, white space only, one word, odd spaces, other scripts, marks, very long.
ODD = [None, "", " \n\t ", "one", "a b  c\r\nd\x0be", "Привет МИР привет мир", "%%% $$$ ### &&&", "a b " * 30_000]


@pytest.fixture(scope="session")
def corpus():
    """Rows ``(doc_id, text, source)``: odd texts, random prose, exact and near copies, and shared passages."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "And"] * 40
    prose = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    texts, passage = list(ODD), prose(60)
    for _ in range(40):
        w = prose(rnd.randint(5, 300))
        texts.append(" ".join(w))
        if rnd.random() < 0.5:
            texts.append(" ".join(w))
        for _ in range(rnd.randint(0, 4)):
            near = list(w)
            for _ in range(max(1, len(w) // 40)):
                near[rnd.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        if rnd.random() < 0.4:
            cut = rnd.randrange(20)
            texts.append("\n".join([" ".join(prose(20)), " ".join(passage[cut:]), " ".join(prose(9))]))
    return [(i, t, rnd.choice(["a", "b", "ä", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns whose names the operators use themselves."""
    rows = [(*r, "x", 1, True) for r in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string, n int, kept boolean"
                                 ).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
