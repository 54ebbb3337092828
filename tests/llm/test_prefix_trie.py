"""The prefix trie against a plain dictionary of openings, in one shard and in many."""

import random
from hashlib import sha256

import pytest

from quarry.llm.prefix_trie import conversation_paths, ending_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"


def _conversations():
    """Made-up chats: shared openings, exact copies, one very long one, null and empty turns, and gaps in the numbering."""
    rnd = random.Random(3)
    chats = {0: [("user", "hello there"), ("assistant", "x " * 5000)]}
    for c in range(1, 120):
        base = chats[rnd.choice(list(chats))]
        own = [(rnd.choice(["user", None]), rnd.choice([None, "", "a b", "c", "longer words here"])) for _ in range(rnd.randint(0, 3))]
        chats[c] = base[:rnd.randint(0, len(base))] + own or [("user", "c")]
    chats[200] = [("user", f"turn {i}") for i in range(400)]
    chats[201] = chats[200][:250]
    for c in range(300, 340):  # copies
        chats[c] = chats[7]
    return chats


def _expected(chats):
    nodes = {}
    plain = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in chats.items()}
    for c, turns in plain.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    below = {p: [0, 0, 0] for p in nodes}  # children, leaves, saved words
    for p in sorted(nodes, key=len, reverse=True):
        if not below[p][0]:
            below[p][1] = 1
        if p:
            below[p][2] += (len(nodes[p]) - 1) * len(p[-1][1].split())
            up = below[p[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + below[p][1], up[2] + below[p][2]
    return {(min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), *below[p],
             ",".join(str(c) for c in sorted(m) if plain[c] == p)) for p, m in nodes.items()}


@pytest.mark.parametrize("shard_turns", [200_000, 60])
def test_every_opening_has_its_figures(spark, shard_turns):
    chats = _conversations() | {500: []}
    rows = [(c, i * 2 if i else None, r, t, "x", 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to no conversation", "x", 1))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    paths = conversation_paths(turns, spark.createDataFrame([(500,), (0,)], "conv_id long")).cache()
    digests = {r["end_conv_id"]: r["ends_sha256"] for r in ending_digests(paths).collect()}
    columns = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_words end_conv_id".split()
    got = [tuple(r) for r in prefix_trie(paths, shard_turns).select(*columns).collect()]
    none = sha256(b"").hexdigest()
    want = _expected(chats)
    assert len(got) == len(want)
    assert {(*r[:7], digests.get(r[7], none)) for r in got} == {(*r[:7], sha256(r[7].encode()).hexdigest()) for r in want}


def test_without_conversations_there_are_no_nodes(spark):
    paths = conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(paths).count() == 0
    assert ending_digests(paths).count() == 0
