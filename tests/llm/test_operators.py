"""Each corpus operator against a brute-force version on small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (decontamination, language, line_dedup, mixing, near_dedup, quality, substring_dedup, token_counts,
                        toxicity, warc)

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, corpus, no_docs, width):
    sets, root = {}, {}
    for i, text, _ in corpus:
        w = words((text or "").translate(FOLD))
        sets[i] = set(zip(*(w[k:] for k in range(width)))) if len(w) >= width else {tuple(w)} - {()}
        root[i] = i

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = by_id(near_dedup.near_duplicates(docs, width))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_links_to_ordinary_members_of_a_large_group_are_found(spark):
    """Documents that are near copies of one member each, and of no other, belong to its group."""
    rnd = random.Random(5)
    new = lambda: f"n{rnd.randrange(10**9)}"

    def changed(text, n):
        text = list(text)
        for at in rnd.sample(range(0, len(text), 2), n):
            text[at] = new()
        return text
    base = [new() for _ in range(200)]
    members = [changed(base, 2) for _ in range(300)]
    rows = [(100 + i, " ".join(m)) for i, m in enumerate(members)]
    rows += [(i, " ".join(changed(rnd.choice(members), 9))) for i in range(40)]
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    linked = {i for i in range(40) if any(near(sets[i], sets[m]) for m in range(100, 400))}
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2))
    assert len(linked) > 20
    assert {i for i, r in got.items() if r["component_id"] == min(linked)} == linked | set(range(100, 400))


def test_pipeline_keeps_texts_with_scattered_changes(spark):
    text = [f"w{i}" for i in range(100)]
    changed = [f"other{i}" if i % 20 == 10 else w for i, w in enumerate(text)]
    rows = [(1, " ".join(text)), (2, " ".join(changed)), (3, " ".join(text))]
    left = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in left.collect()} == {1, 2}


@pytest.mark.parametrize("crowded", [4096, 1])
def test_repeated_passages(docs, corpus, no_docs, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    got, seen = by_id(substring_dedup.remove_repeated_passages(docs)), set()
    for i, text, _ in corpus:
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            run = tuple(w[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        assert got[i]["kept_text"] == " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(gone))
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == sum(gone)
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0


def test_contamination(spark, docs, corpus, no_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 50)  # several blocks
    items = [(0, None), (1, ""), (2, "Changed, of!"), (3, corpus[12][1]), (4, corpus[12][1]), (10, corpus[20][1]),
             (5, " ".join(words(corpus[30][1])[3:30]).upper())]
    benchmark = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id int")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(item))
    got = by_id(decontamination.contamination(docs, benchmark))
    for i, text, _ in corpus:
        w, hit, met = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    met |= windows[tuple(w[k:k + n])]
        assert tuple(got[i]) == (i, len(w), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert not any(r["contaminated"] for r in decontamination.contamination(docs, benchmark.where("false")).collect())


def test_line_chunks(spark, no_docs):
    block = [f"line {i} of a shared passage" for i in range(30)]
    rows = [(0, "\n".join(block)), (1, "\n".join(["first", "second", *block, "last"])), (2, "\n".join(block)), (3, None),
            (4, ""), (5, "alone"), (6, "alone"), (7, "\n\n\n"), (8, "\n\n\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lines string")
    got = by_id(line_dedup.remove_repeated_lines(docs))
    for i in (0, 3, 4, 5, 6, 7, 8):
        assert (got[i]["text"], got[i]["n_removed"]) == (rows[i][1], 0)
    assert (got[2]["text"], got[2]["n_removed"]) == ("", 30)
    assert got[1]["text"].startswith("first") and got[1]["text"].endswith("last") and got[1]["n_removed"] >= 15
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_whole_repeated_runs_go(spark):
    rnd, seen = random.Random(3), set()
    runs = [[f"run {r} line {i}" for i in range(n)] for r, n in enumerate([2, 2, 3, 4, 9, 20])]
    rows = []
    for d in range(40):
        lines = []
        for r in rnd.sample(runs, 3):
            lines += [f"own {d} {len(lines)}", *r, *rnd.choice([[], [""], ["again"]])]
        rows.append((d, "\n".join(lines)))
    table = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    got = by_id(line_dedup.remove_repeated_lines(table))
    for d, text in rows:
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        assert (got[d]["text"], got[d]["n_removed"]) == (
            "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    assert (got[None]["text"], got[None]["n_removed"]) == (rows[0][1], 0)


def test_an_inserted_line_moves_only_nearby_borders(spark):
    rnd = random.Random(8)
    lines = [f"line {rnd.random()}" for _ in range(400)]
    texts = [(0, lines), (1, [*lines[:200], "inserted", *lines[200:]])]
    got = dict(spark.createDataFrame(texts, "i int, lines array<string>").select("i", line_dedup.borders(F.col("lines"))).collect())
    before = {lines[i] for i in got[0]}
    after = {texts[1][1][i] for i in got[1]}
    assert 25 < len(before) < 100
    assert before ^ after <= {"inserted", *lines[200:200 + line_dedup.REACH]}


def test_blank_lines_and_copies_within_one_text(spark):
    """Repeated runs go as comparing each two lines says, wherever the borders fall."""
    rnd = random.Random(4)
    rows, seen = [], set()
    runs = [[rnd.choice(["", " ", "", f"{r} {i}"]) for i in range(60)] for r in range(4)]
    for d in range(20):
        cut = [r[rnd.randrange(30):rnd.randrange(30, 61)] for r in rnd.choices(runs, k=3)]
        rows.append((d, "\n".join(x for run in cut for x in [f"own {d}", *run])))
    got = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    for d, text in rows:
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip():
                gone |= {i, i + 1} if pair in seen else set()
                seen.add(pair)
        assert got[d]["text"] == "\n".join(x for i, x in enumerate(lines) if i not in gone)


def test_mix_meets_targets(docs, corpus, no_docs):
    size = Counter()
    for _, text, source in corpus:
        size[source] += len(words(text))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight, left, target, open_ = dict(zip(names, (5, 2, 1, 5))), 1.5 * sum(size.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * size[s]}
        for s in full or open_:
            target[s] = 2 * size[s] if full else weight[s] * level
        left -= sum(2 * size[s] for s in full)
        open_ = open_ - full if full else set()
    rows = mixing.mix_sources(docs).collect()
    assert [r["position"] for r in rows if r["taken"]] == sorted(r["position"] for r in rows if r["taken"])
    for s in names:
        own = [r for r in rows if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in own) == math.floor(target[s] + 1e-6)
        assert all(r["taken"] <= 2 * r["size"] for r in own)
        demand, done = math.floor(target[s] + 1e-6), 0
        ramp = (-0.5, 0.0, 0.5)[names.index(s) % 3]
        for p in sorted((p for r in own for p in r["passes"]), key=lambda p: p["position"]):
            t = p["position"]
            assert (1 - ramp) * t + ramp * t * t == pytest.approx(done / target[s], abs=1e-6)
            done += p["taken"]
        assert done == demand
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(3), buckets=4096).collect())
    assert mixing.mix_sources(no_docs).count() == 0


def test_text_statistics(docs, corpus):
    got = by_id(quality.text_statistics(docs))
    for i, text, _ in corpus:
        w = words(text)
        runs, inside = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if runs[tuple(w[k:k + 3])] > 1:
                inside.update((k, k + 1, k + 2))
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert tuple(got[i]) == (i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                 len(lines) - len(set(lines)), len(inside))


def test_quality_prefers_trusted_text(spark, docs, no_docs):
    good = [(i, " ".join(f"common{(i * k) % 97}" for k in range(1, 120))) for i in range(60)]
    junk = [(100 + i, " ".join(f"%%{(i * k) % 89}$" for k in range(1, 120))) for i in range(20)]
    table = spark.createDataFrame([*good, *junk, (200, None), (201, "short")], "doc_id long, text string")
    got = by_id(quality.judge_quality(table, table.where("doc_id < 30")))
    assert all(got[i]["kept"] for i, _ in good if not got[i]["base_failed"])
    assert not any(got[i]["kept"] for i in (*(j for j, _ in junk), 200, 201))
    assert quality.judge_quality(no_docs, table).count() == 0


def test_quality_scores_equal_counted_ratios(docs, corpus):
    grams = {i: [g for k in (1, 2) for g in zip(*(words(t)[j:] for j in range(k)))] for i, t, _ in corpus}
    n = Counter(g for gs in grams.values() for g in gs)
    t = Counter(g for i, gs in grams.items() if i < 50 for g in gs)
    mass = 0.05 * t.total() + 1
    ratio = {g: math.log((t[g] * n.total() / n[g] + mass) / (t.total() + mass)) for g in n}
    got = by_id(quality.likelihood_ratios(docs, docs.where("doc_id < 50")))
    assert got.keys() == {i for i, gs in grams.items() if gs}
    # A few of the n-grams share a bucket.
    assert {i: r["score"] for i, r in got.items()} == pytest.approx(
        {i: sum(ratio[g] for g in grams[i]) / len(grams[i]) for i in got}, abs=0.02)


def test_quality_counts_neighbouring_buckets_in_one_row(spark):
    grams = [(b, 1 if b % 3 == 0 else None) for b in [*range(64), 3, 3, 5, 1000, quality.BUCKETS - 1]]
    table = spark.createDataFrame(grams, "bucket long, trusted int").repartition(3)
    rows = quality._bucket_counts(table).collect()
    assert sorted(r["first"] for r in rows) == [*range(0, 64, 8), 1000, quality.BUCKETS - 8]
    n, t = Counter(b for b, _ in grams), Counter(b for b, trusted in grams if trusted)
    assert all(tuple(c) == (n[r["first"] + i], t[r["first"] + i]) for r in rows for i, c in enumerate(r["counts"]))


def test_quality_scores_of_odd_rows(spark):
    # Made up for the test: repeated ids, ids that are null, texts without words, repeated and unknown trusted ids.
    rows = [(1, "a b a"), (1, "c"), (2, "a b"), (None, "b c"), (None, "d"), (3, None), (4, " \n"), (5, "d d")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id long")
    grams = [(i, g) for i, text in rows for w in [words(text)] for g in [*zip(w), *zip(w, w[1:])]]
    n, t = Counter(g for _, g in grams), Counter(g for i, g in grams if i == 1)
    mass = 0.05 * t.total() + 1
    expected = {i: [math.log((t[g] * n.total() / n[g] + mass) / (t.total() + mass)) for k, g in grams if k == i] for i, _ in grams}
    got = quality.likelihood_ratios(table, trusted).collect()
    assert len(got) == len(expected)
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({i: sum(x) / len(x) for i, x in expected.items()})


def test_quality_threshold_is_what_trusted_documents_reach(spark):
    scores = spark.createDataFrame([(x / 100,) for x in range(1000)] + [(None,)], "score double")
    assert quality._reached_by(scores, 0.999) == 0.01
    assert quality._reached_by(scores, 0.9) == 1.0
    assert quality._reached_by(scores.limit(0), 0.9) == -math.inf


def test_token_counts(docs, corpus, no_docs):
    import os

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        settings = f.read()
    encode = Tokenizer.from_str(settings).encode
    special = docs.selectExpr("doc_id + 1000 AS doc_id", "concat(text, '<|endoftext|> it''s') AS text")
    table = docs.select("doc_id", "text").union(special)
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    got = by_id(token_counts.count_tokens(table, settings))
    assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in got.items()} == {
        i: (len(t.encode()), len(encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.count_tokens(no_docs, settings).count() == 0


def test_toxicity_on_held_out_rows(spark, data_root, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    scores = toxicity.score_toxicity(docs.select("doc_id", "text").union(odd), labels.where("doc_id % 5 <> 0"))
    rows = scores.join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    toxic = [r["score"] >= 0.5 for r in rows if r["toxic"]]
    clean = [r["score"] >= 0.5 for r in rows if not r["toxic"]]
    assert sum(toxic) > 0.75 * len(toxic) and sum(clean) < 0.02 * len(clean)
    assert all(0 <= r["score"] < 0.5 for r in scores.where("doc_id < 0").collect())
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(odd, labels.where("false")).collect()} == {0.0}


def test_languages(spark, no_docs):
    texts = {"de": "der und die nicht auf ein", "en": "the and not with this from"}
    examples = spark.createDataFrame([(t, k) for k, t in texts.items() for _ in range(9)] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    page = "<html lang='{}'><body><p>{}</p></body></html>"
    pages = spark.createDataFrame([
        (0, "http://a.example.com/", page.format("de", texts["de"] * 9)),
        (1, "http://a.example.com/", page.format("de", texts["en"] * 99)),  # the declaration is wrong
        (2, "http://b.example.de/x", None), (3, None, page.format("en", "")), (4, "", ""),
    ], "page_id long, url string, html string")
    got = {r["page_id"]: r["language"] for r in language.identify_languages(pages, examples).collect()}
    assert len(got) == 5 and (got[0], got[1], got[2], got[3]) == ("de", "en", "de", "en")
    assert language.identify_languages(pages, examples.where("false")).where("language IS NULL").count() == 5


def test_derived_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x.example/", "<p>A &amp; b<p>c<script>d</script>"), (2, None, None)],
                                  "page_id long, url string, html string")
    responses = warc.responses_of_pages(pages)
    ids = {r["doc_id"]: r["record_id"] for r in responses.collect()}
    records = warc.derive_records(responses, datetime(2024, 5, 1, 14, tzinfo=timezone(timedelta(hours=2))))
    rows = records.collect()
    assert [(r["doc_id"], r["record_type"], r["refers_to"]) for r in rows] == [
        (i, kind, ids[i]) for i in (1, 2) for kind in ("metadata", "conversion")]
    assert [r["block"] for r in rows if r["record_type"] == "conversion"] == ["A & b\nc", ""]
    for r in rows:
        head, _, block = r["record"].partition("\r\n\r\n")
        assert block == r["block"] and f"Content-Length: {len(block.encode())}" in head
        assert "WARC-Date: 2024-05-01T12:00:00Z" in head
    dated = responses.withColumns({"date": F.lit("2020-01-01T00:00:00Z"), "headers": F.create_map(F.lit("Server"), F.lit("x"))})
    facts = warc.derive_records(dated, datetime.now(timezone.utc)).first()["block"]
    assert "sourceDate: 2020-01-01T00:00:00Z" in facts and 'sourceHeaders: {"Server": "x"}' in facts
    assert warc.derive_records(responses.where("false"), datetime.now(timezone.utc)).count() == 0
    warc.write_records(records, str(tmp_path / "out"))
    assert sum(b.count("WARC/1.1") for b in map(lambda r: r[0], spark.read.text(
        str(tmp_path / "out"), wholetext=True).collect())) == 4
