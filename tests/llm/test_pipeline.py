"""Stages of the corpus pipeline on made-up rows: what stays, and the columns they return."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, position int"


def test_filtering_stages(spark, tmp_path):
    """Clean documents stay with their columns; rows without an id or with nothing to read go."""
    rnd = random.Random(2)
    prose = lambda n: " ".join(f"word{rnd.randrange(3000)}" for _ in range(n))
    item, shared = prose(30), "\n".join(prose(9) for _ in range(12))
    texts = {i: prose(120) for i in range(40)} | {
        40: "spam " * 200, 41: "too short", 42: prose(60) + " " + item, 43: shared + "\n" + prose(90), 44: prose(80) + "\n" + shared,
        45: shared, 46: None, 47: "", None: prose(100)}
    docs = spark.createDataFrame([(i, t, None, "a", len(t or ""), True, 7) for i, t in texts.items()], COLUMNS)
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, table=docs):
        out = stage(spark, table, str(tmp_path))
        assert out.columns == docs.columns
        return {r["doc_id"]: r["text"] for r in out.collect()}

    good = left(corpus_pipeline.keep_good_text)
    assert set(range(20)) <= set(good) and not {40, 41, 46, 47, None} & set(good)
    lines = left(corpus_pipeline.drop_repeated_lines)
    assert lines[43] == texts[43] and lines[44] == texts[44].split("\n")[0] and 45 not in lines and None not in lines
    assert all(lines[i] == texts[i] for i in range(43))
    clean = left(corpus_pipeline.drop_benchmark_text)
    assert set(clean) == set(texts) - {42, None}
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_benchmark_text):
        assert left(stage, docs.where("false")) == {}
