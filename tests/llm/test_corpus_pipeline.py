"""The corpus pipeline on documents made for the test."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(["the", "and", "with", "river", "stone", "house", "green", "walks", "slowly"]) + str(rng.randrange(50)) for _ in range(60))
    passage = text()
    rows = [(i, text(), "en", f"s{i % 3}", None) for i in range(90)]
    rows += [(100, rows[5][1], "en", "s0", 1), (101, None, None, None, None), (102, "12 34 — !", "en", "s1", 9),
             (103, text() + " " + passage, "en", "s2", 3), (5, rows[5][1], "en", "s0", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.common.stored(stage(spark, docs, scratch_dir))
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert name == "sharding" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[0] == sorted([*range(90), 5, 100, 103])
    assert kept[1] == [*range(90), 103]
    assert kept[2] == [*range(90)]
    assert set(kept[3]) <= set(range(90)) and len(kept[4]) == len(kept[3])
