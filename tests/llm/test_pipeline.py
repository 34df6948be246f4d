"""The whole pipeline on made-up documents: clean ones stay, planted faults go."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    def prose(seed, n=120):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(["ka", "ti", "mo", "ren", "su"]) for _ in range(draw.randint(1, 4))) for _ in range(n)) + "."

    clean = [prose(i) for i in range(80)]
    junk = [f"{prose(i, 1).upper()}!! " * 50 for i in range(200, 240)]
    copies = [clean[3], clean[4] + " more", clean[3]]
    item = prose(999, 40)
    leaked = [prose(1000) + " " + item, item]
    texts = [*clean, *junk, *copies, *leaked, "", None]
    rows = [(i, t, "xx" if i % 7 else None, "s", None, i) for i, t in enumerate(texts)] + [(None, prose(5000), None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, statistics int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(120) if i % 3], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {*range(80), None} and all(r.decodes and r.n_tokens == len(r.ids) for r in out)
