"""The whole corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(set(left)) == len(left) and set(left) <= ids, name
        ids = set(left)
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_what_stages_do_to_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    passage = " ".join(f"w{k}" for k in range(20))
    own = lambda name: "\n  ".join(f"{name}{k}" for k in range(15))
    # A credential made up for the test.
    secret = "password = Zk3JxQ9vTb7LmW2c"
    texts = {1: f"{own('a')}\n{passage}", 2: f"{own('b')}\n\t{passage}\n  {own('c')}", 3: passage, 4: f"{own('d')} {secret}", 5: f"{own('a')}\n{passage} x", 6: "short", 7: None}
    docs = spark.createDataFrame([(i, t, "en", "web", 0, "x") for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, kept_text string")
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("quality rules", "near duplicates", "repeated passages", "secrets"):
        docs = stages[name](spark, docs, str(tmp_path)).checkpoint()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["quality rules"] == {i: texts[i] for i in (1, 2, 3, 4, 5)}
    assert left["near duplicates"] == {i: texts[i] for i in (1, 2, 3, 4)}
    assert left["repeated passages"] == {1: texts[1], 2: f"{own('b')}\n\t\n  {own('c')}", 4: texts[4]}
    assert "Zk3JxQ9vTb7LmW2c" not in left["secrets"][4] and left["secrets"][4].startswith(own("d"))
    assert all(r.n_chars == len(r.text) for r in docs.collect())
