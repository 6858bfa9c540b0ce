"""The corpus pipeline: every stage runs on the last one's output and keeps the stored columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, smoke_dir).cache()
        assert out.columns == docs.columns, name
        sizes.append(out.count())
        docs = out
    assert sizes[1] >= 0.97 * sizes[0] and sizes[2] == sizes[1]
    assert 0 < sizes[3] <= sizes[2] and 0 < sizes[4] <= sizes[3] < sizes[5]


def test_texts_unlike_every_labelled_language_are_dropped(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet")
    # Made up for the test: two languages in scripts that no labelled document has, letters in no order,
    # and a text half in one known language and half in another.
    texts = ["Быстрая коричневая лиса прыгает через ленивую собаку.", "素早い茶色の狐がのろまな犬を飛び越えて走る。",
             "xqzj wvkp qqxz jjkw zxcv bqgw wqkp vkjh gfqz"]
    halves = [docs.filter(F.col("lang") == x).orderBy("doc_id").first()["text"][:800] for x in ("en", "fr")]
    more = spark.createDataFrame([(-1 - i, t, None, "a", len(t)) for i, t in enumerate([*texts, " ".join(halves)])], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), smoke_dir)
    assert {r["doc_id"] for r in kept.filter("doc_id < 0").collect()} == {-4}
    assert kept.filter("doc_id >= 0").count() == docs.filter(F.col("text").rlike(r"\p{L}")).count()
