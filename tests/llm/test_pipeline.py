"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_only_duplicates_are_dropped_when_files_are_split_otherwise(spark, tmp_path):
    texts = [" ".join(f"w{random.Random(max(i, 4)).random()}x{j}" for j in range(50)) if i < 5 else f"text {i} " * 9 for i in range(8)]
    for i, text in enumerate(texts):
        spark.createDataFrame([(i, text)], "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        left = {row.doc_id for row in kept.collect()}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(left) == 4 and {5, 6, 7} < left


def made_up_documents(spark):
    """Good texts, a copy, a short one, a null one and a made-up address, with columns that stages use themselves."""
    pick = random.Random(2)
    words = "the river of stone and light to a green table in that room is old".split()
    texts = [" ".join(pick.choice(words) + pick.choice(["", "s", "ly"]) for _ in range(120)) for _ in range(8)]
    texts += [texts[0], "too short", None, texts[1][::-1] + " mail ann@example.org now"]
    rows = [(f"d{i}", text, "en", "s", -5, i, "w") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id string, text string, lang string, source string, n_words int, row int, _words string")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_all_columns(spark, tmp_path, name):
    docs = made_up_documents(spark)
    labels = docs.where("row < 6").select("doc_id", F.lit(1).alias("quality"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    stage = dict(corpus_pipeline.STAGES)[name]
    got = stage(spark, docs, str(tmp_path))
    none = stage(spark, docs.limit(0), str(tmp_path))
    assert none.count() == 0 and none.columns == got.columns
    if name == "packing":
        assert {r.doc_id for r in got.collect()} == {f"d{i}" for i in range(12)}
        return
    before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, got))
    assert got.columns == docs.columns and set(after) <= set(before)
    changed = {i for i, r in after.items() if r != before[i]}
    assert changed == ({"d11"} if name == "personal_data" else set())
    gone = set(before) - set(after)
    if name == "quality_rules":
        assert {"d9", "d10"} <= gone and "d2" in after
    elif name == "near_duplicates":
        assert len(gone) == 1 and gone < {"d0", "d8"}
    elif name == "personal_data":
        assert not gone and "[email]" in after["d11"].text


def test_only_changed_texts_are_counted_again(spark):
    texts = ["the river", None, "", "green stone and light", "a table"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = corpus_pipeline.with_token_counts(docs)
    first = {r.doc_id: r.report_tokens for r in counted.collect()}
    assert first[1] == first[2] == 0 and 0 < first[0] < first[3]
    # Marked counts show which texts keep theirs.
    marked = counted.withColumn("report_tokens", F.col("report_tokens") + 1000)
    changed = marked.withColumn("text", F.when(F.col("doc_id") == 0, texts[3]).otherwise(F.col("text")))
    again = {r.doc_id: r.report_tokens for r in corpus_pipeline.with_token_counts(changed).collect()}
    assert again == {i: first[3] if i == 0 else n + 1000 for i, n in first.items()}
