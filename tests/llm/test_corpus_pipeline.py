"""Stages of the corpus pipeline on rows without a document id. All texts are made up."""

import random

import corpus_pipeline


def sentence(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def test_rows_without_an_id_are_cleaned_like_others(spark, tmp_path):
    item = sentence(20, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak, copy, alone = f"{sentence(9, 2)} {item} {sentence(9, 3)}", sentence(60, 4), sentence(60, 5)
    rows = [(None, leak), (7, leak), (None, copy), (None, copy), (9, copy), (8, copy), (None, alone), (None, alone), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where("text != '" + leak + "'").collect()))
    kept = corpus_pipeline.keep_one_of_copies(spark, clean, str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(8, copy), (None, alone), (3, "")}
    assert kept.count() == 3
