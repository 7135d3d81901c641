"""Test passages inside training documents, found by spaced seeds.

A seed hashes a few of the words of a short window and ignores the others, so a
changed word breaks only the seeds that look at it. Windows of test items and
documents with equal hashes are hits; around each hit the two texts are laid side
by side and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

#: Word positions that each seed looks at. Wherever the changed words of a leak lie, one seed misses them all.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7), (0, 2, 3, 4, 5), (0, 1, 2, 3, 8))
#: Shorter texts are too little to tell a leak.
LEAST_WORDS = 8
#: A leak is a stretch of this many words of which ``MIN_EQUAL`` agree.
STRETCH, MIN_EQUAL = 13, 10
#: Test windows sent to every executor at most (two longs and an int each); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _windows(texts: DataFrame, words: str) -> DataFrame:
    """``texts`` with position (``at``) and ``hash`` of every seed at every word, in place of ``words``.

    Positions are exploded before hashing, so that the hashes are compiled code
    and not functions called for each array element.
    """
    shortest = min(seed[-1] for seed in SEEDS)
    places = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.size(words) - 1 - shortest)))
    hashes = [
        F.when(F.col("at") + seed[-1] < F.size(words), F.xxhash64(F.lit(n), *[F.get(words, F.col("at") + k) for k in seed]))
        for n, seed in enumerate(SEEDS)
    ]
    return places.withColumn("hash", F.explode(F.array(*hashes))).drop(words).where("hash is not null")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items found in documents: ``doc_id, item_id, first_word, equal_words, item_words``.

    ``docs`` has doc_id and text, ``items`` item_id and text. ``first_word`` is
    where the item's first word would lie in the document (below 0 if the
    document starts within the item). Texts of fewer than ``LEAST_WORDS`` words, null
    texts and rows without an id are too little to tell a leak and give no row.
    Repeated rows are reported once.
    """
    spark = docs.sparkSession
    tests = items.where("item_id is not null").select("item_id", text_words(F.col("text")).alias("item"))
    tests = tests.where(F.size("item") >= LEAST_WORDS)
    seeds = _windows(tests, "item").withColumnRenamed("at", "item_at").distinct()
    if seeds.count() <= BROADCAST_WINDOWS:
        seeds = F.broadcast(seeds)
    texts = docs.where("doc_id is not null").select("doc_id", text_words(F.col("text")).alias("words"))
    texts = texts.where(F.size("words") >= LEAST_WORDS)
    hits = _windows(texts, "words").join(seeds, "hash")
    hits = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    folder = run_folder(spark, "seed-hits")
    hits.write.parquet(folder)

    beside = spark.read.parquet(folder).join(tests, "item_id").withColumn("item_words", F.size("item"))
    texts = docs.select("doc_id", "text").join(beside, "doc_id").withColumn("words", text_words(F.col("text")))
    equal = F.transform(
        F.col("item"),
        lambda w, j: F.when((F.col("first_word") + j >= 0) & (w == F.get("words", F.greatest(F.col("first_word") + j, F.lit(0)))), 1).otherwise(0),
    )
    stretch = F.least(F.col("item_words"), F.lit(STRETCH))
    leaked = F.exists(
        F.sequence(F.lit(1), F.col("item_words") - stretch + 1),
        lambda s: F.aggregate(F.slice("equal", s, stretch), F.lit(0), lambda a, b: a + b) * STRETCH >= stretch * MIN_EQUAL,
    )
    return (
        texts.withColumn("equal", equal)
        .where(leaked)
        .withColumn("equal_words", F.aggregate("equal", F.lit(0), lambda a, b: a + b))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "equal_words", "item_words"), F.struct("equal_words", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
