"""Choice of the rows that text classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_DOCUMENTS = 8000


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the decimal id modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def is_fold(doc_id: Column, folds: int, wanted: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == wanted, F.lit(False))


def training_rows(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: Callable[[str | None], bytes],
    limit: int = TRAINING_DOCUMENTS,
) -> list[tuple[bytes, int]]:
    """Features and 0/1 label of a bounded sample of the labelled documents.

    Documents of fold 0 of 5 are held out. The sample takes the ids with the
    smallest hashes, so it is the same in every run. ``features`` runs on the
    executors; only its bytes reach the driver.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), 5) != 0))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "label")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(
                {
                    "order": frame["doc_id"],
                    "features": [features(t) for t in frame["text"]],
                    "label": frame["label"],
                }
            )

    rows = texts.mapInPandas(extract, "order long, features binary, label int")
    rows = rows.orderBy(F.xxhash64("order"), "features").limit(limit).collect()
    return [(bytes(r["features"]), r["label"]) for r in rows]
