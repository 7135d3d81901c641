"""Vehicle registry: typed dimension, duplicate checks and the enrichment join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.contract import REGISTRY_ATTRIBUTES, REGISTRY_SCHEMA

REGISTRY_COLUMNS = ["vehicle_id", *REGISTRY_ATTRIBUTES]

# Registries up to this many entries are broadcast to the readings; larger ones
# are joined by a shuffle (with adaptive skew splitting for hot vehicles).
BROADCAST_MAX_ROWS = 2_000_000


def registry_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Typed registry from plain records (for example a parsed YAML list).

    Values are coerced to the declared types, so whole numbers written as
    integers are accepted in the double columns.
    """
    rows = []
    for r in records:
        row = []
        for field in REGISTRY_SCHEMA.fields:
            v = r.get(field.name)
            if v is not None:
                if field.dataType.typeName() == "double":
                    v = float(v)
                elif field.dataType.typeName() == "integer":
                    v = int(v)
                else:
                    v = str(v)
            row.append(v)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def typed_registry(registry: DataFrame) -> DataFrame:
    """Cast a registry table to the declared column types and order."""
    return registry.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA.fields])


def load_registry(registry: DataFrame) -> DataFrame:
    """Distinct keyed entries, with ``key_conflict`` when a key has several
    distinct entries. Both steps are aggregations over the (small) dimension."""
    entries = typed_registry(registry).filter(F.col("vehicle_id").isNotNull()).distinct()
    per_key = entries.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    return entries.join(per_key, "vehicle_id").select(
        *REGISTRY_COLUMNS, (F.col("_n") > 1).alias("key_conflict")
    )


def duplicate_keys(registry: DataFrame) -> DataFrame:
    """Keys registered more than once and the attributes that disagree."""
    reg = typed_registry(registry).filter(F.col("vehicle_id").isNotNull())
    entry = F.struct(*[F.col(c) for c in REGISTRY_ATTRIBUTES])
    aggs = [F.count(F.lit(1)).alias("entries"), F.count_distinct(entry).alias("distinct_entries")]
    # NULL counts as a value: wrap each attribute in a struct so NULL is kept.
    aggs += [F.count_distinct(F.struct(F.col(c))).alias(f"_d_{c}") for c in REGISTRY_ATTRIBUTES]
    per = reg.groupBy("vehicle_id").agg(*aggs).filter(F.col("entries") >= 2)
    names = [F.when(F.col(f"_d_{c}") > 1, F.lit(c)) for c in REGISTRY_ATTRIBUTES]
    return per.select(
        "vehicle_id",
        "entries",
        "distinct_entries",
        F.filter(F.array(*names), lambda x: x.isNotNull()).alias("conflicting_columns"),
    )


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Size check before broadcasting a dimension: count its rows (a cheap job
    over the dimension only) against a row limit."""
    return dim.limit(max_rows + 1).count() <= max_rows


def enrich(readings: DataFrame, registry: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner join on the exact vehicle key, adding the seven registry attributes.

    NULL and unregistered keys drop out; a key registered n times gives n rows.
    The registry is broadcast when it passes the size check, which keeps the
    readings in place (no shuffle of the large side, no skew from hot keys).
    Otherwise the join shuffles, and adaptive execution splits skewed keys.
    """
    dim = typed_registry(registry).filter(F.col("vehicle_id").isNotNull())
    if broadcast is None:
        broadcast = fits_broadcast(dim)
    right = F.broadcast(dim) if broadcast else dim
    return readings.join(right, "vehicle_id", "inner")


def _strip(c: str):
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def unregistered_keys(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Reading keys (NULL included) that match no registry key exactly, with row
    counts, first/last parsed times and a unique tidied near match.

    The readings are reduced to one row per key before any join, so the joins
    only see distinct keys, never the hot key's rows.
    """
    keys = typed_registry(registry).select("vehicle_id").filter(F.col("vehicle_id").isNotNull()).distinct()
    per_key = readings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    unmatched = per_key.join(keys, "vehicle_id", "left_anti")
    tidy = keys.select(F.upper(_strip("vehicle_id")).alias("_tidy"), F.col("vehicle_id").alias("_reg"))
    near = tidy.groupBy("_tidy").agg(
        F.count_distinct("_reg").alias("_n"), F.min("_reg").alias("_reg")
    ).filter(F.col("_n") == 1)
    return (
        unmatched.withColumn("_tidy", F.upper(_strip("vehicle_id")))
        .join(near, "_tidy", "left")
        .select("vehicle_id", "rows", "first_time", "last_time", F.col("_reg").alias("near_match"))
    )
