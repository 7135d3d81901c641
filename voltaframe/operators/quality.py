"""Validation and data-quality operators driven by the field contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.contract import VEHICLE_CONTRACT, Contract
from voltaframe.functions.hashing import uniform_from_md5
from voltaframe.functions.quality import above, below, failed_fields, in_bounds, valid_row
from voltaframe.functions.time import parse_utc_time


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (source_file, record_index). Rows equal in those two columns
    are copies of one record (a file ingested twice), so any one is kept."""
    return raw.dropDuplicates(["source_file", "record_index"])


def validate(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """Keep rows whose every bounded field is NULL or inside its inclusive bounds.

    One conjunctive predicate, so Catalyst pushes it into the Parquet scan.
    Rows are dropped whole, never clamped; NaN and infinities fail.
    """
    return df.filter(valid_row(contract))


def quarantine(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """Rows that :func:`validate` drops, with the names of the broken fields."""
    return df.filter(~valid_row(contract)).withColumn("failed_fields", failed_fields(contract))


def null_invalid_cells(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """Blank out-of-range values instead of dropping rows; the result passes
    :func:`validate` entirely."""
    return df.withColumns({f.name: F.when(in_bounds(f), F.col(f.name)) for f in contract.bounded})


def missing_required(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """Rows lacking a required field (NULL; empty strings count as present),
    with the missing field names in contract order."""
    names = [F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in contract.required]
    missing = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.withColumn("missing_fields", missing).filter(F.size("missing_fields") > 0)


def mask_nulls(
    df: DataFrame, p: float = 0.1, seed: str = "0", contract: Contract = VEHICLE_CONTRACT
) -> DataFrame:
    """Blank each signal cell independently with probability ``p``, repeatably.

    The draw for a cell is MD5 of ``seed|source_file|record_index|column``, so
    the same record and seed always blank the same cells on any cluster.
    """
    exprs = {}
    for f in contract.signals:
        u = uniform_from_md5(F.lit(seed), F.col("source_file"), F.col("record_index"), F.lit(f.name))
        exprs[f.name] = F.when(u >= F.lit(p), F.col(f.name))
    return df.withColumns(exprs)


def bound_violation_summary(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """Count values below, above and NaN per field and UTC reading date.

    The seven fields are unpivoted with ``stack`` inside one scan; the group-by
    is combined map-side, so the shuffle carries one row per field and date per
    task.
    """
    date = F.to_date(parse_utc_time("timestamp"))
    fields = contract.bounded
    parts = []
    for f in fields:
        parts.append(
            F.struct(
                F.lit(f.name).alias("field"),
                below(f).cast("long").alias("below"),
                above(f).cast("long").alias("above"),
                F.isnan(F.col(f.name)).cast("long").alias("nan"),
            )
        )
    exploded = df.select(date.alias("reading_date"), F.explode(F.array(*parts)).alias("v"))
    out = exploded.groupBy(F.col("v.field").alias("field"), "reading_date").agg(
        F.sum("v.below").alias("below"), F.sum("v.above").alias("above"), F.sum("v.nan").alias("nan")
    )
    return out.filter((F.col("below") + F.col("above") + F.col("nan")) > 0)


def null_rates(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """NULL share of each signal per vehicle (NULL vehicle is its own group)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.col(f.name).isNull(), 1)).alias(f.name) for f in contract.signals]
    per = df.groupBy("vehicle_id").agg(*aggs)
    stacked = per.select(
        "vehicle_id",
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("long").alias("nulls"))
                      for f in contract.signals])
        ).alias("s"),
    )
    return stacked.select(
        "vehicle_id",
        "s.column_name",
        "rows",
        "s.nulls",
        (F.col("s.nulls") / F.col("rows")).alias("null_rate"),
    )


def dedupe_readings(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """One row per group of equal readings (all contract fields equal, NULL and
    NaN equal to themselves), keeping the smallest (source_file, record_index).

    Grouping on the nine fields treats NULL = NULL and NaN = NaN, as Spark's
    grouping does; ``min_by`` over the position is a mergeable aggregate, so a
    hot group is combined map-side rather than collected in one task.
    """
    pos = F.struct("source_file", "record_index")
    best = df.groupBy(*contract.names).agg(F.min(pos).alias("_p"))
    return best.select(
        F.col("_p.source_file").alias("source_file"),
        F.col("_p.record_index").alias("record_index"),
        *contract.names,
    )


def conflicting_duplicates(df: DataFrame, contract: Contract = VEHICLE_CONTRACT) -> DataFrame:
    """(vehicle, time) pairs reported more than once with different signals.

    ``df`` carries the parsed time as ``event_time``. Two-level aggregation:
    distinct signal tuples per pair first, then counted, both mergeable.
    """
    sig = [f.name for f in contract.signals]
    keyed = df.filter(F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull())
    per_variant = keyed.groupBy("vehicle_id", "event_time", *sig).agg(F.count(F.lit(1)).alias("n"))
    out = per_variant.groupBy("vehicle_id", "event_time").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return out.filter(F.col("variants") >= 2).withColumnRenamed("event_time", "timestamp")

