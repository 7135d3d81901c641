"""As-of join: attach to each event the last reading at or before it.

Spark has no as-of join operator, so events are merged into the readings'
series as marker rows ordered after readings of the same instant, and the
last reading is carried forward with the bucketed hold. This costs one shuffle
of readings plus events and never pairs an event with more than one reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaframe.operators import series
from voltaframe.operators.series import SeriesSpec


def last_before(
    readings: DataFrame,
    events: DataFrame,
    key: str,
    reading_time: str,
    event_time: str,
    reading_fields: Sequence[str],
    reading_order: Sequence[str],
    bucket_seconds: int | None = None,
) -> DataFrame:
    """For each event row, the fields of the last reading (in time, then
    ``reading_order``) of the same key with time at or before the event time,
    as a struct ``_asof`` (NULL when there is none)."""
    payload = F.struct(F.col(reading_time).alias("_time"), *[F.col(c) for c in reading_fields])
    payload_type = T.StructType(
        [T.StructField("_time", readings.schema[reading_time].dataType)]
        + [T.StructField(c, readings.schema[c].dataType) for c in reading_fields]
    )
    event_type = T.StructType(events.schema.fields)
    order = [f"_o{i}" for i in range(len(reading_order))]
    r = readings.select(
        F.col(key),
        F.col(reading_time).alias("_at"),
        F.lit(0).alias("_kind"),
        *[F.col(c).alias(o) for c, o in zip(reading_order, order)],
        payload.alias("_val"),
        F.lit(None).cast(event_type).alias("_event"),
    )
    e = events.select(
        F.col(key),
        F.col(event_time).alias("_at"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(readings.schema[c].dataType).alias(o) for c, o in zip(reading_order, order)],
        F.lit(None).cast(payload_type).alias("_val"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_event"),
    )
    spec = SeriesSpec(key=key, time="_at", tiebreak=("_kind", *order), bucket_seconds=bucket_seconds)
    both = series.prepare(r.unionByName(e), spec)
    held = series.with_hold(both, spec, ["_val"], ties="rows")
    return held.filter(F.col("_kind") == 1).select("_event.*", F.col("_val").alias("_asof"))
