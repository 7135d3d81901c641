"""Series rows and filled readings: the inputs most fleet analyses start from.

*Series rows* are distinct raw records with a vehicle key, a time that parses
and every signal within bounds. *Filled readings* are series rows with each
field's declared gap fill applied per vehicle and the operating state labelled.
Both keep the internal ``_bucket`` / ``_t`` columns and the (vehicle, bucket)
partitioning, so later windows over the same series add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.contract import VEHICLE_CONTRACT, Contract
from voltaframe.functions.status import operating_state
from voltaframe.functions.time import parse_utc_time
from voltaframe.operators import series
from voltaframe.operators.quality import validate
from voltaframe.operators.series import SeriesSpec

# Series order: parsed time, then file, then position in the file. The bucket
# width is sized from the data, so the busiest vehicle's buckets stay bounded.
READINGS = SeriesSpec(key="vehicle_id", time="event_time", tiebreak=("source_file", "record_index"),
                      bucket_seconds=None)


def with_event_time(raw: DataFrame, column: str = "timestamp") -> DataFrame:
    return raw.withColumn("event_time", parse_utc_time(column))


def series_rows(raw: DataFrame, contract: Contract = VEHICLE_CONTRACT, spec: SeriesSpec = READINGS) -> DataFrame:
    """Valid, keyed, time-parsed raw records, one per (source_file, record_index).

    The validation predicate and the key test are pushed to the scan; the
    de-duplication runs inside the (vehicle, bucket) partitioning, because copies
    share vehicle and time, so the rows are shuffled exactly once.
    """
    rows = validate(raw.filter(F.col(contract.key).isNotNull()), contract)
    rows = with_event_time(rows).filter(F.col("event_time").isNotNull())
    return series.prepare(rows, spec, dedupe_on=["source_file", "record_index"])


def fill_readings(rows: DataFrame, contract: Contract = VEHICLE_CONTRACT, spec: SeriesSpec = READINGS,
                  ties: str = "peers", limit_s: int = 10, kinds: bool = False) -> DataFrame:
    """Apply the contract's gap-fill rules to prepared series rows and label the
    operating state from the filled speed and current."""
    out = series.fill(
        rows,
        spec,
        linear=contract.filled("linear"),
        hold=contract.filled("hold"),
        ties=ties,
        limit_s=limit_s,
        kinds=kinds,
    )
    return out.withColumn("vehicle_status", operating_state("speed_kmh", "battery_current"))


def filled_readings(raw: DataFrame, contract: Contract = VEHICLE_CONTRACT, spec: SeriesSpec = READINGS) -> DataFrame:
    return fill_readings(series_rows(raw, contract, spec), contract, spec)


FILLED_COLUMNS = [
    "source_file",
    "record_index",
    "vehicle_id",
    "timestamp",
    "unix_timestamp",
    "speed_kmh",
    "battery_voltage",
    "battery_current",
    "battery_soc_percent",
    "battery_temp_celsius",
    "latitude",
    "longitude",
    "vehicle_status",
]


def public_filled(filled: DataFrame) -> DataFrame:
    """The filled readings with the parsed time as ``timestamp``."""
    return filled.select(
        "source_file",
        "record_index",
        "vehicle_id",
        F.col("event_time").alias("timestamp"),
        F.col(series._T).alias("unix_timestamp"),
        *FILLED_COLUMNS[5:],
    )
