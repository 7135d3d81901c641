"""Column expressions: built-in Spark functions composed into reusable rules."""

from voltaframe.functions.time import parse_utc_time, epoch_seconds, time_parses
from voltaframe.functions.quality import in_bounds, violates, valid_row, failed_fields
from voltaframe.functions.status import operating_state
from voltaframe.functions.geo import haversine_km
from voltaframe.functions.hashing import uniform_from_md5

__all__ = [
    "parse_utc_time",
    "epoch_seconds",
    "time_parses",
    "in_bounds",
    "violates",
    "valid_row",
    "failed_fields",
    "operating_state",
    "haversine_km",
    "uniform_from_md5",
]
