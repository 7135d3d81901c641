"""voltaframe: Spark-native ingest and cleaning of keyed sensor time series.

The package turns landing JSON files of fleet readings into a typed raw table,
validates and enriches the readings, fills gaps per vehicle and derives the
analyses that a fleet data team runs on top (trips, charging, energy, health).
Every operator is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst plans it and the work scales with the cluster.
"""

from voltaframe.contract import Contract, Field, VEHICLE_CONTRACT
from voltaframe.operators.series import SeriesSpec

__all__ = ["Contract", "Field", "VEHICLE_CONTRACT", "SeriesSpec"]
