"""Operating-state label from speed and pack current."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATES = ("driving", "recuperation", "fault", "charging", "parking", "unknown")


def operating_state(speed="speed_kmh", current="battery_current") -> Column:
    """Negative current is discharge. Moving is speed above 1, standing is speed
    strictly between -1 and 1; NaN compares above every number, as in Spark."""
    s = F.col(speed) if isinstance(speed, str) else speed
    c = F.col(current) if isinstance(current, str) else current
    moving = s > 1
    standing = (s < 1) & (s > -1)
    return (
        F.when(moving & (c < 0), "driving")
        .when(moving & (c > 0), "recuperation")
        .when((s <= -1) & (c < 0), "fault")
        .when(standing & (c > 0), "charging")
        .when(standing & (c == 0), "parking")
        .otherwise("unknown")
    )
