"""Tasks that sort readings hold a bounded number of them, however large the table is."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame
from voltaframe.operators import readings, series


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 50)


def _raw(spark, vehicles, each):
    return raw_frame(spark, [{"vehicle_id": f"V-{v}", "sec": 60 * k, "i": k, "source_file": f"{v}", "speed_kmh": 1.0 * k}
                             for v in range(vehicles) for k in range(each)])


@pytest.mark.parametrize("vehicles", [40, 160])
def test_rows_of_a_task_do_not_grow_with_the_table(spark, small_tasks, vehicles):
    rows = readings.series_rows(_raw(spark, vehicles, 20))
    assert rows.count() == vehicles * 20
    assert most_in_a_task(rows) <= 200
    assert most_in_a_task(rows._series_source) <= 200
    stored = series.materialize(readings.fill_readings(rows), readings.READINGS, series.stored_parts(rows))
    assert stored.count() == vehicles * 20
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 200


def test_a_busy_vehicle_is_dealt_over_many_tasks(spark, small_tasks):
    assert most_in_a_task(readings.series_rows(_raw(spark, 1, 2000))) <= 400
