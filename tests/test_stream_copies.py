"""Copies of a reading change neither alerts nor latest states of a stream."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame
from voltaframe.streaming import jobs


@pytest.mark.parametrize("job_cls, expected", [(jobs.LowSocAlerts, [1, 3]), (jobs.LatestState, [3])], ids=["alerts", "state"])
def test_copies_change_nothing(spark, job_cls, expected):
    socs = [50.0, 9.0, 20.0, 8.0]
    rows = raw_frame(spark, [{"sec": 60 * k, "i": k, "battery_soc_percent": soc} for k, soc in enumerate(socs)] * 2)
    job = job_cls(spark, tempfile.mkdtemp(prefix="stream-test-"))
    for epoch in (0, 1):
        job(rows.where(F.col("record_index") >= 3 * epoch).withColumn("batch_id", F.lit(epoch)), epoch)
    assert sorted(r["record_index"] for r in job.result().collect()) == expected
