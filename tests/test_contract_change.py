"""A raw table that lasts while the field contract grows. Payloads are made up for the test."""

import json
import subprocess
import sys
from collections import Counter

from voltaframe.contract import RAW_COLUMNS, VEHICLE_CONTRACT, Contract, Field
from voltaframe.jobs import ingest

WIDER = Contract((*VEHICLE_CONTRACT.fields, Field("firmware_version", "string", nullable=True)))


def test_without_the_new_field_the_table_is_as_before(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wide = ingest.ingest_after_contract_change(spark, folder).select(*RAW_COLUMNS)
    stored = spark.read.parquet(f"{folder}/telemetry_raw.parquet").select(*RAW_COLUMNS)
    expected = stored.unionByName(ingest.ingest_new_files(spark, folder))
    assert Counter(map(str, wide.collect())) == Counter(map(str, expected.collect()))
