"""Landing-payload jobs against a plain-Python parse of the same payloads
(Python's json module accepts NaN and Infinity literals, as the files use)."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from voltaframe.contract import VEHICLE_CONTRACT
from voltaframe.jobs import ingest

TEXT = [f.name for f in VEHICLE_CONTRACT.fields if f.type == "string"]
NUMS = [f.name for f in VEHICLE_CONTRACT.signals]


def _payloads(folder):
    return pq.read_table(f"{folder}/landing_payloads.parquet").to_pylist()


def _parse(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None
    return doc


def _typed(e, name):
    v = e.get(name)
    if name in TEXT:
        return v if isinstance(v, str) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _key(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row)


def _expected_rows(payloads):
    out = []
    for p in payloads:
        doc = _parse(p["payload"])
        for i, e in enumerate(doc or []):
            out.append(_key([_typed(e, n) for n in VEHICLE_CONTRACT.names] + [p["file_path"], i]))
    return Counter(out)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    import os

    if request.param == "odd":
        path = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd-rows tables")
        return path
    return f"{data_root}/{request.param}"


def test_scan_landing_json(spark, folder):
    got = Counter(_key(tuple(r)) for r in ingest.scan_landing_json(spark, folder).collect())
    assert got == _expected_rows(_payloads(folder))


def test_corrupt_landing_files(spark, folder):
    expected = {p["file_path"]: len(p["payload"]) for p in _payloads(folder) if _parse(p["payload"]) is None}
    got = {r.file_path: r.payload_chars for r in ingest.corrupt_landing_files(spark, folder).collect()}
    assert got == expected


def test_payload_schema_drift(spark, folder):
    records, files = Counter(), {}
    for p in _payloads(folder):
        for e in _parse(p["payload"]) or []:
            issues = set()
            for k in e:
                if k not in VEHICLE_CONTRACT.names:
                    issues.add((k, "extra"))
            for n in VEHICLE_CONTRACT.names:
                if n not in e:
                    issues.add((n, "missing"))
                elif e[n] is not None and _typed(e, n) is None:
                    issues.add((n, "wrong_type"))
            for i in issues:
                records[i] += 1
                files.setdefault(i, set()).add(p["file_path"])
    expected = {i: (records[i], len(files[i])) for i in records}
    got = {(r.field_name, r.issue): (r.records, r.files) for r in ingest.payload_schema_drift(spark, folder).collect()}
    assert got == expected


def test_ingest_new_files(spark, folder):
    committed = set(pq.read_table(f"{folder}/ingest_log.parquet").column("file_path").to_pylist())
    new = [p for p in _payloads(folder) if p["file_path"] not in committed]
    got = Counter(_key(tuple(r)) for r in ingest.ingest_new_files(spark, folder).collect())
    assert got == _expected_rows(new)
