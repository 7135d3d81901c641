"""Ingest, export and table maintenance: reruns, restarts, corrupt files,
round trips."""

import json
import tempfile


def _values(frame):
    """Rows in a fixed order; adding zero makes a negative zero equal to zero."""
    return sorted(repr([v + 0.0 if isinstance(v, float) else v for v in row]) for row in frame.collect())


def _write_landing(folder, name, records, raw_text=None):
    import os

    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(raw_text if raw_text is not None else json.dumps(records, indent=4))


def test_incremental_merge_equals_rebuild(spark, data_root):
    from voltaframe.jobs import ingest

    folder = f"{data_root}/sf0.001"
    merged = ingest.incremental_clean_merge(spark, folder)
    rebuilt = ingest.ingest_then_clean(spark, folder)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, rebuilt.collect()))
