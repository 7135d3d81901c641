"""Structured Streaming jobs over the readings stream.

Each job is a ``foreachBatch`` body run by :func:`run_stream`. Every output
and every piece of state is written to a folder named after the micro-batch
(``epoch=<n>``) with overwrite, so a micro-batch replayed after a failure
replaces its own output and the checkpoint makes each batch count once.
State is small by construction: one row per vehicle, per open window or
session, or per micro-batch, never the readings themselves (except the
de-duplication keys, which are bucketed by file so a batch reads only the
buckets of the files it contains).

The event-time watermark of micro-batch ``b`` is the latest event time among
rows of earlier micro-batches minus the allowed delay; a row whose event time
lies before it is late.
"""
