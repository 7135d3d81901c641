"""Per-micro-batch bodies of the readings-stream jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaframe.contract import RAW_COLUMNS, VEHICLE_CONTRACT
from voltaframe.functions.quality import valid_row
from voltaframe.functions.status import operating_state
from voltaframe.functions.time import parse_utc_time
from voltaframe.operators.registry import fits_broadcast
from voltaframe.streaming.epochs import EPOCH, last_epoch, read_at, read_before, read_epochs, write_epoch

DELAY_S = 600


def _timed(batch: DataFrame) -> DataFrame:
    return batch.withColumn("event_time", parse_utc_time("timestamp")).filter(F.col("event_time").isNotNull())


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("vehicle_id").isNotNull() & valid_row(VEHICLE_CONTRACT))


class Watermark:
    """Tracks the latest event time under ``base``, per ingest batch and micro-batch.

    A micro-batch may hold several ingest batches (``batch_id``, in ascending order, each
    of them whole). The watermark of an ingest batch follows from those before it, so
    results do not depend on how many share a micro-batch. Each micro-batch stores its
    latest event time, so the watermark can be rebuilt after a restart; between
    consecutive micro-batches it is also kept in memory, which saves re-reading it.
    Times are microseconds since the epoch.
    """

    def __init__(self, spark: SparkSession, base: str, delay_s: int = DELAY_S):
        self.spark, self.base, self.delay_s = spark, f"{base}/marks", delay_s
        self._known_epoch = None
        self._latest = None

    def before(self, epoch: int) -> int | None:
        """Latest event time of micro-batches before ``epoch`` (None if none)."""
        if self._known_epoch == epoch - 1:
            return self._latest
        marks = read_before(self.spark, self.base, epoch)
        top = None if marks is None else marks.agg(F.max("latest")).first()[0]
        self._known_epoch, self._latest = epoch - 1, top
        return top

    def advance(self, timed: DataFrame, epoch: int) -> DataFrame:
        """Record this micro-batch, and return ``batch_id, _wm``: each ingest batch's watermark."""
        latest, ids, before = self.before(epoch), [], []
        tops = timed.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("top")).collect()
        for batch_id, top in sorted(tops):
            ids.append(batch_id)
            before.append(latest)
            latest = top if latest is None else max(latest, top)
        write_epoch(self.spark.range(0, 1, 1, 1).select(F.lit(latest).cast("long").alias("latest")), self.base, epoch)
        self._known_epoch, self._latest = epoch, latest
        # An Arrow table becomes a local relation; a list of rows would pass through Python workers.
        marks = self.spark.createDataFrame(pa.table({"batch_id": pa.array(ids, pa.int64()), "latest": pa.array(before, pa.int64())}))
        return marks.select("batch_id", self.column(F.col("latest")).alias("_wm"))

    def column(self, latest):
        return F.timestamp_micros(latest - F.lit(self.delay_s * 1_000_000))


class StreamJob:
    """Base: a foreachBatch body with an output folder and a watermark."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.watermark = Watermark(spark, base)

    def split_late(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Rows whose time parses, with ``_late``: they trail their ingest batch's watermark.
        They are kept in ``timed`` until the micro-batch is done, so that times are parsed once."""
        self.timed = _timed(batch).persist()
        marked = self.timed.join(F.broadcast(self.watermark.advance(self.timed, epoch)), "batch_id")
        return marked.withColumn("_late", F.coalesce(F.col("event_time") < F.col("_wm"), F.lit(False)))

    def closing(self, epoch: int):
        """The watermark after micro-batch ``epoch``, None before any event time."""
        latest = self.watermark.before(epoch + 1)
        return None if latest is None else self.watermark.column(F.lit(latest))


class LateRows(StreamJob):
    """Rows behind the watermark go to a late-data table."""

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        marked = self.split_late(batch, epoch)
        late = marked.filter(F.col("_late")).select(
            "source_file", "record_index", "vehicle_id", "event_time", "batch_id",
            F.col("_wm").alias("watermark"),
            F.floor((F.unix_micros(F.col("_wm")) - F.unix_micros(F.col("event_time"))) / 1_000_000)
            .cast("long").alias("lateness_s"),
        ).dropDuplicates(["source_file", "record_index"])
        write_epoch(late, f"{self.base}/late", epoch)
        self.timed.unpersist()

    def result(self) -> DataFrame:
        out = read_epochs(self.spark, f"{self.base}/late")
        return out.drop(EPOCH).dropDuplicates(["source_file", "record_index"])


class WindowedStatusCounts(StreamJob):
    """Valid, timely readings counted per state and event-time window; a window
    is emitted once, when the watermark passes its end."""

    def __init__(self, spark: SparkSession, base: str, window_s: int = 60):
        super().__init__(spark, base)
        self.window_s = window_s

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        marked = self.split_late(batch, epoch)
        timely = _valid(marked.filter(~F.col("_late")))
        start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / self.window_s) * self.window_s)
        part = timely.groupBy(
            start.alias("window_start"), operating_state().alias("vehicle_status")
        ).agg(F.count(F.lit(1)).alias("readings"))
        write_epoch(part, f"{self.base}/partials", epoch)
        # Watermark after this batch: windows ending at or before it are final.
        after = self.closing(epoch)
        if after is not None:
            self._emit(epoch, after)
        self.timed.unpersist()

    def _emit(self, epoch: int, wm) -> None:
        partials = read_epochs(self.spark, f"{self.base}/partials").filter(F.col(EPOCH) <= epoch)
        done = read_before(self.spark, f"{self.base}/emitted", epoch)
        totals = partials.groupBy("window_start", "vehicle_status").agg(F.sum("readings").alias("readings"))
        end = F.col("window_start") + F.expr(f"INTERVAL {self.window_s} SECONDS")
        closed = totals.filter(end <= wm)
        if done is not None:
            closed = closed.join(done.select("window_start", "vehicle_status"), ["window_start", "vehicle_status"],
                                 "left_anti")
        write_epoch(closed, f"{self.base}/emitted", epoch)

    def result(self, flush: bool = True) -> DataFrame:
        """Emitted windows; with ``flush`` also the windows still open when the
        input ended (the input is complete, so their counts are final)."""
        emitted = read_epochs(self.spark, f"{self.base}/emitted")
        if not flush:
            return emitted.drop(EPOCH)
        partials = read_epochs(self.spark, f"{self.base}/partials")
        return partials.groupBy("window_start", "vehicle_status").agg(F.sum("readings").cast("long").alias("readings"))


class Dedupe(StreamJob):
    """Timely rows, each (source_file, record_index) emitted the first time it
    arrives. Emitted rows are stored sorted by a hash bucket of their file, and
    a batch reads only the buckets of its own files (pruned by the Parquet
    column statistics)."""

    BUCKETS = 64

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        marked = self.split_late(batch, epoch)
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(self.BUCKETS))
        timely = marked.filter(~F.col("_late")).withColumn("file_bucket", bucket)
        first = timely.dropDuplicates(["source_file", "record_index"])
        seen = read_before(self.spark, f"{self.base}/emitted", epoch)
        if seen is not None:
            buckets = [r[0] for r in first.select("file_bucket").distinct().collect()]
            keys = seen.filter(F.col("file_bucket").isin(buckets)).select("source_file", "record_index")
            first = first.join(keys, ["source_file", "record_index"], "left_anti")
        out = first.select(*RAW_COLUMNS, "file_bucket").sortWithinPartitions("file_bucket")
        write_epoch(out, f"{self.base}/emitted", epoch)
        self.timed.unpersist()

    def result(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.base}/emitted").select(*RAW_COLUMNS)


def _order():
    return F.struct("event_time", "source_file", "record_index")


def _state_row():
    return F.struct(
        F.col("event_time").alias("timestamp"), "speed_kmh", "battery_soc_percent", "source_file", "record_index"
    )


class LatestState(StreamJob):
    """Per-vehicle latest valid reading, upserted after every micro-batch; no
    row is dropped for lateness (a late row wins only if it is later). Copies of a
    reading are equal, so they need not be removed first."""

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = _valid(_timed(batch))
        last = rows.groupBy("vehicle_id").agg(F.max_by(_state_row(), _order()).alias("_r")).select("vehicle_id", "_r.*")
        prev = read_at(self.spark, f"{self.base}/state", epoch - 1)
        if prev is not None:
            last = last.unionByName(prev.drop(EPOCH))
        key = F.struct("timestamp", "source_file", "record_index")
        row = F.struct("timestamp", "speed_kmh", "battery_soc_percent", "source_file", "record_index")
        merged = last.groupBy("vehicle_id").agg(F.max_by(row, key).alias("_r")).select("vehicle_id", "_r.*")
        write_epoch(merged, f"{self.base}/state", epoch)

    def result(self) -> DataFrame:
        states = read_epochs(self.spark, f"{self.base}/state")
        top = states.agg(F.max(EPOCH)).first()[0]
        return states.filter(F.col(EPOCH) == top).drop(EPOCH)


class DriveSessions(StreamJob):
    """Event-time sessions of moving readings per vehicle: readings less than
    ``gap_s`` apart share a session, which ends ``gap_s`` after its last
    reading and is emitted once the watermark passes that end. Open sessions
    are the only state."""

    def __init__(self, spark: SparkSession, base: str, gap_s: int = 300):
        super().__init__(spark, base)
        self.gap_s = gap_s

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        marked = self.split_late(batch, epoch)
        moving = _valid(marked.filter(~F.col("_late"))).filter(F.col("speed_kmh") > 1)
        pieces = moving.select(
            "vehicle_id", F.col("event_time").alias("first_time"), F.col("event_time").alias("last_time"),
            F.lit(1).cast("long").alias("readings"),
        )
        open_prev = read_at(self.spark, f"{self.base}/open", epoch - 1)
        if open_prev is not None:
            pieces = pieces.unionByName(open_prev.drop(EPOCH))
        merged = self._merge(pieces)
        after = self.closing(epoch)
        end = F.col("last_time") + F.expr(f"INTERVAL {self.gap_s} SECONDS")
        if after is not None:
            closed_now = end <= after
            write_epoch(merged.filter(closed_now), f"{self.base}/closed", epoch)
            write_epoch(merged.filter(~closed_now), f"{self.base}/open", epoch)
        else:
            write_epoch(merged.limit(0), f"{self.base}/closed", epoch)
            write_epoch(merged, f"{self.base}/open", epoch)
        self.timed.unpersist()

    def _merge(self, pieces: DataFrame) -> DataFrame:
        """Merge pieces (sessions or single readings) whose gap is under the limit."""
        w = Window.partitionBy("vehicle_id").orderBy("first_time", "last_time")
        reach = F.max("last_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
        starts = pieces.withColumn(
            "_new",
            F.when(reach.isNull() | (F.col("first_time") >= reach + F.expr(f"INTERVAL {self.gap_s} SECONDS")), 1)
            .otherwise(0),
        )
        labelled = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return labelled.groupBy("vehicle_id", "_sid").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
        ).drop("_sid")

    def result(self, flush: bool = True) -> DataFrame:
        closed = read_epochs(self.spark, f"{self.base}/closed").drop(EPOCH)
        if flush:
            opened = read_epochs(self.spark, f"{self.base}/open")
            closed = closed.unionByName(opened.filter(F.col(EPOCH) == last_epoch(opened)).drop(EPOCH))
        return closed.select(
            "vehicle_id", F.col("first_time").alias("session_start"),
            (F.col("last_time") + F.expr(f"INTERVAL {self.gap_s} SECONDS")).alias("session_end"),
            F.col("readings").cast("long").alias("readings"),
        )


class ValidateQuarantine(StreamJob):
    """Valid rows to one table, invalid rows to a quarantine, with counts."""

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        timed = batch.withColumn("event_time", parse_utc_time("timestamp")).persist()
        ok = F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull() & valid_row(VEHICLE_CONTRACT)
        flagged = timed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
        write_epoch(flagged.filter("_ok").select(*RAW_COLUMNS), f"{self.base}/valid", epoch)
        write_epoch(flagged.filter(~F.col("_ok")).select(*RAW_COLUMNS), f"{self.base}/quarantine", epoch)
        counts = flagged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.when(F.col("_ok"), 1)).alias("valid"),
            F.count(F.when(~F.col("_ok"), 1)).alias("invalid"),
        )
        write_epoch(counts, f"{self.base}/counts", epoch)
        timed.unpersist()

    def result(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.base}/counts").drop(EPOCH)


class LowSocAlerts(StreamJob):
    """An alert when a vehicle's state of charge drops below the threshold,
    once per crossing; the per-vehicle state is its last processed value. Ingest
    batches are processed one after the other, each in series order. A copy of a reading
    follows it with the same value, which is no crossing."""

    def __init__(self, spark: SparkSession, base: str, threshold: float = 10.0):
        super().__init__(spark, base)
        self.threshold = threshold

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = _valid(_timed(batch)).filter(F.col("battery_soc_percent").isNotNull())
        rows = rows.select("vehicle_id", "battery_soc_percent", "event_time", "source_file", "record_index", "batch_id").persist()
        prev = read_at(self.spark, f"{self.base}/state", epoch - 1)
        w = Window.partitionBy("vehicle_id").orderBy("batch_id", "event_time", "source_file", "record_index")
        ordered = rows.withColumn("_prev", F.lag("battery_soc_percent").over(w))
        if prev is not None:
            state = prev.select("vehicle_id", F.col("soc").alias("_state"))
            state = F.broadcast(state) if fits_broadcast(state) else state
            ordered = ordered.join(state, "vehicle_id", "left")
        else:
            ordered = ordered.withColumn("_state", F.lit(None).cast("double"))
        before = F.when(F.row_number().over(w) == 1, F.col("_state")).otherwise(F.col("_prev"))
        flagged = ordered.withColumn("_before", before)
        soc = F.col("battery_soc_percent")
        alerts = flagged.filter((soc < self.threshold) & (F.col("_before").isNull() | (F.col("_before") >= self.threshold)))
        write_epoch(
            alerts.select("source_file", "record_index", "vehicle_id", F.col("event_time"), soc.alias("soc"), "batch_id"),
            f"{self.base}/alerts", epoch,
        )
        last = rows.groupBy("vehicle_id").agg(F.max_by("battery_soc_percent", F.struct("batch_id", _order())).alias("soc"))
        if prev is not None:
            last = prev.drop(EPOCH).join(last, "vehicle_id", "left_anti").unionByName(last)
        write_epoch(last, f"{self.base}/state", epoch)
        rows.unpersist()

    def result(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.base}/alerts").drop(EPOCH)


def run_stream(stream: DataFrame, body, checkpoint: str) -> None:
    """Run ``body`` over every micro-batch available now, wait, raise errors."""
    query = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def readings_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The readings stream: files of the raw table in commit order, each file one
    micro-batch by default. No ingest batch may be split over two micro-batches."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(path)


def run_job(spark: SparkSession, job: StreamJob, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Drain ``stream`` through ``job`` and return the job's result table."""
    run_stream(stream, job, checkpoint)
    return job.result()
