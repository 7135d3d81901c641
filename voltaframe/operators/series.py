"""Per-key series windows that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key)`` sorts every row of a key inside one task, so
a vehicle holding a third of the fleet's readings becomes one giant task. Here
each key's rows are split into fixed time buckets and the window runs per
``(key, bucket)``. What a window needs from outside its bucket (the previous or
next row, the last known value) comes from a per-bucket summary: a partial
aggregation (combined map-side, so only one small row per bucket is shuffled),
followed by a window over the summary rows of each key, joined back on
``(key, bucket)``. Results are identical to the unbucketed window, for any
bucket size.

The big rows are shuffled once, by ``(key, bucket)``; the join back and every
later window on the same spec reuse that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
_T = "_t"
#: Rows that one task should sort at a time; a reading takes about 1 KB of its memory.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class SeriesSpec:
    """Which column keys a series, which column orders it, and the tie-breaks.

    ``time`` must be a timestamp column; rows with equal time are ordered by the
    ``tiebreak`` columns (NULL first). ``bucket_seconds`` sets the width of the
    time buckets a key's rows are split into; it changes the plan, not results.
    ``None`` sizes it from the data (see :func:`size_buckets`).
    """

    key: str = "vehicle_id"
    time: str = "timestamp"
    tiebreak: tuple[str, ...] = ("source_file", "record_index")
    bucket_seconds: int | None = 3600

    @property
    def order_names(self) -> list[str]:
        return [self.time, *self.tiebreak]

    def order_columns(self) -> list[Column]:
        return [F.col(c).asc_nulls_first() for c in self.order_names]

    def order_struct(self) -> Column:
        """Series position as one comparable value (struct order = series order)."""
        return F.struct(*[F.col(c) for c in self.order_names])

    def window(self):
        return Window.partitionBy(self.key, BUCKET).orderBy(*self.order_columns())

    def window_back(self):
        """The same series from its end, to look ahead: a frame that runs from a row to
        the end of a window is evaluated anew for every row, one from the start is not."""
        order = [F.col(c).desc_nulls_last() for c in self.order_names]
        return Window.partitionBy(self.key, BUCKET).orderBy(*order)

    def with_tiebreak(self, *extra: str) -> "SeriesSpec":
        return SeriesSpec(self.key, self.time, (*self.tiebreak, *extra), self.bucket_seconds)


def prepare(df: DataFrame, spec: SeriesSpec, dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Add the bucket and epoch-second columns and hash-partition by (key, bucket).

    Rows with a NULL key or time are not series rows and must be removed before.
    ``dedupe_on`` drops rows equal in those columns; it runs inside the same
    partitioning because copies share key and time, so it costs no shuffle.
    """
    width, parts = spec.bucket_seconds, None
    if width is None:
        width, rows = _measure(df, spec, TASK_ROWS)
        parts = task_count(df.sparkSession, rows)
    micros = F.unix_micros(F.col(spec.time))
    source = df.withColumn(BUCKET, F.floor(micros / F.lit(width * 1_000_000)))
    # The joins on the bucket ask for this filter on one side only. With it on both,
    # rows and summary read the same shuffle.
    source = source.withColumn(_T, F.unix_seconds(F.col(spec.time))).filter(F.col(BUCKET).isNotNull())
    by = [F.col(spec.key), F.col(BUCKET)]
    dealt = source.repartition(parts, *by) if parts else source.repartition(*by)
    out = dealt.dropDuplicates([spec.key, BUCKET, *dedupe_on]) if dedupe_on else dealt
    # The first per-bucket summary sorts its input by bucket, so it reads the rows
    # after the shuffle, whose tasks are bounded; a task of the scan may hold a whole
    # file. Copies removed by ``dedupe_on`` are identical rows, which change no
    # first, last or last-known value.
    out._series_source = dealt
    out._series_parts = parts
    return out


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Partitions that keep tasks near ``TASK_ROWS`` rows, or None if the session's own
    number does. Partitions of a fixed number grow with the table, and adaptive execution
    joins them by their compressed size, which is a fiftieth of what a task needs to sort
    them. A multiple of the session's number keeps one stored bucket to a task."""
    if rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return None
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return usual * math.ceil(rows / TASK_ROWS / usual)


def stored_parts(df: DataFrame) -> int | None:
    """The number of partitions that :func:`prepare` or :func:`materialize` gave ``df``."""
    return getattr(df, "_series_parts", None)


def materialize(df: DataFrame, spec: SeriesSpec, buckets: int | None = None) -> DataFrame:
    """Store a series stage as a table bucketed by (key, bucket) before further
    series operators use it.

    Every series operator reads its input twice (rows and per-bucket summary);
    without storing it, each read would recompute, and shuffle, the whole
    upstream plan. Reading a bucketed table reports its hash partitioning, so
    the windows, joins and aggregations on (key, bucket) that follow add no
    shuffle of the rows (a checkpoint would lose the partitioning under
    adaptive execution). The table lives in the shared job folder.
    """
    import uuid

    from voltaframe.workspace import run_folder

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"voltaframe_stage_{uuid.uuid4().hex[:12]}"
    (
        df.write.format("parquet")
        .bucketBy(n, spec.key, BUCKET)
        .option("path", run_folder(spark, "series_stage"))
        .saveAsTable(name)
    )
    stored = spark.table(name)
    stored._series_parts = n
    return stored


def size_buckets(df: DataFrame, spec: SeriesSpec, target_rows: int = TASK_ROWS) -> SeriesSpec:
    """A spec whose bucket width keeps the busiest (key, bucket) near
    ``target_rows`` rows, from one mergeable count per (key, hour).

    Results do not depend on the width, so this only tunes the plan: dense
    keys get narrower buckets (down to one second), sparse data wider ones (up
    to one day, which keeps the per-key summary small).
    """
    return SeriesSpec(spec.key, spec.time, spec.tiebreak, _measure(df, spec, target_rows)[0])


def _measure(df: DataFrame, spec: SeriesSpec, target_rows: int) -> tuple[int, int]:
    """The bucket width for ``target_rows``, and the number of all rows."""
    hour = F.floor(F.unix_seconds(F.col(spec.time)) / 3600)
    counts = df.groupBy(spec.key, hour.alias("_h")).count()
    top, rows = counts.agg(F.max("count"), F.sum("count")).first()
    width = int(3600 * target_rows / (top or 1))
    return max(1, min(86_400, width)), rows or 0


def _key_window(spec: SeriesSpec):
    return Window.partitionBy(spec.key).orderBy(BUCKET)


def _summary_join(df: DataFrame, spec: SeriesSpec, aggs: list[Column], carries: list[Column]) -> DataFrame:
    """Aggregate per (key, bucket), window the summaries per key, join back."""
    source = getattr(df, "_series_source", None)
    if source is None:
        source = df
    summary = source.groupBy(spec.key, BUCKET).agg(*aggs)
    carry = summary.select(spec.key, BUCKET, *carries)
    return df.join(carry, [spec.key, BUCKET], "inner")


def with_neighbors(
    df: DataFrame, spec: SeriesSpec, fields: Sequence[str], prev: str = "_prev", next: str = "_next"
) -> DataFrame:
    """Add struct columns holding ``fields`` of the previous and next row in
    series order (NULL at the ends of a key's series)."""
    payload = F.struct(*[F.col(c) for c in fields])
    ordk = spec.order_struct()
    wk = _key_window(spec)
    out = _summary_join(
        df,
        spec,
        [F.min_by(payload, ordk).alias("__first"), F.max_by(payload, ordk).alias("__last")],
        [F.lag("__last").over(wk).alias("__in"), F.lead("__first").over(wk).alias("__out")],
    )
    w = spec.window()
    return (
        out.withColumn(prev, F.coalesce(F.lag(payload).over(w), F.col("__in")))
        .withColumn(next, F.coalesce(F.lead(payload).over(w), F.col("__out")))
        .drop("__in", "__out")
    )


def _hold_forward_parts(spec: SeriesSpec, name: str, value: Column):
    ordk = spec.order_struct()
    agg = F.max_by(value, F.when(value.isNotNull(), ordk)).alias(f"__lnn_{name}")
    carry = F.last(f"__lnn_{name}", ignorenulls=True).over(
        _key_window(spec).rowsBetween(Window.unboundedPreceding, -1)
    ).alias(f"__hin_{name}")
    return agg, carry


def _hold_backward_parts(spec: SeriesSpec, name: str, value: Column):
    ordk = spec.order_struct()
    agg = F.min_by(value, F.when(value.isNotNull(), ordk)).alias(f"__fnn_{name}")
    back = Window.partitionBy(spec.key).orderBy(F.col(BUCKET).desc())
    carry = F.last(f"__fnn_{name}", ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, -1)
    ).alias(f"__hout_{name}")
    return agg, carry


def hold_expression(spec: SeriesSpec, name: str, value: Column, ties: str = "peers") -> Column:
    """Last non-NULL ``value`` at or before each row, given the carry column.

    ``ties="peers"``: rows sharing a time form one instant, so all of them get
    the last non-NULL value among rows up to that time, later peers included
    (this can replace a measured value). ``ties="rows"``: a measured value is
    kept and a NULL takes the last non-NULL of earlier rows.
    """
    carry = F.col(f"__hin_{name}")
    if ties == "peers":
        ordk = spec.order_struct()
        w = Window.partitionBy(spec.key, BUCKET).orderBy(F.col(spec.time))
        inside = F.max_by(value, F.when(value.isNotNull(), ordk)).over(w)
        return F.coalesce(inside, carry)
    if ties == "rows":
        w = spec.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.coalesce(F.last(value, ignorenulls=True).over(w), carry)
    raise ValueError(f"ties must be 'peers' or 'rows', not {ties!r}")


def with_hold(df: DataFrame, spec: SeriesSpec, columns: Sequence[str], ties: str = "peers") -> DataFrame:
    """Carry the last non-NULL value of each column forward within its key."""
    parts = [_hold_forward_parts(spec, c, F.col(c)) for c in columns]
    out = _summary_join(df, spec, [p[0] for p in parts], [p[1] for p in parts])
    out = out.withColumns({c: hold_expression(spec, c, F.col(c), ties) for c in columns})
    return out.drop(*[f"__hin_{c}" for c in columns])


def linear_fill(value: str, prev: Column, next: Column, limit_s: int) -> tuple[Column, Column]:
    """Gap fill from the adjacent rows, and the kind of fill applied.

    A present value is kept. Otherwise, with (t0, v0) and (t1, v1) the previous
    and next rows (their values may be NULL) and span = t1 - t0: under the
    limit the value is interpolated by time, NULL if a neighbour value is NULL;
    at a zero span, a span at or over the limit, or without a next row the
    previous row's value is held; without a previous row it stays NULL. Fills
    never feed other fills.
    """
    v = F.col(value)
    t0, v0 = prev[_T], prev[value]
    t1, v1 = next[_T], next[value]
    span = t1 - t0
    short = (span != 0) & (span < limit_s)
    filled = (
        F.when(v.isNotNull(), v)
        .when(prev.isNull(), F.lit(None).cast("double"))
        .when(short, v0 + ((F.col(_T) - t0) / span) * (v1 - v0))
        .otherwise(v0)
    )
    kind = (
        F.when(v.isNotNull(), "measured")
        .when(prev.isNull(), "none")
        .when(short, "interpolated")
        .otherwise("held")
    )
    return filled, kind


def fill(
    df: DataFrame,
    spec: SeriesSpec,
    linear: Sequence[str] = (),
    hold: Sequence[str] = (),
    ties: str = "peers",
    limit_s: int = 10,
    kinds: bool = False,
) -> DataFrame:
    """Apply linear fill and hold in one pass: one summary, one join, one sort.

    All fills read the unfilled values. ``df`` must come from :func:`prepare`.
    With ``kinds`` a ``<column>_fill_kind`` column is added per linear column.
    """
    if spec.key not in df.columns:
        raise ValueError(f"series key column {spec.key!r} is missing")
    ordk = spec.order_struct()
    wk = _key_window(spec)
    aggs, carries = [], []
    if linear:
        payload = F.struct(F.col(_T), *[F.col(c) for c in linear])
        aggs += [F.min_by(payload, ordk).alias("__first"), F.max_by(payload, ordk).alias("__last")]
        carries += [F.lag("__last").over(wk).alias("__in"), F.lead("__first").over(wk).alias("__out")]
    for c in hold:
        a, k = _hold_forward_parts(spec, c, F.col(c))
        aggs.append(a)
        carries.append(k)
    if not aggs:
        return df
    out = _summary_join(df, spec, aggs, carries)
    exprs: dict[str, Column] = {}
    if linear:
        payload = F.struct(F.col(_T), *[F.col(c) for c in linear])
        w = spec.window()
        prev = F.coalesce(F.lag(payload).over(w), F.col("__in"))
        nxt = F.coalesce(F.lead(payload).over(w), F.col("__out"))
        for c in linear:
            value, kind = linear_fill(c, prev, nxt, limit_s)
            exprs[c] = value
            if kinds:
                exprs[f"{c}_fill_kind"] = kind
    for c in hold:
        exprs[c] = hold_expression(spec, c, F.col(c), ties)
    out = out.withColumns(exprs)
    drop = [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)


def fill_across_runs(df: DataFrame, spec: SeriesSpec, column: str, max_gap_s: int) -> DataFrame:
    """Interpolate NULLs between the nearest non-NULL values before and after,
    across runs of NULLs, when those two lie at most ``max_gap_s`` apart."""
    known = F.when(F.col(column).isNotNull(), F.struct(F.col(_T).alias("t"), F.col(column).alias("v")))
    fa, fc = _hold_forward_parts(spec, "k", known)
    ba, bc = _hold_backward_parts(spec, "k", known)
    out = _summary_join(df, spec, [fa, ba], [fc, bc])
    nearest = {
        side: F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for side, w in (("in", spec.window()), ("out", spec.window_back()))
    }
    before = F.coalesce(nearest["in"], F.col("__hin_k"))
    after = F.coalesce(nearest["out"], F.col("__hout_k"))
    out = out.withColumns({"__b": before, "__a": after})
    t0, v0, t1, v1 = F.col("__b.t"), F.col("__b.v"), F.col("__a.t"), F.col("__a.v")
    span = t1 - t0
    value = (
        F.when(F.col(column).isNotNull(), F.col(column))
        .when(F.col("__b").isNull() | F.col("__a").isNull(), F.lit(None).cast("double"))
        .when(span == 0, v0)
        .when((span > 0) & (span <= max_gap_s), v0 + ((F.col(_T) - t0) / span) * (v1 - v0))
    )
    return out.withColumn(column, value).drop("__b", "__a", "__hin_k", "__hout_k")


def with_runs(
    df: DataFrame,
    spec: SeriesSpec,
    member: Column,
    breaks: Callable[[Column], Column],
    fields: Sequence[str] = (),
    run: str = "_run",
    next: str | None = None,
) -> DataFrame:
    """Label maximal runs of consecutive member rows of a key (gaps and islands).

    A member row starts a new run when the previous row is absent, is not a
    member, or ``breaks(prev)`` holds; ``prev`` is a struct with ``_t`` and
    ``fields`` of the previous row. ``run`` becomes the series position struct
    of the run's first row, NULL for non-members. Run starts are counted per
    bucket and carried across buckets like held values, so runs may span any
    number of buckets. With ``next`` the next row's struct (``__m`` marks a
    member, plus ``_t`` and ``fields``) is kept under that name.
    """
    out = df.withColumn("__m", F.coalesce(member, F.lit(False)))
    out = with_neighbors(out, spec, ["__m", _T, *fields], prev="__p", next="__n")
    out = out.withColumnRenamed("__n", next) if next else out.drop("__n")
    prev = F.col("__p")
    start = F.col("__m") & (prev.isNull() | ~prev["__m"] | F.coalesce(breaks(prev), F.lit(False)))
    out = out.withColumn("__s", F.when(start, spec.order_struct()))
    a, c = _hold_forward_parts(spec, "s", F.col("__s"))
    out = _summary_join(out, spec, [a], [c])
    inside = F.last("__s", ignorenulls=True).over(
        spec.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = out.withColumn(run, F.when(F.col("__m"), F.coalesce(inside, F.col("__hin_s"))))
    return out.drop("__m", "__p", "__s", "__hin_s")

