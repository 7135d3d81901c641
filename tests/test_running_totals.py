"""Running totals, medians and drift against plain Python on small groups."""

import datetime as dt
import itertools
import random
import statistics

from voltaframe.operators.running import drift_from_week_before, group_medians, running_totals
from voltaframe.operators.sampling import stratified_sample


def test_running_totals_cross_range_borders(spark):
    # One group holds most rows, so that it spans several ranges.
    rows = [("big" if i % 10 else "small", i, i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, i int, n int")
    found = {(r.g, r.i): (r.n_so_far, r.n_total) for r in running_totals(df, "g", ["i"], ["n"], partitions=7).collect()}
    for g in ("big", "small"):
        own = [(i, n) for h, i, n in rows if h == g]
        sums = list(itertools.accumulate(n for _, n in own))
        assert [found[g, i] for i, _ in own] == [(s, sums[-1]) for s in sums]
    assert running_totals(df.where("false"), "g", ["i"], ["n"]).count() == 0


def test_medians_count_null_keys_as_a_group_and_leave_out_null_values(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", None]), draw.randint(0, 1), draw.choice([None, *map(float, range(9))])) for _ in range(400)]
    rows += [("one", 0, 5.0), ("two", 0, 1.0), ("two", 0, 4.0), ("none", 0, None)]
    df = spark.createDataFrame(rows, "k string, j int, v double")
    expected = {}
    for k, j, v in rows:
        if v is not None:
            expected.setdefault((k, j), []).append(v)
    found = {(r.k, r.j): (r.v, r.n) for r in group_medians(df, ["k", "j"], "v").collect()}
    assert found == {key: (statistics.median(v), len(v)) for key, v in expected.items()}


def test_drift_is_zero_for_equal_days_and_one_without_overlap(spark):
    day = dt.date(2025, 1, 1)
    rows = [("x", day, v) for v in (1.0, 2.0)] + [("x", day + dt.timedelta(3), v) for v in (1.0, 2.0, 1.0, 2.0)]
    rows += [("x", day + dt.timedelta(10), 9.0), ("x", day + dt.timedelta(18), 9.0)]
    df = spark.createDataFrame(rows, "signal string, d date, v double")
    found = drift_from_week_before(df, "signal", "d", "v").orderBy("d").collect()
    # The last day has no values in the week before it.
    assert [(r.d.day, r.readings, r.baseline_readings, r.distance) for r in found] == [(4, 4, 2, 0.0), (11, 1, 4, 1.0)]


def test_samples_hold_the_asked_share_of_each_key(spark):
    df = spark.createDataFrame([("big" if i % 50 else "small", i) for i in range(5000)], "k string, i int")
    first = stratified_sample(df, "k", 0.01, "s", ["i"]).collect()
    assert sorted(r.k for r in first) == ["big"] * 49 + ["small"]
    assert sorted(first) == sorted(stratified_sample(df, "k", 0.01, "s", ["i"]).collect())
    assert len({r.i for r in first}) == 50
