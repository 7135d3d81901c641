"""Quality bars of the model jobs and exactness of sketches and sampling,
checked against brute-force computations on the small tables."""

import numpy as np
import pytest

from voltaframe.jobs import analytics, models
from voltaframe.operators.sampling import stratified_sample


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_state_of_health_quality(spark, folder):
    pdf = models.predict_state_of_health(spark, folder).toPandas()
    feats = analytics.health_check_features(spark, folder).toPandas().set_index("check_id")
    pdf = pdf.join(feats[["readings"]], on="check_id")
    assert pdf.loc[pdf.readings > 0, "predicted_soh"].notna().all()
    held = pdf[(pdf.check_id % 5 == 0) & pdf.soh_percent.notna() & (pdf.readings > 0)]
    ss_res = ((held.soh_percent - held.predicted_soh) ** 2).sum()
    ss_tot = ((held.soh_percent - held.soh_percent.mean()) ** 2).sum()
    assert 1 - ss_res / ss_tot >= 0.7


def test_state_of_charge_quality(spark, folder):
    pdf = models.estimate_soc_from_signals(spark, folder).toPandas()
    held = pdf[(pdf.record_index % 5 == 0) & pdf.measured_soc.notna()]
    rmse = float(np.sqrt(((held.measured_soc - held.estimated_soc) ** 2).mean()))
    assert rmse <= 0.5 * held.measured_soc.std(ddof=0)
    assert pdf.groupby(["source_file", "record_index"]).size().max() == 1


def test_kmeans_matches_brute_force(spark, folder):
    out = models.cluster_usage_profiles(spark, folder).toPandas().sort_values("vehicle_id")
    cols = ["share_driving", "share_charging", "share_parking", "mean_speed", "mean_temp"]
    x = out[cols].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    centres = z[:4].copy()
    assign = None
    for _ in range(500):
        d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                centres[k] = z[assign == k].mean(axis=0)
    assert list(out.cluster) == list(assign)


def test_quantiles_within_rank_error(spark, folder):
    from voltaframe.jobs.readings import fill_by_contract

    got = analytics.approx_speed_quantiles(spark, folder).toPandas().set_index("vehicle_id")
    speeds = fill_by_contract(spark, folder).toPandas().dropna(subset=["speed_kmh"]).groupby("vehicle_id").speed_kmh
    for vid, s in speeds:
        v = np.sort(s.to_numpy())
        n = len(v)
        assert got.loc[vid, "n"] == n
        tol = max(1.0, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(v, got.loc[vid, col], "left") + 1
            hi = np.searchsorted(v, got.loc[vid, col], "right")
            assert hi >= lo and lo - tol <= q * n <= hi + tol, (vid, col)


def test_active_vehicles_estimate(spark, folder):
    from voltaframe.jobs.readings import neighbor_readings

    got = analytics.approx_active_vehicles_hourly(spark, folder).toPandas()
    rows = neighbor_readings(spark, folder).toPandas()
    rows["hour"] = (rows.t // 3600) * 3600
    exact = rows.groupby("hour").vehicle_id.nunique()
    got["h"] = got.hour.astype("int64") // 10**9
    for _, r in got.iterrows():
        e = exact.loc[r.h]
        assert r.active_vehicles == e if e <= 100 else abs(r.active_vehicles - e) <= 0.05 * e


def test_sample_keeps_keys_without_rows_under_the_cutoff(spark):
    rows = spark.range(500).selectExpr("id % 5 AS key", "id")
    usual = stratified_sample(rows, "key", 0.1, "7", ["id"])
    none_under = stratified_sample(rows, "key", 0.1, "7", ["id"], margin_sd=-1000.0)
    assert sorted(map(tuple, none_under.select("key", "id").collect())) == sorted(map(tuple, usual.select("key", "id").collect()))
    assert {r["key"]: r["count"] for r in none_under.groupBy("key").count().collect()} == dict.fromkeys(range(5), 10)


def test_sample_sizes_and_repeatability(spark, folder):
    from voltaframe.jobs.readings import neighbor_readings

    a = analytics.sample_readings_per_vehicle(spark, folder, seed="7").toPandas()
    b = analytics.sample_readings_per_vehicle(spark, folder, seed="7").toPandas()
    assert sorted(zip(a.source_file, a.record_index)) == sorted(zip(b.source_file, b.record_index))
    sizes = neighbor_readings(spark, folder).toPandas().groupby("vehicle_id").size()
    counts = a.groupby("vehicle_id").size()
    for vid, n in sizes.items():
        assert counts.get(vid, 0) == max(1, int(np.floor(0.01 * n + 0.5)))
    assert not a.duplicated(["source_file", "record_index"]).any()


def test_anomalies_are_found_beside_vehicles_with_constant_signals(spark, folder):
    found = models.detect_anomalous_readings(spark, folder).toPandas()
    assert len(found) and (found.reasons.map(len) > 0).all()
    assert not found.duplicated(["source_file", "record_index"]).any()
