"""Statistical and reproducibility checks of the sampling operators."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from placepulse.operators import sampling as sm
from placepulse.plans import inputs


@pytest.fixture(scope="module")
def big(spark):
    root = data_root("sf0.1")
    return inputs.reports(spark, root), inputs.users(spark, root), inputs.locations(spark, root)


def test_weighted_assignment_shares(big):
    reports = big[0]
    out = sm.weighted_assignment(reports, seed=5)
    strata = out.select(
        F.col("hour").isin(12, 13, 18, 19).alias("peak"), (F.col("location_id") == 1).alias("one"),
        "assigned_level").groupBy("peak", "one", "assigned_level").count().collect()
    totals = {}
    for r in strata:
        totals[(r.peak, r.one)] = totals.get((r.peak, r.one), 0) + r["count"]
    weights = {(True, False): (0.15, 0.35, 0.50), (False, False): (0.50, 0.35, 0.15),
               (True, True): (0.05, 0.35, 0.60), (False, True): (0.40, 0.35, 0.25)}
    checked = 0
    for r in strata:
        n = totals[(r.peak, r.one)]
        if n < 2000:
            continue
        w = weights[(r.peak, r.one)][["LOW", "MEDIUM", "HIGH"].index(r.assigned_level)]
        assert abs(r["count"] / n - w) <= 0.02
        checked += 1
    assert checked >= 6


def test_weighted_assignment_ignores_partitioning(big):
    reports = big[0]
    a = sm.weighted_assignment(reports, seed=5)
    b = sm.weighted_assignment(reports.repartition(13), seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = sm.weighted_assignment(reports, seed=6)
    assert a.exceptAll(c).count() > 0


def _phi(x):
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def test_ordinal_noise_rates(big):
    pdf = sm.ordinal_noise(big[0], seed=9).toPandas()
    code = pdf.true_congestion.map({"LOW": 1, "MEDIUM": 2, "HIGH": 3})
    noisy = pdf.noisy_level.map({"LOW": 1, "MEDIUM": 2, "HIGH": 3})
    s = (1 - pdf.true_accuracy) * 1.2

    def p_same(c, sig):
        if sig == 0:
            return 1.0
        if c == 2:
            return _phi(0.5 / sig) - _phi(-0.5 / sig)
        return _phi(0.5 / sig)

    def p_two(c, sig):
        if sig == 0 or c == 2:
            return 0.0
        return 1 - _phi(1.5 / sig)

    pdf["same"] = (code == noisy)
    pdf["two"] = (code - noisy).abs() == 2
    pdf["p_same"] = [p_same(c, x) for c, x in zip(code, s)]
    pdf["p_two"] = [p_two(c, x) for c, x in zip(code, s)]
    pdf["decile"] = (pdf.true_accuracy.rank(pct=True) * 10).clip(upper=9.999).astype(int)
    groups = 0
    for _, g in pdf.groupby([code, pdf.decile]):
        if len(g) < 2000:
            continue
        groups += 1
        assert abs(g.same.mean() - g.p_same.mean()) <= 0.02
        assert abs(g.two.mean() - g.p_two.mean()) <= 0.02
    assert groups >= 1
    assert pdf.noisy_level.isin(["LOW", "MEDIUM", "HIGH"]).all()


def test_reviewer_assignment(big):
    reports, users, _ = big
    out = sm.reviewer_assignment(reports, users, seed=3).cache()
    per = out.groupBy("report_id").agg(F.count("*").alias("k"),
                                       F.count_distinct("reviewer_id").alias("d"))
    stats = per.agg(F.min("k"), F.max("k"), F.sum((F.col("k") != F.col("d")).cast("int")),
                    F.count("*")).first()
    assert stats[0] >= 3 and stats[1] <= 9 and stats[2] == 0
    assert stats[3] == reports.select("report_id").distinct().count()
    shares = [r["count"] / stats[3] for r in per.groupBy("k").count().collect()]
    assert len(shares) == 7 and all(abs(x - 1 / 7) <= 0.01 for x in shares)
    unknown = out.join(users.withColumnRenamed("user_id", "reviewer_id"), "reviewer_id", "left_anti")
    assert unknown.count() == 0
    a, n = out.count(), users.count()
    top = out.groupBy("reviewer_id").count().agg(F.max("count")).first()[0]
    assert top <= a / n + 6 * math.sqrt(a / n) + 6
    again = sm.reviewer_assignment(reports.repartition(11), users.repartition(5), seed=3)
    assert again.exceptAll(out).count() == 0


def test_bootstrap_replicates(big):
    reports = big[0]
    n = reports.select("report_id").distinct().count()
    out = sm.bootstrap_replicates(reports).cache()
    per_seed = out.groupBy("seed").agg(F.count("*").alias("rows"), F.sum("copies").alias("c"),
                                       F.count_if(F.col("copies") >= 3).alias("three")).collect()
    assert sorted(r.seed for r in per_seed) == list(range(1, 11))
    for r in per_seed:
        assert abs((n - r.rows) / n - math.exp(-1)) <= 0.01
        assert abs(r.c - n) <= 0.02 * n
        assert abs(r.three / n - 0.0803) <= 0.01
    again = sm.bootstrap_replicates(reports.repartition(7))
    assert again.exceptAll(out).count() == 0


def test_backfill(big, spark):
    reports, _, locations = big
    filled = sm.backfill_coordinates(reports, locations, seed=1).cache()
    assert filled.count() == reports.select("report_id").distinct().count()
    joined = (reports.filter(F.col("report_lat").isNull()).select("report_id").distinct()
              .join(filled, "report_id").join(
                  locations.select("location_id", "latitude", "longitude"), "location_id"))
    u = F.col("report_lat") - F.col("latitude")
    v = F.col("report_lon") - F.col("longitude")
    st = joined.agg(F.count("*"), F.max(F.abs(u)), F.max(F.abs(v)), F.avg(u), F.avg(v),
                    F.avg((F.abs(u) < 0.000375).cast("double")),
                    F.count_if(~F.col("day_of_week").eqNullSafe(F.weekday("reported_at"))),
                    F.count_if(~F.col("report_geom.lat").eqNullSafe(F.col("report_lat"))
                               | ~F.col("report_geom.lon").eqNullSafe(F.col("report_lon")))).first()
    assert st[0] >= 1000
    assert st[1] <= 0.00075 and st[2] <= 0.00075
    assert abs(st[3]) <= 0.00003 and abs(st[4]) <= 0.00003
    assert abs(st[5] - 0.5) <= 0.03
    assert st[6] == 0 and st[7] == 0
    kept = (reports.filter(F.col("report_lat").isNotNull()).distinct()
            .exceptAll(filled.filter(F.col("report_lat").isNotNull())))
    assert kept.count() == 0
    rerun = sm.backfill_coordinates(filled, locations, seed=1)
    assert rerun.exceptAll(filled).count() == 0


def test_backfill_adds_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 1, 9, "2026-01-05 09:00:00")],
                               "report_id long, reporter_id long, location_id long, hour long, "
                               "reported_at string").withColumn(
        "reported_at", F.to_timestamp_ntz("reported_at"))
    loc = spark.createDataFrame([(1, 36.0, 127.0)], "location_id long, latitude double, "
                                "longitude double")
    row = sm.backfill_coordinates(df, loc).first()
    assert row.day_of_week == 0
    assert abs(row.report_lat - 36.0) <= 0.00075 and row.report_geom.lon == row.report_lon
