"""Geodesic distance against an independent iterative Vincenty solution."""

import math
import random

import pytest
from pyspark.sql import functions as F

from placepulse.functions.geo import distance_m, newton_distance_m, point, within

A = 6378137.0
FL = 1 / 298.257223563
B = A * (1 - FL)


def vincenty(lat1, lon1, lat2, lon2, tol=1e-16):
    """Reference solution, iterated to convergence in plain Python."""
    L = math.radians(lon2 - lon1)
    L = (L + math.pi) % (2 * math.pi) - math.pi
    U1 = math.atan((1 - FL) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - FL) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sU1 * sU2 / c2a if c2a != 0 else 0.0
        C = FL / 16 * c2a * (4 + FL * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * FL * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < tol:
            break
    u2 = c2a * (A * A - B * B) / (B * B)
    Ac = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bc = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = Bc * ss * (c2m + Bc / 4 * (cs * (-1 + 2 * c2m * c2m)
                                      - Bc / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return B * Ac * (sig - ds)


def _distances(spark, pairs):
    df = spark.createDataFrame(pairs, "lat1 double, lon1 double, lat2 double, lon2 double")
    return [r.d for r in df.select(
        distance_m(point("lon1", "lat1"), point("lon2", "lat2")).alias("d")).collect()]


def test_short_range_matches_vincenty(spark):
    rnd = random.Random(7)
    pairs = []
    for _ in range(3000):
        lat = rnd.uniform(-80, 80)
        lon = rnd.uniform(-180, 180)
        span = rnd.choice([0.0001, 0.001, 0.003, 0.008])
        pairs.append((lat, lon, lat + rnd.uniform(-span, span), lon + rnd.uniform(-span, span)))
    got = _distances(spark, pairs)
    for (a, b, c, d), g in zip(pairs, got):
        assert g == pytest.approx(vincenty(a, b, c, d), abs=1e-6, rel=1e-9)


def test_long_range_matches_vincenty(spark):
    rnd = random.Random(11)
    pairs = [(rnd.uniform(-70, 70), rnd.uniform(-180, 180), rnd.uniform(-70, 70),
              rnd.uniform(-180, 180)) for _ in range(500)]
    pairs += [(36.6, 127.4, 36.6, 127.45), (0.0, 179.9, 0.0, -179.9), (10.0, 0.0, 10.0, 0.0)]
    got = _distances(spark, pairs)
    for (a, b, c, d), g in zip(pairs, got):
        assert g == pytest.approx(vincenty(a, b, c, d), abs=1e-6, rel=1e-9)


def test_contract_examples_and_symmetry(spark):
    got = _distances(spark, [(36.627654, 127.458954, 36.628554, 127.458954),
                             (36.627654, 127.458954, 36.627654, 127.460073),
                             (36.627654, 127.460073, 36.627654, 127.458954)])
    assert got[0] == pytest.approx(99.8736, abs=1e-4)
    assert got[1] == pytest.approx(100.0876, abs=1e-4)
    assert got[1] == pytest.approx(got[2], abs=1e-9)


def test_null_points(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    r = df.select(distance_m(point("lon", "lat"), F.struct(F.lit(1.0).alias("lon"),
                                                            F.lit(2.0).alias("lat"))).alias("d"))
    assert r.first().d is None


def test_within_matches_distance_test_at_the_boundary(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        lat, lon = rnd.uniform(-80, 80), rnd.uniform(-179, 179)
        span = rnd.choice([1e-6, 1e-4, 1e-3, 0.01, 0.2, 3.0])
        rows.append((lat, lon, lat + rnd.uniform(-span, span), lon + rnd.uniform(-span, span)))
    rows.append((10.0, 20.0, None, None))
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    a, b = point("lon1", "lat1"), point("lon2", "lat2")
    d = df.select(a.alias("a"), b.alias("b")).withColumn("d", distance_m("a", "b"))
    checks = []
    for label, r in [("exact", F.col("d")), ("just below", F.col("d") * (1 - 1e-12)),
                     ("fixed 100 m", F.lit(100.0)), ("fixed 20 km", F.lit(20000.0))]:
        plain = F.coalesce(F.col("d") <= r, F.lit(False))
        checks.append(F.count_if(within("a", "b", r) != plain).alias(label))
    bad = d.agg(*checks).first().asDict()
    assert bad == {"exact": 0, "just below": 0, "fixed 100 m": 0, "fixed 20 km": 0}
    assert d.filter(within("a", "b", F.col("d"))).count() == d.filter(F.col("d").isNotNull()).count()


def test_nearly_opposite_points(spark):
    # Published lengths of geodesics between nearly opposite points, and half a meridian.
    known = [(0, 0, 0.5, 179.7, 19944127.421), (0, 0, 0.5, 179.5, 19936288.579), (0, 0, 0, 180, 20003931.459),
             (90, 0, -90, 0, 20003931.459), (30, 0, -30, 180, 20003931.459)]
    pairs = [tuple(map(float, k[:4])) for k in known]
    turned = [(-b, d + 100, -a, c + 100) for a, c, b, d in pairs]
    assert _distances(spark, pairs) == pytest.approx([k[4] for k in known], abs=2e-3)
    assert _distances(spark, turned) == pytest.approx([k[4] for k in known], abs=2e-3)


def test_newton_agrees_with_vincenty_where_that_settles(spark):
    rnd = random.Random(11)
    pairs = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
    pairs = [p for p in pairs if abs(p[0] + p[2]) > 3] + [(0.0, 0.0, 0.0, 150.0), (10.0, 5.0, -10.0, 5.0), (10.0, 5.0, 10.0, 6.0), (0.0, 5.0, 40.0, 5.0)]
    frame = spark.createDataFrame(pairs, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r.d for r in frame.select(newton_distance_m(*map(F.col, frame.columns)).alias("d")).collect()]
    assert got == pytest.approx([vincenty(*p) for p in pairs], abs=1e-3)
