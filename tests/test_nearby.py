"""Points in circles anywhere on the globe, against measuring every pair."""

import random

from conftest import data_root
from pyspark.sql import functions as F

from placepulse.functions.geo import point, within
from placepulse.operators.nearby import pairs_within, quieter_alternatives
from placepulse.plans import congestion


def test_pairs_equal_measuring_all(spark):
    rng = random.Random(2)
    anchors = [(0, 0), (37.5, 127.0), (60, 179.9999), (-45, -180), (89.9995, 10), (-90, 0), (90, 5), (0.0001, 180)]
    circles, points = [], []
    for i in range(240):
        lat, lon = rng.choice(anchors)
        radius = rng.choice([0, 1, 30, 100, 5_000, 400_000, 9_000_000])
        circles.append((i, max(-90.0, min(90.0, lat + rng.gauss(0, 1e-3))), lon + rng.gauss(0, 1e-3), radius))
        lat, lon = rng.choice(anchors)
        spread = rng.choice([1e-4, 1e-3, 0.1, 30])
        points.append((i, max(-90.0, min(90.0, lat + rng.gauss(0, spread))), lon + rng.gauss(0, spread)))
    points += [(900 + i, c[1], c[2]) for i, c in enumerate(circles[:20])] + [(990, None, 1.0), (991, 1.0, None)]
    circles += [(990, 1.0, 1.0, None), (991, None, 1.0, 50), (992, 1.0, 1.0, -1)]
    p = spark.createDataFrame(points, "p long, plat double, plon double").select("p", F.struct(F.col("plon").alias("lon"), F.col("plat").alias("lat")).alias("at"))
    c = spark.createDataFrame(circles, "c long, lat double, lon double, r long").select("c", point("lon", "lat").alias("centre"), "r")
    got = sorted((x.p, x.c) for x in pairs_within(p, c, "at", "centre", "r").collect())
    every = p.filter("at.lat is not null and at.lon is not null").crossJoin(c)  # a few hundred rows of the test
    wanted = sorted((x.p, x.c) for x in every.filter(within("at", "centre", "r")).select("p", "c").collect())
    assert got == wanted and len(got) > 5000
    assert pairs_within(p, c.limit(0), "at", "centre", "r").count() == 0


def test_named_fences_agree_with_the_fence_test(spark):
    root = data_root("sf0.01")
    found = congestion.report_place_matching(spark, root)
    inside = congestion.geofenced_reports(spark, root)
    named = found.filter("named_inside").select("report_id")
    assert named.exceptAll(inside.select("report_id")).count() == inside.select("report_id").exceptAll(named).count() == 0
    assert found.filter("fence_count > 1").count() > 0


def test_nearest_quiet_place_of_the_same_kind(spark):
    # About 89 m a step of 0.001 degrees of longitude.
    places = [(1, 0.0, "CAFE"), (2, 0.004, "CAFE"), (3, 0.002, "SCHOOL"), (4, 0.003, "CAFE"), (5, 0.005, "CAFE"), (6, 0.02, "CAFE"), (7, 0.0, None), (8, 0.001, None)]
    locations = spark.createDataFrame(places, "location_id long, lon double, category string").select(
        "location_id", "category", point(F.col("lon"), F.lit(37.0)).alias("geom"))
    cells = [(1, 0, 9, 2.5), (2, 0, 9, 1.49), (3, 0, 9, 1.0), (4, 0, 9, 1.5), (5, 0, 9, 1.0), (6, 0, 9, 1.0), (7, 0, 9, 3.0), (8, 0, 9, 1.0),
             (1, 1, 9, 3.0), (6, 1, 9, 1.0), (1, None, 9, 3.0), (2, 0, 10, 2.49), (1, 0, 11, None)]
    summary = spark.createDataFrame(cells, "location_id long, day_of_week short, hour long, avg_reported_congestion double")
    got = {(r.location_id, r.day_of_week): (r.alternative_id, r.alternative_level, r.distance_m and round(r.distance_m)) for r in quieter_alternatives(summary, locations).collect()}
    assert got == {(1, 0): (2, 1.49, 356), (7, 0): (None, None, None), (1, 1): (None, None, None)}
