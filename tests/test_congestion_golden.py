"""Geofence, summary and map views on four places and ten hand-placed reports."""

import pytest
from pyspark.sql import functions as F

import frames
from placepulse.operators import congestion as cg
from placepulse.operators import geofence as gf

PLACES = [
    (1, "한빛식당", 36.627654, 127.458954, "SCHOOL", 100),
    (2, "중앙도서관", 36.628165, 127.458079, "SCHOOL", 100),
    (3, "라운지", 36.627507, 127.458638, "CAFE", 80),
    (4, "로이작업실", 36.632238, 127.457586, "CAFE", 80),
]

REPORTS = [
    (1, 10, 1, 36.627654, 127.458954, 0, 12, "HIGH", "HIGH"),
    (2, 10, 1, 36.628154, 127.458954, 0, 12, "HIGH", "MEDIUM"),
    (3, 10, 1, 36.628554, 127.458954, 0, 12, "MEDIUM", "MEDIUM"),
    (4, 10, 1, 36.627654, 127.460073, 0, 12, "LOW", "LOW"),
    (5, 10, 1, 36.627654, 127.458954, 1, 12, "LOW", "LOW"),
    (6, 11, 3, 36.628207, 127.458638, 0, 9, "HIGH", "HIGH"),
    (7, 11, 3, 36.628257, 127.458638, 0, 9, "LOW", "LOW"),
    (8, 11, 3, None, None, 0, 9, "LOW", "LOW"),
    (9, 11, 3, 36.627507, 127.458638, 0, 9, "UNKNOWN", "MEDIUM"),
    (10, 11, 99, 36.627654, 127.458954, 0, 12, "LOW", "LOW"),
]

WEATHER = [("20260101", "1200", "T1H", "20"), ("20260102", "1200", "T1H", "23"),
           ("20260101", "0900", "REH", "n/a")]


@pytest.fixture(scope="module")
def tables(spark):
    loc = frames.locations(spark, PLACES)
    # Every report appears twice: rows sharing a report_id are copies.
    rep = frames.reports(spark, REPORTS + REPORTS)
    obs = frames.observations(spark, WEATHER)
    return rep, loc, obs


@pytest.fixture(scope="module")
def summary(tables):
    rep, loc, obs = tables
    return cg.congestion_summary(rep, loc, obs).cache()


def test_distances(tables):
    rep, loc, _ = tables
    got = {r.report_id: (r.distance_m, r.inside) for r in gf.report_distances(rep, loc).collect()}
    expected = {1: (0.0, True), 2: (55.4853, True), 3: (99.8736, True), 4: (100.0876, False),
                5: (0.0, True), 6: (77.6795, True), 7: (83.2280, False), 8: (None, False),
                9: (0.0, True)}
    assert set(got) == set(expected)
    for rid, (d, inside) in expected.items():
        assert got[rid][1] is inside
        if d is None:
            assert got[rid][0] is None
        else:
            assert got[rid][0] == pytest.approx(d, abs=1e-4)


def test_summary(summary):
    rows = {(r.location_id, r.day_of_week, r.hour): r for r in summary.collect()}
    assert set(rows) == {(1, 0, 12), (1, 1, 12), (3, 0, 9)}
    a = rows[(1, 0, 12)]
    assert (a.report_count, float(a.avg_reported_congestion), float(a.avg_true_congestion),
            a.avg_temp_c) == (3, 2.67, 2.33, 21.5)
    b = rows[(1, 1, 12)]
    assert (b.report_count, float(b.avg_reported_congestion), float(b.avg_true_congestion),
            b.avg_temp_c) == (1, 1.0, 1.0, 21.5)
    c = rows[(3, 0, 9)]
    assert (c.report_count, float(c.avg_reported_congestion), float(c.avg_true_congestion),
            c.avg_temp_c) == (2, 3.0, 2.5, None)
    assert a.location_name == "한빛식당" and a.category == "SCHOOL"


def test_summary_without_weather(tables):
    rep, loc, _ = tables
    s = cg.congestion_summary(rep, loc, None)
    assert s.filter(F.col("avg_temp_c").isNotNull()).count() == 0
    assert s.count() == 3


def test_audit(tables):
    rep, loc, _ = tables
    got = {(r.name, r.geofence_radius_m): (r.total_reports, r.within_geofence, r.avg_distance_m)
           for r in gf.geofence_audit(rep, loc).collect()}
    assert got == {("한빛식당", 100): (5, 4, 51.1), ("라운지", 80): (4, 2, 53.6)}


def test_audit_inside_equals_summary_counts(tables, summary):
    rep, loc, _ = tables
    inside = gf.geofence_audit(rep, loc).agg(F.sum("within_geofence")).first()[0]
    assert inside == summary.agg(F.sum("report_count")).first()[0]


def test_coverage_overview_heatmap(tables, summary):
    _, loc, _ = tables
    assert tuple(cg.weather_coverage(summary).first()) == (3, 2)
    ov = cg.location_overview(summary, loc).first()
    assert ov.distinct_places == 2
    assert ov.center_lat == pytest.approx(sum(p[2] for p in PLACES) / 4)
    heat = {(r.location_name, r.hour): r.mean_level for r in cg.congestion_heatmap(summary).collect()}
    assert heat[("한빛식당", 12)] == pytest.approx(1.835)


def test_bands(tables, summary):
    _, loc, _ = tables
    got = {r.location_id: r for r in cg.location_bands(summary, loc).collect()}
    assert got[1].band == "orange" and got[3].band == "red"
    assert got[2].band == "green" and got[2].mean_level is None
    assert got[4].band == "green" and got[4].mean_level is None
    assert got[1].label == "한빛식당 (SCHOOL): 평균 혼잡도 1.84"
    assert got[2].label == "중앙도서관 (SCHOOL): 평균 혼잡도 nan"


def test_extremes(summary):
    got = {r.kind: (r.location_id, r.day_of_week, r.hour) for r in
           cg.congestion_extremes(summary).collect()}
    assert got == {"busiest": (3, 0, 9), "quietest": (1, 1, 12)}


def test_extremes_ties_and_null_weekday(spark):
    loc = frames.locations(spark, PLACES[:1])
    rep = frames.reports(spark, [
        (1, 1, 1, 36.627654, 127.458954, None, 9, "HIGH", None),
        (2, 1, 1, 36.627654, 127.458954, 3, 9, "HIGH", None),
        (3, 1, 1, 36.627654, 127.458954, 3, 8, "HIGH", None),
    ])
    s = cg.congestion_summary(rep, loc, None)
    got = {r.kind: (r.day_of_week, r.hour) for r in cg.congestion_extremes(s).collect()}
    assert got == {"busiest": (3, 8), "quietest": (3, 8)}


def test_extremes_empty_when_all_means_null(spark):
    loc = frames.locations(spark, PLACES[:1])
    rep = frames.reports(spark, [(1, 1, 1, 36.627654, 127.458954, 0, 9, "skip", None)])
    s = cg.congestion_summary(rep, loc, None)
    assert s.count() == 1
    assert cg.congestion_extremes(s).count() == 0


def test_rounding_is_exact_half_up(spark):
    loc = frames.locations(spark, PLACES[:1])
    rows = [(i, 1, 1, 36.627654, 127.458954, 0, 9, "LOW", None) for i in range(39)]
    rows.append((39, 1, 1, 36.627654, 127.458954, 0, 9, "MEDIUM", None))
    s = cg.congestion_summary(frames.reports(spark, rows), loc, None).first()
    assert str(s.avg_reported_congestion) == "1.03"
    assert s.avg_true_congestion is None


def test_level_text_is_exact(spark):
    loc = frames.locations(spark, PLACES[:1])
    rows = [(1, 1, 1, 36.627654, 127.458954, 0, 9, "high", "HIGH"),
            (2, 1, 1, 36.627654, 127.458954, 0, 9, " MEDIUM ", None),
            (3, 1, 1, 36.627654, 127.458954, 0, 9, "LOW", None)]
    s = cg.congestion_summary(frames.reports(spark, rows), loc, None).first()
    assert s.report_count == 3
    assert float(s.avg_reported_congestion) == 1.0
    assert float(s.avg_true_congestion) == 3.0


def test_correlation_null_when_constant(spark, summary):
    got = cg.weather_congestion_correlation(summary).first()
    assert got.n_cells == 2
    assert got.pearson_corr is None


def test_weather_lag_wraps_midnight_and_lists_every_lag(spark):
    import numpy as np

    cells = [(1, 0, 0, 1.0), (1, 0, 1, 2.0), (1, 1, 0, 3.0), (2, 0, 23, 2.5), (2, 1, 1, None)]
    summary = spark.createDataFrame(
        cells, "location_id long, day_of_week short, hour long, avg_reported_congestion double")
    temps = spark.createDataFrame([(23, 1, 5.0), (0, 1, 7.0), (1, 1, 4.0), (22, 1, None)],
                                  "hour long, n_readings long, avg_temp_c double")
    got = {r.lag_hours: r for r in cg.weather_congestion_lag(summary, temps, (0, 1, 6, 25)).collect()}
    assert sorted(got) == [0, 1, 6, 25]
    temp = {23: 5.0, 0: 7.0, 1: 4.0}
    for lag in (0, 1):
        pairs = [(x, temp[(h - lag) % 24]) for _, _, h, x in cells
                 if x is not None and (h - lag) % 24 in temp]
        assert got[lag].n_cells == len(pairs)
        xs, ys = zip(*pairs)
        assert got[lag].pearson_corr == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-12)
    # A whole day more is the same hour; six hours back lands on no temperature.
    assert (got[25].n_cells, got[25].pearson_corr) == (got[1].n_cells, got[1].pearson_corr)
    assert (got[6].n_cells, got[6].pearson_corr) == (0, None)
