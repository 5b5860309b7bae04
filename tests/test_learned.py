"""Estimates learned from past reports: how well they hold on reports they did not learn from."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import frames
from conftest import data_root
from placepulse.operators import forecast
from placepulse.operators.false_reports import false_probabilities
from placepulse.plans import congestion, inputs
from placepulse.sources.tables import read_table

LEVELS = {"LOW", "MEDIUM", "HIGH"}


def share_in_order(scored):
    """Share of (false, accurate) pairs in which the false one scores higher; ties count half."""
    low = [s for s, false in scored if not false]
    high = [s for s, false in scored if false]
    return sum((h > v) + (h == v) / 2 for h in high for v in low) / (len(high) * len(low))


def test_false_reports_stand_out(spark):
    root = data_root("sf0.01")
    reports, votes = inputs.reports(spark, root), inputs.votes(spark, root)
    got = dict(map(tuple, false_probabilities(reports, votes).collect()))
    rows = {r.report_id: r for r in reports.collect() if r.reported_congestion in LEVELS}
    assert set(got) == set(rows) and all(0 <= p <= 1 for p in got.values())
    known = [(got[i], r.true_congestion != r.reported_congestion) for i, r in rows.items() if r.true_congestion in LEVELS]
    assert len(known) > 5000
    assert share_in_order(known) >= 0.9
    assert sum(p for p, _ in known) / len(known) == pytest.approx(sum(f for _, f in known) / len(known), abs=0.02)

    # Its own true level must not reach a report's estimate, whatever that level becomes.
    one = next(i for i, r in rows.items() if r.true_congestion == r.reported_congestion == "LOW")
    for level in ("HIGH", None):
        changed = reports.withColumn("true_congestion", F.when(F.col("report_id") == one, F.lit(level)).otherwise(F.col("true_congestion")))
        again = false_probabilities(changed, votes).filter(F.col("report_id") == one).first()
        assert again.false_probability == pytest.approx(got[one], abs=1e-12)


def test_without_known_reports_every_estimate_is_one_half(spark):
    reports = frames.reports(spark, [(1, 9, 1, None, None, None, 12, "LOW", None), (2, 9, 1, None, None, None, 12, "low", "LOW")])
    votes = frames.votes(spark, [(1, 1, 5, "disagree"), (2, 1, 6, None), (3, 7, 6, "agree")])
    assert [tuple(r) for r in false_probabilities(reports, votes).collect()] == [(1, 0.5)]
    assert false_probabilities(reports.limit(0), votes).count() == 0


def test_forecast_holds_on_the_latest_week(spark, workdir):
    root = data_root("sf0.01")
    got = congestion.run_forecast(spark, root, workdir).collect()
    cells = forecast.daily_levels(inputs.reports(spark, root), inputs.locations(spark, root)).collect()
    last = max(c.report_date for c in cells)
    monday = last - dt.timedelta(days=last.weekday())
    test = {(c.location_id, c.report_date, c.hour): c for c in cells if c.report_date >= monday}
    assert {(r.location_id, r.report_date, r.hour) for r in got} == set(test) and len(got) == len(test)
    earlier = [c for c in cells if c.report_date < monday]
    usual = {h: sum(c.total for c in earlier if c.hour == h) / sum(c.n for c in earlier if c.hour == h) for h in {c.hour for c in earlier}}

    def error(guess):
        return math.sqrt(sum(r.report_count * (guess(r) - r.actual_level) ** 2 for r in got) / sum(r.report_count for r in got))

    assert error(lambda r: r.predicted_level) <= 1.01 * error(lambda r: usual[r.hour])
    coming = read_table(spark, workdir, "congestion_forecast")
    assert coming.count() == inputs.locations(spark, root).count() * 7 * 24
    assert coming.filter("predicted_level between 1 and 3").count() == coming.count()
    assert coming.agg(F.min("report_date")).first()[0] == monday + dt.timedelta(days=7)


def test_forecast_by_hand(spark):
    day = dt.date(2026, 1, 5)
    kind = "location_id long, report_date date, hour long, n long, total long"
    learned = spark.createDataFrame([(1, day, 9, 200, 600), (2, day, 9, 200, 200)], kind)
    wanted = spark.createDataFrame([(1, day, 9), (2, day, 9), (3, day, 9), (1, day, 20)], "location_id long, report_date date, hour long")
    got = {(r.location_id, r.hour): r.predicted_level for r in forecast.predict(learned, wanted).collect()}
    # Both places differ from the usual level, 2, by 1, and have as many reports as move a forecast half of the way.
    assert got == pytest.approx({(1, 9): 2.5, (2, 9): 1.5, (3, 9): 2.0, (1, 20): 2.5})
    assert {r.predicted_level for r in forecast.predict(learned.limit(0), wanted).collect()} == {None}
