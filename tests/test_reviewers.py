"""Reviewers of reports against a plain search over all earlier reports."""

import datetime as dt
import random

from pyspark.sql import functions as F

import frames
from placepulse.operators.reviewers import nearby_reviewers

MINUTE = dt.timedelta(minutes=1)


def plain_search(made, known, most):
    found = set()
    for report, user, place, at in made:
        seen = {}
        for _, other, where, then in made:
            if where == place and other != user and other in known and then < at <= then + 60 * MINUTE:
                seen[other] = max(then, seen.get(other, then))
        near = sorted(seen.items(), key=lambda s: (frames.T0 - s[1], s[0]))[:most]
        found |= {(report, u, n, t) for n, (u, t) in enumerate(near, 1)}
    return found


def test_reviewers_equal_a_plain_search(spark):
    rng = random.Random(4)
    # Made-up reports: few users and whole minutes, so that ties and returning users are common.
    made = [(i, rng.randrange(14), rng.choice([1, 1, 2]), frames.T0 + rng.randrange(400) * MINUTE) for i in range(500)]
    where = {1: 37.0, 2: 37.1}
    rows = [(r, u, p, where[p], 127.0, 0, 12, None, None) for r, u, p, _ in made]
    times = spark.createDataFrame([(r, t) for r, _, _, t in made], "report_id long, at timestamp_ntz")
    reports = frames.reports(spark, rows + rows[:20]).join(times, "report_id").withColumn("reported_at", F.col("at")).drop("at")
    places = frames.locations(spark, [(p, "P", la, 127.0, "CAFE", 100) for p, la in where.items()])
    users = frames.users(spark, [(u, None, None) for u in range(12)])
    for most in (2, 9):
        got = nearby_reviewers(reports, places, users, most).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plain_search(made, set(range(12)), most)
    assert nearby_reviewers(reports.limit(0), places, users).count() == 0
