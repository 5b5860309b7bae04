"""Hot keys: one place, one reporter and one report each carry over a third of the rows.

Results are compared with a brute-force pandas computation, once with the
planner free to broadcast and once with broadcasts off and skew splitting
forced, so that shuffle joins over the hot keys are exercised too.
"""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from placepulse import schemas
from placepulse.operators import congestion as cg
from placepulse.operators import trust as tr

LEVELS = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}
PLACES = {1: (36.60, 127.40), 2: (36.61, 127.41), 3: (36.62, 127.42), 4: (36.63, 127.43)}
HOT_PLACE, HOT_REPORTER, HOT_REPORT = 1, 7, 1

SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def build_tables(spark):
    rnd = random.Random(7)
    users = [(u, rnd.random(), 50) for u in range(1, 41)]
    locations = [(p, f"place {p}", lat, lon, "CAFE" if p % 2 else "SCHOOL", 100, (lon, lat))
                 for p, (lat, lon) in PLACES.items()]
    reports = []
    for rid in range(1, 601):
        place = HOT_PLACE if rnd.random() < 0.4 else rnd.choice([2, 3, 4])
        reporter = HOT_REPORTER if rnd.random() < 0.4 else rnd.choice([*range(1, 41), 999])
        lat, lon = PLACES[place]
        if rnd.random() < 0.2:
            lat += 0.5            # far outside every fence
        geom = None if rnd.random() < 0.05 else (lon, lat)
        level = rnd.choice(["LOW", "MEDIUM", "HIGH", "HIGH", "unknown", None])
        weekday = None if rnd.random() < 0.05 else rnd.randrange(7)
        hour = rnd.randrange(8, 22)
        at = dt.datetime(2026, 3, 2 + rid % 7, hour, rid % 60)
        reports.append((rid, reporter, place, hour, "MEDIUM", 0.5, level,
                        None, None, geom, weekday, at))
    reports += rnd.sample(reports, 60)          # exact copies
    votes = []
    for vid in range(1, 3001):
        rid = HOT_REPORT if rnd.random() < 0.35 else rnd.randrange(1, 620)   # some orphans
        kind = rnd.choice(["agree", "disagree", "disagree", "meh", None])
        votes.append((vid, rid, rnd.randrange(1, 41), kind))
    votes += rnd.sample(votes, 300)
    return (spark.createDataFrame(users, schemas.USERS),
            spark.createDataFrame(locations, schemas.LOCATIONS),
            spark.createDataFrame(reports, schemas.REPORTS),
            spark.createDataFrame(votes, schemas.VOTES))


def brute_trust(users, reports, votes):
    r = reports.drop_duplicates("report_id")[["report_id", "reporter_id"]]
    v = votes.drop_duplicates("vote_id").merge(r, on="report_id")
    per = v.groupby(["report_id", "reporter_id"]).vote_type.agg(
        a=lambda s: int((s == "agree").sum()), d=lambda s: int((s == "disagree").sum()))
    per = per[(per.a + per.d) > 0].reset_index()
    per["effect"] = per.a - (per.d - 3).clip(lower=0)
    sums = per.groupby("reporter_id").effect.sum()
    out = {}
    for uid in users.user_id:
        out[uid] = int(min(100, max(0, 50 + int(sums.get(uid, 0)))))
    return out


def half_up_2dp(total, n):
    return float((Decimal(total) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def brute_summary(locations, reports):
    r = reports.drop_duplicates("report_id")
    centre = {row.location_id: (row.longitude, row.latitude) for row in locations.itertuples()}
    inside = r[[g is not None and tuple(g) == centre[p]
                for g, p in zip(r.report_geom, r.location_id)]]
    out = {}
    for key, grp in inside.groupby(["location_id", "day_of_week", "hour"], dropna=False):
        lv = [LEVELS[x] for x in grp.reported_congestion if x in LEVELS]
        wd = None if pd.isna(key[1]) else int(key[1])
        out[(int(key[0]), wd, int(key[2]))] = (len(grp), half_up_2dp(sum(lv), len(lv)) if lv else None)
    return out


@pytest.fixture(params=["planner default", "shuffle joins"])
def join_mode(request, spark):
    settings = {} if request.param == "planner default" else SHUFFLE_ONLY
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_keys_really_are_hot(spark):
    _, _, reports, votes = build_tables(spark)
    r = reports.dropDuplicates(["report_id"]).toPandas()
    v = votes.dropDuplicates(["vote_id"]).toPandas()
    assert (r.location_id == HOT_PLACE).mean() > 1 / 3
    assert (r.reporter_id == HOT_REPORTER).mean() > 1 / 3
    assert (v.report_id == HOT_REPORT).mean() > 1 / 3


def test_trust_scores_under_hot_keys(spark, join_mode):
    users, _, reports, votes = build_tables(spark)
    got = {r.user_id: r.trust_score for r in tr.trust_scores(users, reports, votes).collect()}
    want = brute_trust(users.toPandas(), reports.toPandas(), votes.toPandas())
    assert got == want


def test_congestion_summary_under_hot_keys(spark, join_mode):
    _, locations, reports, _ = build_tables(spark)
    rows = cg.congestion_summary(reports, locations).collect()
    got = {(r.location_id, r.day_of_week, r.hour):
           (r.report_count, None if r.avg_reported_congestion is None
            else float(r.avg_reported_congestion)) for r in rows}
    want = brute_summary(locations.toPandas(), reports.toPandas())
    assert got == want
    hot = sum(n for (p, _, _), (n, _) in got.items() if p == HOT_PLACE)
    assert hot > sum(n for n, _ in got.values()) / 3
