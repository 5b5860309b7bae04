"""Trust scores, tallies and sweep correlations on hand-made votes."""

import pytest
from pyspark.sql import functions as F

import frames
from placepulse.operators import trust as tr

USERS = [(1, 0.9, None), (2, 0.6, 50), (3, 0.2, 7), (4, 0.5, None)]
# (author, agrees, disagrees) per report
REPORTS = [(1, 5, 1), (1, 3, 0), (2, 2, 3), (3, 1, 6), (3, 0, 4)]


def build(spark, reports, users=USERS, extra_votes=()):
    rep_rows, vote_rows = [], []
    vid = 1
    for rid, (author, a, d) in enumerate(reports, start=1):
        rep_rows.append((rid, author, 1, 36.6, 127.4, 0, 12, "LOW", "LOW"))
        for k in range(a + d):
            vote_rows.append((vid, rid, 100 + k, "agree" if k < a else "disagree"))
            vid += 1
    vote_rows += list(extra_votes)
    # Repeat every vote row: rows sharing a vote_id are copies and count once.
    v = frames.votes(spark, vote_rows + vote_rows)
    return frames.users(spark, list(users)), frames.reports(spark, rep_rows), v


@pytest.mark.parametrize("t,expected", [(1, {1: 58, 2: 50, 3: 43, 4: 50}),
                                        (3, {1: 58, 2: 52, 3: 47, 4: 50}),
                                        (10, {1: 58, 2: 52, 3: 51, 4: 50})])
def test_scores(spark, t, expected):
    u, r, v = build(spark, REPORTS)
    got = {x.user_id: x.trust_score for x in tr.trust_scores(u, r, v, t).collect()}
    assert got == expected


def test_scores_by_threshold_and_sweep(spark):
    u, r, v = build(spark, REPORTS)
    long = tr.trust_scores_by_threshold(u, r, v)
    assert long.count() == 40
    got = {(x.user_id, x.threshold): x.trust_score for x in long.collect()}
    assert got[(3, 1)] == 43 and got[(3, 10)] == 51
    for uid in range(1, 5):
        seq = [got[(uid, t)] for t in range(1, 11)]
        assert seq == sorted(seq)
    sweep = {x.threshold: x for x in tr.threshold_sweep(u, r, v).collect()}
    assert sweep[1].pearson_corr == pytest.approx(0.988851, abs=1e-6)
    assert sweep[3].pearson_corr == pytest.approx(0.981764, abs=1e-6)
    assert sweep[10].pearson_corr == pytest.approx(0.819284, abs=1e-6)
    assert {x.n_users for x in sweep.values()} == {4}


def test_clamp_once_at_the_end(spark):
    users = [(1, 0.5, None), (2, 0.4, None)]
    u, r, v = build(spark, [(1, 9, 0)] * 7 + [(1, 0, 9)] * 2 + [(2, 0, 9)] * 9, users)
    got = {x.user_id: (x.trust_score, x.raw_score, x.voted_reports)
           for x in tr.trust_scores(u, r, v, 3).collect()}
    assert got == {1: (100, 101, 9), 2: (0, -4, 9)}


def test_ignored_votes(spark):
    extra = [(900, 1, 5, "Agree"), (901, 1, 5, "DISAGREE "), (902, 1, 5, "skip"),
             (903, 1, 5, None), (904, 777, 5, "agree")]
    u, r, v = build(spark, [(1, 1, 0)], [(1, 0.5, None)], extra)
    tally = tr.vote_tally(r, v).collect()
    assert [(x.report_id, x.agree_count, x.disagree_count, x.score_effect) for x in tally] == \
        [(1, 1, 0, 1)]
    assert tr.trust_scores(u, r, v).first().trust_score == 51


def test_no_votes_gives_base_and_null_correlation(spark):
    u, r, v = build(spark, [(1, 0, 0)])
    assert {x.trust_score for x in tr.trust_scores(u, r, v).collect()} == {50}
    assert {x.pearson_corr for x in tr.threshold_sweep(u, r, v).collect()} == {None}


def test_refresh_replaces_stored_scores(spark):
    u, r, v = build(spark, REPORTS)
    got = {x.user_id: (x.true_accuracy, x.trust_score)
           for x in tr.refresh_user_trust(u, r, v).collect()}
    assert got == {1: (0.9, 58), 2: (0.6, 52), 3: (0.2, 47), 4: (0.5, 50)}


def test_flat_policy(spark):
    u, r, v = build(spark, REPORTS)
    got = {x.user_id: (x.flagged_reports, x.flat_score)
           for x in tr.flat_policy_scores(u, r, v).collect()}
    assert got == {1: (0, 0), 2: (1, -1), 3: (2, -2), 4: (0, 0)}


def test_best_threshold_and_uplift(spark):
    rows = [(0, t, c, 4) for t, c in [(1, 0.5), (2, 0.6), (3, 0.4), (4, 0.6)]]
    res = spark.createDataFrame(rows, "seed long, threshold long, pearson_corr double, n_users long")
    b = tr.best_threshold(tr.summarize_sweep(res)).first()
    assert b.best_threshold == 2 and b.best_mean_corr == 0.6
    assert b.uplift_pct == pytest.approx(50.0)
    assert b.lower is None and b.upper is None
    neg = spark.createDataFrame([(0, 1, 0.2, 4), (0, 3, -0.4, 4)],
                                "seed long, threshold long, pearson_corr double, n_users long")
    assert tr.best_threshold(tr.summarize_sweep(neg)).first().uplift_pct == pytest.approx(-150.0)
    zero = spark.createDataFrame([(0, 1, 0.2, 4), (0, 3, 0.0, 4)],
                                 "seed long, threshold long, pearson_corr double, n_users long")
    assert tr.best_threshold(tr.summarize_sweep(zero)).first().uplift_pct is None


def test_category_sweep_matches_plain_sweep_for_one_category(spark):
    u, r, v = build(spark, REPORTS)
    loc = frames.locations(spark, [(1, "a", 36.6, 127.4, "CAFE", 80)])
    cat = {x.threshold: x.pearson_corr for x in tr.category_threshold_sweep(u, r, v, loc).collect()}
    plain = {x.threshold: x.pearson_corr for x in tr.threshold_sweep(u, r, v).collect()}
    assert cat.keys() == plain.keys()
    for t in plain:
        assert cat[t] == pytest.approx(plain[t], abs=1e-12)


def test_votes_with_voter_and_flags(spark):
    u, r, v = build(spark, REPORTS, extra_votes=[(950, 1, 1, "agree")])
    vv = tr.votes_with_voter(v, u).collect()
    assert [(x.vote_id, x.voter_accuracy) for x in vv] == [(950, 0.9)]
    flags = {x.report_id: x for x in tr.report_flags(r, u).collect()}
    assert len(flags) == 5 and flags[1].is_peak and flags[1].is_accurate
    assert flags[1].reporter_accuracy == 0.9


def test_scores_do_not_depend_on_partitioning(spark):
    u, r, v = build(spark, REPORTS)
    a = sorted(tr.trust_scores(u, r, v).collect())
    b = sorted(tr.trust_scores(u.repartition(3), r.repartition(5), v.repartition(7)).collect())
    assert a == b


def test_votes_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 500)
    votes = spark.range(0, 20_000, 1, 1).selectExpr(
        "id div 2 vote_id", "id div 2 % 7 report_id", "1L voter_id", "'agree' vote_type")
    tasks = tr.distinct_votes(votes).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 10_000 and max(t["count"] for t in tasks) <= 500


def test_reports_are_tallied_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 500)
    votes = spark.range(0, 20_000, 1, 1).selectExpr("id vote_id", "id % 4000 report_id", "'agree' vote_type")
    reports = spark.range(0, 4000, 1, 1).selectExpr("id report_id", "id % 9 reporter_id")
    tasks = tr.report_tally(reports, votes).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("reports"), F.sum("agree_count").alias("votes")).collect()
    assert sum(t.votes for t in tasks) == 20_000 and max(t.reports for t in tasks) <= 200
