"""Reporter trust scores from peer votes, and the disagree-threshold sweep.

A report with ``a`` agree and ``d`` disagree votes moves its author's score by
``a * agree_increment - max(0, d - T)``.  A user's score is ``base`` plus the
sum over their reports, clamped to [floor, ceiling] once at the end.

Plan shape: votes are de-duplicated by vote_id and tallied per report once
(shares of a report's votes are counted apart, which absorbs hot reports),
joined to their reports, and reduced per reporter with all thresholds as
columns of the same aggregation, so thresholds never multiply the rows that
cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.levels import clamp, is_peak
from placepulse.functions.stats import pearson_from_moments
from placepulse.operators.geofence import distinct_reports

AGREE, DISAGREE = "agree", "disagree"
THRESHOLDS = list(range(1, 11))
POLICY_THRESHOLD = 3
BASE_SCORE, FLOOR, CEILING = 50, 0, 100
ROWS_PER_TASK = 500_000


def distinct_votes(votes: DataFrame) -> DataFrame:
    """One row per vote_id (rows sharing a vote_id are copies, so ``distinct`` is exact)."""
    return once_each(votes.select("vote_id", "report_id", "voter_id", "vote_type"), "vote_id")


def once_each(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, dealt out by ``key`` to tasks of about ROWS_PER_TASK rows first.

    Few rows are copies, so a table of the distinct ones takes memory for nearly every row that a
    task reads.  Files pack many millions of votes, so the size of a task is set by rows here.
    """
    return rows.repartition(tasks_for(rows), key).distinct()


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks that get about ROWS_PER_TASK of ``rows`` each, or fewer."""
    return max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)


def report_tally(reports: DataFrame, votes: DataFrame, *extra: str) -> DataFrame:
    """(report_id, reporter_id, agree_count, disagree_count, *extra) per report in both tables.

    Only vote_type exactly 'agree' or 'disagree' counts; other values give zero
    counts but the report still gets a row.  Votes are reduced to fixed-width
    rows before they are de-duplicated.  ``extra`` names further report columns
    to carry along.

    Every step is dealt out to tasks by the number of votes and reports, so
    that a task takes the same memory for any number of them.
    """
    kind = (F.when(F.col("vote_type") == AGREE, 1)
            .when(F.col("vote_type") == DISAGREE, 2).otherwise(0).cast("byte"))
    tasks = max(tasks_for(votes), tasks_for(reports))
    share = F.pmod(F.xxhash64("vote_id"), F.lit(tasks)).cast("int")
    v = votes.select("vote_id", "report_id", kind.alias("kind"), share.alias("share"))
    shares = (v.repartition(tasks, "report_id", "share").distinct().groupBy("report_id", "share")
              .agg(F.count_if(F.col("kind") == 1).alias("agrees"),
                   F.count_if(F.col("kind") == 2).alias("disagrees")))
    tally = (shares.select("report_id", "agrees", "disagrees").repartition(tasks, "report_id").groupBy("report_id")
             .agg(F.sum("agrees").alias("agree_count"), F.sum("disagrees").alias("disagree_count")))
    r = distinct_reports(reports.select("report_id", "reporter_id", *extra).repartition(tasks, "report_id"),
                         "reporter_id", *extra)
    return tally.join(r, "report_id").select("report_id", "reporter_id", "agree_count",
                                             "disagree_count", *extra)


def counted_tally(reports: DataFrame, votes: DataFrame, *extra: str) -> DataFrame:
    """The tally restricted to reports with at least one counted vote."""
    return report_tally(reports, votes, *extra).filter(
        (F.col("agree_count") + F.col("disagree_count")) > 0)


def score_effect(agree, disagree, threshold, agree_increment: int = 1):
    """One report's effect on its author's score."""
    return (F.col(agree) * agree_increment
            - F.greatest(F.lit(0), F.col(disagree) - F.lit(threshold))).cast("long")


def vote_tally(reports: DataFrame, votes: DataFrame, threshold: int = POLICY_THRESHOLD) -> DataFrame:
    """Agree and disagree counts per voted report and its effect at ``threshold``."""
    t = report_tally(reports, votes)
    return t.select("report_id", "reporter_id", "agree_count", "disagree_count",
                    score_effect("agree_count", "disagree_count", threshold).alias("score_effect"))


def reporter_sums(tally: DataFrame, thresholds=THRESHOLDS, group_cols=(),
                  weight: str | None = None) -> DataFrame:
    """Per (group, reporter): report count, agree sum and one penalty sum per threshold.

    ``weight`` names an optional copies column (bootstrap replicates).
    """
    w = F.col(weight) if weight else F.lit(1)
    d = F.col("disagree_count")
    aggs = [F.sum(w).cast("long").alias("voted_reports"),
            F.sum(F.col("agree_count") * w).cast("long").alias("agree_sum")]
    aggs += [F.sum(F.greatest(F.lit(0), d - F.lit(t)) * w).cast("long").alias(f"pen_{t}")
             for t in thresholds]
    return tally.groupBy(*group_cols, "reporter_id").agg(*aggs)


def _score(agree_sum, penalty, base=BASE_SCORE, floor=FLOOR, ceiling=CEILING):
    raw = F.lit(base) + F.coalesce(agree_sum - penalty, F.lit(0))
    return clamp(raw, floor, ceiling).cast("long")


def trust_scores(users: DataFrame, reports: DataFrame, votes: DataFrame,
                 threshold: int = POLICY_THRESHOLD) -> DataFrame:
    """(user_id, trust_score, raw_score, voted_reports) for every user."""
    return trust_scores_from_tally(users, counted_tally(reports, votes), threshold)


def trust_scores_from_tally(users: DataFrame, tally: DataFrame,
                            threshold: int = POLICY_THRESHOLD) -> DataFrame:
    """Scores from a per-report tally (reporter_id, agree_count, disagree_count) of counted votes."""
    tally = tally.filter((F.col("agree_count") + F.col("disagree_count")) > 0)
    sums = reporter_sums(tally, [threshold])
    u = users.select("user_id").join(
        sums.withColumnRenamed("reporter_id", "user_id"), "user_id", "left")
    raw = (F.lit(BASE_SCORE) + F.coalesce(F.col("agree_sum") - F.col(f"pen_{threshold}"),
                                          F.lit(0))).cast("long")
    return u.select("user_id", clamp(raw, FLOOR, CEILING).cast("long").alias("trust_score"),
                    raw.alias("raw_score"),
                    F.coalesce(F.col("voted_reports"), F.lit(0)).cast("long").alias("voted_reports"))


def refresh_user_trust(users: DataFrame, reports: DataFrame, votes: DataFrame,
                       threshold: int = POLICY_THRESHOLD) -> DataFrame:
    """The users table with trust_score recomputed from the current votes."""
    s = trust_scores(users, reports, votes, threshold).select(
        "user_id", F.col("trust_score").alias("_new"))
    return users.join(s, "user_id", "left").select(
        "user_id", "true_accuracy", F.coalesce("_new", F.lit(BASE_SCORE)).cast("long").alias("trust_score"))


def _stack_thresholds(df: DataFrame, keep: list[str], thresholds, value_of) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(t).cast("long").alias("threshold"),
                              value_of(t).alias("v")) for t in thresholds])
    return df.select(*keep, F.explode(rows).alias("_x")).select(
        *keep, "_x.threshold", F.col("_x.v"))


def trust_scores_by_threshold(users: DataFrame, reports: DataFrame, votes: DataFrame,
                              thresholds=THRESHOLDS) -> DataFrame:
    """Trust score of every user at each threshold, long format."""
    sums = reporter_sums(counted_tally(reports, votes), thresholds)
    u = users.select("user_id").join(
        sums.withColumnRenamed("reporter_id", "user_id"), "user_id", "left")
    out = _stack_thresholds(u, ["user_id"], thresholds,
                            lambda t: _score(F.col("agree_sum"), F.col(f"pen_{t}")))
    return out.withColumnRenamed("v", "trust_score")


def _user_moments(users: DataFrame) -> DataFrame:
    """Count, sums and constancy of true_accuracy over users that have one (one row)."""
    y = F.col("true_accuracy")
    return (users.filter(y.isNotNull())
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum(y).alias("sy"),
                 F.sum(y * y).alias("syy"), (F.min(y) == F.max(y)).alias("y_const")))


def sweep_correlations(sums: DataFrame, users: DataFrame, group_cols: list[str],
                       groups: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Pearson correlation of score and true_accuracy per (group, threshold).

    Every user with a known accuracy takes part in every group, scoring the
    base when they have no voted report there.  Scores are shifted by the base
    so that those users add nothing to the sums; the correlation then needs
    sums only over users with reports, plus one row of global moments, and no
    users-by-groups product is built.  ``groups`` lists the groups to report.
    """
    acc = users.filter(F.col("true_accuracy").isNotNull()).select(
        F.col("user_id").alias("reporter_id"), F.col("true_accuracy").alias("y"))
    j = sums.join(acc, "reporter_id")
    aggs = [F.count(F.lit(1)).alias("n_active")]
    for t in thresholds:
        x = (_score(F.col("agree_sum"), F.col(f"pen_{t}")) - BASE_SCORE).cast("double")
        aggs += [F.sum(x).alias(f"sx_{t}"), F.sum(x * x).alias(f"sxx_{t}"),
                 F.sum(x * F.col("y")).alias(f"sxy_{t}"),
                 F.min(x).alias(f"mn_{t}"), F.max(x).alias(f"mx_{t}")]
    per_group = j.groupBy(*group_cols).agg(*aggs)
    per_group = groups.join(per_group, group_cols, "left")
    g = F.broadcast(_user_moments(users))   # one-row aggregate
    both = per_group.crossJoin(g)

    def corr(t):
        n_active = F.coalesce(F.col("n_active"), F.lit(0))
        mn, mx = F.col(f"mn_{t}"), F.col(f"mx_{t}")
        all_active = n_active == F.col("n_users")
        x_const = F.when(n_active == 0, True).when(
            all_active, mn == mx).otherwise((mn == 0) & (mx == 0))
        return F.struct(
            pearson_from_moments(F.col("n_users"), F.coalesce(F.col(f"sx_{t}"), F.lit(0.0)),
                                 F.coalesce(F.col(f"sxx_{t}"), F.lit(0.0)), F.col("sy"),
                                 F.col("syy"), F.coalesce(F.col(f"sxy_{t}"), F.lit(0.0)),
                                 x_const, F.coalesce(F.col("y_const"), F.lit(True))
                                 ).alias("pearson_corr"),
            F.col("n_users").cast("long").alias("n_users"))

    out = _stack_thresholds(both, list(group_cols), thresholds, corr)
    return out.select(*group_cols, "threshold", "v.pearson_corr", "v.n_users")


def threshold_sweep(users: DataFrame, reports: DataFrame, votes: DataFrame,
                    thresholds=THRESHOLDS, seed: int = 0) -> DataFrame:
    """(seed, threshold, pearson_corr, n_users) for the data as given (replicate ``seed``)."""
    sums = reporter_sums(counted_tally(reports, votes), thresholds).withColumn(
        "seed", F.lit(seed).cast("long"))
    groups = users.sparkSession.range(1).select(F.lit(seed).cast("long").alias("seed"))
    return sweep_correlations(sums, users, ["seed"], groups, thresholds)


def summarize_sweep(results: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the correlation across replicates, per threshold."""
    return (results.groupBy(F.col("threshold").cast("int").alias("threshold"))
            .agg(F.avg("pearson_corr").alias("mean_corr"),
                 F.stddev_samp("pearson_corr").alias("std_corr")))


def best_threshold(summary: DataFrame, policy_threshold: int = POLICY_THRESHOLD) -> DataFrame:
    """Threshold with the highest mean correlation (ties to the lowest) and its uplift (one row)."""
    s = summary.filter(F.col("mean_corr").isNotNull())
    best = F.min(F.struct((-F.col("mean_corr")).alias("_k"), F.col("threshold"),
                          F.col("mean_corr"), F.col("std_corr")))
    policy = F.max(F.when(F.col("threshold") == policy_threshold, F.col("mean_corr")))
    one = s.agg(best.alias("b"), policy.alias("policy_mean_corr"))
    b = F.col("b.mean_corr")
    p = F.col("policy_mean_corr")
    uplift = F.when(p != 0, (b - p) / p * 100)
    return one.select(F.col("b.threshold").cast("int").alias("best_threshold"),
                      b.alias("best_mean_corr"), p.alias("policy_mean_corr"),
                      uplift.alias("uplift_pct"),
                      (b - F.col("b.std_corr")).alias("lower"),
                      (b + F.col("b.std_corr")).alias("upper"))


def flat_policy_scores(users: DataFrame, reports: DataFrame, votes: DataFrame,
                       min_disagrees: int = 3) -> DataFrame:
    """Deployed flat policy: 0 minus one per report with at least ``min_disagrees`` disagrees."""
    t = report_tally(reports, votes).filter(F.col("disagree_count") >= min_disagrees)
    per = t.groupBy(F.col("reporter_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("flagged"))
    u = users.select("user_id").join(per, "user_id", "left")
    flagged = F.coalesce(F.col("flagged"), F.lit(0)).cast("long")
    return u.select("user_id", flagged.alias("flagged_reports"), (-flagged).alias("flat_score"))


def category_threshold_sweep(users: DataFrame, reports: DataFrame, votes: DataFrame,
                             locations: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Threshold sweep per place category; every user enters every category's correlation."""
    cats = locations.filter(F.col("category").isNotNull()).select("location_id", "category")
    t = counted_tally(reports, votes, "location_id").join(cats, "location_id")
    sums = reporter_sums(t, thresholds, ["category"])
    groups = cats.select("category").distinct()
    return sweep_correlations(sums, users, ["category"], groups, thresholds)


def votes_with_voter(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct votes by known users, with the voter's true accuracy."""
    u = users.select(F.col("user_id").alias("voter_id"),
                     F.col("true_accuracy").alias("voter_accuracy"))
    return distinct_votes(votes).join(u, "voter_id").select(
        "vote_id", "report_id", "voter_id", "vote_type", "voter_accuracy")


def report_flags(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct reports by known users: peak-hour flag, exact-match accuracy flag, reporter accuracy."""
    r = distinct_reports(reports, "reporter_id", "hour", "reported_congestion", "true_congestion")
    u = users.select(F.col("user_id").alias("reporter_id"),
                     F.col("true_accuracy").alias("reporter_accuracy"))
    return r.join(u, "reporter_id").select(
        "report_id", "reporter_id", "hour", is_peak("hour").alias("is_peak"),
        (F.col("reported_congestion") == F.col("true_congestion")).alias("is_accurate"),
        "reporter_accuracy")
