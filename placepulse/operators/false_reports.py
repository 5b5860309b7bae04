"""How likely each report is false, learned from reports whose true level is known.

Voters who were right about known reports weigh more, and those who were mostly wrong count the
other way.  Authors bring their own record.  Reports are dealt into folds, and what is learned
for a report leaves its whole fold out, so its own true level never reaches its estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.functions.levels import level_code
from placepulse.operators.trust import AGREE, DISAGREE, once_each
from placepulse.session import stored

FOLDS = 20
WEIGHT = 4  # votes or reports that the common rate counts for in a user's own


def _odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def _rates(judged: DataFrame, user: str, hit: str) -> DataFrame:
    """Per ``user`` and fold: the share of ``hit`` among the user's judged rows in all other folds.

    It leans towards the share of all users.  ``hit`` is null where nothing is known.
    """
    sums = judged.groupBy(user, "fold").agg(F.count(hit).alias("n"), F.count_if(hit).alias("hits"))
    every = Window.partitionBy(user)
    others = sums.select(user, "fold", *[(F.sum(c).over(every) - F.col(c)).alias(c) for c in ("n", "hits")])
    folds = judged.groupBy("fold").agg(F.count(hit).alias("n"), F.count_if(hit).alias("hits"))
    whole = Window.partitionBy(F.lit(0))  # one row for each fold
    common = folds.select("fold", ((F.sum("hits").over(whole) - F.col("hits") + 1)
                                   / (F.sum("n").over(whole) - F.col("n") + 2)).alias("common"))
    rate = (F.col("hits") + WEIGHT * F.col("common")) / (F.col("n") + WEIGHT)
    return others.join(F.broadcast(common), "fold").select(user, "fold", rate.alias("rate"))


def false_probabilities(reports: DataFrame, votes: DataFrame) -> DataFrame:
    """``false_probability`` of every report with a valid level, with or without votes.

    Without any known report every estimate is one half.
    """
    level, true = level_code("reported_congestion"), level_code("true_congestion")
    judged = stored(reports.filter(level.isNotNull())
                    .select("report_id", "reporter_id", (level != true).alias("false")).distinct()
                    .withColumn("fold", F.pmod(F.xxhash64("report_id"), F.lit(FOLDS)).cast("int")), "judged-reports")
    counted = once_each(votes.filter(F.col("vote_type").isin(AGREE, DISAGREE)).select(
        "vote_id", "report_id", "voter_id", (F.col("vote_type") == DISAGREE).alias("disagrees")), "vote_id")
    cast = stored(counted.join(judged, "report_id").select(
        "report_id", "voter_id", "fold", "disagrees", (F.col("disagrees") == F.col("false")).alias("right")), "judged-votes")
    says = F.when(F.col("disagrees"), 1).otherwise(-1) * _odds(F.col("rate"))
    heard = cast.join(_rates(cast, "voter_id", "right"), ["voter_id", "fold"]).groupBy("report_id").agg(F.sum(says).alias("votes"))
    odds = _odds(F.col("rate")) + F.coalesce("votes", F.lit(0.0))
    return (judged.join(_rates(judged, "reporter_id", "false"), ["reporter_id", "fold"]).join(heard, "report_id", "left")
            .select("report_id", (1 / (1 + F.exp(-odds))).alias("false_probability")))
