"""Structured Streaming versions of the congestion summary, trust scores and weather ingest.

Each job reads its feed incrementally with a declared schema, keeps progress
in a checkpoint, and after every micro-batch writes what changed into the
table of the current state.  No watermark is set: rows count however late
they come, so what tells a row that lands again is kept for the life of the
stream.  For votes that is a table, since their number is beyond the memory of
the executors.  What is written are current values, never differences, so a
batch replayed after a failure writes the same again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse import schemas
from placepulse.functions.levels import level_code
from placepulse.operators import congestion as cg
from placepulse.operators import geofence as gf
from placepulse.operators import trust as tr
from placepulse.operators import weather as wx
from placepulse.plans.weather import update_days
from placepulse.session import stored
from placepulse.sources.tables import read_table, read_table_or_none, replace_rows, table_exists, write_table
from placepulse.sources.versions import remove_old


def read_feed(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None):
    """Incremental reader of Parquet files landing at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def congestion_summary_stream(spark: SparkSession, reports_source: str, locations: DataFrame,
                              observations: DataFrame | None, target_root: str, checkpoint: str,
                              available_now: bool = True, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None):
    """Maintain congestion_hourly_summary under ``target_root`` from a report feed.

    Inside reports are de-duplicated by report_id in the state store, and the
    cell totals (counts and level sums) are kept by a streaming aggregation;
    means are recomputed from the totals every batch.  The complete cell table
    (bounded by places x weekdays x hours) is rewritten after each batch.
    """
    feed = read_feed(spark, reports_source, schemas.REPORTS, max_files_per_trigger)
    cols = ["report_id", "reporter_id", "location_id", "day_of_week", "hour",
            "reported_congestion", "true_congestion", "report_geom"]
    inside = (gf.with_place_distance(feed.select(*cols), locations)
              .filter(F.col("inside"))
              .select("report_id", "location_id", "day_of_week", "hour",
                      level_code("reported_congestion").alias("reported_level"),
                      level_code("true_congestion").alias("true_level"))
              .dropDuplicates(["report_id"]))
    totals = cg.cell_totals(inside)
    temps = cg.hourly_temperature(observations) if observations is not None else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(cg.summary_from_totals(batch, locations, temps), target_root,
                    "congestion_hourly_summary")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now, processing_time)


def add_votes(ballots: DataFrame, target_root: str) -> DataFrame:
    """Store new ``ballots`` (vote_id, report_id, agrees); return the tally of each report they are on.

    ``counted_votes`` under ``target_root`` holds every vote once, so a vote that lands again
    takes its own place there.  Tallies are taken from that table and cover all batches.
    """
    s = ballots.sparkSession
    later = table_exists(s, target_root, "counted_votes")
    replace_rows(tr.once_each(ballots, "vote_id"), target_root, "counted_votes", "vote_id")
    votes = read_table(s, target_root, "counted_votes")
    if later:
        votes = votes.join(ballots.select("report_id"), "report_id", "left_semi")
    return votes.groupBy("report_id").agg(F.count_if("agrees").alias("agree_votes"),
                                          F.count_if(~F.col("agrees")).alias("disagree_votes"))


def trust_scores_stream(spark: SparkSession, votes_source: str, reports: DataFrame,
                        users: DataFrame, target_root: str, checkpoint: str,
                        threshold: int = tr.POLICY_THRESHOLD, available_now: bool = True,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None, keep_s: float = 3600):
    """Maintain trust scores under ``target_root`` from a vote feed.

    A batch stores its votes, the new tally of each report that got votes and the scores of
    the reports' authors, and no other rows.  These are whole values, not differences, so a
    replayed batch changes nothing.  All scores are written when the stream starts on new
    ``users``.  The votes are kept under ``target_root``: a new folder needs a new checkpoint.
    """
    feed = read_feed(spark, votes_source, schemas.VOTES, max_files_per_trigger)
    counted = feed.filter(F.col("vote_type").isin(tr.AGREE, tr.DISAGREE)).select(
        "vote_id", "report_id", (F.col("vote_type") == tr.AGREE).alias("agrees"))
    authors = gf.distinct_reports(reports, "reporter_id")

    def scores(s: SparkSession, who: DataFrame) -> DataFrame:
        tallies = read_table(s, target_root, "report_tallies")
        theirs = authors.join(who.select(F.col("user_id").alias("reporter_id")), "reporter_id", "left_semi")
        return tr.trust_scores_from_tally(who, tallies.join(theirs, "report_id"), threshold).select("user_id", "trust_score")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        changed = stored(add_votes(batch, target_root).toDF("report_id", "agree_count", "disagree_count"), "changed-tallies")
        replace_rows(changed, target_root, "report_tallies", "report_id")
        if table_exists(s, target_root, "trust_scores"):
            moved = authors.join(changed, "report_id", "left_semi").select(F.col("reporter_id").alias("user_id"))
            replace_rows(scores(s, users.join(moved, "user_id", "left_semi")), target_root, "trust_scores", "user_id")
        else:
            write_table(scores(s, users), target_root, "trust_scores")
        for name in ("counted_votes", "report_tallies", "trust_scores"):
            remove_old(s, target_root, name, age_s=keep_s)

    before = read_table_or_none(spark, target_root, "trust_scores")
    if before is not None:
        known, now = before.select("user_id"), users.select("user_id")
        if not (known.exceptAll(now).isEmpty() and now.exceptAll(known).isEmpty()):
            write_table(scores(spark, users), target_root, "trust_scores")
    writer = counted.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now, processing_time)


def live_place_status(spark: SparkSession, reports_source: str, votes_source: str, locations: DataFrame,
                      target_root: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None,
                      keep_s: float = 3600):
    """Maintain each place's latest report and its votes under ``target_root`` from both feeds.

    One stream reads both, so one checkpoint covers them.  The latest inside report of each place,
    all votes and the tally of each report are kept under ``target_root``: a new folder needs a new
    checkpoint.  A batch stores those that changed and the status of the places they belong to.
    These are whole values, so a replayed batch changes nothing.
    """
    filed = read_feed(spark, reports_source, schemas.REPORTS, max_files_per_trigger)
    cast = read_feed(spark, votes_source, schemas.VOTES, max_files_per_trigger)
    inside = gf.with_place_distance(
        filed.select("report_id", "location_id", "reported_at", "reported_congestion", "report_geom"), locations)
    places = inside.filter(F.col("inside") & level_code("reported_congestion").isNotNull()).select(
        "location_id", "report_id", "reported_at", F.col("reported_congestion").alias("level"))
    ballots = cast.filter(F.col("vote_type").isin(tr.AGREE, tr.DISAGREE)).select(
        "vote_id", "report_id", (F.col("vote_type") == tr.AGREE).alias("agrees"))
    arrived = places.unionByName(ballots, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = stored(batch, "new-reports-and-votes")
        filed = new.filter("location_id is not null").select("location_id", "report_id", "reported_at", "level")
        before = read_table_or_none(s, target_root, "latest_reports")
        if before is not None:
            filed = filed.unionByName(before.join(filed, "location_id", "left_semi"))
        shown = stored(filed.groupBy("location_id").agg(F.max(F.struct("reported_at", "report_id", "level")).alias("_latest"))
                       .select("location_id", "_latest.*"), "changed-places")
        tallies = stored(add_votes(new.filter("vote_id is not null").select("vote_id", "report_id", "agrees"), target_root),
                         "changed-tallies")
        replace_rows(shown, target_root, "latest_reports", "location_id")
        replace_rows(tallies, target_root, "latest_votes", "report_id")
        latest_reports = read_table(s, target_root, "latest_reports")
        places = shown.select("location_id").union(
            latest_reports.join(tallies, "report_id", "left_semi").select("location_id")).distinct()
        status = latest_reports.join(places, "location_id", "left_semi").join(
            read_table(s, target_root, "latest_votes"), "report_id", "left")
        replace_rows(status.select("location_id", "report_id", "reported_at", "level",
                                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("agree_votes", "disagree_votes")]),
                     target_root, "live_place_status", "location_id")
        for name in ("counted_votes", "latest_reports", "latest_votes", "live_place_status"):
            remove_old(s, target_root, name, age_s=keep_s)

    writer = arrived.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now, processing_time)


def weather_stream_ingest(spark: SparkSession, responses_source: str | DataFrame, initial: DataFrame,
                          target_root: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None, keep_s: float = 3600):
    """Ingest landing weather responses into the observation table under ``target_root``.

    Responses come from a folder, or from any stream of them, such as that of the service itself.
    The first batch stores ``initial``; every batch then replaces the days that it has
    readings for and leaves all others alone.  The latest fetch wins whatever the order, and
    a replayed batch finds its readings in place, so the table ends up as a batch ingest of
    all responses leaves it.  Rejects go to a quarantine log under the batch id.  Versions
    that the stream has replaced are removed after ``keep_s`` seconds.
    """
    feed = responses_source if isinstance(responses_source, DataFrame) else read_feed(
        spark, responses_source, schemas.WEATHER_RESPONSES, max_files_per_trigger)
    base = target_root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if not table_exists(s, base, "weather_observations"):
            write_table(initial, base, "weather_observations")
        wx.quarantine(batch).write.mode("overwrite").parquet(f"{base}/_rejects_log/batch_id={batch_id}")
        update_days(s, wx.weather_readings(batch), base)
        remove_old(s, base, "weather_observations", age_s=keep_s)

    writer = feed.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now, processing_time)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_observations(spark: SparkSession, target_root: str, initial: DataFrame) -> DataFrame:
    """The observation table as ``weather_stream_ingest`` has left it."""
    found = read_table_or_none(spark, target_root, "weather_observations")
    return initial if found is None else found


def quarantined_responses(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Distinct rejected responses logged by ``weather_stream_ingest``."""
    log = _read_or_none(spark, f"{target_root.rstrip('/')}/_rejects_log")
    return None if log is None else log.drop("batch_id").distinct()


def summary_table(spark: SparkSession, target_root: str) -> DataFrame:
    return read_table(spark, target_root, "congestion_hourly_summary")
