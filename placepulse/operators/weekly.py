"""Crowding of places over time: the weekly report and the effect of rain and snow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse.operators.geofence import inside_report_levels


def facility_weekly_report(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Per place and week (from Monday): reports, mean level, the week before, busiest hour.

    Only reports inside the fence of their place count.  ``previous_level`` is NULL unless the
    week directly before has a mean level.  Of equally busy hours the earliest is named.
    """
    week = F.trunc(F.col("reported_at").cast("date"), "week")
    level = F.col("reported_level")
    hours = (inside_report_levels(reports, locations, "reported_at")
             .groupBy("location_id", week.alias("week_start"), "hour")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(level).alias("total"), F.count(level).alias("known")))
    calmness = F.when(F.col("known") > 0, F.struct((-F.col("total") / F.col("known")).alias("k"), "hour"))
    weeks = hours.groupBy("location_id", "week_start").agg(
        F.sum("n").alias("report_count"),
        F.try_divide(F.sum("total"), F.sum("known")).alias("avg_level"),
        F.min(calmness)["hour"].alias("busiest_hour"))
    before = F.lag(F.struct("week_start", "avg_level")).over(Window.partitionBy("location_id").orderBy("week_start"))
    weeks = weeks.withColumn("_before", before)
    previous = F.when(F.col("_before.week_start") == F.date_sub("week_start", 7), F.col("_before.avg_level"))
    names = locations.select("location_id", F.col("name").alias("location_name"))
    return weeks.join(names, "location_id").select(
        "location_id", "week_start", "location_name", "report_count", "avg_level",
        previous.alias("previous_level"), "busiest_hour")


def precipitation_effect(reports: DataFrame, locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean level by place category and precipitation, beside what is usual at those places and hours.

    ``readings`` has one ``precipitation`` for each ``base_date`` and ``base_time``; a report
    takes that of the hour it was made in.
    """
    used = inside_report_levels(reports, locations, "reported_at").filter("reported_level is not null")
    used = used.withColumns({"base_date": F.date_format("reported_at", "yyyyMMdd"),
                             "base_time": F.date_format("reported_at", "HH'00'")})
    cells = (used.groupBy("location_id", "hour", "base_date", "base_time")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("reported_level").alias("total"))
             .join(readings.select("base_date", "base_time", "precipitation"), ["base_date", "base_time"], "left")
             .groupBy("location_id", "hour", "precipitation")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    slot = Window.partitionBy("location_id", "hour")
    usual = F.sum("total").over(slot) / F.sum("n").over(slot)
    return (cells.withColumn("usual", usual).join(locations.select("location_id", "category"), "location_id")
            .groupBy("category", "precipitation")
            .agg(F.sum("n").alias("report_count"), (F.sum("total") / F.sum("n")).alias("avg_level"),
                 (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_level")))
