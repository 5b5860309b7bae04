"""How crowded places will be: the usual level of the hour, moved by weekday and place.

Weekdays and places with few reports stay close to the usual level of the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.levels import clamp
from placepulse.operators.geofence import inside_report_levels

WEIGHT = 200  # reports that it takes to move a forecast half of the way


def daily_levels(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Reports with a valid level made inside fences: ``n`` and ``total`` per place, date and hour."""
    used = inside_report_levels(reports, locations, "reported_at").filter("reported_level is not null")
    return (used.groupBy("location_id", F.col("reported_at").cast("date").alias("report_date"), "hour")
            .agg(F.count("*").alias("n"), F.sum("reported_level").alias("total")))


def _mean() -> Column:
    return F.sum("total") / F.sum("n")


def predict(learned: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (location_id, report_date, hour, ...) with ``predicted_level``, from 1 to 3.

    ``learned`` has the columns of ``daily_levels``.  Hours never seen take the mean of all
    reports; without any reports the forecast is null.
    """
    weekday = F.weekday("report_date").alias("weekday")
    hours = learned.groupBy("hour").agg(_mean().alias("usual"))
    left = learned.join(F.broadcast(hours), "hour").withColumn("left", F.col("total") - F.col("n") * F.col("usual"))
    moved = F.sum("left") / (F.sum("n") + WEIGHT)
    slots = left.groupBy(weekday, "hour").agg(moved.alias("by_slot"))
    places = left.groupBy("location_id").agg(moved.alias("by_place"))
    # The mean of all is a single row; hours and slots have 24 and 168.
    found = (wanted.withColumn("weekday", weekday).crossJoin(learned.agg(_mean().alias("mean")))
             .join(F.broadcast(hours), "hour", "left").join(F.broadcast(slots), ["weekday", "hour"], "left")
             .join(places, "location_id", "left"))
    level = F.coalesce("usual", "mean") + F.coalesce("by_slot", F.lit(0.0)) + F.coalesce("by_place", F.lit(0.0))
    return found.select(*wanted.columns, clamp(level, 1.0, 3.0).alias("predicted_level"))


def week_of(locations: DataFrame, monday: Column) -> DataFrame:
    """Every place, date and hour of the week that starts on ``monday``; none if that is null."""
    days = F.explode(F.transform(F.sequence(F.lit(0), F.lit(6)), lambda d: F.date_add(monday, d)))
    return (locations.select("location_id").distinct().select("location_id", days.alias("report_date"))
            .filter("report_date is not null")
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour")))
