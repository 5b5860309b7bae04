"""Report-to-place distances and geofence membership.

A report is tested only against the place its ``location_id`` names, even
where fences overlap, so the join is an equi-join on the place id followed by
a distance filter; no spatial index or pairwise search is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.geo import distance_m, within
from placepulse.functions.levels import level_code


def distinct_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per report_id (rows sharing a report_id are copies), with ``columns``.

    Rows that share a report_id are identical, so ``distinct`` over the
    projection is exact; it plans as a hash aggregate on the projected
    columns, whereas ``dropDuplicates`` would keep text columns in a
    sort-based ``first()`` aggregate.
    """
    cols = ["report_id"] + [c for c in columns if c != "report_id"]
    return reports.select(*cols).distinct()


def _places(locations: DataFrame, *extra: str) -> DataFrame:
    return locations.select("location_id", F.col("geom").alias("place_geom"),
                            "geofence_radius_m", *extra)


def with_place_distance(reports: DataFrame, locations: DataFrame, *place_columns: str) -> DataFrame:
    """Join reports to the place they name (inner) and add ``distance_m`` and ``inside``.

    ``inside`` is true when both points and the radius are known and the
    distance is at most the radius; otherwise false.
    """
    joined = reports.join(_places(locations, *place_columns), "location_id")
    dist = distance_m(F.col("report_geom"), F.col("place_geom"))
    inside = within(F.col("report_geom"), F.col("place_geom"), F.col("geofence_radius_m"))
    return joined.withColumn("distance_m", dist).withColumn("inside", inside)


def report_distances(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Distance of each distinct report to the centre of its named place, and fence membership."""
    r = distinct_reports(reports, "location_id", "report_geom")
    return with_place_distance(r, locations).select(
        "report_id", "location_id", "distance_m", "inside")


def geofenced_reports(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct reports made inside the geofence of the place they name.

    The distance filter runs before de-duplication so that only inside
    reports cross the shuffle on report_id.
    """
    cols = ["report_id", "reporter_id", "location_id", "day_of_week", "hour",
            "reported_congestion", "true_congestion", "report_geom"]
    inside = (with_place_distance(reports.select(*cols), locations)
              .filter(F.col("inside")))
    return inside.select(
        "report_id", "reporter_id", "location_id", "day_of_week", "hour",
        "reported_congestion", "true_congestion", "distance_m").distinct()


def inside_report_levels(reports: DataFrame, locations: DataFrame, *extra: str) -> DataFrame:
    """Distinct inside reports as fixed-width rows: cell key, the two level codes, ``extra``.

    The narrow projection keeps the de-duplication shuffle small.
    """
    cols = ["report_id", "location_id", "day_of_week", "hour",
            "reported_congestion", "true_congestion", "report_geom", *extra]
    inside = (with_place_distance(reports.select(*cols), locations)
              .filter(F.col("inside")))
    return inside.select(
        "report_id", "location_id", "day_of_week", "hour",
        level_code("reported_congestion").alias("reported_level"),
        level_code("true_congestion").alias("true_level"), *extra).distinct()


def cell_totals(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Per place, weekday and hour: all that the summary and the audit need, in one pass.

    Counts, level totals and distance totals add up over cells and batches.
    """
    levels = reports.select(
        "report_id", "location_id", "day_of_week", "hour", "report_geom",
        level_code("reported_congestion").alias("rep"), level_code("true_congestion").alias("tru")).distinct()
    placed = with_place_distance(levels, locations)
    rep, tru = F.when(F.col("inside"), F.col("rep")), F.when(F.col("inside"), F.col("tru"))
    return placed.groupBy("location_id", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("all_reports"), F.count_if(F.col("inside")).alias("report_count"),
        F.sum(rep).cast("long").alias("reported_total"), F.count(rep).alias("reported_known"),
        F.sum(tru).cast("long").alias("true_total"), F.count(tru).alias("true_known"),
        F.sum("distance_m").alias("distance_total"), F.count("distance_m").alias("distance_known"))


def audit_from_totals(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """The geofence audit from ``cell_totals``."""
    places = locations.select("location_id", "name", "geofence_radius_m")
    return (totals.join(places, "location_id").groupBy("name", "geofence_radius_m")
            .agg(F.sum("all_reports").alias("total_reports"), F.sum("report_count").alias("within_geofence"),
                 F.round(F.try_divide(F.sum("distance_total"), F.sum("distance_known")), 1).alias("avg_distance_m")))


def geofence_audit(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Per (place name, radius): reports naming it, reports inside, mean distance to 1 decimal.

    Places that share both name and radius merge into one row.  Reports with
    no position count in the total only.
    """
    r = distinct_reports(reports, "location_id", "report_geom")
    d = with_place_distance(r, locations, "name")
    return (d.groupBy("name", "geofence_radius_m")
            .agg(F.count(F.lit(1)).alias("total_reports"),
                 F.count_if(F.col("inside")).alias("within_geofence"),
                 F.round(F.avg("distance_m"), 1).alias("avg_distance_m")))


def distance_quantiles(reports: DataFrame, locations: DataFrame,
                       quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate distance quantiles per place from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per place and merges partial
    summaries, so a place holding a large share of reports does not gather its
    rows into one task.  Rank error is at most n / accuracy.
    """
    r = distinct_reports(reports, "location_id", "report_geom")
    d = with_place_distance(r, locations).filter(F.col("distance_m").isNotNull())
    q = F.percentile_approx("distance_m", list(quantiles), accuracy)
    agg = d.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_reports"), q.alias("q"))
    names = ["p50_m", "p90_m", "p99_m"]
    return agg.select("location_id", "n_reports",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
