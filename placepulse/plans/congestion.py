"""Spatial jobs: geofence checks, the congestion summary and the views built on it.

Each function takes a session and the root folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse import schemas
from placepulse.operators import congestion as cg
from placepulse.operators import geofence as gf
from placepulse.operators import forecast, nearby, reviewers, weekly
from placepulse.operators.sampling import backfill_coordinates
from placepulse.operators.trust import trust_scores
from placepulse.operators.weather import latest_values
from placepulse.plans import inputs
from placepulse.session import run_concurrently, scratch_dir, stored
from placepulse.sources.tables import read_table, write_table


def summary(spark: SparkSession, root: str) -> DataFrame:
    """The congestion summary over the tables under ``root`` (weather optional)."""
    return cg.congestion_summary(inputs.reports(spark, root), inputs.locations(spark, root),
                                 inputs.weather_observations_or_none(spark, root))


def write_summary_and_audit(reports: DataFrame, locations: DataFrame, observations: DataFrame | None,
                            target_root: str) -> None:
    """Store both tables from one pass over the reports."""
    totals = stored(gf.cell_totals(reports, locations), "cell-totals")
    temps = None if observations is None else cg.hourly_temperature(observations)
    inside = totals.filter("report_count > 0")
    run_concurrently([
        lambda: write_table(cg.summary_from_totals(inside, locations, temps), target_root,
                            "congestion_hourly_summary"),
        lambda: write_table(gf.audit_from_totals(totals, locations), target_root, "geofence_audit")])


def build_congestion_summary(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Write congestion_hourly_summary and geofence_audit under ``target_root``, replacing them.

    Returns the written summary.
    """
    write_summary_and_audit(
        inputs.reports(spark, source_root), inputs.locations(spark, source_root),
        inputs.weather_observations_or_none(spark, source_root), target_root)
    return read_table(spark, target_root, "congestion_hourly_summary")


def congestion_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the summary in a fresh folder, and return it."""
    return build_congestion_summary(spark, root, scratch_dir(spark, "congestion_summary"))


def report_distances(spark: SparkSession, root: str) -> DataFrame:
    return gf.report_distances(inputs.reports(spark, root), inputs.locations(spark, root))


def geofenced_reports(spark: SparkSession, root: str) -> DataFrame:
    g = gf.geofenced_reports(inputs.reports(spark, root), inputs.locations(spark, root))
    return g.select("report_id", "location_id", "day_of_week", "hour", "reported_congestion",
                    "true_congestion", "distance_m")


def geofence_audit(spark: SparkSession, root: str) -> DataFrame:
    return gf.geofence_audit(inputs.reports(spark, root), inputs.locations(spark, root))


def hourly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return cg.hourly_temperature(inputs.weather_observations(spark, root))


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cg.weather_coverage(summary(spark, root))


def summary_preview(spark: SparkSession, root: str) -> DataFrame:
    return cg.summary_preview(summary(spark, root))


def congestion_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return cg.congestion_heatmap(summary(spark, root))


def location_bands(spark: SparkSession, root: str) -> DataFrame:
    return cg.location_bands(summary(spark, root), inputs.locations(spark, root))


def location_overview(spark: SparkSession, root: str) -> DataFrame:
    return cg.location_overview(summary(spark, root), inputs.locations(spark, root))


def congestion_extremes(spark: SparkSession, root: str) -> DataFrame:
    return cg.congestion_extremes(summary(spark, root))


def weather_congestion_correlation(spark: SparkSession, root: str) -> DataFrame:
    return cg.weather_congestion_correlation(summary(spark, root))


def weather_congestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of congestion with the temperature 0 to 3 hours earlier."""
    obs = inputs.weather_observations_or_none(spark, root)
    if obs is None:
        obs = spark.createDataFrame([], schemas.WEATHER_OBSERVATIONS)
    cells = cg.congestion_summary(inputs.reports(spark, root), inputs.locations(spark, root), None)
    return cg.weather_congestion_lag(cells, cg.hourly_temperature(obs))


def distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return gf.distance_quantiles(inputs.reports(spark, root), inputs.locations(spark, root))


def cell_distinct_reporters_approx(spark: SparkSession, root: str) -> DataFrame:
    return cg.cell_distinct_reporters(inputs.reports(spark, root), inputs.locations(spark, root))


def trust_weighted_congestion(spark: SparkSession, root: str) -> DataFrame:
    rep = inputs.reports(spark, root)
    scores = trust_scores(inputs.users(spark, root), rep, inputs.votes(spark, root))
    return cg.trust_weighted_congestion(rep, inputs.locations(spark, root), scores)


def facility_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    return weekly.facility_weekly_report(inputs.reports(spark, root), inputs.locations(spark, root))


def precipitation_effect(spark: SparkSession, root: str, nx: int = 69, ny: int = 90) -> DataFrame:
    """Effect of the precipitation type (PTY) in grid cell ``nx``, ``ny``, where the places lie."""
    values = latest_values(inputs.weather_observations(spark, root), inputs.weather_responses(spark, root), nx, ny, "PTY")
    return weekly.precipitation_effect(inputs.reports(spark, root), inputs.locations(spark, root),
                                       values.withColumnRenamed("obs_value", "precipitation"))


def report_place_matching(spark: SparkSession, root: str) -> DataFrame:
    return nearby.report_place_matching(inputs.reports(spark, root), inputs.locations(spark, root))


def quieter_alternatives(spark: SparkSession, root: str) -> DataFrame:
    locations = inputs.locations(spark, root)
    summary = stored(cg.congestion_summary(inputs.reports(spark, root), locations, None), "congestion-cells")
    return nearby.quieter_alternatives(summary, locations)


def nearby_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.nearby_reviewers(inputs.reports(spark, root), inputs.locations(spark, root), inputs.users(spark, root))


def run_forecast(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Store the forecast of the week after the last reports as ``congestion_forecast``.

    Returns forecasts for the last week itself, learned from the weeks before, beside the actual levels.
    """
    locations = inputs.locations(spark, source_root)
    levels = stored(forecast.daily_levels(inputs.reports(spark, source_root), locations), "daily-levels")
    last = levels.agg(F.trunc(F.max("report_date"), "week")).first()[0]
    week = forecast.week_of(locations, F.date_add(F.lit(last).cast("date"), 7))
    write_table(forecast.predict(levels, week), target_root, "congestion_forecast")
    latest = levels.filter(F.col("report_date") >= F.lit(last)).select(
        "location_id", "report_date", "hour", F.col("n").alias("report_count"), (F.col("total") / F.col("n")).alias("actual_level"))
    return forecast.predict(levels.filter(F.col("report_date") < F.lit(last)), latest)


def congestion_forecast(spark: SparkSession, root: str) -> DataFrame:
    return run_forecast(spark, root, scratch_dir(spark, "congestion_forecast"))


def run_congestion_analysis(spark: SparkSession, source_root: str, target_root: str,
                            seed: int = 42) -> DataFrame:
    """The whole spatial analysis, writing every table under ``target_root``.

    1. add and backfill report positions and weekdays, store reports;
    2. audit the geofences; 3. build the summary with temperature;
    4. report coverage.  Returns one row per stored table with its row count,
    plus the coverage figures.
    """
    loc = inputs.locations(spark, source_root)
    write_table(backfill_coordinates(inputs.reports(spark, source_root), loc, seed), target_root, "reports")
    rep = read_table(spark, target_root, "reports")
    obs = inputs.weather_observations_or_none(spark, source_root)
    write_summary_and_audit(rep, loc, obs, target_root)
    summ = read_table(spark, target_root, "congestion_hourly_summary")
    cov = cg.weather_coverage(summ)
    counts = None
    for name in ("reports", "geofence_audit", "congestion_hourly_summary"):
        one = read_table(spark, target_root, name).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    # The coverage side is a single-row global aggregate.
    return counts.crossJoin(cov)


def congestion_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    return run_congestion_analysis(spark, root, scratch_dir(spark, "congestion_analysis"))

