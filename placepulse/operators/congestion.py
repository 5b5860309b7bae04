"""Geofenced congestion summary by place, weekday and hour, and the views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.levels import exact_mean_2dp, half_up_ratio_cents
from placepulse.functions.stats import pearson
from placepulse.operators.geofence import inside_report_levels
from placepulse.operators.weather import hourly_measure

CELL = ["location_id", "day_of_week", "hour"]


def hourly_temperature(observations: DataFrame, measure: str = "T1H") -> DataFrame:
    """Mean of one measure (air temperature by default) per hour of day, all dates and cells."""
    return hourly_measure(observations, measure).select(
        "hour", "n_readings", F.col("mean_value").alias("avg_temp_c"))


def cell_totals(inside: DataFrame) -> DataFrame:
    """Per cell of ``inside_report_levels`` rows: report count and the level totals and counts.

    Totals, not means, are kept so that they can be added across batches.
    """
    rep = F.col("reported_level")
    tru = F.col("true_level")
    return (inside.groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.sum(rep).cast("long").alias("reported_total"),
                 F.count(rep).alias("reported_known"),
                 F.sum(tru).cast("long").alias("true_total"),
                 F.count(tru).alias("true_known")))


def summary_from_totals(totals: DataFrame, locations: DataFrame,
                        temperatures: DataFrame | None) -> DataFrame:
    """Turn cell totals into the summary table: names, exact rounded means, temperature."""
    places = locations.select("location_id", F.col("name").alias("location_name"), "category")
    cells = totals.join(places, "location_id")
    cells = cells.select(
        "location_id", "location_name", "category",
        F.col("day_of_week").cast("short").alias("day_of_week"),
        F.col("hour").cast("long").alias("hour"),
        F.col("report_count").cast("long").alias("report_count"),
        exact_mean_2dp("reported_total", "reported_known").alias("avg_reported_congestion"),
        exact_mean_2dp("true_total", "true_known").alias("avg_true_congestion"))
    if temperatures is None:
        return cells.withColumn("avg_temp_c", F.lit(None).cast("double"))
    temps = temperatures.select(F.col("hour").cast("long").alias("hour"), "avg_temp_c")
    return cells.join(temps, "hour", "left").select(
        "location_id", "location_name", "category", "day_of_week", "hour",
        "report_count", "avg_reported_congestion", "avg_true_congestion", "avg_temp_c")


def congestion_summary(reports: DataFrame, locations: DataFrame,
                       observations: DataFrame | None = None) -> DataFrame:
    """Congestion by (place, weekday, hour) over distinct reports inside the place's fence.

    Levels LOW, MEDIUM, HIGH count 1, 2, 3; other text counts in report_count
    only.  Means are exact and rounded half up to 2 decimals.  avg_temp_c is
    the hour-of-day mean temperature, NULL without weather data.
    """
    inside = inside_report_levels(reports, locations)
    temps = hourly_temperature(observations) if observations is not None else None
    return summary_from_totals(cell_totals(inside), locations, temps)


def weather_coverage(summary: DataFrame) -> DataFrame:
    """Number of summary rows and how many found a temperature."""
    return summary.agg(F.count(F.lit(1)).alias("summary_rows"),
                       F.count("avg_temp_c").alias("rows_with_temp"))


def summary_preview(summary: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` summary rows, rows with a temperature first, then by cell (NULL weekday last)."""
    return summary.orderBy(F.col("avg_temp_c").isNull(), "location_id",
                           F.asc_nulls_last("day_of_week"), "hour").limit(n)


def _cents(col: str):
    return (F.col(col) * 100).cast("long")


def congestion_heatmap(summary: DataFrame) -> DataFrame:
    """Place-name by hour: the plain mean of the weekday cells' rounded means."""
    c = _cents("avg_reported_congestion")
    return (summary.groupBy("location_name", "hour")
            .agg((F.sum(c) / (F.count(c) * F.lit(100.0))).alias("mean_level")))


def location_bands(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Map band and label for every place, from the plain mean of its name's summary cells.

    red from 2.5, orange from 1.5, otherwise green (a place without cells
    too).  The comparison and the 2-decimal label use exact integer hundredths.
    """
    c = _cents("avg_reported_congestion")
    by_name = (summary.groupBy(F.col("location_name").alias("name"))
               .agg(F.sum(c).alias("_s"), F.count(c).alias("_n")))
    places = locations.select("location_id", "name", "category").join(by_name, "name", "left")
    known = F.col("_n") > 0
    mean = F.when(known, F.col("_s") / (F.col("_n") * F.lit(100.0)))
    band = (F.when(known & (F.col("_s") >= F.col("_n") * 250), "red")
            .when(known & (F.col("_s") >= F.col("_n") * 150), "orange")
            .otherwise("green"))
    shown = half_up_ratio_cents(F.col("_s"), F.col("_n") * 100)
    text = F.when(known, (shown.cast("decimal(20,0)") / 100).cast("decimal(20,2)").cast("string"))
    label = F.concat(F.col("name"), F.lit(" ("), F.coalesce(F.col("category"), F.lit("None")),
                     F.lit("): 평균 혼잡도 "), F.coalesce(text, F.lit("nan")))
    return places.select("location_id", "name", "category", mean.alias("mean_level"),
                         band.alias("band"), label.alias("label"))


def location_overview(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct place names in the summary and the mean centre of all places (one row)."""
    n = summary.agg(F.count_distinct("location_name").alias("distinct_places"))
    centre = locations.agg(F.avg("latitude").alias("center_lat"),
                           F.avg("longitude").alias("center_lon"))
    # Both sides are single-row global aggregates.
    return n.crossJoin(centre)


def congestion_extremes(summary: DataFrame) -> DataFrame:
    """Busiest and quietest cell by rounded mean; ties to the smallest cell key, NULL weekday last.

    Each extreme is the minimum of a struct whose leading fields are the sort
    key, a single mergeable aggregate rather than a global sort.
    """
    cols = ["location_id", "location_name", "day_of_week", "hour", "report_count",
            "avg_reported_congestion"]
    s = summary.filter(F.col("avg_reported_congestion").isNotNull())
    c = _cents("avg_reported_congestion")
    tie = [F.col("location_id").alias("_t0"), F.col("day_of_week").isNull().alias("_t1"),
           F.col("day_of_week").alias("_t2"), F.col("hour").alias("_t3")]
    payload = [F.col(x).alias(x) for x in cols]
    busiest = F.min(F.struct((-c).alias("_k"), *tie, *payload))
    quietest = F.min(F.struct(c.alias("_k"), *tie, *payload))
    one = s.agg(busiest.alias("busiest"), quietest.alias("quietest"))
    rows = one.select(F.explode(F.array(
        F.struct(F.lit("busiest").alias("kind"), F.col("busiest").alias("cell")),
        F.struct(F.lit("quietest").alias("kind"), F.col("quietest").alias("cell")))).alias("x"))
    return rows.filter(F.col("x.cell").isNotNull()).select(
        F.col("x.kind").alias("kind"), *[F.col("x.cell")[x].alias(x) for x in cols])


def weather_congestion_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of cell mean congestion and hour temperature over complete cells."""
    both = summary.filter(F.col("avg_reported_congestion").isNotNull()
                          & F.col("avg_temp_c").isNotNull())
    x = F.col("avg_reported_congestion").cast("double")
    return both.agg(F.count(F.lit(1)).alias("n_cells"),
                    pearson(x, F.col("avg_temp_c")).alias("pearson_corr"))


WEATHER_LAGS = (0, 1, 2, 3)


def weather_congestion_lag(summary: DataFrame, temperatures: DataFrame,
                           lags=WEATHER_LAGS) -> DataFrame:
    """Pearson correlation of cell mean congestion with the temperature ``lag`` hours earlier.

    ``temperatures`` has one mean per hour of day (``hourly_temperature``), so
    the earlier hour wraps around midnight: hour 0 at lag 1 takes hour 23.
    One row per lag, (lag_hours, n_cells, pearson_corr); a lag with no
    matching cells has 0 cells and a NULL correlation.  The shifted
    temperature table has at most 24 rows per lag, so it is broadcast.
    """
    lag_list = F.array(*[F.lit(int(x)) for x in lags])
    shifted = (temperatures.filter(F.col("avg_temp_c").isNotNull())
               .select("hour", "avg_temp_c", F.explode(lag_list).alias("lag_hours"))
               .select("lag_hours", F.pmod(F.col("hour") + F.col("lag_hours"), F.lit(24))
                       .cast("long").alias("hour"), F.col("avg_temp_c").alias("lagged_temp_c")))
    cells = summary.filter(F.col("avg_reported_congestion").isNotNull()).select(
        F.col("hour").cast("long").alias("hour"),
        F.col("avg_reported_congestion").cast("double").alias("x"))
    per_lag = (cells.join(F.broadcast(shifted), "hour")
               .groupBy("lag_hours")
               .agg(F.count(F.lit(1)).alias("n_cells"),
                    pearson(F.col("x"), F.col("lagged_temp_c")).alias("pearson_corr")))
    all_lags = summary.sparkSession.createDataFrame([(int(x),) for x in lags], "lag_hours int")
    return (all_lags.join(F.broadcast(per_lag), "lag_hours", "left")
            .select("lag_hours", F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"),
                    "pearson_corr"))


def cell_distinct_reporters(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Per geofenced cell: its reports and its distinct reporters, both exact.

    Most cells hold a few reports, so counting by reporter first moves less than a sketch
    for each cell would.
    """
    inside = inside_report_levels(reports, locations, "reporter_id")
    by_reporter = inside.groupBy(*CELL, "reporter_id").agg(F.count(F.lit(1)).alias("n"))
    return by_reporter.groupBy(*CELL).agg(
        F.sum("n").alias("report_count"), F.count("reporter_id").alias("distinct_reporters"))


def trust_weighted_congestion(reports: DataFrame, locations: DataFrame,
                              scores: DataFrame) -> DataFrame:
    """Per place: mean level of its inside reports weighted by each reporter's trust score.

    ``scores`` has (user_id, trust_score).  Reports by reporters without a
    score, or without a known level, are left out of the weighted mean; a
    place whose weights sum to 0 has a NULL weighted level.
    """
    inside = (inside_report_levels(reports, locations, "reporter_id")
              .withColumnRenamed("reported_level", "level").filter(F.col("level").isNotNull()))
    s = scores.select(F.col("user_id").alias("reporter_id"),
                      F.col("trust_score").cast("double").alias("w"))
    j = inside.join(s, "reporter_id")
    agg = (j.groupBy("location_id")
           .agg(F.count(F.lit(1)).alias("n_reports"),
                F.sum("w").alias("total_weight"),
                F.sum(F.col("w") * F.col("level")).alias("_wl"),
                F.avg("level").alias("unweighted_level")))
    places = locations.select("location_id", "name", "category")
    weighted = F.try_divide(F.col("_wl"), F.col("total_weight"))
    out = places.join(agg, "location_id").withColumn("weighted_level", weighted)
    rounded = F.bround(F.col("weighted_level"), 0)
    return out.select("location_id", "name", "category", "n_reports", "total_weight",
                      "weighted_level", "unweighted_level",
                      F.when(rounded <= 1, "LOW").when(rounded == 2, "MEDIUM")
                      .when(rounded >= 3, "HIGH").alias("estimated_level"))
