"""Reproducible sampling and imputation operators.

Every draw is a function of (seed, tag, row key) through a native hash, so a
seed gives the same result under any partitioning or row order and no Python
runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.geo import point
from placepulse.functions.levels import LEVELS, clamp, code_level, is_peak, level_code
from placepulse.functions.random import categorical, poisson, standard_normal, uniform
from placepulse.operators.geofence import distinct_reports
from placepulse.operators.indexing import dense_index
from placepulse.session import stored

# Level weights for LOW, MEDIUM, HIGH at peak and other hours.
PEAK_WEIGHTS = (0.15, 0.35, 0.50)
OFF_PEAK_WEIGHTS = (0.50, 0.35, 0.15)
# Share moved from LOW to HIGH at the busiest places.
BUSY_PLACE_SHIFT = 0.10


def weighted_assignment(reports: DataFrame, seed: int = 42, busy_locations=(1,),
                        peak=PEAK_WEIGHTS, off_peak=OFF_PEAK_WEIGHTS,
                        shift: float = BUSY_PLACE_SHIFT) -> DataFrame:
    """Draw a level per distinct report from hour- and place-dependent weights."""
    r = distinct_reports(reports, "hour", "location_id")
    pk = is_peak("hour")
    busy = F.col("location_id").isin(list(busy_locations))
    low = F.when(pk, peak[0]).otherwise(off_peak[0]) - F.when(busy, shift).otherwise(0.0)
    mid = F.when(pk, peak[1]).otherwise(off_peak[1])
    high = F.when(pk, peak[2]).otherwise(off_peak[2]) + F.when(busy, shift).otherwise(0.0)
    weights = [F.greatest(F.lit(0.0), w.cast("double")) for w in (low, mid, high)]
    u = uniform(seed, "level", "report_id")
    return r.select("report_id", "hour", "location_id",
                    categorical(u, LEVELS, weights).alias("assigned_level"))


def ordinal_noise(reports: DataFrame, seed: int = 42, scale: float = 1.2) -> DataFrame:
    """Noisy copy of the true level: code + N(0, ((1 - accuracy) * scale)^2), rounded half even.

    The result is clamped to 1..3 and mapped back to LOW, MEDIUM, HIGH.
    """
    r = distinct_reports(reports, "true_congestion", "true_accuracy")
    code = level_code("true_congestion")
    r = r.filter(code.isNotNull() & F.col("true_accuracy").isNotNull())
    sigma = (F.lit(1.0) - F.col("true_accuracy")) * F.lit(scale)
    noisy = F.bround(level_code("true_congestion") + standard_normal(seed, "noise", "report_id")
                     * sigma, 0)
    return r.select("report_id", "true_congestion", "true_accuracy",
                    code_level(clamp(noisy, 1, 3).cast("int")).alias("noisy_level"))


def reviewer_assignment(reports: DataFrame, users: DataFrame, seed: int = 42,
                        k_min: int = 3, k_max: int = 9) -> DataFrame:
    """Between ``k_min`` and ``k_max`` distinct reviewers per report, from the user pool.

    The pool gets a dense index in hash order; a report takes ``k``
    consecutive pool positions from a random start, wrapping around.  Each
    report expands to its ``k`` positions and meets the pool through an
    equi-join on position, never a reports-by-pool product.
    """
    pool = users.select("user_id").distinct().withColumn(
        "_h", F.xxhash64(F.lit("pool"), F.lit(seed), "user_id"))
    pool = stored(dense_index(pool, ["_h", "user_id"], "pos", salt=f"pool{seed}").select(
        F.col("user_id").alias("reviewer_id"), "pos"), "reviewer-pool")
    n = pool.agg(F.count(F.lit(1)).alias("_n"))
    r = distinct_reports(reports)
    k = F.lit(k_min) + F.floor(uniform(seed, "k", "report_id") * (k_max - k_min + 1)).cast("int")
    r = r.crossJoin(F.broadcast(n))   # one-row aggregate
    r = r.filter(F.col("_n") > 0).select(
        "report_id", "_n", F.least(k, F.col("_n").cast("int")).alias("_k"),
        F.floor(uniform(seed, "start", "report_id") * F.col("_n")).cast("long").alias("_start"))
    slots = r.select("report_id", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_i"),
                     "_n", "_start")
    slots = slots.select("report_id", F.pmod(F.col("_start") + F.col("_i"), F.col("_n")).alias("pos"))
    return slots.join(pool, "pos").select("report_id", "reviewer_id")


def bootstrap_copies(seed, key: str = "report_id"):
    """Poisson(1) number of copies of a row in bootstrap replicate ``seed``."""
    return poisson(uniform(seed, "boot", key), 1.0)


def bootstrap_replicates(reports: DataFrame, seeds=range(1, 11)) -> DataFrame:
    """(seed, report_id, copies) for each replicate and distinct report drawn at least once."""
    r = distinct_reports(reports)
    s = r.select("report_id", F.explode(F.array(*[F.lit(x).cast("long") for x in seeds]))
                 .alias("seed"))
    s = s.withColumn("copies", bootstrap_copies(F.col("seed")))
    return s.filter(F.col("copies") >= 1).select("seed", "report_id", "copies")


def backfill_coordinates(reports: DataFrame, locations: DataFrame, seed: int = 42,
                         span_deg: float = 0.0015) -> DataFrame:
    """Fill missing report positions near the named place's centre, and the weekday.

    Rows that already have report_lat, or name no known place, are unchanged.
    Offsets are uniform on [-span/2, span/2] degrees per axis.  Running it on
    its own output changes nothing, since filled rows are no longer NULL.
    """
    typed = {"report_lat": "double", "report_lon": "double",
             "report_geom": "struct<lon:double,lat:double>", "day_of_week": "smallint"}
    missing = {c: F.lit(None).cast(t) for c, t in typed.items() if c not in reports.columns}
    r = reports.withColumns(missing) if missing else reports
    cols = r.columns
    r = r.distinct()
    places = locations.select("location_id", F.col("latitude").alias("_plat"),
                              F.col("longitude").alias("_plon"))
    j = r.join(places, "location_id", "left").withColumn(
        "_fill", F.col("report_lat").isNull() & F.col("_plat").isNotNull())
    fill = F.col("_fill")
    half = span_deg / 2
    lat = F.col("_plat") + (uniform(seed, "lat", "report_id") * span_deg - half)
    lon = F.col("_plon") + (uniform(seed, "lon", "report_id") * span_deg - half)
    j = j.withColumns({
        "report_lat": F.when(fill, lat).otherwise(F.col("report_lat")),
        "report_lon": F.when(fill, lon).otherwise(F.col("report_lon")),
        "day_of_week": F.when(fill, F.weekday("reported_at").cast("smallint"))
        .otherwise(F.col("day_of_week")),
    })
    j = j.withColumn("report_geom", F.when(fill, point("report_lon", "report_lat"))
                     .otherwise(F.col("report_geom")))
    return j.select(*cols)
