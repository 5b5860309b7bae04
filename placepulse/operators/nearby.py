"""Which points lie inside which circles, for any two tables of points.

The globe is divided into rows of cells about as wide as they are high.  A circle is listed
in every cell that it touches, in a grid whose cells are about as large as the circle, so
it touches a handful.  A point lies in one cell of each grid.  Only points and circles that
share a cell are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.geo import distance_m, within
from placepulse.operators.geofence import distinct_reports

# Less than a degree measures anywhere on the ellipsoid, in any direction, so that no cell is missed.
METRES_PER_DEGREE = 110_000.0
GRIDS = (-30, 8)  # cell heights in degrees, as powers of two


def _columns(row: Column, height: Column) -> Column:
    """Number of cells in a row, by the length of its shorter edge."""
    south = row * height - 90
    return F.greatest(F.lit(1), F.floor(360 * F.least(F.cos(F.radians(south)), F.cos(F.radians(south + height))) / height))


def _east(lon: Column) -> Column:
    """Degrees east of the 180th meridian, from 0 to 360."""
    return lon + 180 - 360 * F.floor((lon + 180) / 360)


def _cell(point: Column, grid: Column) -> Column:
    height = F.pow(F.lit(2.0), grid)
    row = F.floor((point["lat"] + 90) / height)
    columns = _columns(row, height)
    return F.struct(grid.cast("int").alias("grid"), row.alias("row"), F.least(F.floor(_east(point["lon"]) * columns / 360), columns - 1).alias("column"))


def _grid(radius: Column) -> Column:
    least, most = GRIDS
    return F.least(F.greatest(F.ceil(F.log2(F.greatest(radius / METRES_PER_DEGREE, F.lit(2.0 ** least)))), F.lit(least)), F.lit(most)).cast("int")


def _touched(centre: Column, radius: Column) -> Column:
    """All cells of the circle's own grid that it may touch."""
    reach, grid = radius / METRES_PER_DEGREE, _grid(radius)
    height, lat, east = F.pow(F.lit(2.0), grid), centre["lat"], _east(centre["lon"])
    polar = F.abs(lat) + reach >= 90
    side = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(reach)) / F.cos(F.radians(lat))))))

    def in_row(row: Column) -> Column:
        columns = _columns(row, height)
        first, last = F.floor((east - side) * columns / 360), F.floor((east + side) * columns / 360)
        cells = F.sequence(first, F.least(last, first + columns - 1))
        return F.transform(cells, lambda c: F.struct(grid.alias("grid"), row.alias("row"), F.pmod(c, columns).alias("column")))

    south, north = F.greatest(lat - reach, F.lit(-90.0)), F.least(lat + reach, F.lit(90.0))
    return F.flatten(F.transform(F.sequence(F.floor((south + 90) / height), F.floor((north + 90) / height)), in_row))


def pairs_within(points: DataFrame, circles: DataFrame, point: str, centre: str, radius: str) -> DataFrame:
    """Every pair of a point and a circle around it, with the columns of both and ``distance_m``.

    Columns of the two tables must differ in name.  ``radius`` is in metres and the edge counts as
    inside.  Rows without a position or radius have no pair.
    """
    r = F.col(radius).cast("double")
    listed = circles.filter((r >= 0) & F.col(centre)["lat"].isNotNull() & F.col(centre)["lon"].isNotNull())
    grids = [g[0] for g in listed.select(_grid(r)).distinct().collect()]  # as many as there are GRIDS at most
    placed = points.filter(F.col(point)["lat"].isNotNull() & F.col(point)["lon"].isNotNull()).withColumn(
        "_cell", F.explode(F.array(*[_cell(F.col(point), F.lit(g)) for g in grids] or [F.lit(None)])))
    if not grids:
        placed = points.withColumn("_cell", _cell(F.col(point), F.lit(0))).limit(0)
    listed = listed.withColumn("_cell", F.explode(_touched(F.col(centre), r)))
    met = placed.join(listed, "_cell").filter(within(F.col(point), F.col(centre), r))
    return met.withColumn("distance_m", distance_m(F.col(point), F.col(centre))).drop("_cell")


def report_place_matching(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Where each report was really made: how many fences contain it, and the place nearest to it among them.

    Reports outside all fences have no row; ``named_inside`` tells whether the place that a
    report names is one of those around it.
    """
    places = locations.select(F.col("location_id").alias("place_id"), F.col("geom").alias("place_geom"), "geofence_radius_m")
    found = pairs_within(distinct_reports(reports, "location_id", "report_geom"), places, "report_geom", "place_geom", "geofence_radius_m")
    nearest = F.min(F.struct("distance_m", "place_id"))
    return found.groupBy("report_id", "location_id").agg(
        F.max(F.col("place_id") == F.col("location_id")).alias("named_inside"), F.count("*").alias("fence_count"), nearest.alias("n")).select(
        "report_id", "location_id", "named_inside", "fence_count", F.col("n.place_id").alias("nearest_location_id"), "n.distance_m")


def quieter_alternatives(summary: DataFrame, locations: DataFrame, crowded: float = 2.5, quiet: float = 1.5,
                         reach_m: float = 1000) -> DataFrame:
    """For each cell of the congestion summary that is usually crowded, the nearest place of its kind that is quiet then.

    Only places within ``reach_m`` count, and only those with reports at that weekday and
    hour.  Without one, the alternative is null.
    """
    cells = summary.filter("day_of_week is not null").select(
        "location_id", "day_of_week", "hour", F.col("avg_reported_congestion").alias("level"))
    full = cells.filter(F.col("level") >= crowded).withColumnRenamed("level", "crowded_level")
    here = locations.filter("category is not null").select("location_id", F.col("geom").alias("here"), "category")
    there = locations.select(F.col("location_id").alias("alternative_id"), F.col("geom").alias("there"),
                             F.col("category").alias("kind"), F.lit(reach_m).alias("reach"))
    near = pairs_within(here, there, "here", "there", "reach").filter(
        "category = kind and location_id != alternative_id").select("location_id", "alternative_id", "distance_m")
    calm = cells.filter(F.col("level") < quiet).select(
        F.col("location_id").alias("alternative_id"), "day_of_week", "hour", F.col("level").alias("alternative_level"))
    choice = F.min(F.struct("distance_m", "alternative_id", "alternative_level")).alias("c")
    keys = ["location_id", "day_of_week", "hour"]
    best = full.join(near, "location_id").join(calm, ["alternative_id", "day_of_week", "hour"]).groupBy(*keys).agg(choice)
    # A cell without a weekday is left out above, so the keys are never null.
    return full.join(best, keys, "left").select(*keys, "crowded_level", "c.alternative_id", "c.distance_m", "c.alternative_level")
