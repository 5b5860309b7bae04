"""Small hand-made input tables for golden tests."""

import datetime as dt

from placepulse import schemas

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def users(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def locations(spark, rows):
    """rows: (location_id, name, lat, lon, category, radius); geom filled from lat/lon."""
    full = [(i, n, la, lo, c, r, (lo, la)) for i, n, la, lo, c, r in rows]
    return spark.createDataFrame(full, schemas.LOCATIONS)


def reports(spark, rows):
    """rows: (report_id, reporter_id, location_id, lat, lon, weekday, hour, reported, true)."""
    full = []
    for rid, rep, loc, la, lo, wd, hr, reported, true in rows:
        geom = None if la is None else (lo, la)
        full.append((rid, rep, loc, hr, true, None, reported, la, lo, geom, wd, T0))
    return spark.createDataFrame(full, schemas.REPORTS)


def votes(spark, rows):
    return spark.createDataFrame(rows, schemas.VOTES)


def observations(spark, rows):
    """rows: (base_date, base_time, category, obs_value)."""
    full = [(i + 1, d, t, 69, 90, c, None, v, T0) for i, (d, t, c, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.WEATHER_OBSERVATIONS)
