"""Parquet round trips and CSV exports keep every value as it was."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_root
from placepulse import schemas
from placepulse.plans import tables as tb
from placepulse.sources.tables import read_table, table_exists, write_table

T = dt.datetime(2026, 1, 5, 9, 30, 15, 123456)


def odd_locations(spark):
    rows = [(1, "한빛식당 ", 36.6, 127.4, None, None, None),
            (2, "로이작업실", 36.7, 127.5, "CAFE", 80, (None, None)),
            (3, "", 36.8, 127.6, "SCHOOL", 100, (127.6, 36.8))]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def test_round_trip_keeps_values(spark, workdir):
    src = f"{workdir}/src"
    loc = odd_locations(spark)
    write_table(loc, src, "locations")
    obs = spark.createDataFrame([(1, "20260101", "0900", 69, 90, "T1H", None, "", T)],
                                schemas.WEATHER_OBSERVATIONS)
    write_table(obs, src, "weather_observations")
    out = {r.table_name: r for r in tb.round_trip(spark, src, f"{workdir}/dst").collect()}
    assert (out["locations"].rows_in, out["locations"].rows_out, out["locations"].same) == (3, 3, True)
    assert out["weather_observations"].same is True
    assert out["users"].rows_in is None and out["users"].same is False
    back = read_table(spark, f"{workdir}/dst", "locations").orderBy("location_id").collect()
    assert back[0].geom is None and back[1].geom is not None and back[1].geom.lon is None
    assert back[0].name == "한빛식당 "
    b = read_table(spark, f"{workdir}/dst", "weather_observations").first()
    assert (b.base_time, b.obs_value, b.category_name, b.fetched_at) == ("0900", "", None, T)


def test_rewrite_replaces(spark, workdir):
    loc = odd_locations(spark)
    write_table(loc, workdir, "locations")
    write_table(loc.limit(1), workdir, "locations")
    assert read_table(spark, workdir, "locations").count() == 1
    assert table_exists(spark, workdir, "locations")
    assert not table_exists(spark, workdir, "nothing_here")


def test_csv_export_round_trip(spark, workdir):
    src = f"{workdir}/src"
    write_table(odd_locations(spark), src, "locations")
    obs = spark.createDataFrame([(1, "20260101", "0900", 69, 90, "T1H", None, "", T),
                                 (2, "20260101", "0900", 69, 90, "REH", "습도(%)", "n/a", T)],
                                schemas.WEATHER_OBSERVATIONS)
    write_table(obs, src, "weather_observations")
    manifest = {r.table_name: (r.row_count, r.status)
                for r in tb.export_tables(spark, src, f"{workdir}/csv").collect()}
    assert manifest["locations"] == (3, "ok")
    assert manifest["weather_observations"] == (2, "ok")
    assert manifest["users"] == (None, "skipped")
    assert list(manifest) == tb.EXPORT_TABLES
    loc = tb.read_export(spark, f"{workdir}/csv", "locations").orderBy("location_id").collect()
    assert loc[0].name == "한빛식당 " and loc[2].name == ""
    assert loc[0].category is None and loc[0].geom_lon is None
    assert loc[2].geom_lon == 127.6 and loc[2].geom_lat == 36.8
    o = tb.read_export(spark, f"{workdir}/csv", "weather_observations").orderBy("id").collect()
    assert (o[0].base_time, o[0].obs_value, o[0].category_name, o[0].fetched_at) == \
        ("0900", "", None, T)
    assert o[1].category_name == "습도(%)"


def test_export_of_the_given_tables(spark, workdir):
    m = tb.export_tables(spark, data_root("sf0.001"), workdir)
    got = {r.table_name: r.status for r in m.collect()}
    assert got["votes"] == "ok" and got["threshold_results"] == "skipped"
    back = tb.read_export(spark, workdir, "reports")
    src = read_table(spark, data_root("sf0.001"), "reports")
    assert back.count() == src.count()
    flat = src.select("report_id", F.col("report_geom.lon").alias("lon"))
    assert flat.exceptAll(back.select("report_id", F.col("report_geom_lon").alias("lon"))).count() == 0
