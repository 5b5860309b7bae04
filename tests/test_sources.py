"""The weather service as a source, ranges of database keys, and backups that survive a failure."""

import datetime as dt
import json

import pytest
from conftest import data_root
from frames import observations
from pyspark.sql import functions as F

from placepulse.plans import tables
from placepulse.sources.database import key_ranges
from placepulse.sources.service import weather_service
from placepulse.sources.tables import read_table, replace_parts, write_table
from placepulse.streaming import jobs


def source(spark, now, name):
    def answers(request):  # a made-up service: the temperature is the hour; one grid cell never answers
        if request["nx"] == 7:
            raise TimeoutError("no answer")
        items = [{"category": "T1H", "obsrValue": request["base_time"][:2]}]
        return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}})

    spark.dataSource.register(weather_service(answers, lambda: now, name))
    return {"cells": "69,90;1,2", "start": "2026013122"}


def test_one_read_gets_all_missed_hours(spark):
    options = source(spark, dt.datetime(2026, 2, 2, 3, 39), "made_up_service")
    rows = spark.read.format("made_up_service").options(**options).load().collect()
    hours = [dt.datetime(2026, 1, 31, 22) + dt.timedelta(hours=k) for k in range(29)]  # 02:00 is the last one published
    assert sorted((r.base_date + r.base_time, r.nx) for r in rows) == sorted((f"{h:%Y%m%d%H}00", x) for h in hours for x in (69, 1))
    assert {r.fetched_at for r in rows} == {dt.datetime(2026, 2, 2, 3, 39)}
    latest = spark.read.format("made_up_service").option("cells", "69,90").load().collect()
    assert [(r.base_date, r.base_time) for r in latest] == [("20260202", "0200")]
    silent = spark.read.format("made_up_service").options(cells="7,7;1,1", end="2026020101", start="2026020100")
    assert sorted((r.nx, r.payload is None) for r in silent.option("failed", "keep").load().collect()) == [(1, False)] * 2 + [(7, True)] * 2
    with pytest.raises(Exception, match="no answer"):
        silent.option("failed", "retry").load().collect()
    future = spark.read.format("made_up_service").options(cells="1,1", start="2027010100").load()
    assert future.count() == 0


def test_stream_goes_on_after_a_restart(spark, workdir):
    initial = observations(spark, [("20260131", "2200", "T1H", "old")])
    for n, now in enumerate([dt.datetime(2026, 2, 1, 0, 45), dt.datetime(2026, 2, 1, 0, 50), dt.datetime(2026, 2, 1, 5, 0)]):
        options = source(spark, now, "made_up_stream")
        feed = spark.readStream.format("made_up_stream").options(**options).load()
        query = jobs.weather_stream_ingest(spark, feed, initial, f"{workdir}/out", f"{workdir}/ckpt")
        assert query.exception() is None
        rows = read_table(spark, f"{workdir}/out", "weather_observations").filter("nx = 69").collect()
        assert len(rows) == (3, 3, 7)[n]
    assert sorted(r.obs_value for r in rows) == ["00", "01", "02", "03", "04", "22", "23"]
    # Every hour was asked for once: readings of the first run keep their time.
    assert {r.fetched_at.hour for r in rows if r.base_time in ("2200", "2300", "0000")} == {0}


@pytest.mark.parametrize("low,high,parts", [(1, 10, 3), (5, 5, 4), (-7, 2, 100), (0, 9, 1), (None, None, 8), (3, 4, 2)])
def test_every_key_is_in_one_range(spark, low, high, parts):
    keys = [None, *range(-12, 15)]
    frame = spark.createDataFrame([(k,) for k in keys], "k long")
    ranges = key_ranges("k", low, high, parts)
    assert len(ranges) <= parts
    held = frame.select("k", sum(F.coalesce(F.expr(r), F.lit(False)).cast("int") for r in ranges).alias("n")).collect()
    assert [r.n for r in held] == [1] * len(keys)


def test_backup_survives_a_failure_and_copies_only_changes(spark, workdir):
    source_root, target = f"{workdir}/in", f"{workdir}/backup"
    write_table(read_table(spark, data_root("sf0.001"), "users"), source_root, "users")
    write_table(observations(spark, [("20260101", "0000", "T1H", "5"), ("20260102", "0000", "T1H", None)]), source_root, "weather_observations")
    names = ["users", "weather_observations"]
    tables.export_tables(spark, source_root, target, names)
    first = tables.backup_copies(spark, target)

    def failing(session, root, name):
        df = read_table(session, root, name)
        return df.withColumn("user_id", F.raise_error(F.lit("made to fail")).cast("long")) if name == "users" else df

    replace_parts(observations(spark, [("20260102", "0000", "T1H", "")]), source_root, "weather_observations", "base_date")
    manifest = tables.export_tables(spark, source_root, target, names, read=failing).collect()
    second = tables.backup_copies(spark, target)
    assert [tuple(r) for r in manifest] == [("users", None, "skipped"), ("weather_observations", 2, "ok")]
    assert second["users"] == first["users"] and second["weather_observations"].folder != first["weather_observations"].folder
    assert tables.read_export(spark, target, "users").count() == first["users"].row_count
    assert {r.obs_value for r in tables.read_export(spark, target, "weather_observations").collect()} == {"5", ""}
    tables.export_tables(spark, source_root, target, names)
    assert tables.backup_copies(spark, target) == second
