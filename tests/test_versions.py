"""Only changed days are written, old versions go, and readers keep what they read."""

import datetime as dt
import json
import re

import pytest
from conftest import data_root
from frames import observations
from pyspark.sql import functions as F

from placepulse import schemas
from placepulse.plans import weather
from placepulse.sources import versions
from placepulse.sources.tables import read_state, read_table, replace_parts, write_table
from placepulse.streaming import jobs

ROOT, NAME = data_root("sf0.001"), "weather_observations"


def response(spark, day, value, minute=0, hour="0100"):
    """A made-up answer of the weather service."""
    body = {"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{"category": "T1H", "obsrValue": value}]}}}}
    row = (day, hour, 69, 90, dt.datetime(2026, 5, 1, 12, minute), json.dumps(body))
    return spark.createDataFrame([row], schemas.WEATHER_RESPONSES)


def files_by_day(spark, root):
    found = {}
    for r in read_table(spark, root, NAME).select("base_date", F.input_file_name().alias("f")).distinct().collect():
        found.setdefault(r.base_date, set()).add(r.f)
    return found


def values(spark, root, day):
    return {r.base_time: (r.obs_value, r.id) for r in read_table(spark, root, NAME).filter(F.col("base_date") == day).collect()}


def test_ingest_of_a_day_leaves_other_days_alone(spark, workdir):
    days = ["20260101", "20260102", "20260103"]
    write_table(observations(spark, [(d, h, "T1H", "5") for d in days for h in ("0000", "0100")]), workdir, NAME)
    weather.ingest(spark, response(spark, days[1], "7"), workdir, workdir)
    first = files_by_day(spark, workdir)
    assert values(spark, workdir, days[1])["0100"] == ("7", 4)
    weather.ingest(spark, response(spark, days[2], "8", hour="0900"), workdir, workdir)
    second = files_by_day(spark, workdir)
    assert [second[d] == first[d] for d in days] == [True, True, False]
    assert values(spark, workdir, days[2]) == {"0000": ("5", 5), "0100": ("5", 6), "0900": ("8", 7)}
    # A correction that comes late still lands; an older fetch changes nothing.
    weather.ingest(spark, response(spark, days[1], "9", minute=5), workdir, workdir)
    weather.ingest(spark, response(spark, days[1], "1"), workdir, workdir)
    assert values(spark, workdir, days[1])["0100"] == ("9", 4)
    assert read_table(spark, workdir, NAME).count() == 7


def test_failed_part_changes_nothing(spark, workdir):
    write_table(observations(spark, [("20260101", "0000", "T1H", "5")]), workdir, NAME)
    before = files_by_day(spark, workdir)
    broken = read_table(spark, workdir, NAME).withColumn("obs_value", F.raise_error(F.lit("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        replace_parts(broken, workdir, NAME, "base_date")
    with pytest.raises(weather.ConstraintViolation):
        weather.ingest(spark, response(spark, "a date that is too long", "5"), workdir, workdir)
    with pytest.raises(Exception, match="base_date is null"):
        replace_parts(read_table(spark, workdir, NAME).withColumn("base_date", F.lit(None)), workdir, NAME, "base_date")
    assert files_by_day(spark, workdir) == before


def test_parts_with_odd_names(spark, workdir):
    odd = ["", "a/b", "x=y %2F", "20260101", "é ü"]
    rows = spark.createDataFrame([(k, 1) for k in odd], "k string, n int")
    write_table(rows, workdir, "odd")
    for k in odd[:4]:
        replace_parts(spark.createDataFrame([(k, 2), (k, 3)], rows.schema), workdir, "odd", "k")
    got = sorted(map(tuple, read_table(spark, workdir, "odd").collect()))
    assert got == sorted([(k, n) for k in odd[:4] for n in (2, 3)] + [("é ü", 1)])
    with pytest.raises(ValueError, match="divided by k"):
        replace_parts(rows, workdir, "odd", "n")


def test_long_streams_keep_few_versions_and_readers_their_files(spark, workdir):
    feed, out = f"{workdir}/feed", f"{workdir}/out"
    initial = observations(spark, [("20260101", "0000", "T1H", "5")])
    for n in range(12):
        response(spark, f"2026010{n % 2 + 1}", str(n), minute=n).coalesce(1).write.mode("append").parquet(feed)
    write_table(initial, out, NAME)
    with versions.held(spark, out, NAME) as state:
        reader = read_state(spark, out, NAME, state)
        jobs.weather_stream_ingest(spark, feed, initial, out, f"{workdir}/ckpt", max_files_per_trigger=1, keep_s=0)
        assert [r.obs_value for r in reader.collect()] == ["5"]
    kept = versions.finished(spark, out, NAME)
    assert len(kept) <= 4
    versions.remove_old(spark, out, NAME, keep=1, age_s=0)
    assert {r.obs_value for r in read_table(spark, out, NAME).collect()} == {"5", "10", "11"}
    # Another process made these, as far as this one knows.
    versions._made.clear()
    write_table(initial, out, NAME)
    versions._made.clear()
    write_table(initial, out, NAME)
    assert versions.remove_old(spark, out, NAME, keep=1, age_s=0) == 0
    assert all(re.fullmatch(r"\d+(-base_date)?", v.path.rsplit("/", 1)[1]) for v in versions.finished(spark, out, NAME))
