"""Tables are replaced safely, and the remote fetch keeps what it gets."""

import json

import pytest
from conftest import data_root
from frames import T0
from pyspark.sql import functions as F

from placepulse.operators import congestion as cg
from placepulse.operators import geofence as gf
from placepulse.operators.indexing import dense_index
from placepulse.operators.weather import is_json
from placepulse.plans import weather
from placepulse.sources.tables import read_table, table_exists, write_table

ROOT = data_root("sf0.001")


def test_failed_write_leaves_the_old_rows(spark, workdir):
    users = read_table(spark, ROOT, "users")
    write_table(users, workdir, "users")
    broken = users.withColumn("trust_score", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        write_table(broken, workdir, "users")
    assert read_table(spark, workdir, "users").count() == users.count()
    with pytest.raises(Exception, match="made to fail"):
        write_table(broken, workdir, "others", users.schema)
    assert not table_exists(spark, workdir, "others")


def test_summary_and_audit_come_from_one_scan(spark):
    reports, locations = read_table(spark, ROOT, "reports"), read_table(spark, ROOT, "locations")
    totals = gf.cell_totals(reports, locations)
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("reported_congestion") > 0 and plan.count("Relation [") == 2
    audit = sorted(gf.audit_from_totals(totals, locations).collect(), key=str)
    assert audit == sorted(gf.geofence_audit(reports, locations).collect(), key=str)


def test_distinct_reporters_equal_a_plain_count(spark):
    reports, locations = (read_table(spark, data_root("sf0.1"), n) for n in ("reports", "locations"))
    inside = gf.geofenced_reports(reports, locations)
    wanted = inside.groupBy(*cg.CELL).agg(F.count("*").alias("report_count"), F.countDistinct("reporter_id").alias("distinct_reporters"))
    got = cg.cell_distinct_reporters(reports, locations)
    assert got.exceptAll(wanted).count() == wanted.exceptAll(got).count() == 0


def test_index_does_not_depend_on_buckets(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k")
    few, many = (dense_index(rows, ["k"], bucket_bits=b).collect() for b in (1, 10))
    assert sorted(few) == sorted(many) and sorted(r.idx for r in few) == list(range(5000))


def test_json_values_stand_alone(spark):
    # Made-up payloads, valid first.
    good = ["{}", '{"a": 1, "a": 2}', "[1, 2]", "null", " 3 ", '"x"', '{"a": "]}"}']
    bad = ["{} xx", "{}{}", "1, 2", "", "{", "{'a': 1}", "1] x [2", "1]} x {\"v\":[2", "1} x {\"v\":2", "<a/>", "NaN"]
    frame = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.ok for r in frame.select("t", is_json(F.col("t")).alias("ok")).collect()}
    assert [t for t in good if not got[t]] == [] and [t for t in bad if got[t]] == []


def test_all_pages_are_read():
    codes = [f"C{i}" for i in range(25)]

    def page(number):  # a made-up service that gives ten items at a time
        items = [{"category": c, "obsrValue": "1"} for c in codes[10 * number - 10:10 * number]]
        return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"totalCount": 25, "items": {"item": items}}}})

    items = json.loads(weather.read_pages(page, 10))["response"]["body"]["items"]["item"]
    assert [i["category"] for i in items] == codes
    assert weather.read_pages(lambda number: "<error/>", 10) == "<error/>"


def test_fetch_of_the_current_hour(spark, workdir):
    def transport(request):  # made-up answers; one cell fails
        if request["nx"] == 2:
            raise TimeoutError("no answer")
        items = [{"category": "T1H", "obsrValue": str(request["nx"])}]
        return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}})

    requests = weather.current_requests(spark, [(1, 1), (2, 1), (3, 1)])
    stored = weather.fetch_and_upsert(spark, requests, transport, workdir, workdir)
    assert sorted((r.nx, r.obs_value) for r in stored.collect()) == [(1, "1"), (3, "3")]
    errors = read_table(spark, workdir, "weather_fetch_errors").collect()
    assert [(r.nx, r.error) for r in errors] == [(2, "TimeoutError: no answer")]
    with pytest.raises(weather.FetchError):
        weather.fetch_and_upsert(spark, requests.withColumn("fetched_at", F.lit(T0)), transport, workdir, workdir, strict=True)
    assert read_table(spark, workdir, "weather_responses_landed").count() == 4
