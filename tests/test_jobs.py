"""Jobs that store tables: in-place rewrites, reruns and replays leave tables unchanged."""

from pyspark.sql import functions as F

from conftest import data_root
from placepulse.plans import congestion, sampling, tables, weather
from placepulse.plans.tables import multiset_difference
from placepulse.sources.tables import read_table, write_table

ROOT = data_root("sf0.001")
NAMES = ["users", "locations", "reports", "votes", "weather_responses", "weather_observations"]


def copy_tables(spark, target):
    for name in NAMES:
        write_table(read_table(spark, ROOT, name), target, name)


def same(a, b):
    return a.count() == b.count() and multiset_difference(a, b).isEmpty()


def test_backfill_in_place_then_rerun(spark, workdir):
    copy_tables(spark, workdir)
    first = sampling.backfill_reports(spark, workdir, workdir).collect()
    again = sampling.backfill_reports(spark, workdir, workdir).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == read_table(spark, ROOT, "reports").select("report_id").distinct().count()


def test_weather_ingest_in_place_and_replay(spark, workdir):
    copy_tables(spark, workdir)
    first = weather.run_weather_ingest(spark, workdir, workdir).collect()
    again = weather.run_weather_ingest(spark, workdir, workdir).collect()
    assert sorted(first) == sorted(again)
    rejects = read_table(spark, workdir, "weather_rejects", schema=None)
    assert rejects.count() == weather.weather_rejects(spark, ROOT).count()


def test_summary_job_writes_both_tables(spark, workdir):
    summ = congestion.build_congestion_summary(spark, ROOT, workdir)
    audit = read_table(spark, workdir, "geofence_audit")
    assert summ.agg(F.sum("report_count")).first()[0] == \
        audit.agg(F.sum("within_geofence")).first()[0]


def test_summary_job_without_weather(spark, workdir):
    for name in ["reports", "locations"]:
        write_table(read_table(spark, ROOT, name), workdir, name)
    summ = congestion.build_congestion_summary(spark, workdir, f"{workdir}/out")
    assert summ.count() > 0
    assert summ.filter(F.col("avg_temp_c").isNotNull()).count() == 0


def test_run_concurrently_keeps_order_and_raises():
    import pytest

    from placepulse.session import run_concurrently

    assert run_concurrently([lambda i=i: i * i for i in range(6)], max_workers=3) == \
        [0, 1, 4, 9, 16, 25]
    assert run_concurrently([]) == []

    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_concurrently([lambda: 1, fail, lambda: 3])
