"""Streams equal batch results across micro-batches, restarts and repeated rows."""

import pytest
from pyspark.sql import functions as F

import frames
from conftest import data_root
from placepulse.operators import congestion as cg
from placepulse.operators import weather as wx
from placepulse.plans import inputs
from placepulse.sources import versions
from placepulse.sources.tables import read_table, replace_rows, write_table
from placepulse.streaming import jobs

ROOT = data_root("sf0.001")


def land(df, key, folder, parts):
    """Split ``df`` into ``parts`` files by ``key``; return the file folders in order."""
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_congestion_stream_equals_batch(spark, workdir):
    rep, loc = inputs.reports(spark, ROOT), inputs.locations(spark, ROOT)
    obs = inputs.weather_observations(spark, ROOT)
    parts = land(rep, "report_id", f"{workdir}/src", 3)
    feed, out, ckpt = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ckpt"
    copy_into(spark, parts[0], feed)
    copy_into(spark, parts[1], feed)
    jobs.congestion_summary_stream(spark, feed, loc, obs, out, ckpt, max_files_per_trigger=1)
    copy_into(spark, parts[2], feed)
    copy_into(spark, parts[0], feed)  # every row of the first file lands again
    jobs.congestion_summary_stream(spark, feed, loc, obs, out, ckpt, max_files_per_trigger=1)
    got = read_table(spark, out, "congestion_hourly_summary")
    assert rows(got) == rows(cg.congestion_summary(rep, loc, obs))


def test_weather_stream_equals_batch(spark, workdir):
    resp = inputs.weather_responses(spark, ROOT)
    initial = inputs.weather_observations(spark, ROOT)
    parts = land(resp, "fetched_at", f"{workdir}/src", 3)
    feed, out, ckpt = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ckpt"
    copy_into(spark, parts[2], feed)
    jobs.weather_stream_ingest(spark, feed, initial, out, ckpt, max_files_per_trigger=1)
    for p in parts[:2] + parts[2:]:
        copy_into(spark, p, feed)
    jobs.weather_stream_ingest(spark, feed, initial, out, ckpt, max_files_per_trigger=1)
    got = jobs.current_observations(spark, out, initial)
    want, want_rejects = wx.ingest_responses(initial, resp)
    assert rows(got, ["id"]) == rows(want, ["id"])
    assert got.select("id").distinct().count() == got.count()
    kept = got.join(initial.select("id", "base_date", "base_time", "nx", "ny", "category"),
                    ["id", "base_date", "base_time", "nx", "ny", "category"])
    assert kept.count() == initial.count()
    assert rows(jobs.quarantined_responses(spark, out)) == rows(want_rejects)


def test_place_status_counts_late_votes_and_keeps_newer_reports(spark, workdir):
    rep, votes, loc = inputs.reports(spark, ROOT), inputs.votes(spark, ROOT), inputs.locations(spark, ROOT)
    filed, cast = land(rep, "report_id", f"{workdir}/r", 2), land(votes, "vote_id", f"{workdir}/v", 2)
    feeds, ckpt = (f"{workdir}/reports", f"{workdir}/votes"), f"{workdir}/ckpt"
    for i in (1, 0, 1):  # the files of the first run land again in the last
        copy_into(spark, filed[i], feeds[0])
        copy_into(spark, cast[i], feeds[1])
        jobs.live_place_status(spark, *feeds, loc, f"{workdir}/out", ckpt, max_files_per_trigger=1)
    copy_into(spark, f"{ROOT}/reports.parquet", f"{workdir}/all_reports")
    copy_into(spark, f"{ROOT}/votes.parquet", f"{workdir}/all_votes")
    jobs.live_place_status(spark, f"{workdir}/all_reports", f"{workdir}/all_votes", loc, f"{workdir}/once", f"{workdir}/ckpt2")
    want = read_table(spark, f"{workdir}/once", "live_place_status")
    assert rows(read_table(spark, f"{workdir}/out", "live_place_status")) == rows(want)


@pytest.mark.parametrize("name", ["congestion_summary_stream", "trust_scores_stream",
                                  "weather_stream_ingest"])
def test_stream_queries_run_over_a_table_root(spark, name):
    from placepulse.streaming import queries
    assert getattr(queries, name)(spark, ROOT).count() > 0


def test_replaced_rows(spark, workdir):
    def frame(*pairs):
        return spark.createDataFrame(list(pairs), "k long, v string")

    replace_rows(frame((1, "a"), (2, "a")), workdir, "t", "k")
    write_table(frame((1, "b"), (2, "b"), (3, "b")), workdir, "t")
    for n in range(7):
        replace_rows(frame((2, f"c{n}"), (10 + n, "new")), workdir, "t", "k", most=3)
    assert rows(read_table(spark, workdir, "t")) == [(1, "b"), (2, "c6"), (3, "b"), *[(10 + n, "new") for n in range(7)]]
    assert len(versions.current(spark, workdir, "t").rows) == 3
    with pytest.raises(ValueError, match="replaced by k"):
        replace_rows(frame((1, "a")), workdir, "t", "v")
