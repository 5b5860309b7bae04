"""Registered tables are replaced whole, and a failed write leaves the earlier rows."""

import pytest
from pyspark.sql import functions as F

import frames
from conftest import data_root
from placepulse.plans import inputs, tables
from placepulse.sources.catalog import register, registered


def test_failed_write_keeps_registered_rows(spark, workdir):
    spark.sql("CREATE DATABASE IF NOT EXISTS replaced")
    register(frames.users(spark, [(1, 0.5, 10)]), "users", workdir, "replaced")
    register(frames.users(spark, [(2, None, 20)]), "users", workdir, "replaced")
    assert [r.user_id for r in registered(spark, "users", "replaced").collect()] == [2]
    broken = frames.users(spark, [(3, 0.1, 1)]).withColumn("trust_score", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        register(broken, "users", workdir, "replaced")
    assert [r.user_id for r in registered(spark, "users", "replaced").collect()] == [2]


def test_snapshot_registers_and_backs_up_all_tables(spark, workdir):
    root = data_root("odd")
    spark.sql("CREATE DATABASE IF NOT EXISTS snapshot")
    first = {tuple(r) for r in tables.run_catalog_snapshot(spark, root, workdir, "snapshot").collect()}
    again = {tuple(r) for r in tables.run_catalog_snapshot(spark, root, workdir, "snapshot").collect()}
    assert first == again and len(first) == 8
    assert {name for name, _, backed_up in first if not backed_up} == {"threshold_summary"}
    for name in ("users", "locations", "reports", "votes", "weather_observations"):
        source = getattr(inputs, name)(spark, root)
        assert tables.multiset_difference(source, registered(spark, name, "snapshot")).isEmpty()
