"""Observation slots, response parsing, rejects, upsert and constraint checks."""

import datetime as dt

import pytest

from placepulse import schemas
from placepulse.operators import congestion as cg
from placepulse.operators import weather as wx
from placepulse.plans import weather
from placepulse.sources.tables import read_table, write_table

GOOD = ('{"response": {"header": {"resultCode": "00", "resultMsg": "OK"},'
        ' "body": {"items": {"item": [{"category": "T1H", "obsrValue": "21.5"},'
        ' {"category": "ZZZ", "obsrValue": "7"}]}}}}')
EMPTY = '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": []}}}}'
T13 = dt.datetime(2026, 1, 1, 13, 0, 0)


def responses(spark, payloads, when=T13):
    rows = [("20260101", "1200", 69, 90, when, p) for p in payloads]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def test_slots_do_not_depend_on_session_zone(spark):
    times = [dt.datetime(2026, 1, 1, 0, 39, 59), dt.datetime(2026, 1, 1, 0, 40, 0),
             dt.datetime(2026, 1, 1, 10, 0, 0), dt.datetime(2026, 3, 8, 2, 30, 0)]
    df = spark.createDataFrame([("a", "b", 1, 1, t, None) for t in times],
                               schemas.WEATHER_RESPONSES)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Seoul"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in wx.observation_slots(df).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
    got = {r[0]: (r[1], r[2]) for r in results[0]}
    assert got[times[0]] == ("20251231", "2300")
    assert got[times[1]] == ("20260101", "0000")
    assert got[times[2]] == ("20260101", "0900")
    assert got[times[3]] == ("20260308", "0100")


def test_readings_labels_and_positions(spark):
    rows = wx.weather_readings(responses(spark, [GOOD, GOOD, EMPTY])).orderBy("item_pos").collect()
    assert [(r.item_pos, r.category, r.category_name, r.obs_value) for r in rows] == [
        (0, "T1H", "기온(C)", "21.5"), (1, "ZZZ", "ZZZ", "7")]
    assert rows[0].base_date == "20260101" and rows[0].base_time == "1200"


def test_reject_reasons(spark):
    # Made-up payloads covering each kind of unusable response.
    payloads = [None, "<error/>", "{}", '{"response": {"header": {"resultCode": "03"}}}',
                '{"response": {"header": {"resultCode": "00"}}}', EMPTY, GOOD]
    got = sorted((r.reason, r.result_code) for r in
                 wx.weather_rejects(responses(spark, payloads)).collect())
    assert got == sorted([("missing", None), ("not_json", None), ("no_result_code", None),
                          ("result_code", "03"), ("no_body", "00")])


def stored(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_OBSERVATIONS)


def reading(spark, value, when, label, pos=0):
    return spark.createDataFrame(
        [("20260101", "1200", 69, 90, when, pos, "T1H", label, value)],
        "base_date string, base_time string, nx int, ny int, fetched_at timestamp_ntz, "
        "item_pos int, category string, category_name string, obs_value string")


def test_upsert_latest_wins_keeps_first_id_and_label(spark):
    t13, t14 = dt.datetime(2026, 1, 1, 13), dt.datetime(2026, 1, 1, 14)
    base = stored(spark, [(7, "20260101", "1100", 69, 90, "T1H", "old", "1", t13)])
    first = wx.upsert_observations(base, reading(spark, "20", t13, "temp"))
    second = wx.upsert_observations(first, reading(spark, "21", t14, "other"))
    rows = {r.base_time: r for r in second.collect()}
    assert len(rows) == 2
    new = rows["1200"]
    assert (new.obs_value, new.fetched_at, new.category_name) == ("21", t14, "temp")
    assert new.id == 8
    assert rows["1100"].id == 7
    replay = wx.upsert_observations(second, reading(spark, "21", t14, "other"))
    assert sorted(replay.collect()) == sorted(second.collect())
    older = wx.upsert_observations(second, reading(spark, "5", t13, "x"))
    assert {r.obs_value for r in older.collect() if r.base_time == "1200"} == {"21"}


def test_upsert_later_item_wins_within_a_payload(spark):
    payload = ('{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": ['
               '{"category": "T1H", "obsrValue": "1"}, {"category": "T1H", "obsrValue": "2"}]}}}}')
    new, rejects = wx.ingest_responses(stored(spark, []), responses(spark, [payload]))
    assert rejects.count() == 0
    assert [r.obs_value for r in new.collect()] == ["2"]


def test_ingest_of_repeated_rows_is_idempotent(spark):
    resp = responses(spark, [GOOD, GOOD])
    once, _ = wx.ingest_responses(stored(spark, []), resp)
    twice, _ = wx.ingest_responses(once, resp)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2
    assert len({r.id for r in once.collect()}) == 2


def test_constraint_violations(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "202601011", "1200", 1, 1, "T1H", "x" * 31, "1", t),
            (2, "20260101", "1200", 1, 1, "T1H", None, None, t),
            (3, "20260101", "1300", 1, 1, "기온기온기온기온기온", None, "v" * 21, t)]
    got = {(r.check_name, r.column_name): r.violations
           for r in wx.constraint_violations(stored(spark, rows)).collect()}
    assert len(got) == 12
    assert got[("max_length", "base_date")] == 1
    assert got[("max_length", "category_name")] == 1
    assert got[("max_length", "category")] == 0
    assert got[("max_length", "obs_value")] == 1
    assert got[("unique_key", "base_date,base_time,nx,ny,category")] == 0
    dup = stored(spark, rows[1:2] + rows[1:2])
    assert {(r.check_name): r.violations for r in wx.constraint_violations(dup).collect()
            if r.check_name == "unique_key"} == {"unique_key": 2}


def test_hourly_measure_skips_non_numbers(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, "20260101", bt, 1, 1, c, None, v, t) for i, (bt, c, v) in enumerate(
        [("0900", "T1H", " 3.5 "), ("0900", "T1H", "-998.9"), ("0930", "T1H", "n/a"),
         ("0900", "T1H", ""), ("0900", "t1h", "100"), ("1000", "T1H", None)])]
    got = {(r.hour, r.n_readings): r.avg_temp_c for r in
           cg.hourly_temperature(stored(spark, rows)).collect()}
    assert got == {(9, 2): pytest.approx((3.5 - 998.9) / 2)}


def test_catch_up_requests_missed_hours_once(spark, workdir):
    t = dt.datetime(2026, 1, 1, 3, 45)
    rows = [(1, "20251231", "2200", 69, 90, "T1H", None, "1", t), (2, "20260101", "0000", 69, 90, "T1H", None, "1", t),
            (3, "2026", "0100", 69, 90, "T1H", None, "1", t)]  # the last has no valid date
    write_table(stored(spark, rows), workdir, "weather_observations")
    run = spark.createDataFrame([(t,)], "fetched_at timestamp_ntz")

    def answer(request):
        if request["base_time"] == "0200":
            raise OSError("no answer")
        return {"2300": GOOD, "0100": EMPTY}.get(request["base_time"])

    def missed():
        return wx.missing_hours(read_table(spark, workdir, "weather_observations"), run)

    with pytest.raises(weather.FetchError):
        weather.catch_up(spark, missed(), answer, workdir, workdir, strict=True)
    assert read_table(spark, workdir, "weather_observations").count() == 3
    got = {(r.base_date, r.base_time): (r.status, r.readings)
           for r in weather.catch_up(spark, missed(), answer, workdir, workdir).collect()}
    assert got == {("20251231", "2300"): ("ok", 2), ("20260101", "0100"): ("ok", 0),
                   ("20260101", "0200"): ("failed", 0), ("20260101", "0300"): ("missing", 0)}
    assert sorted(r.base_time for r in missed().collect()) == ["0100", "0200", "0300"]
