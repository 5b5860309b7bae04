"""Weather jobs: batch ingest of landed responses, remote fetch, readings panels and checks."""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse import schemas
from placepulse.functions.timeslots import published_slot, service_now
from placepulse.operators import weather as wx
from placepulse.plans import inputs
from placepulse.session import cut_lineage, run_concurrently, scratch_dir
from placepulse.session import stored as materialized
from placepulse.sources.tables import read_table, read_table_or_none, replace_parts, write_table

REJECTS_TABLE = "weather_rejects"


class ConstraintViolation(ValueError):
    """The observation table breaks a declared constraint and was not written."""


def empty_observations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.WEATHER_OBSERVATIONS)


def check_constraints(observations: DataFrame) -> None:
    """Raise ConstraintViolation when any declared constraint is broken."""
    bad = (wx.constraint_violations(observations).filter(F.col("violations") > 0)
           .select(F.concat_ws(":", "check_name", "column_name", "violations").alias("v"))
           .collect())
    if bad:
        raise ConstraintViolation(", ".join(r["v"] for r in bad))


def publish_observations(new: DataFrame, target_root: str) -> DataFrame:
    """Check and write a new observation snapshot, replacing the old one only when complete.

    The snapshot is first materialized in the shared checkpoint folder, so the
    upsert runs once for both the check and the write.
    """
    snap = cut_lineage(new)
    check_constraints(snap)
    write_table(snap, target_root, "weather_observations")
    return read_table(spark_of(snap), target_root, "weather_observations")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def add_rows(rows: DataFrame, root: str, name: str) -> None:
    """Add ``rows`` to a stored table; rows it already has are not repeated."""
    before = read_table_or_none(rows.sparkSession, root, name)
    write_table(rows if before is None else before.unionByName(rows, True).distinct(), root, name)


def update_days(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Upsert ``readings`` into the table under ``root``; files of days without readings stay as they are."""
    readings = materialized(readings, "weather-readings")
    stored = inputs.weather_observations(spark, root)
    days = cut_lineage(wx.upsert_observations(wx.observations_of_days(stored, readings), readings, stored.select("id")))
    check_constraints(days)
    if not days.isEmpty():
        replace_parts(days, root, "weather_observations", "base_date")
    return inputs.weather_observations(spark, root)


def ingest(spark: SparkSession, responses: DataFrame, source_root: str,
           target_root: str) -> DataFrame:
    """Upsert the readings of ``responses`` into the stored table; quarantine bad responses.

    Where source and target are one table, only the days that have new readings are written.
    """
    stored = inputs.weather_observations_or_none(spark, source_root)
    if stored is not None and source_root.rstrip("/") == target_root.rstrip("/"):
        _, updated = run_concurrently([
            lambda: add_rows(wx.quarantine(responses), target_root, REJECTS_TABLE),
            lambda: update_days(spark, wx.weather_readings(responses), target_root)])
        return updated
    if stored is None:
        stored = empty_observations(spark)
    new, rejects = wx.ingest_responses(stored, responses)
    _, published = run_concurrently([
        lambda: add_rows(rejects, target_root, REJECTS_TABLE),
        lambda: publish_observations(new, target_root)])
    return published


def run_weather_ingest(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Batch ingest of every landed response under ``source_root``."""
    return ingest(spark, inputs.weather_responses(spark, source_root), source_root, target_root)


def weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    return run_weather_ingest(spark, root, scratch_dir(spark, "weather_ingest"))


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return wx.weather_readings(inputs.weather_responses(spark, root))


def weather_rejects(spark: SparkSession, root: str) -> DataFrame:
    return wx.weather_rejects(inputs.weather_responses(spark, root))


def observation_slots(spark: SparkSession, root: str) -> DataFrame:
    return wx.observation_slots(inputs.weather_responses(spark, root))


def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    return wx.latest_observations(inputs.weather_observations(spark, root))


def observation_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return wx.constraint_violations(inputs.weather_observations(spark, root))


def hourly_measure_means(spark: SparkSession, root: str) -> DataFrame:
    return wx.hourly_measure_means(inputs.weather_observations(spark, root))


# A transport takes one request row as a dict and returns the raw body text.
Transport = Callable[[dict], str | None]


class FetchError(RuntimeError):
    """The observation service could not answer some requests."""


def read_pages(page: Callable[[int], str], rows: int) -> str:
    """Join the items of all pages of ``rows`` items each into the body of the first page.

    A body that names no total, such as an error message, is returned as it is.
    """
    first = page(1)
    try:
        body = json.loads(first)
        content = body["response"]["body"]
        total, items = int(content["totalCount"]), content["items"]["item"]
    except (ValueError, KeyError, TypeError):
        return first
    for number in range(2, -(-total // rows) + 1):
        items += json.loads(page(number))["response"]["body"]["items"]["item"]
    return json.dumps(body, ensure_ascii=False)


def http_transport(url: str, service_key: str, timeout_s: float = 30.0, rows: int = 100) -> Transport:
    """Transport that calls the observation service at ``url`` and reads every page of its answer."""
    def call(request: dict) -> str:
        def page(number: int) -> str:
            query = {k: request[k] for k in ("base_date", "base_time", "nx", "ny")}
            query |= {"serviceKey": service_key, "pageNo": number, "numOfRows": rows, "dataType": "JSON"}
            with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(query)}", timeout=timeout_s) as answer:
                return answer.read().decode("utf-8")

        return read_pages(page, rows)

    return call


def fetch_responses(requests: DataFrame, transport: Transport) -> DataFrame:
    """Call the service once per request row on the executors.

    Rows hold base_date, base_time, nx, ny and fetched_at; further columns reach the
    transport as they are.  A failed call has a NULL payload and its cause in ``error``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            payloads, errors = [], []
            for request in pdf.to_dict("records"):
                try:
                    payloads.append(transport(request))
                    errors.append(None)
                except Exception as cause:
                    payloads.append(None)
                    errors.append(f"{type(cause).__name__}: {cause}")
            yield pdf.assign(payload=payloads, error=errors)[names]

    schema = T.StructType([*schemas.WEATHER_RESPONSES.fields, T.StructField("error", T.StringType())])
    names = schema.fieldNames()
    return requests.withColumns({c: F.col(c).cast("int") for c in ("nx", "ny")}).mapInPandas(run, schema)


def current_requests(spark: SparkSession, cells: list[tuple[int, int]]) -> DataFrame:
    """One request per grid cell for the latest published hour at the current time."""
    now = service_now()
    d, t = published_slot(now)
    c = spark.createDataFrame(cells, "nx int, ny int")
    return c.select(d.alias("base_date"), t.alias("base_time"), "nx", "ny", now.alias("fetched_at"))


def fetch_and_upsert(spark: SparkSession, requests: DataFrame, transport: Transport,
                     source_root: str, target_root: str, strict: bool = False) -> DataFrame:
    """Fetch the requested hours, add the responses to those landed before and upsert their readings.

    Failed calls are stored with their cause in ``weather_fetch_errors``, to be requested
    again, and reach neither the landed responses nor the rejects.  With ``strict`` they
    raise FetchError once the answered ones are stored.
    """
    fetched = cut_lineage(fetch_responses(requests, transport))
    landed = fetched.filter("error is null").drop("error")
    failed = fetched.filter("error is not null").drop("payload")
    add_rows(landed, target_root, "weather_responses_landed")
    add_rows(failed, target_root, "weather_fetch_errors")
    observations = ingest(spark, landed, source_root, target_root)
    if strict and (n := failed.count()):
        raise FetchError(f"{n} requests failed, the first with {failed.first()['error']}")
    return observations


def catch_up(spark: SparkSession, requests: DataFrame, transport: Transport, source_root: str,
             target_root: str, strict: bool = False) -> DataFrame:
    """Fetch missed hours, upsert their readings and return how each request ended.

    Failed requests are also kept in ``weather_catchup_failures`` and are asked for again by
    the next run, since their hours still have no stored row.  With ``strict`` a failed one
    raises FetchError before anything is stored.
    """
    fetched = cut_lineage(fetch_responses(requests, transport))
    answered = fetched.filter("error is null").drop("error")
    silent = fetched.filter("error is not null").select(
        "base_date", "base_time", "nx", "ny", F.lit("failed").alias("status"), F.lit(0).cast("long").alias("readings"))
    outcomes = cut_lineage(wx.request_outcomes(answered).unionByName(silent))
    failed = outcomes.filter("status != 'ok'").drop("readings")
    if strict and (first := failed.first()):
        raise FetchError(f"{first['base_date']} {first['base_time']} for cell {first['nx']}, {first['ny']}: {first['status']}")
    add_rows(failed, target_root, "weather_catchup_failures")
    ingest(spark, answered, source_root, target_root)
    return outcomes
